"""Least-cost repair of the turns of conversations.

A repaired conversation is empty, or a system turn if it has one, then user and
assistant in turn, and ends with the assistant.  Each turn is kept, given to the
other speaker (cost 2) or deleted (3); empty turns can be inserted anywhere (2).
A turn that stays although its text breaks off adds 1.  Blank turns and turns
that repeat an earlier one are always deleted.

Repairs are searched depth first with an explicit stack.  A branch is cut if its
cost and the least that the turns ahead can cost don't beat the best repair found
(on a tie, by the letters of its edits), or if a better branch has led to the same
turn with the same speaker last.  A long conversation is searched some turns at a
time, from the best repair of everything before for each last speaker, so the work
grows with the number of turns.

Spark sorts each conversation's turns twice into one stream: first without texts,
for the search, then with them, to write the repaired text.  A task holds a few
dozen bytes for each turn of one conversation and a batch of texts, however long
the conversation is.

Null roles and texts count as one space.  Turns are taken in order of ``turn``,
nulls first, then of role; turns that agree in both and differ in text are taken
in an order that the texts alone decide.  Null ``conv_id`` are one conversation.
A role is known by its first letter: s, u or a.
"""

from __future__ import annotations

import hashlib
import math
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
RESULT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"

_KEEP, _REROLE, _DELETE, _INSERT, _BROKEN_OFF = 0, 2, 3, 2, 1
#: What was said last in the repaired conversation.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_SPEAKERS = {_USER: "user", _ASSISTANT: "assistant"}
_ROLES = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_COMPLETE = (_NOTHING, _ASSISTANT)
#: Neighbours that may follow each other, as four times the first one plus the second.
_LEGAL = [4 * _SYSTEM + _USER, 4 * _USER + _ASSISTANT, 4 * _ASSISTANT + _USER]
#: Turns searched at a time.
PART = 32
_GONE, _CUT = 4, 8


def _answer(last: int) -> int:
    """Who has to speak after ``last``."""
    return _ASSISTANT if last == _USER else _USER


def _edits(turn: int, last: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost, and who spoke last then.  A turn is
    the number of its role (0 for unknown ones), plus ``_GONE`` if it must be
    deleted, plus ``_CUT`` if its text breaks off."""
    edits, role, more = [("D", _DELETE, last)], turn & 3, _BROKEN_OFF * bool(turn & _CUT)
    if not turn & _GONE:
        if role == _answer(last) or (role, last) == (_SYSTEM, _NOTHING):
            edits.append(("K", _KEEP + more, role))
        edits.append(("R", _REROLE + more, _answer(last)))
    return edits


_EDITS = [[_edits(turn, last) for last in range(4)] for turn in range(16)]
#: What a turn costs at least, whoever spoke before.
_AT_LEAST = [min(cost for own in choices for _, cost, _ in own) for choices in _EDITS]


@lru_cache(1 << 16)
def _search(turns: bytes, entries: tuple[tuple[int, int, int], ...], final: bool) -> dict[int, tuple[int, int, str]]:
    """For each speaker who can come last: the best repair of some turns as its cost,
    its rank on entry and the letters of its edits.  ``entries`` hold cost, rank and
    last speaker of the best repairs of all turns before; of two equally cheap ones,
    that of lower rank has the smaller letters."""
    rest = [0, *accumulate(_AT_LEAST[turn] for turn in reversed(turns))][::-1]
    table: dict[tuple[int, int], tuple[int, int, str]] = {}
    best = (math.inf,)
    stack = [(0, last, cost, rank, "") for cost, rank, last in sorted(entries, reverse=True)]
    while stack:
        k, last, cost, rank, letters = stack.pop()
        prefix = (cost, rank, letters)
        if (cost + rest[k], rank, letters) > best or table.get((k, last), best) <= prefix:
            continue
        table[k, last] = prefix
        if k == len(turns):
            if not final:  # two empty turns at most lead from one speaker to any other
                best = min(best, (cost + 2 * _INSERT, math.inf))
                continue
            if last in _COMPLETE:
                best = min(best, prefix)
                continue
        steps = [(k, _answer(last), cost + _INSERT, rank, letters + "I")]
        if k < len(turns):
            steps += [(k + 1, then, cost + more, rank, letters + name) for name, more, then in _EDITS[turns[k]][last]]
        stack += sorted(steps, key=lambda s: (-s[2] - rest[s[0]], s[4]))
    return {last: prefix for (k, last), prefix in table.items() if k == len(turns) and (not final or last in _COMPLETE)}


def cheapest_repair(turns: bytes, part: int = PART) -> tuple[int, str]:
    """Cost and letters of the cheapest edits; of equally cheap ones, the first in
    ASCII order.  ``part`` turns are searched at a time."""
    entries, parts = ((0, 0, _NOTHING),), []
    for k in range(0, max(1, len(turns)), part):
        found = _search(turns[k : k + part], entries, k + part >= len(turns))
        order = sorted(found, key=lambda last: found[last][1:])
        speaker = {rank: last for _, rank, last in entries}
        parts.append({last: (speaker[rank], letters) for last, (_, rank, letters) in found.items()})
        entries = tuple((found[last][0], rank, last) for rank, last in enumerate(order))
    cost, _, last = min(entries)
    letters = []
    for table in reversed(parts):
        last, own = table[last]
        letters.append(own)
    return cost, "".join(reversed(letters))


def _repeated(said: np.ndarray) -> np.ndarray:
    """Which rows of ``said`` equal an earlier one."""
    order = np.lexsort(said.T)
    same = np.zeros(len(order), bool)
    same[order[1:]] = (said[order[1:]] == said[order[:-1]]).all(axis=1)
    return same


class _Conversation:
    """One conversation as its sorted rows come in."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.roles, self.said = conv_id, bytearray(), array("q")
        self.least = self.most = self.latest = None
        self.distinct = 0
        self.letters, self.digest, self.last, self.empty = None, hashlib.sha256(), _NOTHING, True

    def hear(self, turn: int | None, role: int, said: int, again: int) -> None:
        self.roles.append(role)
        self.said.extend((said, again))
        if turn is not None:
            self.least = turn if self.least is None else self.least
            self.distinct += turn != self.latest
            self.most = self.latest = turn

    def search(self) -> None:
        turns = np.frombuffer(bytes(self.roles), np.uint8)
        role = turns & 3
        again = _repeated(np.frombuffer(self.said, np.int64).reshape(-1, 2)) if len(turns) > 1 else np.zeros(len(turns), bool)
        blank = turns & _GONE > 0
        repeated, cut = again & ~blank, (turns & _CUT > 0) & ~blank & ~again
        pairs = role[:-1] * 4 + role[1:]
        gaps = self.most - self.least + 1 - self.distinct if self.distinct else 0
        codes = role + _GONE * (blank | again).astype(np.uint8) + _CUT * cut.astype(np.uint8)
        cost, self.audit = cheapest_repair(codes.tobytes())
        self.counts = [gaps, *(int(np.count_nonzero(x)) for x in (blank, repeated, cut, ~np.isin(pairs, _LEGAL))), cost]
        self.letters, self.roles, self.said = iter(self.audit), None, None

    def _write(self, role: str, last: int, text: str) -> None:
        self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.last, self.empty = last, False

    def insert(self) -> str | None:
        """Write the empty turns that come next; the letter of the next turn's edit."""
        while (letter := next(self.letters, None)) == "I":
            self._write(_SPEAKERS[_answer(self.last)], _answer(self.last), "")
        return letter

    def repair(self, role: str, text: str) -> None:
        if self.letters is None:
            self.search()
        letter = self.insert()
        if letter == "K":
            self._write(role, _ROLES[role[0]], text)
        elif letter == "R":
            self._write(_SPEAKERS[_answer(self.last)], _answer(self.last), text)

    def result(self) -> tuple:
        self.insert()
        return (self.conv_id, *self.counts, self.audit, self.digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields, now = [c.split() for c in RESULT.split(", ")], None
    kinds = {"long": pa.int64(), "string": pa.string()}
    for batch in chain(batches, [None]):
        done = []
        if batch is None:
            done += [now.result()] if now else []
        else:
            for conv_id, with_text, turn, code, said, again, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now is None or now.conv_id != conv_id:
                    done += [now.result()] if now else []
                    now = _Conversation(conv_id)
                if with_text:
                    now.repair(role, text)
                else:
                    now.hear(turn, code, said, again)
        columns = zip(*done, strict=True) if done else [[]] * len(fields)
        yield pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults, cheapest edits and repaired text's digest of each conversation.

    * ``gaps``: turn numbers missing between the first and the last.
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: no text,
      role and text seen before, text that doesn't end with ``.``, ``!`` or ``?``.
    * ``illegal``: neighbours other than system and user, or user and assistant.
    * ``cost``, ``audit``: of the edits; their letters are Keep, Rerole, Delete and
      Insert.
    * ``repaired_sha256``: of the turns left as lines ``role:text``.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    ending = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    first = F.left("role", F.lit(1))
    code = sum((F.when(first == name, number).otherwise(0) for name, number in _ROLES.items()), F.lit(0))
    code += F.when(ending == "", _GONE).when(ending.isin(".", "!", "?"), 0).otherwise(_CUT)
    rows = rows.select("*", code.alias("code"), F.xxhash64("role", "text").alias("said"), F.xxhash64("text", F.lit(1), "role").alias("again"))
    twice = rows.select("conv_id", F.explode(F.array(F.lit(0), F.lit(1))).alias("with_text"), "turn", "code", "said", "again", "role", "text")
    order = ["conv_id", "with_text", "turn", "role", "said", "again"]
    return (
        twice.withColumn("text", F.when(F.col("with_text") == 1, F.col("text")))
        .repartition("conv_id").sortWithinPartitions(*order).mapInArrow(_repair, RESULT)
    )
