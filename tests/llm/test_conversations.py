"""Repairs against an exhaustive search by rising cost.  All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

from wipeframe.llm.conversations import cheapest_repair, repaired_conversations

SCHEMA = "text string, turn long, conv_id long, audit string, role string"


def direct(turns):
    """(turn, role, text) in order: every result, by plain loops and a queue of edits."""
    faults, seen = [], set()
    for _, role, text in turns:
        kept = text.strip(" \t\n\x0b\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else "")
        seen.add((role, text))
    numbers = [t for t, *_ in turns if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:], strict=False))
    queue, known = [(0, "", 0, ())], set()
    while queue:
        cost, audit, k, out = heapq.heappop(queue)
        initials = "".join(r[:1] for r, _ in out)
        if not re.fullmatch("(s?(ua)*u?)?", initials) or (k, initials[-1:]) in known:
            continue
        known.add((k, initials[-1:]))
        if k == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            lines = "\n".join(f"{r}:{t}" for r, t in out)
            return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256(lines.encode()).hexdigest())
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", k, (*out, (role, ""))))
        if k < len(turns):
            _, role, text = turns[k]
            heapq.heappush(queue, (cost + 3, audit + "D", k + 1, out))
            if faults[k] not in ("blank", "duplicate"):
                more = faults[k] == "truncated"
                heapq.heappush(queue, (cost + more, audit + "K", k + 1, (*out, (role, text))))
                for other in ("user", "assistant"):
                    heapq.heappush(queue, (cost + 2 + more, audit + "R", k + 1, (*out, (other, text))))


def test_matches_exhaustive_search(spark):
    rng = random.Random(11)
    rows, wanted = [], {}
    sizes = [1, 2, 3, 4, 5, 6, 9, 14] * 25 + [150, 400]
    for conv, size in enumerate(sizes):
        turn, turns = rng.choice([None, 0, 3]), []
        for k in range(size):
            role = rng.choice(["user", "assistant"] * 4 + ["system", " ", "tool"]) if rng.random() < 0.5 else ["user", "assistant"][k % 2]
            text = rng.choice(["Yes.", "No!", "Why?", "", " \n", "cut off", f"Line {k}.\n", f"É{k}? ", "a:b."])
            turns.append((turn, role, text))
            turn = rng.choice([0, 7]) if turn is None and rng.random() < 0.7 else turn if turn is None else turn + rng.choice([1, 1, 1, 3])
        if None in [t for t, *_ in turns[1:]]:
            turns = [(k + 1, r, x) for k, (_, r, x) in enumerate(turns)]
        wanted[conv] = direct(turns)
        rows += [(x if x != " \n" else x, t, conv, "?", r if r != " " else None) for t, r, x in turns]
    rng.shuffle(rows)
    got = {r[0]: tuple(r[1:]) for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == wanted
    assert len({w[6] for w in wanted.values()}) > 100


def test_long_conversations_in_parts():
    """Searching a few turns at a time finds the same edits as all at once."""
    rng = random.Random(2)
    for _ in range(300):
        turns = bytes(rng.choice([1, 2, 2, 3, 3, 0, 6, 7, 10, 11]) for _ in range(rng.randint(0, 40)))
        whole = cheapest_repair(turns, 64)
        assert all(cheapest_repair(turns, part) == whole for part in (1, 2, 5, 32))


def test_odd_rows(spark):
    rows = [(None, None, None, "", None), ("Hi.", None, None, "", "user"), ("Hi.", None, None, "", "user"), ("x" * 500_000 + ".", 1, 5, "", "assistant"), ("Hi.", 0, 5, "", "user")]
    got = {r.conv_id: r for r in repaired_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[None][1:8] == (0, 1, 1, 0, 2, 8, "DKDI")
    assert got[5].audit == "KK"
    assert repaired_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
