"""Groups of texts whose SimHash fingerprints differ in few bits.

1. Every bit of a fingerprint is the majority of that bit over the hashes of the
   text's four-word shingles, repeats included.  Texts with equal fingerprints
   are settled by one of them.
2. Fingerprints are cut into blocks, two or more beyond the number of bits that
   may differ.  A close pair agrees in all blocks but that number, so for at least
   one choice of blocks it shares their bits as a key.  More fingerprints are cut
   into more blocks, so that strangers hardly ever share a key.
3. The fingerprints of a key are compared bit by bit.  A key yields a tree of links
   for each group of close ones, not all of its pairs.
4. A key with more than ``MANY`` fingerprints is left to a search that grows in
   proportion to them: two fingerprints are close if and only if some third value
   is half as far from both, so each is listed under all values that near to it.

Texts under four words have their whole word sequence as one shingle.  Null
texts and texts without words have fingerprint zero and are linked like any
other.  Rows are grouped by fingerprint alone, so rows that repeat a ``doc_id``
with another text can be in two groups.  A group is named by its smallest
``doc_id``, and by null only if none of its rows has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.llm import corpus
from wipeframe.operators.components import connected_components
from wipeframe.session import staged

SHINGLE_WORDS = 4
SEED = 42
BITS = 64
MAX_APART = 4
#: Fingerprints of one key that one task compares with each other.
MANY = 1 << 15
_FEW = 8
_AT_ONCE = 1 << 14
_LINKS = "a long, b long, choice long, key long"


def _ones(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit, from bit 0.  Eight bits at a time are added
    up in the bytes of a word, 255 hashes at most so that none overflows."""
    sums = np.zeros((8, 8), np.int64)
    for k in range(8):
        spread = (hashes >> np.uint64(k)) & np.uint64(0x0101010101010101)
        parts = np.add.reduceat(spread, np.arange(0, len(hashes), 255))
        sums[:, k] = parts.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return sums.ravel()


def fingerprint(text: str | None) -> int:
    """The fingerprint of one text, unsigned."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    more = min(SHINGLE_WORDS, len(words)) - 1
    starts, ends = np.append(0, ends + 1)[: len(words) - more].tolist(), ends[more:].tolist()
    ones = np.zeros(BITS, np.int64)
    for k in range(0, len(starts), _AT_ONCE):
        shingles = map(joined.__getitem__, map(slice, starts[k : k + _AT_ONCE], ends[k : k + _AT_ONCE]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
        ones += _ones(hashes)
    return sum(1 << k for k in np.flatnonzero(2 * ones > len(starts)).tolist())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([fingerprint(text.as_py()) for text in batch["text"]], np.uint64)
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], names=["doc_id", "print"])


def block_choices(fingerprints: int) -> list[int]:
    """The bits of every choice of blocks that must agree."""
    blocks = MAX_APART + 2
    while BITS * (blocks - MAX_APART) // blocks < min(fingerprints.bit_length(), BITS // 2):
        blocks += 1
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    bits = [(1 << b) - (1 << a) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return [sum(chosen) for chosen in combinations(bits, blocks - MAX_APART)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _close(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count((a ^ b).view(np.uint64)) <= MAX_APART


def _tree(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each group of close fingerprints."""
    links, left = [(prints[:0], prints[:0])], prints
    while len(left):
        reached, left = [left[:1]], left[1:]
        while reached and len(left):
            some = reached.pop()
            for one in some:
                close = _close(left, one)
                if close.any():
                    reached.append(left[close])
                    links.append((np.full(len(reached[-1]), one), reached[-1]))
                    left = left[~close]
    return tuple(map(np.concatenate, zip(*links, strict=True)))


def _links_of_keys(rows: np.ndarray, many: int) -> list[pa.RecordBatch]:
    """Links among fingerprints that share a key.  A key with more than ``many``
    of them comes back as it is, without links."""
    choice, key, prints = rows
    starts = np.flatnonzero(np.append(True, (np.diff(choice) != 0) | (np.diff(key) != 0)))[: len(key)]
    sizes = np.diff(np.append(starts, len(key)))
    owner, links = np.repeat(np.arange(len(starts)), sizes), []
    few = sizes[owner] <= _FEW
    for step in range(1, _FEW):
        first = np.flatnonzero(few[:-step] & (owner[:-step] == owner[step:])) if step < len(key) else starts[:0]
        first = first[_close(prints[first], prints[first + step])]
        links.append((prints[first], prints[first + step]))
    for k in np.flatnonzero((sizes > _FEW) & (sizes <= many)):
        links.append(_tree(prints[starts[k] : starts[k] + sizes[k]]))
    full = starts[sizes > many]
    a, b = (np.concatenate(x) for x in zip(*links, strict=True))
    none = [pa.nulls(len(full), pa.int64()), pa.nulls(len(a), pa.int64())]
    return pa.table({
        "a": pa.chunked_array([pa.array(a), none[0]]),
        "b": pa.chunked_array([pa.array(b), none[0]]),
        "choice": pa.chunked_array([none[1], pa.array(choice[full])]),
        "key": pa.chunked_array([none[1], pa.array(key[full])]),
    }).combine_chunks().to_batches(1 << 30)


def _compare(many: int):
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rest = np.concatenate([rest, [batch[n].to_numpy() for n in ("choice", "key", "print")]], axis=1)
            begun = (rest[:2] == rest[:2, -1:]).all(axis=0)
            yield from _links_of_keys(rest[:, ~begun], many)
            rest = rest[:, begun][:, : many + 1]
        yield from _links_of_keys(rest, many)

    return links


def _near_values(choices: list[int], reach: int) -> list[tuple[int, int]]:
    """For each choice of blocks: what to flip in the other bits, up to ``reach`` of them."""
    free = [[1 << k for k in range(BITS) if not mask >> k & 1] for mask in choices]
    return [(n, _signed(sum(bits))) for n, own in enumerate(free) for size in range(reach + 1) for bits in combinations(own, size)]


def close_links(prints: DataFrame, many: int = MANY) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints (distinct, in ``print``) with
    ``MAX_APART`` differing bits or fewer, directly or through others."""
    choices = block_choices(prints.count())
    masks = F.array(*(F.lit(_signed(mask)) for mask in choices))
    keys = prints.select("print", F.posexplode(masks).alias("choice", "mask"))
    keys = keys.select(F.col("choice").cast("long").alias("choice"), F.col("print").bitwiseAND(F.col("mask")).alias("key"), "print")
    found = staged(keys.repartition("choice", "key").sortWithinPartitions("choice", "key").mapInArrow(_compare(many), _LINKS))
    links, full = found.where("a is not null").select("a", "b"), found.where("a is null").select("choice", "key")
    if full.isEmpty():
        return links
    flips = prints.sparkSession.createDataFrame(_near_values(choices, MAX_APART // 2), "choice long, flip long")
    near = keys.join(full, ["choice", "key"], "left_semi").join(F.broadcast(flips), "choice").select("print", F.col("print").bitwiseXOR(F.col("flip")).alias("value"))
    around = near.groupBy("value").agg(F.collect_set("print").alias("all")).where(F.size("all") > 1)  # no more than there are flips
    return links.unionByName(around.select(F.array_min("all").alias("a"), F.explode("all").alias("b")).where("a != b").distinct())


def close_fingerprint_groups(docs: DataFrame, many: int = MANY) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of each document."""
    printed = staged(docs.select("doc_id", "text").mapInArrow(_fingerprints, "doc_id long, print long"))
    one = staged(printed.groupBy("print").agg(F.min("doc_id").alias("first")))
    linked = connected_components(close_links(one.select("print"), many), "a", "b")
    one = one.join(linked, one.print == linked.id, "left").select("print", "first", "component")
    names = one.where("component is not null").groupBy("component").agg(F.min("first").alias("name"))
    named = one.join(names, "component", "left").select("print", F.coalesce("name", "first").alias("component_id"))
    return printed.join(named, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def close_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that say nearly the same, by fingerprint."""
    return close_fingerprint_groups(corpus.documents(spark, tables_dir))
