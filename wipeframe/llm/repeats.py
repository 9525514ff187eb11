"""Removal of long passages that an earlier document already holds.

A byte goes if any 50-byte string over it also starts in a document with a
smaller ``doc_id``.  The search refines buckets of text positions, as suffix
arrays are built with bucket pointers:

1. Positions are bucketed by the 16 bytes that follow.  An identifier of 16
   bytes comes from the identifiers of 8 bytes at the position and 8 further
   on; those of 32 and 50 bytes reuse them in turn.  Of the 35 positions at
   which a 50-byte string can hold 16 bytes, the one with the smallest
   identifier stands for the string, so equal strings always share a bucket
   and neighbouring strings mostly share one position.
2. Each block of documents sends the distinct stretches of its positions to
   the bucket's range.  Equal stretches are settled there at once.  Buckets
   with one stretch hold no further repeats and are dropped.
3. What is left, mainly the edges of repeated passages, is refined to
   identifiers of whole 50-byte strings.

Null texts count as empty.  Texts under 50 bytes lose nothing.  Rows that
repeat a ``doc_id`` count as one document and don't remove each other's bytes.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wipeframe.llm import corpus
from wipeframe.llm.text import RangeHasher, column, group_step, mix, packed, slices

LENGTH = 50
GRAM = 16
SPAN = LENGTH - GRAM + 1
BLOCK_BYTES = 8 << 20

REQUEST = "range int, block int, buckets binary, stretches binary, first_docs binary"
ANSWER = "block int, range int, kind int, found binary"
REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
EDGES = "range int, block int, keys binary, docs binary, lengths binary, texts binary"


def refine(near: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of longer strings from those at each position and ``step`` on."""
    size = max(0, len(near) - step)
    return mix(near[:size] * np.uint64(0xD1342543DE82EF95) + near[step:])


def gram_buckets(data: np.ndarray) -> np.ndarray:
    """The bucket of the 16 bytes at each position."""
    if len(data) < GRAM:
        return np.zeros(0, np.uint64)
    eight = np.ndarray(len(data) - 7, "<u8", np.ascontiguousarray(data), strides=(1,)).astype(np.uint64)
    return refine(eight, 8)


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size, have = len(values) - width + 1, 1
    while 2 * have <= width:
        values = np.minimum(values[:-have], values[have:])
        have *= 2
    return np.minimum(values[:size], values[width - have : width - have + size])


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of 50-byte strings with one bucket: row, first start, number of
    starts (35 at most), bucket, and an identifier of all bytes they cover."""
    parts = []
    for row, some, at in slices(data, offsets):
        if len(some) < LENGTH:
            continue
        bucket = mix(sliding_min(gram_buckets(some), SPAN))  # minima are small; mixed, they fill all ranges evenly
        rows = np.repeat(np.arange(len(at) - 1), np.diff(at))[: len(bucket)]
        valid = np.arange(len(bucket)) + LENGTH <= at[rows + 1]
        new = np.ones(len(bucket), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (rows[1:] != rows[:-1]) | (valid[1:] != valid[:-1])
        start = np.flatnonzero(new)
        count = np.diff(np.append(start, len(bucket)))
        keep = valid[start]
        start, count = start[keep], count[keep]
        pieces = -(-count // SPAN)
        if len(pieces) and pieces.max() > 1:  # the text repeats itself
            nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start, count = np.repeat(start, pieces) + nth * SPAN, np.repeat(count, pieces) - nth * SPAN
            count = np.minimum(count, SPAN)
        covered = RangeHasher(some)(start, start + count + LENGTH - 1)
        parts.append((rows[start] + row, start + offsets[row], count, bucket[start], covered))
    if not parts:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.int64, np.uint64, np.uint64))
    return tuple(map(np.concatenate, zip(*parts, strict=True)))


class Block:
    """The texts of a block by ``doc_id``, with its distinct stretches in order."""

    def __init__(self, table: pa.Table):
        self.table = table = table.sort_by("doc_id")
        self.docs = table["doc_id"].to_numpy()
        self.data, self.offsets = column(table["text"])
        row, self.start, self.count, bucket, covered = stretches(self.data, self.offsets)
        self.doc = self.docs[row]
        order = np.lexsort((self.doc, covered, bucket))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(bucket[order]) != 0) | (np.diff(covered[order]) != 0)
        self.first = order[new]  # the first document's stretch of each distinct one
        self.which = np.empty(len(order), np.int64)
        self.which[order] = np.cumsum(new) - 1
        self.bucket, self.covered = bucket[self.first], covered[self.first]

    def every_start(self, which: np.ndarray, nth: np.ndarray) -> np.ndarray:
        """Where the first document with some distinct stretches has their
        ``nth`` string; it may hold a stretch more than once."""
        own = np.flatnonzero(self.doc == self.doc[self.first][self.which])
        own = own[np.argsort(self.which[own], kind="stable")]
        begin, end = (np.searchsorted(self.which[own], which, side) for side in ("left", "right"))
        return self.start[own[_spread(begin, end - begin)]] + np.repeat(nth, end - begin)


def _ranges(bucket: np.ndarray, ranges: int) -> np.ndarray:
    """Where each range begins and ends in sorted buckets."""
    edges = [(k << 64) // ranges for k in range(1, ranges)]
    return np.concatenate([[0], np.searchsorted(bucket, np.array(edges, np.uint64)), [len(bucket)]]).astype(np.int64)


def _requests(ranges: int):
    @group_step
    def send(key: tuple[pa.Scalar, ...], texts: pa.Table) -> pa.Table:
        block, rows = Block(texts), []
        cuts = _ranges(block.bucket, ranges)
        docs = block.doc[block.first]
        for k in np.flatnonzero(np.diff(cuts)):
            part = slice(cuts[k], cuts[k + 1])
            rows.append((k, key[0].as_py(), block.bucket[part].tobytes(), block.covered[part].tobytes(), docs[part].tobytes()))
        return packed(REQUEST, rows)

    return send


def _joined(rows: list, name: str, kind) -> np.ndarray:
    return np.frombuffer(b"".join(r[name] for r in rows), kind)


WHOLE, EDGE, STRING = 0, 1, 2


@group_step
def _settle(key: tuple[pa.Scalar, ...], requests: pa.Table) -> pa.Table:
    """For each block: its stretches that an earlier document holds, and those
    held first by it that share their bucket with other stretches."""
    rows, out = requests.to_pylist(), []
    bucket, covered, doc = (_joined(rows, n, t) for n, t in (("buckets", np.uint64), ("stretches", np.uint64), ("first_docs", np.int64)))
    sizes = [len(r["buckets"]) // 8 for r in rows]
    begins = np.cumsum([0, *sizes])
    order = np.lexsort((doc, covered, bucket))
    b, c = bucket[order], covered[order]
    new_bucket = np.ones(len(order), bool)
    new_bucket[1:] = b[1:] != b[:-1]
    new = new_bucket.copy()
    new[1:] |= c[1:] != c[:-1]
    first = doc[order][np.flatnonzero(new)][np.cumsum(new) - 1]
    in_bucket = np.add.reduceat(new.astype(np.int64), np.flatnonzero(new_bucket))[np.cumsum(new_bucket) - 1]
    whole, edge = np.zeros(len(order), bool), np.zeros(len(order), bool)
    whole[order] = doc[order] > first
    edge[order] = new & (in_bucket > 1)
    for k, row in enumerate(rows):
        part = slice(begins[k], begins[k + 1])
        for kind, found in ((WHOLE, whole[part]), (EDGE, edge[part])):
            if found.any():
                out.append((row["block"], key[0].as_py(), kind, np.flatnonzero(found).astype(np.int32).tobytes()))
    return packed(ANSWER, out)


def _answers(table: pa.Table, cuts: np.ndarray, kind: int) -> np.ndarray:
    """Positions in the block's distinct stretches (times 64 plus the string for STRING)."""
    parts = [
        np.frombuffer(r["found"], np.int32) + (cuts[r["range"]] if kind != STRING else 0)
        for r in table.filter(pc.field("kind") == kind).to_pylist()
    ]
    return np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)


def _edges(ranges: int):
    @group_step
    def send(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        if not answers.num_rows:
            return packed(EDGES, [])
        block, rows = Block(texts), []
        cuts = _ranges(block.bucket, ranges)
        keys = np.sort(_answers(answers, cuts, EDGE))
        at = np.searchsorted(keys, cuts)
        for k in np.flatnonzero(np.diff(at)):
            some = keys[at[k] : at[k + 1]]
            own = block.first[some]
            lengths = block.count[own] + LENGTH - 1
            text = block.data[_spread(block.start[own], lengths)]
            rows.append((k, key[0].as_py(), some.astype(np.int32).tobytes(), block.doc[own].tobytes(), lengths.astype(np.uint8).tobytes(), text.tobytes()))
        return packed(EDGES, rows)

    return send


def _spread(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``."""
    return np.repeat(start - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


@group_step
def _compare(key: tuple[pa.Scalar, ...], edges: pa.Table) -> pa.Table:
    """For each block: the 50-byte strings of its edges that an earlier document holds."""
    rows, out = edges.to_pylist(), []
    keys, doc, lengths, data = (_joined(rows, n, t) for n, t in (("keys", np.int32), ("docs", np.int64), ("lengths", np.uint8), ("texts", np.uint8)))
    counts = lengths.astype(np.int64) - LENGTH + 1
    owner = np.repeat(np.arange(len(keys), dtype=np.int32), counts)
    nth = (np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)).astype(np.uint8)
    string, check = (np.zeros(len(owner), np.uint64) for _ in range(2))
    done = 0
    for row, some, offsets in slices(data, np.append(0, np.cumsum(lengths, dtype=np.int64))):
        part = slice(done, done + int(counts[row : row + len(offsets) - 1].sum()))
        at = offsets[owner[part] - row] + nth[part]
        string[part] = refine(refine(gram_buckets(some), GRAM), LENGTH - 2 * GRAM)[at]
        check[part] = RangeHasher(some)(at, at + LENGTH)
        done = part.stop
    order = np.argsort(string)
    string, check = string[order], check[order]
    new = np.ones(len(order), bool)
    new[1:] = (string[1:] != string[:-1]) | (check[1:] != check[:-1])
    docs = doc[owner[order]]
    first = np.minimum.reduceat(docs, np.flatnonzero(new))[np.cumsum(new) - 1]
    gone = np.zeros(len(order), bool)
    gone[order] = docs > first
    ends = np.cumsum([0, *(len(r["keys"]) // 4 for r in rows)])
    at = np.searchsorted(owner, ends)
    for k, row in enumerate(rows):
        part = slice(at[k], at[k + 1])
        if gone[part].any():
            found = keys[owner[part]] * 64 + nth[part]
            out.append((row["block"], key[0].as_py(), STRING, found[gone[part]].tobytes()))
    return packed(ANSWER, out)


def _remove(ranges: int, finish):
    @group_step
    def cut(key: tuple[pa.Scalar, ...], texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts)
        gone = np.zeros(len(block.data) + 1, np.int32)
        # a stretch is repeated within the block if an earlier document of it has it
        starts = block.doc > block.doc[block.first][block.which]
        whole = np.zeros(len(block.first), bool)
        whole[_answers(answers, _ranges(block.bucket, ranges), WHOLE)] = True
        starts |= whole[block.which]
        found = _answers(answers, None, STRING)
        strings = block.every_start(found // 64, found % 64)
        np.add.at(gone, block.start[starts], 1)
        np.add.at(gone, block.start[starts] + block.count[starts] + LENGTH - 1, -1)
        np.add.at(gone, strings, 1)
        np.add.at(gone, strings + LENGTH, -1)
        return finish(block, np.cumsum(gone[:-1]) > 0)

    return cut


def _measured(block: Block, gone: np.ndarray) -> pa.Table:
    rows = []
    for doc, a, b in zip(block.docs, block.offsets[:-1], block.offsets[1:], strict=True):
        lost = gone[a:b]
        kept = block.data[a:b][~lost] if lost.any() else block.data[a:b]
        spans = np.count_nonzero(lost[1:] & ~lost[:-1]) + np.count_nonzero(lost[:1])
        rows.append((doc, b - a, np.count_nonzero(lost), spans, hashlib.sha256(kept.tobytes()).hexdigest()))
    return packed(REMOVED, rows)


def _cut_texts(block: Block, gone: np.ndarray) -> pa.Table:
    """The rows as they came, with what is left of their texts; characters that a
    cut has split go, and so do rows with nothing but white space left."""
    texts = block.table["text"].to_pylist()
    for k in np.unique(np.searchsorted(block.offsets, np.flatnonzero(gone), "right") - 1).tolist():
        part = slice(block.offsets[k], block.offsets[k + 1])
        texts[k] = block.data[part][~gone[part]].tobytes().decode(errors="ignore")
        texts[k] = texts[k] if texts[k].strip() else ""
    emptied = pa.array([t == "" for t in texts]) if texts else pa.array([], pa.bool_())
    cut = pc.and_(emptied, pc.greater(pc.binary_length(block.table["text"].fill_null("")), 0))
    return pa.table({"row": block.table["row"], "text": pa.array(texts, pa.string())}).filter(pc.invert(cut))


def _without(texts: DataFrame, blocks: int, finish, schema: str | StructType) -> DataFrame:
    requests = texts.groupBy("block").applyInArrow(_requests(blocks), REQUEST)
    settled = requests.groupBy("range").applyInArrow(_settle, ANSWER)
    edges = texts.groupBy("block").cogroup(settled.groupBy("block")).applyInArrow(_edges(blocks), EDGES)
    answers = settled.where(F.col("kind") == WHOLE).unionByName(edges.groupBy("range").applyInArrow(_compare, ANSWER))
    return texts.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_remove(blocks, finish), schema)


def remove_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256`` of each document."""
    blocks = corpus.block_count(docs, block_bytes)
    return _without(corpus.in_blocks(docs, blocks), blocks, _measured, REMOVED)


def without_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with their repeats cut out of ``text``.  Documents of which nothing
    is left go; those that were blank stay.  All other columns travel with the text,
    so nothing is joined back, whatever their names and however often an id occurs."""
    blocks, others = corpus.block_count(docs, block_bytes), [c for c in docs.columns if c != "text"]
    texts = corpus.in_blocks(docs, blocks, row=F.struct(*(F.col(f"`{c}`") for c in others)))
    kept = _without(texts, blocks, _cut_texts, texts.select("row", "text").schema)
    return kept.select(*(F.col("text") if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document keeps once passages of earlier documents are cut out."""
    return remove_repeats(corpus.documents(spark, tables_dir))
