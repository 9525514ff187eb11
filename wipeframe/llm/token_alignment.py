"""How the tokens of two tokenizers correspond, counted over a corpus.

Where tokens of both end at the same byte, a text is cut into groups; every token of
one tokenizer is linked with every token of the other in its group.  A pair of ids
counts in how many documents it is linked.

1. Each task encodes its documents and counts its distinct pairs.
2. The distinct pairs get a minimal perfect hash function.  Counts become dense
   vectors indexed by it, which are added up in a tree, ``FAN`` at a time.  The
   pairs are kept by hash as well, to verify what is looked up.
3. A second pass aligns the documents again and looks up their pairs.  The counts
   are sent to every task.  They can't outgrow the two vocabularies' product; beyond
   ``TABLE_PAIRS`` they are sent in parts, with a pass for each.

Neither tokenizer joins a space to what stands before it, so texts are cut there and
each distinct word of some megabytes is encoded and aligned once.

Null and empty texts have no tokens, nor have texts that either tokenizer doesn't
give back exactly.  Rows that repeat a ``doc_id`` count as documents of their own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.llm import corpus
from wipeframe.llm.perfect_hash import PerfectHash
from wipeframe.llm.pieces import MODEL, SPACE, Pieces
from wipeframe.llm.text import RangeHasher, column, slices
from wipeframe.llm.token_counts import SPLIT
from wipeframe.session import staged

VOCABULARY = "byte_bpe_50k.json"
SLICE_BYTES = 8 << 20
#: Pairs are counted in so many parts, each with all pairs of its first ids.
PARTS = 16
#: Vectors that are added up at a time.
FAN = 64
#: Pairs of which each task holds the counts, 13 bytes a pair.
TABLE_PAIRS = 1 << 24
_ENCODED_BYTES = 1 << 16
_COUNTS = "part int, nth long, pairs binary, counts binary"
_SUMS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

#: Bytes that white space can end with.
_AFTER_SPACE = np.zeros(256, bool)
_AFTER_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), *range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF]] = True


def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """The tokens of a byte-level vocabulary file and their ids.  Such files write
    bytes that don't print as the characters from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}
    content = json.loads(vocabulary)
    special = {t["content"] for t in content["added_tokens"]}
    return {bytes(byte[c] for c in token): k for token, k in content["model"]["vocab"].items() if token not in special}


class Tokenizer(NamedTuple):
    encode: Callable[[str], list[int]]
    tokens: list[bytes]
    widths: np.ndarray


def byte_tokenizer(vocabulary: bytes) -> Tokenizer:
    ranks = read_ranks(vocabulary)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, k in ranks.items():
        tokens[k] = token
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(encoding.encode_ordinary, tokens, np.array([len(t) for t in tokens]))


def piece_tokenizer(model: bytes) -> Tokenizer:
    """Encodes texts that begin with the space that the model itself would add."""
    pieces, library = Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    alone = [library.piece_to_id(SPACE)]
    return Tokenizer(lambda text: library.encode(text[1:]) if len(text) > 1 else alone, pieces.bytes, pieces.widths)


class Words(NamedTuple):
    """The words of some texts: each text's own ones (``which``, from ``begins``), and
    the distinct ones with their tokens.  ``good`` tells the texts with tokens."""

    good: np.ndarray
    begins: np.ndarray
    which: np.ndarray
    a: np.ndarray
    b: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray


def _encode(words: list[bytes], tokenizer: Tokenizer) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of all words one after another, and how many each word has; -1 if
    they don't give back the word."""
    ids, counts, k = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    while k < len(words):
        end, size = k, 0
        while end < len(words) and size < _ENCODED_BYTES:
            size, end = size + len(words[end]), end + 1
            if _AFTER_SPACE[words[end - 1][-1]]:
                break  # the next word's space could join this one's
        parts, k = [words[k:end]], end
        while parts:
            part = parts.pop()
            text = b"".join(part)
            found = tokenizer.encode(text.decode())
            if b"".join(map(tokenizer.tokens.__getitem__, found)) == text:
                ids.append(np.array(found, np.int64))
                last = np.searchsorted(np.cumsum(tokenizer.widths[found]), np.cumsum([len(w) for w in part]), "right")
                counts.append(np.diff(last, prepend=0))
            elif len(part) > 1:
                parts += [part[len(part) // 2 :], part[: len(part) // 2]]
            else:
                counts.append(np.array([-1]))
    return np.concatenate(ids), np.concatenate(counts)


def _words(texts: pa.Array, a: Tokenizer, b: Tokenizer) -> Words:
    texts = texts.fill_null("")
    data, offsets = column(pc.if_else(pc.not_equal(texts, ""), pc.binary_join_element_wise("", texts, " "), texts))
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(first[:-1] | (data == 0x20) & ~_AFTER_SPACE[np.append(np.uint8(0x20), data[:-1])[: len(data)]])
    begins = np.searchsorted(starts, offsets)
    hashes = np.zeros(len(starts), np.uint64)
    for row, some, at in slices(data, np.append(starts, len(data))) if len(starts) else ():
        hashes[row : row + len(at) - 1] = RangeHasher(some)(at[:-1], at[1:])
    _, example, which = np.unique(hashes, return_index=True, return_inverse=True)
    ends, raw = np.append(starts[1:], len(data)), data.tobytes()
    distinct = [raw[x:y] for x, y in zip(starts[example].tolist(), ends[example].tolist(), strict=True)]
    (ids_a, n_a), (ids_b, n_b) = (_encode(distinct, t) for t in (a, b))
    known = (n_a >= 0) & (n_b >= 0)
    ids_a, ids_b = (ids[np.repeat(known, np.maximum(n, 0))] for ids, n in ((ids_a, n_a), (ids_b, n_b)))
    unknown = np.append(0, np.cumsum(~known[which]))
    good = (np.diff(begins) > 0) & (np.diff(unknown[begins]) == 0)
    return Words(good, begins, which, ids_a, ids_b, np.where(known, n_a, 0), np.where(known, n_b, 0))


class Links(NamedTuple):
    """The distinct pairs in each group of each distinct word, in order of word."""

    pair: np.ndarray
    times: np.ndarray
    word: np.ndarray
    group_a: np.ndarray
    group_b: np.ndarray
    n_groups: np.ndarray


def _spread(start: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the ranges that begin at ``start``."""
    return np.repeat(start - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())


def _links(words: Words, a: Tokenizer, b: Tokenizer) -> Links:
    ends_a, ends_b = np.cumsum(a.widths[words.a]), np.cumsum(b.widths[words.b])
    common = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a, group_b = np.searchsorted(common, ends_a), np.searchsorted(common, ends_b)
    groups = np.append(0, group_a + 1)[np.cumsum(words.n_a)]
    n_groups = np.diff(groups, prepend=0)
    own, times_a = np.unique(group_a << 16 | words.a, return_counts=True)
    other, times_b = np.unique(group_b << 16 | words.b, return_counts=True)
    size = np.bincount(other >> 16, minlength=len(common))
    with_b = _spread((np.cumsum(size) - size)[own >> 16], size[own >> 16])
    of_a = np.repeat(np.arange(len(own)), size[own >> 16])
    word = np.repeat(np.arange(len(n_groups)), n_groups)[own[of_a] >> 16]
    return Links((own[of_a] & 0xFFFF) << 16 | other[with_b] & 0xFFFF, times_a[of_a] * times_b[with_b], word, group_a, group_b, n_groups)


def _added(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    pairs, at = np.unique(np.concatenate(keys), return_inverse=True)
    return pairs, np.bincount(at, np.concatenate(counts), len(pairs)).astype(np.int64)


def _documents_with(words: Words, links: Links) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of some texts, and how many of the texts hold each."""
    row = np.repeat(np.arange(len(words.good)), np.diff(words.begins))
    size = len(words.n_a)
    held = np.unique(row[words.good[row]] * size + words.which[words.good[row]])
    pairs, number = np.unique(links.pair, return_inverse=True)
    begins = np.searchsorted(links.word, np.arange(size + 1))
    lengths = np.diff(begins)[held % size]
    once = np.unique(np.repeat(held // size, lengths) * len(pairs) + number[_spread(begins[held % size], lengths)])
    counts = np.bincount(once % len(pairs), minlength=len(pairs)) if len(once) else np.zeros(len(pairs), np.int64)
    return pairs[counts > 0], counts[counts > 0]


def _count(vocabulary: bytes, model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_tokenizer(vocabulary), piece_tokenizer(model)
        pairs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for row, _, at in slices(*column(batch["text"]), SLICE_BYTES):
                words = _words(batch["text"].slice(row, len(at) - 1), a, b)
                more = _documents_with(words, _links(words, a, b))
                pairs, counts = _added([pairs, more[0]], [counts, more[1]])
        part, nth = (pairs >> 16) % PARTS, TaskContext.get().partitionId()
        rows = [(p, nth, pairs[part == p].astype(np.uint32).tobytes(), counts[part == p].tobytes()) for p in np.unique(part).tolist()]
        yield from _packed(_COUNTS, rows).to_batches()

    return run


def _packed(schema: str, rows: list[tuple]) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for c, (name, kind) in zip(columns, fields, strict=True)})


def _arrays(table: pa.Table, name: str, kind) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in table[name]]


def _up_the_tree(rows: DataFrame, add, depth: int) -> DataFrame:
    """Put ``FAN`` rows of a part together at a time, until each part has one."""
    for _ in range(depth):
        rows = rows.withColumn("nth", F.expr(f"nth div {FAN}")).groupBy("part", "nth").applyInArrow(add, _COUNTS)
    return rows


def _united(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    pairs = np.unique(np.concatenate(_arrays(rows, "pairs", np.uint32)))
    return _packed(_COUNTS, [(*(k.as_py() for k in key), pairs.tobytes(), b"")])


def _hashed(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """The hash function of a part: sizes of its levels and their bits."""
    function = PerfectHash.of(np.concatenate(_arrays(rows, "pairs", np.uint32)))
    return _packed(_COUNTS, [(key[0].as_py(), 0, function.sizes.tobytes(), function.words.tobytes())])


def _dense(functions):
    """Add up counts in vectors indexed by hash; pairs are kept in the same order."""

    def add(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        function = functions.value[key[0].as_py()]
        size = int(np.bitwise_count(function.words).sum())
        pairs, total = np.zeros(size, np.uint32), np.zeros(size, np.int64)
        for own, counts in zip(_arrays(rows, "pairs", np.uint32), _arrays(rows, "counts", np.int64), strict=True):
            held = counts > 0
            at = function(own[held])
            pairs[at] = own[held]
            total[at] += counts[held]
        return _packed(_COUNTS, [(*(k.as_py() for k in key), pairs.tobytes(), total.tobytes())])

    return add


class Counts:
    """The pairs of some parts with their counts, and whether a pair is its first
    id's most frequent one."""

    def __init__(self, parts: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]]):
        self.parts = {}
        for part, (function, pairs, counts) in parts.items():
            most = np.zeros(1 << 16, np.int64)
            np.maximum.at(most, pairs >> 16, counts)
            self.parts[part] = function, pairs, counts, counts == most[pairs >> 16]

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each pair, 0 for unknown ones, and whether it is a best one."""
        found, best, part = np.zeros(len(keys), np.int64), np.zeros(len(keys), bool), (keys >> 16) % PARTS
        for p, (function, pairs, counts, most) in self.parts.items():
            own = np.flatnonzero(part == p)
            slots = function(keys[own])
            known = (slots >= 0) & (pairs[slots] == keys[own])
            found[own[known]], best[own[known]] = counts[slots[known]], most[slots[known]]
        return found, best


def _written(words: Words, links: Links) -> list[bytes]:
    """The groups of each distinct word: ids of both tokenizers in order."""
    ids = np.concatenate([words.a, words.b])
    group = np.concatenate([links.group_a, links.group_b])
    second = np.arange(len(ids)) >= len(words.a)
    order = np.argsort(group * 2 + second, kind="stable")
    ids, group, second = ids[order], group[order], second[order]
    digits = 1 + (ids >= 10) + (ids >= 100) + (ids >= 1000) + (ids >= 10000)
    ends = np.cumsum(digits + 1)
    text = np.zeros(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(5):
        long = digits > k
        text[ends[long] - 2 - k] = 0x30 + ids[long] // 10**k % 10
    text[ends - 1] = np.where(np.diff(group, append=-1) != 0, ord(";"), np.where(np.diff(second, append=False), ord("|"), ord(",")))
    borders = np.append(0, ends)[np.append(0, np.cumsum(words.n_a + words.n_b))].tolist()
    raw = text.tobytes()
    return [raw[x : max(x, y - 1)] for x, y in zip(borders[:-1], borders[1:], strict=True)]


def _look_up(vocabulary: bytes, model: bytes, table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_tokenizer(vocabulary), piece_tokenizer(model)
        for batch in batches:
            for row, _, at in slices(*column(batch["text"]), SLICE_BYTES):
                words = _words(batch["text"].slice(row, len(at) - 1), a, b)
                links = _links(words, a, b)
                pairs, number = np.unique(links.pair, return_inverse=True)
                counts, best = (x[number] * links.times for x in table.value.look_up(pairs))
                of_word = lambda x: np.diff(np.append(0, np.cumsum(x))[np.searchsorted(links.word, np.arange(len(words.n_a) + 1))])
                sums = []
                for value in (words.n_a, words.n_b, links.n_groups, of_word(links.times), of_word(best), of_word(counts)):
                    total = np.append(0, np.cumsum(value[words.which]))[words.begins]
                    sums.append(pa.array(np.where(words.good, np.diff(total), 0)))
                written, hashes = _written(words, links), []
                for good, x, y in zip(words.good.tolist(), words.begins[:-1].tolist(), words.begins[1:].tolist(), strict=True):
                    groups = map(written.__getitem__, words.which[x:y].tolist())
                    hashes.append(hashlib.sha256(b";".join(groups)).hexdigest() if good else "")
                own = (batch[c].slice(row, len(at) - 1) for c in ("nth", "doc_id"))
                yield pa.RecordBatch.from_arrays([*own, *sums, pa.array(hashes, pa.string())], names=["nth", *(f.split()[0] for f in _SUMS.split(", "))])

    return run


def aligned_tokens(docs: DataFrame, vocabulary: bytes, model: bytes, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """Tokens, groups and links of each text under both tokenizers; how many links are
    their first id's most frequent pair, and the sum of the pairs' counts."""
    spark, texts = docs.sparkSession, docs.select("doc_id", "text")
    counted = staged(texts.mapInArrow(_count(vocabulary, model), _COUNTS))
    tasks, depth = (counted.agg(F.max("nth")).first()[0] or 0) + 1, 1
    while FAN**depth < tasks:
        depth += 1
    functions = _up_the_tree(counted, _united, depth).groupBy("part").applyInArrow(_hashed, _COUNTS).toArrow().to_pylist()
    functions = {r["part"]: PerfectHash(np.frombuffer(r["pairs"], np.int64), np.frombuffer(r["counts"], np.uint64)) for r in functions}
    sums = staged(_up_the_tree(counted, _dense(spark.sparkContext.broadcast(functions)), depth))
    tables = _tables({r.part: r.n for r in sums.select("part", (F.octet_length("pairs") / 4).alias("n")).collect()}, table_pairs)
    texts = texts.withColumn("nth", F.monotonically_increasing_id())
    if len(tables) > 1:
        texts = staged(texts)
    found = []
    for parts in tables:
        rows = sums.where(F.col("part").isin(parts)).toArrow().to_pylist()
        counts = Counts({r["part"]: (functions[r["part"]], np.frombuffer(r["pairs"], np.uint32), np.frombuffer(r["counts"], np.int64)) for r in rows})
        found.append(texts.mapInArrow(_look_up(vocabulary, model, spark.sparkContext.broadcast(counts)), f"nth long, {_SUMS}"))
    if len(found) > 1:
        same = [c for c in found[0].columns if c not in ("n_best", "count_sum")]
        found = [reduce(DataFrame.unionByName, found).groupBy(*same).agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))]
    return found[0].select(*(f.split()[0] for f in _SUMS.split(", ")))


def _tables(sizes: dict[int, float], most: int) -> list[list[int]]:
    """Parts whose pairs fit into one table; a part larger than that has its own."""
    tables, free = [[]], most
    for part, size in sorted(sizes.items()):
        if size > free and tables[-1]:
            tables.append([])
            free = most
        tables[-1].append(part)
        free -= size
    return tables


def token_alignment(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well two tokenizers agree on each document."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY), "rb") as vocabulary, open(os.path.join(folder, MODEL), "rb") as model:
        return aligned_tokens(corpus.documents(spark, tables_dir), vocabulary.read(), model.read())
