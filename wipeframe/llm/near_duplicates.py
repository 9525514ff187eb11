"""Groups of near-copies: documents that share three quarters of their
five-word shingles, directly or through other documents.

1. Each text's distinct shingles give 128 MinHash samples.  Four samples make
   a band key; two texts that share 75 % of their shingles miss all 32 bands
   about five times in a million.  The samples are also folded into an odd
   sketch of 512 parity bits: the number of bits in which two sketches differ
   tells how many samples differ.
2. Texts with the same shingles are settled by one representative.
3. In each band every text is first paired with one text only, which the band
   picks at random.  A large group has another pick in most bands, so its texts
   link up although few are close to any one of them.  Pairs whose sketches
   agree enough are confirmed on the full shingle sets.
4. Only bands that still hold several groups are searched for links between
   these.  There a second odd sketch, of the shingles themselves, comes within
   a hundredth of the similarity, so that hardly any pair but the true links
   leaves the join, however large a group of copies is.

Texts under five words have their whole word sequence as one shingle.  Null
texts and texts without words have no shingles and stay alone.  Rows that
repeat a ``doc_id`` share its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.llm import corpus
from wipeframe.llm.text import NON_SPACE, batch_step, column, mix, runs, slices, words
from wipeframe.operators.components import connected_components
from wipeframe.session import staged

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 75
BANDS, BAND_SIZE = 32, 4
SAMPLES = BANDS * BAND_SIZE
SKETCH_BITS = 512
#: Estimates below this similarity rule a pair out: five standard errors under 0.75.
SURELY_LESS = 0.5
SET_BITS = 4096
#: The same for sketches of whole shingle sets, which are that precise up to SET_SIZE.
SURELY_LESS_OF_SETS = 0.71
SET_SIZE = 2000
#: Ids of so many pairs, of 16 bytes each, are broadcast.
FEW_PAIRS = 500_000
_FACTORS = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)

SKETCHES = "doc_id long, n_shingles long, same binary, bands array<long>, sketch array<long>, parity array<long>"


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each row's distinct shingles, in order of row."""
    found = words(data, offsets, NON_SPACE)
    hashes, whole = runs(found.hash, found.row, SHINGLE_WORDS)
    rows, hashes = found.row[: len(hashes)][whole], hashes[whole]
    counts = np.bincount(found.row, minlength=len(offsets) - 1)
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == n)
        first = (np.cumsum(counts) - counts)[short]
        values = np.full(len(short), n, np.uint64)
        for k in range(n):
            values = mix(values + found.hash[first + k])
        rows, hashes = np.append(rows, short), np.append(hashes, values)
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]


@batch_step
def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column(batch["text"])
        for row, some, at in slices(data, offsets):
            docs = batch["doc_id"].slice(row, len(at) - 1)
            rows, hashes = shingles(some, at)
            counts = np.bincount(rows, minlength=len(docs))
            filled = np.flatnonzero(counts)
            starts = (np.cumsum(counts) - counts)[filled]
            samples = np.zeros((SAMPLES, len(filled)), np.uint64)
            same = np.zeros((len(docs), 2), np.uint64)
            if len(filled):
                for k, factor in enumerate(_FACTORS):
                    samples[k] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), starts)
                same[filled, 0] = np.add.reduceat(mix(hashes), starts)
                same[filled, 1] = np.add.reduceat(mix(~hashes), starts)
            keys = np.arange(1, BANDS + 1, dtype=np.uint64)[:, None] * np.ones(len(filled), np.uint64)
            for k in range(BAND_SIZE):
                keys = mix(keys + samples[k::BAND_SIZE])
            numbered = mix(samples + (np.arange(SAMPLES, dtype=np.uint64)[:, None] << np.uint64(32)))
            sketches = _parity(numbered, np.arange(len(filled)), len(filled), SKETCH_BITS)
            sets = _parity(hashes, np.repeat(np.arange(len(filled)), counts[filled]), len(filled), SET_BITS)
            yield pa.RecordBatch.from_arrays(
                [
                    docs,
                    pa.array(counts.astype(np.int64)),
                    pa.array([x.tobytes() for x in same], pa.binary()),
                    _lists(keys.T.astype(np.uint64).view(np.int64) if len(filled) else keys.T.astype(np.int64), filled, len(docs), BANDS),
                    _lists(sketches, filled, len(docs), SKETCH_BITS // 64),
                    _lists(sets, filled, len(docs), SET_BITS // 64),
                ],
                names=[f.split()[0] for f in SKETCHES.split(", ")],
            )


def _parity(values: np.ndarray, owner: np.ndarray, size: int, bits: int) -> np.ndarray:
    """An odd sketch for each owner: every value flips one of its bits."""
    flips = np.bincount((owner * bits + (values % np.uint64(bits)).astype(np.int64)).ravel(), minlength=size * bits)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, bits), axis=1).view(np.int64)


def _lists(values: np.ndarray, filled: np.ndarray, size: int, width: int) -> pa.Array:
    """A list for each filled row, an empty one for the others."""
    sizes = np.zeros(size + 1, np.int32)
    sizes[filled + 1] = width
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes, dtype=np.int32)), pa.array(np.ascontiguousarray(values).ravel()))


def flipped(a: Column, b: Column, bits: int) -> Column:
    """How many values only one of two odd sketches holds, estimated from the
    bits in which they differ."""
    apart = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return _flips(F.aggregate(apart, F.lit(0), lambda total, n: total + n), bits)


def _flips(differ: Column, bits: int) -> Column:
    return -bits / 2 * F.log(F.greatest(1 - 2 * differ / bits, F.lit(1e-9)))


def sketch_similarity(a: Column, b: Column) -> Column:
    """The share of MinHash samples, and so of shingles, that two texts have in common."""
    differ = sum((F.bit_count(a[k].bitwiseXOR(b[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    return 1 - _flips(differ, SKETCH_BITS) / (2 * SAMPLES)


def may_link(a: str, b: str) -> Column:
    """Whether the sizes and sketches of two texts leave a link between them
    possible.  The short tests come first, so that few pairs need the long sketch."""
    sizes = F.col(f"n_shingles_{a}"), F.col(f"n_shingles_{b}")
    both = sizes[0] + sizes[1]
    apart = flipped(F.col(f"parity_{a}"), F.col(f"parity_{b}"), SET_BITS)
    level = 100 * F.least(*sizes) >= SIMILAR_PERCENT * F.greatest(*sizes)
    rough = sketch_similarity(F.col(f"sketch_{a}"), F.col(f"sketch_{b}")) >= SURELY_LESS
    return F.when(level & rough, (both > 2 * SET_SIZE) | ((both - apart) / (both + apart) >= SURELY_LESS_OF_SETS)).otherwise(False)


@batch_step
def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full shingle sets are similar enough."""
    for batch in batches:
        for k in range(0, batch.num_rows, 256):
            some = batch.slice(k, 256)
            sets = [shingles(*column(some[c])) for c in ("text_a", "text_b")]
            sizes = [np.bincount(rows, minlength=some.num_rows) for rows, _ in sets]
            rows, hashes = (np.concatenate(x) for x in zip(*sets, strict=True))
            order = np.argsort(hashes)
            order = order[np.argsort(rows[order], kind="stable")]
            rows, hashes = rows[order], hashes[order]
            twice = (rows[1:] == rows[:-1]) & (hashes[1:] == hashes[:-1])
            shared = np.bincount(rows[1:][twice], minlength=some.num_rows)
            similar = 100 * shared >= SIMILAR_PERCENT * (sizes[0] + sizes[1] - shared)
            yield some.select(["a", "b"]).filter(pa.array(similar))


def confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are near-copies.  Only texts that are in a
    pair are shuffled; their ids are broadcast if there are few pairs."""
    pairs = staged(pairs)
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    paired = texts.join(F.broadcast(ids) if pairs.count() <= FEW_PAIRS else ids, "doc_id", "left_semi")
    left = paired.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    right = paired.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(_confirm, "a long, b long")


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of each document."""
    texts = docs.select("doc_id", "text")
    sketched = staged(texts.mapInArrow(_sketch, SKETCHES))
    one = sketched.where("n_shingles > 0").groupBy("same").agg(F.min_by(F.struct("doc_id", "bands", "n_shingles", "sketch", "parity"), "doc_id").alias("one")).select("same", "one.*")
    one = staged(one)
    bands = one.select("doc_id", F.explode("bands").alias("band"))
    sketches = one.select("doc_id", "sketch")

    def likely(pairs: DataFrame) -> DataFrame:
        a, b = (sketches.select(F.col("doc_id").alias(n), F.col("sketch").alias(f"sketch_{n}")) for n in "ab")
        close = sketch_similarity(F.col("sketch_a"), F.col("sketch_b")) >= SURELY_LESS
        return pairs.distinct().join(a, "a").join(b, "b").where(close).select("a", "b")

    picked = bands.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("band", "doc_id")).alias("picked"), F.count("*").alias("n")).where("n > 1")
    to_picked = picked.join(bands, "band").where("picked != doc_id").select(F.least("picked", "doc_id").alias("a"), F.greatest("picked", "doc_id").alias("b"))
    links = staged(confirmed(likely(to_picked), texts))
    groups = connected_components(links, "a", "b")

    placed = bands.join(groups, bands.doc_id == groups.id, "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    members = staged(placed.join(mixed, "band")).join(one.drop("same"), "doc_id")
    a, b = (members.select("band", *(F.col(c).alias(f"{c}_{n}") for c in ("doc_id", "component", "n_shingles", "sketch", "parity", "bands"))) for n in "ab")
    between = a.join(b, "band").where(F.col("component_a") < F.col("component_b")).where(may_link("a", "b") & (F.array_intersect("bands_a", "bands_b")[0] == F.col("band")))
    more = confirmed(between.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct(), texts)
    groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more), "a", "b")

    of_set = one.join(groups, one.doc_id == groups.id, "left").select("same", F.coalesce("component", "doc_id").alias("component"))
    return (
        sketched.select("doc_id", "n_shingles", "same").join(of_set, "same", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near-copies of each other, and the one to keep."""
    return near_duplicate_groups(corpus.documents(spark, tables_dir))
