"""Fingerprints whose difference follows the edit distance of the texts.

A shared random walk reads each text: at every step it writes the character it
stands on, and a random bit for that step and character says whether it moves
on.  After an insertion or deletion two walks drift back into step by chance,
so a few edits change few of the written characters: edit distance has become
Hamming distance.  Each text has one walk from its start to its end, since an
insertion of n characters takes in the order of n * n steps to get back in step.

The fingerprint samples 256 places of what the walk wrote.  Each place is the
one with the smallest random rank among those that the text reaches, so texts
of similar length are sampled at the same places.  Two fingerprints are
compared by the share of equal samples.

Texts whose fingerprints are 0.6 alike, directly or through others, form a group:

1. Two sampled places make a band key of the eight characters that follow at
   each.  Where two walks are in step these agree.  Fingerprints that are 0.6
   alike are in step at 57 % of the places, so that all 32 keys differ for about
   four pairs in a million.
2. In each band that several texts share, every text is compared with one that the
   band picks at random.  Bands of a single text are dropped.
3. Bands that still hold several groups are searched for links between these.

Null texts count as empty and have a fingerprint of dots.  Equal texts always
have equal fingerprints.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.llm import corpus
from wipeframe.llm.text import column, mix, packed, slices
from wipeframe.operators.components import connected_components
from wipeframe.session import staged

SAMPLES = 256
STEPS = 8192
SYMBOLS = 256
TOGETHER = 4096
#: Steps whose random bits are made at once.
BLOCK = 512
#: So few texts advance faster one by one than together.
FEW = 24
RUN_BYTES = 8 << 20
#: Characters that are turned into symbols at once.
SYMBOL_RUN = 1 << 16
#: Likeness from which texts belong together.
ALIKE = 0.6
BANDS = 32
BAND_CHARS = 8
_DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)


def sampled_places(size: int) -> np.ndarray:
    """For each sample its place among the first ``size`` steps: the last record
    low of its random ranks, found block by block of doubling length."""
    place, lowest = np.zeros(SAMPLES, np.int64), np.full(SAMPLES, np.iinfo(np.uint64).max, np.uint64)
    for begin in range(0, size, STEPS):
        ranks, places = _lows(begin // STEPS)
        known = np.where(places < size, ranks, np.iinfo(np.uint64).max)
        best = np.argmin(known, axis=1)
        rank = known[np.arange(SAMPLES), best]
        place = np.where(rank < lowest, places[np.arange(SAMPLES), best], place)
        lowest = np.minimum(lowest, rank)
    return place


_known_lows: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _lows(part: int) -> tuple[np.ndarray, np.ndarray]:
    """Every record low of each sample's ranks within one part's steps."""
    if part not in _known_lows:
        steps = np.arange(part * STEPS, (part + 1) * STEPS, dtype=np.uint64)
        rows = []
        for k in range(SAMPLES):
            ranks = mix(steps * np.uint64(SAMPLES) + np.uint64(k + 1))
            low = np.minimum.accumulate(ranks)
            at = np.flatnonzero(np.append(True, low[1:] < low[:-1]))
            rows.append((ranks[at], at + part * STEPS))
        width = max(len(r) for r, _ in rows)
        ranks, places = np.full((SAMPLES, width), np.iinfo(np.uint64).max, np.uint64), np.zeros((SAMPLES, width), np.int64)
        for k, (r, p) in enumerate(rows):
            ranks[k, : len(r)], places[k, : len(p)] = r, p
        _known_lows[part] = ranks, places
    return _known_lows[part]


def fingerprints(texts: list[str]) -> list[str]:
    """The fingerprint of each text, 256 hexadecimal digits."""
    samples, _ = _sampled(texts)
    digits = np.where([[t != ""] for t in texts], _DIGITS[samples], np.uint8(ord("."))) if texts else samples
    return [row.tobytes().decode() for row in digits]


def _symbols(text: str) -> np.ndarray:
    """One of 256 symbols for each character, in one byte."""
    out = np.empty(len(text), np.uint8)
    for k in range(0, len(text), SYMBOL_RUN):
        codes = np.frombuffer(text[k : k + SYMBOL_RUN].encode("utf-32-le"), np.uint32)
        out[k : k + SYMBOL_RUN] = mix(codes.astype(np.uint64)) >> np.uint64(56)
    return out


def _sampled(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The samples (0 to 15) and the band keys of each text, zeros for empty ones."""
    symbols = _symbols("".join(texts))
    sizes = np.array([len(t) for t in texts], np.int64)
    starts = np.cumsum(sizes) - sizes
    places = {s: sampled_places(2 * s) for s in set(sizes.tolist())}
    samples, bands = np.zeros((len(texts), SAMPLES), np.uint8), np.zeros((len(texts), BANDS), np.int32)
    order = np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes)]  # longest first
    for k in range(0, len(order), TOGETHER):
        some = order[k : k + TOGETHER]
        stood = _walk(symbols, starts[some], sizes[some], np.array([places[s] for s in sizes[some].tolist()]))
        values = symbols[stood].astype(np.uint64) * np.uint64(SAMPLES) + np.arange(SAMPLES, dtype=np.uint64)
        samples[some] = mix(values) >> np.uint64(60)
        begin, end = starts[some, None], (starts + sizes)[some, None]
        first = np.maximum(np.minimum(stood[:, : 2 * BANDS], end - BAND_CHARS), begin)
        ahead = np.minimum(first[:, :, None] + np.arange(BAND_CHARS), end[:, :, None] - 1)
        read = mix(symbols[ahead].view(np.uint64)[:, :, 0])
        keys = mix(read[:, ::2] + np.arange(BANDS, dtype=np.uint64)) + read[:, 1::2]
        bands[some] = (mix(keys) >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return samples, bands


def _walk(symbols: np.ndarray, begin: np.ndarray, sizes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Where the walk over each text stands at its ``wanted`` steps.  The texts
    are sorted by falling length."""
    out = np.zeros(wanted.shape, np.int64)
    at, last = begin.copy(), begin + sizes - 1
    for first in range(0, 2 * int(sizes[0]), BLOCK):
        n = int(np.searchsorted(-2 * sizes, -first))  # texts that have steps left
        moves = np.random.default_rng([20, first]).integers(0, 2, (BLOCK, SYMBOLS), dtype=np.uint8)
        stood = np.empty((BLOCK, n), np.int64)
        if n <= FEW:
            bits = moves.tobytes()
            for k in range(n):
                stood[:, k], at[k] = _walk_alone(symbols, int(at[k]), int(last[k]), bits)
        else:
            here, ends = at[:n], last[:n]
            for row, move in zip(stood, moves.astype(np.int64), strict=True):
                row[:] = here
                here += move.take(symbols.take(here))
                np.minimum(here, ends, out=here)
        text, sample = np.nonzero(wanted[:n] // BLOCK == first // BLOCK)
        out[text, sample] = stood[wanted[text, sample] - first, text]
    return out


def _walk_alone(symbols: np.ndarray, begin: int, last: int, bits: bytes) -> tuple[np.ndarray, int]:
    """One block of a single text's walk, and where the next block starts."""
    read, at, stood = symbols[begin : begin + BLOCK + 1].tobytes(), 0, []
    last -= begin
    for row in range(0, BLOCK * SYMBOLS, SYMBOLS):
        stood.append(at)
        if at < last:
            at += bits[row + read[at]]
    return np.array(stood) + begin, begin + at


def likeness(a: str, b: str) -> float:
    """The share of equal samples, 0 for what chance alone gives, 1 for equal texts."""
    equal = np.count_nonzero(np.frombuffer(a.encode(), np.uint8) == np.frombuffer(b.encode(), np.uint8)) / SAMPLES
    return max(0.0, (16 * equal - 1) / 15)


def _text_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column(batch["text"])
        for row, _, at in slices(data, offsets, RUN_BYTES):
            some = batch.slice(row, len(at) - 1).filter(pa.array(np.diff(at) > 0))
            samples, bands = _sampled(some["text"].to_pylist())
            samples = np.hstack([np.packbits(samples >> k & 1, axis=1) for k in range(4)]).view(np.int64)
            lists = [pa.ListArray.from_arrays(pa.array(np.arange(len(x) + 1, dtype=np.int32) * x.shape[1]), pa.array(x.ravel())) for x in (samples, bands)]
            yield pa.RecordBatch.from_arrays([some["doc_id"], *lists], names=["doc_id", "samples", "bands"])


def _alike(a: Column, b: Column) -> Column:
    """Whether two texts are ``ALIKE`` by their samples, whose first bits come
    first, then the second ones, and so on."""
    size, differ = SAMPLES // 64, F.lit(0)
    for k in range(size):
        first, second, third, fourth = (a[n].bitwiseXOR(b[n]) for n in range(k, 4 * size, size))
        differ += F.bit_count(first.bitwiseOR(second).bitwiseOR(third).bitwiseOR(fourth))
    return differ <= round(SAMPLES * 15 / 16 * (1 - ALIKE))


def close_groups(docs: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id of its group) of each document
    that is like another one.  Rows that repeat a ``doc_id`` share its group."""
    known = staged(docs.select("doc_id", "text").mapInArrow(_text_samples, "doc_id long, samples array<long>, bands array<int>"))
    bands = known.select("doc_id", F.explode("bands").alias("band"))
    picked = bands.groupBy("band").agg(F.min_by("doc_id", F.xxhash64("band", "doc_id")).alias("picked"), F.count("*").alias("n")).where("n > 1")
    shared = staged(picked.join(bands, "band").select("band", "picked", "doc_id"))
    pairs = shared.where("picked != doc_id").select(F.least("picked", "doc_id").alias("a"), F.greatest("picked", "doc_id").alias("b"))
    a, b = (known.select(F.col("doc_id").alias(n), F.col("samples").alias(f"samples_{n}")) for n in "ab")
    links = staged(pairs.distinct().join(a, "a").join(b, "b").where(_alike(F.col("samples_a"), F.col("samples_b"))).select("a", "b"))
    groups = connected_components(links, "a", "b")

    placed = shared.join(groups, shared.doc_id == groups.id, "left").select("band", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    members = staged(placed.join(mixed, "band").join(known.select("doc_id", "samples"), "doc_id"))
    a, b = (members.select("band", *(F.col(c).alias(f"{c}_{n}") for c in ("doc_id", "component", "samples"))) for n in "ab")
    between = a.join(b, "band").where((F.col("component_a") < F.col("component_b")) & _alike(F.col("samples_a"), F.col("samples_b")))
    more = between.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct()
    return connected_components(links.unionByName(more), "a", "b")


def _blocks(firsts: np.ndarray):
    """Deals rows into the runs that begin at the ids ``firsts``; each batch gives
    one compressed block for each run."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd")
        for batch in batches:
            ids = batch["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
            own = np.searchsorted(firsts, ids, "right") - 1
            edge = np.flatnonzero(np.isin(ids, firsts) & batch["close_id"].is_null().to_numpy(zero_copy_only=False))
            runs = np.append(own, (own[edge] - 1) % len(firsts))
            order = np.argsort(runs, kind="stable")
            rows = batch.take(pa.array(np.append(np.arange(len(ids)), edge)[order])).append_column("next", pa.array(order >= len(ids)))
            found, starts = np.unique(runs[order], return_index=True)
            blocks = []
            for begin, end in pairwise([*starts.tolist(), len(order)]):
                block = pa.BufferOutputStream()
                with pa.ipc.new_stream(block, rows.schema, options=options) as out:
                    out.write_batch(rows.slice(begin, end - begin))
                blocks.append(block.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(blocks, pa.binary())], names=["run", "block"])

    return run


def in_id_runs(docs: DataFrame, groups: DataFrame, runs: int) -> DataFrame:
    """Texts dealt into runs of neighbouring ids.  The first text of each run is
    also given, as ``next``, to the run before it, and that of the first run to
    the last one.  Rows with a ``close_id`` have no text; they tell the group of
    a document of the run.

    All texts are shuffled here, so rows travel in compressed blocks (``run``,
    ``block``), which take about half the room of single texts."""
    steps = [k / runs for k in range(1, runs)] or [0.5]
    found = docs.agg(F.min("doc_id"), F.percentile_approx("doc_id", steps, 100 * runs)).first()
    firsts = np.array(sorted({found[0], *(found[1] or [])} - {None}) or [0], np.int64)
    grouped = groups.select(F.col("id").alias("doc_id"), F.col("component").alias("close_id"))
    rows = docs.select("doc_id", "text").unionByName(grouped, allowMissingColumns=True)
    return rows.mapInArrow(_blocks(firsts), "run int, block binary").repartition(len(firsts), "run")


RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, close_id long"


def _compare(blocks: pa.Table) -> pa.Table:
    rows = pa.concat_tables(pa.ipc.open_stream(b.as_buffer()).read_all() for b in blocks["block"])
    grouped = rows.filter(pc.is_valid(rows["close_id"]))
    group = dict(zip(grouped["doc_id"].to_pylist(), grouped["close_id"].to_pylist(), strict=True))
    texts = rows.filter(pc.is_null(rows["close_id"])).sort_by([("next", "ascending"), ("doc_id", "ascending"), ("text", "ascending")])
    size = pc.sum(pc.invert(texts["next"])).as_py() or 0
    docs, whole = texts["doc_id"].to_pylist(), [t or "" for t in texts["text"].to_pylist()][: size + 1]
    edited = []
    for text, after in zip(whole, whole[1:], strict=False):
        last = len(text) // 4
        edited.append(text[: len(text) - last] + after[:last])
    prints = fingerprints(whole + edited)
    own, changed = prints[: len(whole)], prints[len(whole) :]
    rows = [
        (doc, len(text), hashlib.sha256(new.encode()).hexdigest(), a, b, likeness(a, b), likeness(a, after), group.get(doc, doc))
        for doc, text, new, a, b, after in zip(docs, whole, edited, own, changed, own[1:], strict=False)
    ]
    return packed(RESULT, rows)


def edited_fingerprints(docs: DataFrame, run_bytes: int = RUN_BYTES) -> DataFrame:
    """Fingerprint each text and an edited one, whose last quarter is replaced by
    the start of the next document's text, and compare them.

    ``near_edited`` is the likeness to the edited text, ``near_next`` that to the
    next document.  Documents follow each other by ``doc_id`` (then by text), the
    first after the last.  ``close_id`` is the smallest ``doc_id`` of the group of
    documents that are alike, directly or through others."""
    runs = corpus.block_count(docs, run_bytes)
    return in_id_runs(docs, close_groups(docs), runs).groupBy("run").applyInArrow(_compare, RESULT)


def close_texts(prints: DataFrame, least: float = ALIKE) -> DataFrame:
    """All pairs ``a < b`` of texts whose fingerprints are at least ``least``
    alike.  Such texts are in one group, within which all are compared."""
    if least < ALIKE:
        raise ValueError(f"groups hold texts that are at least {ALIKE} alike")

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    known = prints.where(~F.col("fingerprint").startswith("."))
    a, b = (known.select("close_id", F.col("doc_id").alias(n), F.col("fingerprint").alias(f"print_{n}")) for n in "ab")
    return a.join(b, "close_id").where("a < b").select("a", "b", alike("print_a", "print_b").alias("likeness")).where(F.col("likeness") >= least)


def corpus_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fingerprint of every document, and how it follows an edit of the text."""
    return edited_fingerprints(corpus.documents(spark, tables_dir))
