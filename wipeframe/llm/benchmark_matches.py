"""Benchmark passages found in documents through a positional inverted index.

A window is ten consecutive words of a benchmark item; an item with fewer words is
one window.  Benchmark words are counted over all documents first, which gives
each window its rarest word.  The index then holds a posting (term, document,
position) for every benchmark word that could belong to a match: it stands within
a window's reach of such a rarest word, in a stretch of as many benchmark words
as the shortest window has.  For proximity, stretches bridge as many other words as
can stand between the words of a match.

Windows are looked up from their rarest term.  Its postings, moved back by the
term's offset, give the possible starts; the list of the second-rarest term
narrows them, and only what is left is intersected with the other terms' lists.
``slack`` lets each word stand a few places off its offset (proximity).

Null texts have no words.  Rows that repeat a ``doc_id`` are separate texts
whose matches are counted together; repeated benchmark rows count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wipeframe.llm import corpus
from wipeframe.llm.text import ALPHANUMERIC, batch_step, column, slices, words
from wipeframe.session import run_dir, staged

WINDOW_WORDS = 10
#: Places that a word of a near match may be off.
SLACK = 1
#: Size of the set of benchmark words that tasks filter by, however many there are.
FILTER_BITS = 1 << 22


@batch_step
def _item_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column(batch["text"])
        for row, some, at in slices(data, offsets):
            found = words(some, at, ALPHANUMERIC)
            counts = np.bincount(found.row, minlength=len(at) - 1)
            pos = np.arange(len(found.row)) - (np.cumsum(counts) - counts)[found.row]
            yield pa.RecordBatch.from_arrays(
                [batch["item"].take(pa.array(found.row + row)), batch["item_id"].take(pa.array(found.row + row)), pa.array(pos), pa.array(found.hash.view(np.int64)), pa.array(counts[found.row])],
                names=["item", "item_id", "pos", "term", "n_words"],
            )


def item_terms(items: DataFrame) -> DataFrame:
    """``item, item_id, pos, term, n_words`` for each word of each distinct item."""
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    rows = rows.select(F.xxhash64("item_id", "text").alias("item"), "item_id", "text")
    return rows.mapInArrow(_item_words, "item long, item_id string, pos long, term long, n_words long")


def windows(terms: DataFrame) -> DataFrame:
    """Each word of each window: its item, the window's first word and size, and the
    word's place in the window."""
    size = F.least("n_words", F.lit(WINDOW_WORDS))
    first = F.explode(F.sequence(F.greatest(F.col("pos") - size + 1, F.lit(0)), F.least("pos", F.col("n_words") - size)))
    others = [c for c in terms.columns if c not in ("pos", "n_words")]
    return terms.select(*others, "pos", size.alias("size"), first.alias("first")).withColumn("offset", F.col("pos") - F.col("first"))


def _slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(FILTER_BITS - 1)).astype(np.int64)


def _packed_slots(slots: DataFrame) -> np.ndarray:
    """A set of slots as bits; there are FILTER_BITS at most."""
    seen = np.zeros(FILTER_BITS, bool)
    seen[slots.distinct().toPandas()["slot"].to_numpy(np.int64)] = True
    return np.packbits(seen)


def rarest_slots(docs: DataFrame, terms: DataFrame, known: np.ndarray) -> DataFrame:
    """The slot of each window's rarest word in the documents."""

    @batch_step
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FILTER_BITS, np.int64)
        for batch in batches:
            for _, some, at in slices(*column(batch["text"])):
                slots, counts = np.unique(_slot(words(some, at, ALPHANUMERIC).hash), return_counts=True)
                totals[slots] += counts
        held = np.flatnonzero((totals > 0) & np.unpackbits(known).astype(bool))
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], names=["slot", "n"])

    counts = docs.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    placed = windows(terms.withColumn("slot", F.pmod("term", F.lit(FILTER_BITS))).join(counts, "slot", "left"))
    rarest = placed.groupBy("item", "first").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "slot")).alias("least"))
    return rarest.where("least.n > 0").select("least.slot")


def _within_reach(places: np.ndarray, rows: np.ndarray, rare: np.ndarray, reach: int) -> np.ndarray:
    """Which words stand at most ``reach`` places from a rare one of their row."""
    if not rare.any():
        return np.zeros(len(places), bool)
    at, own = places[rare], rows[rare]
    after = np.searchsorted(at, places)
    near = np.zeros(len(places), bool)
    for k in (np.minimum(after, len(at) - 1), np.maximum(after - 1, 0)):
        near |= (np.abs(at[k] - places) <= reach) & (own[k] == rows)
    return near


def positional_index(docs: DataFrame, terms: DataFrame, slack: int = 0) -> DataFrame:
    """Postings ``doc_id, copy, pos, term`` of stretches that benchmark windows
    could match with that ``slack``, and one row with ``n_words`` and no term for each document.
    ``copy`` tells rows with one ``doc_id`` apart."""
    seen = _packed_slots(terms.select(F.pmod("term", F.lit(FILTER_BITS)).alias("slot")))
    rarest = _packed_slots(rarest_slots(docs, terms, seen))
    shortest = min(WINDOW_WORDS, terms.agg(F.min("n_words")).first()[0] or WINDOW_WORDS)

    @batch_step
    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        member, rare = (np.unpackbits(x).astype(bool) for x in (seen, rarest))
        for batch in batches:
            data, offsets = column(batch["text"])
            for row, some, at in slices(data, offsets):
                found = words(some, at, ALPHANUMERIC)
                counts = np.bincount(found.row, minlength=len(at) - 1)
                first = np.cumsum(counts) - counts
                slot = _slot(found.hash)
                at_known = np.flatnonzero(member[slot])
                at_known = at_known[_within_reach(at_known, found.row[at_known], rare[slot[at_known]], WINDOW_WORDS - 1 + 2 * slack)]
                edge = np.ones(len(at_known) + 1, bool)
                edge[1:-1] = (np.diff(at_known) > 1 + 2 * slack) | (np.diff(found.row[at_known]) != 0)
                starts = np.flatnonzero(edge)
                spans = at_known[starts[1:] - 1] - at_known[starts[:-1]] + 1
                kept = at_known[np.repeat(spans >= shortest - 2 * slack, np.diff(starts))]
                where = np.append(found.row[kept], np.arange(len(counts))) + row
                none = np.arange(len(where)) >= len(kept)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].take(pa.array(where)),
                        batch["copy"].take(pa.array(where)),
                        pa.array(np.append(kept - first[found.row[kept]], counts * 0), mask=none),
                        pa.array(np.append(found.hash[kept].view(np.int64), counts * 0), mask=none),
                        pa.array(np.append(kept * 0, counts), mask=~none),
                    ],
                    names=["doc_id", "copy", "pos", "term", "n_words"],
                )

    rows = docs.select("doc_id", F.xxhash64("text").alias("copy"), "text")
    return rows.mapInArrow(post, "doc_id long, copy long, pos long, term long, n_words long")


def phrase_matches(postings: DataFrame, terms: DataFrame, slack: int = 0) -> DataFrame:
    """``doc_id, copy, start, item_id, size`` of each window found in a document,
    each word at most ``slack`` places off.  The index needs the same slack."""

    def around(place: Column) -> Column:
        return F.explode(F.sequence(place - slack, place + slack)) if slack else place

    lengths = postings.groupBy("term").agg(F.count("*").alias("length"))
    listed = terms.join(lengths, "term")
    in_window = windows(listed)
    window = Window.partitionBy("item", "first")  # ten terms at most
    in_window = in_window.withColumn("nth", F.row_number().over(window.orderBy("length", "offset"))).withColumn("found", F.count("*").over(window))
    in_window = in_window.where("found = size")  # else a term is in no document
    place = ["doc_id", "copy"]
    at = postings.select(*place, "term", F.col("pos").alias("at"))
    start = around(F.col("at") - F.col("offset")).alias("start")
    rarest = in_window.where("nth = 1").join(at, "term").select("item", "item_id", "first", "size", *place, start)

    def intersect(starts: DataFrame, of_window: DataFrame) -> DataFrame:
        wanted = starts.join(of_window.select("item", "first", "term", "offset"), ["item", "first"])
        return wanted.withColumn("at", around(F.col("start") + F.col("offset"))).join(at, [*place, "term", "at"])

    keys = ["item", "item_id", "first", "size", *place, "start"]
    second = intersect(rarest, in_window.where("nth = 2")).select(*keys).distinct()
    rest = intersect(second, in_window.where("nth > 2")).groupBy(*keys).agg(F.count_distinct("offset").alias("n"))
    whole = rest.where("n = size - 2").select(*keys)
    return whole.unionByName(second.where("size = 2")).unionByName(rarest.where("size = 1")).select(*place, "start", "item_id", "size")


def contamination(docs: DataFrame, items: DataFrame, slack: int = SLACK) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near_items``
    of each document.  The last counts the items of which it holds a passage whose
    words are at most ``slack`` places off; the others are about exact passages."""
    terms = staged(item_terms(items))
    folder = f"{run_dir(docs.sparkSession, 'postings')}/index"  # Parquet takes a fraction of a checkpoint's space
    positional_index(docs, terms, slack).write.parquet(folder)
    index = docs.sparkSession.read.parquet(folder)
    postings = index.where("term is not null").drop("n_words")
    found = staged(phrase_matches(postings, terms))
    near = (phrase_matches(postings, terms, slack) if slack else found).groupBy("doc_id", "copy").agg(F.count_distinct("item_id").alias("n_near_items"))
    hit = found.select("doc_id", "copy", F.explode(F.expr("sequence(start, start + size - 1)")).alias("pos")).distinct()
    hit = hit.groupBy("doc_id", "copy").agg(F.count("*").alias("n_hit"))
    names = found.select("doc_id", "copy", "item_id").distinct().groupBy("doc_id", "copy").agg(F.array_sort(F.collect_list("item_id")).alias("items"))
    sized = index.where("term is null").select("doc_id", "copy", "n_words")
    items_found = F.coalesce("items", F.array().cast("array<string>"))
    return (
        sized.join(hit.join(names, ["doc_id", "copy"]), ["doc_id", "copy"], "left").join(near, ["doc_id", "copy"], "left")
        .select(
            "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"), F.size(items_found).cast("long").alias("n_items"),
            F.sha2(F.concat_ws(",", items_found), 256).alias("items_sha256"), F.col("n_hit").isNotNull().alias("contaminated"),
            F.coalesce("n_near_items", F.lit(0)).cast("long").alias("n_near_items"),
        )
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    return contamination(corpus.documents(spark, tables_dir), corpus.benchmark(spark, tables_dir))
