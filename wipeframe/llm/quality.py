"""Text quality on an ordered scale, learnt from graded ratings.

The grades are 0 (toxic), 1 (poor) and 2 (good).  One weight vector over hashed
words and symbol runs gives each text a position on the scale; ordered
thresholds cut it into grades (a cumulative-link model), so all ratings train
the same weights.  The model gives the expected grade and the probability of
the top grade, by which texts are kept.

Each distinct token of a text counts once, whatever the text's length.  The
model is fitted on at most ``MAX_RATED`` rated texts, those with the lowest
hashes of their id; every text is scored in full.  Null ratings are left out;
null and empty texts have no tokens and get the position of the intercept.
Without any ratings every grade is equally likely and all texts stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.llm import corpus
from wipeframe.llm.text import ALPHANUMERIC, NON_SPACE, batch_step, column, slices, words

GRADES = 3
BUCKET_BITS = 18
MAX_RATED = 12_000
PASSES = 150
#: Tokens carry weight only if the grades of the rated texts that hold them differ
#: from the average by this many standard errors.
TELLING = 4.0
SYMBOLS = NON_SPACE & ~ALPHANUMERIC


class Model(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray

    def above(self, position: np.ndarray) -> np.ndarray:
        """Probability that the grade is above each threshold."""
        return 1 / (1 + np.exp(self.thresholds - position[:, None]))


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of each distinct token of each row, in order of row; a word
    said three times in a row is a token of its own, in bucket 0."""
    found = [words(data, offsets, letters) for letters in (ALPHANUMERIC, SYMBOLS)]
    word, row = found[0].hash, found[0].row
    again = (word[2:] == word[:-2]) & (word[1:-1] == word[:-2]) & (row[2:] == row[:-2])
    parts = [(w.row.astype(np.int64) << BUCKET_BITS) | (w.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int64) for w in found]
    keys = np.concatenate([*parts, row[2:][again].astype(np.int64) << BUCKET_BITS])
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys >> BUCKET_BITS, keys & ((1 << BUCKET_BITS) - 1)


def rated_texts(docs: DataFrame, ratings: DataFrame, max_rated: int = MAX_RATED) -> DataFrame:
    """``text, grade`` of at most ``max_rated`` documents with a complete rating.
    They are chosen from the ratings alone, so no other text is shuffled."""
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    graded = ratings.select(F.col("doc_id"), grade.alias("grade")).where("grade is not null")
    chosen = graded.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rated)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


@batch_step
def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = column(batch["text"])
        for row, some, at in slices(data, offsets):
            rows, buckets = features(some, at)
            ends = np.searchsorted(rows, np.arange(len(at))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(buckets.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch["grade"].slice(row, len(at) - 1), lists], names=["grade", "buckets"])


def fit(rated: DataFrame, passes: int = PASSES) -> Model:
    """Fit weights and thresholds on the texts that ``rated_texts`` chose."""
    sample = rated.mapInArrow(_buckets, "grade int, buckets array<int>").toArrow()
    grades = sample["grade"].to_numpy()
    thresholds = np.linspace(-1.0, 0.0, GRADES - 1)
    if not len(grades):
        return Model(np.zeros(1 << BUCKET_BITS), np.full(GRADES - 1, -1.0))
    lists = sample["buckets"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    buckets = lists.flatten().to_numpy()
    rows = np.repeat(np.arange(len(grades)), sizes)
    apart = grades - grades.mean()
    texts = np.bincount(buckets, minlength=1 << BUCKET_BITS)
    telling = np.abs(np.bincount(buckets, apart[rows], minlength=1 << BUCKET_BITS)) > TELLING * np.sqrt(texts * apart.var() + 1e-9)
    rows, buckets = rows[telling[buckets]], buckets[telling[buckets]]
    used, buckets = np.unique(buckets, return_inverse=True)
    reached = (grades[:, None] > np.arange(GRADES - 1)).astype(float)
    values = np.append(np.zeros(len(used)), thresholds)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, passes + 1):
        position = np.bincount(rows, values[:-2][buckets], minlength=len(grades))
        miss = (reached - 1 / (1 + np.exp(values[-2:] - position[:, None])))
        slope = np.append(np.bincount(buckets, miss.sum(axis=1)[rows], minlength=len(used)), -miss.sum(axis=0)) / len(grades)
        slope[:-2] -= 1e-4 * values[:-2]
        speed, size = 0.9 * speed + 0.1 * slope, 0.99 * size + 0.01 * slope**2
        values += 0.05 * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-6)
        values[-2:] = np.sort(values[-2:])
    weights = np.zeros(1 << BUCKET_BITS)
    weights[used] = values[:-2]
    return Model(weights, values[-2:])


def rate(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id, expected_grade, top_probability, kept`` of each text."""

    @batch_step
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column(batch["text"])
            for row, some, at in slices(data, offsets):
                rows, buckets = features(some, at)
                above = model.above(np.bincount(rows, model.weights[buckets], minlength=len(at) - 1))
                top = above[:, -1]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(at) - 1), pa.array(above.sum(axis=1)), pa.array(top), pa.array(top >= 0.5)], names=["doc_id", "expected_grade", "top_probability", "kept"])

    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, expected_grade double, top_probability double, kept boolean")


def keep(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs`` whose text most likely has the top grade."""

    @batch_step
    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = column(batch["text"])
            for row, some, at in slices(data, offsets):
                rows, buckets = features(some, at)
                above = model.above(np.bincount(rows, model.weights[buckets], minlength=len(at) - 1))
                yield batch.slice(row, len(at) - 1).filter(pa.array(above[:, -1] >= 0.5))

    return docs.mapInArrow(select, docs.schema)


def graded_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The expected grade of every document, and whether it is good enough to keep."""
    docs = corpus.documents(spark, tables_dir)
    return rate(docs, fit(rated_texts(docs, corpus.labels(spark, tables_dir))))
