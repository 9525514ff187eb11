"""Prepare a text corpus for training, in five stages.

Each stage takes the documents that its predecessor kept and returns those that
it keeps, with the same columns; the last one returns them as piece ids.
``run`` applies all stages, each written as a table and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.llm import benchmark_matches, corpus, near_duplicates, pieces, quality, repeats
from wipeframe.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality model finds toxic or poor.  It
    learns from the rated documents that are still in ``docs``."""
    model = quality.fit(quality.rated_texts(docs, corpus.labels(spark, tables_dir)))
    return quality.keep(docs, model)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies."""
    copies = near_duplicates.near_duplicate_groups(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document holds; documents of which nothing is
    left go."""
    return repeats.without_repeats(docs).withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    found = benchmark_matches.contamination(docs, corpus.benchmark(spark, tables_dir), slack=0).where("contaminated").select("doc_id")
    return docs.join(found, "doc_id", "left_anti").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as piece ids."""
    return pieces.encode_texts(docs, pieces.read_model())


STAGES = [
    ("quality", good_documents),
    ("near-copies", without_near_copies),
    ("repeats", without_repeats),
    ("benchmark", without_benchmark),
    ("pieces", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    folder = run_dir(spark, "corpus")
    docs = corpus.documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
