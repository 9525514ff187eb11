"""The corpus tables, and texts dealt into blocks of a few megabytes.

Jobs that look up something for every n-gram or passage of the corpus send
one packed array per block and key range instead of a row per n-gram: a block
holds each key once, so that a key found in a third of all documents reaches
its range as often as there are blocks, not documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "benchmark")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labels")


def block_count(docs: DataFrame, block_bytes: int) -> int:
    """As many blocks as keep each near ``block_bytes`` of text, and no fewer
    than the session's shuffle partitions."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // block_bytes))


def in_blocks(docs: DataFrame, blocks: int, **more: Column) -> DataFrame:
    """``doc_id``, ``text`` and ``block``, with the rows of a block in one partition."""
    block = F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")
    return docs.select("doc_id", "text", *(c.alias(n) for n, c in more.items()), block.alias("block")).repartition(blocks, "block")
