"""Input tables of the export jobs, read from a folder of Parquet tables.

Each table is ``<tables_dir>/<name>.parquet``.  Readers select only the
columns a job needs so that the Parquet scan prunes the rest (the XML
``content`` and ``body`` columns dominate the bytes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.sources.documents import parse_reports


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def landed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed export files as documents: ``source_id`` is the file path."""
    return read_table(spark, tables_dir, "landed_exports").select(
        F.col("file_path").alias("source_id"), "site", "landed_at", "content"
    )


def landed_reports(spark: SparkSession, tables_dir: str, keep=("source_id", "site", "landed_at")) -> DataFrame:
    """Parsed reports (and reject rows) of every landed file."""
    return parse_reports(landed_documents(spark, tables_dir), "content", list(keep))


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "export_requests")


def search_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_terms")


def device_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_units")
