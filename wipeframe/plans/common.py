"""Shared building blocks of the table-level jobs.

Every job takes ``(spark, tables_dir)``: a folder holding the input tables as
``<name>.parquet``.  The helpers below give the stages most jobs start from;
all are lazy DataFrames, so Catalyst prunes whatever a job does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.operators import records as rec
from wipeframe.functions import values as V
from wipeframe.sources import tables
from wipeframe.sources.documents import parse_reports

LANDED_KEEP = ["site", "landed_at"]
PULL_KEEP = ["request_id", "requested_at"]


def triage_outcome(status: Column, body: Column) -> Column:
    """``ok``: status 200 with a non-empty body; ``empty``: status 200 without
    one, or any other status (null included) whose body holds the no-reports
    marker anywhere; ``error``: everything else."""
    has_body = body.isNotNull() & (F.length(body) > 0)
    marker = F.coalesce(F.contains(body, F.lit("NO REPORTS FOUND")), F.lit(False))
    return (
        F.when((status == 200) & has_body, F.lit("ok"))
        .when(status == 200, F.lit("empty"))
        .when(marker, F.lit("empty"))
        .otherwise(F.lit("error"))
    )


def landed_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports (and reject rows) of all landed files."""
    return tables.landed_reports(spark, tables_dir, ["source_id", *LANDED_KEEP])


def landed_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rec.nested_reports(landed_parsed(spark, tables_dir), LANDED_KEEP)


def landed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All flat erasure records of the landed files, before cleaning."""
    return rec.erasure_records(landed_nested(spark, tables_dir), LANDED_KEEP)


def landed_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records of the landed files (distinct over the whole input)."""
    return rec.clean_records(landed_records(spark, tables_dir))


def landed_values(spark: SparkSession, tables_dir: str, **values: Column) -> DataFrame:
    """The order and some values of the clean records of the landed files."""
    return rec.clean_values(landed_records(spark, tables_dir), **values)


def labelled_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All landed pulls with their triage outcome.  Copies are still in, so that
    a job can drop bodies and rows that it does not need before the shuffle
    that removes them."""
    pulls = tables.read_table(spark, tables_dir, "export_pulls")
    return pulls.withColumn("outcome", triage_outcome(F.col("status"), F.col("body")))


def triaged_pulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct pulls with their triage outcome."""
    return labelled_pulls(spark, tables_dir).dropDuplicates(["pull_id"])


def ok_pull_parsed(spark: SparkSession, tables_dir: str, extra_keep=()) -> DataFrame:
    """Reports (and reject rows) of the bodies of pulls with outcome ok.  A response
    that landed twice gives them twice: drop copies from narrow rows."""
    ok = labelled_pulls(spark, tables_dir).where(F.col("outcome") == "ok")
    keep = ["source_id", *PULL_KEEP, *extra_keep]
    docs = ok.withColumn("source_id", F.col("pull_id"))
    return parse_reports(docs, "body", keep)


def with_serial(records: DataFrame) -> DataFrame:
    """Add ``serial``: the target serial without the ``IMEI:`` prefix."""
    return records.withColumn("serial", V.strip_serial_prefix(rec.field("erasure.target.serial")))


def with_result(records: DataFrame) -> DataFrame:
    return records.withColumn("result", V.result_flag(rec.field("erasure.state")))
