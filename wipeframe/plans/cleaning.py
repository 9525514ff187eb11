"""Cleaning jobs and data-quality profiles over the landed exports.

Cleaning is: drop exact duplicate records (first in record order wins),
drop records without a document id, cut 28 free-text user-data fields to
4,000 characters.  The profiles report what cleaning sees and does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipeframe.functions import values as V
from wipeframe.functions.arrays import explode_rows
from wipeframe.operators import records as rec
from wipeframe.plans import common
from wipeframe.plans.flattening import attach_disk
from wipeframe.session import staged

ORDER = rec.ORDER


def dedupe_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records equal in every field collapsed to the first in record order."""
    return rec.distinct_records(attach_disk(spark, tables_dir)).select(*ORDER, "fields")


def require_document_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that carry a non-empty document id."""
    return rec.require_document_id(attach_disk(spark, tables_dir)).select(*ORDER, "fields")


def truncate_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records: distinct, with a document id, free-text fields cut."""
    return common.landed_clean(spark, tables_dir).select(*ORDER, "fields")


def strip_serial_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's target serial with and without the ``IMEI:`` prefix."""
    records = attach_disk(spark, tables_dir)
    raw = rec.field("erasure.target.serial")
    return records.select(*ORDER, raw.alias("raw_serial"), V.strip_serial_prefix(raw).alias("serial"))


def result_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's erasure state and its Pass/Fail result."""
    records = attach_disk(spark, tables_dir)
    state = rec.field("erasure.state")
    return records.select(*ORDER, state.alias("state"), V.result_flag(state).alias("result"))


def render_cells(clean: DataFrame, empty_token: str = "None", absent_token: str = "nan") -> DataFrame:
    """One row per clean record and entry of its ``columns``, with missing
    values as words."""
    cells = explode_rows(clean, [*ORDER, "fields"], F.col("columns"), "key", pos="i")
    text = (
        F.when(F.map_contains_key("fields", F.col("key")), F.coalesce(F.element_at("fields", F.col("key")), F.lit(empty_token)))
        .otherwise(F.lit(absent_token))
    )
    return cells.select(*ORDER, (F.col("i") + 1).cast("int").alias("col_pos"), "key", text.alias("text"))


def render_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records as text per column: ``None`` for empty, ``nan`` for absent."""
    records = staged(common.landed_records(spark, tables_dir))
    return render_cells(rec.with_columns(rec.clean_records(records), records))


def truncation_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value that cleaning cuts, with its original length."""
    kept = rec.require_document_id(rec.distinct_records(common.landed_records(spark, tables_dir)))
    keys = F.array(*[F.lit(k) for k in rec.TRUNCATED_KEYS])
    cells = explode_rows(kept, [*ORDER, "fields"], keys, "key")
    lengths = cells.select(*ORDER, "key", F.length(F.element_at("fields", F.col("key"))).alias("n"))
    return lengths.where(F.col("n") > rec.TRUNCATE_LIMIT).select(
        *ORDER,
        "key",
        F.col("n").cast("int").alias("original_chars"),
        F.lit(rec.TRUNCATE_LIMIT).alias("kept_chars"),
    )


def key_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field key: section, wide column position, presence and nulls."""
    records = common.landed_records(spark, tables_dir)
    cells = explode_rows(records, ORDER, F.map_entries("fields"), "e", pos="idx")
    stats = cells.groupBy(F.col("e.key").alias("key")).agg(
        F.count("*").alias("n_records"),
        F.count_if(F.col("e.value").isNull()).alias("n_null"),
        F.min(F.struct(*ORDER, "idx")).alias("first"),
    )
    return stats.select(
        "key",
        F.substring_index("key", ".", 1).alias("section"),
        F.row_number().over(Window.orderBy("first")).cast("int").alias("col_pos"),
        "n_records",
        "n_null",
    )


def missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per key: clean records where it is filled, empty or absent.

    Each record also emits one marker entry (null key), so the record total
    comes out of the same single aggregation as the per-key counts.
    """
    clean = common.landed_clean(spark, tables_dir)
    marker = F.array(F.struct(F.lit(None).cast("string").alias("key"), F.lit(None).cast("string").alias("value")))
    entries = F.concat(F.map_entries("fields"), marker)
    cells = explode_rows(clean, [], entries, "e")
    counts = cells.groupBy(F.col("e.key").alias("key")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("e.value").isNotNull()).alias("n_filled"),
    )
    total = F.max(F.when(F.col("key").isNull(), F.col("n"))).over(Window.partitionBy(F.lit(1)))
    out = counts.select("key", "n", "n_filled", total.alias("total")).where(F.col("key").isNotNull())
    return out.select(
        "key",
        "n_filled",
        (F.col("n") - F.col("n_filled")).alias("n_empty"),
        (F.col("total") - F.col("n")).alias("n_absent"),
    )


def serial_prefix_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target serials still missing, placeholder or not all digits after the
    prefix is removed: one row per kind with an example and a count."""
    clean = common.landed_values(spark, tables_dir, raw_serial=rec.clean_field("erasure.target.serial"))
    serial = V.strip_serial_prefix(F.col("raw_serial"))
    kind = (
        F.when(serial.isNull(), F.lit("missing"))
        .when(V.is_placeholder(serial), F.lit("placeholder"))
        .when(~serial.rlike(r"\A[0-9]+\z"), F.lit("not_digits"))
        .otherwise(F.lit("ok"))
    )
    return (
        clean.select("raw_serial", kind.alias("kind"))
        .where(F.col("kind") != "ok")
        .groupBy("kind")
        .agg(F.min("raw_serial").alias("example"), F.count("*").alias("n_records"))
    )


def schema_drift_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last landing month of every field key, and months seen."""
    records = common.landed_records(spark, tables_dir)
    month = V.utc_month(F.col("landed_at"))
    cells = explode_rows(records.withColumn("month", month), ["month"], F.map_keys("fields"), "key")
    return cells.groupBy("key").agg(
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").cast("int").alias("n_months"),
        F.count("*").alias("n_records"),
    )
