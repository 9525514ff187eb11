"""Per-device jobs: the legacy layout, per-device files and the unit store.

The unit store (``device_units``) holds one legacy unit per serial and
result.  These jobs project clean records into that layout, keep the unit
that a per-device export would leave behind, render its document, and merge,
reconcile and audit the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.operators import legacy
from wipeframe.operators.legacy import LEGACY_COLUMNS
from wipeframe.operators.records import ORDER
from wipeframe.plans import common
from wipeframe.sources import tables


_CELLS = ", ".join(f"{{'col_pos': {i + 1}, 'column_name': '{c}', 'v': {c}}}" for i, c in enumerate(LEGACY_COLUMNS))

# DuckDB statements over the input tables that state the same results.
UNIT_STORE_QUALITY_SQL = f"""
WITH long AS (SELECT unnest([{_CELLS}], recursive := true) FROM device_units)
SELECT col_pos, column_name,
       count(*) FILTER (WHERE v = 'None') AS n_none,
       count(*) FILTER (WHERE v = 'nan') AS n_nan,
       count(*) FILTER (WHERE v IS NULL OR v = '') AS n_blank,
       count(*) FILTER (WHERE starts_with(v, 'imei:') OR starts_with(v, 'IMEI:')) AS n_prefixed
FROM long
GROUP BY col_pos, column_name
"""

UNIT_STORE_CONFLICTS_SQL = """
SELECT serial_number,
       max(written_at) FILTER (WHERE result = 'Pass') AS pass_written,
       max(written_at) FILTER (WHERE result = 'Fail') AS fail_written,
       CASE WHEN max(written_at) FILTER (WHERE result = 'Pass') > max(written_at) FILTER (WHERE result = 'Fail') THEN 'Pass'
            WHEN max(written_at) FILTER (WHERE result = 'Fail') > max(written_at) FILTER (WHERE result = 'Pass') THEN 'Fail'
            ELSE 'tie' END AS newer
FROM device_units
GROUP BY serial_number
HAVING count(*) FILTER (WHERE result = 'Pass') > 0 AND count(*) FILTER (WHERE result = 'Fail') > 0
"""


def legacy_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean record in the 27-element legacy layout."""
    return legacy.legacy_units(common.landed_records(spark, tables_dir))


def last_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All 27 legacy values of the unit kept per serial and result."""
    return legacy.last_units(legacy_projection(spark, tables_dir))


def last_per_device_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unit kept per serial and result: last in record order."""
    return last_units(spark, tables_dir).select(
        "serial_number", "result", *ORDER, "timestamp", "status", "model_name", "capacity"
    )


def export_device_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One named legacy document per kept unit."""
    return unit_documents(last_units(spark, tables_dir))


def unit_documents(units: DataFrame) -> DataFrame:
    return units.select(
        legacy.unit_file_name(F.col("serial_number"), F.col("result")).alias("file_name"),
        "serial_number",
        "result",
        legacy.device_xml(units).alias("xml"),
    )


def device_unit_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy units that cannot be written because they have no serial."""
    return legacy_projection(spark, tables_dir).where(F.col("serial_number").isNull())


def _run_at(spark: SparkSession, tables_dir: str):
    """Default merge time: the newest landing time of the input."""
    row = tables.read_table(spark, tables_dir, "landed_exports").agg(F.max("landed_at").alias("t")).first()
    return row["t"]


def merge_units(store: DataFrame, new_units: DataFrame, run_at) -> DataFrame:
    """Store merged with new units keyed by (serial_number, result).

    A new unit replaces the stored row whatever its age (``updated``) or is
    added (``inserted``); other stored rows stay (``kept``).  Re-running the
    merge with the same inputs gives the same store.
    """
    s = store.alias("s")
    n = new_units.select("serial_number", "result", *[c for c in LEGACY_COLUMNS if c not in ("serial_number", "result")]).withColumn("_new", F.lit(True)).alias("n")
    joined = s.join(n, (F.col("s.serial_number") == F.col("n.serial_number")) & (F.col("s.result") == F.col("n.result")), "full_outer")
    is_new = F.col("n._new").isNotNull()
    action = F.when(is_new & F.col("s.unit_file").isNotNull(), F.lit("updated")).when(is_new, F.lit("inserted")).otherwise(F.lit("kept"))
    serial = F.when(is_new, F.col("n.serial_number")).otherwise(F.col("s.serial_number"))
    result = F.when(is_new, F.col("n.result")).otherwise(F.col("s.result"))
    cols = [
        F.when(is_new, legacy.unit_file_name(F.col("n.serial_number"), F.col("n.result"))).otherwise(F.col("s.unit_file")).alias("unit_file"),
        F.when(is_new, F.lit(run_at).cast("timestamp")).otherwise(F.col("s.written_at")).alias("written_at"),
    ]
    for c in LEGACY_COLUMNS:
        if c == "serial_number":
            cols.append(serial.alias(c))
        elif c == "result":
            cols.append(result.alias(c))
        else:
            cols.append(F.when(is_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c))
    cols.append(action.alias("action"))
    return joined.select(*cols)


def device_unit_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device unit store after merging the newest units of the landed
    exports (merge time: the newest landing time)."""
    store = tables.device_units(spark, tables_dir)
    merged = merge_units(store, last_units(spark, tables_dir), _run_at(spark, tables_dir))
    return merged.select(
        "unit_file", "written_at", "serial_number", "result", "timestamp", "status", "oem_name", "model_name", "capacity", "action"
    )


def _blank_equal(a: Column, b: Column) -> Column:
    return F.coalesce(a, F.lit("")) == F.coalesce(b, F.lit(""))


def unit_store_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored units against the units the landed exports would write."""
    s = tables.device_units(spark, tables_dir).withColumn("_in", F.lit(True)).alias("s")
    n = last_units(spark, tables_dir).withColumn("_in", F.lit(True)).alias("n")
    joined = s.join(n, (F.col("s.serial_number") == F.col("n.serial_number")) & (F.col("s.result") == F.col("n.result")), "full_outer")
    diffs = sum((F.when(_blank_equal(F.col(f"s.{c}"), F.col(f"n.{c}")), 0).otherwise(1) for c in LEGACY_COLUMNS), F.lit(0))
    both = F.col("s._in").isNotNull() & F.col("n._in").isNotNull()
    state = (
        F.when(F.col("n._in").isNull(), F.lit("only_store"))
        .when(F.col("s._in").isNull(), F.lit("only_new"))
        .when(diffs == 0, F.lit("same"))
        .otherwise(F.lit("different"))
    )
    return joined.select(
        F.coalesce("s.serial_number", "n.serial_number").alias("serial_number"),
        F.coalesce("s.result", "n.result").alias("result"),
        state.alias("state"),
        F.when(both, diffs).cast("int").alias("n_diff_columns"),
    )


def unit_store_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per legacy column: values that are the words None or nan, blanks, and
    values that still start with a serial prefix."""
    store = tables.device_units(spark, tables_dir)
    cells = F.array(*[F.struct(F.lit(i + 1).alias("col_pos"), F.lit(c).alias("column_name"), F.col(c).alias("v")) for i, c in enumerate(LEGACY_COLUMNS)])
    long = store.select(F.inline(cells))
    v = F.col("v")
    return long.groupBy("col_pos", "column_name").agg(
        F.count_if(v == "None").alias("n_none"),
        F.count_if(v == "nan").alias("n_nan"),
        F.count_if(v.isNull() | (v == "")).alias("n_blank"),
        F.count_if(v.startswith("imei:") | v.startswith("IMEI:")).alias("n_prefixed"),
    )


def unit_store_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials stored with both a Pass and a Fail file, and which is newer."""
    store = tables.device_units(spark, tables_dir)
    per = store.groupBy("serial_number").agg(
        F.max(F.when(F.col("result") == "Pass", F.col("written_at"))).alias("pass_written"),
        F.max(F.when(F.col("result") == "Fail", F.col("written_at"))).alias("fail_written"),
        F.count_if(F.col("result") == "Pass").alias("_np"),
        F.count_if(F.col("result") == "Fail").alias("_nf"),
    )
    both = per.where((F.col("_np") > 0) & (F.col("_nf") > 0))
    newer = (
        F.when(F.col("pass_written") > F.col("fail_written"), F.lit("Pass"))
        .when(F.col("fail_written") > F.col("pass_written"), F.lit("Fail"))
        .otherwise(F.lit("tie"))
    )
    return both.select("serial_number", "pass_written", "fail_written", newer.alias("newer"))
