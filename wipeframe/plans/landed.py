"""Jobs over whole landed files: the export run with its account, when reports
arrive, and storage that nobody has erased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.functions import values as V
from wipeframe.functions.arrays import explode_rows
from wipeframe.operators import flatten as fl
from wipeframe.operators import legacy
from wipeframe.operators import records as rec
from wipeframe.operators.ordered import running_by_key
from wipeframe.operators.search import REPORT_DATE_FIELD
from wipeframe.plans import common
from wipeframe.session import staged
from wipeframe.sources import tables

COUNTS = ("n_reports", "n_erasures", "n_repeated", "n_no_document_id", "n_raw", "n_no_serial", "n_overwritten", "n_device_files")


def staged_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reports of all landed files, and a row for each unreadable file,
    parsed once and kept: every output of a run starts here."""
    keep = [*common.LANDED_KEEP, "reject", "n_chars"]
    return staged(rec.nested_reports(common.landed_parsed(spark, tables_dir), keep, rejects=True))


def erasure_fates(files: DataFrame, reports: DataFrame) -> DataFrame:
    """One row per landed file: whether it was read, and what became of each of
    its erasures.

    An erasure repeats an earlier one, lacks a document id, or gives a raw
    document; of these, some lack a serial, some are overwritten by a later unit
    of the same serial and result, and the others give a device file.  Each step
    adds its counts per file, and they are summed up once.
    """
    records = rec.erasure_records(reports.where(F.col("reject").isNull()))
    known = rec.field(rec.DOCUMENT_ID).isNotNull()
    first = rec.distinct_values(records, known=known, serial_number=legacy.legacy_value("serial_number"), result=legacy.legacy_value("result"))
    first = staged(first)
    units = legacy.last_units(first.where("known").drop("known"))
    count = lambda c: F.when(c, 1).otherwise(0).cast("bigint")
    parts = [
        files.select("source_id"),
        reports.select("source_id", "reject", count(F.col("report_pos").isNotNull()).alias("n_reports"), F.coalesce(F.size("erasures"), F.lit(0)).cast("bigint").alias("n_erasures")),
        first.select(
            "source_id", F.lit(1).cast("bigint").alias("distinct"), count(~F.col("known")).alias("n_no_document_id"),
            count(F.col("known")).alias("n_raw"), count(F.col("known") & F.col("serial_number").isNull()).alias("n_no_serial"),
        ),
        units.select("source_id", F.lit(1).cast("bigint").alias("n_device_files")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    summed = [c for c in (*COUNTS, "distinct") if c not in ("n_repeated", "n_overwritten")]
    per = rows.groupBy("source_id").agg(F.max("reject").alias("reject"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in summed))
    per = per.withColumn("n_repeated", F.col("n_erasures") - F.col("distinct"))
    per = per.withColumn("n_overwritten", F.col("n_raw") - F.col("n_no_serial") - F.col("n_device_files"))
    return per.select(F.col("source_id").alias("file_path"), F.coalesce("reject", F.lit("read")).alias("status"), *COUNTS)


def landed_export_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The account of a whole export run over the landed files (``plans.runs``
    writes the outputs)."""
    files = tables.landed_documents(spark, tables_dir)
    return erasure_fates(files, staged_reports(spark, tables_dir)).select(
        "file_path", "status", "n_reports", "n_erasures", "n_repeated", "n_no_document_id", "n_raw", "n_no_serial", "n_overwritten", "n_device_files"
    )


def report_time() -> Column:
    """A report's own date, read as UTC; null if missing or unreadable."""
    return V.iso_prefix_utc(F.element_at("description", F.lit(REPORT_DATE_FIELD)))


def landing_delay_by_site(spark: SparkSession, tables_dir: str, percents: tuple[int, ...] = (50, 90, 99)) -> DataFrame:
    """Per site and report month, how long reports take to land: exact quantiles
    that are delays of real reports.

    Equal delays are counted first.  Their counts are then added up in order by a
    scan that splits a large site over many tasks, and each quantile is the first
    delay whose running count reaches its share.
    """
    reports = common.landed_nested(spark, tables_dir).select("site", "landed_at", report_time().alias("reported")).where(F.col("reported").isNotNull())
    month = V.utc_month(F.col("reported"))
    delay = F.unix_micros("landed_at") - F.unix_micros("reported")
    # one text names a group, with or without a site
    group = F.concat(month.cast("string"), F.coalesce(F.concat(F.lit("="), "site"), F.lit("")))
    counts = reports.groupBy(group.alias("group"), "site", month.alias("month"), delay.alias("delay")).agg(F.count("*").alias("n"))
    totals = counts.groupBy("group", "site", "month").agg(F.sum("n").alias("n_reports"), F.min("delay").alias("min"), F.max("delay").alias("max"))
    ranked = running_by_key(counts.select("group", "delay", "n"), "group", ["delay"], "delay", ["n"])
    joined = ranked.select("group", "delay", F.col("_sum_n").cast("bigint").alias("below")).join(totals, "group")
    reached = [F.min(F.when(F.col("below") * 100 >= F.col("n_reports") * p, F.col("delay"))).alias(f"p{p}") for p in percents]
    hours = lambda c: (F.col(c) / F.lit(3_600_000_000.0)).alias(f"{c}_h")
    per = joined.groupBy("group", "site", "month", "n_reports", "min", "max").agg(*reached)
    return per.select("site", "month", "n_reports", hours("min"), *(hours(f"p{p}") for p in percents), hours("max"))


def _disk_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disk entry of every report, and whether a successful erasure of that
    report covers it: any if it is the only entry, else one of its type."""
    nested = common.landed_nested(spark, tables_dir).withColumn("report_time", report_time())
    done = F.filter("erasures", lambda e: F.element_at(e, F.lit("erasure.state")).eqNullSafe(F.lit("Successful")))
    target = F.lit("erasure.target.type")
    covers = lambda e, d: (F.size("disks") == 1) | (F.map_contains_key(e, target) & fl.same_type(d, F.element_at(e, target)))
    disks = F.transform("disks", lambda d: F.struct(F.element_at(d, F.lit("disk.serial")).alias("serial"), F.exists("done", lambda e: covers(e, d)).alias("covered")))
    imei = F.element_at("hardware", F.lit("hardware.system.imei"))
    rows = nested.withColumn("done", done).select("source_id", "report_pos", "report_time", "site", imei.alias("imei"), disks.alias("disks"))
    entries = explode_rows(rows, ["source_id", "report_pos", "report_time", "site", "imei"], F.col("disks"), "disk", pos="i")
    identified = V.is_device_serial(F.col("imei")) & F.col("disk.serial").isNotNull()
    return entries.select(
        "source_id", "report_pos", (F.col("i") + 1).cast("int").alias("disk_pos"), "report_time", "site", "imei",
        F.col("disk.serial").alias("disk_serial"), F.col("disk.covered").alias("covered"), identified.alias("identified"),
    )


def unerased_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disks that no successful erasure covers in the latest report listing them:
    devices that could leave with data on them."""
    entries = _disk_entries(spark, tables_dir).where("identified")
    # Of a disk's entries in its latest report a covered one comes last.
    last = F.max(F.struct("report_time", "source_id", "report_pos", "covered", "site")).alias("last")
    disks = entries.groupBy("imei", "disk_serial").agg(last, F.max("covered").alias("erased_before"))
    return disks.where(~F.col("last.covered")).select("imei", "disk_serial", "last.source_id", "last.report_pos", "last.report_time", "last.site", "erased_before")


def unidentified_storage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disk entries without a device or disk identity, whose erasure cannot be
    shown whatever their reports say."""
    entries = _disk_entries(spark, tables_dir).where("not identified")
    return entries.select("source_id", "report_pos", "disk_pos", "site", "imei", "disk_serial", "covered")
