"""Whole export runs: compute, check, write.

``raw_export``, ``device_export`` and ``csv_export`` (in ``plans.pulls``)
give the rendered rows; the runners here do what an export job does with
them.  Responses labelled ``error`` and ok bodies that cannot be read stop
the run, or -- in permissive mode -- are written to a ``rejects`` table
while the rest goes on.  Empty responses write nothing.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.operators import legacy
from wipeframe.operators import records as rec
from wipeframe.plans import analytics, common, devices, landed, pulls
from wipeframe.sinks import files
from wipeframe.sources import tables

log = logging.getLogger(__name__)


class ExportError(RuntimeError):
    """Raised when a run meets error responses or unreadable documents."""


def _unreadable(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reject").isNotNull()).select("source_id", F.col("reject").alias("reason"), "n_chars")


def _problems(spark: SparkSession, tables_dir: str, layout: str) -> DataFrame:
    """Error responses and unreadable ok bodies of one layout's pulls."""
    req = tables.requests(spark, tables_dir).where(F.col("layout") == layout).select("request_id")
    errors = common.labelled_pulls(spark, tables_dir).where(F.col("outcome") == "error").join(req, "request_id", "left_semi")
    errors = errors.select(F.col("pull_id").alias("source_id"), F.lit("error_response").alias("reason"), F.length("body").cast("int").alias("n_chars"))
    return errors.unionByName(_unreadable(pulls._pull_reports(spark, tables_dir, layout))).dropDuplicates(["source_id"])


def _check(problems: DataFrame, job: str, out_dir: str, permissive: bool) -> None:
    """Stop at the first problem, or write them all to ``rejects``."""
    if permissive:
        problems.write.mode("errorifexists").parquet(f"{out_dir}/rejects")
        return
    first = problems.limit(1).collect()
    if first:
        raise ExportError(f"{job} export stopped: {first[0]['source_id']} ({first[0]['reason']})")


def run_landed_export(spark: SparkSession, tables_dir: str, out_dir: str, permissive: bool = False) -> None:
    """The landed files in both layouts: raw documents as text part files under
    ``raw``, one named document per serial and result under ``files``.  Units
    without serial are listed in ``unit_rejects``, and ``account`` tells for each
    file what became of its erasures.  The files are parsed once."""
    reports = landed.staged_reports(spark, tables_dir)
    _check(_unreadable(reports), "landed", out_dir, permissive)
    log.info("landed export write started: %s", out_dir)
    records = rec.erasure_records(reports.where(F.col("reject").isNull()))
    files.write_text_parts(analytics.raw_documents(records), "xml", f"{out_dir}/raw")
    units = legacy.legacy_units(records)
    units.where(F.col("serial_number").isNull()).write.mode("errorifexists").parquet(f"{out_dir}/unit_rejects")
    files.write_named_files(devices.unit_documents(legacy.last_units(units)), f"{out_dir}/files")
    account = landed.erasure_fates(tables.landed_documents(spark, tables_dir), reports)
    account.write.mode("errorifexists").parquet(f"{out_dir}/account")
    log.info("landed export write ended: %s", out_dir)


def run_raw_export(spark: SparkSession, tables_dir: str, out_dir: str, permissive: bool = False) -> None:
    """One raw file per run (pull) under ``out_dir/files``."""
    _check(_problems(spark, tables_dir, "raw"), "raw", out_dir, permissive)
    log.info("raw export write started: %s", out_dir)
    files.write_raw_runs(pulls.raw_export(spark, tables_dir), f"{out_dir}/files")
    log.info("raw export write ended: %s", out_dir)


def run_device_export(spark: SparkSession, tables_dir: str, out_dir: str, permissive: bool = False) -> None:
    """One named document per serial and result under ``out_dir/files``;
    units without serial are listed in ``out_dir/unit_rejects``."""
    _check(_problems(spark, tables_dir, "device"), "device", out_dir, permissive)
    no_serial = pulls.device_export_units(spark, tables_dir).where(F.col("serial_number").isNull())
    no_serial.write.mode("errorifexists").parquet(f"{out_dir}/unit_rejects")
    log.info("device export write started: %s", out_dir)
    files.write_named_files(pulls.device_export(spark, tables_dir), f"{out_dir}/files")
    log.info("device export write ended: %s", out_dir)


def run_csv_export(spark: SparkSession, tables_dir: str, out_dir: str, permissive: bool = False, search: bool = True) -> None:
    """CSV per request, header first, under ``out_dir/csv``: the reports that meet
    the request's search terms, or without ``search`` all that its pulls brought."""
    _check(_problems(spark, tables_dir, "csv"), "csv", out_dir, permissive)
    log.info("csv export write started: %s", out_dir)
    lines = pulls.csv_export(spark, tables_dir) if search else pulls.export_csv(spark, tables_dir).withColumnRenamed("source_id", "pull_id")
    files.write_csv(lines, pulls.csv_headers(spark, tables_dir), f"{out_dir}/csv")
    log.info("csv export write ended: %s", out_dir)


def run_unit_store_merge(spark: SparkSession, tables_dir: str, store_base: str) -> str:
    """Merge the newest landed units into the store's current version under
    ``store_base`` (at first into the table ``device_units``) and make the
    result current atomically; returns the new version's path."""
    store = files.read_table(spark, store_base) if files.is_published(spark, store_base) else tables.device_units(spark, tables_dir)
    merged = devices.merge_units(store, devices.last_units(spark, tables_dir), devices._run_at(spark, tables_dir))
    return files.replace_table(merged.drop("action"), store_base)
