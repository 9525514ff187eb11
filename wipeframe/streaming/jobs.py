"""Incremental jobs over landing folders, with Structured Streaming.

Export files and server responses land continuously.  Each job reads its
landing path as a file stream; the stream checkpoint records which files
were processed, so a restart resumes without repeats or gaps.  Every
micro-batch is handled in ``foreachBatch`` and writes its output to a new
attempt folder under its batch id; readers take the newest complete attempt
of each batch, so a retried batch counts once and nothing is deleted.

A landing file holds whole export files (one row per file), so work that
must see all of one file -- the distinct within the file, its column list
-- is complete inside the batch that brings it.  No watermark is used: a
late file is never dropped.

Each ``*_stream`` function starts the stream and returns the query; the
``(spark, tables_dir)`` jobs run it over a table until everything available
is processed and return the accumulated result.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wipeframe.functions import values as V
from wipeframe.operators import legacy
from wipeframe.operators.ordered import running_by_key
from wipeframe.operators import records as rec
from wipeframe.operators import render
from wipeframe.plans import common
from wipeframe.plans.flattening import report_summary
from wipeframe.session import run_dir, staged
from wipeframe.sources import tables
from wipeframe.sources.documents import parse_reports

FILE = ["source_id"]


def table_path(tables_dir: str, name: str) -> str:
    """A stream path that matches exactly one table file of ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"


def read_landing(spark: SparkSession, path: str, schema, files_per_batch: int = 1000) -> DataFrame:
    """The landing folder as a stream; a backlog comes in batches of
    ``files_per_batch`` files."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(path)


def _start(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def _write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's output to a new attempt folder of that batch; a
    retried batch adds a newer attempt and readers take the newest."""
    stamp = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{folder}/batch_id={batch_id}/attempt={stamp}")


def _batch_paths(spark: SparkSession, folder: str, below: int | None = None) -> list[tuple[int, str]]:
    """(batch id, newest complete attempt) per batch, in batch order; reads
    folder listings only."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    found = []
    for batch in fs.listStatus(base):
        name = batch.getPath().getName()
        if not name.startswith("batch_id="):
            continue
        batch_id = int(name.split("=", 1)[1])
        if below is not None and batch_id >= below:
            continue
        attempts = sorted(
            a.getPath().toString()
            for a in fs.listStatus(batch.getPath())
            if a.getPath().getName().startswith("attempt=") and fs.exists(jvm.org.apache.hadoop.fs.Path(a.getPath(), "_SUCCESS"))
        )
        if attempts:
            found.append((batch_id, attempts[-1]))
    return sorted(found)


def _read_batches(spark: SparkSession, folder: str, schema, below: int | None = None) -> DataFrame:
    paths = [p for _, p in _batch_paths(spark, folder, below)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def _file_reports(batch: DataFrame) -> DataFrame:
    """Reports of the files in one batch, and a row for each unreadable file."""
    docs = batch.select(F.col("file_path").alias("source_id"), "site", "landed_at", "content")
    parsed = parse_reports(docs, "content", ["source_id", "site", "landed_at"])
    return rec.nested_reports(parsed, [*common.LANDED_KEEP, "reject", "n_chars"], rejects=True)


def _file_records(reports: DataFrame) -> DataFrame:
    return rec.erasure_records(reports.where(F.col("reject").isNull()), common.LANDED_KEEP)


# -- incremental raw export ------------------------------------------------------

RAW_SCHEMA = "source_id string, report_pos int, erasure_pos int, xml string"
REJECT_SCHEMA = "source_id string, reason string, n_chars int"


def incremental_export_stream(spark: SparkSession, landing: str, out_dir: str, schema, available_now: bool = True, files_per_batch: int = 1000) -> StreamingQuery:
    """Raw documents of every landed file, each file cleaned on its own and
    rendered with its own columns; unreadable files go to ``rejects``."""
    stream = read_landing(spark, landing, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        reports = staged(_file_reports(batch))
        records = _file_records(reports)
        rejects = reports.where(F.col("reject").isNotNull()).select("source_id", F.col("reject").alias("reason"), "n_chars")
        clean = rec.with_columns(rec.clean_records(records, FILE), records, FILE)
        out = clean.select(*rec.ORDER, render.raw_unit_xml(F.col("columns"), F.col("fields")).alias("xml"))
        _write_batch(out, f"{out_dir}/records", batch_id)
        _write_batch(rejects, f"{out_dir}/rejects", batch_id)

    return _start(stream, handle, f"{out_dir}/_checkpoint", available_now)


def incremental_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files exported incrementally; the records written so far."""
    out = run_dir(spark, "incremental_export")
    schema = tables.read_table(spark, tables_dir, "landed_exports").schema
    incremental_export_stream(spark, table_path(tables_dir, "landed_exports"), out, schema).awaitTermination()
    return _read_batches(spark, f"{out}/records", RAW_SCHEMA)


# -- hourly counts ----------------------------------------------------------------

COUNT_SCHEMA = "location string, hour timestamp, n_erasures bigint, n_pass bigint"


def erasure_counts_stream(spark: SparkSession, landing: str, out_dir: str, schema, available_now: bool = True, files_per_batch: int = 1000) -> StreamingQuery:
    """Per batch, hourly counts per location of its files' clean records."""
    stream = read_landing(spark, landing, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = _file_records(_file_reports(batch))
        rows = rec.clean_values(
            records, FILE,
            location=rec.clean_field("user_data.fields.r_location"),
            utc=V.offset_timestamp(rec.clean_field("erasure.timestamp")),
            result=V.result_flag(rec.clean_field("erasure.state")),
        )
        counts = rows.where(F.col("utc").isNotNull()).groupBy("location", V.utc_hour(F.col("utc")).alias("hour")).agg(
            F.count("*").alias("n_erasures"), F.count_if(F.col("result") == "Pass").alias("n_pass")
        )
        _write_batch(counts, f"{out_dir}/counts", batch_id)

    return _start(stream, handle, f"{out_dir}/_checkpoint", available_now)


def current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts as of now: every batch's partial counts summed per key."""
    parts = _read_batches(spark, f"{out_dir}/counts", COUNT_SCHEMA)
    return parts.groupBy("location", "hour").agg(F.sum("n_erasures").alias("n_erasures"), F.sum("n_pass").alias("n_pass"))


def streaming_erasure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "streaming_erasure_counts")
    schema = tables.read_table(spark, tables_dir, "landed_exports").schema
    erasure_counts_stream(spark, table_path(tables_dir, "landed_exports"), out, schema).awaitTermination()
    return current_counts(spark, out)


# -- first copy of each document -------------------------------------------------

FIRST_SCHEMA = "document_id string, source_id string, report_pos int, landed_at timestamp"


def dedupe_documents_stream(spark: SparkSession, landing: str, out_dir: str, schema, available_now: bool = True, files_per_batch: int = 1000) -> StreamingQuery:
    """Emit each report the first time its document id lands.

    Seen ids are the emitted rows themselves (kept without limit); a batch
    emits, per id, its first report by (landed_at, file_path, report_pos) if
    none that early was emitted before, and every report with a null id.  A
    file that arrives late can so precede an emitted report; ``first_copies``
    settles which one counts.
    """
    stream = read_landing(spark, landing, schema, files_per_batch)
    emitted = f"{out_dir}/emitted"

    def handle(batch: DataFrame, batch_id: int) -> None:
        docs = batch.select(F.col("file_path").alias("source_id"), "landed_at", "content")
        reports = report_summary(parse_reports(docs, "content", ["source_id", "landed_at"]), ["landed_at"])
        firsts = (
            reports.where(F.col("document_id").isNotNull())
            .groupBy("document_id")
            .agg(F.min(F.struct("landed_at", "source_id", "report_pos")).alias("f"))
            .select("document_id", "f.source_id", "f.report_pos", "f.landed_at")
        )
        seen = _read_batches(spark, emitted, FIRST_SCHEMA, below=batch_id).where(F.col("document_id").isNotNull())
        f, s = firsts.alias("f"), seen.alias("s")
        as_early = F.struct("s.landed_at", "s.source_id", "s.report_pos") <= F.struct("f.landed_at", "f.source_id", "f.report_pos")
        firsts = f.join(s, (F.col("f.document_id") == F.col("s.document_id")) & as_early, "left_anti")
        nulls = reports.where(F.col("document_id").isNull()).select("document_id", "source_id", "report_pos", "landed_at")
        _write_batch(firsts.unionByName(nulls), emitted, batch_id)

    return _start(stream, handle, f"{out_dir}/_checkpoint", available_now)


def first_copies(spark: SparkSession, out_dir: str) -> DataFrame:
    """The emitted reports as of now: the earliest of each document id and all
    without one."""
    emitted = _read_batches(spark, f"{out_dir}/emitted", FIRST_SCHEMA)
    first = emitted.where(F.col("document_id").isNotNull()).groupBy("document_id").agg(F.min(F.struct("landed_at", "source_id", "report_pos")).alias("f"))
    return first.select("document_id", "f.source_id", "f.report_pos", "f.landed_at").unionByName(emitted.where(F.col("document_id").isNull()))


def streaming_dedupe_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "streaming_dedupe_documents")
    schema = tables.read_table(spark, tables_dir, "landed_exports").schema
    dedupe_documents_stream(spark, table_path(tables_dir, "landed_exports"), out, schema).awaitTermination()
    return first_copies(spark, out)


# -- unit store kept current -----------------------------------------------------

def unit_upsert_stream(spark: SparkSession, landing: str, store_dir: str, out_dir: str, schema, available_now: bool = True, files_per_batch: int = 1000) -> StreamingQuery:
    """Merge each batch's newest units into the store.

    Each batch writes a new store version under ``versions/batch_id=<n>``;
    batch ``n`` reads the newest version below ``n``, so a retried batch
    rebuilds the same version from the same input.  Units carry their landing order, and
    a new unit replaces a stored one only when it is later in that order.
    """
    stream = read_landing(spark, landing, schema, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = _file_records(_file_reports(batch))
        units = legacy.legacy_units(records, FILE, ("landed_at",))
        order = ["landed_at", "source_id", "report_pos", "erasure_pos"]
        newest = legacy.last_units(units, order).withColumn("_order", F.struct(*order))
        previous = _latest_version(spark, out_dir, batch_id)
        store = spark.read.parquet(previous) if previous else spark.read.parquet(store_dir).withColumn("_order", F.lit(None).cast(newest.schema["_order"].dataType))
        s, n = store.alias("s"), newest.alias("n")
        keys = (F.col("s.serial_number") == F.col("n.serial_number")) & (F.col("s.result") == F.col("n.result"))
        joined = s.join(n, keys, "full_outer")
        take_new = F.col("n._order").isNotNull() & (F.col("s._order").isNull() | (F.col("n._order") > F.col("s._order")))
        cols = [
            F.when(take_new, legacy.unit_file_name(F.col("n.serial_number"), F.col("n.result"))).otherwise(F.col("s.unit_file")).alias("unit_file"),
            F.when(take_new, F.col("n.landed_at")).otherwise(F.col("s.written_at")).alias("written_at"),
        ]
        cols += [F.when(take_new, F.col(f"n.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in legacy.LEGACY_COLUMNS]
        cols.append(F.when(take_new, F.col("n._order")).otherwise(F.col("s._order")).alias("_order"))
        _write_batch(joined.select(*cols), f"{out_dir}/versions", batch_id)

    return _start(stream, handle, f"{out_dir}/_checkpoint", available_now)


def _latest_version(spark: SparkSession, out_dir: str, below: int | None = None) -> str | None:
    """The store written by the newest batch (below ``below``), if any."""
    versions = _batch_paths(spark, f"{out_dir}/versions", below)
    return versions[-1][1] if versions else None


def streaming_unit_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "streaming_unit_upsert")
    schema = tables.read_table(spark, tables_dir, "landed_exports").schema
    store = f"{tables_dir.rstrip('/')}/device_units.parquet"
    unit_upsert_stream(spark, table_path(tables_dir, "landed_exports"), store, out, schema).awaitTermination()
    latest = _latest_version(spark, out)
    current = spark.read.parquet(latest) if latest else tables.device_units(spark, tables_dir)
    return current.select("unit_file", "written_at", "serial_number", "result", "timestamp", "status", "model_name", "capacity")


# -- error streaks of pulls ------------------------------------------------------

PULL_SCHEMA = "pull_id string, request_id bigint, requested_at timestamp, outcome string"


def pulls_stream(spark: SparkSession, landing: str, out_dir: str, schema, available_now: bool = True, files_per_batch: int = 1000) -> StreamingQuery:
    """Triage each landed response once (by pull id) into a pull log."""
    stream = read_landing(spark, landing, schema, files_per_batch)
    log = f"{out_dir}/pulls"

    def handle(batch: DataFrame, batch_id: int) -> None:
        triaged = batch.dropDuplicates(["pull_id"]).select(
            "pull_id", "request_id", "requested_at", common.triage_outcome(F.col("status"), F.col("body")).alias("outcome")
        )
        seen = _read_batches(spark, log, PULL_SCHEMA, below=batch_id).select("pull_id")
        triaged = triaged.join(seen, "pull_id", "left_anti")
        _write_batch(triaged, log, batch_id)

    return _start(stream, handle, f"{out_dir}/_checkpoint", available_now)


def error_streaks(pulls: DataFrame, min_length: int = 3) -> DataFrame:
    """Maximal runs of consecutive error pulls per request: consecutive
    errors share the count of non-error pulls before them."""
    flagged = pulls.withColumn("_ok", (F.col("outcome") != "error").cast("int"))
    scanned = running_by_key(flagged, "request_id", ["requested_at", "pull_id"], "requested_at", ["_ok"])
    errs = scanned.where(F.col("outcome") == "error")
    islands = errs.groupBy("request_id", F.col("_sum__ok").alias("_island")).agg(
        F.min(F.struct("requested_at", "pull_id")).alias("first"),
        F.max(F.struct("requested_at", "pull_id")).alias("last"),
        F.count("*").cast("int").alias("n_pulls"),
    )
    return islands.where(F.col("n_pulls") >= min_length).select(
        "request_id",
        F.col("first.pull_id").alias("first_pull"),
        F.col("last.pull_id").alias("last_pull"),
        F.col("first.requested_at").alias("started"),
        F.col("last.requested_at").alias("ended"),
        "n_pulls",
    )


def pull_error_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_dir(spark, "pull_error_streaks")
    schema = tables.read_table(spark, tables_dir, "export_pulls").schema
    pulls_stream(spark, table_path(tables_dir, "export_pulls"), out, schema).awaitTermination()
    return error_streaks(_read_batches(spark, f"{out}/pulls", PULL_SCHEMA))
