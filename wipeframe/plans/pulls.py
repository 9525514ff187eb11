"""Jobs over the report server's responses: triage, search, exports, audits.

A pull is one response of the report server to one export request.  Each
distinct pull is one run of an export: its body is parsed, its reports are
searched with the request's terms, flattened and cleaned within the run,
then written in the request's layout (raw, per device or CSV).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.functions import values as V
from wipeframe.functions.arrays import explode_rows
from wipeframe.operators import legacy
from wipeframe.operators import records as rec
from wipeframe.operators import render
from wipeframe.operators.flatten import with_nodes
from wipeframe.operators.ordered import running_by_key
from wipeframe.operators.search import meeting_terms
from wipeframe.plans import common
from wipeframe.plans.devices import last_per_device_result
from wipeframe.plans.flattening import nested_with_summary, report_summary
from wipeframe.session import staged
from wipeframe.sources import tables
from wipeframe.sources.documents import parse_reports

RUN = ["source_id"]
REPORT = ["source_id", "report_pos"]

# DuckDB statements over the input tables that state the same results.
_TRIAGED_PULLS_SQL = """
WITH p AS (SELECT DISTINCT pull_id, request_id, requested_at, status, body FROM export_pulls)
SELECT pull_id, request_id, requested_at, status,
       CASE WHEN status = 200 AND body IS NOT NULL AND length(body) > 0 THEN 'ok'
            WHEN status = 200 THEN 'empty'
            WHEN coalesce(strpos(body, 'NO REPORTS FOUND') > 0, false) THEN 'empty'
            ELSE 'error' END AS outcome
FROM p
"""

TRIAGE_RESPONSES_SQL = f"""
SELECT pull_id, request_id, status, outcome FROM ({_TRIAGED_PULLS_SQL}) t
"""

PULL_GAPS_SQL = f"""
WITH s AS (
  SELECT request_id, pull_id, requested_at,
         lag(requested_at) OVER (PARTITION BY request_id ORDER BY requested_at, pull_id) AS prev_at
  FROM ({_TRIAGED_PULLS_SQL}) t WHERE outcome IN ('ok', 'empty'))
SELECT request_id, pull_id, requested_at, prev_at,
       (epoch_us(requested_at) - epoch_us(prev_at)) / 3600000000.0 AS gap_hours
FROM s WHERE prev_at IS NOT NULL
"""

PULL_ERROR_STREAKS_SQL = f"""
WITH t AS (
  SELECT request_id, pull_id, requested_at, outcome,
         row_number() OVER (PARTITION BY request_id ORDER BY requested_at, pull_id) AS n
  FROM ({_TRIAGED_PULLS_SQL}) p),
e AS (
  SELECT *, n - row_number() OVER (PARTITION BY request_id ORDER BY requested_at, pull_id) AS island
  FROM t WHERE outcome = 'error')
SELECT request_id,
       arg_min(pull_id, n) AS first_pull, arg_max(pull_id, n) AS last_pull,
       min(requested_at) AS started, max(requested_at) AS ended, count(*)::INTEGER AS n_pulls
FROM e GROUP BY request_id, island HAVING count(*) >= 3
"""


def triage_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct pull labelled ok, empty or error."""
    return common.labelled_pulls(spark, tables_dir).select("pull_id", "request_id", "status", "outcome").dropDuplicates(["pull_id"])


def _requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.requests(spark, tables_dir)


def _pull_reports(spark: SparkSession, tables_dir: str, layout: str | None = None, with_paths: bool = False) -> DataFrame:
    """Parsed reports of ok pulls (optionally of one layout, or only of requests
    that list column paths), with the request's settings carried on each row.
    Bodies that are not wanted are dropped before they are parsed.

    A response that landed twice gives its reports twice.  Dropping them here
    would sort and shuffle all bodies; jobs drop them from their narrow rows, and
    cleaning within runs does so anyway."""
    req = _requests(spark, tables_dir).select("request_id", "layout", "file_prefix", "column_paths", "delimiter", "sub_delimiter")
    docs = common.labelled_pulls(spark, tables_dir).where(F.col("outcome") == "ok").join(req, "request_id", "left")
    if layout is not None:
        docs = docs.where(F.col("layout") == layout)
    if with_paths:
        docs = docs.where(F.col("column_paths").isNotNull())
    docs = docs.withColumn("source_id", F.col("pull_id"))
    keep = ["source_id", "request_id", "requested_at", "file_prefix", "column_paths", "delimiter", "sub_delimiter"]
    return parse_reports(docs, "body", keep)


def _searched(parsed: DataFrame, spark: SparkSession, tables_dir: str, keep: list[str]) -> DataFrame:
    nested = rec.nested_reports(parsed, keep)
    return meeting_terms(nested, tables.search_terms(spark, tables_dir))


def search_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports of ok pulls that meet every search term of their request."""
    parsed = _pull_reports(spark, tables_dir)
    return _searched(parsed, spark, tables_dir, ["request_id"]).select("request_id", "source_id", "report_pos").distinct()


def rejected_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files and ok pull bodies that cannot be read, with the reason."""
    landed = common.landed_parsed(spark, tables_dir).where(F.col("reject").isNotNull())
    pulled = common.ok_pull_parsed(spark, tables_dir).where(F.col("reject").isNotNull())
    cols = [F.col("source_id"), F.col("reject").alias("reason"), F.col("n_chars")]
    return landed.select(*cols).unionByName(pulled.select(*cols).distinct())


def _path_values(parsed: DataFrame) -> DataFrame:
    """Per report, what each listed column path finds: ``found`` holds the
    values of the matching leaves in document order; ``values`` joins them by the
    sub-delimiter (null leaf as ''), null when no leaf matches.  Paths match
    case-insensitively on the renamed path."""
    nodes = with_nodes(parsed.where(F.col("report_pos").isNotNull()))
    leaves = F.transform(
        F.filter("tree", lambda n: n["leaf"]),
        lambda n: F.struct(F.lower(F.array_join(n["path"], ".")).alias("p"), n["value"].alias("v")),
    )
    paths = F.coalesce(F.col("column_paths"), F.array().cast("array<string>"))
    start = F.transform(paths, lambda _: F.array().cast("array<string>"))
    matched = F.aggregate(
        leaves,
        start,
        lambda acc, leaf: F.zip_with(
            acc, paths, lambda a, p: F.when(F.lower(p) == leaf["p"], F.concat(a, F.array(leaf["v"]))).otherwise(a)
        ),
    )
    sub = F.coalesce(F.col("sub_delimiter"), F.lit("#"))
    values = F.transform("found", lambda a: F.when(F.size(a) > 0, F.call_function("array_join", a, sub, F.lit(""))))
    return nodes.withColumn("found", matched).withColumn("values", values)


def select_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each report of an ok pull projected on its request's column paths."""
    vals = _path_values(_pull_reports(spark, tables_dir, with_paths=True))
    vals = vals.select(*REPORT, "column_paths", "values").dropDuplicates(REPORT)
    cells = F.arrays_zip(F.col("column_paths").alias("path"), F.col("values").alias("value"))
    rows = explode_rows(vals, ["source_id", "report_pos"], cells, "c", pos="i")
    return rows.select(
        "source_id", "report_pos", (F.col("i") + 1).cast("int").alias("col_pos"), F.col("c.path").alias("path"), F.col("c.value").alias("value")
    )


def export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each projected report as one CSV line in its request's delimiters."""
    vals = _path_values(_pull_reports(spark, tables_dir, with_paths=True))
    return vals.select("request_id", *REPORT, render.csv_line(F.col("values"), _delimiter()).alias("line")).dropDuplicates(REPORT)


def _delimiter() -> Column:
    return F.coalesce(F.col("delimiter"), F.lit(","))


def _searched_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the reports of csv requests hold in the requested columns, for the
    reports that meet the search terms."""
    found = _searched(_path_values(_pull_reports(spark, tables_dir, "csv")), spark, tables_dir, ["request_id", "delimiter", "found", "values"])
    return found.select("request_id", *REPORT, "delimiter", "found", "values").dropDuplicates(REPORT)


def csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole CSV job: csv requests' searched reports as CSV lines."""
    vals = _searched_csv(spark, tables_dir)
    return vals.select("request_id", F.col("source_id").alias("pull_id"), "report_pos", render.csv_line(F.col("values"), _delimiter()).alias("line"))


def csv_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header line of each csv request: its column paths, quoted like any
    other fields."""
    req = tables.requests(spark, tables_dir).where(F.col("layout") == "csv")
    paths = F.coalesce("column_paths", F.array().cast("array<string>"))
    return req.select("request_id", render.csv_line(paths, _delimiter()).alias("header"))


def csv_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well each requested csv column is filled: lines whose report has a
    leaf at its path, has one with a value, and has several."""
    requested = explode_rows(tables.requests(spark, tables_dir).where(F.col("layout") == "csv"), ["request_id"], F.col("column_paths"), "path", pos="i")
    vals = _searched_csv(spark, tables_dir).select("request_id", F.explode(F.array(F.lit(None).cast("array<array<string>>"), F.col("found"))).alias("found"))
    lines = vals.select("request_id", F.posexplode_outer("found").alias("i", "leaves"))
    held = F.filter("leaves", lambda v: v.isNotNull())
    per = lines.groupBy("request_id", "i").agg(
        F.count("*").alias("n"),
        F.count_if(F.size("leaves") > 0).alias("found"),
        F.count_if(F.size(held) > 0).alias("filled"),
        F.count_if(F.size("leaves") > 1).alias("repeated"),
    )
    total = per.where(F.col("i").isNull()).select("request_id", F.col("n").alias("n_lines"))
    joined = requested.join(total, "request_id", "left").join(per, ["request_id", "i"], "left")
    zero = lambda c, name: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(name)
    return joined.select(
        "request_id", (F.col("i") + 1).cast("int").alias("col_pos"), "path",
        zero("n_lines", "n_lines"), zero("found", "n_found"), zero("filled", "n_filled"), zero("repeated", "n_repeated"),
    )


def _run_records(spark: SparkSession, tables_dir: str, layout: str | None, search: bool = True) -> DataFrame:
    """Flat records of each run (pull) of ``layout``, searched."""
    parsed = _pull_reports(spark, tables_dir, layout)
    keep = ["request_id", "requested_at", "file_prefix"]
    nested = rec.nested_reports(parsed, keep)
    if search:
        nested = meeting_terms(nested, tables.search_terms(spark, tables_dir))
    return rec.erasure_records(nested, keep)


def run_name(prefix, requested_at):
    return F.concat(prefix, F.lit("rawExport_"), V.utc_compact(requested_at), F.lit(".xml"))


def raw_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole raw job: per run, searched records cleaned within the run
    and rendered as raw documents with the run's own columns."""
    records = staged(_run_records(spark, tables_dir, "raw"))
    out = rec.with_columns(rec.clean_records(records, RUN), records, RUN)
    return out.select(
        F.col("source_id").alias("pull_id"),
        "report_pos",
        "erasure_pos",
        run_name(F.col("file_prefix"), F.col("requested_at")).alias("file_name"),
        render.raw_unit_xml(F.col("columns"), F.col("fields")).alias("xml"),
    )


def device_export_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy units of every device run (clean records within the run)."""
    records = _run_records(spark, tables_dir, "device")
    return legacy.legacy_units(records, RUN, ("requested_at", "file_prefix"))


def device_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole per-device job: clean units of every device run, the one
    written last per serial and result surviving."""
    units = device_export_units(spark, tables_dir)
    last = legacy.last_units(units, ["requested_at", "source_id", "report_pos", "erasure_pos"])
    return last.select(
        legacy.unit_file_name(F.col("serial_number"), F.col("result"), F.col("file_prefix")).alias("file_name"),
        "serial_number",
        "result",
        F.col("source_id").alias("pull_id"),
        legacy.device_xml(last).alias("xml"),
    )


def reference_mode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ok pull: its records with only the within-run distinct applied."""
    records = _run_records(spark, tables_dir, None, search=False)
    kept = rec.distinct_records(records, RUN)
    return kept.select(F.col("source_id").alias("pull_id"), "report_pos", "erasure_pos", "fields")


def output_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw file name of every ok pull and file name of every per-device unit."""
    req = _requests(spark, tables_dir).select("request_id", "file_prefix")
    ok = common.triaged_pulls(spark, tables_dir).where(F.col("outcome") == "ok").join(req, "request_id", "left")
    runs = ok.select(
        F.lit("run").alias("kind"),
        F.col("pull_id").alias("ref"),
        F.lit(None).cast("string").alias("result"),
        run_name(F.col("file_prefix"), F.col("requested_at")).alias("file_name"),
    )
    units = last_per_device_result(spark, tables_dir)
    devices = units.select(
        F.lit("device").alias("kind"),
        F.col("serial_number").alias("ref"),
        "result",
        legacy.unit_file_name(F.col("serial_number"), F.col("result")).alias("file_name"),
    )
    return runs.unionByName(devices)


def pull_health_by_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request and UTC day: pulls by outcome, unreadable bodies, reports."""
    pulls = common.triaged_pulls(spark, tables_dir)
    parsed = common.ok_pull_parsed(spark, tables_dir)
    parsed = parsed.select(F.col("source_id").alias("pull_id"), "report_pos", "reject").distinct()
    per_pull = parsed.groupBy("pull_id").agg(
        F.count("report_pos").alias("n_reports"), F.count("reject").alias("n_rejects")
    )
    joined = pulls.join(per_pull, "pull_id", "left")
    return joined.groupBy("request_id", V.utc_date(F.col("requested_at")).alias("day")).agg(
        F.count("*").alias("n_pulls"),
        F.count_if(F.col("outcome") == "ok").alias("n_ok"),
        F.count_if(F.col("outcome") == "empty").alias("n_empty"),
        F.count_if(F.col("outcome") == "error").alias("n_error"),
        F.count_if((F.col("outcome") == "ok") & (F.coalesce("n_rejects", F.lit(0)) > 0)).alias("n_unreadable"),
        F.coalesce(F.sum("n_reports"), F.lit(0)).cast("bigint").alias("n_reports"),
    )


def pull_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive successful pulls of each request."""
    pulls = common.triaged_pulls(spark, tables_dir).where(F.col("outcome").isin("ok", "empty"))
    scanned = running_by_key(pulls.select("request_id", "pull_id", "requested_at"), "request_id", ["requested_at", "pull_id"], "requested_at")
    prev = scanned.withColumn("prev_at", F.col("_prev")).where(F.col("_rn") > 1)
    return prev.select(
        "request_id", "pull_id", "requested_at", "prev_at", V.hours_between(F.col("requested_at"), F.col("prev_at")).alias("gap_hours")
    )


def request_report_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: reports brought in, repeats of earlier pulls, distinct
    documents and erasures of the non-repeat reports."""
    parsed = _pull_reports(spark, tables_dir)
    nested = nested_with_summary(parsed, ["request_id", "requested_at"])
    summary = meeting_terms(nested, tables.search_terms(spark, tables_dir))
    summary = summary.select("request_id", "requested_at", *REPORT, "document_id", "n_erasures").dropDuplicates(REPORT)
    first = (
        summary.where(F.col("document_id").isNotNull())
        .groupBy("request_id", "document_id")
        .agg(F.min(F.struct("requested_at", "source_id")).alias("first_pull"))
    )
    marked = summary.join(first, ["request_id", "document_id"], "left").withColumn(
        "repeat",
        F.coalesce(F.struct("requested_at", "source_id") > F.col("first_pull"), F.lit(False)),
    )
    return marked.groupBy("request_id").agg(
        F.count("*").alias("n_reports"),
        F.count_if("repeat").alias("n_repeats"),
        F.count_distinct("document_id").alias("n_distinct_docs"),
        F.coalesce(F.sum(F.when(~F.col("repeat"), F.col("n_erasures"))), F.lit(0)).cast("bigint").alias("n_erasures"),
    )


def _all_reports(spark: SparkSession, tables_dir: str, with_content: bool = False) -> DataFrame:
    """Reports of landed files and ok pulls with origin and arrival time
    (and, on request, a digest of their nested content)."""
    landed_parsed = common.landed_parsed(spark, tables_dir)
    pulled_parsed = common.ok_pull_parsed(spark, tables_dir)
    parts = []
    for parsed, origin, arrived in ((landed_parsed, "landed", "landed_at"), (pulled_parsed, "pulled", "requested_at")):
        if with_content:
            nested = nested_with_summary(parsed, [arrived])

            def entries(m):
                return F.array_sort(F.map_entries(m))

            canon = F.struct(
                *[entries(F.col(s)).alias(s) for s in ("description", "hardware", "software", "user_data")],
                F.transform("erasures", entries).alias("erasures"),
                F.transform("disks", entries).alias("disks"),
            )
            extra = [F.sha2(F.to_json(canon), 256).alias("canon")]
        else:
            nested = report_summary(parsed, [arrived])
            extra = []
        rows = nested.select(F.lit(origin).alias("origin"), *REPORT, "document_id", F.col(arrived).alias("arrived"), *extra)
        parts.append(rows.dropDuplicates(REPORT) if origin == "pulled" else rows)
    return parts[0].unionByName(parts[1])


def duplicate_report_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document ids that arrive more than once, and whether copies agree."""
    reports = _all_reports(spark, tables_dir, with_content=True).where(F.col("document_id").isNotNull())
    per = reports.groupBy("document_id").agg(
        F.count("*").alias("n_copies"),
        F.count_if(F.col("origin") == "landed").alias("n_landed"),
        F.count_if(F.col("origin") == "pulled").alias("n_pulled"),
        F.count_distinct("canon").alias("n_variants"),
        F.min("source_id").alias("first_source"),
    )
    return per.where(F.col("n_copies") > 1)


def report_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place each document id was found, in arrival order."""
    reports = _all_reports(spark, tables_dir).where(F.col("document_id").isNotNull())
    numbered = running_by_key(reports, "document_id", ["arrived", "origin", "source_id", "report_pos"], "arrived")
    return numbered.select(
        "document_id", F.col("_rn").cast("int").alias("copy_no"), "origin", "source_id", "report_pos", "arrived"
    )


def reject_rate_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and landing month (UTC): landed files, files rejected by
    reason, and the reject share -- where unreadable exports come from."""
    landed = tables.read_table(spark, tables_dir, "landed_exports").select(
        F.col("file_path").alias("source_id"), "site", V.utc_month(F.col("landed_at")).alias("month")
    )
    rejects = common.landed_parsed(spark, tables_dir).where(F.col("reject").isNotNull()).select("source_id", "reject")
    joined = landed.join(rejects, "source_id", "left")
    per = joined.groupBy("site", "month").agg(
        F.count("*").alias("n_files"),
        F.count("reject").alias("n_rejected"),
        F.count_if(F.col("reject") == "null").alias("n_null"),
        F.count_if(F.col("reject") == "empty").alias("n_empty"),
        F.count_if(F.col("reject") == "dtd").alias("n_dtd"),
        F.count_if(F.col("reject") == "malformed").alias("n_malformed"),
    )
    return per.withColumn("reject_share", F.col("n_rejected") / F.col("n_files"))
