"""Operational reports over the clean erasure records of the landed exports.

All jobs start from clean records (distinct, with a document id, free text
cut) and read values out of the fields map with the helpers of
``functions.values``; missing or unreadable values become null and are
grouped or skipped as each report states.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wipeframe.functions import values as V
from wipeframe.functions.arrays import explode_rows
from wipeframe.operators.components import connected_components
from wipeframe.operators import flatten as fl
from wipeframe.operators import records as rec
from wipeframe.operators import render
from wipeframe.operators.ordered import running_by_key
from wipeframe.operators.records import ORDER, clean_field
from wipeframe.plans import common
from wipeframe.session import staged

LOCATION = "user_data.fields.r_location"
PLACE = "user_data.fields.r_place"
REGION = "user_data.fields.r_region"
WORKSTATION = "user_data.fields.r_workstation"
TECHNICIAN = "user_data.fields.technician_name"
MODEL = "hardware.system.model"
STANDARD = "erasure.erasure_standard_name"
FAILURE_MESSAGE = "erasure.erasure_details.failure.message"
REPORT_DATE = "description.document_log.log_entry.date"


def clean_enriched(spark: SparkSession, tables_dir: str, **values: Column) -> DataFrame:
    """Clean records with serial, result, erasure instant and some ``values``."""
    return common.landed_values(
        spark, tables_dir,
        serial=V.strip_serial_prefix(clean_field("erasure.target.serial")),
        result=V.result_flag(clean_field("erasure.state")),
        utc=V.offset_timestamp(clean_field("erasure.timestamp")),
        **values,
    )


def _pass() -> Column:
    return F.col("result") == "Pass"


def site_erasures_since(
    spark: SparkSession,
    tables_dir: str,
    location: str | None = "QXR",
    place: str | None = "Sorur_QXR",
    since: str | None = "2025-01-01T00:00:00",
) -> DataFrame:
    """Each clean erasure of one location and place since a date, with its
    device, its disk and pass or fail.  ``None`` lifts that restriction."""
    df = clean_enriched(
        spark, tables_dir,
        location=clean_field(LOCATION),
        place=clean_field(PLACE),
        reported=V.iso_prefix_utc(clean_field(REPORT_DATE)),
        manufacturer=clean_field("hardware.system.manufacturer"),
        model=clean_field(MODEL),
        disk_type=clean_field("disk.type"),
        disk_capacity=clean_field("disk.capacity"),
    )
    if location is not None:
        df = df.where(F.col("location") == location)
    if place is not None:
        df = df.where(F.col("place") == place)
    if since is not None:
        df = df.where(F.col("reported") >= V.iso_prefix_utc(F.lit(since)))
    return df.select(*ORDER, "serial", "manufacturer", "model", "disk_type", "disk_capacity", "result")


def pass_rate_by_site_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily erasures and pass rate per location and place (UTC days)."""
    df = clean_enriched(spark, tables_dir, location=clean_field(LOCATION), place=clean_field(PLACE))
    grouped = df.groupBy("location", "place", V.utc_date(F.col("utc")).alias("day"))
    out = grouped.agg(F.count("*").alias("n_erasures"), F.count_if(_pass()).alias("n_pass"))
    return out.select(
        "location", "place", "day", "n_erasures", "n_pass",
        (F.col("n_erasures") - F.col("n_pass")).alias("n_fail"),
        (F.col("n_pass") / F.col("n_erasures")).alias("pass_rate"),
    )


def site_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erasures, passes and devices by region, location and place, with
    subtotals and a grand total (``level`` tells rolled-up from null)."""
    df = clean_enriched(spark, tables_dir, region=clean_field(REGION), location=clean_field(LOCATION), place=clean_field(PLACE))
    rolled = df.rollup("region", "location", "place").agg(
        F.grouping_id().alias("gid"),
        F.count("*").alias("n_erasures"),
        F.count_if(_pass()).alias("n_pass"),
        F.count_distinct("serial").alias("n_devices"),
    )
    level = F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "region", "location", "place", "n_erasures", "n_pass", "n_devices")


def model_failure_top(spark: SparkSession, tables_dir: str, top: int = 20, min_records: int = 50) -> DataFrame:
    """The ``top`` models by failure rate among models with enough records."""
    df = clean_enriched(spark, tables_dir, model=clean_field(MODEL)).where(F.col("model").isNotNull())
    per = df.groupBy("model").agg(F.count("*").alias("n"), F.count_if(F.col("result") == "Fail").alias("n_fail"))
    per = per.where(F.col("n") >= min_records).withColumn("fail_rate", F.col("n_fail") / F.col("n"))
    ranked = per.orderBy(F.desc("fail_rate"), F.desc("n"), F.asc("model")).limit(top)
    w = Window.orderBy(F.desc("fail_rate"), F.desc("n"), F.asc("model"))
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "model", "n", "n_fail", "fail_rate")


def attempt_history(spark: SparkSession, tables_dir: str, **kept: Column) -> DataFrame:
    """Clean records of real devices numbered per serial in time order
    (nulls last, then record order), with the columns in ``kept``."""
    df = clean_enriched(spark, tables_dir, **kept).where(V.is_device_serial(F.col("serial")))
    df = df.select("*", F.col("utc").isNull().alias("_no_time"), _pass().cast("int").alias("_pass"))
    scanned = running_by_key(df, "serial", ["_no_time", "utc", *ORDER], "utc", ["_pass"])
    return scanned.select(
        "serial",
        F.col("_rn").cast("int").alias("attempt_no"),
        F.col("utc").alias("attempt_time"),
        *ORDER,
        "result",
        (F.col("_sum__pass") - F.col("_pass") > 0).alias("passed_before"),
        *kept,
    )


def device_attempt_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device, its erasure attempts in time order."""
    return attempt_history(spark, tables_dir)


def retest_after_fail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices that failed and later passed, with the time to the pass.

    Per-serial minima are aggregations joined back on the serial, so a busy
    serial is combined map-side and split by the adaptive skew join rather
    than held in one window task."""
    h = attempt_history(spark, tables_dir).where(F.col("attempt_time").isNotNull()).select("serial", "attempt_time", "result")
    fail_t = F.when(F.col("result") == "Fail", F.col("attempt_time"))
    ff = h.groupBy("serial").agg(F.min(fail_t).alias("first_fail")).where(F.col("first_fail").isNotNull())
    h2 = h.join(ff, "serial")
    pass_after = F.when((F.col("result") == "Pass") & (F.col("attempt_time") > F.col("first_fail")), F.col("attempt_time"))
    fpa = h2.groupBy("serial").agg(F.min(pass_after).alias("first_pass_after")).where(F.col("first_pass_after").isNotNull())
    h3 = h2.join(fpa, "serial")
    per = h3.groupBy("serial", "first_fail", "first_pass_after").agg(
        F.count_if((F.col("result") == "Fail") & (F.col("attempt_time") < F.col("first_pass_after"))).alias("n_fails_before")
    )
    return per.select("serial", "first_fail", "first_pass_after", "n_fails_before", V.hours_between(F.col("first_pass_after"), F.col("first_fail")).alias("hours_to_pass"))


def never_passed_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices whose every attempt failed, with the last failure."""
    h = attempt_history(spark, tables_dir, state=clean_field("erasure.state"), message=clean_field(FAILURE_MESSAGE))
    per = h.groupBy("serial").agg(
        F.count("*").alias("n_attempts"),
        F.count_if(_pass()).alias("_n_pass"),
        F.max("attempt_time").alias("last_attempt"),
        F.max_by(F.struct("state", "message"), F.col("attempt_no")).alias("_last"),
    )
    return per.where(F.col("_n_pass") == 0).select(
        "serial", "n_attempts", "last_attempt", F.col("_last.state").alias("last_state"), F.col("_last.message").alias("last_message")
    )


def multi_site_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices erased at more than one location, locations by first visit."""
    h = attempt_history(spark, tables_dir, location=clean_field(LOCATION)).where(F.col("location").isNotNull())
    firsts = h.groupBy("serial", "location").agg(F.min("attempt_no").alias("first_no"))
    per = firsts.groupBy("serial").agg(F.array_sort(F.collect_list(F.struct("first_no", "location"))).alias("visits"))
    return per.where(F.size("visits") >= 2).select(
        "serial", F.size("visits").cast("int").alias("n_locations"), F.transform("visits", lambda v: v["location"]).alias("locations")
    )


def latest_result_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's most recent outcome by erasure time."""
    h = attempt_history(spark, tables_dir)
    per = h.groupBy("serial").agg(
        F.max_by(F.struct("attempt_time", "result", "source_id"), F.col("attempt_no")).alias("last"),
        F.count("*").alias("n_attempts"),
        F.max(_pass()).alias("ever_passed"),
    )
    return per.select("serial", "last.attempt_time", "last.result", "last.source_id", "n_attempts", "ever_passed")


def first_pass_yield_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and UTC month: share of devices whose first attempt passed."""
    h = attempt_history(spark, tables_dir, location=clean_field(LOCATION)).where((F.col("attempt_no") == 1) & F.col("attempt_time").isNotNull())
    per = h.groupBy("location", V.utc_month(F.col("attempt_time")).alias("month")).agg(
        F.count("*").alias("n_devices"), F.count_if(_pass()).alias("n_first_pass")
    )
    return per.withColumn("yield", F.col("n_first_pass") / F.col("n_devices"))


def battery_health_by_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Battery wear and cycles per model, each device counted once (its
    latest record)."""
    battery = {
        "model": clean_field(MODEL),
        "wear": V.whole_number(clean_field("hardware.mobile_battery.battery_capacity_wear_level")),
        "cycles": V.whole_number(clean_field("hardware.mobile_battery.battery_cycles")),
    }
    h = attempt_history(spark, tables_dir, **battery)
    latest = h.groupBy("serial").agg(F.max_by(F.struct(*battery), F.col("attempt_no")).alias("last"))
    df = latest.select("serial", "last.*").where(F.col("model").isNotNull())
    return df.groupBy("model").agg(
        F.count("*").alias("n_devices"),
        F.count("wear").alias("n_with_battery"),
        F.avg("wear").alias("avg_wear"),
        F.max("wear").alias("max_wear"),
        F.avg("cycles").alias("avg_cycles"),
    )


def _seconds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records with a readable duration, and their erasure standard."""
    values = {"standard": clean_field(STANDARD), "seconds": V.duration_seconds(clean_field("erasure.elapsed_time"))}
    return common.landed_values(spark, tables_dir, **values).where(F.col("seconds").isNotNull())


def erasure_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per erasure standard: count, mean, min, max and exact median seconds.

    The exact median keeps a count per distinct duration, so its memory
    grows with distinct values, not with records."""
    df = _seconds(spark, tables_dir)
    return df.groupBy("standard").agg(
        F.count("*").alias("n"),
        F.avg("seconds").alias("mean_s"),
        F.min("seconds").alias("min_s"),
        F.max("seconds").alias("max_s"),
        F.percentile(F.col("seconds"), F.lit(0.5)).alias("median_s"),
    )


def elapsed_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erasures whose stated elapsed time disagrees with end minus start."""
    df = common.landed_values(
        spark, tables_dir,
        start=V.local_seconds(clean_field("erasure.start_time")),
        end=V.local_seconds(clean_field("erasure.end_time")),
        elapsed_s=V.duration_seconds(clean_field("erasure.elapsed_time")),
    )
    df = df.where(F.col("start").isNotNull() & F.col("end").isNotNull() & F.col("elapsed_s").isNotNull())
    df = df.withColumn("span_s", F.col("end") - F.col("start")).withColumn("diff_s", F.col("span_s") - F.col("elapsed_s"))
    return df.where((F.abs("diff_s") > 1) | (F.col("end") < F.col("start"))).select(*ORDER, "span_s", "elapsed_s", "diff_s")


def erasure_time_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record's erasure time in UTC, its zone offset and local start."""
    raw = F.col("raw")
    df = common.landed_values(spark, tables_dir, raw=clean_field("erasure.timestamp"), local_start=V.local_timestamp(clean_field("erasure.start_time")))
    return df.select(*ORDER, "raw", V.offset_timestamp(raw).alias("utc"), V.offset_minutes(raw).alias("offset_min"), "local_start")


def workstation_hourly_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erasures, passes and devices per workstation per UTC hour."""
    df = clean_enriched(spark, tables_dir, workstation=clean_field(WORKSTATION)).where(F.col("utc").isNotNull())
    return df.groupBy("workstation", V.utc_hour(F.col("utc")).alias("hour")).agg(
        F.count("*").alias("n_erasures"), F.count_if(_pass()).alias("n_pass"), F.count_distinct("serial").alias("n_devices")
    )


def workstation_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    """Work sessions per workstation: a gap over ``gap_minutes`` starts one."""
    df = clean_enriched(spark, tables_dir, workstation=clean_field(WORKSTATION)).where(F.col("utc").isNotNull())
    df = df.where(F.col("workstation").isNotNull()).select("workstation", "utc", *ORDER, "result")
    order = ["utc", *ORDER]
    gaps = running_by_key(df, "workstation", order, "utc")
    gap = F.unix_micros("utc") - F.unix_micros("_prev")
    starts = gaps.select(*df.columns, F.when(gap.isNull() | (gap > gap_minutes * 60_000_000), 1).otherwise(0).alias("_new"))
    numbered = running_by_key(starts, "workstation", order, "utc", ["_new"]).withColumn("session_no", F.col("_sum__new").cast("int"))
    return numbered.groupBy("workstation", "session_no").agg(
        F.min("utc").alias("session_start"), F.max("utc").alias("session_end"), F.count("*").alias("n_erasures"), F.count_if(_pass()).alias("n_pass")
    )


def capacity_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose target capacity differs from their joined disk's."""
    df = common.landed_values(
        spark, tables_dir,
        target_bytes=V.whole_number(clean_field("erasure.target.capacity")),
        disk_bytes=V.whole_number(clean_field("disk.capacity")),
    )
    df = df.where(F.col("target_bytes").isNotNull() & F.col("disk_bytes").isNotNull() & (F.col("target_bytes") != F.col("disk_bytes")))
    ratio = F.when(F.col("target_bytes") != 0, F.col("disk_bytes") / F.col("target_bytes"))
    return df.select(*ORDER, "target_bytes", "disk_bytes", ratio.alias("ratio"))


def disk_join_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erasures counted by the branch of the disk rule that applied."""
    ex = rec.exploded_erasures(common.landed_nested(spark, tables_dir))
    return ex.groupBy(fl.disk_case(F.col("erasure"), F.col("disks")).alias("case_name")).agg(F.count("*").alias("n_records"))


def fmip_lock_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per location and find-my-device lock value: erasures, passes, devices."""
    df = clean_enriched(spark, tables_dir, location=clean_field(LOCATION), lock=clean_field("hardware.system.find_my_iphone"))
    return df.groupBy("location", "lock").agg(
        F.count("*").alias("n_erasures"), F.count_if(_pass()).alias("n_pass"), F.count_distinct("serial").alias("n_devices")
    )


def os_version_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Devices and erasures per operating system name and version (text)."""
    df = clean_enriched(spark, tables_dir, os=clean_field("software.operating_system.name"), version=clean_field("software.operating_system.version"))
    per = df.groupBy("os", "version").agg(
        F.count("*").alias("n_erasures"), F.count_distinct("serial").alias("n_devices")
    )
    return per.withColumn("share", F.col("n_erasures") / F.sum("n_erasures").over(Window.partitionBy("os")))


def technician_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Erasures, passes and active UTC days per named technician."""
    name = F.regexp_replace(clean_field(TECHNICIAN), r"(?U)^\s+|\s+$", "")
    df = clean_enriched(spark, tables_dir, technician=name).where(F.col("technician").isNotNull() & (F.length("technician") > 0))
    return df.groupBy("technician").agg(
        F.count("*").alias("n_erasures"),
        F.count_if(_pass()).alias("n_pass"),
        F.count_distinct(V.utc_date(F.col("utc"))).alias("n_days"),
        F.min("utc").alias("first_seen"),
        F.max("utc").alias("last_seen"),
    )


def failure_messages(spark: SparkSession, tables_dir: str, top: int = 5) -> DataFrame:
    """The most frequent failure messages per erasure standard."""
    msg = F.regexp_replace(clean_field(FAILURE_MESSAGE), r"(?U)^\s+|\s+$", "")
    msg = F.when(msg.isNull() | (F.length(msg) == 0), F.lit("(none)")).otherwise(msg)
    df = clean_enriched(spark, tables_dir, standard=clean_field(STANDARD), message=msg).where(F.col("result") == "Fail")
    per = df.groupBy("standard", "message").agg(F.count("*").alias("n"))
    # Rank within each standard with the range-sorted scan, so a standard
    # with very many distinct messages is still split over many tasks.
    keyed = per.withColumn("_std", F.concat(F.lit("v"), F.coalesce(F.col("standard"), F.lit("")))).withColumn(
        "_std", F.when(F.col("standard").isNull(), F.lit("n")).otherwise(F.col("_std"))
    ).withColumn("_neg_n", -F.col("n"))
    ranked = running_by_key(keyed, "_std", ["_neg_n", "message"], "n").withColumn("rank", F.col("_rn").cast("int"))
    return ranked.where(F.col("rank") <= top).select("standard", "rank", "message", "n")


def late_landings(spark: SparkSession, tables_dir: str, lag_days: int = 2) -> DataFrame:
    """Landed files whose newest report is older than their landing by more
    than ``lag_days``."""
    nested = common.landed_nested(spark, tables_dir)
    t = V.iso_prefix_utc(F.element_at("description", F.lit(REPORT_DATE)))
    per = nested.groupBy("source_id").agg(F.max("site").alias("site"), F.max("landed_at").alias("landed_at"), F.max(t).alias("newest"))
    lag = V.hours_between(F.col("landed_at"), F.col("newest"))
    out = per.where(F.col("newest").isNotNull()).withColumn("lag_hours", lag)
    return out.where(F.col("lag_hours") > lag_days * 24).select(F.col("source_id").alias("file_path"), "site", "landed_at", "newest", "lag_hours")


def approx_distinct_devices_by_site(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct devices per location and UTC month."""
    df = clean_enriched(spark, tables_dir, location=clean_field(LOCATION)).where(F.col("serial").isNotNull())
    per = df.groupBy("location", V.utc_month(F.col("utc")).alias("month")).agg(
        F.approx_count_distinct("serial", rsd).cast("double").alias("n_devices_est")
    )
    return per


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile seconds per standard."""
    df = _seconds(spark, tables_dir)
    q = F.percentile_approx("seconds", [0.5, 0.9, 0.99], accuracy)
    per = df.groupBy("standard").agg(F.count("*").alias("n"), q.alias("q"))
    return per.select("standard", "n", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_frequent_models(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Models making up at least ``share`` of erasures with a model.

    Counts come from one aggregation that combines per-partition counts
    before the shuffle, so the shuffle carries one row per model and
    partition; the counts it returns are exact, well inside the error bound.
    """
    df = common.landed_values(spark, tables_dir, model=clean_field(MODEL)).where(F.col("model").isNotNull())
    per = df.groupBy("model").agg(F.count("*").cast("double").alias("n_est"))
    total = F.sum("n_est").over(Window.partitionBy(F.lit(1)))
    out = per.withColumn("share_est", F.col("n_est") / total)
    return out.where(F.col("share_est") >= share).select("model", "n_est", "share_est")


def duration_outliers(spark: SparkSession, tables_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Erasures more than ``z_limit`` population deviations from their
    standard's mean duration."""
    df = _seconds(spark, tables_dir)
    stats = df.groupBy("standard").agg(F.avg("seconds").alias("mean"), F.stddev_pop("seconds").alias("std"))
    joined = df.join(stats, df["standard"].eqNullSafe(stats["standard"]), "inner").drop(stats["standard"])
    z = (F.col("seconds") - F.col("mean")) / F.col("std")
    out = joined.where((F.col("std") > 0) & (F.abs(F.col("seconds") - F.col("mean")) > z_limit * F.col("std")))
    return out.select(*ORDER, "standard", "seconds", z.alias("z"))


def export_raw_xml(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean record as a raw DATAWIPE/UNIT document with the columns of
    all records before cleaning."""
    return raw_documents(staged(common.landed_records(spark, tables_dir)))


def raw_documents(records: DataFrame) -> DataFrame:
    """The clean ones of ``records`` as raw documents."""
    clean = rec.with_columns(rec.clean_records(records), records)
    return clean.select(*ORDER, render.raw_unit_xml(F.col("columns"), F.col("fields")).alias("xml"))


def raw_fragments_export(spark: SparkSession, tables_dir: str, tokens: bool = False) -> DataFrame:
    """The raw layout as one text stream per landed file: each record's
    document in record order, joined by a newline."""
    records = staged(common.landed_records(spark, tables_dir))
    clean = rec.with_columns(rec.clean_records(records), records)
    xml = render.raw_unit_xml(F.col("columns"), F.col("fields"), "None" if tokens else None, "nan" if tokens else None)
    docs = clean.select("source_id", "report_pos", "erasure_pos", xml.alias("xml"))
    per = docs.groupBy("source_id").agg(
        F.count("*").alias("n_records"), F.array_sort(F.collect_list(F.struct("report_pos", "erasure_pos", "xml"))).alias("d")
    )
    return per.select("source_id", "n_records", F.array_join(F.transform("d", lambda x: x["xml"]), "\n").alias("text"))


IDENTIFIERS = ("hardware.system.imei", "hardware.system.serial", "hardware.mobile_battery.battery_serial")


def device_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serials grouped into physical devices: connected components of the
    graph linking serials whose records share a hardware identifier."""
    identifiers = {k.replace(".", "_"): clean_field(k) for k in IDENTIFIERS}
    df = clean_enriched(spark, tables_dir, **identifiers).where(V.is_device_serial(F.col("serial")))
    return serial_clusters(df.select("serial", *identifiers))


def serial_clusters(devices: DataFrame) -> DataFrame:
    """``serial, cluster_id, cluster_size`` for rows of a serial and its hardware
    identifiers.  Identifiers are nodes beside the serials, named so that the
    smallest node of a cluster is always a serial."""
    names = [c for c in devices.columns if c != "serial"]
    seen = staged(devices.distinct())
    known = F.array(*[F.struct(F.lit(k).alias("k"), F.col(k).alias("v")) for k in names])
    links = seen.select(F.concat(F.lit("0"), "serial").alias("serial"), F.explode(known).alias("i")).where(F.col("i.v").isNotNull() & ~V.is_placeholder(F.col("i.v")))
    groups = connected_components(links.select("serial", F.concat_ws("\u0000", F.lit("1"), "i.k", "i.v").alias("identifier")), "serial", "identifier")
    groups = groups.where(F.col("id").startswith("0")).select(F.substr("id", F.lit(2)).alias("serial"), F.substr("component", F.lit(2)).alias("found"))
    labels = seen.select("serial").distinct().join(groups, "serial", "left").select("serial", F.coalesce("found", "serial").alias("cluster_id"))
    sizes = labels.groupBy("cluster_id").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("serial", "cluster_id", "cluster_size")


def erasure_failure_model(spark: SparkSession, tables_dir: str, train_share: float = 0.8) -> DataFrame:
    """Learn whether an erasure fails from device, disk, software and site
    attributes; score every clean record.

    Records are split by a hash of their document id (so copies of one
    report stay on one side); a logistic regression is fitted on the
    training side with hashed categorical features and log capacities, so no
    list of categories is ever gathered.
    Output: each record with its split, label and predicted fail
    probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import FeatureHasher

    cats = {
        "model": MODEL,
        "manufacturer": "hardware.system.manufacturer",
        "os": "software.operating_system.name",
        "target_type": "erasure.target.type",
        "disk_type": "disk.type",
        "standard": STANDARD,
        "location": LOCATION,
        "process": "user_data.fields.r_process",
    }
    values = {name: F.coalesce(clean_field(path), F.lit("(missing)")) for name, path in cats.items()}
    capacity = F.log1p(F.coalesce(V.whole_number(clean_field("erasure.target.capacity")), F.lit(0)).cast("double"))
    wear = F.coalesce(V.whole_number(clean_field("hardware.mobile_battery.battery_capacity_wear_level")), F.lit(0)).cast("double")
    bucket = F.pmod(F.xxhash64(clean_field(rec.DOCUMENT_ID)), F.lit(1000)) / 1000.0
    split = F.when(bucket < train_share, F.lit("train")).otherwise(F.lit("test"))
    failed = (V.result_flag(clean_field("erasure.state")) == "Fail").cast("double")
    data = staged(common.landed_values(spark, tables_dir, **values, log_capacity=capacity, wear=wear, label=failed, split=split))
    hasher = FeatureHasher(inputCols=[*cats, "log_capacity", "wear"], outputCol="features", numFeatures=1 << 14)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)
    model = Pipeline(stages=[hasher, lr]).fit(data.where(F.col("split") == "train"))
    scored = model.transform(data)
    from pyspark.ml.functions import vector_to_array

    return scored.select(
        *ORDER, "split", "label", vector_to_array("probability")[1].alias("p_fail"), F.col("prediction").alias("predicted")
    )
