"""Clean erasure records for use elsewhere: as a typed table, and without names
and identifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.functions import values as V
from wipeframe.operators import records as rec
from wipeframe.operators.records import ORDER, clean_field
from wipeframe.plans import common

#: Typed column, its field, and how its text is read.
CONVERTED = {
    "erased_at": ("erasure.timestamp", V.offset_timestamp),
    "duration_s": ("erasure.elapsed_time", V.clock_seconds),
    "capacity_bytes": ("erasure.target.capacity", V.whole_number),
    "battery_cycles": ("hardware.mobile_battery.battery_cycles", V.whole_number),
    "verified": ("description.description_entries.verified", V.true_or_false),
}

#: Last steps of the keys that name a person or a device, beside those that
#: contain one of IDENTIFYING_PARTS.
IDENTIFYING = ("identifier", "device_identifier", "uuid", "wifi_mac", "ecid", "esn", "technician_name", "erasure_person", "user_name")
IDENTIFYING_PARTS = ("imei", "meid", "serial")
FREE_TEXT = "user_data.fields.comments"


def _typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean records with each converted column and its text (``raw_*``)."""
    texts = {f"raw_{name}": clean_field(key) for name, (key, _) in CONVERTED.items()}
    df = common.landed_values(
        spark, tables_dir,
        document_id=clean_field(rec.DOCUMENT_ID),
        location=clean_field("user_data.fields.r_location"),
        place=clean_field("user_data.fields.r_place"),
        serial=V.strip_serial_prefix(clean_field("erasure.target.serial")),
        result=V.result_flag(clean_field("erasure.state")),
        **texts,
    )
    return df.select("*", *(read(F.col(f"raw_{name}")).alias(name) for name, (_, read) in CONVERTED.items()))


def _unreadable(name: str) -> Column:
    return F.col(f"raw_{name}").isNotNull() & F.col(name).isNull()


def erasure_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean erasure with times, numbers and flags as such.  Text that can't
    be read becomes null and is counted; ``unreadable_values`` lists it."""
    unreadable = sum((_unreadable(name).cast("int") for name in CONVERTED), F.lit(0))
    return _typed(spark, tables_dir).select(*ORDER, "document_id", "location", "place", "serial", "result", *CONVERTED, unreadable.alias("n_unreadable"))


def unreadable_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each value that a typed column can't hold, with its record and field."""
    cells = [F.when(_unreadable(name), F.struct(F.lit(key).alias("field"), F.col(f"raw_{name}").alias("value"))) for name, (key, _) in CONVERTED.items()]
    return _typed(spark, tables_dir).select(*ORDER, F.explode(F.array_compact(F.array(*cells))).alias("cell")).select(*ORDER, "cell.*")


def pseudonymized_records(spark: SparkSession, tables_dir: str, secret: str = "demo-secret") -> DataFrame:
    """Clean records in which names and device identifiers are tokens, equal for
    equal values in whatever field, so that records still join.  Comments, which
    can hold names, are left out.  The default secret is made up for trying this
    out: give your own, since tokens can be guessed by whoever knows it."""
    token = lambda v: F.sha2(F.concat(F.lit(secret), V.strip_serial_prefix(v)), 256)
    step = lambda key: F.substring_index(key, ".", -1)
    protected = lambda key: step(key).isin(*IDENTIFYING) | step(key).rlike("|".join(IDENTIFYING_PARTS))
    hide = lambda key, v: F.when(protected(key), token(v)).when(key != FREE_TEXT, v)
    return common.landed_clean(spark, tables_dir).select(*ORDER, F.transform_values("fields", hide).alias("fields"))
