"""Flat erasure records and their cleaning.

A record is one erasure item with its report's sections and matched disk,
held as ``fields: map<string,string>`` (key -> value, null for an empty
element, key missing for an absent one).  Keeping fields in a map until the
last step gives every job a fixed schema -- also in streaming -- and keeps
"empty" apart from "absent".

Record order is ``(source_id, report_pos, erasure_pos)``.  Cleaning can run
over the whole input or ``within`` runs (one export document or one pull),
as the export jobs do per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wipeframe.functions.arrays import explode_rows, materialize
from wipeframe.operators import flatten as fl

ORDER = ["source_id", "report_pos", "erasure_pos"]

# User-data fields cut to TRUNCATE_LIMIT characters by cleaning.
TRUNCATED_FIELDS = (
    "batterycharging", "comments", "country", "device_identifier", "imei_2", "imei_3",
    "oppo_device_imeicache_1", "oppo_device_imeicache_2", "persist_sys_show_device_imei_1",
    "persist_sys_updater_imei_1", "persist_sys_updater_imei_2", "r_counter", "r_country",
    "r_erasure", "r_esim", "r_fmip", "r_frp", "r_location", "r_mdm", "r_place", "r_process",
    "r_region", "r_workstation", "ro_config_hw_imei_sv_enable_1",
    "ro_config_hw_imei_sv_show_two_2", "ro_imei_match_status_3", "ro_product_imeisv_3",
    "technician_name",
)
TRUNCATED_KEYS = tuple(f"user_data.fields.{name}" for name in TRUNCATED_FIELDS)
TRUNCATE_LIMIT = 4000

DOCUMENT_ID = "description.document_id"


def field(key: str, fields: str | Column = "fields") -> Column:
    """Value of ``key`` in a fields map; null when empty or absent."""
    return F.element_at(F.col(fields) if isinstance(fields, str) else fields, F.lit(key))


def clean_field(key: str) -> Column:
    """Value of ``key`` as cleaning leaves it (cut when it is one of the
    truncated keys)."""
    return F.substring(field(key), 1, TRUNCATE_LIMIT) if key in TRUNCATED_KEYS else field(key)


def nested_reports(parsed: DataFrame, keep: Sequence[str] = (), rejects: bool = False) -> DataFrame:
    """Readable reports with section maps and ordered item lists; with
    ``rejects`` also the rows of unreadable documents, which have neither."""
    return materialize(fl.nest_resolved(fl.resolve_reports(parsed, rejects=rejects), list(keep)))


def exploded_erasures(nested: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One row per erasure item with its report's maps and disks (narrow)."""
    return fl.explode_items(nested, list(keep))


def erasure_records(nested: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Flat erasure records: context plus the matched disk fields."""
    ex = exploded_erasures(nested, keep)
    return ex.select(*fl.REPORT_KEY, "erasure_pos", *keep, fl.record_fields(ex).alias("fields"))


def content_digest(fields: Column) -> Column:
    """SHA-256 of a record's non-null entries sorted by key.

    A null value and an absent key compare equal; every character counts.
    """
    known = F.array_sort(F.map_entries(F.map_filter(fields, lambda k, v: v.isNotNull())))
    return F.sha2(F.to_json(known), 256)


def distinct_records(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Drop records equal in every field, keeping the first in record order.

    Records are grouped by a digest of their content, and copies collapse
    map-side before the shuffle.
    """
    within = list(within)
    rest = [c for c in records.columns if c not in within]
    order = F.struct(*[F.col(c) for c in ORDER])
    kept = records.groupBy(*within, content_digest(F.col("fields")).alias("_digest")).agg(F.min_by(F.struct(*rest), order).alias("_first"))
    return kept.select(*within, "_first.*")


def require_document_id(records: DataFrame) -> DataFrame:
    """Keep records whose document id is present and non-empty."""
    return records.where(field(DOCUMENT_ID).isNotNull())


def truncate_fields(records: DataFrame, keys: Sequence[str] = TRUNCATED_KEYS, limit: int = TRUNCATE_LIMIT) -> DataFrame:
    """Cut the values of ``keys`` to ``limit`` characters (code points)."""
    keyset = list(keys)
    return records.withColumn(
        "fields",
        F.transform_values(
            "fields", lambda k, v: F.when(k.isin(*keyset), F.substring(v, 1, limit)).otherwise(v)
        ),
    )


def clean_records(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Distinct, then with a document id, then truncated: clean records."""
    return truncate_fields(require_document_id(distinct_records(records, within)))


def distinct_values(records: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = (), **values: Column) -> DataFrame:
    """Distinct records with their order, the columns ``keep`` and some
    ``values`` of their fields.

    Values are taken before records are compared, so a report on a few fields
    shuffles a digest and these, not whole records.  Equal records agree in
    their values and the first in record order gives the rest.
    """
    order = [c for c in ORDER if c not in within]
    narrow = records.select(*within, content_digest(F.col("fields")).alias("_digest"), *order, *keep, *(c.alias(n) for n, c in values.items()))
    first = narrow.groupBy(*within, "_digest").agg(F.min(F.struct(*order, *keep, *values)).alias("_first"))
    return first.select(*within, "_first.*").select(*ORDER, *keep, *values)


def clean_values(records: DataFrame, within: Sequence[str] = (), keep: Sequence[str] = (), **values: Column) -> DataFrame:
    """Clean records with some ``values`` of their fields (see ``clean_field``
    and ``distinct_values``)."""
    return distinct_values(records, within, keep, _known=field(DOCUMENT_ID).isNotNull(), **values).where("_known").drop("_known")


def key_positions(records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Column position of every field key, per run (``within``) or overall.

    A key's place is where it first appears when records are read in record
    order and keys in map order.  Map-side partial aggregation leaves one row
    per distinct key and partition before the shuffle.
    """
    within = list(within)
    order_cols = [c for c in ORDER if c not in within]
    exploded = explode_rows(records, [*within, *order_cols], F.map_keys("fields"), "key", pos="idx")
    first = exploded.groupBy(*within, "key").agg(F.min(F.struct(*order_cols, "idx")).alias("first"))
    w = Window.partitionBy(*within).orderBy("first") if within else Window.orderBy("first")
    return first.select(*within, "key", F.row_number().over(w).cast("int").alias("col_pos"))


def with_columns(df: DataFrame, records: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """``df`` with the ordered keys of all ``records`` (or of those of its run) as
    the array ``columns``: its wide schema, as a table that Spark joins, so that
    neither the driver nor the plan holds it."""
    within = list(within)
    positions = key_positions(records, within)
    listed = positions.groupBy(*within).agg(F.array_sort(F.collect_list(F.struct("col_pos", "key"))).alias("_c"))
    columns = listed.select(*within, F.transform("_c", lambda x: x["key"]).alias("columns"))
    return df.join(columns, within) if within else df.crossJoin(columns)  # one row
