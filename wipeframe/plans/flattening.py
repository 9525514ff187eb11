"""Jobs that expose each flattening stage of the landed exports as a table.

The stages are the ones every export job runs -- scan, shred, rename, route,
resolve, nest, explode, attach context, attach disk, widen -- materialised
in long form so that each rule can be inspected and audited on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wipeframe.functions.arrays import explode_rows, materialize
from wipeframe.operators import flatten as fl
from wipeframe.operators import records as rec
from wipeframe.plans import common
from wipeframe.session import staged

KEY = fl.REPORT_KEY


def summary_columns() -> list:
    """Document id (last ``wipe_data/description/document_id`` leaf, raw tags)
    and item counts of a report row that has ``nodes`` and ``tree``."""
    def tag_at(n, i):
        return F.element_at("nodes", F.coalesce(F.get(n["anc"], i), F.lit(1)))["tag"]

    def is_doc_id(n):
        return (
            n["leaf"]
            & (F.size(n["anc"]) == 3)
            & (tag_at(n, 0) == "wipe_data")
            & (tag_at(n, 1) == "description")
            & (tag_at(n, 2) == "document_id")
        )

    ids = F.filter("nodes", is_doc_id)
    return [
        F.get(ids, F.size(ids) - 1)["value"].alias("document_id"),
        fl.item_count("erasure").alias("n_erasures"),
        fl.item_count("disk").alias("n_disks"),
    ]


SUMMARY = ["document_id", "n_erasures", "n_disks"]


def report_summary(parsed: DataFrame, keep=()) -> DataFrame:
    """One row per readable report: document id and item counts."""
    ok = fl.with_nodes(parsed.where(F.col("report_pos").isNotNull()))
    return ok.select(*KEY, *keep, *summary_columns())


def nested_with_summary(parsed: DataFrame, keep=()) -> DataFrame:
    """Nested reports that also carry the summary columns (one parse)."""
    resolved = fl.resolve_reports(parsed)
    resolved = resolved.select("*", *summary_columns())
    return materialize(fl.nest_resolved(resolved, [*keep, *SUMMARY]))


def scan_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every report of every readable landed document, with its document id
    and erasure and disk counts; unreadable documents give no rows."""
    return report_summary(common.landed_parsed(spark, tables_dir))


def _leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = common.landed_parsed(spark, tables_dir).where(F.col("report_pos").isNotNull())
    df = fl.with_nodes(parsed)
    return explode_rows(df, [*KEY, "nodes"], fl.leaf_array(), "leaf")


def shred_leaves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per leaf element: raw tag path, @name per step, text."""
    df = _leaves(spark, tables_dir)
    anc = F.col("leaf.anc")
    return df.select(
        *KEY,
        F.col("leaf.leaf_pos").alias("leaf_pos"),
        F.array_join(F.transform(anc, lambda p: F.element_at("nodes", p)["tag"]), ".").alias("tag_path"),
        F.transform(anc, lambda p: F.element_at("nodes", p)["name"]).alias("name_path"),
        F.col("leaf.value").alias("value"),
    )


def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per leaf with its renamed dotted path."""
    df = _leaves(spark, tables_dir)
    return df.select(
        *KEY,
        F.col("leaf.leaf_pos").alias("leaf_pos"),
        F.array_join("leaf.path", ".").alias("path"),
        F.col("leaf.value").alias("value"),
    )


def split_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per leaf kept in a section or item, with its field key."""
    res = fl.resolve_reports(common.landed_parsed(spark, tables_dir))
    return explode_rows(res, KEY, F.col("kept"), "k").select(
        *KEY,
        F.col("k.leaf_pos").alias("leaf_pos"),
        F.col("k.section").alias("section"),
        F.col("k.item_pos").alias("item_pos"),
        F.col("k.key").alias("key"),
        F.col("k.value").alias("value"),
    )


def resolve_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per (report, section, item, key) under the collision rule."""
    res = fl.resolve_reports(common.landed_parsed(spark, tables_dir))
    return explode_rows(res, KEY, F.col("resolved"), "r").select(
        *KEY,
        F.col("r.section").alias("section"),
        F.col("r.item_pos").alias("item_pos"),
        F.col("r.key").alias("key"),
        F.col("r.value").alias("value"),
        F.col("r.first_pos").alias("first_pos"),
    )


def nest_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per report: four section maps, erasure and disk map lists."""
    return rec.nested_reports(common.landed_parsed(spark, tables_dir))


def explode_erasures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per erasure item with its own fields only."""
    ex = rec.exploded_erasures(nest_reports(spark, tables_dir))
    return ex.select(*KEY, "erasure_pos", F.col("erasure").alias("fields"))


def attach_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each erasure with its report's description, hardware, software and
    user data fields; no disk fields yet."""
    ex = rec.exploded_erasures(nest_reports(spark, tables_dir))
    return ex.select(*KEY, "erasure_pos", fl.context_fields(ex).alias("fields"))


def attach_disk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat erasure records: context plus the matched disk fields."""
    return rec.erasure_records(nest_reports(spark, tables_dir))


def widen_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records aligned on the union of their keys, first-seen order: one row
    per record and key (value null when the key is empty or absent)."""
    records = staged(attach_disk(spark, tables_dir))
    # Explode first and look values up afterwards: the generator keeps the
    # record's map materialised once instead of rebuilding it per key.
    cells = explode_rows(rec.with_columns(records, records), [*rec.ORDER, "fields"], F.col("columns"), "key", pos="i")
    return cells.select(
        *rec.ORDER, (F.col("i") + 1).cast("int").alias("col_pos"), "key", F.element_at("fields", F.col("key")).alias("value")
    )
