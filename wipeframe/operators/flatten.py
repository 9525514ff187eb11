"""From parsed reports to resolved section fields, without a shuffle.

All of a report's nodes travel in one row (see ``sources.documents``), so
renaming, section routing, collision resolution and nesting are computed
with higher-order array functions inside that row.  No step here needs a
shuffle, a join or a Python UDF; the long per-leaf tables are produced only
when a caller asks for them (``explode_*`` helpers).

Sections (the routing table is the ``SectionLayout`` parameter):

* ``description``: leaves below ``wipe_data/description``
* ``hardware``: leaves below ``wipe_data/wipe_hardware_report`` except its
  ``disks`` child
* ``software``: leaves below ``wipe_data/wipe_software_report``
* ``user_data``: leaves below ``user_data``
* ``erasure``: each child item of ``wipe_data/wipe_erasure_report/erasures``
* ``disk``: each child item of ``wipe_data/wipe_hardware_report/disks``

Paths match the renamed steps case-sensitively; keys are the section name
plus the steps below the section (or item), lower-cased as a whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeframe.functions.arrays import explode_rows
from wipeframe.functions.names import step_name

REPORT_KEY = ["source_id", "report_pos"]
SINGLE_SECTIONS = ("description", "hardware", "software", "user_data")


@dataclass(frozen=True)
class SectionLayout:
    """Where each section lives below a ``report`` element (renamed steps)."""

    data: str = "wipe_data"
    description: str = "description"
    hardware: str = "wipe_hardware_report"
    disks: str = "disks"
    software: str = "wipe_software_report"
    erasure_report: str = "wipe_erasure_report"
    erasures: str = "erasures"
    user_data: str = "user_data"


DEFAULT_LAYOUT = SectionLayout()


def _empty_map() -> Column:
    return F.create_map().cast("map<string,string>")


def with_nodes(parsed: DataFrame, layout: SectionLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add ``tree``: the report's nodes with their renamed ``path`` and, for
    the items of the erasure and disk lists, ``item_kind`` and ``item_ord``
    (1-based position among all items of that kind).

    Each step reads back into the very array it iterates, so Spark evaluates
    the renaming once per node and keeps the array materialised instead of
    inlining it into the per-element lambda.
    """
    named = F.transform(
        "nodes",
        lambda n: F.struct(
            n["tag"].alias("tag"),
            n["leaf"].alias("leaf"),
            n["value"].alias("value"),
            n["anc"].alias("anc"),
            step_name(n["tag"], n["name"]).alias("step"),
        ),
    )
    df = parsed.withColumn("_named", named)

    def step_at(anc: Column, i: int) -> Column:
        return F.element_at("_named", F.coalesce(F.get(anc, i), F.lit(1)))["step"]

    def kind(anc: Column) -> Column:
        at_item = (F.size(anc) == 4) & (step_at(anc, 0) == F.lit(layout.data))
        return (
            F.when(at_item & (step_at(anc, 1) == F.lit(layout.erasure_report)) & (step_at(anc, 2) == F.lit(layout.erasures)), F.lit("erasure"))
            .when(at_item & (step_at(anc, 1) == F.lit(layout.hardware)) & (step_at(anc, 2) == F.lit(layout.disks)), F.lit("disk"))
        )

    with_path = F.transform(
        "_named",
        lambda n: F.struct(
            n["leaf"].alias("leaf"),
            n["value"].alias("value"),
            n["anc"].alias("anc"),
            F.transform(n["anc"], lambda p: F.element_at("_named", p)["step"]).alias("path"),
            kind(n["anc"]).alias("kind"),
        ),
    )
    df = df.withColumn("_pathed", with_path)

    def ordinal(i: Column, k: Column) -> Column:
        before = F.slice(F.col("_pathed"), F.lit(1), i + 1)
        return F.size(F.filter(before, lambda x: x["kind"].eqNullSafe(k))).cast("int")

    tree = F.transform(
        "_pathed",
        lambda n, i: F.struct(
            n["leaf"].alias("leaf"),
            n["value"].alias("value"),
            n["anc"].alias("anc"),
            n["path"].alias("path"),
            n["kind"].alias("item_kind"),
            F.when(n["kind"].isNotNull(), ordinal(i, n["kind"])).alias("item_ord"),
        ),
    )
    return df.withColumn("tree", tree).drop("_named", "_pathed")


def item_count(kind: str) -> Column:
    return F.size(F.filter("tree", lambda n: n["item_kind"].eqNullSafe(F.lit(kind)))).cast("int")


def leaf_array() -> Column:
    """Leaves in document order with ``leaf_pos``, ancestors, renamed path,
    value and the ordinal of the list item they belong to (if any)."""
    only = F.filter("tree", lambda n: n["leaf"])
    return F.transform(
        only,
        lambda x, i: F.struct(
            (i + 1).alias("leaf_pos"),
            x["anc"].alias("anc"),
            x["path"].alias("path"),
            x["value"].alias("value"),
            F.element_at("tree", F.coalesce(F.get(x["anc"], 3), F.lit(1)))["item_ord"].alias("item_ord"),
        ),
    )


def _section(path: Column, layout: SectionLayout) -> Column:
    """Section of a leaf from its renamed path; null outside every section."""
    d = F.size(path)
    p0, p1, p2 = F.get(path, 0), F.get(path, 1), F.get(path, 2)
    in_data = p0 == F.lit(layout.data)
    hardware = in_data & (p1 == F.lit(layout.hardware))
    return (
        F.when(in_data & (p1 == F.lit(layout.description)) & (d >= 3), F.lit("description"))
        .when(hardware & (p2 == F.lit(layout.disks)) & (d >= 5), F.lit("disk"))
        .when(hardware & (d >= 3) & (p2 != F.lit(layout.disks)), F.lit("hardware"))
        .when(in_data & (p1 == F.lit(layout.software)) & (d >= 3), F.lit("software"))
        .when(in_data & (p1 == F.lit(layout.erasure_report)) & (p2 == F.lit(layout.erasures)) & (d >= 5), F.lit("erasure"))
        .when((p0 == F.lit(layout.user_data)) & (d >= 2), F.lit("user_data"))
    )


def _keyed(x: Column) -> Column:
    """Item position, key and collision parent of a leaf with a section."""
    p, a, section = x["path"], x["anc"], x["section"]
    d = F.size(p)
    listed = section.isin("disk", "erasure")
    # 0-based index of the first step below the section element or item.
    start = F.when(listed, F.lit(4)).when(section == F.lit("user_data"), F.lit(1)).otherwise(F.lit(2))
    tail = F.slice(p, start + 1, d - start)
    # Leaves directly under a section element (or item) share parent 0, even
    # when the section element repeats.
    parent = F.when(d - 1 == start, F.lit(0)).otherwise(F.get(a, d - 2))
    return F.struct(
        section.alias("section"),
        F.when(listed, x["item_ord"]).otherwise(F.lit(0)).cast("int").alias("item_pos"),
        F.lower(F.concat(section, F.lit("."), F.array_join(tail, "."))).alias("key"),
        parent.alias("parent"),
        x["leaf_pos"].alias("leaf_pos"),
        x["value"].alias("value"),
    )


def _first_of_group(sorted_col: str) -> Column:
    """Keep the first element of each (section, item_pos, key) run."""
    def same(x: Column, y: Column) -> Column:
        return (x["section"] == y["section"]) & (x["item_pos"] == y["item_pos"]) & (x["key"] == y["key"])

    return F.filter(
        sorted_col,
        lambda x, i: (i == 0) | ~F.coalesce(same(F.get(F.col(sorted_col), i - 1), x), F.lit(False)),
    )


def resolve_reports(parsed: DataFrame, layout: SectionLayout = DEFAULT_LAYOUT, rejects: bool = False) -> DataFrame:
    """Per report: ``leaves``, item counts, ``kept`` (leaves routed to a
    section with their key) and ``resolved`` fields
    ``struct(section, item_pos, key, value, first_pos)``.

    Collision rule: among leaves of one (section, item, key), the winner is the
    last leaf of the first parent element (document order) holding the key --
    even when its value is null; ``first_pos`` is the key's first leaf.
    """
    df = with_nodes(parsed if rejects else parsed.where(F.col("report_pos").isNotNull()), layout)
    df = (
        df.withColumn("n_erasure_items", item_count("erasure"))
        .withColumn("n_disk_items", item_count("disk"))
        .withColumn("leaves", leaf_array())
    )
    routed = F.transform(
        "leaves",
        lambda leaf: F.struct(
            leaf["leaf_pos"].alias("leaf_pos"),
            leaf["value"].alias("value"),
            leaf["path"].alias("path"),
            leaf["anc"].alias("anc"),
            leaf["item_ord"].alias("item_ord"),
            _section(leaf["path"], layout).alias("section"),
        ),
    )
    in_section = F.filter(routed, lambda x: x["section"].isNotNull())
    df = df.withColumn("kept", F.transform(in_section, _keyed))
    by_parent = F.array_sort(
        F.transform(
            "kept",
            lambda x: F.struct(
                x["section"].alias("section"),
                x["item_pos"].alias("item_pos"),
                x["key"].alias("key"),
                x["parent"].alias("parent"),
                (-x["leaf_pos"]).alias("neg_pos"),
                x["value"].alias("value"),
            ),
        )
    )
    by_first = F.array_sort(
        F.transform(
            "kept",
            lambda x: F.struct(
                x["section"].alias("section"),
                x["item_pos"].alias("item_pos"),
                x["key"].alias("key"),
                x["leaf_pos"].alias("leaf_pos"),
            ),
        )
    )
    df = df.withColumn("_by_parent", by_parent).withColumn("_by_first", by_first)
    df = df.withColumn("_winners", _first_of_group("_by_parent")).withColumn(
        "_firsts", _first_of_group("_by_first")
    )
    resolved = F.zip_with(
        "_winners",
        "_firsts",
        lambda w, f: F.struct(
            w["section"].alias("section"),
            w["item_pos"].alias("item_pos"),
            w["key"].alias("key"),
            w["value"].alias("value"),
            f["leaf_pos"].alias("first_pos"),
        ),
    )
    return df.withColumn("resolved", resolved).drop("_by_parent", "_by_first", "_winners", "_firsts")


def _section_map(resolved: Column, section: str, item: Column | None = None) -> Column:
    """Map of one section (or one item) with keys in first-seen order."""
    if item is None:
        chosen = F.filter(resolved, lambda r: r["section"] == F.lit(section))
    else:
        chosen = F.filter(resolved, lambda r: (r["section"] == F.lit(section)) & (r["item_pos"] == item))
    ordered = F.array_sort(
        F.transform(chosen, lambda r: F.struct(r["first_pos"].alias("p"), r["key"].alias("k"), r["value"].alias("v")))
    )
    return F.map_from_entries(F.transform(ordered, lambda x: F.struct(x["k"].alias("key"), x["v"].alias("value"))))


def nest_resolved(resolved_reports: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per report with four section maps and ordered item maps.

    A childless item yields an empty map that still counts; an absent
    container yields an empty list.  ``resolved`` is read by all six
    expressions of this projection, so it is computed once per report.
    """
    keep = keep or []
    res = F.col("resolved")
    cols = [F.col(c) for c in REPORT_KEY + keep]
    cols += [_section_map(res, s).alias(s) for s in SINGLE_SECTIONS]
    def slots(count_col: str) -> Column:
        return F.array_repeat(F.lit(0), F.col(count_col))

    cols.append(F.transform(slots("n_erasure_items"), lambda _, i: _section_map(res, "erasure", i + 1)).alias("erasures"))
    cols.append(F.transform(slots("n_disk_items"), lambda _, i: _section_map(res, "disk", i + 1)).alias("disks"))
    return resolved_reports.select(*cols)


def overlay(acc: Column, m: Column) -> Column:
    """Dictionary-update semantics: ``m`` wins per key (even with null), keys
    only in ``acc`` keep their value and position, new keys are appended."""
    updated = F.transform_values(acc, lambda k, v: F.when(F.map_contains_key(m, k), F.element_at(m, k)).otherwise(v))
    added = F.map_filter(m, lambda k, v: ~F.map_contains_key(acc, k))
    return F.map_concat(updated, added)


def same_type(disk: Column, target: Column) -> Column:
    """Whether a disk has the type of an erasure's target (null equals null; a
    disk without the key never matches)."""
    return F.map_contains_key(disk, F.lit("disk.type")) & F.element_at(disk, F.lit("disk.type")).eqNullSafe(target)


def disk_match(erasure: Column, disks: Column) -> Column:
    """Disk fields joined to one erasure under the count-dependent rule.

    0 disks: none.  1 disk: that disk, types not compared.  2 or more: none
    when the erasure has no ``erasure.target.type`` key, else every disk whose
    ``disk.type`` equals it (null equals null; a disk without the key never
    matches), overlaid in order.
    """
    target = F.element_at(erasure, F.lit("erasure.target.type"))
    matching = F.filter(disks, lambda d: same_type(d, target))
    overlaid = F.aggregate(matching, _empty_map(), overlay)
    return (
        F.when(F.size(disks) == 0, _empty_map())
        .when(F.size(disks) == 1, F.element_at(disks, 1))
        .when(~F.map_contains_key(erasure, F.lit("erasure.target.type")), _empty_map())
        .otherwise(overlaid)
    )


def disk_case(erasure: Column, disks: Column) -> Column:
    """Which branch of the disk rule applies to one erasure."""
    target = F.element_at(erasure, F.lit("erasure.target.type"))
    n_match = F.size(F.filter(disks, lambda d: same_type(d, target)))
    return (
        F.when(F.size(disks) == 0, F.lit("no_disk"))
        .when(F.size(disks) == 1, F.lit("one_disk"))
        .when(~F.map_contains_key(erasure, F.lit("erasure.target.type")), F.lit("type_absent"))
        .when(n_match == 0, F.lit("no_match"))
        .when(n_match == 1, F.lit("one_match"))
        .otherwise(F.lit("overlay"))
    )


def explode_items(nested: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per erasure item, carrying the report's maps and disk list."""
    keep = keep or []
    cols = [*REPORT_KEY, *keep, *SINGLE_SECTIONS, "disks"]
    rows = explode_rows(nested, cols, F.col("erasures"), "erasure", pos="_pos")
    return rows.withColumn("erasure_pos", (F.col("_pos") + 1).cast("int")).drop("_pos")


def context_fields(exploded: DataFrame) -> Column:
    return F.map_concat("erasure", "description", "hardware", "software", "user_data")


def record_fields(exploded: DataFrame) -> Column:
    """Erasure, description, hardware, matched disk, software and user data
    fields in that order (the flat erasure record)."""
    disk = disk_match(F.col("erasure"), F.col("disks"))
    return F.map_concat("erasure", "description", "hardware", disk, "software", "user_data")
