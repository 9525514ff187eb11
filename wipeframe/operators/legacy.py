"""The fixed 27-element legacy device layout and its per-device overwrite.

Each clean record maps to one legacy unit; 13 elements come from the record
and 14 are blank.  Per-device files are named by serial and result, so a
later record of the same serial and result overwrites an earlier file:
``last_units`` keeps exactly the unit that would survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeframe.functions import values as V
from wipeframe.operators.records import ORDER, clean_field, clean_values

# The 27 legacy elements in layout order.
LEGACY_COLUMNS = (
    "serial_number", "operator_name", "logged_in_user_name", "timestamp", "result", "message",
    "software_name", "software_ver", "oem_name", "model_name", "model_region_name",
    "workstation_name", "station_tablename", "jailbroken", "lot_number", "reference_number",
    "transaction_id", "fmip_status", "color", "capacity", "carrier", "custom_carrier",
    "serial_number2", "platform", "status", "perform_firmware_check", "carrier_alias",
)

# Record field copied unchanged into each filled element.
LEGACY_SOURCES = {
    "timestamp": "erasure.start_time",
    "software_name": "software.operating_system.name",
    "software_ver": "software.operating_system.version",
    "oem_name": "hardware.system.manufacturer",
    "model_name": "hardware.system.model",
    "model_region_name": "hardware.system.internal_model",
    "fmip_status": "hardware.system.find_my_iphone",
    "color": "hardware.system.device_color",
    "capacity": "erasure.target.capacity",
    "platform": "software.operating_system.name",
    "status": "erasure.state",
}

UNIT_PREFIX = "DATAWIPE_"


def legacy_value(name: str) -> Column:
    if name == "serial_number":
        return V.strip_serial_prefix(clean_field("erasure.target.serial"))
    if name == "result":
        return V.result_flag(clean_field("erasure.state"))
    if name in LEGACY_SOURCES:
        return clean_field(LEGACY_SOURCES[name])
    return F.lit("")


def legacy_units(records: DataFrame, within: tuple[str, ...] = (), keep: tuple[str, ...] = ()) -> DataFrame:
    """One legacy unit per clean record (cleaned over all ``records`` or
    ``within`` runs), columns in layout order."""
    return clean_values(records, within, keep, **{c: legacy_value(c) for c in LEGACY_COLUMNS})


def last_units(units: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The unit that survives per (serial_number, result): the latest in
    ``order`` (record order by default).  Units without serial are dropped.

    ``max_by`` aggregates map-side, so a serial shared by many records (the
    placeholder serial) collapses before the shuffle.
    """
    order = order or ORDER
    payload = [c for c in units.columns if c not in ("serial_number", "result")]
    best = (
        units.where(F.col("serial_number").isNotNull())
        .groupBy("serial_number", "result")
        .agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("u"))
    )
    return best.select("serial_number", "result", *[F.col(f"u.{c}").alias(c) for c in payload])


def unit_file_name(serial: Column, result: Column, prefix: Column | str = UNIT_PREFIX) -> Column:
    """``<prefix><percent-encoded serial>_<result>.xml``."""
    pre = F.lit(prefix) if isinstance(prefix, str) else prefix
    return F.concat(pre, V.percent_encode(serial), F.lit("_"), result, F.lit(".xml"))


def device_xml(units: DataFrame) -> Column:
    """A UTF-8 document with root ``DATAWIPE``, one ``UNIT`` and all 27
    elements in layout order, blanks included (null is written as empty)."""
    lines = [F.lit('<?xml version="1.0" encoding="UTF-8"?>\n<DATAWIPE>\n  <UNIT>\n')]
    for c in LEGACY_COLUMNS:
        tag = c.upper()
        lines.append(F.concat(F.lit(f"    <{tag}>"), V.xml_escape(F.coalesce(F.col(c), F.lit(""))), F.lit(f"</{tag}>\n")))
    lines.append(F.lit("  </UNIT>\n</DATAWIPE>\n"))
    return F.concat(*lines)
