"""Column expressions for record values: serials, results, times, escaping.

All values in records are text.  These helpers read them the way the export
jobs and reports do, and return null (never fail) on text that does not have
the expected form.  Time helpers are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SERIAL_PREFIX = "IMEI:"
PASS_STATE = "Successful"

_OFFSET_TS = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{4}\z"
_LOCAL_TS = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"
_ISO_PREFIX = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
_DURATION = r"\A(\d+):(\d{2}):(\d{2})\z"


def strip_serial_prefix(serial: Column) -> Column:
    """Remove every exact ``IMEI:`` anywhere in the serial (case-sensitive)."""
    return F.replace(serial, F.lit(SERIAL_PREFIX), F.lit(""))


def result_flag(state: Column) -> Column:
    """``Pass`` when the state is exactly ``Successful``, else ``Fail``."""
    return F.when(state.eqNullSafe(F.lit(PASS_STATE)), F.lit("Pass")).otherwise(F.lit("Fail"))


def is_placeholder(serial: Column) -> Column:
    """A serial or other identifier made of zeros only."""
    return serial.rlike(r"\A0+\z")


def is_device_serial(serial: Column) -> Column:
    """A usable device key: present and not a placeholder of zeros only."""
    return serial.isNotNull() & ~is_placeholder(serial)


def offset_timestamp(raw: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss+HHMM`` (or ``-HHMM``) as an instant; else null."""
    return F.when(raw.rlike(_OFFSET_TS), F.try_to_timestamp(raw, F.lit("yyyy-MM-dd'T'HH:mm:ssZ")))


def offset_minutes(raw: Column) -> Column:
    """Signed zone offset in minutes of an offset timestamp; else null."""
    sign = F.when(F.substring(raw, 20, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    minutes = F.substring(raw, 21, 2).cast("int") * 60 + F.substring(raw, 23, 2).cast("int")
    return F.when(offset_timestamp(raw).isNotNull(), (sign * minutes).cast("int"))


def local_timestamp(raw: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` without zone as ``timestamp_ntz``; else null."""
    def part(start: int, length: int) -> Column:
        return F.substring(raw, start, length).cast("int")

    made = F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2))
    return F.when(raw.rlike(_LOCAL_TS), made)


def local_seconds(raw: Column) -> Column:
    """Seconds since the epoch of a zone-less ``yyyy-MM-dd HH:mm:ss`` text,
    counted as if it were UTC (only differences are meaningful)."""
    return F.unix_seconds(F.when(raw.rlike(_LOCAL_TS), F.try_to_timestamp(F.concat(raw, F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))))


def iso_prefix_utc(raw: Column) -> Column:
    """First 19 characters ``yyyy-MM-ddTHH:mm:ss`` read as UTC (fractions and
    offsets after them ignored); null when unreadable."""
    head = F.substring(raw, 1, 19)
    return F.when(
        raw.rlike(_ISO_PREFIX),
        F.try_to_timestamp(F.concat(head, F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ")),
    )


def duration_seconds(raw: Column) -> Column:
    """``HH:mm:ss`` (hours may exceed 23) as whole seconds; null for any other
    text and beyond the range of a bigint."""
    h = F.regexp_extract(raw, _DURATION, 1)
    m = F.regexp_extract(raw, _DURATION, 2)
    s = F.regexp_extract(raw, _DURATION, 3)
    total = F.try_add(F.try_multiply(h.try_cast("bigint"), F.lit(3600)), m.try_cast("bigint") * 60 + s.try_cast("bigint"))
    return F.when(raw.rlike(_DURATION), total)


def clock_seconds(raw: Column) -> Column:
    """``duration_seconds`` of text in strict clock form: two or more digits of
    hours, minutes and seconds below 60; else null."""
    return F.when(raw.rlike(r"\A\d{2,}:[0-5]\d:[0-5]\d\z"), duration_seconds(raw))


def true_or_false(raw: Column) -> Column:
    """Exactly ``true`` or ``false`` as a boolean; else null."""
    return F.when(raw.isin("true", "false"), raw == "true")


def whole_number(raw: Column) -> Column:
    """Digits-only text as a bigint; null for any other text and beyond its range."""
    return F.when(raw.rlike(r"\A\d+\z"), raw.try_cast("bigint"))


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """Instant truncated to its UTC hour."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "MM")


def hours_between(later: Column, earlier: Column) -> Column:
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(3_600_000_000.0)


def xml_escape(text: Column) -> Column:
    """Escape ``&``, ``<``, ``>`` and carriage returns for element text (a parser
    would read a plain carriage return as a newline)."""
    for plain, escaped in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("\r", "&#13;")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def percent_encode(text: Column) -> Column:
    """Percent-encode UTF-8 bytes so that only ASCII letters, digits, ``-``,
    ``_`` and ``.`` stay literal (upper-case hex); a text of dots only is
    encoded fully, so a name never resolves to ``.`` or ``..``."""
    encoded = F.replace(F.replace(F.url_encode(text), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    return F.when(text.rlike(r"\A\.+\z"), F.replace(text, F.lit("."), F.lit("%2E"))).otherwise(encoded)


def csv_field(value: Column, delimiter: Column | str) -> Column:
    """One CSV field: quoted (inner quotes doubled) when it holds the
    delimiter, a quote, a carriage return or a newline; null is empty."""
    delim = F.lit(delimiter) if isinstance(delimiter, str) else delimiter
    needs = F.contains(value, delim) | value.contains('"') | value.contains("\r") | value.contains("\n")
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(value), F.lit(""))


def utc_compact(ts: Column) -> Column:
    """An instant as ``MMddyyyyHHmmss`` in UTC, whatever the session zone."""
    secs = F.unix_seconds(ts)
    day_secs = F.pmod(secs, F.lit(86400))

    def two(c: Column) -> Column:
        return F.lpad(c.cast("string"), 2, "0")

    return F.concat(
        F.date_format(utc_date(ts), "MMddyyyy"),
        two(F.floor(day_secs / 3600)),
        two(F.floor(F.pmod(day_secs, F.lit(3600)) / 60)),
        two(F.pmod(day_secs, F.lit(60))),
    )
