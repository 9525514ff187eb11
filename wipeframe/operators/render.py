"""Text renderings of records: the raw DATAWIPE/UNIT layout and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wipeframe.functions import values as V

XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8"?>'


def raw_unit_xml(columns: Column, fields: Column, empty_token: str | None = None, absent_token: str | None = None) -> Column:
    """One raw document: declaration, ``<DATAWIPE>``, ``<UNIT>``, one line per
    column ``  <key>value</key>`` (escaped), closing tags, joined by ``\\n``.

    Null and absent values give empty elements, or the given tokens.
    """
    def line(k: Column) -> Column:
        present = F.map_contains_key(fields, k)
        value = F.element_at(fields, k)
        if empty_token is None:
            text = F.when(present, F.coalesce(value, F.lit(""))).otherwise(F.lit(""))
        else:
            text = F.when(present, F.coalesce(value, F.lit(empty_token))).otherwise(F.lit(absent_token))
        return F.concat(F.lit("  <"), k, F.lit(">"), V.xml_escape(text), F.lit("</"), k, F.lit(">"))

    body = F.array_join(F.transform(columns, line), "\n")
    head = F.lit(f"{XML_DECLARATION}\n<DATAWIPE>\n<UNIT>\n")
    tail = F.lit("\n</UNIT>\n</DATAWIPE>")
    return F.when(F.size(columns) > 0, F.concat(head, body, tail)).otherwise(
        F.lit(f"{XML_DECLARATION}\n<DATAWIPE>\n<UNIT>\n</UNIT>\n</DATAWIPE>")
    )


def csv_line(values: Column, delimiter: Column) -> Column:
    """Fields joined by ``delimiter``; each quoted when it must be."""
    fields = F.transform(values, lambda v: V.csv_field(v, delimiter))
    return F.call_function("array_join", fields, delimiter)
