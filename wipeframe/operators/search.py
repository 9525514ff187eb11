"""Typed search predicates of export requests, as Spark column filters.

A request carries terms ``(path, value, operator, datatype, conjunction)``;
a report passes when every term holds.  Each request's terms are gathered into
one array and joined to its reports.

* ``datatype='date'``: the field's first 19 characters
  ``yyyy-MM-ddTHH:mm:ss`` against the value's first 19 characters, with
  ``gte``/``gt``/``eq``.  ``report.report_date`` means the report's
  ``description.document_log.log_entry.date``.
* ``datatype='string'``: exact, case-sensitive, untrimmed comparison.
* A missing, null or unreadable value fails its term.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wipeframe.functions import values as V

REPORT_DATE_PATH = "report.report_date"
REPORT_DATE_FIELD = "description.document_log.log_entry.date"
SECTION_COLUMNS = ("description", "hardware", "software", "user_data")


def _field(path: Column) -> Column:
    key = F.when(path == REPORT_DATE_PATH, F.lit(REPORT_DATE_FIELD)).otherwise(F.lower(path))
    section = F.substring_index(key, ".", 1)
    return F.coalesce(*(F.when(section == name, F.element_at(F.col(name), key)) for name in SECTION_COLUMNS))


def term_holds(term: Column) -> Column:
    """Whether a report's section maps meet one term."""
    dated = term["datatype"] == "date"
    field, value = _field(term["path"]), term["value"]
    left, right = (F.when(dated, V.iso_prefix_utc(x).cast("string")).otherwise(x) for x in (field, value))
    compared = (
        F.when(term["operator"] == "gte", left >= right).when(term["operator"] == "gt", left > right).when(term["operator"] == "eq", left == right)
    )
    return F.coalesce(compared, F.lit(False))


def meeting_terms(reports: DataFrame, terms: DataFrame) -> DataFrame:
    """The reports that meet every term of their request; a request without
    terms restricts nothing."""
    term = F.struct("path", "value", "operator", "datatype")
    wanted = terms.groupBy("request_id").agg(F.collect_set(term).alias("_terms"))
    joined = reports.join(wanted, "request_id", "left")
    return joined.where(F.col("_terms").isNull() | F.forall("_terms", term_holds)).select(*reports.columns)
