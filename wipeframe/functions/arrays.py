"""Row-generating helpers for array and map columns.

Spark infers a ``size(array) > 0`` filter for a plain ``explode`` and pushes
it below the projections that build the array, where it re-evaluates the
whole array expression.  The ``_outer`` generators get no such filter; the
placeholder row they emit for an empty array is dropped right after, which
gives exactly the rows of a plain explode.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def explode_rows(df: DataFrame, keep: list, array: Column, name: str, pos: str | None = None) -> DataFrame:
    """One row per element of ``array`` (none for an empty or null array),
    with the ``keep`` columns and, when ``pos`` is given, the 0-based index."""
    pos_col = pos or "_pos"
    out = df.select(*keep, F.posexplode_outer(array).alias(pos_col, name)).where(F.col(pos_col).isNotNull())
    return out if pos else out.drop(pos_col)


def materialize(df: DataFrame) -> DataFrame:
    """Evaluate every column of ``df`` once per row before later steps.

    Spark may inline a computed column into a later lambda that reads it per
    element, or push a filter below the projection that computes it, and so
    re-evaluate large array and map expressions many times.  Passing the row
    through a one-element generator stops both: later steps read the
    generated columns.  It costs no shuffle and no extra scan.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline_outer(F.array(row)))
