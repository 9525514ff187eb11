"""Column expressions for field names.

Export documents name most fields with generic ``entry``/``entries`` tags
whose real name sits in the ``@name`` attribute.  These helpers turn such a
step into the field name used in keys and output columns.  They are plain
Column builders, so they also work inside higher-order-function lambdas.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags whose @name attribute replaces the tag.
RENAMED_TAGS = ("entry", "entries")

# A name that can stand as an element name: a letter or underscore, then
# letters, digits, underscores or hyphens.
LEGAL_NAME = r"^[\p{L}_][\p{L}\p{Nd}_\-]*$"

# Names the renaming leaves unchanged (no space, no dot, no leading digit,
# already legal).  Nearly all names are of this kind, so one pattern test
# settles them and the full rule runs only for the rest.
PLAIN_NAME = r"^[A-Za-z_][A-Za-z0-9_\-]*$"


def sanitized_name(name: Column) -> Column:
    """Spaces and dots become ``_``; a leading digit moves the first two
    characters to the end, reversed (``2 imei`` -> ``imei_2``)."""
    s = F.translate(name, " .", "__")
    moved = F.concat(s.substr(F.lit(3), F.length(s)), F.reverse(s.substr(F.lit(1), F.lit(2))))
    return F.when(s.rlike("^[0-9]"), moved).otherwise(s)


def step_name(tag: Column, name: Column) -> Column:
    """The path step of one element: the sanitised ``@name`` for ``entry``
    and ``entries`` elements when it is a legal name, else the tag."""
    clean = sanitized_name(name)
    candidate = tag.isin(*RENAMED_TAGS) & name.isNotNull()
    return (
        F.when(~candidate, tag)
        .when(name.rlike(PLAIN_NAME), name)
        .when(clean.rlike(LEGAL_NAME), clean)
        .otherwise(tag)
    )
