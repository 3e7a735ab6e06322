"""Text and key handling.

The source systems compare text keys ignoring letter case and trailing
spaces, while Spark compares bytes exactly. Joins on text keys therefore go
through :func:`match_key`, and grouping keeps exact text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.functions._util import ColumnOrName, col


def trim_spaces(c: ColumnOrName) -> Column:
    """Remove leading and trailing U+0020 spaces; NULL stays NULL."""
    return F.trim(col(c))


def has_outer_spaces(c: ColumnOrName) -> Column:
    """True when a non-NULL value starts or ends with a space (U+0020)."""
    c = col(c)
    return c.isNotNull() & (c != F.trim(c))


def match_key(c: ColumnOrName) -> Column:
    """Normalised join key: upper case without trailing spaces.

    Two keys match exactly when their normalised forms are equal; NULL matches
    nothing in an equi-join.
    """
    return F.upper(F.rtrim(col(c)))


def split_composite_key(c: ColumnOrName) -> tuple[Column, Column]:
    """Split a product key such as ``PT-WH-KA-01F3Z-56``.

    Returns ``(category_id, product_number)``: characters 1 to 5 with every
    ``-`` turned into ``_``, and the text from character 7 on (empty when the
    key is shorter, NULL when the key is NULL).
    """
    c = col(c)
    category = F.replace(F.substring(c, 1, 5), F.lit("-"), F.lit("_"))
    number = F.substr(c, F.lit(7))
    return category, number


def strip_prefix(c: ColumnOrName, prefix: str = "NAS") -> Column:
    """Remove one leading ``prefix`` (matched in any letter case)."""
    c = col(c)
    return F.when(
        F.upper(F.substring(c, 1, len(prefix))) == prefix.upper(),
        F.substr(c, F.lit(len(prefix) + 1)),
    ).otherwise(c)


def strip_separator(c: ColumnOrName, sep: str = "-") -> Column:
    """Remove every occurrence of ``sep``; letter case is kept."""
    return F.replace(col(c), F.lit(sep), F.lit(""))
