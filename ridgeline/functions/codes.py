"""Code decoding: raw codes to the warehouse's standard labels.

Codes are compared without outer spaces and ignoring letter case, as the
source systems do. Anything unmapped, blank or NULL becomes ``n/a``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.functions._util import ColumnOrName, col

UNKNOWN = "n/a"

# CRM marital status codes and their labels.
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}

# CRM gender codes and their labels (single letters only).
GENDER_CODES = {"F": "Female", "M": "Male"}

# ERP gender spellings and their labels.
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}

# CRM product line codes and their labels.
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}

# ERP country codes that are replaced by a name; the label spellings are the
# warehouse's own ("United states" with a lower-case s).
COUNTRY_ALIASES = {"DE": "Germany", "US": "United states", "USA": "United states"}


def decode_codes(
    c: ColumnOrName, mapping: Mapping[str, str], default: str = UNKNOWN
) -> Column:
    """Trim, upper-case and look up a label; unknown, blank and NULL give ``default``."""
    key = F.upper(F.trim(col(c)))
    labels: dict[str, list[str]] = {}
    for code, label in mapping.items():
        labels.setdefault(label, []).append(code.upper())
    out: Column | None = None
    for label, codes in labels.items():
        cond = key.isin(codes) if len(codes) > 1 else key == codes[0]
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


def normalize_country(
    c: ColumnOrName, aliases: Mapping[str, str] = COUNTRY_ALIASES
) -> Column:
    """Replace country codes by names; blank or NULL gives ``n/a``.

    Anything else passes through without outer spaces, its case kept.
    """
    t = F.trim(col(c))
    out = F.when(t.isNull() | (t == ""), F.lit(UNKNOWN))
    groups: dict[str, list[str]] = {}
    for code, name in aliases.items():
        groups.setdefault(name, []).append(code.upper())
    for name, codes in groups.items():
        out = out.when(F.upper(t).isin(codes), F.lit(name))
    return out.otherwise(t)


def source_precedence(
    primary: ColumnOrName, fallback: ColumnOrName, unknown: str = UNKNOWN
) -> Column:
    """Primary value unless it is ``unknown`` or NULL, then the fallback, then ``unknown``."""
    p = col(primary)
    return F.coalesce(F.nullif(p, F.lit(unknown)), col(fallback), F.lit(unknown))
