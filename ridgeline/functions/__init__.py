"""Column expressions used by the cleansing rules and the reports.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own
functions, so it stays inside whole-stage code generation.
"""

from ridgeline.functions.codes import (
    COUNTRY_ALIASES,
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    UNKNOWN,
    decode_codes,
    normalize_country,
    source_precedence,
)
from ridgeline.functions.dates import (
    month_boundaries,
    month_start,
    null_future_dates,
    parse_int_date,
)
from ridgeline.functions.numeric import (
    fill_default,
    percent_text,
    repair_amount,
    repair_price,
    truncated_mean,
)
from ridgeline.functions.text import (
    has_outer_spaces,
    match_key,
    split_composite_key,
    strip_prefix,
    strip_separator,
    trim_spaces,
)

__all__ = [
    "COUNTRY_ALIASES",
    "ERP_GENDER_CODES",
    "GENDER_CODES",
    "MARITAL_STATUS_CODES",
    "PRODUCT_LINE_CODES",
    "UNKNOWN",
    "decode_codes",
    "fill_default",
    "has_outer_spaces",
    "match_key",
    "month_boundaries",
    "month_start",
    "normalize_country",
    "null_future_dates",
    "parse_int_date",
    "percent_text",
    "repair_amount",
    "repair_price",
    "source_precedence",
    "split_composite_key",
    "strip_prefix",
    "strip_separator",
    "trim_spaces",
    "truncated_mean",
]
