"""Integer measures: truncated means, amount and price repair, percent text.

The warehouse keeps money in whole units, so averages and divisions truncate
toward zero, and every product is computed on 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridgeline.functions._util import ColumnOrName, col


def int_div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Integer division truncating toward zero; NULL when ``b`` is 0 or NULL."""
    a, b = col(a).cast("bigint"), col(b).cast("bigint")
    # ``div`` is Spark's integral division (truncates toward zero).
    return F.call_function("div", a, F.nullif(b, F.lit(0).cast("bigint")))


def fill_default(c: ColumnOrName, value: int = 0) -> Column:
    """``value`` where ``c`` is NULL, as a 64-bit integer; negative values stay."""
    return F.coalesce(col(c).cast("bigint"), F.lit(value).cast("bigint"))


def truncated_mean(c: ColumnOrName) -> Column:
    """Aggregate: sum of the non-NULL values over their count, truncated toward zero.

    NULL when there is no non-NULL value.
    """
    c = col(c).cast("bigint")
    return int_div(F.sum(c), F.count(c))


def repair_amount(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Repaired line amount.

    ``qty * |price|`` when the amount is NULL or not positive, or when quantity
    and price are both known and the amount differs from that product;
    otherwise the amount as given. All arithmetic is on 64-bit integers.
    """
    s, q, p = (col(x).cast("bigint") for x in (sales, qty, price))
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (q.isNotNull() & p.isNotNull() & (s != expected))
    return F.when(bad, expected).otherwise(s)


def repair_price(sales: ColumnOrName, qty: ColumnOrName, price: ColumnOrName) -> Column:
    """Repaired unit price.

    When the price is NULL or not positive, the **raw** amount divided by the
    quantity, truncated toward zero (NULL for a zero or NULL quantity or a NULL
    amount); otherwise the price as given.
    """
    s, q, p = (col(x).cast("bigint") for x in (sales, qty, price))
    return F.when(p.isNull() | (p <= 0), int_div(s, q)).otherwise(p)


def percent_text(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """``100 * part / whole`` rounded half away from zero to 2 places, then ``%``.

    Written in plain decimal form without trailing zeros or a trailing point,
    so 4 of 8 gives ``50%`` and 3 of 8 gives ``37.5%``. Only ``%`` when either
    side is NULL or the whole is 0.
    """
    a = col(part).cast("decimal(38,0)")
    b = col(whole).cast("decimal(38,0)")
    # Hundredths of a percent, rounded half away from zero in exact integers:
    # floor((20000 |a| + |b|) / (2 |b|)).
    hundredths = F.call_function(
        "div", F.abs(a) * F.lit(20000) + F.abs(b), F.nullif(F.abs(b), F.lit(0)) * F.lit(2)
    )
    signed = F.when(F.signum(a) * F.signum(b) < 0, -hundredths).otherwise(hundredths)
    value = (signed.cast("decimal(38,0)") / F.lit(100)).cast("decimal(38,2)")
    text = F.call_function("format_number", value, F.lit("0.##"))
    return F.concat(F.coalesce(text, F.lit("")), F.lit("%"))
