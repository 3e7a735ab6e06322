"""Generic report shapes: magnitude, top-k, rank, running totals, comparisons,
shares and bands.

These work on small, already aggregated frames (one row per month, product
name, category, ...). Windows without a partition here run over such
aggregates only, never over raw rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions.numeric import int_div, percent_text


def measure_by(
    df: DataFrame, by: Sequence[str], measures: Mapping[str, Column], sort_by: str
) -> DataFrame:
    """Aggregate ``measures`` per group of ``by``, largest ``sort_by`` first.

    NULL is a group of its own; a NULL measure sorts last.
    """
    out = df.groupBy(*by).agg(*[m.alias(n) for n, m in measures.items()])
    return out.orderBy(F.col(sort_by).desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in by])


def top_n(df: DataFrame, value: str, n: int, ties: Sequence[str], largest: bool = True) -> DataFrame:
    """The ``n`` rows with the largest (or smallest) ``value``.

    A NULL value counts lowest. Equal values are settled by ``ties``,
    ascending, NULL first. Spark plans this as a partial top-k per task
    followed by a final top-k (``TakeOrderedAndProject``).
    """
    v = F.col(value).desc_nulls_last() if largest else F.col(value).asc_nulls_first()
    return df.orderBy(v, *[F.col(c).asc_nulls_first() for c in ties]).limit(n)


def rank_at_most(df: DataFrame, value: str, n: int, name: str) -> DataFrame:
    """Rows whose rank by ``value`` (descending, NULL lowest) is at most ``n``.

    Rank is one plus the number of rows with a strictly higher value, so ties
    can return more than ``n`` rows. Spark applies the limit per task before
    the single-partition window (``WindowGroupLimit``).
    """
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return df.withColumn(name, F.rank().over(w).cast("int")).where(F.col(name) <= n)


def running_total(value: str, order: str, reset_by: str | None = None) -> Column:
    """Sum of ``value`` over this and all earlier rows by ``order``.

    With ``reset_by``, the sum restarts whenever that column changes.
    """
    w = Window.orderBy(order) if reset_by is None else Window.partitionBy(reset_by).orderBy(order)
    w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(value).over(w).cast("bigint")


def cumulative_truncated_mean(value: str, order: str) -> Column:
    """Mean of the non-NULL ``value``s of this and all earlier rows, truncated toward zero."""
    w = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return int_div(F.sum(value).over(w), F.count(value).over(w))


def compare_to_group_mean(
    df: DataFrame,
    group: str,
    value: str,
    labels: tuple[str, str, str] = ("Above Avg", "Below avg", "Avg"),
    names: tuple[str, str, str] = ("avg_sales", "diff_avg", "avg_change"),
) -> DataFrame:
    """Append the group's truncated mean of ``value``, the difference from it, and a label.

    ``names`` name the three new columns. The label is the first of
    ``labels`` when above the mean, the second when below, else the third (a
    NULL difference included).
    """
    mean, diff, label = names
    w = Window.partitionBy(group)
    avg = int_div(F.sum(value).over(w), F.count(value).over(w))
    out = df.withColumn(mean, avg).withColumn(diff, F.col(value) - F.col(mean))
    return out.withColumn(label, _label(diff, labels))


def compare_to_previous(
    df: DataFrame,
    group: str,
    order: str,
    value: str,
    labels: tuple[str, str, str] = ("Increase", "Decrease", "No Change"),
    names: tuple[str, str, str] = ("py_year_sales", "diff_year", "py_change"),
) -> DataFrame:
    """Append the previous row's value in the group by ``order``, the difference and a label.

    ``names`` name the three new columns; labels work as in
    :func:`compare_to_group_mean`.
    """
    previous, diff, label = names
    w = Window.partitionBy(group).orderBy(order)
    out = df.withColumn(previous, F.lag(value).over(w)).withColumn(diff, F.col(value) - F.col(previous))
    return out.withColumn(label, _label(diff, labels))


def _label(diff: str, labels: tuple[str, str, str]) -> Column:
    up, down, same = labels
    return (
        F.when(F.col(diff) > 0, F.lit(up))
        .when(F.col(diff) < 0, F.lit(down))
        .otherwise(F.lit(same))
    )


def share_of_total(df: DataFrame, value: str, total: str, share: str) -> DataFrame:
    """Append the overall total and each row's share of it as percent text."""
    out = df.withColumn(total, F.sum(value).over(Window.partitionBy()).cast("bigint"))
    return out.withColumn(share, percent_text(value, total))


def band(bands: Sequence[tuple[str, Column]], otherwise: str) -> Column:
    """First matching ``(label, condition)`` wins; ``otherwise`` for the rest, NULL included."""
    out = None
    for label, cond in bands:
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(otherwise) if out is None else out.otherwise(F.lit(otherwise))
