"""Keep the newest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedup_latest(
    df: DataFrame,
    keys: Sequence[str],
    newest: str,
    tie_break: Sequence[str] = (),
) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group).

    The kept row has the largest ``newest`` value; a NULL ``newest`` loses to
    any value. Ties go to the row whose ``tie_break`` columns sort lowest, in
    order, NULL first; the remaining columns settle any further tie, so the
    result does not depend on partitioning.

    This is an aggregation rather than a ``row_number`` window: Spark combines
    rows map-side before the shuffle, so a key that holds a large share of the
    rows never lands whole in one task.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != newest and c not in tie_break]
    # Ascending order of these structs puts the preferred row first: a known
    # date before a NULL one, then the newest date, then the tie-breakers. They
    # hold the row itself, so its columns are shuffled once.
    age = F.struct(F.col(newest).isNull(), _descending(F.col(newest), df.schema[newest].dataType.simpleString()))
    row = F.struct(*tie_break, *rest, newest)
    kept = df.groupBy(*keys).agg(F.min(F.struct(age.alias("age"), row.alias("row"))).alias("_first"))
    return kept.select(*[F.col(c if c in keys else f"_first.row.{c}").alias(c) for c in df.columns])


def _descending(c: Column, type_name: str) -> Column:
    """A value whose ascending order is ``c``'s descending order."""
    if type_name == "date":
        return -F.unix_date(c)
    if type_name.startswith("timestamp"):
        return -F.unix_micros(c.cast("timestamp"))
    return -c
