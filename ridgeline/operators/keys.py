"""Dense surrogate keys: number rows 1..N in a given order, at any scale.

A global ``row_number()`` puts every row in one task, and
``monotonically_increasing_id`` leaves gaps between partitions. Here the rows
are range partitioned and sorted, numbered by their place, and stored once; the
rows per partition (a tiny table) then close the gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.storage import scratch_root

# monotonically_increasing_id keeps the partition above this bit and the row below it.
ROW_BITS = 33


def dense_surrogate_key(df: DataFrame, order: Sequence[str], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` numbering the rows 1..N by ``order`` (ascending, NULL first).

    Rows that are equal in every ``order`` column get consecutive numbers in
    an unspecified order, so include enough columns to make the order total
    when that matters. The new column comes first.

    The sorted rows are written to the session's checkpoint directory once.
    ``partitions`` defaults to the session's shuffle partitions.
    """
    sort = [F.col(c).asc_nulls_first() for c in order]
    scratch_root(df.sparkSession)
    ranged = df.repartitionByRange(partitions, *sort) if partitions else df.repartitionByRange(*sort)
    placed = ranged.sortWithinPartitions(*sort).withColumn("_place", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("_place", ROW_BITS)
    counts = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))
    # One row per partition, so this window and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    row = F.col("_place").bitwiseAND((1 << ROW_BITS) - 1)
    return (
        placed.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .select((F.col("_offset") + row + 1).cast("bigint").alias(name), *df.columns)
    )
