"""Validity ranges of versioned rows, and the next value within an ordered group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.sources.storage import scratch_root

def next_in_group(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: str,
    name: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: ``value`` of the next row of the same ``keys`` group by ``order``.

    Groups compare keys with NULL as a value; ``order`` is ascending with NULL
    first. The last row of each group gets NULL.

    A single group may be too large for one task, so the rows are range
    partitioned on keys and order (placement checkpointed, so every pass sees
    the same partitions), ``lead`` runs per partition and group, and the last
    row of each stretch takes its successor from the first row of the next
    partition, a table of at most one row per partition. ``partitions``
    defaults to the session's shuffle partitions.
    """
    keys, order = list(keys), list(order)
    sort = [F.col(c).asc_nulls_first() for c in order]
    scratch_root(df.sparkSession)
    by = [*[F.col(c).asc_nulls_first() for c in keys], *sort]
    placed = (
        (df.repartitionByRange(partitions, *by) if partitions else df.repartitionByRange(*by))
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    w = Window.partitionBy("_part", *keys).orderBy(*sort)
    local = placed.withColumn("_next", F.lead(value).over(w)).withColumn(
        "_last", F.lead(F.lit(True)).over(w).isNull()
    )
    # The first row of every non-empty partition, in the same order as the
    # range partitioning (struct comparison is ascending with NULL first).
    firsts = placed.groupBy("_part").agg(
        F.min_by(
            F.struct(*[F.col(k).alias(k) for k in keys], F.col(value).alias("_value")),
            F.struct(*[F.col(c) for c in keys + order]),
        ).alias("_first")
    )
    # At most one row per partition.
    following = firsts.select(
        "_part", F.lead("_first").over(Window.orderBy("_part")).alias("_following")
    )
    joined = local.join(F.broadcast(following), "_part", "left")
    same_group = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_following.{k}")) for k in keys])
    filled = F.when(F.col("_last") & F.col("_following").isNotNull() & same_group, F.col("_following._value"))
    return joined.withColumn(name, F.coalesce(F.col("_next"), filled)).drop(
        "_part", "_next", "_last", "_following"
    )


def derive_validity(
    df: DataFrame,
    keys: Sequence[str],
    start: str,
    order: Sequence[str],
    name: str,
) -> DataFrame:
    """Add ``name``: the day before the next version of the same key starts.

    ``keys`` identify the versioned entity (NULL keys form one group),
    ``start`` is the version's start (its calendar date is used) and
    ``order`` orders the versions (put the raw start first, then a unique id).
    The last version gets NULL, which means "current".
    """
    with_start = df.withColumn("_start_date", F.col(start).cast("date"))
    out = next_in_group(with_start, keys, order, "_start_date", "_next_start")
    return out.withColumn(name, F.date_sub("_next_start", 1)).drop("_start_date", "_next_start")


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Rows with no end date."""
    return df.where(F.col(end).isNull())
