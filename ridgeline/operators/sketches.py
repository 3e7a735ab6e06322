"""Approximate aggregates that stay cheap at any size.

Both are ordinary Spark aggregates: each task builds a small sketch of its
rows, and the sketches are merged after the shuffle, so a group holding a
large share of the rows costs no more than others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most rows / accuracy.
QUANTILE_ACCURACY = 1_000


def approx_distinct_by(
    df: DataFrame, by: Sequence[Column | str], value: str, name: str, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Estimated number of distinct non-NULL ``value``s per group, as a double."""
    return df.groupBy(*by).agg(F.approx_count_distinct(value, rsd).cast("double").alias(name))


def approx_quantiles_by(
    df: DataFrame,
    by: Sequence[Column | str],
    value: str,
    quantiles: dict[str, float],
    count_name: str,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    Each quantile is an actual value of the group whose rank is within
    ``rows / accuracy`` of the requested rank.
    """
    probs = list(quantiles.values())
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, probs, accuracy).alias("_q"),
    )
    cols = [c for c in agg.columns if c != "_q"]
    return agg.select(*cols, *[F.col("_q")[i].alias(n) for i, n in enumerate(quantiles)])
