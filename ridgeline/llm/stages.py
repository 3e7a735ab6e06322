"""Keeping intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ridgeline.sources.storage import scratch_root


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it in the session's checkpoint folder.

    Later steps read the stored rows, also after an executor is lost.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()
