"""Keeping one stored row per key while micro-batches arrive.

A streaming aggregation in ``update`` mode sends the complete new values of the
keys that a batch changed. They replace the rows of these keys in the stored
table, and the result becomes the table's next version (see :class:`TableStore`):
plain Parquet with unique keys, whole at any time. A batch replayed after a
failure brings the same values and so changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.sources import TableStore


def upsert_into(root: str, name: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that keeps table ``name`` under ``root`` current.

    A NULL key is one row like any other. Versions that this run wrote are
    removed once two newer ones exist; a reader has until then to finish.
    """
    written: list[str] = []

    def upsert(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(batch.sparkSession, root)
        rows = batch.withColumn("_new", F.lit(True))
        if store.current_version(name):
            rows = rows.unionByName(store.read(name).withColumn("_new", F.lit(False)))
        values = [c for c in batch.columns if c not in keys]
        merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "_new").alias("_row"))
        store.full_refresh(merged.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values]), name)
        written.append(store.current_version(name))
        if len(written) > 2:
            store.remove_version(written.pop(0))

    return upsert
