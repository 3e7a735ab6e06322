"""Sources and sinks: declared schemas, extracts, and full-refresh tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridgeline.sources.csv import EXTRACT_OPTIONS, csv_ingest
from ridgeline.sources.schemas import BRONZE, BRONZE_TABLES, GOLD, GOLD_TABLES, SILVER, struct
from ridgeline.sources.storage import TableStore, new_run_dir, scratch_root


def read_bronze_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One bronze table stored as ``<source_dir>/<name>.parquet``, read with its declared schema.

    The schema is declared, not inferred from the files, which also spares
    reading their footers when the plan is built.
    """
    return spark.read.schema(struct(BRONZE[name])).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def read_bronze(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The six bronze tables of a folder of Parquet extracts."""
    return {name: read_bronze_table(spark, source_dir, name) for name in BRONZE_TABLES}


__all__ = [
    "BRONZE",
    "BRONZE_TABLES",
    "EXTRACT_OPTIONS",
    "GOLD",
    "GOLD_TABLES",
    "SILVER",
    "TableStore",
    "csv_ingest",
    "new_run_dir",
    "read_bronze",
    "read_bronze_table",
    "scratch_root",
    "struct",
]
