"""Build the gold star once and read reports from the stored tables.

The dimensions are written first and read back, so the fact joins stored
dimension files whose sizes Spark knows, and every report reads three Parquet
tables instead of recomputing silver and the joins. Stored tables also cut the
lineage: a lost executor costs a re-read, not a rebuild.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridgeline.plans.gold import dim_customers, dim_products, fact_sales
from ridgeline.plans.silver import build_silver
from ridgeline.sources import BRONZE_TABLES, TableStore, new_run_dir, read_bronze
from ridgeline.sources.storage import file_versions


@dataclass(frozen=True)
class Star:
    """The three gold tables and the counts written for each."""

    customers: DataFrame
    products: DataFrame
    fact: DataFrame
    row_counts: dict[str, int]
    root: str


def publish_star(
    silver: Mapping[str, DataFrame],
    store: TableStore,
    record: Callable[[str, Callable[[], int]], int] | None = None,
) -> Star:
    """Materialise dim_customers, dim_products and fact_sales from silver into ``store``.

    ``record(name, write)`` wraps each table's write, for timing and auditing;
    ``write`` returns the rows written.
    """
    record = record or (lambda name, write: write())
    counts = {
        "dim_customers": record(
            "dim_customers",
            lambda: store.full_refresh(
                dim_customers(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"]),
                "dim_customers",
            ),
        ),
        "dim_products": record(
            "dim_products",
            lambda: store.full_refresh(dim_products(silver["crm_prd_info"], silver["erp_px_cat_g1v2"]), "dim_products"),
        ),
    }
    customers, products = store.read("dim_customers"), store.read("dim_products")
    counts["fact_sales"] = record(
        "fact_sales",
        lambda: store.full_refresh(fact_sales(silver["crm_sales_details"], products, customers), "fact_sales"),
    )
    return Star(customers, products, store.read("fact_sales"), counts, store.root)


def open_star(store: TableStore) -> Star:
    """The star that was stored last in ``store``.

    A load writes the fact after its dimensions. So the newest dimensions that
    are no later than the fact carry its keys, also when a later load failed.
    """
    fact = store.current_version("fact_sales")
    if fact is None:
        raise FileNotFoundError(f"no star is stored under {store.root}")
    customers, products = (store.read(name, not_after=fact) for name in ("dim_customers", "dim_products"))
    return Star(customers, products, store.spark.read.parquet(fact), {}, store.root)


def stored_star(spark: SparkSession, folder: str) -> Star | None:
    """The star of a warehouse or reporting store in ``folder``; None if it holds neither."""
    for root in (f"{folder.rstrip('/')}/gold", folder):
        store = TableStore(spark, root)
        if store.current_version("fact_sales"):
            return open_star(store)
    return None


_BUILT: dict[tuple, Star] = {}


def build_star(spark: SparkSession, source_dir: str, as_of: dt.date, load_time: dt.datetime) -> Star:
    """A new star from a folder of bronze extracts."""
    silver = build_silver(read_bronze(spark, source_dir), as_of, load_time)
    return publish_star(silver, TableStore(spark, new_run_dir(spark, "star")))


def gold_star(spark: SparkSession, source_dir: str, as_of: dt.date, load_time: dt.datetime) -> Star:
    """The star for a folder of bronze extracts, built anew only when ``as_of`` or an input file changes."""
    files = tuple(file_versions(spark, f"{source_dir.rstrip('/')}/{name}.parquet") for name in BRONZE_TABLES)
    key = (spark.sparkContext.applicationId, as_of, files)
    if key not in _BUILT:
        _BUILT[key] = build_star(spark, source_dir, as_of, load_time)
    return _BUILT[key]
