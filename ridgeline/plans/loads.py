"""Load jobs: extracts to bronze, bronze to silver, silver to the gold star.

Every table is replaced by a full refresh (see :class:`TableStore`), so a
rerun never appends and a failed table keeps its previous contents. Each
table written gets one audit row: layer, table, rows, status, seconds and
error. A failure records its error and then stops the run.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.plans import reports
from ridgeline.plans.silver import build_silver
from ridgeline.plans.star import Star, publish_star
from ridgeline.sources import BRONZE, BRONZE_TABLES, GOLD, GOLD_TABLES, TableStore, csv_ingest

AUDIT_SCHEMA = "layer string, table_name string, row_count bigint, status string, seconds double, error string"


@dataclass
class LoadAudit:
    """Audit rows of one run, appended to a table when the run ends or fails."""

    spark: SparkSession
    path: str | None = None
    run_id: str = field(default_factory=lambda: dt.datetime.now().strftime("%Y%m%dT%H%M%S%f"))
    rows: list[tuple] = field(default_factory=list)

    def load(self, layer: str, table: str, write: Callable[[], int], flush_on_error: bool = True) -> int:
        """Run ``write`` (which returns the rows written) and record the outcome."""
        start = time.perf_counter()
        try:
            n = write()
        except Exception as exc:
            self.rows.append((layer, table, None, "failed", time.perf_counter() - start, str(exc)))
            if flush_on_error:
                self.flush()
            raise
        self.rows.append((layer, table, int(n), "success", time.perf_counter() - start, None))
        return n

    def frame(self) -> DataFrame:
        return self.spark.createDataFrame(self.rows, AUDIT_SCHEMA)

    def flush(self) -> None:
        """Append this run's rows to the audit table, if one is configured."""
        if self.path and self.rows:
            self.frame().select(
                F.lit(self.run_id).alias("run_id"), F.localtimestamp().alias("logged_at"), "*"
            ).coalesce(1).write.mode("append").parquet(self.path)


def _load_concurrently(
    audit: LoadAudit, layer: str, writes: Mapping[str, Callable[[], int]], parallelism: int
) -> None:
    """Run the tables' writes at once; audit rows keep table order.

    Every table's load finishes (or fails) before the run goes on; if any
    failed, the audit is written and the first error is raised.
    """
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        futures = [pool.submit(audit.load, layer, name, write, False) for name, write in writes.items()]
    order = list(writes)
    done = [r for r in audit.rows if r[0] == layer]
    audit.rows[:] = [r for r in audit.rows if r[0] != layer] + sorted(done, key=lambda r: order.index(r[1]))
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        audit.flush()
        raise errors[0]


def _rows(audit: LoadAudit, layer: str) -> DataFrame:
    return audit.frame().where(F.col("layer") == layer).select("table_name", "row_count")


def load_bronze(
    spark: SparkSession,
    extracts: Mapping[str, str],
    store: TableStore,
    audit: LoadAudit,
    parallelism: int = 6,
) -> dict[str, DataFrame]:
    """Read the six CSV extracts with their declared schemas into bronze tables, all at once.

    A malformed line fails its table's load, which keeps its previous
    version, and stops the run once the other tables have finished.
    """
    writes = {
        name: (lambda n=name: store.full_refresh(csv_ingest(spark, extracts[n], BRONZE[n]), n))
        for name in BRONZE_TABLES
    }
    _load_concurrently(audit, "bronze", writes, parallelism)
    return {name: store.read(name) for name in BRONZE_TABLES}


def load_silver(
    bronze: Mapping[str, DataFrame],
    store: TableStore,
    audit: LoadAudit,
    as_of: dt.date,
    load_time: dt.datetime,
    parallelism: int = 6,
) -> dict[str, DataFrame]:
    """Rebuild the six silver tables from bronze, stamped with one load time.

    No silver table reads another, so they are written concurrently. Each is
    planned inside its own audited load.
    """
    silver = build_silver(dict(bronze), as_of, load_time)
    writes = {name: (lambda n=name: store.full_refresh(silver[n], n)) for name in BRONZE_TABLES}
    _load_concurrently(audit, "silver", writes, parallelism)
    return {name: store.read(name) for name in BRONZE_TABLES}


def publish_gold(
    spark: SparkSession, silver: Mapping[str, DataFrame], store: TableStore, audit: LoadAudit
) -> Star:
    """Materialise the star and register dim_customers, dim_products and fact_sales for SQL."""
    star = publish_star(silver, store, lambda name, write: audit.load("gold", name, write))
    register_star(star)
    return star


def register_star(star: Star) -> None:
    """Make the star queryable by name in SQL: dim_customers, dim_products, fact_sales."""
    star.customers.createOrReplaceTempView("dim_customers")
    star.products.createOrReplaceTempView("dim_products")
    star.fact.createOrReplaceTempView("fact_sales")


def load_gold_extract(
    spark: SparkSession, extracts: Mapping[str, str], store: TableStore, audit: LoadAudit
) -> DataFrame:
    """Load a ready-made star from three CSV extracts, skipping bronze and silver."""
    for name in GOLD_TABLES:
        audit.load("gold", name, lambda n=name: store.full_refresh(csv_ingest(spark, extracts[n], GOLD[n]), n))
    return _rows(audit, "gold")


def warehouse_refresh(
    spark: SparkSession,
    extracts: Mapping[str, str],
    warehouse_dir: str,
    as_of: dt.date,
    load_time: dt.datetime,
) -> DataFrame:
    """The nightly job: extracts to bronze, silver and the gold star, one audit row per table.

    Tables live under ``<warehouse_dir>/<layer>/<table>``; the audit is
    appended to ``<warehouse_dir>/load_audit``. Returns this run's audit rows.
    """
    audit = LoadAudit(spark, f"{warehouse_dir}/load_audit")
    bronze = load_bronze(spark, extracts, TableStore(spark, f"{warehouse_dir}/bronze"), audit)
    silver = load_silver(bronze, TableStore(spark, f"{warehouse_dir}/silver"), audit, as_of, load_time)
    publish_gold(spark, silver, TableStore(spark, f"{warehouse_dir}/gold"), audit)
    audit.flush()
    return audit.frame()


@dataclass(frozen=True)
class ReportInputs:
    """What the batch reports read: the star, the fact summed per product and
    month, and the fact reduced to one row per customer."""

    star: Star
    product_months: DataFrame
    customers: DataFrame


# Report name -> how to compute it from the report inputs and the run date.
REPORTS: dict[str, Callable[[ReportInputs, dt.date], DataFrame]] = {
    "kpi_report": lambda i, d: reports.kpi_report(i.star.fact, i.star.customers, i.star.products),
    "customers_by_country": lambda i, d: reports.customers_by_country(i.star.customers),
    "customers_by_gender": lambda i, d: reports.customers_by_gender(i.star.customers),
    "products_by_category": lambda i, d: reports.products_by_category(i.star.products),
    "avg_cost_by_category": lambda i, d: reports.avg_cost_by_category(i.star.products),
    "revenue_by_category": lambda i, d: reports.revenue_by_category(i.product_months, i.star.products),
    "revenue_by_customer": lambda i, d: reports.revenue_by_customer(i.customers, i.star.customers),
    "items_by_country": lambda i, d: reports.items_by_country(i.customers, i.star.customers),
    "top_products": lambda i, d: reports.top_products(i.product_months, i.star.products),
    "ranked_products": lambda i, d: reports.ranked_products(i.product_months, i.star.products),
    "bottom_products": lambda i, d: reports.bottom_products(i.product_months, i.star.products),
    "top_customers": lambda i, d: reports.top_customers(i.customers, i.star.customers),
    "fewest_order_customers": lambda i, d: reports.fewest_orders_from_summary(i.customers, i.star.customers),
    "monthly_sales": lambda i, d: reports.monthly_sales(i.star.fact),
    "running_sales": lambda i, d: reports.running_sales(i.star.fact),
    "yearly_product_performance": lambda i, d: reports.yearly_product_performance(i.product_months, i.star.products),
    "category_share": lambda i, d: reports.category_share(i.product_months, i.star.products),
    "cost_segments": lambda i, d: reports.cost_segments(i.star.products),
    "customer_lifespan": lambda i, d: reports.lifespan_from_summary(i.customers),
    "customer_segments": lambda i, d: reports.customer_segments(reports.lifespan_from_summary(i.customers)),
}


def report_inputs(star: Star, store: TableStore) -> ReportInputs:
    """Store the two summaries next to the reports and pair them with the star."""
    store.full_refresh(reports.product_months(star.fact), "product_months")
    store.full_refresh(reports.customer_summary(star.fact), "customer_summary")
    return ReportInputs(star, store.read("product_months"), store.read("customer_summary"))


def gold_reports_refresh(
    spark: SparkSession, star: Star, store: TableStore, as_of: dt.date, parallelism: int = 8
) -> DataFrame:
    """Write every business report as its own table from one star.

    The fact is summed per product and month and per customer once; the
    product and customer reports read those summaries. Reports are written concurrently and counted while written.
    Returns ``report_name`` and ``row_count``.
    """
    inputs = report_inputs(star, store)
    names = list(REPORTS)
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(lambda n: store.full_refresh(REPORTS[n](inputs, as_of), n), names))
    return spark.createDataFrame(list(zip(names, counts)), "report_name string, row_count bigint")
