"""Named warehouse jobs over a folder of bronze extracts.

Each function takes a SparkSession and the folder holding the six bronze
tables as ``<name>.parquet`` and returns its result as a DataFrame. Reports
share one materialised star per session and run date (see
:mod:`ridgeline.plans.star`). ``as_of`` is the run date and defaults to today; ``loaded_at``, where a job
takes it, is the load stamp of the silver rows and defaults to now.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ridgeline import sources
from ridgeline.plans import advanced, analysis, loads, quality, reports
from ridgeline.plans import silver as silver_rules
from ridgeline.plans.run import load_time, run_date
from ridgeline.plans.star import Star, build_star, gold_star, publish_star, stored_star
from ridgeline.sources import (
    BRONZE,
    BRONZE_TABLES,
    GOLD_TABLES,
    TableStore,
    new_run_dir,
    read_bronze,
    read_bronze_table,
)


def star(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> Star:
    """The gold star of ``source_dir``: the stored one of a warehouse, or one built from a folder of extracts."""
    return stored_star(spark, source_dir) or gold_star(spark, source_dir, run_date(as_of), load_time())


def _stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` by full refresh into a new folder and return the stored rows."""
    store = TableStore(spark, new_run_dir(spark, name))
    store.full_refresh(df, name)
    return store.read(name)


# --- silver ------------------------------------------------------------------


def silver_customers(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleaned CRM customers: newest record per id, names trimmed, codes decoded."""
    rows = silver_rules.silver_customers(read_bronze_table(spark, source_dir, "crm_cust_info"), load_time(loaded_at))
    return _stored(spark, rows, "crm_cust_info")


def silver_products(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleaned CRM product versions with split keys and rebuilt validity."""
    rows = silver_rules.silver_products(read_bronze_table(spark, source_dir, "crm_prd_info"), load_time(loaded_at))
    return _stored(spark, rows, "crm_prd_info")


def silver_sales(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleaned CRM sales lines: parsed dates, repaired amounts and prices."""
    rows = silver_rules.silver_sales(read_bronze_table(spark, source_dir, "crm_sales_details"), load_time(loaded_at))
    return _stored(spark, rows, "crm_sales_details")


def silver_demographics(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Cleaned ERP demographics."""
    bronze = read_bronze_table(spark, source_dir, "erp_cust_az12")
    return _stored(spark, silver_rules.silver_demographics(bronze, run_date(as_of), load_time(loaded_at)), "erp_cust_az12")


def silver_locations(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Cleaned ERP locations."""
    rows = silver_rules.silver_locations(read_bronze_table(spark, source_dir, "erp_loc_a101"), load_time(loaded_at))
    return _stored(spark, rows, "erp_loc_a101")


def silver_categories(spark: SparkSession, source_dir: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """The ERP category lookup, stamped with the load time."""
    rows = silver_rules.silver_categories(read_bronze_table(spark, source_dir, "erp_px_cat_g1v2"), load_time(loaded_at))
    return _stored(spark, rows, "erp_px_cat_g1v2")


def _silver(spark: SparkSession, source_dir: str, as_of: dt.date | None) -> Mapping[str, DataFrame]:
    return silver_rules.build_silver(read_bronze(spark, source_dir), run_date(as_of), load_time())


# --- gold --------------------------------------------------------------------


def dim_customers(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """The customer dimension of the session's star, registered for SQL as ``dim_customers``."""
    st = star(spark, source_dir, as_of)
    loads.register_star(st)
    return st.customers


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension of the session's star, registered for SQL as ``dim_products``."""
    st = star(spark, source_dir)
    loads.register_star(st)
    return st.products


def fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of the session's star, registered for SQL as ``fact_sales``."""
    st = star(spark, source_dir)
    loads.register_star(st)
    return st.fact


# --- reports -----------------------------------------------------------------


def customers_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per country, largest first."""
    return reports.customers_by_country(star(spark, source_dir).customers)


def customers_by_gender(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per gender, largest first."""
    return reports.customers_by_gender(star(spark, source_dir).customers)


def products_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per category, largest first."""
    return reports.products_by_category(star(spark, source_dir).products)


def avg_cost_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Truncated mean unit cost of current products per category."""
    return reports.avg_cost_by_category(star(spark, source_dir).products)


def cost_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current products per unit-cost band."""
    return reports.cost_segments(star(spark, source_dir).products)


def revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue per product category, the flagship report."""
    st = star(spark, source_dir)
    return reports.revenue_by_category(st.fact, st.products)


def revenue_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue per customer with the customer's name."""
    st = star(spark, source_dir)
    return reports.revenue_by_customer(st.fact, st.customers)


def items_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total quantity sold per customer country."""
    st = star(spark, source_dir)
    return reports.items_by_country(st.fact, st.customers)


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product names with the highest revenue."""
    st = star(spark, source_dir)
    return reports.top_products(st.fact, st.products)


def ranked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product names ranked by revenue, ranks 1 to 5 with ties."""
    st = star(spark, source_dir)
    return reports.ranked_products(st.fact, st.products)


def bottom_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five product names with the lowest revenue."""
    st = star(spark, source_dir)
    return reports.bottom_products(st.fact, st.products)


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten customers with the highest revenue."""
    st = star(spark, source_dir)
    return reports.top_customers(st.fact, st.customers)


def fewest_order_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three customers with the fewest distinct orders."""
    st = star(spark, source_dir)
    return reports.fewest_order_customers(st.fact, st.customers)


def distinct_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct customer countries, NULL first."""
    return reports.distinct_countries(star(spark, source_dir).customers)


def product_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct category, subcategory and product-name triples of current products."""
    return reports.product_hierarchy(star(spark, source_dir).products)


def order_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last order date and the months between them."""
    return reports.order_date_range(star(spark, source_dir).fact)


def customer_age_range(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Oldest and youngest birthdates and their ages at the run date."""
    day = run_date(as_of)
    return reports.customer_age_range(star(spark, source_dir, day).customers, day)


def sales_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue, total quantity and mean line price."""
    return reports.sales_measures(star(spark, source_dir).fact)


def order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and distinct orders."""
    return reports.order_counts(star(spark, source_dir).fact)


def entity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products, customers and customers who ordered."""
    st = star(spark, source_dir)
    return reports.entity_counts(st.fact, st.customers, st.products)


def kpi_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six business KPIs as one tall table."""
    st = star(spark, source_dir)
    return reports.kpi_report(st.fact, st.customers, st.products)


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and distinct buying customers per calendar month."""
    return reports.monthly_sales(star(spark, source_dir).fact)


def running_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue, its running total and the cumulative mean of monthly mean prices."""
    return reports.running_sales(star(spark, source_dir).fact)


def running_sales_reset_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """As running_sales, with the running total restarting every month."""
    return reports.running_sales(star(spark, source_dir).fact, reset_monthly=True)


def yearly_product_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly revenue per product name against its mean year and its previous year."""
    st = star(spark, source_dir)
    return reports.yearly_product_performance(st.fact, st.products)


def category_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each category's share of total revenue as percent text."""
    st = star(spark, source_dir)
    return reports.category_share(st.fact, st.products)


def customer_lifespan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: spending, first and last order, and months between them."""
    return reports.customer_lifespan(star(spark, source_dir).fact)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per VIP, Regular and New segment."""
    return reports.customer_segments(reports.customer_lifespan(star(spark, source_dir).fact))


def customer_report(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One row per customer: profile, age, orders, spending, history and segment."""
    day = run_date(as_of)
    st = star(spark, source_dir, day)
    return reports.customer_report(st.fact, st.customers, day)


def product_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per current product: catalogue data, cost band, orders, buyers, revenue, history."""
    st = star(spark, source_dir)
    return reports.product_report(st.fact, st.products)


# --- data quality ------------------------------------------------------------


def profile_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every raw column of the six extracts as stored."""
    return quality.profile_tables(
        {name: spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet") for name in BRONZE_TABLES}
    )


def dq_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer and product ids that are repeated or NULL in silver."""
    s = _silver(spark, source_dir, None)
    return quality.dq_primary_keys(s["crm_cust_info"], s["crm_prd_info"])


def dq_gold_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repeated surrogate and natural keys in the gold dimensions."""
    st = star(spark, source_dir)
    return quality.dq_gold_unique_keys(st.customers, st.products)


def dq_value_domains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct values of the standardised code columns, for review."""
    return quality.dq_value_domains(_silver(spark, source_dir, None))


def dq_whitespace(spark: SparkSession, source_dir: str) -> DataFrame:
    """Names, keys and labels with leading or trailing spaces."""
    return quality.dq_whitespace(_silver(spark, source_dir, None))


def dq_negative_costs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions whose cost is missing or negative."""
    return quality.dq_negative_costs(_silver(spark, source_dir, None)["crm_prd_info"])


def dq_date_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity ending before it starts, and orders dated after shipping or due dates."""
    s = _silver(spark, source_dir, None)
    return quality.dq_date_order(s["crm_prd_info"], s["crm_sales_details"])


def dq_invalid_int_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw integer sales dates that are not plausible yyyymmdd values."""
    return quality.dq_invalid_int_dates(read_bronze_table(spark, source_dir, "crm_sales_details"))


def dq_amount_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, quantity and price combinations still inconsistent after repair."""
    return quality.dq_amount_consistency(_silver(spark, source_dir, None)["crm_sales_details"])


def dq_birthdate_range(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Birthdates before 1924 or after the run date."""
    day = run_date(as_of)
    return quality.dq_birthdate_range(_silver(spark, source_dir, day)["erp_cust_az12"], day)


def dq_orphans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales with unknown products or customers, and ERP customers missing from the CRM."""
    s = _silver(spark, source_dir, None)
    return quality.dq_orphans(
        read_bronze_table(spark, source_dir, "crm_sales_details"),
        s["crm_prd_info"],
        s["crm_cust_info"],
        s["erp_cust_az12"],
    )


def dq_star_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows that miss either dimension."""
    return quality.dq_star_integrity(star(spark, source_dir).fact)


def dq_mapping_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw code next to its standard value."""
    return quality.dq_mapping_preview(read_bronze(spark, source_dir))


def dq_repair_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw inconsistent amounts and prices next to their repaired values."""
    return quality.dq_repair_preview(read_bronze_table(spark, source_dir, "crm_sales_details"))


def quality_report(
    spark: SparkSession, source_dir: str, as_of: dt.date | None = None, output_dir: str | None = None
) -> DataFrame:
    """Load silver and gold from ``source_dir``, then run the quality suite on the stored layers.

    Under ``output_dir`` (a new folder by default): ``silver/``, ``gold/``, one
    ``checks/check_<name>`` table of failing rows per check, and
    ``checks/quality_report`` with pass or fail per check.
    """
    day = run_date(as_of)
    root = output_dir or new_run_dir(spark, "quality")
    audit = loads.LoadAudit(spark, f"{root}/load_audit")
    silver = loads.load_silver(read_bronze(spark, source_dir), TableStore(spark, f"{root}/silver"), audit, day, load_time())
    gold = TableStore(spark, f"{root}/gold")
    st = publish_star(silver, gold, lambda name, write: audit.load("gold", name, write))
    audit.flush()
    checks = quality.suite(
        read_bronze_table(spark, source_dir, "crm_sales_details"), silver, st.customers, st.products, st.fact, day
    )
    return quality.quality_report(spark, checks, TableStore(spark, f"{root}/checks"))


# --- loads -------------------------------------------------------------------


def extract_paths(extract_dir: str, names: tuple[str, ...]) -> dict[str, str]:
    """``<extract_dir>/<name>.csv`` (a file or a folder of parts) for each table."""
    return {n: f"{extract_dir.rstrip('/')}/{n}.csv" for n in names}


def csv_ingest(spark: SparkSession, path: str) -> DataFrame:
    """Store one raw sales extract with its declared schema; a malformed line fails the job.

    Spark parses only the columns that a query needs, so the extract is written
    whole before any of it is returned.
    """
    return _stored(spark, sources.csv_ingest(spark, path, BRONZE["crm_sales_details"]), "crm_sales_details")


def load_bronze(spark: SparkSession, extract_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load the six CSV extracts of ``extract_dir`` into bronze; returns table names and rows."""
    warehouse_dir = warehouse_dir or new_run_dir(spark, "warehouse")
    audit = loads.LoadAudit(spark, f"{warehouse_dir}/load_audit")
    loads.load_bronze(spark, extract_paths(extract_dir, BRONZE_TABLES), TableStore(spark, f"{warehouse_dir}/bronze"), audit)
    audit.flush()
    return audit.frame().select("table_name", "row_count")


def load_silver(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    as_of: dt.date | None = None,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Rebuild the six silver tables from the bronze tables of ``source_dir``."""
    warehouse_dir = warehouse_dir or new_run_dir(spark, "warehouse")
    audit = loads.LoadAudit(spark, f"{warehouse_dir}/load_audit")
    loads.load_silver(
        read_bronze(spark, source_dir),
        TableStore(spark, f"{warehouse_dir}/silver"),
        audit,
        run_date(as_of),
        load_time(loaded_at),
    )
    audit.flush()
    return audit.frame().select("table_name", "row_count")


def publish_gold(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Build the star from ``source_dir``, store it and register it for SQL by name."""
    warehouse_dir = warehouse_dir or new_run_dir(spark, "warehouse")
    audit = loads.LoadAudit(spark, f"{warehouse_dir}/load_audit")
    loads.publish_gold(spark, _silver(spark, source_dir, as_of), TableStore(spark, f"{warehouse_dir}/gold"), audit)
    audit.flush()
    return audit.frame().select("table_name", "row_count")


def load_gold_extract(spark: SparkSession, extract_dir: str, warehouse_dir: str | None = None) -> DataFrame:
    """Load a ready-made star from ``<extract_dir>/{dim_customers,dim_products,fact_sales}.csv``."""
    warehouse_dir = warehouse_dir or new_run_dir(spark, "reporting")
    audit = loads.LoadAudit(spark, f"{warehouse_dir}/load_audit")
    out = loads.load_gold_extract(spark, extract_paths(extract_dir, GOLD_TABLES), TableStore(spark, warehouse_dir), audit)
    audit.flush()
    return out


def warehouse_refresh(
    spark: SparkSession, extract_dir: str, warehouse_dir: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """The nightly job from the CSV extracts of ``extract_dir`` to the gold star, with its audit."""
    return loads.warehouse_refresh(
        spark,
        extract_paths(extract_dir, BRONZE_TABLES),
        warehouse_dir or new_run_dir(spark, "warehouse"),
        run_date(as_of),
        load_time(),
    )


def gold_reports_refresh(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, as_of: dt.date | None = None
) -> DataFrame:
    """Build the star once and write every business report as its own table."""
    day = run_date(as_of)
    store = TableStore(spark, output_dir or new_run_dir(spark, "reports"))
    return loads.gold_reports_refresh(spark, build_star(spark, source_dir, day, load_time()), store, day)


# --- estimates, trends and learned segments ----------------------------------


def approx_monthly_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per month."""
    return advanced.approx_monthly_customers(_silver(spark, source_dir, None)["crm_sales_details"])


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile order value per year."""
    return advanced.approx_order_value_quantiles(_silver(spark, source_dir, None)["crm_sales_details"])


def category_sales_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Straight-line trend of each category's monthly revenue."""
    st = star(spark, source_dir)
    return advanced.category_sales_trend(st.fact, st.products)


def customer_clusters(spark: SparkSession, source_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Customers clustered by recency, frequency and spending."""
    day = run_date(as_of)
    return advanced.customer_clusters(star(spark, source_dir, day).fact, day)


def shipping_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines, days to ship and late shipments per order month."""
    return reports.shipping_performance(star(spark, source_dir).fact)


def customer_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Buyers by year of first order, with activity, revenue and retention in later years."""
    return reports.customer_cohorts(star(spark, source_dir).fact)


# --- analyses ----------------------------------------------------------------


def store_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, products, costs, revenue and items per group, from a stored star alone."""
    st = star(spark, source_dir)
    return reports.store_overview(st.fact, st.customers, st.products)


def margin_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gross margin per order year and category, by the product version valid on each order date."""
    silver = _silver(spark, source_dir, None)
    return analysis.margin_by_category(silver["crm_sales_details"], silver["crm_prd_info"], silver["erp_px_cat_g1v2"])


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products bought in one order, and how much more often than chance."""
    st = star(spark, source_dir)
    return analysis.products_bought_together(st.fact, st.products)


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, quantity, orders and customers by year, country and category with every subtotal."""
    st = star(spark, source_dir)
    return analysis.sales_cube(st.fact, st.products, st.customers)


def sales_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales lines and revenue per year as delivered, cleaned and joined."""
    silver = _silver(spark, source_dir, None)["crm_sales_details"]
    return analysis.sales_reconciliation(read_bronze_table(spark, source_dir, "crm_sales_details"), silver, star(spark, source_dir).fact)


def category_sales_forecast(spark: SparkSession, source_dir: str, first_month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Expected monthly revenue per category for the year from ``first_month`` on."""
    st = star(spark, source_dir)
    return analysis.category_sales_forecast(st.fact, st.products, first_month)
