"""Business reports over the gold star.

Every function takes the star's DataFrames (``fact`` = fact_sales,
``customers`` = dim_customers, ``products`` = dim_products) and returns the
report. Reports that need a dimension attribute first aggregate the fact by
the surrogate key, so the join sees one row per key instead of one per sales
line, and the final grouping runs on that small result.

Unmatched sales (NULL keys) form a group of their own and compete like any
other; group values compare as exact text.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridgeline.functions import month_boundaries, month_start, truncated_mean
from ridgeline.functions.numeric import int_div, percent_text
from ridgeline.operators import (
    band,
    compare_to_group_mean,
    compare_to_previous,
    cumulative_truncated_mean,
    measure_by,
    rank_at_most,
    running_total,
    share_of_total,
    top_n,
)

# Unit-cost band labels, lowest first: under 100, 100 to 500, over 500 to
# 1000, and the rest (above 1000 or unknown).
COST_BANDS = ("Below 100", "100-500", "500-1000", "above 1000")

# Customer segments by history length (months) and spending.
SEGMENT_MONTHS = 12
SEGMENT_SPEND = 5000


def _sum(c: str) -> Column:
    return F.sum(c).cast("bigint")


def _per_key(fact: DataFrame, key: str, **measures: Column) -> DataFrame:
    return fact.groupBy(key).agg(*[m.alias(n) for n, m in measures.items()])


def _with_attribute(per_key: DataFrame, dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    return per_key.join(dim.select(key, *attrs), key, "left")


def _with_names(few: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer names for the rows of a top list.

    The list's length is a parameter, so its keys are small enough to filter the
    customers where they are read, before the join.
    """
    listed = customers.join(F.broadcast(few.select("customer_key")), "customer_key", "left_semi")
    return _with_attribute(few, listed, "customer_key", "first_name", "last_name")


# --- dimension counts --------------------------------------------------------


def customers_by_country(customers: DataFrame) -> DataFrame:
    """Customers per country; customers without a location form the NULL group."""
    return measure_by(customers, ["country"], {"total_customers": F.count("customer_key")}, "total_customers")


def customers_by_gender(customers: DataFrame) -> DataFrame:
    """Customers per gender."""
    return measure_by(customers, ["gender"], {"total_customers": F.count("customer_key")}, "total_customers")


def products_by_category(products: DataFrame) -> DataFrame:
    """Current products per category; uncategorised products form the NULL group."""
    return measure_by(products, ["category"], {"total_products": F.count("product_key")}, "total_products")


def avg_cost_by_category(products: DataFrame) -> DataFrame:
    """Truncated mean unit cost per category; defaulted and negative costs count."""
    return measure_by(
        products,
        ["category"],
        {"avg_cost": int_div(F.sum("cost"), F.count("product_key"))},
        "avg_cost",
    )


def cost_band(cost: Column) -> Column:
    """The unit-cost band of a cost; NULL falls in the last band."""
    below, low, mid, high = COST_BANDS
    return band(
        [(below, cost < 100), (low, cost.between(100, 500)), (mid, (cost > 500) & (cost <= 1000))],
        high,
    )


def cost_segments(products: DataFrame) -> DataFrame:
    """Current products per unit-cost band."""
    banded = products.select(cost_band(F.col("cost")).alias("cost_range"), "product_key")
    return measure_by(banded, ["cost_range"], {"total_products": F.count("product_key")}, "total_products")


# --- magnitude over the fact -------------------------------------------------


def revenue_by_category(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Total revenue per product category, largest first."""
    per_product = _per_key(fact, "product_key", _rev=_sum("sales_amount"))
    joined = _with_attribute(per_product, products, "product_key", "category")
    return measure_by(joined, ["category"], {"total_revenue": _sum("_rev")}, "total_revenue")


def revenue_by_customer(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue per customer with the customer's name, largest first."""
    per_customer = _per_key(fact, "customer_key", total_revenue=_sum("sales_amount"))
    joined = _with_attribute(per_customer, customers, "customer_key", "first_name", "last_name")
    return joined.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def items_by_country(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Total quantity sold per customer country, largest first."""
    per_customer = _per_key(fact, "customer_key", _qty=_sum("quantity"))
    joined = _with_attribute(per_customer, customers, "customer_key", "country")
    return measure_by(joined, ["country"], {"total_sold_items": _sum("_qty")}, "total_sold_items")


# --- rankings ----------------------------------------------------------------


def revenue_by_product_name(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue per product name (names group products; NULL is one name)."""
    per_product = _per_key(fact, "product_key", _rev=_sum("sales_amount"))
    joined = _with_attribute(per_product, products, "product_key", "product_name")
    return joined.groupBy("product_name").agg(_sum("_rev").alias("total_revenue"))


def top_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the highest revenue."""
    return top_n(revenue_by_product_name(fact, products), "total_revenue", n, ["product_name"])


def bottom_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` product names with the lowest revenue (a NULL total counts lowest)."""
    return top_n(revenue_by_product_name(fact, products), "total_revenue", n, ["product_name"], largest=False)


def ranked_products(fact: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """Product names ranked by revenue, ranks 1..n kept with ties."""
    ranked = rank_at_most(revenue_by_product_name(fact, products), "total_revenue", n, "rank_products")
    return ranked.orderBy("rank_products", F.col("product_name").asc_nulls_first())


def top_customers(fact: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest revenue."""
    per_customer = _per_key(fact, "customer_key", total_revenue=_sum("sales_amount"))
    named = _with_names(top_n(per_customer, "total_revenue", n, ["customer_key"]), customers)
    return named.select("customer_key", "first_name", "last_name", "total_revenue").orderBy(
        F.col("total_revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first()
    )


def fewest_order_customers(fact: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` customers with the fewest distinct orders."""
    per_customer = _per_key(fact, "customer_key", total_orders=F.count_distinct("order_number"))
    return fewest_orders_from_summary(per_customer, customers, n)


def fewest_orders_from_summary(summary: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """:func:`fewest_order_customers` from a per-customer ``total_orders`` column."""
    smallest = top_n(summary.select("customer_key", "total_orders"), "total_orders", n, ["customer_key"], largest=False)
    named = _with_names(smallest, customers)
    return named.select("customer_key", "first_name", "last_name", "total_orders").orderBy(
        "total_orders", F.col("customer_key").asc_nulls_first()
    )


# --- exploration and headline measures --------------------------------------


def distinct_countries(customers: DataFrame) -> DataFrame:
    """Distinct customer countries, NULL first."""
    return customers.select("country").distinct().orderBy(F.col("country").asc_nulls_first())


def product_hierarchy(products: DataFrame) -> DataFrame:
    """Distinct (category, subcategory, product name) triples of current products."""
    cols = ["category", "subcategory", "product_name"]
    return products.select(*cols).distinct().orderBy(*[F.col(c).asc_nulls_first() for c in cols])


def order_date_range(fact: DataFrame) -> DataFrame:
    """First and last order date and the month boundaries between them."""
    r = fact.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    return r.withColumn(
        "order_range_months", month_boundaries("first_order_date", "last_order_date").cast("int")
    )


def customer_age_range(customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Oldest and youngest birthdates and their ages in calendar years at ``as_of``."""
    r = customers.agg(
        F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")
    )
    year = F.lit(as_of.year)
    return r.select(
        "oldest_birthdate",
        (year - F.year("oldest_birthdate")).cast("int").alias("oldest_age"),
        "youngest_birthdate",
        (year - F.year("youngest_birthdate")).cast("int").alias("youngest_age"),
    )


def sales_measures(fact: DataFrame) -> DataFrame:
    """Total revenue, total quantity and the unweighted truncated mean line price."""
    return fact.agg(
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        truncated_mean("price").alias("avg_price"),
    )


def order_counts(fact: DataFrame) -> DataFrame:
    """Sales lines and distinct orders (exact text)."""
    return fact.agg(
        F.count("order_number").alias("total_order_lines"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def _one_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a cross join."""
    cols = [c for p in parts for c in p.columns]
    typed = {c: p.schema[c].dataType for p in parts for c in p.columns}
    padded = [
        p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(typed[c]).alias(c) for c in cols])
        for p in parts
    ]
    out = padded[0]
    for p in padded[1:]:
        out = out.unionByName(p)
    return out.agg(*[F.max(c).alias(c) for c in cols])


def entity_counts(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Products with a name, customers, and customers who ordered."""
    return _one_row(
        products.agg(F.count("product_name").alias("total_products")),
        customers.agg(F.count("customer_key").alias("total_customers")),
        fact.agg(F.count_distinct("customer_key").alias("ordering_customers")),
    )


# The six KPIs, in report order.
KPI_NAMES = (
    "Total Sales",
    "Total Quantity",
    "Average Price",
    "Total Orders",
    "Total Products",
    "Total Customers",
)


def kpi_report(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """The six business KPIs as one tall table, in a fixed order.

    The fact is read once for its four measures.
    """
    row = _one_row(
        fact.agg(
            _sum("sales_amount").alias("k0"),
            _sum("quantity").alias("k1"),
            truncated_mean("price").alias("k2"),
            F.count_distinct("order_number").cast("bigint").alias("k3"),
        ),
        products.agg(F.count_distinct("product_name").cast("bigint").alias("k4")),
        customers.agg(F.count(F.lit(1)).cast("bigint").alias("k5")),
    )
    tall = row.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(i).alias("_i"), F.lit(name).alias("measure_name"), F.col(f"k{i}").alias("measure_value"))
                    for i, name in enumerate(KPI_NAMES)
                ]
            )
        )
    )
    return tall.orderBy("_i").select("measure_name", "measure_value")


# --- trends ------------------------------------------------------------------


def _dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Revenue and distinct buying customers per calendar month, in date order."""
    out = (
        _dated(fact)
        .groupBy(F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month"))
        .agg(_sum("sales_amount").alias("total_sales"), F.count_distinct("customer_key").alias("total_customers"))
    )
    return out.select("order_month", "order_year", "total_sales", "total_customers").orderBy(
        "order_year", "order_month"
    )


def running_sales(fact: DataFrame, reset_monthly: bool = False) -> DataFrame:
    """Monthly revenue, its running total, and the cumulative mean of monthly mean prices.

    With ``reset_monthly`` the running total restarts every month, so it
    equals that month's revenue.
    """
    monthly = (
        _dated(fact)
        .groupBy(month_start("order_date").alias("order_date"))
        .agg(_sum("sales_amount").alias("total_sales"), truncated_mean("price").alias("_avg_price"))
    )
    out = monthly.select(
        "order_date",
        "total_sales",
        running_total("total_sales", "order_date", reset_by="order_date" if reset_monthly else None).alias(
            "running_total_sales"
        ),
        cumulative_truncated_mean("_avg_price", "order_date").alias("moving_average_price"),
    )
    return out.orderBy("order_date")


def yearly_product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly revenue per product name against the name's mean year and its previous year."""
    per_product = _dated(fact).groupBy(F.year("order_date").alias("order_year"), "product_key").agg(
        _sum("sales_amount").alias("_rev")
    )
    joined = _with_attribute(per_product, products, "product_key", "product_name")
    yearly = joined.groupBy("order_year", "product_name").agg(_sum("_rev").alias("current_sales"))
    out = compare_to_group_mean(yearly, "product_name", "current_sales")
    out = compare_to_previous(out, "product_name", "order_year", "current_sales")
    return out.select(
        F.col("order_year").cast("int"),
        "product_name",
        "current_sales",
        "avg_sales",
        "diff_avg",
        "avg_change",
        "py_year_sales",
        "diff_year",
        "py_change",
    ).orderBy(F.col("product_name").asc_nulls_first(), "order_year")


def category_share(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Each category's revenue and its share of all revenue as percent text."""
    per_category = revenue_by_category(fact, products).withColumnRenamed("total_revenue", "total_sales")
    out = share_of_total(per_category, "total_sales", "overall_sales", "percentile_of_total")
    return out.orderBy(F.col("total_sales").desc_nulls_last(), F.col("category").asc_nulls_first())


# --- customers ---------------------------------------------------------------


def customer_lifespan(fact: DataFrame) -> DataFrame:
    """Per customer key (NULL included): spending, first and last order, months between."""
    out = fact.groupBy("customer_key").agg(
        _sum("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    return lifespan_from_summary(out)


def lifespan_from_summary(summary: DataFrame) -> DataFrame:
    """:func:`customer_lifespan` from per-customer ``sales_amount``, ``first_order`` and ``last_order``."""
    return summary.select(
        "customer_key",
        F.col("sales_amount").alias("total_spending"),
        "first_order",
        "last_order",
        month_boundaries("first_order", "last_order").cast("int").alias("lifespan"),
    )


def segment(lifespan: Column, spending: Column) -> Column:
    """VIP, Regular or New by history length and spending; unknowns are New."""
    long_history = lifespan >= SEGMENT_MONTHS
    return (
        F.when(long_history & (spending >= SEGMENT_SPEND), F.lit("VIP"))
        .when(long_history & (spending < SEGMENT_SPEND), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def customer_segments(lifespans: DataFrame) -> DataFrame:
    """Customers per segment; the NULL-key group takes a segment but is not counted."""
    labelled = lifespans.select(
        segment(F.col("lifespan"), F.col("total_spending")).alias("customer_segment"), "customer_key"
    )
    return measure_by(labelled, ["customer_segment"], {"total_customers": F.count("customer_key")}, "total_customers")


def customer_report(fact: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """One row per customer: profile, age, orders, spending, history and segment."""
    per_customer = fact.groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    joined = customers.join(per_customer, "customer_key", "left")
    lifespan = month_boundaries("first_order", "last_order").cast("int")
    return joined.select(
        "customer_key",
        "customer_number",
        "first_name",
        "last_name",
        "country",
        "gender",
        (F.lit(as_of.year) - F.year("birthdate")).cast("int").alias("age"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        "total_sales",
        "total_quantity",
        "first_order",
        "last_order",
        lifespan.alias("lifespan"),
        segment(lifespan, F.col("total_sales")).alias("customer_segment"),
    )


def product_report(fact: DataFrame, products: DataFrame) -> DataFrame:
    """One row per current product: catalogue data, cost band, orders, buyers, revenue, history."""
    per_product = fact.groupBy("product_key").agg(
        F.count_distinct("order_number").alias("total_orders"),
        _sum("sales_amount").alias("total_sales"),
        _sum("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )
    # Counted apart: two distinct counts in one aggregate would multiply the fact's rows.
    buyers = fact.groupBy("product_key").agg(F.count_distinct("customer_key").alias("total_customers"))
    joined = products.join(per_product, "product_key", "left").join(buyers, "product_key", "left")
    return joined.select(
        "product_key",
        "product_name",
        "category",
        "subcategory",
        "cost",
        cost_band(F.col("cost")).alias("cost_range"),
        F.coalesce(F.col("total_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        "total_sales",
        "total_quantity",
        "first_order",
        "last_order",
        month_boundaries("first_order", "last_order").cast("int").alias("lifespan"),
    )


# --- fulfilment --------------------------------------------------------------


def shipping_performance(fact: DataFrame) -> DataFrame:
    """Per order month: lines, shipped lines, mean days to ship, and lines shipped after their due date.

    Days to ship is the truncated mean of the days from order to shipping over
    lines with both dates. A line is late when its shipping date is after its
    due date; ``late_share`` is late lines over lines with both dates, as
    percent text.
    """
    dated = _dated(fact)
    days = F.date_diff("shipping_date", "order_date")
    both = F.col("shipping_date").isNotNull() & F.col("due_date").isNotNull()
    out = dated.groupBy(
        F.year("order_date").alias("order_year"), F.month("order_date").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count("shipping_date").alias("shipped_lines"),
        truncated_mean(days).alias("avg_days_to_ship"),
        F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late_lines"),
        F.count_if(both).alias("_due_known"),
    )
    return out.select(
        F.col("order_year").cast("int"),
        F.col("order_month").cast("int"),
        "order_lines",
        "shipped_lines",
        "avg_days_to_ship",
        "late_lines",
        percent_text("late_lines", "_due_known").alias("late_share"),
    ).orderBy("order_year", "order_month")


# --- shared summaries --------------------------------------------------------


def customer_summary(fact: DataFrame) -> DataFrame:
    """The fact reduced to one row per customer key (NULL included).

    ``sales_amount`` and ``quantity`` are sums, so revenue and quantity
    reports read it as they read the fact; ``first_order``, ``last_order``
    and ``total_orders`` (distinct order numbers) feed the lifespan and
    fewest-orders reports.
    """
    return fact.groupBy("customer_key").agg(
        _sum("sales_amount").alias("sales_amount"),
        _sum("quantity").alias("quantity"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
        F.count_distinct("order_number").alias("total_orders"),
    )


def product_months(fact: DataFrame) -> DataFrame:
    """The fact summed per product key and order month (NULL date kept as one month).

    Shaped like the fact (``product_key``, ``order_date`` as the month's first
    day, ``sales_amount``, ``quantity``), so the reports that only add up
    revenue or quantity per product and date (revenue by category, product
    rankings, yearly product performance, category share) give the same
    result from it, reading one row per product and month instead of one per
    sales line.
    """
    return fact.groupBy("product_key", month_start("order_date").alias("order_date")).agg(
        _sum("sales_amount").alias("sales_amount"), _sum("quantity").alias("quantity")
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Buyers grouped by the year of their first dated order, followed through later years.

    Per cohort year and order year: the cohort's size, how many of its
    customers ordered that year, their revenue, and retention as percent text
    (active over cohort size). Only dated lines with a known customer count.
    The fact is first reduced to one row per customer and year, so every
    later step works on that much smaller table.
    """
    yearly = (
        _dated(fact)
        .where(F.col("customer_key").isNotNull())
        .groupBy("customer_key", F.year("order_date").alias("order_year"))
        .agg(_sum("sales_amount").alias("_rev"))
    )
    first_year = F.min("order_year").over(Window.partitionBy("customer_key"))
    active = (
        yearly.withColumn("cohort_year", first_year)
        .groupBy("cohort_year", "order_year")
        .agg(F.count(F.lit(1)).alias("active_customers"), _sum("_rev").alias("revenue"))
    )
    # Every customer of a cohort is active in its first year.
    size = F.first("active_customers").over(Window.partitionBy("cohort_year").orderBy("order_year"))
    out = active.withColumn("cohort_customers", size)
    return out.select(
        F.col("cohort_year").cast("int"),
        F.col("order_year").cast("int"),
        "cohort_customers",
        "active_customers",
        "revenue",
        percent_text("active_customers", "cohort_customers").alias("retention"),
    ).orderBy("cohort_year", "order_year")


def store_overview(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Six reports in one tall table: ``report_name``, ``group_value`` and ``measure_value``."""
    found = {
        "customers_by_country": customers_by_country(customers),
        "customers_by_gender": customers_by_gender(customers),
        "products_by_category": products_by_category(products),
        "avg_cost_by_category": avg_cost_by_category(products),
        "revenue_by_category": revenue_by_category(fact, products),
        "items_by_country": items_by_country(fact, customers),
    }
    tall = [
        df.select(F.lit(name).alias("report_name"), F.col(df.columns[0]).alias("group_value"), F.col(df.columns[1]).cast("bigint").alias("measure_value"))
        for name, df in found.items()
    ]
    return reduce(DataFrame.unionAll, tall)
