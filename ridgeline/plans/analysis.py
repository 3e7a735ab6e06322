"""Analyses across the warehouse: margins, baskets, a sales cube, forecasts and reconciliation.

Like the reports, these summarise sales lines by key before any join, so a hot
product or customer costs no more than others.
"""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import match_key, parse_int_date

# A forecast follows the last year's growth within these bounds.
GROWTH_BOUNDS = (0.5, 2.0)
# Years of history that show how sales spread over the months.
SEASON_YEARS = 3


def _known(total: str | Column) -> Column:
    """A sum in which nothing known counts as 0."""
    return F.coalesce(F.sum(total), F.lit(0)).cast("bigint")


def margin_by_category(sales: DataFrame, versions: DataFrame, categories: DataFrame) -> DataFrame:
    """Gross margin per order year and category, each line costed by the version valid on its order date.

    Takes the silver tables. Of overlapping versions the one that started last
    counts, then the larger id; an open start or end is unbounded. Lines without
    a date, version, amount or quantity are uncosted.
    """
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    # One row per product and day, so versions never meet single lines.
    days = sales.groupBy(match_key("sls_prd_key").alias("product"), F.col("sls_order_dt").alias("day")).agg(
        F.sum(F.when(costed, F.col("sls_sales"))).alias("sales"),
        F.sum(F.when(costed, F.col("sls_quantity"))).alias("quantity"),
        F.sum(F.when(~costed, F.col("sls_sales"))).alias("rest"),
    )
    v = versions.select(match_key("prd_key").alias("version_of"), "prd_id", "cat_id", "prd_cost", "prd_start_dt", "prd_end_dt")
    valid = (
        (F.col("product") == F.col("version_of"))
        & F.col("day").isNotNull()
        & (F.col("prd_start_dt").isNull() | (F.col("prd_start_dt") <= F.col("day")))
        & (F.col("prd_end_dt").isNull() | (F.col("prd_end_dt") >= F.col("day")))
    )
    version = F.struct("prd_start_dt", "prd_id", "cat_id", "prd_cost")
    found = (
        days.join(v, valid, "left")
        .groupBy("product", "day", "sales", "quantity", "rest")
        .agg(F.max(F.when(F.col("prd_id").isNotNull(), version)).alias("version"))
        .withColumn("category_id", match_key("version.cat_id"))
    )
    names = categories.groupBy(match_key("id").alias("category_id")).agg(F.min_by("cat", "id").alias("category"))
    has_version = F.col("version").isNotNull()
    return (
        found.join(names, "category_id", "left")
        .groupBy(F.year("day").alias("order_year"), "category")
        .agg(
            _known(F.when(has_version, F.col("sales"))).alias("total_sales"),
            _known(F.when(has_version, F.col("quantity") * F.col("version.prd_cost"))).alias("total_cost"),
            (_known("rest") + _known(F.when(~has_version, F.col("sales")))).alias("uncosted_sales"),
        )
        .select(
            "order_year", "category", "total_sales", "total_cost", (F.col("total_sales") - F.col("total_cost")).alias("gross_margin"), "uncosted_sales"
        )
    )


def products_bought_together(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every pair of product names found in one order, with its lift over chance.

    The orders of a pair are joined on the order number, so adaptive execution
    can split a very large order over several tasks.
    """
    named = products.select("product_key", "product_name").where("product_name IS NOT NULL")
    # Orders are matched by one key per name, which is shorter and quicker to compare.
    names = named.groupBy("product_name").agg(F.min("product_key").alias("name_key"))
    keys = named.join(names, "product_name").select("product_key", "name_key")
    baskets = fact.select("order_number", "product_key").join(keys, "product_key").select("order_number", "name_key").distinct()
    pairs = (
        baskets.toDF("order_number", "key_a")
        .join(baskets.toDF("order_number", "key_b"), "order_number")
        .where("key_a < key_b")
        .groupBy("key_a", "key_b")
        .agg(F.count("*").alias("orders_together"))
    )
    orders = baskets.groupBy("name_key").agg(F.count("*").alias("orders")).join(names, "name_key")
    first, second = (orders.select(F.col("name_key").alias(f"key_{i}"), F.struct("product_name", "orders").alias(i)) for i in "ab")
    every = fact.agg(F.count_distinct("order_number").alias("every_order"))
    return (
        pairs.join(first, "key_a")
        .join(second, "key_b")
        # The name that sorts first comes first; names differ, so the counts never decide.
        .select("orders_together", F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .select(
            "orders_together",
            F.col("a.product_name").alias("product_a"),
            F.col("b.product_name").alias("product_b"),
            F.col("a.orders").alias("orders_a"),
            F.col("b.orders").alias("orders_b"),
        )
        .crossJoin(F.broadcast(every))  # one row
        .withColumn(
            "lift",
            F.col("orders_together").cast("double") * F.col("every_order") / (F.col("orders_a").cast("double") * F.col("orders_b")),
        )
        .select("product_a", "product_b", "orders_together", "orders_a", "orders_b", "lift")
    )


def _count_per_level(rows: DataFrame, key: str, levels: dict[str, str], name: str) -> DataFrame:
    """Distinct values of ``key`` in each group of every level, as ``name``.

    ``levels`` maps each column to its flag. A value's groups are gathered once and
    totalled in place, so only counts are shuffled for the subtotals.
    """

    def totalled(columns: tuple[str, ...]) -> Column:
        none = {c: F.lit(None).cast(rows.schema[c].dataType) for c in columns}
        keep = lambda cell: [none.get(c, cell[c]).alias(c) for c in levels]
        flags = [F.lit(c in columns).alias(flag) for c, flag in levels.items()]
        return F.array_distinct(F.transform("cells", lambda cell: F.struct(*keep(cell), *flags)))

    every = [totalled(columns) for size in range(len(levels) + 1) for columns in combinations(levels, size)]
    cells = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.collect_set(F.struct(*levels)).alias("cells"))
    return cells.select(F.inline(F.flatten(F.array(*every)))).groupBy(*levels, *levels.values()).agg(F.count("*").alias(name))


def sales_cube(fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, quantity, orders and customers by year, country and category, with all subtotals.

    A summed column is NULL and its ``all_`` flag true, which tells a subtotal
    from the group of unknown values. Orders and customers are counted exactly
    at every level. Only combinations that occur have a row, so no sales give none.
    """
    levels = {"order_year": "all_years", "country": "all_countries", "category": "all_categories"}
    countries = customers.select("customer_key", "country")
    lines = fact.join(products.select("product_key", "category"), "product_key", "left").withColumn("order_year", F.year("order_date"))
    spending = (
        lines.groupBy("customer_key", "order_year", "category")
        .agg(F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("quantity"))
        .join(countries, "customer_key", "left")
    )
    sums = (
        spending.groupBy(*levels)
        .agg(F.sum("sales").alias("sales"), F.sum("quantity").alias("quantity"))
        .cube(*levels)
        .agg(
            *[F.grouping(c).cast("boolean").alias(flag) for c, flag in levels.items()],
            F.sum("sales").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
        )
    )
    ordered = lines.select("customer_key", "order_number", "order_year", "category").join(countries, "customer_key", "left")
    orders = _count_per_level(ordered, "order_number", levels, "total_orders")
    buyers = _count_per_level(spending, "customer_key", levels, "total_customers")
    parts = sums.unionByName(orders, allowMissingColumns=True).unionByName(buyers, allowMissingColumns=True)
    counted = [F.coalesce(F.max(c), F.lit(0)).cast("bigint").alias(c) for c in ("total_orders", "total_customers")]
    return parts.groupBy(*levels, *levels.values()).agg(*[F.max(c).alias(c) for c in ("total_sales", "total_quantity")], *counted)


def sales_reconciliation(raw_sales: DataFrame, silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Lines and revenue per order year as delivered, cleaned and joined, with what each step changed."""

    def stage(df: DataFrame, date: Column, amount: str, name: str) -> DataFrame:
        per_year = df.groupBy(F.year(date).alias("order_year"))
        return per_year.agg(F.count("*").alias(f"{name}_lines"), _known(amount).alias(f"{name}_amount"))

    raw = stage(raw_sales, parse_int_date("sls_order_dt"), "sls_sales", "raw")
    silver = stage(silver_sales, F.col("sls_order_dt"), "sls_sales", "silver")
    gold = stage(fact, F.col("order_date"), "sales_amount", "gold")
    stages = raw.unionByName(silver, allowMissingColumns=True).unionByName(gold, allowMissingColumns=True)
    columns = ["silver_lines", "gold_lines", "raw_amount", "silver_amount", "gold_amount"]
    return (
        stages.groupBy("order_year")
        .agg(*[_known(c).alias(c) for c in columns])
        .withColumn("repair_effect", F.col("silver_amount") - F.col("raw_amount"))
        .withColumn("join_effect", F.col("gold_amount") - F.col("silver_amount"))
    )


def category_sales_forecast(fact: DataFrame, products: DataFrame, first_month: dt.date) -> DataFrame:
    """Expected revenue per category for the twelve months from ``first_month`` on.

    The last year's revenue, grown as it grew over the year before, is spread
    over the months as the last three years were. Only earlier sales are read.
    """
    start = F.lit(first_month.replace(day=1))
    per_month = (
        fact.where(F.col("order_date") < start)
        .groupBy("product_key", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .join(products.select("product_key", "category"), "product_key", "left")
        .withColumn("ago", F.months_between(start, "month").cast("int"))
    )
    within = lambda first, last: F.coalesce(F.sum(F.when(F.col("ago").between(first, last), F.col("sales"))), F.lit(0)).cast("double")
    # Month i of the forecast is the same calendar month as 12 - i, 24 - i and 36 - i months ago.
    same_month = lambda i: sum((within(a, a) for a in range(12 - i, 12 * SEASON_YEARS + 1, 12)), F.lit(0.0))
    history = per_month.groupBy("category").agg(
        within(1, 12).alias("last_year"),
        within(13, 24).alias("year_before"),
        within(1, 12 * SEASON_YEARS).alias("season_total"),
        F.array(*[same_month(i) for i in range(12)]).alias("by_month"),
    )
    low, high = GROWTH_BOUNDS
    growth = F.when(F.col("year_before") > 0, F.greatest(F.lit(low), F.least(F.lit(high), F.col("last_year") / F.col("year_before")))).otherwise(1.0)
    share = F.when(F.col("season_total") > 0, F.col("in_month") / F.col("season_total")).otherwise(0.0)
    return history.select("*", F.posexplode("by_month").alias("i", "in_month")).select(
        "category",
        F.add_months(start, F.col("i")).alias("order_month"),
        F.greatest(F.lit(0.0), F.col("last_year") * growth * share).alias("forecast_sales"),
    )
