"""Analyses over made-up rows with results worked out by hand, and the forecast on real months."""

import datetime as dt

from pyspark.sql import functions as F

from ridgeline import jobs
from ridgeline.plans import analysis
from tests.conftest import data_dir

D = dt.date


def test_margin_takes_the_version_valid_on_the_day(spark):
    versions = spark.createDataFrame(
        [
            ("P1", 1, "AA_BB", 10, None, D(2020, 5, 31)),
            ("P1 ", 2, "AA_BB", 20, D(2020, 6, 1), None),
            ("p1", 3, "XX_YY", 30, D(2021, 1, 1), D(2021, 1, 31)),
            ("P2", 4, "aa_bb", 5, D(2020, 1, 1), D(2020, 1, 1)),
        ],
        "prd_key string, prd_id long, cat_id string, prd_cost long, prd_start_dt date, prd_end_dt date",
    )
    sales = spark.createDataFrame(
        [
            ("P1", D(2020, 5, 31), 100, 1),  # open start: cost 10
            ("P1", D(2020, 6, 1), 100, 2),  # cost 20 each
            ("P1", D(2020, 6, 1), 100, 2),  # a repeated line counts too
            ("P1", D(2021, 1, 31), 100, 1),  # two are valid; the later start wins: cost 30, no category
            ("P1", D(2021, 2, 1), 100, 1),  # open end: cost 20
            ("P2", D(2020, 1, 2), 7, 1),  # no longer valid
            ("P1", None, 8, 1),
            ("P1", D(2021, 2, 1), 9, None),
            (None, None, None, 1),
        ],
        "sls_prd_key string, sls_order_dt date, sls_sales long, sls_quantity long",
    )
    categories = spark.createDataFrame([("AA_BB", "Bikes")], "id string, cat string")
    got = {tuple(r) for r in analysis.margin_by_category(sales, versions, categories).collect()}
    assert got == {
        (2020, "Bikes", 300, 90, 210, 0),
        (2021, None, 100, 30, 70, 0),
        (2021, "Bikes", 100, 20, 80, 9),
        (2020, None, 0, 0, 0, 7),
        (None, None, 0, 0, 0, 8),
    }


def test_pairs_count_orders_not_lines(spark):
    products = spark.createDataFrame([(1, "X"), (2, "Y"), (3, "Z"), (4, None)], "product_key long, product_name string")
    lines = [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("b", 2), ("c", 1), ("d", 3), ("d", 4), ("d", None)]
    fact = spark.createDataFrame(lines, "order_number string, product_key long")
    assert [tuple(r) for r in analysis.products_bought_together(fact, products).collect()] == [("X", "Y", 2, 3, 2, 4 / 3)]


def test_pairs_are_counted_by_key_and_ordered_by_name(spark):
    products = spark.createDataFrame([(1, "Y"), (2, "X"), (3, "Y")], "product_key long, product_name string")
    lines = [("a", 1), ("a", 2), ("a", 3), ("b", 3), ("b", 2), ("c", 2)]
    pairs = analysis.products_bought_together(spark.createDataFrame(lines, "order_number string, product_key long"), products)
    assert [tuple(r) for r in pairs.collect()] == [("X", "Y", 2, 3, 2, 1.0)]
    # Names are long, so pairs are shuffled without them.
    assert "hashpartitioning(product_a" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_cube_tells_unknown_groups_from_subtotals(spark):
    fact = spark.createDataFrame(
        [("a", 1, 1, D(2020, 1, 1), 5, 1), ("a", 2, 1, D(2020, 1, 1), 7, 1), ("b", None, None, None, None, 2)],
        "order_number string, product_key long, customer_key long, order_date date, sales_amount long, quantity long",
    )
    products = spark.createDataFrame([(1, "Bikes"), (2, "Clothing")], "product_key long, category string")
    customers = spark.createDataFrame([(1, "France")], "customer_key long, country string")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in analysis.sales_cube(fact, products, customers).collect()}
    assert got[(None, None, None, True, True, True)] == (12, 4, 2, 1)
    assert got[(None, None, None, False, False, False)] == (None, 2, 1, 0)
    assert got[(2020, "France", None, False, False, True)] == (12, 2, 1, 1)
    assert got[(None, None, "Bikes", True, True, False)] == (5, 1, 1, 1)
    assert len(got) == 3 + 2 + 3 + 3 + 2 + 2 + 3 + 1


def test_cube_does_not_copy_orders_for_every_level(spark):
    fact = spark.createDataFrame(
        [("a", 1, 1, D(2020, 1, 1), 5, 1), ("a", 2, 2, D(2021, 1, 1), 7, 1), ("a", 2, 1, D(2021, 1, 1), 1, 1)],
        "order_number string, product_key long, customer_key long, order_date date, sales_amount long, quantity long",
    )
    products = spark.createDataFrame([(1, "Bikes"), (2, "Clothing")], "product_key long, category string")
    customers = spark.createDataFrame([(1, "France"), (2, "Spain")], "customer_key long, country string")
    cube = analysis.sales_cube(fact, products, customers)
    got = {tuple(r)[:6]: tuple(r)[6:] for r in cube.collect()}
    assert got[(None, None, None, True, True, True)] == (13, 3, 1, 2)
    assert got[(2021, None, None, False, True, True)] == (8, 2, 1, 2)
    assert got[(None, "France", None, True, False, True)] == (6, 2, 1, 1)
    copied = [line for line in cube._jdf.queryExecution().executedPlan().toString().splitlines() if "Expand" in line]
    assert copied and not any("order_number" in line or "customer_key" in line for line in copied)


def test_forecast_beats_last_year_and_reads_no_later_sales(spark):
    star = jobs.star(spark, data_dir("sf0.01"))
    first = D(2024, 1, 1)
    forecast = analysis.category_sales_forecast(star.fact, star.products, first)
    got = {(r.category, r.order_month): r.forecast_sales for r in forecast.collect()}
    earlier = analysis.category_sales_forecast(star.fact.where(F.col("order_date") < first), star.products, first)
    assert {(r.category, r.order_month): r.forecast_sales for r in earlier.collect()} == got
    assert len(got) == 12 * len({c for c, _ in got}) and min(got.values()) >= 0
    sold = {
        (r.category, r.month): r.sales or 0
        for r in star.fact.join(star.products, "product_key", "left")
        .groupBy("category", F.trunc("order_date", "month").alias("month"))
        .agg(F.sum("sales_amount").alias("sales"))
        .collect()
    }
    error = sum(abs(v - sold.get(k, 0)) for k, v in got.items())
    naive = sum(abs(sold.get((c, m.replace(year=m.year - 1)), 0) - sold.get((c, m), 0)) for c, m in got)
    assert error < naive
