"""Reports over a made-up star of six sales lines, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ridgeline.plans import reports
from ridgeline.plans.quality import quality_report
from ridgeline.sources import TableStore


@pytest.fixture(scope="module")
def fact(spark):
    lines = [
        ("SO1", 1, 1, dt.date(2020, 1, 31), 3000, 1, 3000),
        ("SO1", 2, 1, dt.date(2020, 1, 31), 11, 1, 11),
        ("SO2", 1, 1, dt.date(2021, 1, 1), 1989, 1, 1989),
        ("SO3", 2, 2, dt.date(2020, 2, 10), 10, 1, 10),
        ("SO4", 2, 2, dt.date(2022, 2, 10), 22, 2, 11),
        ("SO5", None, None, None, 5, 1, 5),
    ]
    return spark.createDataFrame(
        lines,
        "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int, price int",
    )


@pytest.fixture(scope="module")
def products(spark):
    return spark.createDataFrame(
        [(1, "A", "Bikes", "Road", 99), (2, "B", "Bikes", "Road", 100)],
        "product_key long, product_name string, category string, subcategory string, cost int",
    )


@pytest.fixture(scope="module")
def customers(spark):
    return spark.createDataFrame(
        [(1, "Ann", "One"), (2, "Bob", "Two"), (3, "Cy", "Three")], "customer_key long, first_name string, last_name string"
    )


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


def test_totals_and_dates(fact):
    assert rows(reports.order_date_range(fact))[0][-1] == 25
    assert rows(reports.sales_measures(fact)) == [(5037, 7, 837)]
    assert rows(reports.order_counts(fact)) == [(6, 5)]


def test_running_sales(fact):
    whole, monthly = reports.running_sales(fact), reports.running_sales(fact, reset_monthly=True)
    assert [r[2] for r in rows(whole)] == [3011, 3021, 5010, 5032]
    assert [r[2] for r in rows(monthly)] == [3011, 10, 1989, 22]
    assert rows(whole, "moving_average_price") == [(1505,), (757,), (1168,), (878,)]


def test_a_year_is_compared_with_the_truncated_mean_and_the_year_before(fact, products):
    b = [tuple(r) for r in reports.yearly_product_performance(fact, products).where("product_name = 'B'").orderBy("order_year").collect()]
    assert [r[:3] for r in b] == [(2020, "B", 21), (2022, "B", 22)]
    assert 21 in b[0][3:] and "Avg" in b[0]
    assert "Increase" in b[1] and 1 in b[1][3:]


def test_lifespan_and_segments(fact):
    spans = reports.customer_lifespan(fact)
    assert rows(spans.where("customer_key = 1"), "total_spending", "lifespan") == [(5000, 12)]
    # The line without a customer makes the row "New", but is not counted.
    assert dict(rows(reports.customer_segments(spans), "customer_segment", "total_customers")) == {"VIP": 1, "Regular": 1, "New": 0}


def test_cost_bands(spark):
    costs = spark.createDataFrame([(i, c) for i, c in enumerate([99, 100, 500, 1000, None])], "product_key int, cost int")
    assert dict(rows(reports.cost_segments(costs))) == {"Below 100": 1, "100-500": 2, "500-1000": 1, "above 1000": 1}


def test_top_lists_name_few_customers_and_keep_unknown_ones(fact, customers):
    assert rows(reports.top_customers(fact, customers, 2)) == [(1, "Ann", "One", 5000), (2, "Bob", "Two", 32)]
    assert rows(reports.fewest_order_customers(fact, customers, 2)) == [(None, None, None, 1), (1, "Ann", "One", 2)]


def test_buyers_per_product(fact, products):
    report = reports.product_report(fact, products)
    assert sorted(rows(report, "product_key", "total_orders", "total_customers")) == [(1, 2, 1), (2, 3, 2)]


def test_cohorts(fact):
    assert rows(reports.customer_cohorts(fact)) == [
        (2020, 2020, 2, 2, 3021, "100%"),
        (2020, 2021, 2, 1, 1989, "50%"),
        (2020, 2022, 2, 1, 22, "50%"),
    ]


def test_a_check_that_cannot_run_does_not_lose_the_report(spark, scratch):
    store = TableStore(spark, scratch)
    broken = spark.range(1).select(F.raise_error(F.lit("broken")).cast("int").alias("x"))
    with pytest.raises(ExceptionGroup, match="bad"):
        quality_report(spark, {"good": spark.range(0), "bad": broken, "found": spark.range(2)}, store)
    assert sorted(rows(store.read("quality_report"))) == [("bad", None, "error"), ("found", 2, "fail"), ("good", 0, "pass")]
