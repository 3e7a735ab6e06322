"""Properties of the warehouse that hold for any input, and of its physical plans."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ridgeline.operators import dense_surrogate_key
from ridgeline.plans import reports
from ridgeline.plans.silver import silver_sales
from ridgeline.plans.star import gold_star
from ridgeline.sources import read_bronze_table
from tests.conftest import AS_OF, LOAD_TIME, data_dir

ROWS = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=0, max_value=5)),
        st.one_of(st.none(), st.sampled_from(["a", "b", "B", " a", ""])),
        st.integers(min_value=0, max_value=10_000),
    ),
    min_size=1,
    max_size=60,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.integers(min_value=1, max_value=6), buckets=st.integers(min_value=1, max_value=9))
def test_dense_keys_are_one_to_n_under_any_partitioning(spark, rows, partitions, buckets):
    df = spark.createDataFrame(rows, "a int, b string, c bigint").repartition(partitions)
    keyed = dense_surrogate_key(df, ["a", "b", "c"], "k", partitions=buckets)
    got = keyed.orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, len(rows) + 1))

    def order(r):
        return tuple((v is not None, v if v is not None else 0) for v in r)

    assert [tuple(r)[1:] for r in got] == sorted(rows, key=order)


def test_fact_keeps_every_sales_line(spark):
    d = data_dir("odd")
    star = gold_star(spark, d, AS_OF, LOAD_TIME)
    sales = silver_sales(read_bronze_table(spark, d, "crm_sales_details"), LOAD_TIME)
    # Every line appears at least once; extra copies come only from keys listed twice in a dimension.
    dup_products = star.products.groupBy("product_number").count().where("count > 1").count()
    dup_customers = star.customers.groupBy("customer_id").count().where("count > 1").count()
    if dup_products == 0 and dup_customers == 0:
        assert star.fact.count() == sales.count()
    else:
        assert star.fact.count() >= sales.count()
    assert star.fact.select(F.count_distinct("order_number")).first()[0] == sales.select(
        F.count_distinct("sls_ord_num")
    ).first()[0]


def test_last_running_total_equals_dated_sales(spark):
    star = gold_star(spark, data_dir("sf0.001"), AS_OF, LOAD_TIME)
    last = reports.running_sales(star.fact).orderBy(F.col("order_date").desc()).first().running_total_sales
    total = star.fact.where(F.col("order_date").isNotNull()).agg(F.sum("sales_amount")).first()[0]
    assert last == total


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_large_numbering_is_not_one_task(spark):
    df = spark.range(0, 5000).select((F.col("id") % 13).alias("a"), F.col("id").alias("b"))
    keyed = dense_surrogate_key(df, ["a", "b"], "k", partitions=4)
    assert keyed.select(F.spark_partition_id()).distinct().count() == 4
    # The only single-partition step orders the row counts, at most one per partition.
    assert _plan(keyed).count("SinglePartition") <= 1


def test_product_reports_agree_on_the_monthly_summary(spark):
    star = gold_star(spark, data_dir("odd"), AS_OF, LOAD_TIME)
    summary = reports.product_months(star.fact)
    for build in (
        reports.revenue_by_category,
        reports.top_products,
        reports.ranked_products,
        reports.bottom_products,
        reports.yearly_product_performance,
        reports.category_share,
    ):
        from_fact = [tuple(r) for r in build(star.fact, star.products).collect()]
        from_summary = [tuple(r) for r in build(summary, star.products).collect()]
        assert from_fact == from_summary, build.__name__


def test_customer_reports_agree_on_the_customer_summary(spark):
    star = gold_star(spark, data_dir("odd"), AS_OF, LOAD_TIME)
    summary = reports.customer_summary(star.fact)
    pairs = [
        (reports.revenue_by_customer(star.fact, star.customers), reports.revenue_by_customer(summary, star.customers)),
        (reports.items_by_country(star.fact, star.customers), reports.items_by_country(summary, star.customers)),
        (reports.top_customers(star.fact, star.customers), reports.top_customers(summary, star.customers)),
        (
            reports.fewest_order_customers(star.fact, star.customers),
            reports.fewest_orders_from_summary(summary, star.customers),
        ),
        (reports.customer_lifespan(star.fact), reports.lifespan_from_summary(summary)),
    ]
    for from_fact, from_summary in pairs:
        assert sorted(map(repr, from_fact.collect())) == sorted(map(repr, from_summary.collect()))
