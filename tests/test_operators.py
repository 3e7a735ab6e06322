"""Generic operators: surrogate keys, ranking, running totals, checks."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from ridgeline.operators import dedup_latest, dense_surrogate_key, next_in_group, rank_at_most, top_n
from ridgeline.operators.analytics import compare_to_group_mean, compare_to_previous, cumulative_truncated_mean, running_total


def test_dense_keys_are_one_to_n_in_order_across_buckets(spark):
    rng = random.Random(7)
    # Made-up rows: skewed dates (a third share one date), repeated and NULL values.
    rows = []
    for i in range(3000):
        day = dt.date(2020, 1, 1) if i % 3 == 0 else dt.date(2020, 1, 1) + dt.timedelta(days=rng.randrange(400))
        name = None if i % 97 == 0 else f"n{rng.randrange(50)}"
        rows.append((day if i % 101 else None, name, i))
    df = spark.createDataFrame(rows, "d date, name string, id bigint").repartition(7)
    order = ["d", "name", "id"]
    keyed = dense_surrogate_key(df, order, "k", partitions=5)
    got = keyed.orderBy("k").collect()
    assert [r.k for r in got] == list(range(1, 3001))
    expected = sorted(rows, key=lambda r: ((r[0] is not None, r[0] or dt.date.min), (r[1] is not None, r[1] or ""), r[2]))
    assert [r.id for r in got] == [r[2] for r in expected]


def test_dense_keys_single_bucket_matches_many_buckets(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b"))
    one = dense_surrogate_key(df, ["a", "b"], "k", partitions=1).collect()
    many = dense_surrogate_key(df, ["a", "b"], "k", partitions=7).collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_dedup_latest_null_keys_form_one_group(spark):
    df = spark.createDataFrame(
        [(1, dt.date(2020, 1, 1), "a"), (1, dt.date(2020, 2, 1), "b"), (1, None, "c"), (None, None, "x"), (None, None, "y")],
        "k bigint, d date, v string",
    )
    got = sorted((r.k if r.k is not None else -1, r.v) for r in dedup_latest(df, ["k"], "d").collect())
    assert got == [(-1, "x"), (1, "b")]


def test_dedup_latest_aggregates_each_column_once(spark):
    df = spark.createDataFrame(
        [(1, "2024-01-01", "b", "x"), (1, "2024-01-01", "a", "z"), (1, "2024-01-01", "a", "y"), (1, None, "a", "a")],
        "k int, d string, t string, v string",
    ).withColumn("d", F.col("d").cast("date"))
    got = dedup_latest(df, ["k"], "d", ["t"])
    assert [tuple(r) for r in got.collect()] == [(1, dt.date(2024, 1, 1), "a", "y")]
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    aggregate = next(line for line in plan.splitlines() if "Aggregate" in line)
    assert len(re.findall(r"\bv#", aggregate)) == 1


def test_top_n_and_rank_with_ties(spark):
    df = spark.createDataFrame([("a", 9), ("b", 8), ("c", 8), ("d", 7), (None, None)], "name string, v bigint")
    assert [r.name for r in top_n(df, "v", 2, ["name"]).collect()] == ["a", "b"]
    ranked = rank_at_most(df, "v", 2, "r").orderBy("r", "name").collect()
    assert [(r.name, r.r) for r in ranked] == [("a", 1), ("b", 2), ("c", 2)]
    assert [r.name for r in top_n(df, "v", 2, ["name"], largest=False).collect()] == [None, "d"]


def test_running_totals_and_comparisons(spark):
    # Monthly totals and mean prices of a small made-up star.
    df = spark.createDataFrame(
        [(dt.date(2020, 1, 1), 3011, 1505), (dt.date(2020, 2, 1), 10, 10), (dt.date(2021, 1, 1), 1989, 1989), (dt.date(2022, 2, 1), 22, 11)],
        "m date, total bigint, avg_price bigint",
    )
    out = df.select("m", running_total("total", "m").alias("run"), cumulative_truncated_mean("avg_price", "m").alias("cum")).orderBy("m")
    assert [(r.run, r.cum) for r in out.collect()] == [(3011, 1505), (3021, 757), (5010, 1168), (5032, 878)]
    reset = df.select(running_total("total", "m", reset_by="m").alias("run")).orderBy("run").collect()
    assert sorted(r.run for r in reset) == [10, 22, 1989, 3011]
    yearly = spark.createDataFrame([(2020, "B", 21), (2022, "B", 22)], "y int, name string, v bigint")
    out = compare_to_previous(compare_to_group_mean(yearly, "name", "v"), "name", "y", "v").orderBy("y").collect()
    assert [(r.avg_sales, r.avg_change, r.py_year_sales, r.py_change) for r in out] == [
        (21, "Avg", None, "No Change"),
        (21, "Above Avg", 21, "Increase"),
    ]


def test_next_in_group_splits_a_hot_group_and_matches_one_window(spark):
    rng = random.Random(3)
    # Made-up versions: a third of the rows share one key, some keys are NULL, starts repeat.
    rows = []
    for i in range(1500):
        key = "HOT" if i % 3 == 0 else (None if i % 17 == 0 else f"k{rng.randrange(60)}")
        start = None if i % 41 == 0 else dt.date(2010, 1, 1) + dt.timedelta(days=rng.randrange(900))
        rows.append((key, start, i))
    df = spark.createDataFrame(rows, "k string, s date, id bigint").repartition(5)
    split = next_in_group(df, ["k"], ["s", "id"], "s", "nxt", partitions=5)
    w = Window.partitionBy("k").orderBy(F.col("s").asc_nulls_first(), F.col("id").asc_nulls_first())
    whole = df.withColumn("nxt", F.lead("s").over(w))
    assert Counter(map(tuple, split.collect())) == Counter(map(tuple, whole.collect()))
