"""Full refresh, CSV ingest, upserts and stored stars."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ridgeline.plans.star import stored_star
from ridgeline.sources import BRONZE, TableStore, csv_ingest
from ridgeline.streaming import upsert_into


def test_full_refresh_replaces_and_a_failed_load_keeps_previous(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.full_refresh(spark.range(5), "t") == 5
    assert store.full_refresh(spark.range(3), "t") == 3
    assert store.read("t").count() == 3
    failing = spark.range(10).select(F.assert_true(F.col("id") < 5).alias("id"))
    with pytest.raises(Exception):
        store.full_refresh(failing, "t")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2]


def _write(path: str, lines: list[str], end: str = "\n") -> str:
    with open(path, "w", newline="") as f:
        f.write(end.join(lines) + end)
    return path


def test_csv_ingest_binds_by_position_and_keeps_padding(spark, scratch):
    # A made-up sales extract: header names differ from the schema, CRLF line ends,
    # empty fields, padded text and a repeated line.
    lines = [
        "a,b,c,d,e,f,g,h,i",
        "SO1 , K1,7,20240101,20240105,20240110,10,1,10",
        ",,,,,,,,",
        "SO1 , K1,7,20240101,20240105,20240110,10,1,10",
    ]
    path = _write(os.path.join(scratch, "sales.csv"), lines, end="\r\n")
    rows = csv_ingest(spark, path, BRONZE["crm_sales_details"]).collect()
    assert len(rows) == 3
    assert (rows[0].sls_ord_num, rows[0].sls_prd_key, rows[0].sls_cust_id) == ("SO1 ", " K1", 7)
    assert all(v is None for v in rows[1])


@pytest.mark.parametrize(
    "bad_line",
    ["SO1,K1,7,20240101,20240105,20240110,10,1", "SO1,K1,seven,20240101,20240105,20240110,10,1,10"],
)
def test_csv_ingest_fails_on_malformed_lines(spark, scratch, bad_line):
    path = _write(os.path.join(scratch, "bad.csv"), ["h", "SO1,K1,7,20240101,20240105,20240110,10,1,10", bad_line])
    with pytest.raises(Exception):
        csv_ingest(spark, path, BRONZE["crm_sales_details"]).collect()


def test_upsert_keeps_one_plain_row_per_key(spark, scratch):
    schema = "k bigint, v bigint"
    want = {}
    batches = [
        [(k, k) for k in range(200)] + [(None, 5)],
        [(1, 11), (150, None), (1000, 7), (None, 6)],
        [(2, 22)],
        [(1, 12), (None, 8)],
    ]
    for i, rows in enumerate(batches):
        # Every second batch comes from a restarted job.
        if i % 2 == 0:
            upsert = upsert_into(scratch, "totals", ["k"])
        upsert(spark.createDataFrame(rows, schema), i)
        # The same batch again, as after a failure before the progress was saved.
        upsert(spark.createDataFrame(rows, schema), i)
        want.update(dict(rows))
        stored = spark.read.parquet(TableStore(spark, scratch).current_version("totals")).collect()
        assert len(stored) == len(want)
        assert {r.k: r.v for r in stored} == want


def test_dimensions_of_an_unfinished_load_are_passed_over(spark, scratch):
    store = TableStore(spark, f"{scratch}/gold")
    assert stored_star(spark, scratch) is None
    for name in ("dim_customers", "dim_products", "fact_sales"):
        store.full_refresh(spark.range(3), name)
    store.full_refresh(spark.range(9), "dim_customers")
    star = stored_star(spark, scratch)
    assert [df.count() for df in (star.customers, star.products, star.fact)] == [3, 3, 3]
