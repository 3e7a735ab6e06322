"""The nightly load on small made-up extracts: success, rerun, and a failing table."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridgeline import jobs
from ridgeline.plans.loads import warehouse_refresh
from ridgeline.sources import BRONZE_TABLES, TableStore
from tests.conftest import data_dir

# Made-up extracts in the source systems' format: header, no quoting, empty = NULL.
EXTRACTS = {
    "crm_cust_info": [
        "cst_id,cst_key,cst_firstname,cst_lastname,cst_marital_status,cst_gndr,cst_create_date",
        "1,CU000000001, Ann,Lee ,m,F,2020-01-01",
        "1,CU000000001,Ann,Lee,S,F,2019-01-01",
        "2,CU000000002,Bob,Ray,,,",
        ",TMP1,x,y,,,2021-01-01",
    ],
    "crm_prd_info": [
        "prd_id,prd_key,prd_nm,prd_cost,prd_line,prd_start_dt,prd_end_dt",
        "10,PT-WH-W-1,Wheel,100,R ,2015-01-01T00:00:00,",
        "11,PT-WH-W-1,Wheel,120,R ,2016-01-01T00:00:00,2015-06-01T00:00:00",
        "12,CO-PE-P-2,Pedal,,m,2016-01-01T00:00:00,",
    ],
    "crm_sales_details": [
        "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price",
        "SO1,W-1,1,20230105,20230110,20230115,240,2,120",
        "SO1,P-2,1,20230105,20230110,20230115,,1,50",
        "SO2,w-1 ,2,0,20230110,20231301,-5,1,",
        "SO3,UNKNOWN,99,20240101,20240102,20240103,10,1,10",
    ],
    "erp_cust_az12": ["CID,BDATE,GEN", "NASCU000000001,1980-05-05,Female", "CU000000002,2090-01-01, m "],
    "erp_loc_a101": ["CID,CNTRY", "CU-000000001,DE", "CU-000000002,"],
    "erp_px_cat_g1v2": ["ID,CAT,SUBCAT,MAINTENANCE", "PT_WH,Parts,Wheelsets,Yes", "CO_PD,Components,Pedals,No"],
}


def _write(folder: str, name: str, lines: list[str]) -> None:
    with open(os.path.join(folder, f"{name}.csv"), "w", newline="") as f:
        f.write("\r\n".join(lines) + "\r\n")


def _paths(folder: str) -> dict[str, str]:
    return {n: os.path.join(folder, f"{n}.csv") for n in BRONZE_TABLES}


def test_refresh_loads_every_layer_and_reruns_the_same(spark, scratch):
    src = os.path.join(scratch, "extracts")
    os.makedirs(src)
    for name, lines in EXTRACTS.items():
        _write(src, name, lines)
    wh = os.path.join(scratch, "warehouse")
    when = dt.datetime(2025, 1, 1)
    first = warehouse_refresh(spark, _paths(src), wh, dt.date(2025, 1, 1), when).collect()
    second = warehouse_refresh(spark, _paths(src), wh, dt.date(2025, 1, 1), when).collect()
    counts = {(r.layer, r.table_name): r.row_count for r in first}
    assert counts[("bronze", "crm_sales_details")] == 4
    assert counts[("silver", "crm_cust_info")] == 3
    assert counts[("gold", "dim_customers")] == 2
    assert counts[("gold", "dim_products")] == 2
    assert counts[("gold", "fact_sales")] == 4
    assert [(r.layer, r.table_name, r.row_count) for r in first] == [(r.layer, r.table_name, r.row_count) for r in second]
    fact = TableStore(spark, os.path.join(wh, "gold")).read("fact_sales")
    assert fact.where(F.col("product_key").isNull()).count() == 1
    audit = spark.read.parquet(os.path.join(wh, "load_audit"))
    assert audit.count() == 30 and audit.select("run_id").distinct().count() == 2


def test_a_malformed_extract_fails_its_table_and_keeps_the_previous_version(spark, scratch):
    src = os.path.join(scratch, "extracts")
    os.makedirs(src)
    for name, lines in EXTRACTS.items():
        _write(src, name, lines)
    wh = os.path.join(scratch, "warehouse")
    warehouse_refresh(spark, _paths(src), wh, dt.date(2025, 1, 1), dt.datetime(2025, 1, 1))
    # A deliberately broken line: a price that is not a number.
    _write(src, "crm_sales_details", EXTRACTS["crm_sales_details"] + ["SO9,W-1,1,20230105,20230110,20230115,5,1,five"])
    with pytest.raises(Exception):
        warehouse_refresh(spark, _paths(src), wh, dt.date(2025, 1, 1), dt.datetime(2025, 1, 2))
    audit = spark.read.parquet(os.path.join(wh, "load_audit"))
    failed = audit.where(F.col("status") == "failed").collect()
    assert [(r.layer, r.table_name) for r in failed] == [("bronze", "crm_sales_details")]
    assert failed[0].error
    assert TableStore(spark, os.path.join(wh, "bronze")).read("crm_sales_details").count() == 4


def test_publish_gold_registers_the_star_for_sql(spark):
    counts = {r.table_name: r.row_count for r in jobs.publish_gold(spark, data_dir("sf0.001")).collect()}
    assert set(counts) == {"dim_customers", "dim_products", "fact_sales"}
    for name, n in counts.items():
        assert spark.sql(f"SELECT count(*) AS n FROM {name}").first().n == n
    keys = spark.sql("SELECT min(customer_key) AS lo, max(customer_key) AS hi, count(*) AS n FROM dim_customers").first()
    assert (keys.lo, keys.hi) == (1, keys.n)


def test_silver_job_takes_a_fixed_load_stamp(spark):
    when = dt.datetime(2024, 12, 31, 23, 0, 0)
    rows = jobs.silver_categories(spark, data_dir("sf0.001"), loaded_at=when).collect()
    assert rows and {r.dwh_create_date for r in rows} == {when}
