"""Cleansing rules and expressions on small hand-built rows, odd cases included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ridgeline.functions import (
    ERP_GENDER_CODES,
    GENDER_CODES,
    decode_codes,
    match_key,
    normalize_country,
    null_future_dates,
    parse_int_date,
    percent_text,
    repair_amount,
    repair_price,
    source_precedence,
    split_composite_key,
    strip_prefix,
)
from ridgeline.plans import silver as S
from tests.conftest import AS_OF, LOAD_TIME

D = dt.date


def test_amount_and_price_repair(spark):
    # (sales, quantity, price) -> (new sales, new price)
    cases = [
        ((20, 2, 10), (20, 10)),
        ((None, 2, 10), (20, 10)),
        ((-20, 2, 10), (20, 10)),
        ((25, 2, 10), (20, 10)),
        ((25, 2, None), (25, 12)),
        ((20, 2, -10), (20, 10)),
        ((30, 2, -10), (20, 15)),
        ((None, 2, -10), (20, None)),
        ((20, 2, 0), (0, 10)),
        ((20, 0, None), (20, None)),
        ((-7, 2, None), (None, -3)),
        ((None, None, None), (None, None)),
        ((2_000_000_000, 5, 2_000_000_000), (10_000_000_000, 2_000_000_000)),
    ]
    df = spark.createDataFrame([c for c, _ in cases], "s int, q int, p int")
    got = df.select(repair_amount("s", "q", "p"), repair_price("s", "q", "p")).collect()
    assert [tuple(r) for r in got] == [want for _, want in cases]


def test_parse_int_date(spark):
    values = [20240229, 0, 202402, None, 20230230, -2024010, 20231301, 20241231, 99991231, 19000001]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(parse_int_date("v")).collect()]
    assert got == [D(2024, 2, 29), None, None, None, None, None, None, D(2024, 12, 31), D(9999, 12, 31), None]


def test_decode_codes(spark):
    df = spark.createDataFrame([(" f ",), ("FEMALE",), ("x",), (None,), ("Female",), (" m",)], "g string")
    erp = [r[0] for r in df.select(decode_codes("g", ERP_GENDER_CODES)).collect()]
    crm = [r[0] for r in df.select(decode_codes("g", GENDER_CODES)).collect()]
    assert erp == ["Female", "Female", "n/a", "n/a", "Female", "Male"]
    # Only single letters are CRM codes.
    assert crm == ["Female", "n/a", "n/a", "n/a", "n/a", "Male"]


def test_normalize_country(spark):
    df = spark.createDataFrame([("USA",), (" France ",), (" ",), (None,), ("de",), ("germany",), ("",), ("Österreich",)], "c string")
    got = [r[0] for r in df.select(normalize_country("c")).collect()]
    assert got == ["United states", "France", "n/a", "n/a", "Germany", "germany", "n/a", "Österreich"]


def test_split_key_and_prefixes(spark):
    df = spark.createDataFrame([("AA-BB-X-1",), ("PT-WH",), (None,), ("AB",)], "k string")
    cat, number = split_composite_key("k")
    assert [tuple(r) for r in df.select(cat, number).collect()] == [("AA_BB", "X-1"), ("PT_WH", ""), (None, None), ("AB", "")]
    df = spark.createDataFrame([("NASCU1",), ("CUNAS1",), (None,), ("nasCU2",)], "c string")
    assert [r[0] for r in df.select(strip_prefix("c")).collect()] == ["CU1", "CUNAS1", None, "CU2"]


def test_future_dates_and_precedence(spark):
    df = spark.createDataFrame([(AS_OF,), (AS_OF + dt.timedelta(days=1),), (D(1910, 1, 1),)], "d date")
    assert [r[0] for r in df.select(null_future_dates("d", AS_OF)).collect()] == [AS_OF, None, D(1910, 1, 1)]
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(source_precedence("a", "b")).collect()] == ["Male", "Female", "n/a"]


def test_match_key_ignores_case_and_trailing_spaces(spark):
    df = spark.createDataFrame([("cu1 ",), (" CU1",), ("CU1",)], "k string")
    assert [r[0] for r in df.select(match_key("k")).collect()] == ["CU1", " CU1", "CU1"]


def test_percent_text(spark):
    df = spark.createDataFrame([(4, 8), (3, 8), (1, 8), (1, 3), (2, 3), (None, 8), (1, 0), (1, None), (0, 5), (1, 200000)], "a bigint, b bigint")
    got = [r[0] for r in df.select(percent_text("a", "b")).collect()]
    assert got == ["50%", "37.5%", "12.5%", "33.33%", "66.67%", "%", "%", "%", "0%", "0%"]


def test_silver_customers_keeps_newest_row(spark):
    # Made-up customer records.
    rows = [
        (1, "CU1", " Ann ", "Lee ", "m", " f", D(2020, 1, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", D(2020, 2, 1)),
        (1, "CU1", "Ann", "Lee", "S", "F", None),
        (None, "TMP1", "x", "y", None, None, D(2021, 1, 1)),
        (None, "TMP2", "x", "y", None, None, D(2021, 1, 1)),
        # Two rows of the same date: the lower key, then names, decide.
        (2, "CU2 ", "Bob", "Z", "M", "M", D(2020, 5, 5)),
        (2, "CU2", "Bob", "Z", "S", "M", D(2020, 5, 5)),
        # Repeated row.
        (3, "CU3", None, None, None, None, None),
        (3, "CU3", None, None, None, None, None),
    ]
    raw = spark.createDataFrame(
        rows,
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date",
    )
    got = {r.cst_id: r for r in S.silver_customers(raw, LOAD_TIME).collect()}
    assert set(got) == {1, 2, 3, None}
    assert (got[1].cst_marital_status, got[1].cst_create_date) == ("Single", D(2020, 2, 1))
    assert got[None].cst_key == "TMP1"
    assert (got[2].cst_key, got[2].cst_marital_status) == ("CU2", "Single")
    assert (got[3].cst_firstname, got[3].cst_gndr, got[3].cst_marital_status) == (None, "n/a", "n/a")
    assert got[1].dwh_create_date == LOAD_TIME


def test_silver_products_validity(spark):
    ts = dt.datetime
    # Made-up product versions.
    rows = [
        (1, "AA-BB-X", "a", 10, "M ", ts(2011, 7, 1), None),
        (2, "AA-BB-X", "a", None, "r", ts(2012, 7, 1), ts(2000, 1, 1)),
        (3, "CC-DD-X", "c", -1, None, ts(2012, 7, 1), None),
        # Two versions sharing a start: the lower id ends the day before it starts.
        (4, "EE-FF-Y", "e", 5, "", ts(2015, 1, 1), None),
        (5, "EE-FF-Y", "e", 5, "q", ts(2015, 1, 1), None),
        (6, None, "n", 1, "T", ts(2016, 1, 1), None),
        (7, None, "n", 1, "T", ts(2017, 1, 1), None),
    ]
    raw = spark.createDataFrame(
        rows,
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    )
    got = {r.prd_id: r for r in S.silver_products(raw, LOAD_TIME).collect()}
    assert got[1].prd_end_dt == D(2012, 6, 30) and got[2].prd_end_dt is None
    assert got[3].prd_end_dt is None and (got[1].prd_key, got[3].prd_key) == ("X", "X")
    assert got[4].prd_end_dt == D(2014, 12, 31) and got[5].prd_end_dt is None
    assert got[6].prd_end_dt == D(2016, 12, 31) and got[7].prd_end_dt is None
    assert (got[2].prd_cost, got[3].prd_cost) == (0, -1)
    assert [got[i].prd_line for i in (1, 2, 3, 4, 5, 6)] == ["Mountain", "Road", "n/a", "n/a", "n/a", "Touring"]
    assert got[1].cat_id == "AA_BB" and got[6].cat_id is None


def test_silver_locations_and_demographics(spark):
    # Made-up ERP rows.
    loc = spark.createDataFrame([("CU-0001", " usa"), ("cu-0002", None)], "cid string, cntry string")
    got = [tuple(r)[:2] for r in S.silver_locations(loc, LOAD_TIME).collect()]
    assert got == [("CU0001", "United states"), ("cu0002", "n/a")]
    demo = spark.createDataFrame(
        [("NASCU1", D(2090, 1, 1), "male "), ("CU2", D(1910, 1, 1), " "), (None, None, None)],
        "cid string, bdate date, gen string",
    )
    got = [tuple(r)[:3] for r in S.silver_demographics(demo, AS_OF, LOAD_TIME).collect()]
    assert got == [("CU1", None, "Male"), ("CU2", D(1910, 1, 1), "n/a"), (None, None, "n/a")]


def test_clean_sales_keeps_every_line(spark):
    # Made-up sales lines: one repeated three times, one with nothing known.
    raw = spark.createDataFrame(
        [("SO1", "K", 1, 20240101, 0, 202401, 10, 1, 10)] * 3 + [("SO2 ", None, None, None, None, None, None, None, None)],
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, sls_ship_dt int, "
        "sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    )
    out = S.silver_sales(raw, LOAD_TIME)
    assert out.count() == 4
    first = out.where(F.col("sls_ord_num") == "SO1").first()
    assert (first.sls_order_dt, first.sls_ship_dt, first.sls_due_dt) == (D(2024, 1, 1), None, None)
