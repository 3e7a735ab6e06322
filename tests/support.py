"""Helpers shared by the tests: DuckDB over the bronze tables, and result comparison."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import duckdb

BRONZE_TABLES = (
    "crm_cust_info",
    "crm_prd_info",
    "crm_sales_details",
    "erp_cust_az12",
    "erp_loc_a101",
    "erp_px_cat_g1v2",
)


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in BRONZE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(r) for r in cur.fetchall()]


def sql_date(d: dt.date) -> str:
    return f"DATE '{d.isoformat()}'"


def sql_timestamp(t: dt.datetime) -> str:
    return f"TIMESTAMP '{t.isoformat(sep=' ')}'"


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(a) == Counter(b)


def bag_diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"only in first ({sum((ca - cb).values())}): {only_a}\nonly in second ({sum((cb - ca).values())}): {only_b}"
