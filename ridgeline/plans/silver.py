"""Silver layer: the cleansing rules, one function per table.

Each function takes its bronze table and returns the silver table. No silver
table reads another, so the six can be built in any order or in parallel.
Related columns are computed in one ``select`` so that every rule reads the
raw row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import (
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    fill_default,
    normalize_country,
    null_future_dates,
    parse_int_date,
    repair_amount,
    repair_price,
    split_composite_key,
    strip_prefix,
    strip_separator,
    trim_spaces,
)
from ridgeline.operators import dedup_latest, derive_validity

LoadTime = dt.datetime | Column | None


def load_stamp(load_time: LoadTime) -> Column:
    """The ``dwh_create_date`` column: one load time for every row of a run."""
    if isinstance(load_time, Column):
        c = load_time
    elif load_time is None:
        c = F.lit(None)
    else:
        # From text, so the wall-clock time does not shift with the session time zone.
        c = F.lit(load_time.isoformat(sep=" "))
    return c.cast("timestamp_ntz").alias("dwh_create_date")


def silver_customers(crm_cust_info: DataFrame, load_time: LoadTime) -> DataFrame:
    """Newest record per customer id, names trimmed, status and gender decoded.

    NULL ids form one group that keeps one row. A NULL creation date loses to
    any date; ties go to the lowest key, names and codes, NULL first.
    """
    newest = dedup_latest(
        crm_cust_info,
        keys=["cst_id"],
        newest="cst_create_date",
        tie_break=["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"],
    )
    return newest.select(
        F.col("cst_id").cast("bigint"),
        "cst_key",
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        decode_codes("cst_marital_status", MARITAL_STATUS_CODES).alias("cst_marital_status"),
        decode_codes("cst_gndr", GENDER_CODES).alias("cst_gndr"),
        "cst_create_date",
        load_stamp(load_time),
    )


def silver_products(crm_prd_info: DataFrame, load_time: LoadTime) -> DataFrame:
    """Every product version, with the key split, cost defaulted, line decoded
    and validity rebuilt from the start dates.

    The end date is the day before the next version of the same raw key starts
    (versions ordered by raw start, NULL first, then ``prd_id``); the raw end
    date is ignored.
    """
    cat_id, number = split_composite_key("prd_key")
    versions = derive_validity(
        crm_prd_info, keys=["prd_key"], start="prd_start_dt", order=["prd_start_dt", "prd_id"], name="_end"
    )
    return versions.select(
        F.col("prd_id").cast("bigint"),
        cat_id.alias("cat_id"),
        number.alias("prd_key"),
        "prd_nm",
        fill_default("prd_cost", 0).alias("prd_cost"),
        decode_codes("prd_line", PRODUCT_LINE_CODES).alias("prd_line"),
        F.col("prd_start_dt").cast("date").alias("prd_start_dt"),
        F.col("_end").alias("prd_end_dt"),
        load_stamp(load_time),
    )


def clean_sales(crm_sales_details: DataFrame, load_time: LoadTime) -> DataFrame:
    """Row-wise cleaning of sales lines: parse the three dates, repair amount and price.

    No line is dropped and quantity is kept as given. Works on batch and
    streaming frames alike.
    """
    s, q, p = "sls_sales", "sls_quantity", "sls_price"
    return crm_sales_details.select(
        "sls_ord_num",
        "sls_prd_key",
        F.col("sls_cust_id").cast("bigint"),
        parse_int_date("sls_order_dt").alias("sls_order_dt"),
        parse_int_date("sls_ship_dt").alias("sls_ship_dt"),
        parse_int_date("sls_due_dt").alias("sls_due_dt"),
        repair_amount(s, q, p).alias("sls_sales"),
        F.col(q).cast("bigint").alias("sls_quantity"),
        repair_price(s, q, p).alias("sls_price"),
        load_stamp(load_time),
    )


def silver_sales(crm_sales_details: DataFrame, load_time: LoadTime) -> DataFrame:
    """Cleaned sales lines; see :func:`clean_sales`."""
    return clean_sales(crm_sales_details, load_time)


def silver_demographics(
    erp_cust_az12: DataFrame, as_of: dt.date, load_time: LoadTime
) -> DataFrame:
    """ERP demographics: ``NAS`` prefix stripped, future birthdates cleared, gender standardised."""
    return erp_cust_az12.select(
        strip_prefix("cid", "NAS").alias("cid"),
        null_future_dates("bdate", as_of).alias("bdate"),
        decode_codes("gen", ERP_GENDER_CODES).alias("gen"),
        load_stamp(load_time),
    )


def silver_locations(erp_loc_a101: DataFrame, load_time: LoadTime) -> DataFrame:
    """ERP locations: dashes removed from customer numbers, countries normalised."""
    return erp_loc_a101.select(
        strip_separator("cid", "-").alias("cid"),
        normalize_country("cntry").alias("cntry"),
        load_stamp(load_time),
    )


def silver_categories(erp_px_cat_g1v2: DataFrame, load_time: LoadTime) -> DataFrame:
    """The category lookup, unchanged."""
    return erp_px_cat_g1v2.select("id", "cat", "subcat", "maintenance", load_stamp(load_time))


class SilverTables(Mapping[str, DataFrame]):
    """The six silver tables, each planned when it is first asked for."""

    def __init__(self, bronze: Mapping[str, DataFrame], as_of: dt.date, load_time: LoadTime):
        self._plans = {
            "crm_cust_info": lambda: silver_customers(bronze["crm_cust_info"], load_time),
            "crm_prd_info": lambda: silver_products(bronze["crm_prd_info"], load_time),
            "crm_sales_details": lambda: silver_sales(bronze["crm_sales_details"], load_time),
            "erp_cust_az12": lambda: silver_demographics(bronze["erp_cust_az12"], as_of, load_time),
            "erp_loc_a101": lambda: silver_locations(bronze["erp_loc_a101"], load_time),
            "erp_px_cat_g1v2": lambda: silver_categories(bronze["erp_px_cat_g1v2"], load_time),
        }
        self._built: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._built:
            self._built[name] = self._plans[name]()
        return self._built[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._plans)

    def __len__(self) -> int:
        return len(self._plans)


def build_silver(bronze: Mapping[str, DataFrame], as_of: dt.date, load_time: LoadTime) -> Mapping[str, DataFrame]:
    """All six silver tables from the six bronze tables."""
    return SilverTables(bronze, as_of, load_time)
