"""The warehouse's data-quality suite.

Each ``dq_*`` function is one check over the layers it names. Checks return the
offending rows (empty means pass), except the value listings and previews,
which are for review. :func:`quality_report` runs the suite and records pass or
fail per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridgeline.functions import (
    COUNTRY_ALIASES,
    ERP_GENDER_CODES,
    GENDER_CODES,
    MARITAL_STATUS_CODES,
    PRODUCT_LINE_CODES,
    decode_codes,
    normalize_country,
    repair_amount,
    repair_price,
)
from ridgeline.operators.quality import (
    check_amount_consistency,
    check_date_order,
    check_date_range,
    check_int_date,
    check_non_negative,
    check_orphans,
    check_primary_key,
    check_unique,
    check_whitespace,
    inconsistent_amounts,
    preview_mapping,
    profile_columns,
    value_domain,
)
from ridgeline.sources import TableStore

# Earliest plausible birthdate.
OLDEST_BIRTHDATE = dt.date(1924, 1, 1)

# Plausible range of raw integer order dates.
INT_DATE_BOUNDS = (19000101, 20500101)


def _tagged(df: DataFrame, **tags: str) -> DataFrame:
    return df.select(*[F.lit(v).alias(k) for k, v in tags.items()], *df.columns)


def dq_primary_keys(silver_customers: DataFrame, silver_products: DataFrame) -> DataFrame:
    """Customer and product ids that are repeated or NULL in silver."""
    return _tagged(check_primary_key(silver_customers, "cst_id"), table_name="crm_cust_info").unionByName(
        _tagged(check_primary_key(silver_products, "prd_id"), table_name="crm_prd_info")
    )


def dq_gold_unique_keys(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Repeated surrogate and natural keys in the gold dimensions."""
    checks = [
        (customers, "dim_customers", "customer_key"),
        (customers, "dim_customers", "customer_id"),
        (products, "dim_products", "product_key"),
        (products, "dim_products", "product_number"),
    ]
    out = None
    for df, table, column in checks:
        part = _tagged(check_unique(df, column), table_name=table, column_name=column)
        out = part if out is None else out.unionByName(part)
    return out


# Standardised code columns of silver, by table.
CODE_COLUMNS = {
    "crm_cust_info": ["cst_marital_status", "cst_gndr"],
    "crm_prd_info": ["prd_line"],
    "erp_cust_az12": ["gen"],
    "erp_loc_a101": ["cntry"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def dq_value_domains(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values of every standardised code column in silver, for review."""
    out = None
    for table, cols in CODE_COLUMNS.items():
        part = _tagged(value_domain(silver[table], cols), table_name=table)
        out = part if out is None else out.unionByName(part)
    return out


# Names, keys and labels that should carry no outer spaces, by silver table.
TEXT_COLUMNS = {
    "crm_cust_info": ["cst_key", "cst_firstname", "cst_lastname"],
    "crm_prd_info": ["prd_nm"],
    "erp_px_cat_g1v2": ["cat", "subcat", "maintenance"],
}


def dq_whitespace(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Text values with leading or trailing spaces."""
    out = None
    for table, cols in TEXT_COLUMNS.items():
        part = _tagged(check_whitespace(silver[table], cols), table_name=table)
        out = part if out is None else out.unionByName(part)
    return out


def dq_negative_costs(silver_products: DataFrame) -> DataFrame:
    """Product versions whose cost is missing or negative."""
    return check_non_negative(silver_products, "prd_cost").select("prd_id", "prd_key", "prd_cost")


def dq_date_order(silver_products: DataFrame, silver_sales: DataFrame) -> DataFrame:
    """Validity ending before it starts, and orders dated after shipping or due dates."""
    products = check_date_order(
        silver_products, F.col("prd_id"), {"product_validity": ("prd_start_dt", "prd_end_dt")}
    )
    sales = check_date_order(
        silver_sales,
        F.col("sls_ord_num"),
        {"order_after_ship": ("sls_order_dt", "sls_ship_dt"), "order_after_due": ("sls_order_dt", "sls_due_dt")},
    )
    return products.unionByName(sales)


def dq_invalid_int_dates(bronze_sales: DataFrame) -> DataFrame:
    """Raw integer sales dates that are not plausible ``yyyymmdd`` values."""
    lo, hi = INT_DATE_BOUNDS
    return check_int_date(bronze_sales, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], lo, hi)


def dq_amount_consistency(silver_sales: DataFrame) -> DataFrame:
    """Sales, quantity and price combinations that stay inconsistent after repair."""
    return check_amount_consistency(silver_sales, "sls_sales", "sls_quantity", "sls_price")


def dq_birthdate_range(silver_demographics: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct birthdates before 1924 or after the run date."""
    return check_date_range(silver_demographics, "bdate", F.lit(OLDEST_BIRTHDATE), F.lit(as_of))


def dq_orphans(
    bronze_sales: DataFrame,
    silver_products: DataFrame,
    silver_customers: DataFrame,
    silver_demographics: DataFrame,
) -> DataFrame:
    """Sales with unknown products or customers, and ERP customers missing from the CRM."""
    parts = [
        ("sales_without_product", check_orphans(bronze_sales, "sls_prd_key", silver_products, "prd_key", text=True)),
        ("sales_without_customer", check_orphans(bronze_sales, "sls_cust_id", silver_customers, "cst_id")),
        (
            "erp_customer_without_crm",
            check_orphans(silver_demographics, "cid", silver_customers, "cst_key", text=True),
        ),
    ]
    out = None
    for name, df in parts:
        part = _tagged(df, check_name=name)
        out = part if out is None else out.unionByName(part)
    return out


def dq_star_integrity(fact: DataFrame) -> DataFrame:
    """Fact rows that miss either dimension (their surrogate key is NULL)."""
    return fact.where(F.col("product_key").isNull() | F.col("customer_key").isNull())


def dq_mapping_preview(bronze: Mapping[str, DataFrame]) -> DataFrame:
    """Each raw code next to its standard value, for the five code mappings."""
    mappings = [
        ("marital_status", "crm_cust_info", "cst_marital_status", decode_codes("cst_marital_status", MARITAL_STATUS_CODES)),
        ("crm_gender", "crm_cust_info", "cst_gndr", decode_codes("cst_gndr", GENDER_CODES)),
        ("product_line", "crm_prd_info", "prd_line", decode_codes("prd_line", PRODUCT_LINE_CODES)),
        ("erp_gender", "erp_cust_az12", "gen", decode_codes("gen", ERP_GENDER_CODES)),
        ("country", "erp_loc_a101", "cntry", normalize_country("cntry", COUNTRY_ALIASES)),
    ]
    out = None
    for name, table, column, mapped in mappings:
        part = _tagged(preview_mapping(bronze[table], column, mapped), mapping_name=name)
        out = part if out is None else out.unionByName(part)
    return out


def dq_repair_preview(bronze_sales: DataFrame) -> DataFrame:
    """Raw inconsistent amounts and prices next to their repaired values."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    triples = (
        bronze_sales.where(inconsistent_amounts(s, q, p))
        .select(
            s.cast("bigint").alias("old_sales"),
            q.cast("bigint").alias("quantity"),
            p.cast("bigint").alias("old_price"),
        )
        .distinct()
    )
    out = triples.select(
        "*",
        repair_amount("old_sales", "quantity", "old_price").alias("new_sales"),
        repair_price("old_sales", "quantity", "old_price").alias("new_price"),
    )
    return out.orderBy(
        *[F.col(c).asc_nulls_first() for c in ("new_sales", "new_price", "old_sales", "quantity", "old_price")]
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of the given tables: type, rows, NULLs, longest text."""
    out = None
    for name, df in tables.items():
        part = profile_columns(df, name)
        out = part if out is None else out.unionByName(part)
    return out


def suite(
    bronze_sales: DataFrame,
    silver: Mapping[str, DataFrame],
    customers: DataFrame,
    products: DataFrame,
    fact: DataFrame,
    as_of: dt.date,
) -> dict[str, DataFrame]:
    """The checks that must come back empty after a good load, in report order.

    Pass stored layers: each check then reads the tables it needs once,
    instead of recomputing silver.
    """
    return {
        "dq_primary_keys": dq_primary_keys(silver["crm_cust_info"], silver["crm_prd_info"]),
        "dq_gold_unique_keys": dq_gold_unique_keys(customers, products),
        "dq_whitespace": dq_whitespace(silver),
        "dq_negative_costs": dq_negative_costs(silver["crm_prd_info"]),
        "dq_date_order": dq_date_order(silver["crm_prd_info"], silver["crm_sales_details"]),
        "dq_invalid_int_dates": dq_invalid_int_dates(bronze_sales),
        "dq_amount_consistency": dq_amount_consistency(silver["crm_sales_details"]),
        "dq_birthdate_range": dq_birthdate_range(silver["erp_cust_az12"], as_of),
        "dq_orphans": dq_orphans(bronze_sales, silver["crm_prd_info"], silver["crm_cust_info"], silver["erp_cust_az12"]),
        "dq_star_integrity": dq_star_integrity(fact),
    }


def quality_report(
    spark: SparkSession, checks: Mapping[str, DataFrame], store: TableStore, parallelism: int = 8
) -> DataFrame:
    """Run every check, keep each one's rows as a table, and record pass or fail.

    Checks are written concurrently (Spark runs jobs from several threads at
    once) and counted while they are written; a failing check does not stop
    the others. Returns ``check_name``, ``failing_rows`` and ``status``.

    A check that cannot run has the status ``error`` and no count. The report is
    written all the same; then the run fails with the errors of those checks.
    """
    errors = {}

    def run(name: str) -> tuple[str, int | None, str]:
        try:
            rows = int(store.full_refresh(checks[name], f"check_{name}"))
        except Exception as error:
            errors[name] = error
            return name, None, "error"
        return name, rows, "fail" if rows else "pass"

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        outcomes = list(pool.map(run, checks))
    results = spark.createDataFrame(outcomes, "check_name string, failing_rows bigint, status string")
    store.full_refresh(results.coalesce(1), "quality_report")
    if errors:
        raise ExceptionGroup("checks that could not run: " + ", ".join(sorted(errors)), list(errors.values()))
    return store.read("quality_report")
