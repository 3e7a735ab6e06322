"""Declared schemas of the three warehouse layers, as Spark DDL strings.

Schemas are fixed, never inferred. Integer measures are widened to ``bigint``
from silver on, so sums and products cannot overflow.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

BRONZE = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date"
    ),
    "crm_prd_info": (
        "prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
        "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz"
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
        "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int"
    ),
    "erp_cust_az12": "cid string, bdate date, gen string",
    "erp_loc_a101": "cid string, cntry string",
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string",
}

_STAMP = ", dwh_create_date timestamp_ntz"

SILVER = {
    "crm_cust_info": (
        "cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date" + _STAMP
    ),
    "crm_prd_info": (
        "prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost bigint, "
        "prd_line string, prd_start_dt date, prd_end_dt date" + _STAMP
    ),
    "crm_sales_details": (
        "sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales bigint, sls_quantity bigint, "
        "sls_price bigint" + _STAMP
    ),
    "erp_cust_az12": "cid string, bdate date, gen string" + _STAMP,
    "erp_loc_a101": "cid string, cntry string" + _STAMP,
    "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string" + _STAMP,
}

GOLD = {
    "dim_customers": (
        "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
        "last_name string, country string, marital_status string, gender string, "
        "birthdate date, create_date date"
    ),
    "dim_products": (
        "product_key bigint, product_id bigint, product_number string, product_name string, "
        "category_id string, category string, subcategory string, maintenance string, "
        "cost bigint, product_line string, start_date date"
    ),
    "fact_sales": (
        "order_number string, product_key bigint, customer_key bigint, order_date date, "
        "shipping_date date, due_date date, sales_amount bigint, quantity bigint, price bigint"
    ),
}

# Bronze table names in load order: CRM first, then ERP.
BRONZE_TABLES = tuple(BRONZE)
GOLD_TABLES = tuple(GOLD)


def struct(ddl: str) -> StructType:
    """A ``StructType`` from a DDL column list."""
    return StructType.fromDDL(ddl)
