"""Gold layer: the star schema.

Two dimensions numbered with dense surrogate keys, and a fact with one row per
cleaned sales line. Text keys match ignoring letter case and trailing spaces,
as the source systems compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridgeline.functions import match_key, source_precedence
from ridgeline.operators import current_versions, dense_surrogate_key

CUSTOMER_COLUMNS = [
    "customer_id",
    "customer_number",
    "first_name",
    "last_name",
    "country",
    "marital_status",
    "gender",
    "birthdate",
    "create_date",
]

PRODUCT_COLUMNS = [
    "product_id",
    "product_number",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
    "start_date",
]


def dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension from the silver CRM customers and ERP tables.

    Customers without an id are dropped. Birthdate and country come from the
    ERP rows whose number matches; a number listed twice in an ERP table gives
    two rows. Gender is the CRM value unless unknown, then the ERP value.
    ``customer_key`` numbers the rows by customer id, then by the other columns.
    """
    c = customers.where(F.col("cst_id").isNotNull()).withColumn("_k", match_key("cst_key"))
    d = demographics.select(match_key("cid").alias("_k"), "bdate", "gen")
    loc = locations.select(match_key("cid").alias("_k"), "cntry")
    # All three sides are keyed on the same normalised number, so the second
    # join reuses the first one's partitioning.
    joined = c.join(d, "_k", "left").join(loc, "_k", "left")
    dim = joined.select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_marital_status").alias("marital_status"),
        source_precedence("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )
    return dense_surrogate_key(dim, CUSTOMER_COLUMNS, "customer_key")


def dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions with their category.

    A category code without a lookup row gives NULL category, subcategory and
    maintenance. ``product_key`` numbers the rows by start date, product
    number and product id.
    """
    p = current_versions(products, "prd_end_dt").withColumn("_k", match_key("cat_id"))
    c = categories.select(match_key("id").alias("_k"), "cat", "subcat", "maintenance")
    joined = p.join(c, "_k", "left")
    dim = joined.select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        "maintenance",
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    return dense_surrogate_key(dim, ["start_date", "product_number", "product_id"], "product_key")


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Sales fact: every cleaned sales line with surrogate keys for product and customer.

    Unmatched lines stay, with a NULL key. Only current product versions are
    joined, whatever the order date. Spark knows the sizes of the stored
    dimensions and broadcasts a small one; adaptive execution splits the
    partition of a customer holding a large share of the lines.
    """
    s = sales.withColumn("_pk", match_key("sls_prd_key"))
    p = products.select(match_key("product_number").alias("_pk"), "product_key")
    c = customers.select(F.col("customer_id").alias("_ck"), "customer_key")
    joined = s.join(p, "_pk", "left").join(c, F.col("sls_cust_id") == F.col("_ck"), "left")
    return joined.select(
        F.col("sls_ord_num").alias("order_number"),
        "product_key",
        "customer_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
    )
