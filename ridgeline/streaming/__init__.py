"""Incremental loads on Structured Streaming."""

from ridgeline.streaming.sales import (
    cleaned_sales_stream,
    customer_spending,
    customer_spending_table,
    monthly_revenue,
    monthly_revenue_table,
    sales_stream,
    start_customer_spending,
    start_monthly_revenue,
    start_sales_to_silver,
)
from ridgeline.streaming.upsert import upsert_into

__all__ = [
    "cleaned_sales_stream",
    "customer_spending",
    "customer_spending_table",
    "monthly_revenue",
    "monthly_revenue_table",
    "sales_stream",
    "start_customer_spending",
    "start_monthly_revenue",
    "start_sales_to_silver",
    "upsert_into",
]
