"""Reference SQL: each query restated in plain SQL over the six bronze tables.

The statements are written for DuckDB, with the bronze tables registered as
views under their own names. They restate the queries declaratively, with no
shared code, so comparing the two results checks the DataFrame implementations.
``{as_of}`` and ``{load_time}`` are placeholders for SQL literals.
"""

from __future__ import annotations

from collections.abc import Sequence
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Reports written by the batch reporting run, in run order.
REPORT_QUERIES = (
    "kpi_report",
    "customers_by_country",
    "customers_by_gender",
    "products_by_category",
    "avg_cost_by_category",
    "revenue_by_category",
    "revenue_by_customer",
    "items_by_country",
    "top_products",
    "ranked_products",
    "bottom_products",
    "top_customers",
    "fewest_order_customers",
    "monthly_sales",
    "running_sales",
    "yearly_product_performance",
    "category_share",
    "cost_segments",
    "customer_lifespan",
    "customer_segments",
)

# Checks of the quality suite, in report order.
QUALITY_CHECKS = (
    "dq_primary_keys",
    "dq_gold_unique_keys",
    "dq_whitespace",
    "dq_negative_costs",
    "dq_date_order",
    "dq_invalid_int_dates",
    "dq_amount_consistency",
    "dq_birthdate_range",
    "dq_orphans",
    "dq_star_integrity",
)


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))


def _body(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text().strip()


def _counts(names: Sequence[str], label: str, status: bool = False) -> str:
    rows = []
    for i, name in enumerate(names):
        n = f"(SELECT count(*) FROM ({_body(name)}) q{i})"
        extra = f", CASE WHEN {n} = 0 THEN 'pass' ELSE 'fail' END AS status" if status else ""
        rows.append(f"SELECT '{name}' AS {label}, {n} AS {'failing_rows' if status else 'row_count'}{extra}")
    return "\nUNION ALL\n".join(rows)


def available() -> list[str]:
    """Names of the queries with reference SQL."""
    names = sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "star")
    return names + ["gold_reports_refresh", "quality_report"]


def reference_sql(
    name: str,
    as_of: str = "current_date",
    load_time: str = "CAST(date_trunc('second', current_timestamp) AS TIMESTAMP)",
) -> str:
    """The reference statement of query ``name``, with the silver and gold CTEs in front."""
    if name == "gold_reports_refresh":
        body = _counts(REPORT_QUERIES, "report_name")
    elif name == "quality_report":
        body = _counts(QUALITY_CHECKS, "check_name", status=True)
    else:
        body = _body(name)
    return with_star(body, as_of, load_time)


def with_star(
    body: str,
    as_of: str = "current_date",
    load_time: str = "CAST(date_trunc('second', current_timestamp) AS TIMESTAMP)",
) -> str:
    """``body`` with the silver and gold CTEs in front and the placeholders filled in."""
    star = _strip_comments((SQL_DIR / "star.sql").read_text())
    return f"WITH {star}\n{body}".replace("{as_of}", as_of).replace("{load_time}", load_time)
