"""Incremental sales loads on Structured Streaming.

Sales lines arrive as files in a folder. Each line is cleaned by the same
rules as the batch silver load (:func:`ridgeline.plans.silver.clean_sales`).
Three jobs run on that stream:

* :func:`start_sales_to_silver` appends cleaned lines to a silver table
  through Spark's file sink, whose commit log gives exactly-once output.
* :func:`start_monthly_revenue` and :func:`start_customer_spending` keep
  running totals in Spark's state store and replace the changed rows of a
  stored table, one row per key, after each micro-batch.

Progress lives in the checkpoint folder, so a stopped job restarts where it
left off, neither losing nor repeating rows. Lines count however late they
arrive: the aggregates keep no watermark, so no row is ever dropped for
lateness.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridgeline.plans.silver import clean_sales
from ridgeline.sources import BRONZE, TableStore, struct
from ridgeline.streaming.upsert import upsert_into

# Names of the two tables of running totals.
MONTHLY_TABLE = "monthly_revenue"
CUSTOMER_TABLE = "customer_spending"


def sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw sales lines read as a stream of Parquet files, with the declared bronze schema.

    ``max_files_per_trigger`` caps the files per micro-batch; by default a
    batch takes every file that has arrived.
    """
    reader = spark.readStream.schema(struct(BRONZE["crm_sales_details"]))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def cleaned_sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sales lines cleaned by the silver rules; ``dwh_create_date`` is the micro-batch's time."""
    return clean_sales(sales_stream(spark, source_dir, max_files_per_trigger), F.localtimestamp())


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_sales_to_silver(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append cleaned sales lines to the Parquet table at ``table_dir``.

    With ``available_now`` the job processes what has arrived and stops;
    otherwise it runs every ``interval``.
    """
    writer = (
        cleaned_sales_stream(spark, source_dir, max_files_per_trigger)
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    return _trigger(writer, available_now, interval).start()


def monthly_revenue(cleaned: DataFrame) -> DataFrame:
    """Running revenue, quantity and line count per calendar month of dated lines."""
    return (
        cleaned.where(F.col("sls_order_dt").isNotNull())
        .groupBy(
            F.year("sls_order_dt").alias("order_year"),
            F.month("sls_order_dt").alias("order_month"),
        )
        .agg(
            F.sum("sls_sales").cast("bigint").alias("total_sales"),
            F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("order_lines"),
        )
    )


def customer_spending(cleaned: DataFrame) -> DataFrame:
    """Running spending, line count and first and last order date per customer id (NULL included)."""
    return cleaned.groupBy("sls_cust_id").agg(
        F.sum("sls_sales").cast("bigint").alias("total_spending"),
        F.count(F.lit(1)).alias("order_lines"),
        F.min("sls_order_dt").alias("first_order"),
        F.max("sls_order_dt").alias("last_order"),
    )


def _start_upsert(
    aggregate: DataFrame,
    upsert: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    available_now: bool,
    interval: str,
) -> StreamingQuery:
    writer = (
        aggregate.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(upsert)
    )
    return _trigger(writer, available_now, interval).start()


def start_monthly_revenue(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep one row per month in the table under ``table_dir`` up to date."""
    cleaned = cleaned_sales_stream(spark, source_dir, max_files_per_trigger)
    upsert = upsert_into(table_dir, MONTHLY_TABLE, ["order_year", "order_month"])
    return _start_upsert(monthly_revenue(cleaned), upsert, checkpoint_dir, available_now, interval)


def start_customer_spending(
    spark: SparkSession,
    source_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    interval: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep one row per customer id in the table under ``table_dir`` up to date."""
    cleaned = cleaned_sales_stream(spark, source_dir, max_files_per_trigger)
    upsert = upsert_into(table_dir, CUSTOMER_TABLE, ["sls_cust_id"])
    return _start_upsert(customer_spending(cleaned), upsert, checkpoint_dir, available_now, interval)


def monthly_revenue_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current rows of the monthly revenue table."""
    return TableStore(spark, table_dir).read(MONTHLY_TABLE)


def customer_spending_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current rows of the customer spending table."""
    return TableStore(spark, table_dir).read(CUSTOMER_TABLE)
