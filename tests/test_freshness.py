"""Changed inputs are seen, and malformed extracts fail however little of them is read."""

import glob
import shutil

import pytest

from ridgeline import jobs
from ridgeline.sources import BRONZE_TABLES
from tests.conftest import data_dir


def test_reports_see_a_replaced_sales_file_within_one_session(spark, scratch):
    for name in BRONZE_TABLES:
        shutil.copyfile(f"{data_dir('sf0.001')}/{name}.parquet", f"{scratch}/{name}.parquet")
    lines = jobs.fact_sales(spark, scratch).count()
    fewer = spark.read.parquet(f"{scratch}/crm_sales_details.parquet").limit(100)
    fewer.coalesce(1).write.parquet(f"{scratch}/new")
    (part,) = glob.glob(f"{scratch}/new/part-*.parquet")
    shutil.copyfile(part, f"{scratch}/crm_sales_details.parquet")
    spark.catalog.clearCache()
    assert lines > jobs.fact_sales(spark, scratch).count() >= 100


# Made-up lines: one field short, and a quantity that is no number.
@pytest.mark.parametrize("line", ["SO1,P1,1,20200101", "SO1,P1,1,20200101,20200102,20200103,10,many,10"])
@pytest.mark.parametrize("use", [lambda df: df.count(), lambda df: df.select("sls_ord_num").collect()])
def test_a_malformed_line_fails_the_ingest_whatever_is_read(spark, scratch, line, use):
    header = "sls_ord_num,sls_prd_key,sls_cust_id,sls_order_dt,sls_ship_dt,sls_due_dt,sls_sales,sls_quantity,sls_price"
    good = "SO0,P1,1,20200101,20200102,20200103,10,1,10"
    with open(f"{scratch}/sales.csv", "w") as f:
        f.write("\n".join([header, good, line]))
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ"):
        use(jobs.csv_ingest(spark, f"{scratch}/sales.csv"))


def test_a_silver_job_returns_its_stored_table(spark):
    rows = jobs.silver_categories(spark, data_dir("sf0.001"))
    assert rows.inputFiles() and rows.count() == 39
