"""The command-line entry runs a job and writes its result."""

import os

import pytest

from ridgeline.__main__ import available_jobs, main
from tests.conftest import data_dir


def test_cli_writes_a_report(spark, scratch):
    out = os.path.join(scratch, "revenue")
    assert main(["revenue_by_category", data_dir("sf0.001"), "--output", out]) == 0
    rows = spark.read.parquet(out).collect()
    assert rows and set(rows[0].asDict()) == {"category", "total_revenue"}


def test_cli_lists_loads_and_reports():
    names = set(available_jobs())
    assert {"warehouse_refresh", "load_bronze", "csv_ingest", "kpi_report", "quality_report"} <= names
    assert "star" not in names



def test_cli_asks_where_the_result_goes(capsys):
    with pytest.raises(SystemExit):
        main(["revenue_by_category", "extracts"])
    assert "--output --show" in capsys.readouterr().err
