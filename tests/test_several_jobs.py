"""Jobs of several applications that use one stored warehouse at the same time."""

import os
import subprocess
import sys

import pytest

from tests.helpers import arrivals, raw_lines
from tillpoint.plans import analysis, jobs
from tillpoint.plans.analysis import reports

LINES = [
    ("1", "A", "APRON", 2, "2023-01-05 10:00", 3.0, 10, "Norway"),
    ("2", "B", "BOWL", 1, "2023-02-01 09:00", 4.0, 20, "Sweden"),
]
LATER = ("3", "C", "CUP", 1, "2023-03-01 09:00", 5.0, 30, "Sweden")

RUN = """
import sys
from pyspark.sql import SparkSession
from tillpoint.plans import jobs
folder, name = sys.argv[1:]
builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
for key, value in {"spark.sql.shuffle.partitions": 2, "spark.sql.warehouse.dir": f"{folder}/warehouse"}.items():
    builder = builder.config(key, value)
print("rows", getattr(jobs, name)(builder.getOrCreate(), folder).count())
"""


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    raw_lines(spark, LINES).write.parquet(jobs.lines_path(folder))
    return folder


@pytest.mark.parametrize("job", ["build_warehouse", "query_warehouse", "warehouse_summary", "dim_product"])
def test_a_rebuild_leaves_results_readable(spark, shop, job):
    result = getattr(jobs, job)(spark, shop)
    jobs.build_warehouse(spark, shop)
    # Rows are read only now.
    assert sorted(map(str, result.collect())) == sorted(map(str, getattr(jobs, job)(spark, shop).collect()))


def test_a_rebuild_leaves_an_analysis_its_tables(spark, shop):
    report = reports(jobs.warehouse(spark, shop))["overall_kpis"]
    jobs.build_warehouse(spark, shop)
    assert report().count() == 1


def test_an_analysis_stays_readable_after_the_next_one(spark, shop, monkeypatch):
    monkeypatch.setattr(analysis, "reports", lambda warehouse: {"days": lambda: warehouse.table("dim_date")})
    first = jobs.analysis_run(spark, shop)
    jobs.analysis_run(spark, shop)
    assert [tuple(r) for r in first.collect()] == [("days", 2)]


def test_applications_merge_batches_one_after_the_other(spark, scratch):
    raw_lines(spark, LINES).write.parquet(jobs.lines_path(scratch))
    arrivals(spark, [(1, 1, LATER)]).write.parquet(jobs.arrivals_path(scratch))
    command = [sys.executable, "-c", RUN, scratch, "incremental_invoice_load"]
    started = [subprocess.Popen(command, stdout=subprocess.PIPE, text=True, env=os.environ) for _ in range(3)]
    assert [p.communicate()[0].split() for p in started] == [["rows", "3"]] * 3
