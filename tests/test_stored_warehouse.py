"""What a build leaves behind, and when reports build anew."""

import os

from tests.helpers import raw_lines, rows
from tillpoint.plans import jobs

LINES = [
    ("1", "A", "APRON", 2, "2023-01-05 10:00", 3.0, 10, "Norway"),
    ("2", "B", "BOWL", 1, "2023-02-01 09:00", 4.0, 20, "Sweden"),
]


def test_a_build_replaces_the_last_one_and_summaries_only_open_it(spark, scratch):
    path = jobs.lines_path(scratch)
    raw_lines(spark, LINES[:1]).write.parquet(path)
    first = dict(rows(jobs.build_warehouse(spark, scratch), "table_name", "row_count"))
    stored = sorted(os.listdir(jobs.warehouse(spark, scratch).path.removeprefix("file:")))
    raw_lines(spark, LINES).write.mode("overwrite").parquet(path)
    assert dict(rows(jobs.warehouse_summary(spark, scratch), "table_name", "row_count")) == first
    assert first["fact_sales"] == 1
    # A report sees the new lines; the folder still holds one build and nothing else.
    assert jobs.monthly_revenue(spark, scratch).count() == 2
    assert dict(rows(jobs.warehouse_summary(spark, scratch), "table_name", "row_count"))["fact_sales"] == 2
    now = sorted(os.listdir(jobs.warehouse(spark, scratch).path.removeprefix("file:")))
    assert now == stored == ["customer_scores", "dim_customer", "dim_date", "dim_product", "fact_sales", "source"]
