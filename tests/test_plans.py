"""Physical plans: filters reach the scan, no Python in report plans, no wide single task."""

import os

from tillpoint.plans import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_sales_filter_is_pushed_to_the_fact_scan(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    plan = _plan(jobs.monthly_revenue(spark, sf))
    assert "PushedFilters" in plan and "is_cancellation" in plan
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "ReadSchema: struct<invoice_no:string,invoice_date:timestamp_ntz,customer_id:bigint,revenue:double" in scan
    assert "sales_key" not in scan and "quantity" not in scan


def test_reports_run_without_python_workers(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for name in ("overall_kpis", "top_products", "customer_value_ranking_all", "rfm_segments", "cohort_retention"):
        plan = _plan(getattr(jobs, name)(spark, sf))
        assert "PythonUDF" not in plan and "EvalPython" not in plan, name


def test_views_are_open_with_the_warehouse_and_start_no_scoring(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    jobs.overall_kpis(spark, sf)
    plan = _plan(spark.table("customer_rfm_view"))
    assert "FileScan" in plan and "Exchange" not in plan and "Window" not in plan
    assert spark.sql("SELECT count(*) FROM monthly_kpi_view").first()[0] == 24
    assert spark.table("product_performance_view").count() == jobs.dim_product(spark, sf).count()
    scores = spark.table("customer_rfm_view").groupBy("r_score").count().collect()
    sizes = [r["count"] for r in scores]
    assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
