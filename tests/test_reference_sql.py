"""Every report against its reference SQL, run on DuckDB over the same raw tables."""

import math
import os

import duckdb
import pytest

from tillpoint.operators import cleaning, cohorts, customers, dimensions, quality, rfm, sales
from tillpoint.plans import incremental, jobs
from tillpoint.streaming import jobs as streaming

SQL = {
    "clean_invoice_lines": cleaning.CLEAN_INVOICE_LINES_SQL,
    "cleaning_audit": cleaning.CLEANING_AUDIT_SQL,
    "clean_summary": cleaning.CLEAN_SUMMARY_SQL,
    "quality_report": quality.QUALITY_REPORT_SQL,
    "dim_product": dimensions.DIM_PRODUCT_SQL,
    "dim_customer": dimensions.DIM_CUSTOMER_SQL,
    "dim_date": dimensions.DIM_DATE_SQL,
    "fact_sales": dimensions.FACT_SALES_SQL,
    "orphan_check": dimensions.ORPHAN_CHECK_SQL,
    "warehouse_summary": dimensions.WAREHOUSE_SUMMARY_SQL,
    **sales.REFERENCE_SQL,
    **customers.REFERENCE_SQL,
    **cohorts.REFERENCE_SQL,
    **rfm.REFERENCE_SQL,
    **incremental.REFERENCE_SQL,
    **streaming.REFERENCE_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    return v


def _bag(records):
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


@pytest.fixture(scope="module")
def duck(data_root):
    sf = os.path.join(data_root, "sf0.001")
    con = duckdb.connect()
    for t in ("invoice_lines", "invoice_arrivals", "invoice_csv_lines"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf}/{t}.parquet')")
    return con, sf


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, duck, name):
    con, sf = duck
    df = getattr(jobs, name)(spark, sf)
    got = df.collect()
    expected = con.execute(SQL[name]).fetchall()
    assert [d[0] for d in con.description] == df.columns
    assert _bag(got) == _bag(expected)


def test_sorted_reports_keep_their_order(spark, duck):
    _, sf = duck
    months = [r.month_start for r in jobs.monthly_revenue(spark, sf).collect()]
    assert months == sorted(months)
    top = [r.revenue for r in jobs.top_products(spark, sf).collect()]
    assert top == sorted(top, reverse=True)
    ranks = [r.value_rank for r in jobs.customer_value_ranking_all(spark, sf).collect()]
    assert ranks == sorted(ranks)
