"""Jobs over a folder of tables made up for the tests, with results worked out by hand."""

import pytest

from tests.helpers import arrivals, raw_lines, rows
from tillpoint.operators import approximate
from tillpoint.plans import jobs
from tillpoint.sources.csv_export import HEADER_NAMES

LINES = [
    ("1", "A", "MUG", 2, "2023-01-05 10:00", 5.0, 1, "Norway"),
    ("2", "B", "BOWL", 1, "2023-02-10 10:00", 20.0, 1, "Norway"),
    ("3", "A", "MUG", 1, "2023-01-20 10:00", 5.0, 2, "Sweden"),
    ("4", "B", "BOWL", 3, "2023-03-01 10:00", 20.0, 3, "Sweden"),
    ("C5", "A", "MUG", -1, "2023-03-02 10:00", 5.0, 1, "Norway"),
    ("6", "B", "BOWL", 1, "2023-03-03 10:00", 20.0, None, "Norway"),
]
EXPORT = [
    ",".join(HEADER_NAMES),
    "1,A,MUG,2,1/5/2023 10:00,5.0,1.0,Norway",  # loaded already
    "7,A,MUG,1,4/1/2023 9:00,5.0,2.0,Sweden",
    "7,A,MUG,one,4/1/2023 9:00,5.0,2.0,Sweden",
]


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("shop"))
    raw_lines(spark, LINES).write.parquet(f"{folder}/invoice_lines.parquet")
    late = ("8", "C", "CUP", 1, "2023-04-02 10:00", 2.0, 4, "Norway")
    arrivals(spark, [(1, 1, late), (2, 2, LINES[0])]).write.parquet(f"{folder}/invoice_arrivals.parquet")
    texts = [(i, "export.csv", i, t) for i, t in enumerate(EXPORT, 1)]
    schema = "line_id bigint, file_name string, line_no bigint, text string"
    spark.createDataFrame(texts, schema).write.parquet(f"{folder}/invoice_csv_lines.parquet")
    return folder


def test_builds_from_each_source(spark, shop):
    sizes = {"dim_product": 2, "dim_customer": 3, "dim_date": 6, "fact_sales": 6}
    assert dict(rows(jobs.build_warehouse(spark, shop), "table_name", "row_count")) == sizes
    assert dict(rows(jobs.warehouse_summary(spark, shop), "table_name", "row_count")) == sizes
    found = dict(rows(jobs.csv_to_warehouse(spark, shop), "table_name", "row_count"))
    assert found == {"dim_product": 1, "dim_customer": 2, "dim_date": 2, "fact_sales": 2, "bad_lines": 1}
    found = dict(rows(jobs.build_warehouse_all_sources(spark, shop), "table_name", "row_count"))
    assert found == {"dim_product": 3, "dim_customer": 4, "dim_date": 8, "fact_sales": 8, "bad_lines": 1}
    assert rows(jobs.csv_bad_lines(spark, shop), "line_no", "text") == [(4, EXPORT[3])]


def test_sql_on_the_stored_warehouse(spark, shop):
    months = [str(r.month_start) for r in jobs.query_warehouse(spark, shop).collect()]
    assert months == ["2023-01-01", "2023-02-01", "2023-03-01"]
    assert jobs.query_warehouse(spark, shop, "SELECT sum(quantity) FROM fact_sales").first()[0] == 7


def test_analysis_run_stores_every_report(spark, shop):
    found = dict(rows(jobs.analysis_run(spark, shop), "report", "row_count"))
    assert found["monthly_revenue"] == 3 and found["cohort_retention"] == 3 and found["customer_rfm_view"] == 3


def test_cohort_pivot(spark, shop):
    found = jobs.cohort_pivot(spark, shop)
    assert found.columns == ["cohort", "0", "1"]
    assert [tuple(r) for r in found.collect()] == [("2023-01", 100.0, 50.0), ("2023-03", 100.0, None)]


def test_customer_profile(spark, shop):
    found = {r.customer_id: r for r in jobs.customer_profile(spark, shop).collect()}
    assert {c: (r.home_country, r.orders) for c, r in found.items()} == {1: ("Norway", 2), 2: ("Sweden", 1), 3: ("Sweden", 1)}


def test_approximate_reports_of_few_rows_are_exact(spark, shop):
    kpis = jobs.approx_overall_kpis(spark, shop).first()
    assert (kpis.est_customers, kpis.est_products, kpis.revenue) == (3.0, 2.0, 110.0)
    active = jobs.approx_monthly_active_customers(spark, shop)
    assert rows(active, "est_active_customers", "revenue") == [(2.0, 15.0), (1.0, 20.0), (1.0, 80.0)]
    cells = rows(jobs.approx_cohort_retention(spark, shop), "month_index", "est_cohort_size", "est_retention_pct")
    assert cells == [(0, 2.0, 100.0), (1, 2.0, 50.0), (0, 1.0, 100.0)]
    assert rows(jobs.approx_top_products(spark, shop), "product", "est_revenue") == [("BOWL", 100.0), ("MUG", 15.0)]
    deciles = dict(rows(jobs.approx_customer_deciles(spark, shop), "customer_id", "decile"))
    assert deciles[3] == 1 and deciles[3] < deciles[1] < deciles[2]


def test_revenue_sample_of_all_lines_is_exact(spark, shop):
    assert jobs.sampled_revenue_by_country(spark, shop).count() <= 2
    everything = approximate.sampled_revenue_by_country(jobs.fact_sales(spark, shop), fraction=1.0)
    assert sorted(rows(everything, "country", "sampled_lines", "est_revenue")) == [("Norway", 3, 50.0), ("Sweden", 2, 65.0)]


def test_negative_lines_lower_the_estimate_of_their_product(spark):
    lines = [(1, False, 10.0), (1, False, -4.0), (2, False, 7.0), (3, False, -1.0)]
    fact = spark.createDataFrame(lines, "product_key bigint, is_cancellation boolean, revenue double")
    products = spark.createDataFrame([(1, "MUG"), (2, "BOWL"), (3, "CUP")], "product_key bigint, description string")
    found = rows(approximate.approx_top_products(fact, products), "product", "est_revenue")
    assert found == [("BOWL", 7.0), ("MUG", 6.0), ("CUP", -1.0)]


def test_segments_and_clusters_cover_every_customer(spark, shop):
    clusters = jobs.rfm_clusters(spark, shop).collect()
    assert {r.customer_id for r in clusters} == {1, 2, 3} and all(0 <= r.cluster < 4 for r in clusters)
    moved = jobs.segment_migration(spark, shop).collect()
    assert sum(r.customers for r in moved) == 4
    assert sum(r.customers for r in moved if r.segment_before is None) == 1
