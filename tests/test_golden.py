"""An eleven-line dirty export with results worked out by hand (made-up data)."""

import pytest
from pyspark.sql import functions as F

from tillpoint.operators import cleaning, cohorts, customers, dimensions, quality, rfm, sales, views
from tillpoint.plans.build import star_schema
from tillpoint.sources.csv_export import read_transactions_csv

GOLDEN = """InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country
1001,A1,RED MUG,2,1/31/2011 8:26,2.50,1,Sweden
1001,A1,RED MUG,2,1/31/2011 8:26,2.50,1,Sweden
1001, a1 , red mug ,2,1/31/2011 8:26,2.50,1, Sweden
1002,B2,"CAFÉ 7"" SIGN, TIN",1,2/1/2011 9:05,10.00,1,Norway
1003,A1,MUG DAMAGED,4,2/6/2011 12:00,2.50,,Norway
1004,B2,,5,2/7/2011 10:00,0.00,,Norway
1005,A1,RED MUG,-3,2/7/2011 10:30,0.00,2,Norway
1006,A1,RED MUG,8,1/31/2011 15:00,2.50,2,Norway
1007,A1,RED MUG,1,4/2/2011 15:30,2.50,2,Norway
C1008,A1,RED MUG,-2,4/4/2011 11:00,2.50,3,Sweden
C1008,B2,"CAFÉ 7"" SIGN, TIN",-1,4/4/2011 11:00,0.00,3,Sweden
"""
SIGN = 'CAFÉ 7" SIGN, TIN'


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("golden")
    (folder / "export.csv").write_bytes(GOLDEN.encode("iso-8859-1"))
    parsed = read_transactions_csv(spark, str(folder))
    raw = parsed.lines.select(*[c for c in parsed.lines.columns if c not in ("file_name", "line_no")])
    tables = star_schema(cleaning.clean_invoice_lines(raw))
    return {"raw": raw, "bad": parsed.bad_lines, **tables}


def test_csv_reads_every_line(golden):
    assert golden["raw"].count() == 11
    assert golden["bad"].count() == 0
    assert golden["raw"].where(F.col("description") == SIGN).count() == 2


def test_quality_report(golden):
    got = dict((r["metric"], r["value"]) for r in quality.quality_report(golden["raw"]).collect())
    assert [got[m] for m in quality.QUALITY_METRICS] == [11, 2, 1, 1, 3, 3, 2, 3, 3, 3]


def test_cleaning_audit(golden):
    got = [(r.step, r.rows_removed, r.rows_left) for r in cleaning.cleaning_audit(golden["raw"]).collect()]
    assert got == [
        ("drop_duplicates", 1, 10),
        ("drop_missing_description", 1, 9),
        ("drop_non_transactions", 1, 8),
    ]


def test_clean_summary(golden):
    r = cleaning.clean_summary(cleaning.clean_invoice_lines(golden["raw"])).first()
    assert (str(r.first_ts), str(r.last_ts), r.revenue, r.missing_customer_pct) == (
        "2011-01-31 08:26:00",
        "2011-04-04 11:00:00",
        48.0,
        12.5,
    )


def test_dimensions(golden):
    assert sorted(tuple(r) for r in golden["dim_product"].collect()) == [(1, "A1", "RED MUG"), (2, "B2", SIGN)]
    assert sorted(tuple(r) for r in golden["dim_customer"].collect()) == [
        (1, 1, "Sweden"),
        (2, 2, "Norway"),
        (3, 3, "Sweden"),
    ]
    days = sorted((r.date_key, r.day_of_week) for r in golden["dim_date"].collect())
    assert days == [(20110131, 1), (20110201, 2), (20110206, 0), (20110402, 6), (20110404, 1)]


def test_fact_keys_are_gap_free_in_time_order(golden):
    fact = golden["fact_sales"].orderBy("sales_key").collect()
    assert [r.sales_key for r in fact] == list(range(1, 9))
    times = [(r.invoice_date, r.invoice_no) for r in fact]
    assert times == sorted(times)


def test_overall_kpis(golden):
    assert tuple(sales.overall_kpis(golden["fact_sales"]).first()) == (6, 3, 2, 48.0, 7.92, 25.0)


def test_monthly_revenue(golden):
    got = [(r.month_start.month, r.revenue, r.orders, r.active_customers) for r in sales.monthly_revenue(golden["fact_sales"]).collect()]
    assert got == [(1, 30.0, 2, 2), (2, 20.0, 2, 1), (4, 3.0, 1, 1)]


def test_top_products(golden):
    got = [tuple(r) for r in sales.top_products(golden["fact_sales"], golden["dim_product"]).collect()]
    assert got == [("RED MUG", 17, 43.0, 2), (SIGN, 1, 10.0, 1)]


def test_revenue_by_country(golden):
    got = [tuple(r) for r in sales.revenue_by_country(golden["fact_sales"]).collect()]
    assert got == [("Norway", 2, 4, 43.0, 80.95), ("Sweden", 1, 1, 10.0, 19.05)]


def test_revenue_by_hour_and_weekday(golden):
    assert [tuple(r) for r in sales.revenue_by_hour(golden["fact_sales"]).collect()] == [
        (8, 1, 10.0),
        (9, 1, 10.0),
        (12, 1, 10.0),
        (15, 2, 23.0),
    ]
    assert [tuple(r) for r in sales.revenue_by_weekday(golden["fact_sales"]).collect()] == [
        ("Sunday", 0, 10.0),
        ("Monday", 1, 30.0),
        ("Tuesday", 2, 10.0),
        ("Saturday", 6, 3.0),
    ]


def test_product_return_rates(golden):
    got = sales.product_return_rates(golden["fact_sales"], golden["dim_product"], sold_over=0).collect()
    assert [(r["product"], r.units_sold, r.units_returned, r.return_rate_pct, r.gross_revenue) for r in got] == [
        (SIGN, 1, 1, 100.0, 10.0),
        ("RED MUG", 17, 2, 11.8, 43.0),
    ]


def test_customer_value_ranking(golden):
    got = [tuple(r) for r in customers.customer_value_ranking(golden["fact_sales"]).collect()]
    assert got == [
        (1, 2, "Norway", 2, 22.5, 1, 52.941),
        (2, 1, "Norway", 1, 10.0, 2, 23.529),
        (2, 1, "Sweden", 1, 10.0, 3, 23.529),
    ]
    every = [tuple(r) for r in customers.customer_value_ranking_all(golden["fact_sales"]).collect()]
    assert every == got


def test_month_over_month(golden):
    got = [tuple(r)[1:] for r in sales.month_over_month(golden["fact_sales"]).collect()]
    assert got == [
        (30.0, None, None, None, 30.0),
        (20.0, 30.0, -10.0, -33.3, 50.0),
        (3.0, 20.0, -18.0, -87.5, 53.0),
    ]


def test_cohort_retention(golden):
    got = [tuple(r)[1:] for r in cohorts.cohort_retention(golden["fact_sales"]).collect()]
    assert got == [(2, 0, 2, 100.0), (2, 1, 1, 50.0), (2, 3, 1, 50.0)]


def test_rfm_metrics(golden):
    got = sorted(tuple(r) for r in rfm.rfm_metrics(golden["fact_sales"]).collect())
    assert got == [(1, 63, 2, 20.0), (2, 3, 2, 22.5)]


def test_product_performance_view(golden):
    got = sorted(tuple(r)[1:] for r in views.product_performance_view(golden["fact_sales"], golden["dim_product"]).collect())
    assert got == [("A1", "RED MUG", 17, 2, 42.5, 3), ("B2", SIGN, 1, 1, 10.0, 2)]


def test_orphans_and_star_counts(golden):
    assert quality.orphan_check(golden["fact_sales"]).first().orphan_rows == 0
    assert golden["fact_sales"].count() == 8


def test_top_products_per_country(golden):
    got = [tuple(r) for r in sales.top_products_per_country(golden["fact_sales"], golden["dim_product"]).collect()]
    assert got == [("Norway", "RED MUG", 33.0, 1), ("Norway", SIGN, 10.0, 2), ("Sweden", "RED MUG", 10.0, 1)]


def test_dimension_helpers_exist():
    assert callable(dimensions.most_frequent_value)
