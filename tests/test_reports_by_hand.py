"""Reports over eight lines, with every figure worked out by hand."""

import datetime as dt

import pytest

from tests.helpers import raw_lines
from tillpoint.operators import cohorts, customers, sales
from tillpoint.operators.cleaning import clean_invoice_lines
from tillpoint.plans.build import star_schema

LINES = [
    ("1", "A", "MUG", 400, "2023-01-02 09:15", 1.0, 10, "Norway"),  # a Monday
    ("1", "B", "BOWL", 3, "2023-01-02 09:15", 0.335, 10, "Norway"),
    ("2", "A", "MUG", 200, "2023-01-02 18:00", 1.0, 10, "Sweden"),
    ("3", "B", "BOWL", 1, "2023-01-12 09:30", 50.0, 10, "Norway"),
    ("4", "A", "MUG", 100, "2023-03-05 09:00", 2.0, 20, None),
    ("5", "B", "BOWL", 1, "2023-03-06 10:00", 48.995, None, "Sweden"),
    ("C6", "A", "MUG", -35, "2023-03-07 10:00", 1.0, 10, "Norway"),
    ("7", "B", "BOWL", 2, "2023-04-01 10:00", 10.0, 10, "Norway"),
]
JAN, MAR, APR = (dt.date(2023, m, 1) for m in (1, 3, 4))
FIRST, SECOND, SUNDAY = dt.date(2023, 1, 2), dt.date(2023, 1, 12), dt.date(2023, 3, 5)


@pytest.fixture(scope="module")
def shop(spark):
    tables = star_schema(clean_invoice_lines(raw_lines(spark, LINES)))
    return tables["fact_sales"].cache(), tables["dim_product"].cache()


def at(day, hour, minute=0):
    return dt.datetime.combine(day, dt.time(hour, minute))


# Half a cent goes up: 471.005 is 471.01 and 248.995 is 249.
OF_FACTS = {
    customers.customer_value: {
        (10, "Norway", 3, 471.01, 117.75, at(FIRST, 9, 15), at(APR, 10)),
        (10, "Sweden", 1, 200.0, 200.0, at(FIRST, 18), at(FIRST, 18)),
        (20, None, 1, 200.0, 200.0, at(SUNDAY, 9), at(SUNDAY, 9)),
    },
    customers.top_decile_revenue_share: {(1, 471.01, 871.01, 54.1)},
    customers.purchase_gaps: {(10, FIRST, None, None), (10, SECOND, FIRST, 10), (10, APR, SECOND, 79), (20, SUNDAY, None, None)},
    customers.purchase_intervals_all: {(10, 2, 3, 44.5, 10, 79)},
    cohorts.customer_cohorts: {(10, JAN, JAN), (10, JAN, APR), (20, MAR, MAR)},
    sales.avg_order_value_by_country: {
        ("Norway", 3, 1, 471.01, 157.0, 51.2),
        ("Sweden", 2, 1, 249.0, 124.5, 27.06),
        (None, 1, 1, 200.0, 200.0, 21.74),
    },
    sales.country_monthly_revenue: {
        ("Norway", JAN, 451.01, 2, 1),
        ("Norway", APR, 20.0, 1, 1),
        ("Sweden", JAN, 200.0, 1, 1),
        ("Sweden", MAR, 49.0, 1, 0),
        (None, MAR, 200.0, 1, 1),
    },
    sales.cancellation_rate_by_country: {
        ("Norway", 5, 1, 20.0, 35.0, 471.01),
        ("Sweden", 2, 0, 0.0, 0.0, 249.0),
        (None, 1, 0, 0.0, 0.0, 200.0),
    },
    sales.weekday_hour_revenue: {
        (0, 9, 1, 200.0),
        (1, 9, 1, 401.0),
        (1, 10, 1, 49.0),
        (1, 18, 1, 200.0),
        (4, 9, 1, 50.0),
        (6, 10, 1, 20.0),
    },
    sales.monthly_kpis_with_growth: {
        (JAN, 3, 1, 651.0, 217.0, None, None, 651.0),
        (MAR, 2, 1, 249.0, 124.5, 651.0, -61.8, 900.0),
        (APR, 1, 1, 20.0, 20.0, 249.0, -92.0, 920.0),
    },
}
OF_PRODUCTS = {
    sales.top_products_all: {("MUG", 700, 800.0, 2, 1), ("BOWL", 7, 120.0, 1, 2)},
    sales.product_return_rates: {(1, "MUG", 700, 35, 5.0, 800.0)},
    sales.product_scorecard: {(1, "A", "MUG", 700, 35, 5.0, 800.0, 2, 1), (2, "B", "BOWL", 7, 0, 0.0, 120.0, 1, 2)},
}


def found(report):
    rows = [tuple(r) for r in report.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("report", OF_FACTS, ids=lambda f: f.__name__)
def test_reports_of_sales(shop, report):
    assert found(report(shop[0])) == OF_FACTS[report]


@pytest.mark.parametrize("report", OF_PRODUCTS, ids=lambda f: f.__name__)
def test_reports_of_products(shop, report):
    assert found(report(*shop)) == OF_PRODUCTS[report]


def test_top_markets_come_in_order(shop):
    assert [r.country for r in sales.top_markets(shop[0]).collect()] == ["Norway", "Sweden", None]
