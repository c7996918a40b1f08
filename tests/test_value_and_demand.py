"""Forecasts of demand and customer value, on a shop made up for the tests."""

import datetime as dt

import numpy as np
import pytest

from tillpoint.operators.cleaning import clean_after_dedup
from tillpoint.operators.customer_forecast import customer_value_forecast
from tillpoint.operators.demand import demand_forecast
from tillpoint.schemas import RAW_LINE_SCHEMA

LAST = dt.datetime(2023, 12, 30, 12)


def shop(days=600):
    """Product P9 sells ten times as fast as P0, and customer 9 buys far more often than customer 1."""
    pick, rows = np.random.default_rng(3), []
    for ago in range(days):
        day = LAST - dt.timedelta(days=ago)
        for n in range(10):
            if pick.random() < (n + 1) / 20:
                rows.append((f"{ago}-{n}", f"P{n}", f"PRODUCT {n}", 2 * (n + 1), day, 2.0, n or None, "Norway"))
    # Returns, lines without a code and null prices are part of any shop.
    rows += [("C1", "P9", "PRODUCT 9", -500, LAST, 2.0, 9, "Norway"), ("x", None, "GIFT", 1, LAST, None, 9, None)]
    return rows


def cleaned(spark, rows):
    return clean_after_dedup(spark.createDataFrame(rows, RAW_LINE_SCHEMA))


@pytest.fixture(scope="module")
def lines(spark):
    return cleaned(spark, shop()).cache()


def before(rows, days):
    """The same lines without the sales of the last ``days``, but for one return that keeps the last day."""
    start = LAST - dt.timedelta(days=days - 1)
    return [r for r in rows if r[4].date() < start.date() or r[0].startswith("C")]


def test_demand_follows_sales_and_stock_covers_them(lines):
    found = demand_forecast(lines).collect()
    snapshot = dt.date(2023, 12, 31)
    assert {r.as_of for r in found} == {snapshot, snapshot - dt.timedelta(days=28)}
    assert len(found) == 20 and all(0 <= r.units <= r.stock_level for r in found)
    past = {r.stock_code: r for r in found if r.as_of != snapshot}
    sold = {r.stock_code: r.units for r in lines.where("NOT is_cancellation AND stock_code IS NOT NULL AND to_date(invoice_date) >= '2023-12-03'").groupBy("stock_code").agg({"quantity": "sum"}).toDF("stock_code", "units").collect()}
    assert {c: r.actual_units for c, r in past.items()} == {c: sold.get(c, 0) for c in past}
    assert all(r.actual_units is None for r in found if r.as_of == snapshot)
    # P9 sells 20 units on every second day.
    assert 180 < past["P9"].units < 400 and past["P0"].units < 20


def test_value_follows_purchases(lines):
    found = customer_value_forecast(lines).collect()
    past = {r.customer_id: r for r in found if r.actual_days is not None}
    assert len(found) == 18 and set(past) == set(range(1, 10))
    own = lines.where("customer_id = 9 AND NOT is_cancellation AND to_date(invoice_date) >= '2023-10-02'")
    assert past[9].actual_days == own.selectExpr("to_date(invoice_date)").distinct().count()
    assert past[9].actual_revenue == pytest.approx(own.selectExpr("sum(revenue)").first()[0])
    assert past[9].purchase_days == pytest.approx(45, rel=0.3) and past[9].revenue == pytest.approx(45 * 40, rel=0.4)
    assert sum(r.purchase_days for r in past.values()) == pytest.approx(sum(r.actual_days for r in past.values()), rel=0.3)


@pytest.mark.parametrize(("forecast", "days", "columns"), [(demand_forecast, 28, ("stock_code", "units", "stock_level")), (customer_value_forecast, 90, ("customer_id", "purchase_days", "revenue"))])
def test_backtests_dont_see_later_lines(spark, lines, forecast, days, columns):
    start = dt.date(2023, 12, 31) - dt.timedelta(days=days)
    values = lambda rows: {r[columns[0]]: pytest.approx((r[columns[1]], r[columns[2]]), rel=1e-6) for r in rows}
    whole = forecast(lines).where(f"as_of = '{start}'").collect()
    known = forecast(cleaned(spark, before(shop(), days))).where(f"as_of = '{start}'").collect()
    assert {r[columns[0]]: (r[columns[1]], r[columns[2]]) for r in known} == values(whole)


@pytest.mark.parametrize("forecast", [demand_forecast, customer_value_forecast])
def test_short_histories_and_empty_tables(spark, forecast):
    assert forecast(cleaned(spark, [])).count() == 0
    one = forecast(cleaned(spark, [("1", "A", "APRON", 3, LAST, 2.0, 5, "Norway")])).collect()
    assert len(one) == 1 and one[0][2] >= 0 and one[0][3] >= 0
