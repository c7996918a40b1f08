"""Customers over time, against plain versions, on a shop made up for the tests."""

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest

from tillpoint.operators import customers, forecasts, rfm
from tillpoint.operators.cleaning import clean_after_dedup
from tillpoint.operators.customer_history import customer_profile_history
from tillpoint.schemas import RAW_LINE_SCHEMA

START = dt.datetime(2023, 1, 5, 9)


@pytest.fixture(scope="module")
def lines(spark):
    """Three hundred random lines over ten months, with returns, missing values and ties."""
    pick = np.random.default_rng(2)
    rows = []
    for n in range(300):
        day = START + dt.timedelta(days=int(pick.integers(0, 300)), hours=int(pick.integers(0, 2)))
        back = pick.random() < 0.3
        customer = None if pick.random() < 0.05 else int(pick.integers(1, 9))
        code = None if pick.random() < 0.05 else "ABC"[pick.integers(0, 3)]
        country = [None, "Norway", "Sweden"][pick.integers(0, 3)]
        units = int(pick.integers(0, 6)) * (-1 if back else 1)
        price = None if pick.random() < 0.03 else float(pick.integers(1, 9))
        rows.append((f"{'C' * back}{n // 2}", code, f"{code} {pick.integers(0, 2)}", units, day, price, customer, country))
    rows.append(("C900", "A", "A 0", -1, START + dt.timedelta(days=340), 1.0, None, None))
    return clean_after_dedup(spark.createDataFrame(rows, RAW_LINE_SCHEMA).repartition(3)).cache()


def months_until(first, last):
    while first <= last:
        yield first
        first = (first + dt.timedelta(days=32)).replace(day=1)


def test_history_equals_segments_of_the_lines_known_then(lines):
    rows = lines.collect()
    sales = [r for r in rows if not r.is_cancellation and r.customer_id]
    last = max(r.invoice_date for r in rows).date().replace(day=1)
    found = {(r.customer_id, r.month_start): r for r in customer_profile_history(lines).collect()}
    expected = set()
    for customer in {r.customer_id for r in sales}:
        first = min(r.invoice_date for r in sales if r.customer_id == customer).date().replace(day=1)
        expected |= {(customer, m) for m in months_until(first, last)}
    assert set(found) == expected
    for (customer, month), r in found.items():
        own = [s for s in sales if s.customer_id == customer and s.invoice_date.date().replace(day=1) == month]
        assert r.orders == len({s.invoice_no for s in own})
        assert r.revenue == pytest.approx(sum(s.revenue or 0 for s in own))
    for month in (dt.date(2023, 3, 1), dt.date(2023, 7, 1), last):
        after = (month + dt.timedelta(days=32)).replace(day=1)
        known = {r.customer_id: r for r in rfm.rfm_segments(lines.where(f"invoice_date < '{after}'")).collect()}
        for (customer, m), r in found.items():
            if m == month:
                s = known.get(customer)
                assert (r.r_score, r.f_score, r.m_score, r.segment) == ((s.r_score, s.f_score, s.m_score, s.segment) if s else (None,) * 4)


def test_curve_counts_waiting_customers(lines):
    rows = lines.collect()
    latest = max(r.invoice_date for r in rows).date()
    days = defaultdict(set)
    for r in rows:
        if r.customer_id and not r.is_cancellation:
            days[r.customer_id].add(r.invoice_date.date())
    waits = defaultdict(list)
    for own in map(sorted, days.values()):
        for n, day in enumerate(own):
            back = n + 1 < len(own)
            waits[n + 1].append((((own[n + 1] if back else latest) - day).days, back))
    expected = {}
    for n, some in waits.items():
        share = 1.0
        for d in sorted({d for d, back in some if back}):
            waiting, returned = sum(x >= d for x, _ in some), sum(x == d and back for x, back in some)
            share *= 1 - returned / waiting
            expected[n, d] = (waiting, returned, pytest.approx(share))
    assert {(r.purchase_no, r.days): (r.waiting, r.returned, r.share_waiting) for r in customers.repurchase_curve(lines).collect()} == expected


def test_forecast_ignores_later_lines_and_ranks_regular_customers_higher(spark):
    pick = np.random.default_rng(7)
    rows = []
    for customer in range(1, 121):
        gap, day = (12, 40, 150)[customer % 3], int(pick.integers(0, 100))
        while day < 400:
            rows.append((f"{customer}-{day}", "A", "X", 1, START + dt.timedelta(days=day), 2.0, customer, "Norway"))
            day += int(gap * pick.uniform(0.6, 1.4)) + 1
    rows.append(("C1", "A", "X", -1, START + dt.timedelta(days=400), 2.0, None, None))
    lines = clean_after_dedup(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    found = forecasts.repurchase_forecast(lines).collect()
    snapshot = START.date() + dt.timedelta(days=401)
    back = snapshot - dt.timedelta(days=30)
    assert {r.as_of for r in found} == {snapshot, back} and all(0 <= r.probability <= 1 for r in found)
    assert all((r.returned is None) == (r.as_of == snapshot) for r in found)
    yes, no = ([r.probability for r in found if r.as_of == back and r.returned is x] for x in (True, False))
    assert np.mean([(a > b) + (a == b) / 2 for a in yes for b in no]) >= 0.65
    # The same snapshot with other purchases after the backtest's start.
    fewer = lines.where(f"invoice_date < '{back}' OR customer_id IS NULL")
    again = {r.customer_id: r.probability for r in forecasts.repurchase_forecast(fewer).collect() if r.as_of == back}
    assert again == {r.customer_id: pytest.approx(r.probability) for r in found if r.as_of == back}
