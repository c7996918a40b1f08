"""Offers against a plain walk through the ranking, on a shop made up for the tests."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from tillpoint.operators import recommendations
from tillpoint.operators.cleaning import clean_after_dedup
from tillpoint.schemas import RAW_LINE_SCHEMA

SNAPSHOT = dt.date(2023, 12, 31)
BACKTEST = dt.date(2023, 12, 1)


def shop():
    """Low product numbers sell best; Swedes also like the highest ones. Customer 1 has bought nearly everything."""
    pick, rows = np.random.default_rng(5), []

    def line(no, code, day, customer, country):
        rows.append((no, code, "GIFT", 1, dt.datetime.combine(day, dt.time(12)), 2.0, customer, country))

    for n in range(900):
        customer = int(pick.integers(1, 40))
        country = "Sweden" if customer % 3 == 0 else "Iceland" if customer == 7 else "Norway"
        code = min(int(pick.exponential(6)), 24)
        code = 24 - code if country == "Sweden" and n % 2 else code
        line(str(n), f"P{code:02}", SNAPSHOT - dt.timedelta(days=int(pick.integers(1, 200))), customer, country)
    for code in range(22):
        line(f"all{code}", f"P{code:02}", BACKTEST - dt.timedelta(days=9), 1, "Norway")
    line("new", "P99", SNAPSHOT - dt.timedelta(days=2), 2, None)
    line("unnamed", None, SNAPSHOT - dt.timedelta(days=1), 3, "Norway")
    line("C1", "P98", SNAPSHOT - dt.timedelta(days=1), 3, "Norway")
    line("anonymous", "P97", BACKTEST - dt.timedelta(days=5), None, "Norway")
    return rows


def walked(rows, as_of):
    """{customer: products} by going through each market's ranking."""
    bought, countries = defaultdict(set), defaultdict(Counter)
    for no, code, _, _, at, _, customer, country in rows:
        if customer and code and not no.startswith("C") and at.date() < as_of:
            bought[customer].add(code)
            countries[customer][country] += 1
    home = {c: min(n, key=lambda x: (-n[x], x is not None, x or "")) for c, n in countries.items()}
    sizes = Counter(home.values())
    market = {c: h if h and sizes[h] >= recommendations.MARKET_CUSTOMERS else "" for c, h in home.items()}
    everything, offers = set().union(*bought.values()), {}
    for customer, own in bought.items():
        peers = [c for c in bought if market[c] == market[customer]]
        share = lambda code, group: sum(code in bought[c] for c in group) / len(group)
        ranking = sorted(everything, key=lambda code: (-(share(code, peers) + share(code, list(bought))), code))
        offers[customer] = [code for code in ranking if code not in own][:10]
    return offers


@pytest.fixture()
def small_markets(monkeypatch):
    monkeypatch.setattr(recommendations, "MARKET_CUSTOMERS", 5)


def offered(spark, rows):
    found = defaultdict(dict)
    for r in recommendations.product_recommendations(clean_after_dedup(spark.createDataFrame(rows, RAW_LINE_SCHEMA))).collect():
        found[r.as_of].setdefault(r.customer_id, {})[r.position] = (r.stock_code, r.bought)
    return {day: {c: [places[n] for n in range(1, len(places) + 1)] for c, places in customers.items()} for day, customers in found.items()}


def test_offers_equal_a_walk_through_the_ranking(spark, small_markets):
    rows = shop()
    found = offered(spark, rows)
    assert set(found) == {SNAPSHOT, BACKTEST}
    for day in found:
        assert {c: [code for code, _ in offers] for c, offers in found[day].items()} == walked(rows, day)
    assert len(found[BACKTEST][1]) < 10 and {len(o) for o in found[BACKTEST].values()} >= {10}
    later = {(r[6], r[1]) for r in rows if r[4].date() >= BACKTEST and not r[0].startswith("C")}
    assert all(bought == ((c, code) in later) for c, offers in found[BACKTEST].items() for code, bought in offers)
    assert all(bought is None for offers in found[SNAPSHOT].values() for _, bought in offers)


def test_later_lines_have_no_influence(spark, small_markets):
    rows = shop()
    known = [r for r in rows if r[4].date() < BACKTEST or r[0] == "C1"]
    codes = lambda found: {c: [code for code, _ in offers] for c, offers in found[BACKTEST].items()}
    assert codes(offered(spark, known)) == codes(offered(spark, rows))


def test_no_lines_and_no_other_product(spark):
    assert offered(spark, []) == {}
    assert offered(spark, [("1", "A", "APRON", 1, dt.datetime(2023, 1, 1), 2.0, 5, "Norway")]) == {}


def test_lines_are_cleaned_once(spark, small_markets):
    rows, read = shop(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    lines = clean_after_dedup(spark.createDataFrame(rows, RAW_LINE_SCHEMA))
    recommendations.product_recommendations(lines.mapInArrow(counted, lines.schema)).collect()
    assert read.value == len(rows)
