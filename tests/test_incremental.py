"""Incremental merges: same lines as one cleaning of everything, stable keys, restartable."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import arrivals, raw_lines, rows
from tillpoint.operators.cleaning import clean_invoice_lines, drop_exact_duplicates
from tillpoint.plans.incremental import IncrementalWarehouse, line_identity
from tillpoint.schemas import CLEAN_COLUMNS, LINE_COLUMNS, RAW_LINE_SCHEMA

BASE = [
    ("1", "B", "BOWL", 2, "2023-01-05 10:00", 3.0, 10, "Norway"),
    ("1", "D", "DISH", 1, "2023-01-05 10:00", 5.0, 10, "Norway"),
    ("2", "B", "BOWL", 1, "2023-02-01 09:00", 3.0, None, "Sweden"),
]
DELIVERED = [
    (1, 1, ("3", "A", "APRON", 4, "2024-01-02 10:00", 2.0, 30, "Denmark")),
    (2, 1, BASE[0]),  # redelivery of a loaded line
    (3, 2, ("C4", "B", "BOWL", -1, "2023-01-20 11:00", 3.0, 10, "Norway")),  # late cancellation
    (4, 2, ("3", "A", "APRON", 4, "2024-01-02 10:00", 2.0, 30, "Denmark")),  # delivered twice
    (5, 3, ("5", "C", "CUP", 1, "2024-01-03 10:00", 1.0, 20, "Finland")),
    (6, 3, ("5", None, "GIFT", 1, "2024-01-03 10:00", 1.0, 20, "Finland")),
]


def _bag(df):
    return sorted((tuple(r) for r in df.select(*CLEAN_COLUMNS).collect()), key=repr)


def test_merge_equals_one_cleaning_and_survives_a_stop(spark, scratch):
    base = raw_lines(spark, BASE)
    arr = arrivals(spark, DELIVERED)
    wh = IncrementalWarehouse(spark, f"{scratch}/inc")
    wh.initialize(base)
    assert wh.apply_batches(arr, through=1) == 1
    # A new handle on the same folder resumes after batch 1.
    again = IncrementalWarehouse(spark, f"{scratch}/inc")
    again.initialize(base)
    assert again.last_batch() == 1
    assert again.apply_batches(arr) == 3
    assert again.apply_batches(arr) == 3
    union = base.unionByName(arr.select(*LINE_COLUMNS))
    assert _bag(again.clean_lines()) == _bag(clean_invoice_lines(union))

    prods = dict((r.stock_code, r.product_key) for r in again.dim_product().collect())
    assert prods == {"B": 1, "D": 2, "A": 3, "C": 4, None: 5}
    custs = sorted(rows(again.dim_customer(), "customer_id", "customer_key"))
    assert custs == [(10, 1), (20, 2), (30, 3)]

    fact = again.fact_sales()
    keys = [r.sales_key for r in fact.collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    assert fact.count() == clean_invoice_lines(union).count()
    assert fact.where(F.col("product_key").isNull()).count() == 1


def test_line_identity_agrees_with_exact_duplicates(spark):
    line = dict(invoice_no="1", stock_code="", description="X", quantity=1, unit_price=0.0, customer_id=None, country="A")
    day = dt.datetime(2023, 1, 5, 10, 0)
    variants = [
        line | {"invoice_date": day},
        line | {"invoice_date": day, "unit_price": -0.0},
        line | {"invoice_date": day.replace(microsecond=1)},
        line | {"invoice_date": day.replace(microsecond=2)},
        line | {"invoice_date": day, "stock_code": None},
        line | {"invoice_date": day, "unit_price": None},
    ]
    lines = spark.createDataFrame([tuple(v[c] for c in LINE_COLUMNS) for v in variants], RAW_LINE_SCHEMA)
    assert line_identity(lines).select("line_id").distinct().count() == drop_exact_duplicates(lines).count() == 5


def _state(wh):
    tables = [wh.fact_sales(), wh.dim_product(), wh.dim_customer(), wh.dim_date()]
    return [_bag(wh.clean_lines())] + [sorted(map(tuple, t.collect()), key=repr) for t in tables]


def test_result_does_not_depend_on_stops(spark, scratch):
    base, arr = raw_lines(spark, BASE), arrivals(spark, DELIVERED)
    states = []
    for n, stops in enumerate([(), (2,), (1, 1, 2)]):
        for stop in [*stops, None]:
            wh = IncrementalWarehouse(spark, f"{scratch}/inc{n}")
            wh.initialize(base)
            wh.apply_batches(arr, through=stop)
        states.append(_state(wh))
    assert all(s == states[0] for s in states)


def test_a_step_stopped_before_its_note_is_done_again(spark, scratch, monkeypatch):
    base, arr = raw_lines(spark, BASE), arrivals(spark, DELIVERED)
    whole = IncrementalWarehouse(spark, f"{scratch}/whole")
    whole.initialize(base)
    whole.apply_batches(arr)
    wh = IncrementalWarehouse(spark, f"{scratch}/inc")

    def stop(*_):
        raise KeyboardInterrupt

    for step in (lambda: wh.initialize(base), lambda: wh.apply_batches(arr, through=2), lambda: wh.apply_batches(arr)):
        with monkeypatch.context() as m:
            m.setattr(wh, "_note", stop)
            with pytest.raises(KeyboardInterrupt):
                step()
        step()
    assert _state(wh) == _state(whole)


def test_two_processes_applying_the_same_batches_agree(spark, scratch, monkeypatch):
    base, arr = raw_lines(spark, BASE), arrivals(spark, DELIVERED)
    first, second = (IncrementalWarehouse(spark, f"{scratch}/inc") for _ in range(2))
    first.initialize(base)
    stale = second._progress()
    first.apply_batches(arr)
    before = _state(first)
    # The second one still sees the progress from before the first one's run.
    with monkeypatch.context() as m:
        m.setattr(second, "_progress", lambda: stale)
        second.add_lines(arr, 3)
    assert _state(first) == _state(second) == before


def test_a_later_delivery_gets_the_next_keys(spark, scratch):
    base, arr = raw_lines(spark, BASE), arrivals(spark, DELIVERED)
    wh = IncrementalWarehouse(spark, f"{scratch}/inc")
    wh.initialize(base)
    wh.apply_batches(arr.where("batch_no <= 2"))
    wh.apply_batches(arr)
    assert dict(rows(wh.dim_product(), "stock_code", "product_key")) == {"B": 1, "D": 2, "A": 3, "C": 4, None: 5}
    assert dict(rows(wh.dim_customer(), "customer_id", "customer_key")) == {10: 1, 30: 2, 20: 3}


def test_unreadable_progress_is_an_error_not_a_fresh_start(spark, scratch):
    wh = IncrementalWarehouse(spark, f"{scratch}/inc")
    assert wh.last_batch() is None  # nothing stored yet: a fresh start
    os.makedirs(f"{scratch}/inc/progress")
    # Made up for the test: a damaged file.
    with open(f"{scratch}/inc/progress/part-00000.parquet", "wb") as f:
        f.write(b"not a parquet file")
    with pytest.raises(Exception):
        wh.initialize(raw_lines(spark, BASE))
