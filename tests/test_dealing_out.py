"""Builds and merges deal lines out once, and keep little for every line."""

from tests.helpers import arrivals, raw_lines
from tillpoint.operators import cleaning
from tillpoint.operators.dimensions import fact_lines
from tillpoint.plans.build import distinct_in_order
from tillpoint.plans.incremental import IncrementalWarehouse, line_identity
from tillpoint.schemas import CLEAN_COLUMNS

LINES = [
    ("1", "A", "APRON", 2, "2023-01-05 10:00", 3.0, 10, "Norway"),
    ("1", "A", "APRON", 2, "2023-01-05 10:00", 3.0, 10, "Norway"),
    ("1", "a", "APRON", 2, "2023-01-05 10:00", 3.0, 10, "Norway"),
    ("1", "A", " apron", 2, "2023-01-05 10:00", 3.0, 10, None),
    ("C2", None, "", 1, "2023-02-01 09:00", 0.0, None, " Sweden"),
    ("C2", None, "", 1, "2023-02-01 09:00", -0.0, None, " Sweden"),
    ("3", "B", None, 1, "2023-02-01 09:00", 1.0, 20, "Sweden"),
]


def shuffles(df):
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange ")


def test_repeated_lines_are_found_where_the_order_has_put_them(spark):
    raw = raw_lines(spark, LINES)
    lines = distinct_in_order(raw)
    assert shuffles(lines) == 1
    found = lines.select(*CLEAN_COLUMNS)
    assert sorted(map(str, found.collect())) == sorted(map(str, cleaning.clean_invoice_lines(raw).collect()))
    assert found.count() == 4


def test_identities_are_the_same_from_delivered_and_from_cleaned_lines(spark):
    raw = raw_lines(spark, LINES).where("description IS NOT NULL")
    delivered = {bytes(r.line_id) for r in line_identity(raw).collect()}
    cleaned = {bytes(r.line_id) for r in line_identity(distinct_in_order(raw), cleaning.delivered_texts()).collect()}
    assert cleaned == delivered
    assert {len(i) for i in delivered} == {16}


def test_lines_stay_where_they_are_for_keys_beyond_the_broadcast_limit(spark):
    lines = cleaning.clean_after_dedup(raw_lines(spark, LINES))
    products = spark.createDataFrame([(1, "A"), (2, "B")], "product_key bigint, stock_code string")
    customers = spark.createDataFrame([(1, 10), (2, 20)], "customer_key bigint, customer_id bigint")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
        found = fact_lines(lines, products, customers)
        assert "hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
        keys = sorted({(r.stock_code or "", r.product_key, r.customer_key) for r in found.collect()})
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert keys == [("", None, None), ("A", 1, 1)]


def test_merges_store_no_identities_and_still_know_lines_as_delivered(spark, scratch):
    merged = IncrementalWarehouse(spark, scratch)
    merged.initialize(raw_lines(spark, LINES))
    again = [(1, 1, LINES[2]), (2, 1, LINES[3]), (3, 1, ("1", " a", *LINES[0][2:])), (4, 2, ("1", " a", *LINES[0][2:]))]
    for last in (1, 2):
        merged.apply_batches(arrivals(spark, again), through=last)
    assert merged.clean_lines().count() == 5
    assert not {"line_id", "revenue"} & set(spark.read.parquet(f"{scratch}/lines").columns)


def test_lines_are_only_cleaned_once_they_are_dealt_out(spark):
    plan = distinct_in_order(raw_lines(spark, LINES))._jdf.queryExecution().optimizedPlan().toString()
    cleaning_step = "AS description#"
    assert cleaning_step in plan, plan
    assert cleaning_step not in plan[plan.index("RepartitionByExpression") :]
