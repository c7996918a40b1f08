"""A build leaves nothing behind but its tables, and anonymous lines don't meet in one task."""

import glob

from pyspark.sql import functions as F

from tests.helpers import raw_lines, rows
from tillpoint.operators.dimensions import fact_lines
from tillpoint.plans.build import build_warehouse

LINES = [
    ("1", "A", "MUG", 2, "2023-01-05 10:00", 5.0, 1, "Norway"),
    ("2", "B", "BOWL", 1, "2023-02-10 10:00", 20.0, None, "Norway"),
    ("3", None, "GIFT", 1, "2023-02-11 10:00", 1.0, 2, "Sweden"),
]


def test_staged_lines_are_deleted(spark, scratch):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = set(glob.glob(f"{folder}/rdd-*"))
    result = build_warehouse(raw_lines(spark, LINES), scratch)
    assert set(glob.glob(f"{folder}/rdd-*")) == before
    assert dict(rows(result.summary, "table_name", "row_count"))["fact_sales"] == 3
    keys = sorted(rows(result.warehouse.table("fact_sales"), "invoice_no", "product_key", "customer_key"))
    assert keys == [("1", 1, 1), ("2", 2, None), ("3", None, 2)]


def test_anonymous_lines_are_spread(spark):
    lines = spark.range(4000).select(
        F.col("id").cast("string").alias("invoice_no"),
        F.lit("A").alias("stock_code"),
        F.lit(1).cast("bigint").alias("quantity"),
        F.lit("2023-01-05").cast("timestamp_ntz").alias("invoice_date"),
        F.when(F.col("id") % 2 == 0, F.col("id")).alias("customer_id"),
    )
    customers = spark.range(0, 4000, 2).select(F.col("id").alias("customer_key"), F.col("id").alias("customer_id"))
    products = spark.createDataFrame([(1, "A")], "product_key bigint, stock_code string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        found = fact_lines(lines, F.broadcast(products), customers)
        sizes = rows(found.where("customer_id IS NULL").groupBy(F.spark_partition_id()).count(), "count")
        assert found.where("customer_key = customer_id").count() == 2000
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert sum(n for (n,) in sizes) == 2000 and max(sizes)[0] < 500
