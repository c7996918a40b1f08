"""Customers month by month, as each month's end would have shown them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import money, month_start
from tillpoint.operators.customers import known_lines
from tillpoint.operators.ordering import ntile_of, with_positions
from tillpoint.operators.rfm import segment_of
from tillpoint.session import freeze


def _monthly_activity(sales: DataFrame) -> DataFrame:
    """Per customer and month with sales: orders, invoices seen for the first time, revenue, last day."""
    visits = sales.groupBy("customer_id", "invoice_no", month_start("invoice_date").alias("month_start")).agg(
        F.sum(money("revenue")).alias("revenue"), F.max(F.to_date("invoice_date")).alias("last_day")
    )
    # An invoice with lines in two months counts as an order in both, but only once in the running total.
    first = F.min("month_start").over(Window.partitionBy("customer_id", "invoice_no"))
    return (
        visits.withColumn("new", F.col("month_start") == first)
        .groupBy("customer_id", "month_start")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if("new").alias("new_orders"),
            F.sum("revenue").alias("revenue"),
            F.max("last_day").alias("last_day"),
        )
    )


def _score(rows: DataFrame, measure: str, name: str) -> DataFrame:
    """Fifths of each month's customers by ``measure``, the highest being 5.

    All months are ordered at once, so no month has to fit one task; the rows
    of earlier months are then taken off a row's position.
    """
    placed = with_positions(rows.select("month_start", "customer_id", measure), [(c, True, True) for c in ("month_start", measure, "customer_id")], "_place")
    # One row per month.
    sizes = rows.groupBy("month_start").agg(F.count(F.lit(1)).alias("_size"))
    before = F.coalesce(F.sum("_size").over(Window.orderBy("month_start").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = placed.join(F.broadcast(sizes.withColumn("_before", before)), "month_start")
    return placed.select("month_start", "customer_id", ntile_of(F.col("_place") - F.col("_before"), F.col("_size"), 5).alias(name))


def customer_profile_history(lines: DataFrame) -> DataFrame:
    """Orders, revenue and RFM segment of every customer at the end of every month.

    Months run from a customer's first purchase to the latest line of all, with
    or without purchases. Scores only know lines up to the month's end, so they
    never change afterwards; they are null while a customer's spend isn't
    positive.
    """
    active = _monthly_activity(known_lines(lines))
    latest = lines.agg(F.max(month_start("invoice_date")).alias("_latest"))
    months = F.sequence("_first", "_latest", F.expr("interval 1 month"))
    spans = active.groupBy("customer_id").agg(F.min("month_start").alias("_first")).crossJoin(F.broadcast(latest))
    spans = spans.select("customer_id", F.explode(months).alias("month_start"))
    so_far = Window.partitionBy("customer_id").orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    history = freeze(
        spans.join(active, ["customer_id", "month_start"], "left").select(
            "customer_id",
            "month_start",
            F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
            F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            F.max("last_day").over(so_far).alias("_last_day"),
            F.sum("new_orders").over(so_far).alias("_frequency"),
            F.sum("revenue").over(so_far).alias("_spend"),
        )
    )
    spending = history.where("_spend > 0").withColumn("_monetary", F.round("_spend", 2))
    scored = history
    for measure, name in (("_last_day", "r_score"), ("_frequency", "f_score"), ("_monetary", "m_score")):
        scored = scored.join(_score(spending, measure, name), ["month_start", "customer_id"], "left")
    segment = F.when(F.col("r_score").isNotNull(), segment_of(F.col("r_score"), F.col("f_score"), F.col("m_score")))
    return scored.select(
        "customer_id", "month_start", "orders", "revenue", "r_score", "f_score", "m_score", segment.alias("segment")
    )
