"""Remove the identity of customers who stay away from a stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import money_sum, month_start
from tillpoint.sources.warehouse import SCORES, Warehouse

INACTIVE_DAYS = 365
# Lines per month that lost their customer in the last run.
FORGOTTEN = "forgotten_lines"


def inactive_customers(fact: DataFrame, days: int = INACTIVE_DAYS) -> DataFrame:
    """Customers whose latest line, returns included, lies over ``days`` days before the latest of all."""
    day = F.max(F.to_date("invoice_date"))
    last = fact.where("customer_id IS NOT NULL").groupBy("customer_id").agg(day.alias("last"))
    # One row.
    return last.join(F.broadcast(fact.agg(day.alias("latest")))).where(F.datediff("latest", "last") > days).select("customer_id")


def _without(fact: DataFrame, inactive: DataFrame) -> DataFrame:
    """The fact table without the ids and keys of ``inactive`` customers."""
    # Anonymous lines need no look-up, and would all meet in one task.
    known = fact.where("customer_id IS NOT NULL").join(inactive.withColumn("_inactive", F.lit(True)), "customer_id", "left")
    cleared = {c: F.when(F.col("_inactive").isNull(), F.col(c)) for c in ("customer_id", "customer_key")}
    return known.withColumns(cleared).select(fact.columns).unionByName(fact.where("customer_id IS NULL"))


def forget_inactive_customers(warehouse: Warehouse, days: int = INACTIVE_DAYS) -> DataFrame:
    """Forget customers without a line in the last ``days`` days; one row per month with its lines and revenue.

    They leave the customer dimension and the stored scores, and their fact
    lines become anonymous. Every other value stays, so no sales figure changes.
    A run that was stopped while it replaced the tables is completed by the
    next one. Reports stored elsewhere, by ``analysis_run`` for example, keep
    their content.
    """
    if not warehouse.finish_replacing():
        fact = warehouse.table("fact_sales")
        inactive = inactive_customers(fact, days)
        lines = fact.join(inactive, "customer_id", "left_semi")
        warehouse.replace_together(
            {
                "fact_sales": _without(fact, inactive),
                "dim_customer": warehouse.table("dim_customer").join(inactive, "customer_id", "left_anti"),
                SCORES: warehouse.customer_scores().join(inactive, "customer_id", "left_anti"),
                FORGOTTEN: lines.groupBy(month_start("invoice_date").alias("month_start")).agg(F.count("*").alias("forgotten_lines")),
            }
        )
    months = (
        warehouse.table("fact_sales")
        .groupBy(month_start("invoice_date").alias("month_start"))
        .agg(
            F.count("*").alias("fact_lines"),
            F.coalesce(money_sum("revenue").cast("double"), F.lit(0.0)).alias("revenue"),
            F.count_distinct("customer_id").alias("known_customers"),
        )
    )
    return months.join(warehouse.table(FORGOTTEN), "month_start", "left").select(
        "month_start", "fact_lines", "revenue", F.coalesce("forgotten_lines", F.lit(0)).alias("forgotten_lines"), "known_customers"
    )
