"""The three analytical views: unrounded, unsorted and unlimited."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.sales import monthly_sales, product_performance

VIEW_NAMES = ("monthly_kpi_view", "customer_rfm_view", "product_performance_view")


def monthly_kpi_view(fact: DataFrame) -> DataFrame:
    """Per month of sales: orders, active customers, revenue and revenue per order."""
    return monthly_sales(fact).select(
        "month_start",
        "orders",
        "active_customers",
        F.col("_rev").cast("double").alias("revenue"),
        F.try_divide(F.col("_rev").cast("double"), F.col("orders")).alias("avg_order_value"),
    )


def product_performance_view(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: units sold and returned, sales revenue and buyers."""
    return product_performance(fact, products).select(
        "product_key",
        "stock_code",
        "description",
        "units_sold",
        "units_returned",
        F.col("_gross").cast("double").alias("revenue"),
        "customers",
    )


def register_views(tables: dict[str, DataFrame], customer_scores: DataFrame) -> None:
    """Register the three views as temp views over the given warehouse tables.

    ``customer_scores`` is the stored result of ``customer_rfm_view``, so that
    registering starts no scoring.
    """
    fact = tables["fact_sales"]
    monthly_kpi_view(fact).createOrReplaceTempView("monthly_kpi_view")
    customer_scores.createOrReplaceTempView("customer_rfm_view")
    product_performance_view(fact, tables["dim_product"]).createOrReplaceTempView(
        "product_performance_view"
    )
