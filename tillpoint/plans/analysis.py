"""One analysis run: every business report and the three views over a stored build.

The warehouse is only read. Each report is written as Parquet into a fresh
run folder, ready for dashboards, and the run returns each report's row
count as read back from that folder.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators import cohorts, customers, rfm, sales, views
from tillpoint.session import freeze
from tillpoint.sources.warehouse import Warehouse, replace_table


def reports(warehouse: Warehouse) -> dict[str, Callable[[], DataFrame]]:
    """Every report and view of the warehouse, as deferred DataFrame builders."""
    f, p, c = (warehouse.table(name) for name in ("fact_sales", "dim_product", "dim_customer"))
    segments = cache(lambda: rfm.rfm_segments(f))  # three reports read them
    return {
        "overall_kpis": lambda: sales.overall_kpis(f),
        "monthly_revenue": lambda: sales.monthly_revenue(f),
        "top_products": lambda: sales.top_products(f, p),
        "revenue_by_country": lambda: sales.revenue_by_country(f),
        "revenue_by_hour": lambda: sales.revenue_by_hour(f),
        "revenue_by_weekday": lambda: sales.revenue_by_weekday(f),
        "product_return_rates": lambda: sales.product_return_rates(f, p),
        "month_over_month": lambda: sales.month_over_month(f),
        "top_markets": lambda: sales.top_markets(f),
        "top_products_per_country": lambda: sales.top_products_per_country(f, p),
        "customer_value_ranking": lambda: customers.customer_value_ranking(f),
        "purchase_intervals": lambda: customers.purchase_intervals(f),
        "cohort_retention": lambda: cohorts.cohort_retention(f),
        "cohort_pivot": lambda: cohorts.cohort_pivot(cohorts.cohort_retention(f)),
        "rfm_segments": segments,
        "segment_summary": lambda: rfm.segment_summary(segments()),
        "avg_order_value_by_country": lambda: sales.avg_order_value_by_country(f),
        "top_decile_revenue_share": lambda: customers.top_decile_revenue_share(f),
        "customer_profile": lambda: customers.customer_profile(f, c, segments()),
        "monthly_kpi_view": lambda: views.monthly_kpi_view(f),
        "customer_rfm_view": warehouse.customer_scores,
        "product_performance_view": lambda: views.product_performance_view(f, p),
    }


def analysis_run(warehouse: Warehouse, folder: str) -> DataFrame:
    """Store every report of ``warehouse`` in ``folder``, in place of earlier ones; (report, row_count)."""
    warehouse.register(views=True)
    counts = []
    for name, build in reports(warehouse).items():
        stored = replace_table(build(), f"{folder}/{name}")
        counts.append(stored.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(F.lit(name).alias("report"), "row_count"))
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    # The next run overwrites what these few rows were counted from.
    return freeze(out)
