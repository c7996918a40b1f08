"""Monthly customer cohorts and retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import month_start, ratio_pct, round_half_away
from tillpoint.operators.customers import known_lines


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Each known customer's active months tagged with their first month.

    Lines are reduced to distinct (customer, month) first; the per-customer
    window then sees at most one row per calendar month.
    """
    active = known_lines(fact).select(
        "customer_id", month_start("invoice_date").alias("activity_month")
    ).distinct()
    first = F.min("activity_month").over(Window.partitionBy("customer_id"))
    return active.select("customer_id", first.alias("cohort_month"), "activity_month")


def cohort_cells(cohorts: DataFrame) -> DataFrame:
    """Active customers per (cohort_month, month_index)."""
    index = F.months_between("activity_month", "cohort_month").cast("bigint")
    return cohorts.groupBy("cohort_month", index.alias("month_index")).agg(
        F.count_distinct("customer_id").alias("active_customers")
    )


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each monthly cohort active in each later calendar month (not cumulative)."""
    cells = cohort_cells(customer_cohorts(fact))
    # One row per (cohort, offset): both are bounded by the calendar.
    size = F.max(F.when(F.col("month_index") == 0, F.col("active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("cohort_size", size)
        .select(
            "cohort_month",
            F.col("cohort_size").cast("bigint"),
            "month_index",
            F.col("active_customers").cast("bigint"),
            round_half_away(ratio_pct(F.col("active_customers"), F.col("cohort_size")), 1).alias(
                "retention_pct"
            ),
        )
        .orderBy("cohort_month", "month_index")
    )


def cohort_pivot(retention: DataFrame, offsets: list[int] | None = None) -> DataFrame:
    """Wide retention matrix: a yyyy-MM row per cohort, a column per observed offset.

    Empty cells are null. Offsets are bounded by the number of months observed.
    """
    labelled = retention.withColumn("cohort", F.date_format("cohort_month", "yyyy-MM"))
    grouped = labelled.groupBy("cohort")
    pivoted = (
        grouped.pivot("month_index", offsets) if offsets is not None else grouped.pivot("month_index")
    )
    return pivoted.agg(F.first("retention_pct")).orderBy("cohort")


# SQL statements of the same reports, for checking against an independent engine.
def _reference_sql():
    from tillpoint.functions.sql_text import pct, rdouble
    from tillpoint.operators.dimensions import warehouse_sql as w

    cohorts = """
        SELECT customer_id, min(activity_month) OVER (PARTITION BY customer_id) AS cohort_month, activity_month
        FROM (SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS DATE) AS activity_month
              FROM fact WHERE NOT is_cancellation AND customer_id IS NOT NULL)"""
    cells = f"""
        SELECT cohort_month, CAST(date_diff('month', cohort_month, activity_month) AS BIGINT) AS month_index,
               count(DISTINCT customer_id) AS active_customers
        FROM ({cohorts}) GROUP BY 1, 2"""
    return {
        "customer_cohorts": w(cohorts),
        "cohort_retention": w(
            f"""SELECT cohort_month, CAST(size AS BIGINT) AS cohort_size, month_index, active_customers,
                {rdouble(pct('active_customers', 'size'), 1)} AS retention_pct
            FROM (SELECT *, max(CASE WHEN month_index = 0 THEN active_customers END) OVER (PARTITION BY cohort_month) AS size
                  FROM ({cells}))
            ORDER BY cohort_month, month_index"""
        ),
    }


REFERENCE_SQL = _reference_sql()
