"""Data-quality profiling of uncleaned invoice lines, and the orphan check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.cleaning import cancellation_flag
from tillpoint.schemas import LINE_COLUMNS

QUALITY_METRICS = [
    "rows",
    "missing_customer",
    "missing_description",
    "duplicate_rows",
    "negative_quantity",
    "nonpositive_price",
    "cancellation_lines",
    "customers",
    "products",
    "countries",
]


def quality_metrics_wide(raw: DataFrame) -> DataFrame:
    """The ten quality counts as one wide row.

    Lines are first grouped by all eight columns (map-side combined), which
    yields the duplicate count; every other line count is a weighted sum over
    those groups, and the three distinct counts read the grouped rows too.
    """
    grouped = raw.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")

    def weighted(cond):
        return F.sum(F.when(cond, n).otherwise(F.lit(0)))

    return grouped.agg(
        F.sum(n).alias("rows"),
        weighted(F.col("customer_id").isNull()).alias("missing_customer"),
        weighted(F.col("description").isNull()).alias("missing_description"),
        (F.sum(n) - F.count(F.lit(1))).alias("duplicate_rows"),
        weighted(F.col("quantity") < 0).alias("negative_quantity"),
        weighted(F.col("unit_price") <= 0).alias("nonpositive_price"),
        weighted(cancellation_flag()).alias("cancellation_lines"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("stock_code").alias("products"),
        F.count_distinct("country").alias("countries"),
    )


def metrics_long(wide: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row frame of counts into (metric, value) rows."""
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"),
                        F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias("value"),
                    )
                    for m in metrics
                ]
            )
        )
    )


def quality_report(raw: DataFrame) -> DataFrame:
    """Ten data-quality counts of uncleaned lines, one row per metric."""
    return metrics_long(quality_metrics_wide(raw), QUALITY_METRICS)


def orphan_check(fact: DataFrame, key: str = "product_key") -> DataFrame:
    """Fact lines that matched no dimension row; a report, never a failure."""
    return fact.agg(F.count_if(F.col(key).isNull()).cast("bigint").alias("orphan_rows"))


# SQL statement of the same profile, for checking against an independent engine.
QUALITY_REPORT_SQL = """
WITH raw AS (SELECT * FROM invoice_lines),
m AS (
    SELECT count(*) AS rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS missing_customer,
           count(*) FILTER (WHERE description IS NULL) AS missing_description,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw)) AS duplicate_rows,
           count(*) FILTER (WHERE quantity < 0) AS negative_quantity,
           count(*) FILTER (WHERE unit_price <= 0) AS nonpositive_price,
           count(*) FILTER (WHERE starts_with(invoice_no, 'C')) AS cancellation_lines,
           count(DISTINCT customer_id) AS customers,
           count(DISTINCT stock_code) AS products,
           count(DISTINCT country) AS countries
    FROM raw
)
SELECT metric, CAST(value AS BIGINT) AS value
FROM m UNPIVOT (value FOR metric IN (rows, missing_customer, missing_description, duplicate_rows,
    negative_quantity, nonpositive_price, cancellation_lines, customers, products, countries))"""
