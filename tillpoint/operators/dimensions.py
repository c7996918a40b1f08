"""Star schema: product, customer and date dimensions and the sales fact.

Dimension attributes are the most frequent value per key, chosen with a
partial aggregate (``min`` of a (-count, value) struct), so a key with many
distinct values never lands in one window partition. Surrogate keys are
gap-free positions from ``with_positions``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import date_key, day_of_week, month_start
from tillpoint.operators.ordering import with_positions


def most_frequent_value(df: DataFrame, key: str, attr: str) -> DataFrame:
    """(key, attr) with the attribute on the most lines per key.

    A null attribute counts as a value and can win. Among equally frequent
    values the smallest wins (null before any text).
    """
    pairs = df.groupBy(key, attr).agg(F.count(F.lit(1)).alias("_n"))
    best = pairs.groupBy(key).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col(attr).alias("v"))).alias("_best")
    )
    return best.select(key, F.col("_best.v").alias(attr))


def dim_product(clean: DataFrame) -> DataFrame:
    """Each stock code (null is one more code) with its most frequent description.

    product_key numbers codes 1..N in code-point order, the null code last.
    """
    codes = most_frequent_value(clean, "stock_code", "description")
    keyed = with_positions(codes, [("stock_code", True, True)], "product_key")
    return keyed.select("product_key", "stock_code", "description")


def dim_customer(clean: DataFrame) -> DataFrame:
    """Each known customer with their most frequent country, keyed in id order."""
    known = clean.where(F.col("customer_id").isNotNull())
    best = most_frequent_value(known, "customer_id", "country")
    keyed = with_positions(best, [("customer_id", True, True)], "customer_key")
    return keyed.select("customer_key", "customer_id", "country")


def calendar_attributes(days: DataFrame, day_col: str = "full_date") -> DataFrame:
    """Calendar columns of a frame of distinct days."""
    d = F.col(day_col)
    dow = day_of_week(d)
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).cast("bigint").alias("year"),
        F.quarter(d).cast("bigint").alias("quarter"),
        F.month(d).cast("bigint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        dow.isin(0, 6).alias("is_weekend"),
        month_start(d).alias("month_start"),
    )


def dim_date(clean: DataFrame) -> DataFrame:
    """One row per calendar day that occurs in the cleaned lines."""
    days = (
        clean.select(F.to_date("invoice_date").alias("full_date"))
        .where(F.col("full_date").isNotNull())
        .distinct()
    )
    return calendar_attributes(days)


# Up to so many members, every executor gets the keys of a dimension: about 100 bytes each.
SHARED_MEMBERS = 3_000_000


def can_share(keys: DataFrame) -> bool:
    """Whether ``keys`` are few enough for every executor, so that the lines that look them up can stay where they are.

    Spark's own limit of 10 MB would have all lines dealt out for some 300,000
    products. Where broadcasts are turned off, none are made here either.
    """
    off = keys.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-")
    return not off and keys.count() <= SHARED_MEMBERS


def _with_key(lines: DataFrame, keys: DataFrame, name: str, on: str) -> DataFrame:
    """Add the surrogate key ``name`` of ``on``; null where nothing matches.

    If the lines have to be dealt out, those without a value would all meet in
    one task, though they never match. A hash of the line joins the condition
    in their place and spreads them.
    """
    known = keys.select(name, F.col(on).alias("_key"))
    if can_share(known):
        return lines.join(F.broadcast(known), lines[on] == known["_key"], "left").drop("_key")
    spread = F.xxhash64("invoice_no", "stock_code", "quantity", "invoice_date").cast(lines.schema[on].dataType)
    match = (F.coalesce(lines[on], spread) == known["_key"]) & (lines[on] == known["_key"])
    return lines.join(known, match, "left").drop("_key")


def fact_lines(clean: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Cleaned lines with product, customer and date keys, without a sales key.

    A null stock code never matches (plain equality), so it has a null key.
    The lines are only dealt out for dimensions of over ``SHARED_MEMBERS``.
    """
    joined = _with_key(clean, products, "product_key", "stock_code")
    joined = _with_key(joined, customers, "customer_key", "customer_id")
    return joined.withColumn("date_key", date_key("invoice_date"))


# Order of the sales keys: invoice time, then invoice number. The remaining columns
# make the numbering reproducible, since rows still tied are equal. Stock
# code order is product key order (keys follow codes, the null code last), so
# lines can be numbered before the dimension joins.
LINE_ORDER = [
    (column, True, True)
    for column in (
        "invoice_date",
        "invoice_no",
        "stock_code",
        "quantity",
        "unit_price",
        "customer_id",
        "country",
        "revenue",
        "is_cancellation",
        "description",
    )
]


def finish_fact(lines: DataFrame) -> DataFrame:
    """Fact columns, in order, of keyed and numbered lines."""
    return lines.select(
        "sales_key",
        "invoice_no",
        "product_key",
        "customer_key",
        "date_key",
        "invoice_date",
        "customer_id",
        "country",
        "quantity",
        "unit_price",
        "revenue",
        "is_cancellation",
    )


# SQL statements of the same model, for checking against an independent engine.
# Ties in the most frequent value go to the smallest value (null first).
STAR_SCHEMA_CTES = """
pcount AS (SELECT stock_code, description, count(*) AS n FROM cleaned GROUP BY stock_code, description),
pbest AS (
    SELECT stock_code, description FROM (
        SELECT *, row_number() OVER (PARTITION BY stock_code ORDER BY n DESC, description ASC NULLS FIRST) AS rn
        FROM pcount) WHERE rn = 1
),
dim_product AS (
    SELECT CAST(row_number() OVER (ORDER BY stock_code ASC NULLS LAST) AS BIGINT) AS product_key,
           stock_code, description
    FROM pbest
),
ccount AS (
    SELECT customer_id, country, count(*) AS n FROM cleaned
    WHERE customer_id IS NOT NULL GROUP BY customer_id, country
),
cbest AS (
    SELECT customer_id, country FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY n DESC, country ASC NULLS FIRST) AS rn
        FROM ccount) WHERE rn = 1
),
dim_customer AS (
    SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, country
    FROM cbest
),
fact AS (
    SELECT c.invoice_no, c.stock_code, p.product_key, k.customer_key,
           CAST(strftime(CAST(c.invoice_date AS DATE), '%Y%m%d') AS INTEGER) AS date_key,
           c.invoice_date, c.customer_id, c.country, c.quantity, c.unit_price, c.revenue,
           c.is_cancellation
    FROM cleaned c
    LEFT JOIN dim_product p ON c.stock_code = p.stock_code
    LEFT JOIN dim_customer k ON c.customer_id = k.customer_id
)"""


def warehouse_sql(body: str, source: str = "invoice_lines") -> str:
    """A statement over the cleaned lines, the dimensions and the fact of ``source``."""
    from tillpoint.operators.cleaning import CLEANED_LINES_CTES

    return "WITH " + CLEANED_LINES_CTES.replace("{source}", source) + "," + STAR_SCHEMA_CTES + "\n" + body


DIM_PRODUCT_SQL = warehouse_sql("SELECT * FROM dim_product")
DIM_CUSTOMER_SQL = warehouse_sql("SELECT * FROM dim_customer")
DIM_DATE_SQL = warehouse_sql(
    """SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER) AS date_key, full_date,
       CAST(year(full_date) AS BIGINT) AS year, CAST(quarter(full_date) AS BIGINT) AS quarter,
       CAST(month(full_date) AS BIGINT) AS month, strftime(full_date, '%B') AS month_name,
       CAST(day(full_date) AS BIGINT) AS day_of_month, CAST(dayofweek(full_date) AS BIGINT) AS day_of_week,
       strftime(full_date, '%A') AS day_name, dayofweek(full_date) IN (0, 6) AS is_weekend,
       CAST(date_trunc('month', full_date) AS DATE) AS month_start
FROM (SELECT DISTINCT CAST(invoice_date AS DATE) AS full_date FROM cleaned WHERE invoice_date IS NOT NULL)"""
)
FACT_SALES_SQL = warehouse_sql(
    """SELECT CAST(row_number() OVER (ORDER BY invoice_date ASC NULLS LAST, invoice_no ASC NULLS LAST,
           stock_code ASC NULLS LAST, quantity ASC NULLS LAST, unit_price ASC NULLS LAST,
           customer_id ASC NULLS LAST, country ASC NULLS LAST, revenue ASC NULLS LAST,
           is_cancellation ASC NULLS LAST) AS BIGINT) AS sales_key,
       invoice_no, product_key, customer_key, date_key, invoice_date, customer_id, country,
       quantity, unit_price, revenue, is_cancellation
FROM fact"""
)
ORPHAN_CHECK_SQL = warehouse_sql(
    "SELECT CAST(count(*) FILTER (WHERE product_key IS NULL) AS BIGINT) AS orphan_rows FROM fact"
)
WAREHOUSE_SUMMARY_SQL = warehouse_sql(
    """SELECT 'dim_product' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM dim_product
UNION ALL SELECT 'dim_customer', CAST(count(*) AS BIGINT) FROM dim_customer
UNION ALL SELECT 'dim_date', CAST(count(DISTINCT CAST(invoice_date AS DATE)) AS BIGINT) FROM cleaned
UNION ALL SELECT 'fact_sales', CAST(count(*) AS BIGINT) FROM fact"""
)
