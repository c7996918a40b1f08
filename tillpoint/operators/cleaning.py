"""Cleaning raw invoice lines into the staging lines every table is built from.

Steps, in this order:

1. ``drop_exact_duplicates``: keep one of rows equal in all eight columns
   (null equals null);
2. ``drop_missing_description``: drop lines without a description;
3. ``normalize_text``: strip white space of any kind from description, stock
   code and country, upper-case description and stock code;
4. ``flag_cancellations``: an invoice number starting with upper-case ``C``
   (case-sensitive, untrimmed) marks a cancellation, which is kept;
5. ``drop_non_transactions``: drop lines priced at or below zero unless they
   are cancellations; a missing price is kept;
6. ``derive_revenue``: quantity x unit price, signed and unrounded.

Lines that become equal only after step 3 all stay. Only step 1 shuffles;
the other steps are narrow and fuse into one code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions import money_sum, round_half_away, round_money, strip_whitespace
from tillpoint.schemas import CLEAN_COLUMNS, LINE_COLUMNS


def drop_exact_duplicates(df: DataFrame) -> DataFrame:
    """Keep one of each group of rows equal in all eight line columns.

    Few lines repeat, so they are dealt out before they are compared: otherwise
    each task would first hold all lines of its part of a file in memory. Prices
    don't count there, since Spark compares minus zero and zero as equal only later.
    """
    dealt = df.select(*LINE_COLUMNS).repartition(*[c for c in LINE_COLUMNS if c != "unit_price"])
    return dealt.dropDuplicates()


def drop_missing_description(df: DataFrame) -> DataFrame:
    """Drop lines whose description is null; blank ones survive (and become empty)."""
    return df.where(F.col("description").isNotNull())


def normal_code() -> Column:
    """The stock code of an uncleaned line as ``normalize_text`` leaves it."""
    return F.upper(strip_whitespace("stock_code"))


def normalize_text(df: DataFrame) -> DataFrame:
    """Strip and upper-case description and stock code; only strip country."""
    return df.withColumns(
        {
            "description": F.upper(strip_whitespace("description")),
            "stock_code": normal_code(),
            "country": strip_whitespace("country"),
        }
    )


def cancellation_flag(prefix: str = "C"):
    """Case-sensitive prefix test on the untrimmed invoice number; null is false."""
    return F.coalesce(F.col("invoice_no").startswith(prefix), F.lit(False))


def flag_cancellations(df: DataFrame, prefix: str = "C") -> DataFrame:
    return df.withColumn("is_cancellation", cancellation_flag(prefix))


def transaction_rule():
    """True for lines kept by the price rule: price above 0, unknown, or a cancellation."""
    return ~(F.coalesce(F.col("unit_price") <= 0, F.lit(False)) & ~F.col("is_cancellation"))


def drop_non_transactions(df: DataFrame) -> DataFrame:
    return df.where(transaction_rule())


def derive_revenue(df: DataFrame) -> DataFrame:
    return df.withColumn("revenue", F.col("quantity").cast("double") * F.col("unit_price"))


def clean_after_dedup(df: DataFrame, *carry: str) -> DataFrame:
    """Steps 2-6 on lines that are already de-duplicated; the columns ``carry`` are kept as well."""
    out = derive_revenue(
        drop_non_transactions(flag_cancellations(normalize_text(drop_missing_description(df))))
    )
    return out.select(*CLEAN_COLUMNS, *carry)


def clean_invoice_lines(raw: DataFrame) -> DataFrame:
    """All six cleaning steps in order; the input of every warehouse table."""
    return clean_after_dedup(drop_exact_duplicates(raw))


# Texts that cleaning may change, and where ``clean_with_delivered`` keeps them.
DELIVERED = {c: f"delivered_{c}" for c in ("stock_code", "description", "country")}


def clean_with_delivered(raw: DataFrame, *carry: str) -> DataFrame:
    """Steps 2-6, with each text as delivered beside the cleaned one where they differ (else null).

    Rows are equal exactly if the raw lines are, so repeated lines can still be
    dropped afterwards, wherever equal cleaned lines have met anyway. The
    columns ``carry`` are kept as well.
    """
    kept = raw.select(*LINE_COLUMNS, *carry, *[F.col(c).alias(name) for c, name in DELIVERED.items()])
    changed = {name: F.when(F.col(name) != F.col(c), F.col(name)) for c, name in DELIVERED.items()}
    return clean_after_dedup(kept, *carry, *DELIVERED.values()).withColumns(changed)


def delivered_texts() -> dict[str, Column]:
    """The texts before cleaning, from the rows of ``clean_with_delivered``."""
    return {c: F.coalesce(name, c) for c, name in DELIVERED.items()}


def cleaning_audit(raw: DataFrame) -> DataFrame:
    """Rows removed by each removing step, measured on the previous step's survivors.

    One shuffle: distinct raw lines are counted with the two later predicates
    evaluated on them, in a single aggregate.
    """
    raw_rows = raw.agg(F.count(F.lit(1)).alias("raw_rows"))
    distinct = drop_exact_duplicates(raw)
    flagged = flag_cancellations(distinct)
    counts = flagged.agg(
        F.count(F.lit(1)).alias("after_dedup"),
        F.count_if(F.col("description").isNotNull()).alias("after_description"),
        F.count_if(F.col("description").isNotNull() & transaction_rule()).alias("after_price"),
    )
    both = raw_rows.crossJoin(counts)
    return both.select(
        F.inline(
            F.array(
                F.struct(
                    F.lit("drop_duplicates").alias("step"),
                    (F.col("raw_rows") - F.col("after_dedup")).alias("rows_removed"),
                    F.col("after_dedup").alias("rows_left"),
                ),
                F.struct(
                    F.lit("drop_missing_description").alias("step"),
                    (F.col("after_dedup") - F.col("after_description")).alias("rows_removed"),
                    F.col("after_description").alias("rows_left"),
                ),
                F.struct(
                    F.lit("drop_non_transactions").alias("step"),
                    (F.col("after_description") - F.col("after_price")).alias("rows_removed"),
                    F.col("after_price").alias("rows_left"),
                ),
            )
        )
    ).select(
        "step", F.col("rows_removed").cast("bigint"), F.col("rows_left").cast("bigint")
    )


def clean_summary(clean: DataFrame) -> DataFrame:
    """Time range, net revenue and share of anonymous lines of the cleaned lines."""
    return clean.agg(
        F.min("invoice_date").alias("first_ts"),
        F.max("invoice_date").alias("last_ts"),
        round_money(money_sum("revenue"), 0).alias("revenue"),
        round_half_away(
            F.try_divide(
                F.lit(100.0) * F.count_if(F.col("customer_id").isNull()),
                F.count(F.lit(1)).cast("double"),
            ),
            1,
        ).alias("missing_customer_pct"),
    )


# SQL statement of the same cleaning, for checking the DataFrame code against
# an independent engine. ``{source}`` names the raw lines table.
def _strip_sql(col: str) -> str:
    from tillpoint.functions.text import WHITESPACE_CLASS as ws

    return f"regexp_replace({col}, '^{ws}+|{ws}+$', '', 'g')"


CLEANED_LINES_CTES = f"""
dedup AS (
    SELECT DISTINCT invoice_no, stock_code, description, quantity, invoice_date,
           unit_price, customer_id, country
    FROM {{source}}
),
cleaned AS (
    SELECT invoice_no,
           upper({_strip_sql('stock_code')}) AS stock_code,
           upper({_strip_sql('description')}) AS description,
           quantity, invoice_date, unit_price, customer_id,
           {_strip_sql('country')} AS country,
           coalesce(starts_with(invoice_no, 'C'), false) AS is_cancellation,
           CAST(quantity AS DOUBLE) * unit_price AS revenue
    FROM dedup
    WHERE description IS NOT NULL
      AND NOT (coalesce(unit_price <= 0, false)
               AND NOT coalesce(starts_with(invoice_no, 'C'), false))
)"""

CLEAN_INVOICE_LINES_SQL = (
    "WITH " + CLEANED_LINES_CTES.replace("{source}", "invoice_lines") + "\nSELECT * FROM cleaned"
)

CLEANING_AUDIT_SQL = (
    "WITH "
    + CLEANED_LINES_CTES.replace("{source}", "invoice_lines")
    + """,
counts AS (
    SELECT (SELECT count(*) FROM invoice_lines) AS raw_rows,
           (SELECT count(*) FROM dedup) AS d1,
           (SELECT count(*) FROM dedup WHERE description IS NOT NULL) AS d2,
           (SELECT count(*) FROM cleaned) AS d3
)
SELECT 'drop_duplicates' AS step, CAST(raw_rows - d1 AS BIGINT) AS rows_removed, CAST(d1 AS BIGINT) AS rows_left FROM counts
UNION ALL SELECT 'drop_missing_description', CAST(d1 - d2 AS BIGINT), CAST(d2 AS BIGINT) FROM counts
UNION ALL SELECT 'drop_non_transactions', CAST(d2 - d3 AS BIGINT), CAST(d3 AS BIGINT) FROM counts"""
)

CLEAN_SUMMARY_SQL = (
    "WITH "
    + CLEANED_LINES_CTES.replace("{source}", "invoice_lines")
    + """
SELECT min(invoice_date) AS first_ts, max(invoice_date) AS last_ts,
       CAST(round(sum(CAST(revenue AS DECIMAL(24,6))), 0) AS DOUBLE) AS revenue,
       round(100.0::DOUBLE * count(*) FILTER (WHERE customer_id IS NULL) / count(*) * 10, 0) / 10
           AS missing_customer_pct
FROM cleaned"""
)
