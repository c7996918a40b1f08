"""Customer reports: lifetime value and its ranking, purchase rhythm, profiles.

*Known* lines are sales lines with a customer id. Per-customer windows only
ever see one row per purchase day or month, which the calendar bounds, so a
customer holding a large share of all lines never overloads a task. Rankings
over all customers use ``with_positions`` instead of a global window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import money, money_sum, month_start, round_half_away, round_money
from tillpoint.operators.ordering import ntile_of, rank_of, with_positions


def known_lines(fact: DataFrame) -> DataFrame:
    """Sales lines (not cancelled) with a customer id."""
    return fact.where(~F.col("is_cancellation") & F.col("customer_id").isNotNull())


def customer_value(fact: DataFrame) -> DataFrame:
    """Per (customer, country bought under): orders, value, line value, first and last purchase."""
    return (
        known_lines(fact)
        .groupBy("customer_id", "country")
        .agg(
            F.count_distinct("invoice_no").alias("orders"),
            money_sum("revenue").alias("_rev"),
            F.count("revenue").alias("_priced"),
            F.min("invoice_date").alias("first_purchase"),
            F.max("invoice_date").alias("last_purchase"),
        )
        .select(
            "customer_id",
            "country",
            "orders",
            round_money(F.col("_rev"), 2).alias("lifetime_value"),
            round_half_away(F.try_divide(F.col("_rev").cast("double"), F.col("_priced")), 2).alias(
                "avg_line_value"
            ),
            "first_purchase",
            "last_purchase",
        )
    )


# Value order: lifetime value descending, then customer id and country.
_VALUE_ORDER = [("lifetime_value", False, True), ("customer_id", True, True), ("country", True, True)]


def _value_order():
    return [
        F.col("lifetime_value").desc_nulls_last(),
        F.col("customer_id").asc(),
        F.col("country").asc_nulls_last(),
    ]


def _value_totals(values: DataFrame) -> DataFrame:
    return values.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(money("lifetime_value")).cast("double").alias("_total"),
    )


def customer_value_ranking(fact: DataFrame, tiles: int = 10, n: int = 20) -> DataFrame:
    """The n most valuable customer rows with rank, decile and share of all value.

    Only the top n rows are ordered: ranks among them equal global ranks, and
    decile and share come from the one-row count and total.
    """
    values = customer_value(fact)
    top = values.orderBy(*_value_order()).limit(n)
    # ``top`` holds at most n rows, so these windows are bounded.
    w = Window.orderBy(*_value_order())
    placed = top.withColumn("_pos", F.row_number().over(w)).withColumn(
        "value_rank", F.rank().over(Window.orderBy(F.col("lifetime_value").desc_nulls_last()))
    )
    with_totals = placed.crossJoin(F.broadcast(_value_totals(values)))
    return with_totals.select(
        F.col("value_rank").cast("int"),
        "customer_id",
        "country",
        "orders",
        "lifetime_value",
        ntile_of(F.col("_pos"), F.col("_n"), tiles).alias("decile"),
        round_half_away(F.try_divide(F.lit(100.0) * F.col("lifetime_value"), F.col("_total")), 3).alias(
            "share_pct"
        ),
    ).orderBy("value_rank", "customer_id", F.col("country").asc_nulls_last())


def customer_value_ranking_all(fact: DataFrame, tiles: int = 10) -> DataFrame:
    """Rank, decile and share of every customer-country row."""
    values = customer_value(fact).select("customer_id", "country", "orders", "lifetime_value")
    placed = with_positions(values, _VALUE_ORDER, "_pos", total_name="_n")
    ranked = rank_of(placed, ["lifetime_value"], "_pos", "value_rank")
    totals = values.agg(F.sum(money("lifetime_value")).cast("double").alias("_total"))
    return (
        ranked.crossJoin(F.broadcast(totals))
        .select(
            "value_rank",
            "customer_id",
            "country",
            "orders",
            "lifetime_value",
            ntile_of(F.col("_pos"), F.col("_n"), tiles).alias("decile"),
            round_half_away(
                F.try_divide(F.lit(100.0) * F.col("lifetime_value"), F.col("_total")), 3
            ).alias("share_pct"),
        )
        .orderBy("value_rank", "customer_id", F.col("country").asc_nulls_last())
    )


def top_decile_revenue_share(fact: DataFrame, tiles: int = 10) -> DataFrame:
    """Share of all customer value held by the best tenth of customer rows."""
    values = customer_value(fact).select("customer_id", "country", "lifetime_value")
    placed = with_positions(values, _VALUE_ORDER, "_pos", total_name="_n")
    top_rows = F.ceil(F.col("_n") / F.lit(tiles))
    agg = placed.agg(
        F.max(top_rows).cast("bigint").alias("top_rows"),
        F.sum(F.when(F.col("_pos") <= top_rows, money("lifetime_value"))).alias("_top"),
        F.sum(money("lifetime_value")).alias("_all"),
    )
    return agg.select(
        F.coalesce(F.col("top_rows"), F.lit(0)).cast("bigint").alias("top_rows"),
        F.coalesce(F.col("_top"), F.lit(0)).cast("double").alias("top_value"),
        F.coalesce(F.col("_all"), F.lit(0)).cast("double").alias("total_value"),
        round_half_away(
            F.try_divide(F.lit(100.0) * F.col("_top").cast("double"), F.col("_all").cast("double")), 1
        ).alias("share_pct"),
    )


def purchase_gaps(fact: DataFrame) -> DataFrame:
    """Each known customer's purchase days with the previous day and the gap in days."""
    days = known_lines(fact).select(
        "customer_id", F.to_date("invoice_date").alias("purchase_date")
    ).distinct()
    w = Window.partitionBy("customer_id").orderBy("purchase_date")
    prev = F.lag("purchase_date").over(w)
    return days.select(
        "customer_id",
        "purchase_date",
        prev.alias("previous_date"),
        F.datediff("purchase_date", prev).cast("int").alias("gap_days"),
    )


def repurchase_curve(lines: DataFrame) -> DataFrame:
    """Share of customers still away, by days since their first, second and each later purchase day.

    Customers who haven't returned by the latest line of all count as waiting
    until then and not as lost (a Kaplan-Meier estimate).
    """
    in_time = Window.partitionBy("customer_id").orderBy("purchase_date")
    latest = lines.agg(F.max(F.to_date("invoice_date")).alias("_latest"))
    following = F.lead("purchase_date").over(in_time)
    # The latest day is a single row.
    waits = purchase_gaps(lines).crossJoin(F.broadcast(latest)).select(
        F.row_number().over(in_time).cast("int").alias("purchase_no"),
        F.datediff(F.coalesce(following, "_latest"), "purchase_date").cast("int").alias("days"),
        following.isNotNull().alias("_back"),
    )
    ends = waits.groupBy("purchase_no", "days").agg(F.count(F.lit(1)).alias("_ended"), F.count_if("_back").alias("returned"))
    # One row per number of days, which the calendar bounds.
    longest_first = Window.partitionBy("purchase_no").orderBy(F.desc("days"))
    curve = ends.withColumn("waiting", F.sum("_ended").over(longest_first)).where("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("waiting")).over(Window.partitionBy("purchase_no").orderBy("days"))
    return curve.select("purchase_no", "days", "waiting", "returned", stayed.alias("share_waiting"))


def _intervals(fact: DataFrame) -> DataFrame:
    gaps = purchase_gaps(fact).where(F.col("gap_days").isNotNull())
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gaps"),
        F.avg("gap_days").alias("_avg"),
        F.min("gap_days").cast("int").alias("min_gap_days"),
        F.max("gap_days").cast("int").alias("max_gap_days"),
    ).select(
        "customer_id",
        F.col("gaps").cast("bigint"),
        (F.col("gaps") + 1).cast("bigint").alias("purchase_days"),
        round_half_away(F.col("_avg"), 1).alias("avg_gap_days"),
        "min_gap_days",
        "max_gap_days",
    )


def purchase_intervals(fact: DataFrame, min_gaps: int = 4, n: int | None = 20) -> DataFrame:
    """Regular customers (at least ``min_gaps`` gaps) who return most often."""
    out = (
        _intervals(fact)
        .where(F.col("gaps") >= min_gaps)
        .select("customer_id", "purchase_days", "avg_gap_days", "min_gap_days", "max_gap_days")
        .orderBy("avg_gap_days", "customer_id")
    )
    return out if n is None else out.limit(n)


def purchase_intervals_all(fact: DataFrame) -> DataFrame:
    """Purchase rhythm of every customer with at least one gap."""
    return _intervals(fact)


def customer_profile(fact: DataFrame, customers: DataFrame, segments: DataFrame) -> DataFrame:
    """One row per dimension customer: value, activity, cohort, rhythm, returns, segment.

    One aggregate over the customer's lines gives everything but the segment.
    The mean gap between consecutive purchase days telescopes to
    (last day - first day) / (days - 1), so no window is needed.
    """
    sale = ~F.col("is_cancellation")
    per = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_distinct(F.when(sale, F.col("invoice_no"))).alias("orders"),
            F.sum(F.when(sale, money("revenue"))).alias("_rev"),
            F.min(F.when(sale, F.col("invoice_date"))).alias("first_purchase"),
            F.max(F.when(sale, F.col("invoice_date"))).alias("last_purchase"),
            F.count_distinct(F.when(sale, F.to_date("invoice_date"))).alias("purchase_days"),
            F.sum(F.when(~sale, F.abs("quantity"))).alias("_returned"),
        )
    )
    seg = segments.select("customer_id", "segment")
    joined = (
        customers.select("customer_id", F.col("country").alias("home_country"))
        .join(per, "customer_id", "left")
        .join(seg, "customer_id", "left")
    )
    days = F.coalesce(F.col("purchase_days"), F.lit(0))
    span = F.datediff(F.to_date("last_purchase"), F.to_date("first_purchase"))
    return joined.select(
        "customer_id",
        "home_country",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        round_money(F.coalesce(F.col("_rev"), F.lit(0)), 2).alias("lifetime_value"),
        "first_purchase",
        "last_purchase",
        days.cast("bigint").alias("purchase_days"),
        month_start("first_purchase").alias("cohort_month"),
        round_half_away(F.when(days > 1, span / (days - 1)), 1).alias("avg_gap_days"),
        F.coalesce(F.col("_returned"), F.lit(0)).cast("bigint").alias("units_returned"),
        "segment",
    )


# SQL statements of the same reports, for checking against an independent engine.
def _reference_sql():
    from tillpoint.functions.sql_text import ddiv, msum, pct, rdouble, rmoney
    from tillpoint.operators.dimensions import warehouse_sql as w

    known = "(SELECT * FROM fact WHERE NOT is_cancellation AND customer_id IS NOT NULL)"
    value = f"""
        SELECT customer_id, country, count(DISTINCT invoice_no) AS orders,
               {rmoney(msum('revenue'), 2)} AS lifetime_value,
               {rdouble(ddiv(msum('revenue'), 'count(revenue)'), 2)} AS avg_line_value,
               min(invoice_date) AS first_purchase, max(invoice_date) AS last_purchase
        FROM {known} k GROUP BY customer_id, country"""
    ranked = f"""
        SELECT CAST(rank() OVER (ORDER BY lifetime_value DESC NULLS LAST) AS INTEGER) AS value_rank,
               customer_id, country, orders, lifetime_value,
               CAST(ntile(10) OVER (ORDER BY lifetime_value DESC NULLS LAST, customer_id, country ASC NULLS LAST) AS INTEGER) AS decile,
               {rdouble(pct('lifetime_value', 'sum(CAST(lifetime_value AS DECIMAL(24,6))) OVER ()'), 3)} AS share_pct
        FROM ({value})"""
    gaps = f"""
        SELECT customer_id, purchase_date,
               lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date) AS previous_date,
               CAST(date_diff('day', lag(purchase_date) OVER (PARTITION BY customer_id ORDER BY purchase_date), purchase_date) AS INTEGER) AS gap_days
        FROM (SELECT DISTINCT customer_id, CAST(invoice_date AS DATE) AS purchase_date FROM {known} k)"""
    intervals = f"""
        SELECT customer_id, CAST(count(*) AS BIGINT) AS gaps, CAST(count(*) + 1 AS BIGINT) AS purchase_days,
               {rdouble('avg(gap_days)', 1)} AS avg_gap_days, min(gap_days) AS min_gap_days, max(gap_days) AS max_gap_days
        FROM ({gaps}) WHERE gap_days IS NOT NULL GROUP BY customer_id"""
    return {
        "customer_value": w(value),
        "customer_value_ranking": w(
            f"SELECT * FROM ({ranked}) ORDER BY lifetime_value DESC NULLS LAST, customer_id, country ASC NULLS LAST LIMIT 20"
        ),
        "customer_value_ranking_all": w(f"SELECT * FROM ({ranked}) ORDER BY value_rank, customer_id, country"),
        "top_decile_revenue_share": w(
            f"""SELECT CAST(coalesce(max(ceil(n / 10.0)), 0) AS BIGINT) AS top_rows,
                   CAST(coalesce(sum(CAST(lifetime_value AS DECIMAL(24,6))) FILTER (WHERE p <= ceil(n / 10.0)), 0) AS DOUBLE) AS top_value,
                   CAST(coalesce(sum(CAST(lifetime_value AS DECIMAL(24,6))), 0) AS DOUBLE) AS total_value,
                   {rdouble(pct('sum(CAST(lifetime_value AS DECIMAL(24,6))) FILTER (WHERE p <= ceil(n / 10.0))', 'sum(CAST(lifetime_value AS DECIMAL(24,6)))'), 1)} AS share_pct
            FROM (SELECT lifetime_value, row_number() OVER (ORDER BY lifetime_value DESC NULLS LAST) AS p,
                         count(*) OVER () AS n FROM ({value}))"""
        ),
        "purchase_gaps": w(gaps),
        "purchase_intervals": w(
            f"""SELECT customer_id, purchase_days, avg_gap_days, min_gap_days, max_gap_days
            FROM ({intervals}) WHERE gaps >= 4 ORDER BY avg_gap_days, customer_id LIMIT 20"""
        ),
        "purchase_intervals_all": w(intervals),
    }


REFERENCE_SQL = _reference_sql()
