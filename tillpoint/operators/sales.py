"""Sales reports over the fact table: KPIs, trends, products, markets, returns.

Populations: *all* lines (net of cancellations) or *sales* lines (not a
cancellation; anonymous lines count). Money totals are exact decimal sums;
ratios are doubles rounded half away from zero. Calendar columns are derived
from ``invoice_date`` directly, which equals joining ``dim_date`` and saves a
join. Wherever a dimension is needed, the fact is aggregated first and the
much smaller result is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import (
    day_of_week,
    money,
    money_sum,
    month_start,
    ratio_pct,
    round_half_away,
    round_money,
)
from tillpoint.operators.ordering import rank_of, with_positions


def sales_lines(fact: DataFrame) -> DataFrame:
    """Lines that are not cancellations."""
    return fact.where(~F.col("is_cancellation"))


def _limit(df: DataFrame, n: int | None) -> DataFrame:
    return df if n is None else df.limit(n)


def overall_kpis(fact: DataFrame) -> DataFrame:
    """Orders, customers, products, net revenue, order value and cancellation share."""
    agg = fact.agg(
        F.count_distinct("invoice_no").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_key").alias("products"),
        money_sum("revenue").alias("_rev"),
        F.count_if(F.col("is_cancellation")).alias("_cancelled"),
        F.count(F.lit(1)).alias("_lines"),
    )
    return agg.select(
        "orders",
        "customers",
        "products",
        round_money(F.col("_rev"), 0).alias("revenue"),
        round_half_away(F.try_divide(F.col("_rev").cast("double"), F.col("orders")), 2).alias(
            "avg_order_value"
        ),
        round_half_away(ratio_pct(F.col("_cancelled"), F.col("_lines")), 2).alias(
            "cancellation_pct"
        ),
    )


def monthly_sales(fact: DataFrame) -> DataFrame:
    """Per month of sales: exact revenue, orders and active customers (unrounded)."""
    return (
        sales_lines(fact)
        .groupBy(month_start("invoice_date").alias("month_start"))
        .agg(
            money_sum("revenue").alias("_rev"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("active_customers"),
        )
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Gross sales per calendar month with order and active-customer counts."""
    return (
        monthly_sales(fact)
        .select(
            "month_start",
            round_money(F.col("_rev"), 0).alias("revenue"),
            "orders",
            "active_customers",
        )
        .orderBy("month_start")
    )


def _by_description(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Sales grouped by product description (codes sharing one merge).

    Lines are first reduced to (product_key, customer_id) pairs, so the join
    to the product dimension reads pairs rather than lines.
    """
    pairs = (
        sales_lines(fact)
        .where(F.col("product_key").isNotNull())
        .groupBy("product_key", "customer_id")
        .agg(F.sum("quantity").alias("_qty"), money_sum("revenue").alias("_rev"))
    )
    named = pairs.join(products.select("product_key", "description"), "product_key")
    return named.groupBy(F.col("description").alias("product")).agg(
        F.sum("_qty").cast("bigint").alias("units_sold"),
        F.sum("_rev").alias("_rev"),
        F.count_distinct("customer_id").alias("customers"),
    )


def top_products(fact: DataFrame, products: DataFrame, n: int | None = 10) -> DataFrame:
    """The n best-selling descriptions by rounded gross revenue."""
    out = _by_description(fact, products).select(
        "product", "units_sold", round_money(F.col("_rev"), 0).alias("revenue"), "customers"
    )
    return _limit(out.orderBy(F.col("revenue").desc(), F.col("product").asc_nulls_last()), n)


def top_products_all(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every description with its revenue rank (1 + groups with higher rounded revenue)."""
    groups = _by_description(fact, products).select(
        "product", "units_sold", round_money(F.col("_rev"), 0).alias("revenue"), "customers"
    )
    placed = with_positions(groups, [("revenue", False, True), ("product", True, True)], "_pos")
    ranked = rank_of(placed, ["revenue"], "_pos", "revenue_rank")
    return ranked.select(
        "product", "units_sold", "revenue", "customers", "revenue_rank"
    ).orderBy("revenue_rank", F.col("product").asc_nulls_last())


def country_sales(fact: DataFrame) -> DataFrame:
    """Per country (null a group): customers, orders, exact revenue and share of all."""
    grouped = sales_lines(fact).groupBy("country").agg(
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("invoice_no").alias("orders"),
        money_sum("revenue").alias("_rev"),
    )
    # One row per country, so the grand total window is small.
    total = F.sum("_rev").over(Window.partitionBy())
    return grouped.withColumn(
        "_share", F.try_divide(F.lit(100.0) * F.col("_rev").cast("double"), total.cast("double"))
    )


def revenue_by_country(fact: DataFrame, n: int | None = 15) -> DataFrame:
    """The n countries with the most gross revenue, with customers, orders and share."""
    out = country_sales(fact).select(
        "country",
        "customers",
        "orders",
        round_money(F.col("_rev"), 0).alias("revenue"),
        round_half_away(F.col("_share"), 2).alias("share_pct"),
    )
    return _limit(out.orderBy(F.col("revenue").desc(), F.col("country").asc_nulls_last()), n)


def avg_order_value_by_country(fact: DataFrame) -> DataFrame:
    """Average order value, revenue and share of every country."""
    return country_sales(fact).select(
        "country",
        "orders",
        "customers",
        round_money(F.col("_rev"), 2).alias("revenue"),
        round_half_away(F.try_divide(F.col("_rev").cast("double"), F.col("orders")), 2).alias(
            "avg_order_value"
        ),
        round_half_away(F.col("_share"), 2).alias("share_pct"),
    )


def revenue_by_hour(fact: DataFrame) -> DataFrame:
    """Gross sales by hour of day."""
    return (
        sales_lines(fact)
        .groupBy(F.hour("invoice_date").alias("hour"))
        .agg(F.count_distinct("invoice_no").alias("orders"), money_sum("revenue").alias("_rev"))
        .select("hour", "orders", round_money(F.col("_rev"), 0).alias("revenue"))
        .orderBy("hour")
    )


def revenue_by_weekday(fact: DataFrame) -> DataFrame:
    """Gross sales by day of week, Sunday (0) first."""
    return (
        sales_lines(fact)
        .groupBy(
            F.date_format("invoice_date", "EEEE").alias("day_name"),
            day_of_week("invoice_date").alias("day_of_week"),
        )
        .agg(money_sum("revenue").alias("_rev"))
        .select("day_name", "day_of_week", round_money(F.col("_rev"), 0).alias("revenue"))
        .orderBy("day_of_week")
    )


def weekday_hour_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue and orders per (day of week, hour of day)."""
    return (
        sales_lines(fact)
        .groupBy(
            day_of_week("invoice_date").alias("day_of_week"),
            F.hour("invoice_date").alias("hour"),
        )
        .agg(F.count_distinct("invoice_no").alias("orders"), money_sum("revenue").alias("_rev"))
        .select("day_of_week", "hour", "orders", round_money(F.col("_rev"), 0).alias("revenue"))
        .orderBy("day_of_week", "hour")
    )


def country_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Gross revenue, orders and customers per (country, month)."""
    return (
        sales_lines(fact)
        .groupBy("country", month_start("invoice_date").alias("month_start"))
        .agg(
            money_sum("revenue").alias("_rev"),
            F.count_distinct("invoice_no").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
        )
        .select(
            "country",
            "month_start",
            round_money(F.col("_rev"), 2).alias("revenue"),
            "orders",
            "customers",
        )
    )


def cancellation_rate_by_country(fact: DataFrame) -> DataFrame:
    """Share of lines and value cancelled in each country."""
    canc = F.col("is_cancellation")
    return (
        fact.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(canc).alias("cancellation_lines"),
            F.sum(F.when(canc, money("revenue"))).alias("_cancelled"),
            F.sum(F.when(~canc, money("revenue"))).alias("_gross"),
        )
        .select(
            "country",
            F.col("lines").cast("bigint"),
            F.col("cancellation_lines").cast("bigint"),
            round_half_away(ratio_pct(F.col("cancellation_lines"), F.col("lines")), 2).alias(
                "cancellation_pct"
            ),
            round_money(-F.coalesce(F.col("_cancelled"), F.lit(0)), 2).alias("cancelled_value"),
            round_money(F.coalesce(F.col("_gross"), F.lit(0)), 2).alias("gross_revenue"),
        )
    )


def product_returns(fact: DataFrame) -> DataFrame:
    """Per product key: units sold, units returned, gross revenue and buyers (exact)."""
    canc = F.col("is_cancellation")
    return (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key")
        .agg(
            F.coalesce(F.sum(F.when(~canc, F.col("quantity"))), F.lit(0)).cast("bigint").alias(
                "units_sold"
            ),
            F.coalesce(F.sum(F.when(canc, F.abs("quantity"))), F.lit(0)).cast("bigint").alias(
                "units_returned"
            ),
            F.coalesce(F.sum(F.when(~canc, money("revenue"))), F.lit(0).cast("decimal(24,6)")).alias(
                "_gross"
            ),
            F.count_distinct("customer_id").alias("customers"),
        )
    )


def _return_rates(fact: DataFrame, products: DataFrame, sold_over: int) -> DataFrame:
    rates = product_returns(fact).where(F.col("units_sold") > sold_over)
    named = rates.join(products.select("product_key", F.col("description").alias("product")), "product_key")
    return named.select(
        "product_key",
        "product",
        "units_sold",
        "units_returned",
        round_half_away(ratio_pct(F.col("units_returned"), F.col("units_sold")), 1).alias(
            "return_rate_pct"
        ),
        round_money(F.col("_gross"), 0).alias("gross_revenue"),
    )


def product_return_rates(
    fact: DataFrame, products: DataFrame, sold_over: int = 500, n: int | None = 15
) -> DataFrame:
    """Well-selling products (sold > ``sold_over``) with the highest return rates."""
    out = _return_rates(fact, products, sold_over).orderBy(
        F.col("return_rate_pct").desc(), F.col("product_key")
    )
    return _limit(out, n)


def month_over_month(fact: DataFrame) -> DataFrame:
    """Monthly gross revenue against the previous observed month, with running total."""
    return monthly_growth(fact).select(
        "month_start",
        "revenue",
        "previous_revenue",
        "revenue_change",
        "growth_pct",
        "cumulative_revenue",
    ).orderBy("month_start")


def monthly_growth(fact: DataFrame) -> DataFrame:
    """All monthly measures: exact sums compared first, rounded last.

    One row per month, so an ordered window over all months is small.
    """
    months = monthly_sales(fact)
    w = Window.orderBy("month_start")
    prev = F.lag("_rev").over(w)
    running = F.sum("_rev").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    staged = months.select(
        "month_start",
        "orders",
        "active_customers",
        "_rev",
        prev.alias("_prev"),
        running.alias("_cum"),
    )
    change = F.col("_rev") - F.col("_prev")
    return staged.select(
        "month_start",
        "orders",
        "active_customers",
        round_money(F.col("_rev"), 0).alias("revenue"),
        round_half_away(F.try_divide(F.col("_rev").cast("double"), F.col("orders")), 2).alias(
            "avg_order_value"
        ),
        round_money(F.col("_prev"), 0).alias("previous_revenue"),
        round_money(change, 0).alias("revenue_change"),
        round_half_away(
            F.try_divide(
                F.lit(100.0) * change.cast("double"),
                F.when(F.col("_prev") != 0, F.col("_prev").cast("double")),
            ),
            1,
        ).alias("growth_pct"),
        round_money(F.col("_cum"), 0).alias("cumulative_revenue"),
    )


def monthly_kpis_with_growth(fact: DataFrame) -> DataFrame:
    """One monthly management table: orders, customers, revenue, order value, growth."""
    return monthly_growth(fact).select(
        "month_start",
        "orders",
        "active_customers",
        "revenue",
        "avg_order_value",
        "previous_revenue",
        "growth_pct",
        "cumulative_revenue",
    ).orderBy("month_start")


def top_markets(fact: DataFrame, n: int | None = 8) -> DataFrame:
    """The n countries with the highest unrounded gross revenue."""
    totals = sales_lines(fact).groupBy("country").agg(money_sum("revenue").alias("_rev"))
    ordered = totals.orderBy(F.col("_rev").desc_nulls_last(), F.col("country").asc_nulls_last())
    return _limit(ordered, n).select("country")


def _top_products_in(fact: DataFrame, products: DataFrame, k: int) -> DataFrame:
    pre = fact.where(F.col("product_key").isNotNull()).groupBy("country", "product_key").agg(
        money_sum("revenue").alias("_rev")
    )
    named = pre.join(products.select("product_key", F.col("description").alias("product")), "product_key")
    groups = named.groupBy("country", "product").agg(F.sum("_rev").alias("_rev"))
    w = Window.partitionBy("country").orderBy(F.col("_rev").desc_nulls_last())
    ranked = groups.withColumn("country_rank", F.rank().over(w)).where(F.col("country_rank") <= k)
    return ranked.select(
        "country",
        "product",
        round_money(F.col("_rev"), 0).alias("revenue"),
        F.col("country_rank").cast("int"),
    ).orderBy(F.col("country").asc_nulls_last(), "country_rank", F.col("product").asc_nulls_last())


def top_products_per_country(
    fact: DataFrame, products: DataFrame, markets: int = 8, k: int = 3
) -> DataFrame:
    """The k best-selling descriptions in each of the largest markets, ties kept."""
    sales = sales_lines(fact)
    # At most ``markets`` rows: a bounded broadcast.
    chosen = F.broadcast(top_markets(fact, markets))
    in_markets = sales.join(chosen, sales["country"].eqNullSafe(chosen["country"]), "left_semi")
    return _top_products_in(in_markets, products, k)


def top_products_per_country_all(fact: DataFrame, products: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling descriptions in every country, ties kept."""
    return _top_products_in(sales_lines(fact), products, k)


def product_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: sales, returns, exact revenue and buyers (those who only cancelled too)."""
    agg = product_returns(fact)
    return agg.join(products.select("product_key", "stock_code", "description"), "product_key").select(
        "product_key",
        "stock_code",
        "description",
        "units_sold",
        "units_returned",
        "_gross",
        "customers",
    )


def product_scorecard(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Every product with sales, returns, return rate, revenue, buyers and revenue rank."""
    perf = product_performance(fact, products)
    placed = with_positions(perf, [("_gross", False, True), ("product_key", True, True)], "_pos")
    ranked = rank_of(placed, ["_gross"], "_pos", "revenue_rank")
    return ranked.select(
        "product_key",
        "stock_code",
        "description",
        "units_sold",
        "units_returned",
        round_half_away(
            F.when(F.col("units_sold") > 0, ratio_pct(F.col("units_returned"), F.col("units_sold"))),
            1,
        ).alias("return_rate_pct"),
        round_money(F.col("_gross"), 2).alias("revenue"),
        "customers",
        "revenue_rank",
    ).orderBy("revenue_rank", "product_key")


# SQL statements of the same reports, for checking against an independent engine.
def _reference_sql():
    from tillpoint.functions.sql_text import ddiv, msum, pct, rdouble, rmoney
    from tillpoint.operators.dimensions import warehouse_sql as w

    sales = "(SELECT * FROM fact WHERE NOT is_cancellation)"
    month = "CAST(date_trunc('month', invoice_date) AS DATE)"
    desc_groups = f"""
        SELECT p.description AS product, CAST(sum(f.quantity) AS BIGINT) AS units_sold,
               {rmoney(msum('f.revenue'), 0)} AS revenue, count(DISTINCT f.customer_id) AS customers
        FROM {sales} f JOIN dim_product p ON f.product_key = p.product_key
        GROUP BY p.description"""
    country = f"""
        SELECT country, count(DISTINCT customer_id) AS customers, count(DISTINCT invoice_no) AS orders,
               {msum('revenue')} AS rev
        FROM {sales} s GROUP BY country"""
    returns = f"""
        SELECT f.product_key, p.description AS product,
               CAST(coalesce(sum(CASE WHEN NOT is_cancellation THEN quantity END), 0) AS BIGINT) AS units_sold,
               CAST(coalesce(sum(CASE WHEN is_cancellation THEN abs(quantity) END), 0) AS BIGINT) AS units_returned,
               coalesce({msum('CASE WHEN NOT is_cancellation THEN revenue END')}, 0) AS gross,
               count(DISTINCT customer_id) AS customers, p.stock_code, p.description
        FROM fact f JOIN dim_product p ON f.product_key = p.product_key
        GROUP BY f.product_key, p.description, p.stock_code"""
    growth = f"""
        WITH m AS (
            SELECT {month} AS month_start, count(DISTINCT invoice_no) AS orders,
                   count(DISTINCT customer_id) AS active_customers, {msum('revenue')} AS rev
            FROM {sales} s GROUP BY 1
        ), l AS (
            SELECT *, lag(rev) OVER (ORDER BY month_start) AS prev,
                   sum(rev) OVER (ORDER BY month_start ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
            FROM m
        )
        SELECT month_start, orders, active_customers, {rmoney('rev', 0)} AS revenue,
               {rdouble(ddiv('rev', 'orders'), 2)} AS avg_order_value,
               {rmoney('prev', 0)} AS previous_revenue, {rmoney('rev - prev', 0)} AS revenue_change,
               {rdouble(pct('rev - prev', 'prev'), 1)} AS growth_pct,
               {rmoney('cum', 0)} AS cumulative_revenue
        FROM l"""
    per_country_desc = f"""
        SELECT f.country, p.description AS product, {msum('f.revenue')} AS rev
        FROM {{rows}} f JOIN dim_product p ON f.product_key = p.product_key
        GROUP BY f.country, p.description"""
    ranked = """
        SELECT country, product, {rev} AS revenue, CAST(country_rank AS INTEGER) AS country_rank FROM (
            SELECT *, rank() OVER (PARTITION BY country ORDER BY rev DESC) AS country_rank FROM ({inner}))
        WHERE country_rank <= 3"""
    top8 = f"""(SELECT country FROM (SELECT country, {msum('revenue')} AS rev FROM {sales} s GROUP BY country)
                ORDER BY rev DESC NULLS LAST, country ASC NULLS LAST LIMIT 8)"""
    in_top8 = f"(SELECT * FROM {sales} s WHERE country IN (SELECT country FROM {top8} t) OR (country IS NULL AND EXISTS (SELECT 1 FROM {top8} t WHERE country IS NULL)))"
    return {
        "overall_kpis": w(
            f"""SELECT count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers,
                count(DISTINCT product_key) AS products, {rmoney(msum('revenue'), 0)} AS revenue,
                {rdouble(ddiv(msum('revenue'), 'count(DISTINCT invoice_no)'), 2)} AS avg_order_value,
                {rdouble(pct('count(*) FILTER (WHERE is_cancellation)', 'count(*)'), 2)} AS cancellation_pct
            FROM fact"""
        ),
        "monthly_revenue": w(
            f"""SELECT {month} AS month_start, {rmoney(msum('revenue'), 0)} AS revenue,
                count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS active_customers
            FROM {sales} s GROUP BY 1 ORDER BY 1"""
        ),
        "top_products": w(f"SELECT * FROM ({desc_groups}) ORDER BY revenue DESC, product ASC NULLS LAST LIMIT 10"),
        "top_products_all": w(
            f"""SELECT *, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS revenue_rank
            FROM ({desc_groups}) ORDER BY revenue_rank, product"""
        ),
        "revenue_by_country": w(
            f"""SELECT country, customers, orders, {rmoney('rev', 0)} AS revenue,
                {rdouble(pct('rev', 'sum(rev) OVER ()'), 2)} AS share_pct
            FROM ({country}) ORDER BY revenue DESC, country ASC NULLS LAST LIMIT 15"""
        ),
        "avg_order_value_by_country": w(
            f"""SELECT country, orders, customers, {rmoney('rev', 2)} AS revenue,
                {rdouble(ddiv('rev', 'orders'), 2)} AS avg_order_value,
                {rdouble(pct('rev', 'sum(rev) OVER ()'), 2)} AS share_pct
            FROM ({country})"""
        ),
        "revenue_by_hour": w(
            f"""SELECT CAST(hour(invoice_date) AS INTEGER) AS hour, count(DISTINCT invoice_no) AS orders,
                {rmoney(msum('revenue'), 0)} AS revenue FROM {sales} s GROUP BY 1 ORDER BY 1"""
        ),
        "revenue_by_weekday": w(
            f"""SELECT strftime(invoice_date, '%A') AS day_name, CAST(dayofweek(invoice_date) AS BIGINT) AS day_of_week,
                {rmoney(msum('revenue'), 0)} AS revenue FROM {sales} s GROUP BY 1, 2 ORDER BY 2"""
        ),
        "weekday_hour_revenue": w(
            f"""SELECT CAST(dayofweek(invoice_date) AS BIGINT) AS day_of_week, CAST(hour(invoice_date) AS INTEGER) AS hour,
                count(DISTINCT invoice_no) AS orders, {rmoney(msum('revenue'), 0)} AS revenue
            FROM {sales} s GROUP BY 1, 2 ORDER BY 1, 2"""
        ),
        "country_monthly_revenue": w(
            f"""SELECT country, {month} AS month_start, {rmoney(msum('revenue'), 2)} AS revenue,
                count(DISTINCT invoice_no) AS orders, count(DISTINCT customer_id) AS customers
            FROM {sales} s GROUP BY 1, 2"""
        ),
        "cancellation_rate_by_country": w(
            f"""SELECT country, count(*) AS lines, count(*) FILTER (WHERE is_cancellation) AS cancellation_lines,
                {rdouble(pct('count(*) FILTER (WHERE is_cancellation)', 'count(*)'), 2)} AS cancellation_pct,
                {rmoney('-coalesce(' + msum('CASE WHEN is_cancellation THEN revenue END') + ', 0)', 2)} AS cancelled_value,
                {rmoney('coalesce(' + msum('CASE WHEN NOT is_cancellation THEN revenue END') + ', 0)', 2)} AS gross_revenue
            FROM fact GROUP BY country"""
        ),
        "product_return_rates": w(
            f"""SELECT product_key, product, units_sold, units_returned,
                {rdouble(pct('units_returned', 'units_sold'), 1)} AS return_rate_pct, {rmoney('gross', 0)} AS gross_revenue
            FROM ({returns}) WHERE units_sold > 500 ORDER BY return_rate_pct DESC, product_key LIMIT 15"""
        ),
        "product_return_rates_all": w(
            f"""SELECT product_key, product, units_sold, units_returned,
                {rdouble(pct('units_returned', 'units_sold'), 1)} AS return_rate_pct, {rmoney('gross', 0)} AS gross_revenue
            FROM ({returns}) WHERE units_sold > 500 ORDER BY return_rate_pct DESC, product_key"""
        ),
        "month_over_month": w(
            f"""SELECT month_start, revenue, previous_revenue, revenue_change, growth_pct, cumulative_revenue
            FROM ({growth}) ORDER BY month_start"""
        ),
        "monthly_kpis_with_growth": w(
            f"""SELECT month_start, orders, active_customers, revenue, avg_order_value, previous_revenue,
                growth_pct, cumulative_revenue FROM ({growth}) ORDER BY month_start"""
        ),
        "top_markets": w(f"SELECT country FROM {top8} t"),
        "top_products_per_country": w(
            ranked.format(rev=rmoney("rev", 0), inner=per_country_desc.format(rows=in_top8))
            + " ORDER BY country, country_rank, product"
        ),
        "top_products_per_country_all": w(
            ranked.format(rev=rmoney("rev", 0), inner=per_country_desc.format(rows=sales))
            + " ORDER BY country, country_rank, product"
        ),
        "product_scorecard": w(
            f"""SELECT product_key, stock_code, description, units_sold, units_returned,
                CASE WHEN units_sold > 0 THEN {rdouble(pct('units_returned', 'units_sold'), 1)} END AS return_rate_pct,
                {rmoney('gross', 2)} AS revenue, customers,
                CAST(rank() OVER (ORDER BY gross DESC) AS INTEGER) AS revenue_rank
            FROM ({returns}) ORDER BY revenue_rank, product_key"""
        ),
        "product_performance_view": w(
            f"""SELECT product_key, stock_code, description, units_sold, units_returned,
                CAST(gross AS DOUBLE) AS revenue, customers FROM ({returns})"""
        ),
        "monthly_kpi_view": w(
            f"""SELECT {month} AS month_start, count(DISTINCT invoice_no) AS orders,
                count(DISTINCT customer_id) AS active_customers, CAST({msum('revenue')} AS DOUBLE) AS revenue,
                {ddiv(msum('revenue'), 'count(DISTINCT invoice_no)')} AS avg_order_value
            FROM {sales} s GROUP BY 1"""
        ),
    }


REFERENCE_SQL = _reference_sql()
OVERALL_KPIS_SQL = REFERENCE_SQL["overall_kpis"]
MONTHLY_REVENUE_SQL = REFERENCE_SQL["monthly_revenue"]
