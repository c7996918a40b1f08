"""Products to offer each customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.operators.customers import known_lines
from tillpoint.operators.dimensions import most_frequent_value
from tillpoint.operators.ordering import with_positions
from tillpoint.operators.rfm import snapshot_day
from tillpoint.session import freeze

OFFERS = 10
BACKTEST_DAYS = 30
# Countries with fewer customers share one ranking.
MARKET_CUSTOMERS = 50


def _markets(before: DataFrame) -> DataFrame:
    """(as_of, customer_id, market): the country on most of a customer's lines, empty for small countries."""
    who = F.struct("as_of", "customer_id").alias("who")
    home = most_frequent_value(before.select(who, "country"), "who", "country").select("who.*", "country")
    large = home.groupBy("as_of", "country").agg(F.count("*").alias("customers")).where(F.col("customers") >= MARKET_CUSTOMERS)
    market = F.when(F.col("customers").isNotNull(), F.col("country")).otherwise("").alias("market")
    return home.join(large, ["as_of", "country"], "left").select("as_of", "customer_id", market)


def _rankings(bought: DataFrame, customers: DataFrame) -> DataFrame:
    """(as_of, market, stock_code, place): every product sold so far, the most widely bought first.

    A product's score is the share of the market's customers who bought it plus
    the share of all customers, so products new to a market have a place too.
    """
    sizes = customers.groupBy("as_of", "market").agg(F.count("*").alias("size"))
    # One entry per large country.
    markets = sizes.groupBy("as_of").agg(F.collect_list(F.struct("market", "size")).alias("markets"), F.sum("size").alias("everybody"))
    local = bought.groupBy("as_of", "market", "stock_code").agg(F.count("*").alias("buyers"))
    overall = local.groupBy("as_of", "stock_code").agg(F.sum("buyers").alias("all_buyers")).join(F.broadcast(markets), "as_of")
    scored = (
        overall.select("as_of", "stock_code", (F.col("all_buyers") / F.col("everybody")).alias("share"), F.inline("markets"))
        .join(local, ["as_of", "market", "stock_code"], "left")
        .select("as_of", "market", "stock_code", (F.coalesce("buyers", F.lit(0)) / F.col("size") + F.col("share")).alias("score"))
    )
    order = [("as_of", True, True), ("market", True, True), ("score", False, True), ("stock_code", True, True)]
    placed = with_positions(scored, order, "position")
    first = placed.groupBy("as_of", "market").agg(F.min("position").alias("first"))
    return placed.join(F.broadcast(first), ["as_of", "market"]).select(
        "as_of", "market", "stock_code", (F.col("position") - F.col("first") + 1).alias("place")
    )


def product_recommendations(lines: DataFrame) -> DataFrame:
    """Ten products that each customer hasn't bought yet, as of the snapshot and of 30 days before it.

    Customers get the best places of their market's ranking that they haven't
    bought. Those places follow from counting: if a customer's i-th bought
    product has place p, then p - i unbought ones lie before it. So no customer
    is compared with all products. ``bought`` tells for the earlier day whether
    the customer then bought the product; lines from a day on have no influence
    on its choice.
    """
    # Cleaning compares all lines, so what it leaves is kept for the steps below.
    lines = freeze(lines.select("is_cancellation", "customer_id", "stock_code", "country", "invoice_date"))
    # The snapshot is a single row.
    snapshot = F.broadcast(snapshot_day(lines))
    as_of = F.explode(F.array("snapshot", F.date_sub("snapshot", BACKTEST_DAYS))).alias("as_of")
    sold = known_lines(lines).where("stock_code IS NOT NULL").withColumn("day", F.to_date("invoice_date"))
    spans = sold.groupBy("customer_id", "stock_code").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    purchases = freeze(
        spans.crossJoin(snapshot)
        .select("customer_id", "stock_code", "first", "last", as_of)
        .select("as_of", "customer_id", "stock_code", (F.col("first") < F.col("as_of")).alias("earlier"), (F.col("last") >= F.col("as_of")).alias("later"))
    )
    seen = sold.crossJoin(snapshot).select("customer_id", "country", "day", as_of)
    customers = freeze(_markets(seen.where("day < as_of")))
    bought = freeze(purchases.where("earlier").join(customers, ["as_of", "customer_id"]))
    rankings = freeze(_rankings(bought, customers))

    # One row per product that the customer bought.
    in_order = Window.partitionBy("as_of", "customer_id").orderBy("place")
    passed = bought.join(rankings, ["as_of", "market", "stock_code"]).withColumn("unbought", F.col("place") - F.row_number().over(in_order))
    places = F.array(*[F.count_if(F.col("unbought") < n) + n for n in range(1, OFFERS + 1)])
    free = passed.groupBy("as_of", "market", "customer_id").agg(places.alias("places"))
    offers = free.select("as_of", "market", "customer_id", F.posexplode("places").alias("position", "place")).join(rankings, ["as_of", "market", "place"])
    later = purchases.where("later").select("as_of", "customer_id", "stock_code", "later")
    backtest = offers.join(later, ["as_of", "customer_id", "stock_code"], "left").join(snapshot)
    return backtest.select(
        "as_of",
        "customer_id",
        (F.col("position") + 1).alias("position"),
        "stock_code",
        F.when(F.col("as_of") < F.col("snapshot"), F.coalesce("later", F.lit(False))).alias("bought"),
    )
