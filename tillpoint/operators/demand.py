"""Units that products will sell, and the stock that covers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.rfm import snapshot_day
from tillpoint.session import freeze

PERIOD_DAYS = 28
# Periods that a product's usual level comes from, and forecasts that show how far off such levels are.
LEVEL_PERIODS = 6
PAST_FORECASTS = 6
PERIODS_PER_YEAR = 13
COVERED = 0.9


def _levels(lines: DataFrame) -> DataFrame:
    """Each product's usual and actual units at the starts of the latest periods.

    ``back`` counts the periods from a start to the snapshot. ``level`` is the
    mean logarithm of the units of the periods before, so that single bulk
    orders weigh little; ``sold`` is the logarithm of the units that followed.
    """
    ago = F.floor((F.datediff("snapshot", F.to_date("invoice_date")) - 1) / PERIOD_DAYS).cast("int")
    sales = lines.where("NOT is_cancellation AND stock_code IS NOT NULL")
    # The snapshot is a single row.
    periods = sales.crossJoin(F.broadcast(snapshot_day(lines))).groupBy("snapshot", "stock_code", ago.alias("ago")).agg(F.sum("quantity").alias("units"))
    # One entry per period with sales, so a product's history stays short.
    history = periods.groupBy("snapshot", "stock_code").agg(
        F.map_from_entries(F.collect_list(F.struct("ago", "units"))).alias("units"), F.max("ago").alias("first")
    )
    starts = F.sequence(F.lit(0), F.least("first", F.lit(PERIODS_PER_YEAR + 1)))
    placed = history.select("*", F.explode(starts).alias("back"))
    units = lambda ago: F.coalesce(F.try_element_at("units", ago), F.lit(0))
    log_units = lambda ago: F.log1p(F.greatest(units(ago), F.lit(0)).cast("double"))
    before = F.sequence("back", F.least(F.col("first"), F.col("back") + LEVEL_PERIODS - 1))
    total = F.aggregate(F.transform(before, log_units), F.lit(0.0), lambda a, b: a + b)
    return placed.select(
        F.date_sub("snapshot", F.col("back") * PERIOD_DAYS).alias("as_of"),
        "stock_code",
        "back",
        (total / F.size(before)).alias("level"),
        F.when(F.col("back") > 0, units(F.col("back") - 1)).alias("actual_units"),
        F.when(F.col("back") > 0, log_units(F.col("back") - 1)).alias("sold"),
    )


def demand_forecast(lines: DataFrame) -> DataFrame:
    """Units of each product in the 28 days from the snapshot, and from 28 days before it.

    A forecast is the product's usual level, moved by what the season did to
    all products a year earlier. How far sales then lie from it is read from
    the forecasts of the periods before, among products of similar level:
    ``units`` is the middle, and ``stock_level`` covers nine cases in ten.
    Later lines have no influence. Without earlier periods both are the level.
    """
    levels = freeze(_levels(lines))
    seasons = levels.where("back > 0").groupBy("back").agg(F.avg(F.col("sold") - F.col("level")).alias("season"))
    # Products that sell more vary less, so errors are compared at the level that the season leads to.
    expected = (F.col("level") + F.coalesce("season", F.lit(0.0))).alias("expected")
    size = F.floor("expected").cast("int")
    errors = levels.join(seasons, "back").select("back", "sold", expected).withColumns({"size": size, "error": F.col("sold") - F.col("expected")})
    # Each past forecast serves the backtest, the forecast or both.
    asked = F.explode(F.array(F.lit(0), F.lit(1))).alias("asked")
    past = errors.select("*", asked).where(F.col("back").between(F.col("asked") + 1, F.col("asked") + PAST_FORECASTS))
    spread = F.percentile_approx("error", [0.5, COVERED], 10000)
    by_size = past.groupBy(F.col("asked").alias("back"), "size").agg(spread.alias("own"))
    overall = past.groupBy(F.col("asked").alias("back")).agg(spread.alias("all"))
    year_ago = seasons.select((F.col("back") - PERIODS_PER_YEAR).alias("back"), "season")
    forecast = levels.where("back <= 1").join(year_ago, "back", "left").select("*", expected).withColumn("size", size)
    forecast = forecast.join(by_size, ["back", "size"], "left").join(overall, "back", "left")
    error = F.coalesce("own", "all", F.array(F.lit(0.0), F.lit(0.0)))
    units, stock = (F.greatest(F.expm1(F.col("expected") + error[i]), F.lit(0.0)) for i in (0, 1))
    return forecast.select("as_of", "stock_code", units.alias("units"), stock.alias("stock_level"), "actual_units")
