"""How often customers will buy, and for how much."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.functions.numeric import money
from tillpoint.operators.customers import known_lines
from tillpoint.operators.rfm import snapshot_day
from tillpoint.session import freeze

HORIZON_DAYS = 90
# Earlier windows that a model learns from; the fourth before a forecast is the same season a year earlier.
PAST_WINDOWS = 4
RECENT_DAYS = (30, 90, 180, 365)
# Purchase days on which a customer's own spending counts as much as everybody's.
USUAL_DAYS = 3


def _histories(lines: DataFrame) -> DataFrame:
    """Each customer's purchases before and in each of the last windows.

    ``back`` counts the windows from a start to the snapshot.
    """
    day = F.to_date("invoice_date").alias("day")
    days = known_lines(lines).groupBy("customer_id", day).agg(F.sum(money("revenue")).cast("double").alias("spent"))
    starts = F.array(*[F.struct(F.lit(n).alias("back"), F.date_sub("snapshot", n * HORIZON_DAYS).alias("as_of")) for n in range(PAST_WINDOWS + 2)])
    # The snapshot is a single row.
    seen = days.crossJoin(F.broadcast(snapshot_day(lines))).select("customer_id", "day", F.coalesce("spent", F.lit(0.0)).alias("spent"), F.inline(starts))
    seen = seen.withColumn("ago", F.datediff("as_of", "day")).where(F.col("ago") > -HORIZON_DAYS)
    before = F.col("ago") > 0
    return (
        seen.groupBy("back", "as_of", "customer_id")
        .agg(
            F.count_if(before).alias("days"),
            F.min(F.when(before, F.col("ago"))).alias("recency"),
            F.max(F.when(before, F.col("ago"))).alias("tenure"),
            F.sum(F.when(before, F.log1p(F.greatest("spent", F.lit(0.0))))).alias("log_spent"),
            F.sum(F.when(before, F.col("spent")).otherwise(0.0)).alias("spent"),
            F.count_if(~before).alias("actual_days"),
            F.sum(F.when(~before, F.col("spent")).otherwise(0.0)).alias("actual_revenue"),
            *[F.count_if(before & (F.col("ago") <= n)).alias(f"days_{n}") for n in RECENT_DAYS],
        )
        .where("days > 0")
    )


def _features() -> dict[str, Column]:
    """Logs tame long tails; ``rate`` is how often the customer has bought until now."""
    counted = ("days", "recency", "tenure", *[f"days_{n}" for n in RECENT_DAYS])
    rate = F.log((F.col("days") + 1) / (F.col("tenure") + HORIZON_DAYS))
    return {f"log_{c}": F.log1p(F.col(c).cast("double")) for c in counted} | {"rate": rate}


def _ratio(actual: str, expected: str | Column) -> Column:
    """Sum of ``actual`` over that of ``expected``; 1 where nothing is known."""
    return F.coalesce(F.try_divide(F.sum(actual), F.sum(expected)), F.lit(1.0))


def customer_value_forecast(lines: DataFrame) -> DataFrame:
    """Purchase days and revenue expected of each customer in the 90 days from the snapshot, and from 90 days before it.

    Each forecast has a Poisson model of its own for the purchase days, learned
    from the four windows before it, and raised or lowered by what the same
    season did a year earlier. A purchase day is worth the customer's typical
    spending, drawn towards everybody's where they bought on few days. Later
    lines have no influence. Without earlier windows, customers are expected to
    go on as often as before.
    """
    features = _features()
    known = freeze(_histories(lines).withColumns(features))
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    poisson = GeneralizedLinearRegression(family="poisson", link="log", labelCol="actual_days", regParam=0.01, predictionCol="expected")
    forecasts = []
    for back in (0, 1):
        past = known.where(F.col("back").between(back + 1, back + PAST_WINDOWS))
        asked = known.where(F.col("back") == back)
        if past.where("actual_days > 0").isEmpty():
            going_on = F.col("days") * HORIZON_DAYS / (F.col("tenure") + HORIZON_DAYS)
            past, asked = past.withColumn("expected", going_on), asked.withColumn("expected", going_on)
        else:
            model = Pipeline(stages=[assembler, poisson]).fit(past)
            past, asked = model.transform(past), model.transform(asked)
        season = past.where(F.col("back") == back + PAST_WINDOWS).agg(_ratio("actual_days", "expected").alias("season"))
        usual = asked.agg((F.sum("log_spent") / F.sum("days")).alias("usual"))
        typical = F.expm1((F.col("log_spent") + USUAL_DAYS * F.col("usual")) / (F.col("days") + USUAL_DAYS))
        valued = asked.crossJoin(F.broadcast(usual)).withColumn("typical", typical)  # one row, as are the next two
        # A mean of logarithms leads to less than the mean; what customers have spent so far shows by how much.
        scale = valued.agg(_ratio("spent", F.col("days") * F.col("typical")).alias("scale"))
        bought = F.col("expected") * F.col("season")
        actual = [(F.col(c) if back else F.lit(None).cast(kind)).alias(c) for c, kind in (("actual_days", "bigint"), ("actual_revenue", "double"))]
        forecasts.append(
            valued.crossJoin(F.broadcast(season))
            .crossJoin(F.broadcast(scale))
            .select("as_of", "customer_id", bought.alias("purchase_days"), F.greatest(bought * F.col("typical") * F.col("scale"), F.lit(0.0)).alias("revenue"), *actual)
        )
    return forecasts[0].unionByName(forecasts[1])
