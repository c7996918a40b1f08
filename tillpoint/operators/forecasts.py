"""Forecasts learned from customers' earlier purchases."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.customers import known_lines
from tillpoint.operators.rfm import snapshot_day
from tillpoint.session import freeze

HORIZON_DAYS = 30
# How many past windows a model learns from, and how many last days its features look at.
PAST_WINDOWS = 6
RECENT_DAYS = (30, 60, 90, 180, 365)


def _histories(lines: DataFrame, windows: int) -> DataFrame:
    """Features of each customer before each of the last ``windows`` + 1 window starts, and whether they returned.

    ``window`` counts back from the snapshot (0), in steps of ``HORIZON_DAYS``.
    """
    days = known_lines(lines).select("customer_id", F.to_date("invoice_date").alias("day")).distinct()
    starts = F.array(*[F.struct(F.lit(n).alias("window"), F.date_sub("snapshot", n * HORIZON_DAYS).alias("start")) for n in range(windows + 1)])
    # The snapshot is a single row.
    seen = days.crossJoin(F.broadcast(snapshot_day(lines))).select("customer_id", "day", F.inline(starts))
    ago = F.datediff("start", "day")
    seen = seen.withColumn("ago", ago).where(F.col("ago") > -HORIZON_DAYS)
    before = F.col("ago") > 0
    recent = [F.count_if(before & (F.col("ago") <= n)).alias(f"days_{n}") for n in RECENT_DAYS]
    return (
        seen.groupBy("window", "start", "customer_id")
        .agg(
            F.count_if(before).alias("days"),
            F.min(F.when(before, F.col("ago"))).alias("recency"),
            F.max(F.when(before, F.col("ago"))).alias("tenure"),
            F.max(~before).alias("returned"),
            *recent,
        )
        .where("days > 0")
    )


def _features() -> dict[str, Column]:
    """Logs tame long tails; ``overdue`` compares the present wait with the customer's usual one."""
    usual = (F.col("tenure") - F.col("recency") + HORIZON_DAYS) / F.col("days")
    logs = {f"log_{c}": F.log1p(F.col(c).cast("double")) for c in ("days", "recency", "tenure", *[f"days_{n}" for n in RECENT_DAYS])}
    return logs | {"overdue": F.log1p(F.col("recency") / usual), "usual": F.log1p(usual)}


def repurchase_forecast(lines: DataFrame) -> DataFrame:
    """Chance that each customer buys within 30 days of the snapshot, and of 30 days before it.

    Each of the two forecasts has a logistic model of its own. It learns from
    ``PAST_WINDOWS`` earlier windows of 30 days, all of which end before the
    forecast begins, so later lines have no influence. Without any such
    customer every chance is one half.
    """
    features = _features()
    known = freeze(_histories(lines, PAST_WINDOWS + 1).withColumns(features))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(labelCol="label", regParam=0.001, probabilityCol="chances"),
        ]
    )
    forecasts = []
    for window in (0, 1):
        past = known.where(F.col("window").between(window + 1, window + PAST_WINDOWS)).withColumn("label", F.col("returned").cast("double"))
        asked = known.where(F.col("window") == window)
        if past.isEmpty():
            asked = asked.withColumn("probability", F.lit(0.5))
        else:
            asked = model.fit(past).transform(asked).withColumn("probability", vector_to_array("chances")[1])
        returned = F.col("returned") if window else F.lit(None).cast("boolean")
        forecasts.append(asked.select(F.col("start").alias("as_of"), "customer_id", "probability", returned.alias("returned")))
    return forecasts[0].unionByName(forecasts[1])
