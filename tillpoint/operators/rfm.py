"""Recency / frequency / monetary metrics, scores and segments.

Scores are NTILE(5) over all customers, computed from global positions
(``with_positions``) rather than a single-partition window. Ties are broken by
customer id so that results are reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import money, round_half_even
from tillpoint.operators.customers import known_lines
from tillpoint.operators.ordering import ntile_of, with_positions
from tillpoint.session import freeze

# Segment labels, in rule order (the first matching rule wins).
SEGMENTS = [
    "Champions",
    "Loyal",
    "New",
    "At risk",
    "Lost high value",
    "Dormant",
    "Needs attention",
]


def snapshot_day(fact: DataFrame) -> DataFrame:
    """One row: the day after the latest invoice day among all lines."""
    return fact.agg(F.date_add(F.max(F.to_date("invoice_date")), 1).alias("snapshot"))


def rfm_exact(fact: DataFrame) -> DataFrame:
    """Per known customer with positive spend: recency, frequency, exact monetary."""
    per = (
        known_lines(fact)
        .groupBy("customer_id")
        .agg(
            F.max(F.to_date("invoice_date")).alias("_last_day"),
            F.count_distinct("invoice_no").alias("frequency"),
            F.sum(money("revenue")).alias("_monetary"),
        )
        .where(F.col("_monetary") > 0)
    )
    # The snapshot is a single row.
    with_snap = per.crossJoin(F.broadcast(snapshot_day(fact)))
    return with_snap.select(
        "customer_id",
        F.datediff("snapshot", "_last_day").cast("int").alias("recency"),
        F.col("frequency").cast("bigint"),
        "_monetary",
    )


def rfm_metrics(fact: DataFrame) -> DataFrame:
    """Recency (days to snapshot), frequency (invoices) and monetary value per customer."""
    return rfm_exact(fact).select(
        "customer_id", "recency", "frequency", F.col("_monetary").cast("double").alias("monetary")
    )


def _stored(metrics: DataFrame) -> DataFrame:
    """Metrics kept once, since each of the three scores reads them."""
    return freeze(metrics)


def _score(df: DataFrame, order, name: str) -> DataFrame:
    keyed = df.select("customer_id", *[c for c, _, _ in order])
    placed = with_positions(keyed, order + [("customer_id", True, True)], "_pos", total_name="_n")
    return placed.select("customer_id", ntile_of(F.col("_pos"), F.col("_n"), 5).alias(name))


def score_rfm(df: DataFrame, monetary_col: str) -> DataFrame:
    """Add r/f/m scores 1..5 (5 best) by recency desc, frequency asc, ``monetary_col`` asc.

    Each score is placed independently from narrow (customer, measure) rows
    and joined back on customer_id.
    """
    r = _score(df, [("recency", False, True)], "r_score")
    f = _score(df, [("frequency", True, True)], "f_score")
    m = _score(df, [(monetary_col, True, True)], "m_score")
    return df.join(r, "customer_id").join(f, "customer_id").join(m, "customer_id")


def segment_of(r, f, m):
    """Segment label from the three scores; the first matching rule wins."""
    return (
        F.when((r >= 4) & (f >= 4), F.lit(SEGMENTS[0]))
        .when((r >= 3) & (f >= 3), F.lit(SEGMENTS[1]))
        .when((r >= 4) & (f <= 2), F.lit(SEGMENTS[2]))
        .when((r <= 2) & (f >= 4), F.lit(SEGMENTS[3]))
        .when((r <= 2) & (f <= 2) & (m >= 4), F.lit(SEGMENTS[4]))
        .when(r <= 2, F.lit(SEGMENTS[5]))
        .otherwise(F.lit(SEGMENTS[6]))
    )


def rfm_segments(fact: DataFrame) -> DataFrame:
    """Scores on monetary rounded to 2 places, a three-digit code and a segment."""
    base = _stored(rfm_exact(fact)).withColumn("_m2", F.round("_monetary", 2))
    scored = score_rfm(base, "_m2")
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        F.col("_m2").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
        F.concat(r.cast("string"), f.cast("string"), m.cast("string")).alias("rfm_code"),
        segment_of(r, f, m).alias("segment"),
    ).orderBy(F.col("monetary").desc(), "customer_id")


def customer_rfm_view(fact: DataFrame) -> DataFrame:
    """Every customer's unrounded metrics and scores (monetary scored unrounded)."""
    scored = score_rfm(_stored(rfm_exact(fact)), "_monetary")
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        F.col("_monetary").cast("double").alias("monetary"),
        "r_score",
        "f_score",
        "m_score",
    )


def segment_summary(segments: DataFrame) -> DataFrame:
    """Size, mean recency and frequency, revenue and revenue share per segment.

    Rounding is half to even. The share is taken from the already rounded
    segment revenues. At most seven rows, so the grand-total window is small.
    """
    per = segments.groupBy("segment").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"),
        F.avg("recency").alias("_rec"),
        F.avg("frequency").alias("_freq"),
        F.bround(F.sum(money("monetary")), 1).alias("_revenue"),
    )
    total = F.sum("_revenue").over(Window.partitionBy())
    return per.select(
        "segment",
        "customers",
        round_half_even(F.col("_rec"), 1).alias("avg_recency"),
        round_half_even(F.col("_freq"), 1).alias("avg_frequency"),
        F.col("_revenue").cast("double").alias("revenue"),
        round_half_even(
            F.try_divide(F.lit(100.0) * F.col("_revenue").cast("double"), total.cast("double")), 1
        ).alias("share_pct"),
    ).orderBy(F.col("revenue").desc(), "segment")


# SQL statements of the same reports, for checking against an independent engine.
def _reference_sql():
    from tillpoint.functions.sql_text import pct, reven
    from tillpoint.operators.dimensions import warehouse_sql as w

    base = """
        SELECT customer_id,
               CAST(date_diff('day', max(CAST(invoice_date AS DATE)),
                    (SELECT max(CAST(invoice_date AS DATE)) + 1 FROM fact)) AS INTEGER) AS recency,
               CAST(count(DISTINCT invoice_no) AS BIGINT) AS frequency,
               sum(CAST(revenue AS DECIMAL(24,6))) AS m_exact
        FROM fact WHERE NOT is_cancellation AND customer_id IS NOT NULL
        GROUP BY customer_id HAVING sum(CAST(revenue AS DECIMAL(24,6))) > 0"""
    scores = """
        CAST(ntile(5) OVER (ORDER BY recency DESC, customer_id) AS INTEGER) AS r_score,
        CAST(ntile(5) OVER (ORDER BY frequency ASC, customer_id) AS INTEGER) AS f_score,
        CAST(ntile(5) OVER (ORDER BY {m} ASC, customer_id) AS INTEGER) AS m_score"""
    labels = SEGMENTS
    segment = f"""CASE WHEN r_score >= 4 AND f_score >= 4 THEN '{labels[0]}'
             WHEN r_score >= 3 AND f_score >= 3 THEN '{labels[1]}'
             WHEN r_score >= 4 AND f_score <= 2 THEN '{labels[2]}'
             WHEN r_score <= 2 AND f_score >= 4 THEN '{labels[3]}'
             WHEN r_score <= 2 AND f_score <= 2 AND m_score >= 4 THEN '{labels[4]}'
             WHEN r_score <= 2 THEN '{labels[5]}'
             ELSE '{labels[6]}' END"""
    segments = f"""
        SELECT customer_id, recency, frequency, CAST(m2 AS DOUBLE) AS monetary, r_score, f_score, m_score,
               CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
               {segment} AS segment
        FROM (SELECT *, {scores.format(m='m2')} FROM (SELECT *, round(m_exact, 2) AS m2 FROM ({base})))"""
    return {
        "rfm_metrics": w(f"SELECT customer_id, recency, frequency, CAST(m_exact AS DOUBLE) AS monetary FROM ({base})"),
        "rfm_segments": w(f"SELECT * FROM ({segments}) ORDER BY monetary DESC, customer_id"),
        "customer_rfm_view": w(
            f"""SELECT customer_id, recency, frequency, CAST(m_exact AS DOUBLE) AS monetary,
                {scores.format(m='m_exact')} FROM ({base})"""
        ),
        "segment_summary": w(
            f"""SELECT segment, customers, {reven('rec', 1)} AS avg_recency, {reven('freq', 1)} AS avg_frequency,
                CAST(rev AS DOUBLE) AS revenue, {reven(pct('rev', 'sum(rev) OVER ()'), 1)} AS share_pct
            FROM (SELECT segment, CAST(count(*) AS BIGINT) AS customers, avg(recency) AS rec, avg(frequency) AS freq,
                         round_even(sum(CAST(monetary AS DECIMAL(24,6))), 1) AS rev
                  FROM ({segments}) GROUP BY segment)
            ORDER BY revenue DESC, segment"""
        ),
    }


REFERENCE_SQL = _reference_sql()


def rfm_clusters(metrics: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of customers on standardised log recency, frequency and monetary.

    Logs tame the long tails of frequency and spend before scaling; training
    is distributed by Spark ML.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = metrics.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        F.log1p(F.col("recency").cast("double")).alias("_lr"),
        F.log1p(F.col("frequency").cast("double")).alias("_lf"),
        F.log1p(F.col("monetary")).alias("_lm"),
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["_lr", "_lf", "_lm"], outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
            KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(features)
    return model.transform(features).select(
        "customer_id", "recency", "frequency", "monetary", F.col("cluster").cast("int")
    )
