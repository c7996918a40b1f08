"""Approximate reports against exact brute-force answers on skewed made-up data."""

from pyspark.sql import functions as F

from tillpoint.operators.approximate import approx_rfm_scores, heavy_hitters


def test_heavy_hitters_error_is_bounded(spark):
    # A few heavy keys and a long tail; weights are exact integers.
    df = spark.range(0, 200000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot"))
        .when(F.col("id") % 10 == 1, (F.col("id") % 7).cast("string"))
        .otherwise(F.concat(F.lit("t"), (F.col("id") % 5000).cast("string")))
        .alias("k"),
        (F.col("id") % 4 + 1).cast("double").alias("w"),
    ).repartition(8)
    exact = dict((r.k, r.w) for r in df.groupBy("k").agg(F.sum("w").alias("w")).collect())
    total = sum(exact.values())
    k = 200
    est = dict((r.key, r.w) for r in heavy_hitters(df, "k", "w", k).collect())
    assert len(est) <= k
    for key, w in exact.items():
        assert exact[key] - est.get(key, 0.0) <= total / (k + 1) + 1e-6
        assert est.get(key, 0.0) <= w + 1e-6


def test_approx_scores_are_monotone(spark):
    metrics = spark.range(1, 2001).select(
        F.col("id").alias("customer_id"),
        (F.col("id") % 97 + 1).cast("int").alias("recency"),
        (F.col("id") % 13 + 1).alias("frequency"),
        (F.col("id") * 1.5).alias("monetary"),
    )
    got = approx_rfm_scores(metrics).collect()
    by_f = {}
    for r in got:
        by_f.setdefault(r.frequency, set()).add(r.f_score)
    assert all(len(v) == 1 for v in by_f.values())
    ordered = sorted(got, key=lambda r: r.monetary)
    assert all(a.m_score <= b.m_score for a, b in zip(ordered, ordered[1:]))
    low = sum(1 for r in got if r.m_score == 1)
    assert abs(low - 400) <= 20
