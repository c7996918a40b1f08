"""Approximate and sampled reports: cheap at full scale, with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), whose partial
  sketches are merged in the shuffle instead of exchanging every distinct key.
* Score and decile cut-offs come from ``percentile_approx``: one global,
  mergeable quantile sketch instead of a global ordering of every customer.
* Top products come from a mergeable Misra-Gries summary: each partition
  keeps at most ``2k`` counters, and summaries are merged with the same rule,
  so memory is bounded however many descriptions exist. Every estimate is at
  most ``T / (k + 1)`` below its exact value, T being the summed weight.
* The revenue sample keeps a line when a hash of (seed, sales_key) falls under
  the fraction, so the sample does not depend on partitioning or file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.functions import money_sum, month_start
from tillpoint.operators.customers import customer_value, known_lines
from tillpoint.operators.sales import sales_lines

_RSD = 0.01


def approx_overall_kpis(fact: DataFrame) -> DataFrame:
    """Headline KPIs with HyperLogLog distinct counts; revenue and shares exact."""
    agg = fact.agg(
        F.approx_count_distinct("invoice_no", _RSD).cast("double").alias("est_orders"),
        F.approx_count_distinct("customer_id", _RSD).cast("double").alias("est_customers"),
        F.approx_count_distinct("product_key", _RSD).cast("double").alias("est_products"),
        money_sum("revenue").cast("double").alias("revenue"),
        F.count_if(F.col("is_cancellation")).alias("_c"),
        F.count(F.lit(1)).alias("_n"),
    )
    return agg.select(
        "est_orders",
        "est_customers",
        "est_products",
        "revenue",
        F.try_divide(F.col("revenue"), F.col("est_orders")).alias("est_avg_order_value"),
        F.try_divide(F.lit(100.0) * F.col("_c"), F.col("_n").cast("double")).alias("cancellation_pct"),
    )


def approx_monthly_active_customers(fact: DataFrame) -> DataFrame:
    """Monthly orders and active customers from HyperLogLog; exact revenue."""
    return (
        sales_lines(fact)
        .groupBy(month_start("invoice_date").alias("month_start"))
        .agg(
            F.approx_count_distinct("invoice_no", _RSD).cast("double").alias("est_orders"),
            F.approx_count_distinct("customer_id", _RSD).cast("double").alias("est_active_customers"),
            money_sum("revenue").cast("double").alias("revenue"),
        )
        .orderBy("month_start")
    )


def approx_cohort_retention(fact: DataFrame) -> DataFrame:
    """Cohort cells from one aggregate per customer.

    A customer's active months are a set that the calendar bounds. It gives
    the cohort and every cell, so lines are neither made distinct nor joined,
    and the counts come out exact.
    """
    known = known_lines(fact).select("customer_id", month_start("invoice_date").alias("month"))
    active = known.groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    tagged = active.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    index = F.months_between("month", "cohort_month").cast("bigint")
    cells = tagged.groupBy("cohort_month", index.alias("month_index")).agg(
        F.count(F.lit(1)).cast("double").alias("est_active_customers")
    )
    # One row per (cohort, offset), bounded by the calendar.
    size = F.max(F.when(F.col("month_index") == 0, F.col("est_active_customers"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("est_cohort_size", size)
        .select(
            "cohort_month",
            "month_index",
            "est_cohort_size",
            "est_active_customers",
            F.try_divide(F.lit(100.0) * F.col("est_active_customers"), F.col("est_cohort_size")).alias(
                "est_retention_pct"
            ),
        )
        .orderBy("cohort_month", "month_index")
    )


def _cutoffs(df: DataFrame, col: str, fractions: list[float], name: str, accuracy: int):
    return F.percentile_approx(F.col(col).cast("double"), fractions, accuracy).alias(name)


def _count_below(value, cuts) -> F.Column:
    """Number of cut-offs strictly below ``value``."""
    return F.size(F.filter(cuts, lambda c: c < value.cast("double")))


def approx_rfm_scores(metrics: DataFrame, accuracy: int = 10000) -> DataFrame:
    """RFM scores 1..5 from approximate quintile cut-offs (one sketch per measure)."""
    q = [0.2, 0.4, 0.6, 0.8]
    cuts = metrics.agg(
        _cutoffs(metrics, "recency", q, "_rc", accuracy),
        _cutoffs(metrics, "frequency", q, "_fc", accuracy),
        _cutoffs(metrics, "monetary", q, "_mc", accuracy),
    )
    scored = metrics.crossJoin(F.broadcast(cuts))
    return scored.select(
        "customer_id",
        "recency",
        "frequency",
        "monetary",
        (F.lit(5) - _count_below(F.col("recency"), F.col("_rc"))).cast("int").alias("r_score"),
        (F.lit(1) + _count_below(F.col("frequency"), F.col("_fc"))).cast("int").alias("f_score"),
        (F.lit(1) + _count_below(F.col("monetary"), F.col("_mc"))).cast("int").alias("m_score"),
    )


def approx_customer_deciles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Customer value deciles from nine approximate cut-offs (1 is best)."""
    values = customer_value(fact).select("customer_id", "country", "lifetime_value")
    cuts = values.agg(
        _cutoffs(values, "lifetime_value", [i / 10 for i in range(1, 10)], "_cuts", accuracy)
    )
    above = F.size(F.filter(F.col("_cuts"), lambda c: c > F.col("lifetime_value")))
    return values.crossJoin(F.broadcast(cuts)).select(
        "customer_id", "country", "lifetime_value", (F.lit(1) + above).cast("int").alias("decile")
    )


def sampled_revenue_by_country(fact: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Revenue per country estimated from a reproducible Bernoulli sample of lines."""
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("sales_key")), F.lit(buckets))
    sample = sales_lines(fact).where(draw < F.lit(int(round(fraction * buckets))))
    return sample.groupBy("country").agg(
        F.count(F.lit(1)).cast("bigint").alias("sampled_lines"),
        (money_sum("revenue").cast("double") / F.lit(fraction)).alias("est_revenue"),
    )


def _summarise(k: int):
    """Per-partition Misra-Gries summary.

    Self-contained (helpers nested) so executors need only pandas to run it.
    """

    def misra_gries(weights, k):
        # Reduce weighted counters to at most k by subtracting the (k+1)-th largest.
        if len(weights) <= k:
            return weights[weights > 0]
        cut = weights.nlargest(k + 1).iloc[-1]
        kept = weights - cut
        return kept[kept > 0]

    def summarise(batches):
        import pandas

        acc = pandas.Series(dtype="float64")
        for pdf in batches:
            part = pdf.groupby("key", dropna=False)["w"].sum()
            acc = part if acc.empty else acc.add(part, fill_value=0.0)
            if len(acc) > 2 * k:
                acc = misra_gries(acc, k)
        acc = misra_gries(acc, k)
        yield pandas.DataFrame({"key": acc.index.astype(object), "w": acc.to_numpy(dtype="float64")})

    return summarise


def heavy_hitters(df: DataFrame, key: str, weight: str, k: int) -> DataFrame:
    """Mergeable Misra-Gries summary of nonnegative weights per key (at most k rows).

    Each estimate is below the exact weight by at most total / (k + 1).
    """
    pairs = df.select(F.col(key).cast("string").alias("key"), F.col(weight).cast("double").alias("w")).where(
        F.col("w") > 0
    )
    local = pairs.mapInPandas(_summarise(k), "key string, w double")
    merged = local.groupBy("key").agg(F.sum("w").alias("w"))
    # ``merged`` holds at most k rows per partition; the (k+1)-th largest weight
    # is found with a bounded top-k and subtracted once more.
    ranked = merged.orderBy(F.col("w").desc()).limit(k + 1)
    cut = ranked.agg(
        F.when(F.count(F.lit(1)) > k, F.min("w")).otherwise(F.lit(0.0)).alias("_cut")
    )
    return (
        merged.crossJoin(F.broadcast(cut))
        .select("key", (F.col("w") - F.col("_cut")).alias("w"))
        .where(F.col("w") > 0)
    )


def approx_top_products(
    fact: DataFrame, products: DataFrame, n: int = 10, k: int = 5000
) -> DataFrame:
    """Top n descriptions by sales revenue from a heavy-hitter summary.

    Lines with negative quantities count under a key of their own, since a
    summary takes no negative weights; the estimate is the difference. Both
    come from one pass over the lines.
    """
    lines = sales_lines(fact).where(F.col("product_key").isNotNull()).join(
        products.select("product_key", "description"), "product_key"
    )
    sign = F.when(F.col("revenue") < 0, F.lit("-")).otherwise(F.lit("+"))
    signed = lines.select(F.concat(sign, "description").alias("key"), F.abs("revenue").alias("value"))
    weight = F.when(F.startswith("key", F.lit("-")), -F.col("w")).otherwise(F.col("w"))
    return (
        heavy_hitters(signed, "key", "value", k)
        .groupBy(F.substring("key", 2, 1 << 30).alias("product"))
        .agg(F.sum(weight).alias("est_revenue"))
        .orderBy(F.col("est_revenue").desc(), "product")
        .limit(n)
    )
