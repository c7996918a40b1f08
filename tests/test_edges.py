"""One small input per threshold, tie and null rule."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import raw_lines, rows
from tillpoint.functions import round_half_even, strip_whitespace
from tillpoint.operators import cleaning, customers, quality, rfm, sales
from tillpoint.operators.ordering import ntile_of, rank_of, with_positions
from tillpoint.plans.build import star_schema

T0 = "2011-01-03 10:00"


def line(inv="1", code="A", desc="X", qty=1, when=T0, price=1.0, cust=1, country="Sweden"):
    return (inv, code, desc, qty, when, price, cust, country)


def test_cancellation_prefix_is_case_sensitive_and_untrimmed(spark):
    df = raw_lines(spark, [line(inv="c1"), line(inv=" C1"), line(inv=None), line(inv="C2")])
    flags = sorted(rows(cleaning.flag_cancellations(df), "invoice_no", "is_cancellation"), key=str)
    assert dict(flags) == {"c1": False, " C1": False, None: False, "C2": True}


def test_price_rule_keeps_missing_price_and_negative_quantity(spark):
    df = raw_lines(spark, [line(price=None), line(inv="2", qty=-5, price=2.0), line(inv="3", price=0.0)])
    kept = cleaning.clean_invoice_lines(df)
    assert sorted(rows(kept, "invoice_no", "revenue"), key=str) == [("1", None), ("2", -10.0)]


def test_whitespace_of_any_kind_is_stripped(spark):
    df = raw_lines(spark, [line(desc="\t red mug  ", code=" a1\t", country="　Sweden ")])
    r = cleaning.clean_invoice_lines(df).first()
    assert (r.description, r.stock_code, r.country) == ("RED MUG", "A1", "Sweden")
    blank = spark.createDataFrame([(" \t ",)], "s string").select(strip_whitespace("s").alias("s")).first().s
    assert blank == ""


def test_lines_equal_only_after_normalising_both_stay(spark):
    df = raw_lines(spark, [line(desc="mug"), line(desc="MUG "), line(desc="mug")])
    assert cleaning.clean_invoice_lines(df).count() == 2


def test_most_frequent_tie_takes_smallest_and_null_code_is_an_orphan(spark):
    df = raw_lines(spark, [line(code="A", desc="ZED"), line(code="A", desc="ALPHA"), line(code=None, desc="Q")])
    t = star_schema(cleaning.clean_invoice_lines(df))
    prods = sorted(rows(t["dim_product"], "product_key", "stock_code", "description"))
    assert prods == [(1, "A", "ALPHA"), (2, None, "Q")]
    assert quality.orphan_check(t["fact_sales"]).first().orphan_rows == 1


def test_return_rate_threshold_is_strict(spark):
    df = raw_lines(
        spark,
        [line(code="A", qty=500), line(inv="2", code="B", qty=501), line(inv="C3", code="B", qty=-600)],
    )
    t = star_schema(cleaning.clean_invoice_lines(df))
    got = rows(sales.product_return_rates(t["fact_sales"], t["dim_product"]), "units_sold", "units_returned", "return_rate_pct")
    assert got == [(501, 600, 119.8)]


def test_growth_is_null_after_a_zero_month(spark):
    df = raw_lines(
        spark,
        [
            line(qty=1, price=5.0, when="2011-01-03 10:00"),
            line(inv="2", qty=-1, price=5.0, when="2011-01-04 10:00"),
            line(inv="3", qty=1, price=10.0, when="2011-02-03 10:00"),
        ],
    )
    t = star_schema(cleaning.clean_invoice_lines(df))
    got = rows(sales.month_over_month(t["fact_sales"]), "revenue", "revenue_change", "growth_pct")
    assert got == [(0.0, None, None), (10.0, 10.0, None)]


def test_rank_keeps_ties(spark):
    revenue = [10.4, 10.2, 5.0, 5.0, 1.0]
    df = raw_lines(spark, [line(inv=str(i), code=f"P{i}", desc=f"D{i}", price=p) for i, p in enumerate(revenue)])
    t = star_schema(cleaning.clean_invoice_lines(df))
    got = rows(sales.top_products_per_country_all(t["fact_sales"], t["dim_product"]), "country_rank")
    assert [r[0] for r in got] == [1, 2, 3, 3]


def test_purchase_intervals(spark):
    days = ["2011-01-01", "2011-01-01", "2011-01-03", "2011-01-04", "2011-01-10", "2011-01-20"]
    df = raw_lines(spark, [line(inv=str(i), when=d + " 10:00") for i, d in enumerate(days)])
    t = star_schema(cleaning.clean_invoice_lines(df))
    got = rows(customers.purchase_intervals(t["fact_sales"]), "purchase_days", "avg_gap_days", "min_gap_days", "max_gap_days")
    assert got == [(5, 4.8, 1, 10)]
    short = raw_lines(spark, [line(inv=str(i), when=d + " 10:00") for i, d in enumerate(days[:-1])])
    t2 = star_schema(cleaning.clean_invoice_lines(short))
    assert customers.purchase_intervals(t2["fact_sales"]).count() == 0


def test_customer_with_zero_spend_has_no_rfm_row(spark):
    df = raw_lines(spark, [line(qty=1, price=2.0), line(inv="2", qty=-1, price=2.0), line(inv="3", cust=2)])
    t = star_schema(cleaning.clean_invoice_lines(df))
    assert rows(rfm.rfm_metrics(t["fact_sales"]), "customer_id") == [(2,)]


def test_equal_frequency_scores_follow_customer_id(spark):
    df = raw_lines(spark, [line(inv=str(i), cust=i) for i in range(1, 8)])
    t = star_schema(cleaning.clean_invoice_lines(df))
    got = sorted(rows(rfm.rfm_segments(t["fact_sales"]), "customer_id", "f_score"))
    assert [f for _, f in got] == [1, 1, 2, 2, 3, 4, 5]


def test_segment_rules_cover_all_125_triples(spark):
    triples = [(r, f, m) for r in range(1, 6) for f in range(1, 6) for m in range(1, 6)]
    df = spark.createDataFrame(triples, "r int, f int, m int")
    seg = df.select(rfm.segment_of(F.col("r"), F.col("f"), F.col("m")).alias("s")).groupBy("s").count()
    counts = dict((r.s, r["count"]) for r in seg.collect())
    assert [counts[s] for s in rfm.SEGMENTS] == [20, 25, 20, 20, 8, 22, 10]


def test_half_even_rounding_on_spark(spark):
    df = spark.createDataFrame([(1.25,), (1.35,), (1.0 + 1.0 + 1.0 + 2.0,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 1)).collect()]
    assert got == [1.2, 1.4, 5.0]
    freq = spark.createDataFrame([("S", 1, 1, 1.0), ("S", 1, 1, 1.0), ("S", 1, 1, 1.0), ("S", 1, 2, 1.0)], "segment string, recency int, frequency bigint, monetary double")
    assert rfm.segment_summary(freq).first().avg_frequency == 1.2


def test_ntile_formula_matches_window_ntile(spark):
    for n in range(1, 61):
        df = spark.range(1, n + 1).withColumn("total", F.lit(n))
        for k in (5, 10):
            mine = df.select(ntile_of(F.col("id"), F.col("total"), k)).collect()
            ref = df.select(F.ntile(k).over(Window.orderBy("id"))).collect()
            assert [r[0] for r in mine] == [r[0] for r in ref], (n, k)


def test_positions_do_not_depend_on_partitioning(spark):
    base = spark.range(0, 5000).select((F.col("id") % 7).alias("v"), F.col("id").alias("u"))
    for parts in (1, 3, 16):
        placed = with_positions(base.repartition(parts), [("v", False, True), ("u", True, True)], "p", total_name="n", buckets=parts)
        got = placed.select("v", "u", "p", "n").collect()
        assert sorted(r.p for r in got) == list(range(1, 5001))
        expected = {(r.v, r.u): i + 1 for i, r in enumerate(sorted(got, key=lambda r: (-r.v, r.u)))}
        assert all(expected[(r.v, r.u)] == r.p for r in got)
        assert {r.n for r in got} == {5000}


def test_rank_of_gives_first_position_of_ties(spark):
    df = spark.createDataFrame([(1, 9.0), (2, 9.0), (3, 5.0), (4, None)], "u int, v double")
    placed = with_positions(df, [("v", False, True), ("u", True, True)], "p")
    got = sorted(rows(rank_of(placed, ["v"], "p", "rk"), "u", "rk"))
    assert got == [(1, 1), (2, 1), (3, 3), (4, 4)]
