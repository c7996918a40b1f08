"""Hard negatives against brute force, on vectors made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillpoint.llm import negatives

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def plain(rows, anchors):
    """Every anchor's result from the scores of all pairs."""
    whole = [(i, [int(np.floor(256 * x)) for x in v], label) for i, v, label in rows]
    out = []
    for n, (anchor, v, label) in enumerate(whole):
        if anchor not in anchors:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, l) for m, (i, w, l) in enumerate(whole) if m != n and len(w) == len(v))
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            fit = [(i, -s) for s, i, l in scored if l != label and 50 * -score <= 100 * -s <= 95 * -score][:3]
            out += [(anchor, positive, k + 1, i, -score, s) for k, (i, s) in enumerate(fit)]
    return sorted(out)


@pytest.mark.parametrize("block_rows, anchors_at_once", [(4000, 1000), (25, 7)])
def test_negatives_equal_brute_force(spark, monkeypatch, block_rows, anchors_at_once):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(negatives, "ANCHORS_AT_ONCE", anchors_at_once)
    monkeypatch.setattr(negatives, "FIRST_DEPTH", 2)
    pick = np.random.default_rng(5)
    centre = pick.normal(size=6)
    points = (centre + pick.normal(size=(240, 6)) * pick.choice([0.2, 1.0], 240)[:, None]).round(1)
    points[100:110] = points[0]  # ties
    rows = [(i, v.tolist(), int(i % 3 > 0) + int(i % 7 == 0)) for i, v in enumerate(points)]
    rows += [(500, [0.0] * 6, 1), (501, [1.0, 2.0], 1), (502, [1.0, 1.0], 2), (505, [2.0, 2.0], 1), (0, points[3].tolist(), 1)]
    odd = [(510, None, 1), (515, [None] * 6, 1), (520, [float("nan")] * 6, 0), (525, points[0].tolist(), None), (None, points[0].tolist(), 1), (530, [], 1)]
    table = spark.createDataFrame(rows + odd, SCHEMA).selectExpr("*", "1 AS id", "2 AS size", "3 AS block", "4 AS row")
    found = negatives.hard_negatives(table.repartition(3), F.col("vec_id") % 5 == 0)
    assert sorted(map(tuple, found.collect())) == plain(rows, range(0, 1000, 5))
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_no_label_is_lost_between_partitions(spark):
    old = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    points = np.random.default_rng(3).normal(size=(120, 4)).round(1) + 1
    rows = [(i, v.tolist(), i % 12) for i, v in enumerate(points)]
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        found = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 5 == 0).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", old)
    assert sorted(map(tuple, found)) == plain(rows, range(0, 120, 5))


def test_search_stops_before_the_end_of_the_lists():
    pick = np.random.default_rng(9)
    vectors = pick.integers(-5, 5, (5000, 4))
    vectors[17] = [900, -900, 900, 0]
    lists = negatives.SortedLists(vectors)
    lists.vectors = np.where(np.arange(5000)[:, None] >= 0, vectors, 0)
    anchor = np.array([3, -2, 1, 0])
    best = lists.best(anchor, np.array([-(1 << 62)]), np.array([1 << 62]), 1)
    assert best[0].tolist() == [17]
    scores = vectors @ anchor
    low, high = np.array([5, 100000]), np.array([20, 200000])
    inside, none = lists.best(anchor, low, high, 4)
    fit = [i for i in np.lexsort((np.arange(5000), -scores)) if 5 <= scores[i] <= 20]
    assert inside.tolist() == fit[:4] and not len(none)
