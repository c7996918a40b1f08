"""Near-equal descriptions against a comparison of all pairs."""

import random

from pyspark.sql import Row

from tillpoint.operators.near_names import near_equal_products


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def changed(text, edits, pick):
    """``text`` after up to ``edits`` random insertions, deletions and replacements."""
    for _ in range(edits):
        at = pick.randrange(len(text))
        text = text[:at] + pick.choice(["", "É", "X", text[at] + "Z", "😀"]) + text[at + 1 :]
    return text


def test_pairs_equal_a_comparison_of_all(spark):
    pick = random.Random(5)
    words = ["RED", "BLUE", "CAFÉ", "MUG", "LANTERN", "SET OF", "3", "6", "GLASS", "TIN", "HEART", "AAAA"]
    texts = {" ".join(pick.choices(words, k=pick.randint(1, 9))) for _ in range(300)} | {"A" * n for n in (9, 10, 11, 21, 30)}
    texts |= {changed(t, pick.randint(1, 3), pick) for t in sorted(texts) if len(t) > 8}
    long = "".join(pick.choices("ABCDE ", k=900))
    texts |= {long, changed(long, 80, pick), changed(long, 200, pick)}
    uses = {t: 1 + len(t) % 3 for t in texts if t}
    rows = [Row(description=t, other=1) for t, n in uses.items() for _ in range(n)]
    rows += [Row(description=None, other=1), Row(description="", other=1)]
    found = near_equal_products(spark.createDataFrame(rows).repartition(4)).collect()
    expected = set()
    for a in uses:
        for b in uses:
            most = max(len(a), len(b)) // 10
            if a < b and abs(len(a) - len(b)) <= most and (d := edit_distance(a, b)) <= most:
                expected.add((a, b, d, uses[a], uses[b]))
    assert len(found) == len(expected) > 100
    assert {tuple(r) for r in found} == expected


def test_no_descriptions_no_pairs(spark):
    assert near_equal_products(spark.createDataFrame([], "description string")).count() == 0
