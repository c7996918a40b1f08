"""Operators that relate rows, against brute-force versions, on rows made up for the tests."""

from collections import Counter

import numpy as np
import pytest

from tillpoint.llm import licenses, sharding, simhash, vectors
from tillpoint.operators import components


def groups_of(nodes, links):
    """Smallest node reachable from each node."""
    low = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            low[a] = low[b] = min(low[a], low[b])
    return low


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (500, 500)]
    found = {r.node: r.component for r in components.components(spark.createDataFrame(links, "a int, b int")).collect()}
    assert found == {n: 0 if n < 50 else 100 for n in [*range(41), *range(100, 130)]}


@pytest.mark.parametrize("crowded", [2, 1000])
def test_fingerprints_within_two_bits_are_connected(spark, crowded):
    pick = np.random.default_rng(4)
    base = pick.integers(-(2**63), 2**63, 30)
    flips = [int(b) ^ int(np.int64(np.uint64(1) << np.uint64(k))) for b in base[:10] for k in (0, 5, 63)]
    bits = list(dict.fromkeys([0, 1, 3, 15, *map(int, base), *flips]))
    prints = spark.createDataFrame(list(enumerate(bits)), "id bigint, bits bigint")
    links = [(r.a, r.b) for r in simhash.near_links(prints, crowded).collect()]
    near = lambda i, j: (bits[i] ^ bits[j]) & (2**64 - 1)
    expected = [(i, j) for i in range(len(bits)) for j in range(i) if near(i, j).bit_count() <= 2]
    assert groups_of(range(len(bits)), links) == groups_of(range(len(bits)), expected)


def test_near_duplicates_of_odd_texts(spark):
    long = " ".join(f"word{i}" for i in range(3000))
    rows = [(5, None), (3, ""), (9, "A b"), (8, "a  B"), (7, long), (6, long + " end"), (1, "other words here now")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 AS bits", "2 AS component")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert found[5].fingerprint == "0" * 16 and found[5].component_id == found[3].component_id == 3
    assert found[9].component_id == 8 and found[1].component_id == 1
    assert {r.doc_id for r in simhash.one_of_each_group(docs).collect()} == {r.component_id for r in found.values()}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_shards_are_even_and_keep_equal_texts_together(spark):
    texts = [f"t{i // 3}" for i in range(90)] + ["hot"] * 60 + [None, None, "", ""] + [f"s{i}" for i in range(49)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").selectExpr("*", "'x' AS shard")
    found = sharding.balanced_shards(docs, shards=10).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1
    for s in sizes:
        assert sorted(r.slot for r in found if r.shard == s) == list(range(sizes[s]))
    shard = {r.doc_id: r.shard for r in found}
    cut = sum(len({shard[3 * g + k] for k in range(3)}) > 1 for g in range(30))
    assert cut <= 6
    assert sharding.balanced_shards(docs.limit(0)).count() == 0


def test_vector_links_equal_brute_force(spark):
    pick = np.random.default_rng(6)
    points = pick.normal(size=(300, 16))
    points[150:] = points[:150] + pick.normal(size=(150, 16)) * pick.choice([0.05, 0.2, 0.3], 150)[:, None]
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(np.concatenate([points, points[:20] * 2, points[:20]]).round(6))]
    odd = [(1000, None, 1), (1001, [0.0] * 16, 1), (1002, [None] * 16, 1), (1003, [float("nan")] * 16, 1), (1004, rows[0][1], None), (1005, [], 1), (1006, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    unit = np.array([r[1] for r in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows])
    near = (unit @ unit.T >= vectors.LEAST_COSINE) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    low = groups_of(range(len(rows)), np.argwhere(near).tolist())
    found = {r.vec_id: r for r in vectors.near_vectors(table).collect()}
    assert {i: (found[i].n_links, found[i].component_id) for i in low} == {i: (near[i].sum(), low[i]) for i in low}
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)
    assert vectors.near_vectors(table.limit(0)).count() == 0


@pytest.mark.parametrize("own_levels", [2, 10])
def test_no_pair_is_lost_or_counted_twice_across_trees_and_blocks(spark, monkeypatch, own_levels):
    monkeypatch.setattr(vectors, "OWN_LEVELS", own_levels)
    monkeypatch.setattr(vectors, "LEAF_ROWS", 20)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", 15)
    pick = np.random.default_rng(8)
    points = np.repeat(pick.normal(size=(60, 32)), 6, axis=0) + pick.normal(size=(360, 32)) * 0.08
    unit = points / np.linalg.norm(points, axis=1, keepdims=True)
    links = (unit @ unit.T >= vectors.LEAST_COSINE).sum(1) - 1
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(points)], "vec_id bigint, embedding array<double>, label int")
    found = np.array([r.n_links for r in vectors.near_vectors(table).orderBy("vec_id").collect()])
    assert (found <= links).all() and found.sum() >= 0.97 * links.sum() > 0


def test_licenses_by_notice_and_by_nearest_directory(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/x.txt", "plain words"),
        ("a/b/y.txt", "Text.\nLicensed under the Apache License, Version 2.0.\nMore."),
        ("a/b/c/z.txt", None),
        ("a/b/c/COPYING", "This work is licensed under the GNU General Public License, version 3."),
        ("top.txt", "a driving licence is needed to drive a car on public roads"),
    ]
    found = {r.path: (r.license, r.origin, r.license_dir) for r in licenses.scan(spark.createDataFrame(files, "path string, text string")).collect()}
    assert found == {
        "a/LICENSE": ("MIT", "notice", None),
        "a/x.txt": ("MIT", "inherited", "a"),
        "a/b/y.txt": ("Apache-2.0", "notice", None),
        "a/b/c/z.txt": ("GPL-3.0", "inherited", "a/b/c"),
        "a/b/c/COPYING": ("GPL-3.0", "notice", None),
        "top.txt": (None, None, None),
    }


def test_every_row_of_repeated_keys_and_rare_lengths_counts(spark, monkeypatch):
    monkeypatch.setattr(vectors, "FIT_ROWS", 5)
    monkeypatch.setattr(vectors, "LEAF_ROWS", 20)
    pick = np.random.default_rng(12)
    common, rare = pick.normal(size=(400, 8)), pick.normal(size=(40, 12))
    rare = np.concatenate([rare, rare + pick.normal(size=rare.shape) * 0.1])
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*common, *rare])]
    rows += [(5, None, 1), (5, common[7].tolist(), 1), (5, common[5].tolist(), None), (None, common[5].tolist(), 1)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int").selectExpr("*", "1 AS id", "2 AS key")
    found = vectors.near_vectors(table).collect()
    assert len(found) == len(rows)
    assert sorted((r.n_links, r.component_id) for r in found if r.vec_id == 5) == [(0, 5), (0, 5), (0, 5), (1, 5)]
    assert [(r.n_links, r.component_id) for r in found if r.vec_id in (7, None)] in ([(1, 5), (0, None)], [(0, None), (1, 5)])
    unit = rare / np.linalg.norm(rare, axis=1, keepdims=True)
    links = (unit @ unit.T >= vectors.LEAST_COSINE).sum(1) - 1
    by_id = {r.vec_id: r.n_links for r in found}
    assert sum(by_id[400 + i] for i in range(80)) >= 0.97 * links.sum() > 40
