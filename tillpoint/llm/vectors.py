"""Near-duplicate vectors through a forest of random-projection trees.

Each tree splits the vectors again and again by random directions. Vectors
near a split go to both sides, so close ones are rarely parted, and hardly
ever by all trees. Only vectors within a leaf are compared, by exact cosine.

Equal vectors are one entry with a count. A pair is counted only in the first
leaf that it shares, and a leaf reports a number and one link per entry
instead of its pairs, so results stay as large as the input. The splits are
fitted on a bounded sample; every vector is indexed. A leaf that holds more
than a task should is compared block against block in several tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import frozen
from tillpoint.operators.components import components

LEAST_COSINE = 0.98
TREES = 4
LEAF_ROWS = 500
BLOCK_ROWS = 2_000
FIT_ROWS = 20_000
OWN_LEVELS = 10
# Vectors this close to a split, in standard deviations of the projections, go both ways.
SPILL = 0.16
_NODE_BITS = 32


@dataclass
class Forest:
    """Splits of all trees. Directions follow from the seed; one per level and tree.

    The upper levels have a threshold for each node. Below them a node would
    see too little of the sample, and all nodes of a level split at one value,
    so a forest can be as deep as the number of vectors asks for.
    """

    levels: int
    own_levels: int  # those whose nodes have thresholds of their own
    trees: int = TREES
    seed: int = 7
    # By number of components: [tree, node] thresholds, [tree, level] middles and margins.
    splits: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=dict)

    def projected(self, vectors: np.ndarray) -> np.ndarray:
        size = vectors.shape[1]
        directions = np.random.default_rng((self.seed, size)).standard_normal((size, self.trees * self.levels))
        return (vectors @ directions).reshape(len(vectors), self.trees, self.levels)

    def fit(self, vectors: np.ndarray) -> None:
        """Split every node of the sample at its median."""
        at = self.projected(vectors)
        middles = np.median(at, axis=0) if len(vectors) else np.zeros((self.trees, self.levels))
        thresholds = np.zeros((self.trees, (1 << self.own_levels) - 1))
        for tree in range(self.trees):
            node = np.zeros(len(vectors), np.int64)
            for level in range(self.own_levels):
                p = at[:, tree, level]
                for n in range((1 << level) - 1, (2 << level) - 1):
                    own = p[node == n]
                    thresholds[tree, n] = np.median(own) if len(own) > 8 else middles[tree, level]
                node = 2 * node + 1 + (p > thresholds[tree, node])
        self.splits[vectors.shape[1]] = thresholds, middles, SPILL * at.std(axis=0)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(row, leaf) of every leaf that each vector belongs to, by row, then leaf."""
        at = self.projected(vectors)
        # Projections of unit vectors lie around zero, about one apart; enough for sizes the sample missed.
        middle = np.zeros((self.trees, self.levels))
        usual = np.zeros((self.trees, (1 << self.own_levels) - 1)), middle, middle + SPILL
        thresholds, middles, margins = self.splits.get(vectors.shape[1], usual)
        rows, leaves = [], []
        for tree in range(self.trees):
            row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            for level in range(self.levels):
                p = at[row, tree, level] - (thresholds[tree, node] if level < self.own_levels else middles[tree, level])
                left, right = p <= margins[tree, level], p > -margins[tree, level]
                row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left] + 1, 2 * node[right] + 2])
            rows.append(row)
            leaves.append(node + (tree << _NODE_BITS))
        row, leaf = np.concatenate(rows), np.concatenate(leaves)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def unit(column: pa.Array) -> np.ndarray:
    """Vectors of equal size, scaled to length 1 in double precision."""
    raw = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def finite(vector: str) -> Column:
    """Whether a vector is there and has no null or non-finite component."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all zero."""
    return finite(vector) & F.exists(vector, lambda x: x != 0)


def fitted_forest(entries: DataFrame) -> Forest:
    """A forest whose leaves hold few entries of the most common label.

    At most about ``FIT_ROWS`` vectors reach the driver.
    """
    largest = entries.groupBy("label", F.size("vector")).count().agg(F.max("count")).first()[0] or 0
    halvings = np.log2(max(1.0, largest / LEAF_ROWS)) / (1 - np.log2(1 + SPILL * 0.8))
    levels = int(np.ceil(halvings))
    forest = Forest(levels, min(levels, OWN_LEVELS))
    part = F.pmod(F.xxhash64("id", F.lit("fit")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = entries.where(part < FIT_ROWS / max(1, entries.count())).select("vector").toArrow().column(0).combine_chunks()
    sizes = pa.compute.list_value_length(sample)
    for size in sizes.unique().to_pylist():
        forest.fit(unit(sample.filter(pa.compute.equal(sizes, size))))
    return forest


def first_shared(mine: np.ndarray, a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Which pairs (a, b) share no leaf before ``leaf``; ``mine`` pads rows of leaves with -1."""
    first = np.ones(len(a), bool)
    earlier = [c for c in range(mine.shape[1]) if ((mine[:, c] >= 0) & (mine[:, c] < leaf)).any()]
    for x in earlier:
        left = mine[a, x]
        for y in earlier:
            first &= (left != mine[b, y]) | (left < 0) | (left >= leaf)
    return first


def compare_leaf(table: pa.Table) -> pa.Table:
    """Links of each entry found in one leaf, or between two blocks of one."""
    table = table.sort_by("id")
    ids, copies, block = (table.column(c).to_numpy() for c in ("id", "copies", "block"))
    leaf, pair = table.column("leaf")[0].as_py(), table.column("pair")[0].as_py()
    vectors = unit(table.column("vector").combine_chunks())
    lists = table.column("leaves").combine_chunks()
    sizes = pa.compute.list_value_length(lists).to_numpy()
    mine = np.full((len(ids), sizes.max()), -1, np.int64)
    mine[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
    links, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
    found = []
    for start in range(0, len(ids), 256):
        a, b = np.nonzero(vectors[start : start + 256] @ vectors[start:].T >= LEAST_COSINE)
        a, b = a + start, b + start
        own = a < b
        if pair["i"] != pair["j"]:
            own &= block[a] != block[b]
        a, b = a[own], b[own]
        first = first_shared(mine, a, b, leaf)
        a, b = a[first], b[first]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        found.append((a, b))
    a, b = (np.concatenate(x) for x in zip(*found, strict=True))
    while True:  # the least entry that each one reaches
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    linked = links > 0
    return pa.table({"id": ids[linked], "links": links[linked], "low": ids[root[linked]]})


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every row.

    Vectors link if their labels are equal and not null and their cosine is at
    least ``LEAST_COSINE``. Vectors without a direction, a label or a key link
    with nothing. ``component_id`` is the smallest key reachable by links. Rows
    that repeat a key are vectors of their own; other columns are left out.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), F.col(label).alias("label"))
    links_with_some = usable("vector") & F.col("label").isNotNull() & F.col("key").isNotNull()
    same = ["label", "_x", "_y"]
    named = rows.where(links_with_some).withColumns({"_x": F.xxhash64("vector"), "_y": F.xxhash64(F.lit(1), "vector")})
    distinct = named.groupBy(*same).agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    entries = frozen(distinct.withColumn("id", F.monotonically_increasing_id()))
    forest = spark.sparkContext.broadcast(fitted_forest(entries))

    def route(batches):
        for batch in batches:
            sizes = pa.compute.list_value_length(batch.column("vector"))
            for size in sizes.unique().to_pylist():
                own = batch.filter(pa.compute.equal(sizes, size))
                row, leaf = forest.value.leaves(unit(own.column("vector")))
                cuts = np.searchsorted(row, np.arange(own.num_rows + 1)).astype(np.int32)
                yield own.append_column("leaves", pa.ListArray.from_arrays(cuts, leaf))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in entries.drop("_x", "_y", "key").schema)
    routed = entries.drop("_x", "_y", "key").mapInArrow(route, f"{columns}, leaves array<bigint>")
    in_leaf = routed.withColumns({"leaf": F.explode("leaves"), "size": F.size("vector")})
    group = ["label", "size", "leaf"]
    blocks = frozen(in_leaf.groupBy(*group).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks")))
    dealt = in_leaf.join(blocks, group).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("i"), F.greatest("block", other).alias("j")),
    )
    found = frozen(
        dealt.withColumn("pair", F.explode(others))
        .repartition(*group, "pair")  # else all blocks of a leaf stay in the task that joined them
        .groupBy(*group, "pair")
        .applyInArrow(compare_leaf, "id bigint, links bigint, low bigint")
    )
    near = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("id").alias("a"), F.col("low").alias("b"))).withColumnRenamed("node", "id")
    classes = entries.drop("vector").join(near, "id", "left").join(groups, "id", "left").withColumn("group", F.coalesce("component", "id"))
    least = classes.groupBy("group").agg(F.min("key").alias("component_id"))
    classes = classes.join(least, "group").select(
        *same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = rows.where(~links_with_some).select("key", F.lit(0).cast("bigint").alias("n_links"), F.col("key").alias("component_id"))
    all_rows = named.select("key", *same).join(classes, same).select("key", "n_links", "component_id").union(alone)
    return all_rows.select(F.col("key").alias(key), "n_links", "component_id", F.col("key").eqNullSafe(F.col("component_id")).alias("kept"))
