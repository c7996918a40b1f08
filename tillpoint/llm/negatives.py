"""Hard negatives for contrastive training: close vectors with another label.

The closest vectors are found by the threshold algorithm. Each block of
candidates keeps one list per component, sorted by its value. An anchor reads
the lists from the end that its own component favours, scores every vector it
meets in full, and stops once no vector further down can still count: then the
threshold, the score of a vector made of the values just read, lies strictly
below the last score needed.

A block holds vectors of one label and length, a bounded number of them, so
a label that holds a third of all vectors is spread like any other. Anchors
are dealt to tasks in bounded groups as well.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.tasks import frozen
from tillpoint.llm.vectors import finite

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's share of the positive's score, in percent.
LEAST_SHARE, MOST_SHARE = 50, 95
BLOCK_ROWS = 4_000
ANCHORS_AT_ONCE = 1_000
FIRST_DEPTH = 32


class SortedLists:
    """The vectors of a block, sorted along each component.

    Rows must come by rising id, so that equal scores keep that order.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)

    def best(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray, k: int, leave_out: int = -1) -> list[np.ndarray]:
        """For each window of scores ``low`` to ``high``: the rows of its best ``k``, best first."""
        rows = len(self.vectors)
        up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, seen = np.zeros(rows, np.int64), np.zeros(rows, bool)
        top: list[np.ndarray] = [np.zeros(0, np.int64)] * len(low)
        depth, read = FIRST_DEPTH, 0
        while True:
            depth = min(depth, rows)
            met = np.zeros(rows, bool)
            met[self.order[rows - depth : rows - read, up]] = True
            met[self.order[read:depth, down]] = True
            if depth == rows:
                met[:] = True  # an anchor of zeros has no list to read
            new = np.flatnonzero(met & ~seen)
            seen |= met
            scores[new] = self.vectors[new] @ anchor
            new = new[new != leave_out]
            for w in range(len(low)):
                some = np.concatenate([top[w], new[(scores[new] >= low[w]) & (scores[new] <= high[w])]])
                top[w] = some[np.lexsort((some, -scores[some]))][:k]
            if depth == rows:
                return top
            threshold = self.values[rows - depth, up] @ anchor[up] + self.values[depth - 1, down] @ anchor[down]
            if all(threshold < (scores[t[-1]] if len(t) == k else lowest) for t, lowest in zip(top, low, strict=True)):
                return top
            depth, read = 2 * depth, depth


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


_FOUND = "anchor bigint, part int, found bigint, id bigint, score bigint"


def closest_in_block(k: int):
    """A function from the anchors and the vectors of one block to (anchor, part, found, id, score).

    An anchor's ``windows`` give the scores wanted; ``part`` tells for which one a row was found.
    """

    def compare(anchors: pa.Table, block: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if anchors.num_rows and block.num_rows:
            block = block.sort_by([("id", "ascending"), ("row", "ascending")])
            row, ids = (block.column(c).to_numpy() for c in ("row", "id"))
            place = {r: i for i, r in enumerate(row.tolist())}
            lists = SortedLists(_matrix(block.column("vector")))
            windows = anchors.column("windows").to_pylist()
            for own, anchor, wanted in zip(anchors.column("anchor").to_pylist(), _matrix(anchors.column("direction")), windows, strict=True):
                low, high = (np.array([w[c] for w in wanted], np.int64) for c in ("low", "high"))
                for part, best in enumerate(lists.best(anchor, low, high, k, place.get(own, -1))):
                    scores = (lists.vectors[best] @ anchor).tolist()
                    out += zip([own] * len(best), [part] * len(best), row[best].tolist(), ids[best].tolist(), scores, strict=True)
        names = [f.split()[0] for f in _FOUND.split(", ")]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
        columns = zip(*out, strict=True) if out else [[]] * len(names)
        return pa.table([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return compare


def _closest(anchors: DataFrame, vectors: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` rows of each anchor's windows, numbered by ``rank``, in blocks of its own or of other labels."""
    groups = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    # Both sides need keys of one type: equal numbers of other types hash to other partitions.
    dealt = anchors.withColumn("group", F.pmod(F.xxhash64("row"), F.lit(groups)).cast("int"))
    of_block = [F.col(c).alias(f"block_{c}") for c in ("label", "size", "block")]
    wanted = (F.col("label") == F.col("block_label")) if same_label else (F.col("label") != F.col("block_label"))
    left = dealt.join(blocks.select(of_block), (F.col("size") == F.col("block_size")) & wanted)
    right = vectors.select("row", "id", "vector", *of_block, F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"))
    keys = ["block_label", "block_size", "block_block", "group"]
    found = (
        left.select(F.col("row").alias("anchor"), F.col("vector").alias("direction"), "windows", *keys)
        .groupBy(*keys)
        .cogroup(right.groupBy(*keys))
        .applyInArrow(closest_in_block(k), _FOUND)
    )
    order = Window.partitionBy("anchor", "part").orderBy(F.desc("score"), "id", "found")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, is_anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of every anchor.

    A score is the inner product of two vectors whose components are
    multiplied by ``SCALE`` and rounded down; it must fit 64 bits. Equal
    scores are ordered by id. An anchor's positives are its best other rows
    with its label, its negatives for each of them the best rows with another
    label and ``LEAST_SHARE`` to ``MOST_SHARE`` percent of the positive's score.

    ``is_anchor`` is a condition on the table's columns. Rows without a key or
    label, or with a null or non-finite component, take no part; vectors of
    different lengths never meet. Rows that repeat a key are rows of their own.
    """
    rows = vectors.select(
        F.col(key).alias("id"),
        F.col(vector).alias("raw"),
        F.col(label).alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite("raw") & (F.size("raw") > 0))
    whole = F.transform("raw", lambda x: F.floor(x.cast("double") * SCALE).cast("bigint")).alias("vector")
    rows = frozen(rows.select("id", whole, "label", "is_anchor", F.size("raw").alias("size"), F.monotonically_increasing_id().alias("row")))
    sizes = rows.groupBy("label", "size").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    rows = rows.join(sizes, ["label", "size"]).withColumn("block", F.pmod(F.xxhash64("row"), F.col("blocks")).cast("int"))
    blocks = frozen(sizes.select("label", "size", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block")))

    lowest, highest = F.lit(-(1 << 63)), F.lit((1 << 63) - 1)
    window = F.struct(lowest.cast("bigint").alias("low"), highest.cast("bigint").alias("high"))
    anchors = rows.where("is_anchor").select("row", "id", "vector", "label", "size", F.array(window).alias("windows"))
    positives = frozen(_closest(anchors, rows, blocks, True, POSITIVES).select("anchor", "rank", "id", "score"))

    # In whole numbers: 100 * score lies between the two shares of the positive's score.
    window = F.struct(
        F.expr(f"-((-{LEAST_SHARE} * score) div 100 - IF((-{LEAST_SHARE} * score) % 100 < 0, 1, 0))").alias("low"),
        F.expr(f"({MOST_SHARE} * score) div 100 - IF(({MOST_SHARE} * score) % 100 < 0, 1, 0)").alias("high"),
    )
    wanted = positives.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", window.alias("window")))).alias("all"))
    anchors = anchors.drop("windows").join(wanted, F.col("row") == F.col("anchor")).withColumn("windows", F.col("all.window"))
    found = _closest(anchors, rows, blocks, False, NEGATIVES)
    found = found.select("anchor", (F.col("part") + 1).alias("place"), "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
    chosen = positives.select("anchor", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    names = rows.where("is_anchor").select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id"))
    return (
        found.join(chosen, ["anchor", "place"])
        .join(names, "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
