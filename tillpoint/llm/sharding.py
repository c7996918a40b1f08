"""Shards of equal row counts that keep linked documents together.

Documents with equal texts are linked. All start in a shard drawn by hash and
then move by balanced label propagation: in each round, linked documents join
the shard where most of their neighbours are, as far as its quota has room.
Neighbours are counted per shard before anything is joined, so a group costs
at most one row per shard, however many documents it has. A group larger than
a shard is treated as several, of which all but one would fill a shard.

An exact pass follows. Rows are numbered within their shard, large groups first
and documents without links last, and what exceeds the quota fills the gaps of
other shards.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import frozen
from tillpoint.operators.ordering import with_positions

SHARDS = 40
ROUNDS = 5
FIXED_BYTES = 16
_BLOCK = ["_text", "size", "text_crc32", "_part"]


def _at(values: list, index: Column) -> Column:
    return F.get(F.array(*[F.lit(v) for v in values]), index)


def _by_shard(df: DataFrame, shard: str, value: Column, shards: int) -> list[int]:
    """A sum for each shard; one row per shard reaches the driver."""
    found = {r[0]: r[1] for r in df.groupBy(shard).agg(value).collect()}
    return [found.get(s, 0) for s in range(shards)]


def _chance(*keys) -> Column:
    """A number from 0 to 1 that depends on the keys only."""
    return F.pmod(F.xxhash64(*keys), F.lit(1 << 30)) / F.lit(float(1 << 30))


def propagate(members: DataFrame, capacity: int, shards: int, rounds: int = ROUNDS) -> DataFrame:
    """The shard, ``target``, that each block of linked documents settles in, and its ``rows``.

    ``members`` has the block's columns and each document's present ``shard``.
    """
    votes = frozen(members.groupBy(*_BLOCK, "shard").agg(F.count("*").alias("votes")))
    load, settled = [0] * shards, None
    for turn in range(rounds):
        free = [max(0, capacity - n) for n in load]
        with_room = [s for s in range(shards) if free[s]] or list(range(shards))
        # Most neighbours first; without room at any of them, any shard that has some.
        here = F.when(_at(free, F.col("shard")) > 0, F.struct("votes", F.xxhash64(*_BLOCK, "shard").alias("tie"), "shard"))
        anywhere = _at(with_room, F.pmod(F.xxhash64(*_BLOCK, F.lit(turn)), F.lit(len(with_room))).cast("int"))
        wishes = frozen(
            votes.groupBy(*_BLOCK)
            .agg(F.sum("votes").alias("rows"), F.max(here)["shard"].alias("near"))
            .withColumn("target", F.coalesce("near", anywhere))
        )
        wanted = _by_shard(wishes, "target", F.sum("rows"), shards)
        share = [1.0 if turn == rounds - 1 else min(1.0, free[s] / max(1, wanted[s])) for s in range(shards)]
        moved = wishes.where(_chance(*_BLOCK, F.lit(-turn - 1)) < _at(share, F.col("target"))).select(*_BLOCK, "target", "rows")
        settled = frozen(moved if settled is None else settled.union(moved))
        load = _by_shard(settled, "target", F.sum("rows"), shards)
        votes = frozen(votes.join(settled.select(_BLOCK), _BLOCK, "left_anti"))
        if votes.isEmpty():
            break
    return settled


def even_out(rows: DataFrame, order: list[str], shards: int) -> DataFrame:
    """Replace ``shard`` so that row counts differ by one at most; add ``slot``.

    The rows of a shard that come last by ``order`` move when it has too many.
    """
    placed = with_positions(rows, [(c, True, False) for c in ["shard", *order]], "_position")
    count = _by_shard(rows, "shard", F.count("*"), shards)
    total = sum(count)
    quota = [total // shards + (s < total % shards) for s in range(shards)]
    before = lambda values: [0, *accumulate(values)]
    starts = before(count)
    surplus = before(max(0, n - q) for n, q in zip(count, quota, strict=True))
    gaps = before(max(0, q - n) for n, q in zip(count, quota, strict=True))
    shard = F.col("shard")
    within = F.col("_position") - 1 - _at(starts, shard)
    # The moved rows of all shards, one after another, fill the gaps in order.
    moved = _at(surplus, shard) + within - _at(quota, shard)
    to = F.size(F.filter(F.array(*map(F.lit, gaps[1:])), lambda end: end <= F.col("_moved")))
    return (
        placed.withColumns({"slot": within.cast("bigint"), "_moved": F.when(within >= _at(quota, shard), moved)})
        .withColumn("_to", F.when(F.col("_moved").isNotNull(), to))
        .withColumns(
            {
                "shard": F.coalesce("_to", "shard").cast("int"),
                "slot": F.coalesce(_at(count, F.col("_to")) + F.col("_moved") - _at(gaps, F.col("_to")), "slot").cast("bigint"),
            }
        )
        .drop("_position", "_moved", "_to")
    )


def balanced_shards(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """Shard and slot of every document, with its size and checksum.

    A null text has no bytes and no links; empty texts are equal. The row law
    holds: shards differ by one row at most.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    rows = frozen(
        docs.select(
            F.col(key),
            (F.octet_length(value) + FIXED_BYTES).cast("bigint").alias("size"),
            F.crc32(value).alias("text_crc32"),
            F.xxhash64(text).alias("_text"),
            F.col(text).isNull().alias("_alone"),
        ).withColumn("shard", F.pmod(F.xxhash64(key, F.lit("shard")), F.lit(shards)).cast("int"))
    )
    capacity = max(1, rows.count() // shards)
    same_text = _BLOCK[:-1]
    # Stored first, so that Spark can split a hot text in the join that follows.
    groups = frozen(rows.where("NOT _alone").groupBy(*same_text).agg(F.count("*").alias("_copies")).where("_copies > 1"))
    part = F.floor(_chance(key, F.lit("part")) * F.col("_copies") / capacity)
    split = frozen(
        rows.join(groups, same_text, "left").withColumn(
            "_part", F.when(~F.col("_alone"), part.cast("int"))
        )
    )
    settled = propagate(split.where("_part IS NOT NULL"), capacity, shards)
    moved = split.join(settled, _BLOCK, "left").select(
        key, "size", "text_crc32", "_text", "_part", F.coalesce("target", "shard").alias("shard"), (-F.coalesce("rows", F.lit(0))).alias("_linked")
    )
    return even_out(frozen(moved), ["_linked", "_text", "_part", key], shards).select(
        key,
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
