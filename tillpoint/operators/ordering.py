"""Global ordering without a single-partition window.

A window with no ``partitionBy`` runs in one task, which cannot hold the fact
table or every customer at scale. ``with_positions`` numbers rows 1..N in a
global order instead:

1. rows are split into ordered range buckets on the full sort key, whose last
   component must be unique so that no value, however common, overloads one
   bucket;
2. the bucket assignment is frozen with a reliable checkpoint, because range
   bounds come from a sample and two evaluations could disagree;
3. each bucket is counted; the running sum of the counts (one row per bucket)
   gives its offset, broadcast to all tasks;
4. a row's position is its offset plus its place within the sorted bucket.

Tiles and ranks are derived from positions: ``ntile_of`` reproduces SQL
``NTILE`` (consecutive groups, sizes differing by at most one, larger first)
and ``rank_of`` gives rank with gaps (1 + rows with a strictly better value).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.session import freeze

_POSITION_MASK = (1 << 33) - 1


def sort_columns(order: Sequence[tuple[str, bool, bool]], derived: Mapping[str, Column] = MappingProxyType({})) -> list[Column]:
    """Sort expressions for [(column, ascending, nulls_last), ...]; ``derived`` gives columns that are yet to be made."""
    out = []
    for name, ascending, nulls_last in order:
        c = derived.get(name, F.col(name))
        if ascending:
            out.append(c.asc_nulls_last() if nulls_last else c.asc_nulls_first())
        else:
            out.append(c.desc_nulls_last() if nulls_last else c.desc_nulls_first())
    return out


Order = Sequence[tuple[str, bool, bool]]


def deal_in_ranges(
    df: DataFrame, order: Order, buckets: int | None = None, derived: Mapping[str, Column] = MappingProxyType({})
) -> DataFrame:
    """Rows in ordered range buckets, one per partition; freeze them before the buckets are numbered."""
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *sort_columns(order, derived))


def in_ranges(df: DataFrame, order: Order, buckets: int | None = None) -> DataFrame:
    """Rows in ordered range buckets, one per partition, frozen for ``number_ranges``.

    ``order`` lists (column, ascending, nulls_last). Its columns together should
    tell rows apart: rows equal in all of them share a bucket.
    """
    return freeze(deal_in_ranges(df, order, buckets))


def number_ranges(frozen: DataFrame, order: Order, name: str = "position", total_name: str | None = None) -> DataFrame:
    """Add each row's position to what ``in_ranges`` returned for the same ``order``."""
    counts = (
        frozen.select(F.spark_partition_id().alias("_bucket"))
        .groupBy("_bucket")
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    # At most one row per bucket, so a single-partition window is bounded here.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(Window.partitionBy()).alias("_total"),
    )
    numbered = (
        frozen.sortWithinPartitions(*sort_columns(order))
        .withColumn("_bucket", F.spark_partition_id())
        .withColumn("_in_bucket", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_MASK)))
        .join(F.broadcast(offsets), "_bucket")
        .withColumn(name, (F.col("_offset") + F.col("_in_bucket") + 1).cast("bigint"))
    )
    if total_name:
        numbered = numbered.withColumn(total_name, F.col("_total").cast("bigint"))
    return numbered.drop("_bucket", "_in_bucket", "_offset", "_total")


def with_positions(
    df: DataFrame, order: Order, name: str = "position", total_name: str | None = None, buckets: int | None = None
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in the total order ``order``.

    ``order`` lists (column, ascending, nulls_last); its last columns must
    identify a row. If ``total_name`` is given, the row count N is added.
    """
    return number_ranges(in_ranges(df, order, buckets), order, name, total_name)


def ntile_of(position: Column, total: Column, tiles: int) -> Column:
    """SQL NTILE(tiles) from a 1-based position among ``total`` rows."""
    q = F.floor(total / F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = F.try_divide(position - 1, q + 1)
    small = F.try_divide(position - 1 - r, q)
    return (
        F.when(position <= r * (q + 1), F.floor(big) + 1)
        .otherwise(F.floor(small) + 1)
        .cast("int")
    )


def rank_of(df: DataFrame, value_cols: Sequence[str], position: str, name: str) -> DataFrame:
    """Rank with gaps: the first position among rows sharing the same value.

    Rows are grouped by value with a partial aggregate, so a value held by
    many rows costs one row per value before the join back.
    """
    firsts = df.groupBy(*value_cols).agg(F.min(position).cast("int").alias(name))
    return df.join(firsts, [df[c].eqNullSafe(firsts[c]) for c in value_cols]).drop(
        *[firsts[c] for c in value_cols]
    )
