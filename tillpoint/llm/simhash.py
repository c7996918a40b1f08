"""Near-duplicate documents by SimHash fingerprints.

Fingerprints within a few bits of each other are found through a coarser
picture of them: a vector with the number of set bits in each of 16 segments.
The Manhattan distance of two such vectors never exceeds the number of
differing bits, so a range join on the grid of vectors misses nothing, and the
fingerprints themselves then decide. Both sides of the join look one step
around their own grid cell, so two vectors two steps apart still meet.

Equal fingerprints are one entry with the smallest id, however many documents
share them. A cell with very many different fingerprints would ask for all
pairs among them. Its members are linked through the fingerprints that lie
between them instead: all that are one bit away from the same value are at
most two bits apart, so a star replaces their pairs.
"""

from __future__ import annotations

from functools import reduce
from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import frozen, with_columns
from tillpoint.operators.components import components

SHINGLE_WORDS = 3
MOST_BITS = 2
SEED = 42
CROWDED = 64
HASHES_AT_ONCE = 100_000


def simhash(text: str, size: int = SHINGLE_WORDS) -> int:
    """64-bit fingerprint of a whole text as a signed number.

    A bit is set if it is set in over half the hashes of the text's word
    shingles; A to Z count as lower case. Fewer words than a shingle has are
    one shingle; no words give 0.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = zip(*[words[k:] for k in range(size)]) if len(words) >= size else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    counts, n = np.zeros(64, np.int64), 0
    while len(some := np.fromiter(islice(hashes, HASHES_AT_ONCE), np.uint64)):
        counts += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        n += len(some)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``bits``, the fingerprint of every text (null: 0)."""
    return with_columns(docs, [text], "bits bigint", lambda: lambda rows: ((simhash(t or ""),) for (t,) in rows), carry)


def segment_counts(bits: Column) -> Column:
    """Set bits of each 4-bit segment, in the segment's own 4 bits."""
    segments = [F.bit_count(F.shiftrightunsigned(bits, k).bitwiseAND(F.lit(15))).cast("bigint") for k in range(0, 64, 4)]
    return reduce(Column.bitwiseOR, [F.shiftleft(n, 4 * k) for k, n in enumerate(segments)])


def _cells(cell: str) -> Column:
    """The cell itself and every cell one step away in one segment."""
    around = []
    for k in range(0, 64, 4):
        here = F.shiftrightunsigned(F.col(cell), k).bitwiseAND(F.lit(15))
        step = F.shiftleft(F.lit(1).cast("bigint"), k)
        around += [F.when(here > 0, F.col(cell) - step), F.when(here < 4, F.col(cell) + step)]
    return F.array_compact(F.array(F.col(cell), *around))


def near_links(prints: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) between ``id`` of different ``bits`` at most two bits apart.

    ``prints`` has one row per value of ``bits``. Where a cell holds more than
    ``crowded`` entries, links form stars: they connect the same entries, but
    not every pair has one of its own.
    """
    probes = prints.withColumn("own", segment_counts(F.col("bits"))).withColumn("cell", F.explode(_cells("own"))).drop("own")
    full = frozen(probes.groupBy("cell").count().where(F.col("count") > crowded).select("cell"))
    a, b = (probes.join(full, "cell", "left_anti").alias(x) for x in "ab")
    close = (F.col("a.cell") == F.col("b.cell")) & (F.col("a.bits") < F.col("b.bits"))
    close &= F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= MOST_BITS
    pairs = a.join(b, close).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))

    flipped = [F.col("bits").bitwiseXOR(F.shiftleft(F.lit(1).cast("bigint"), k)) for k in range(64)]
    members = probes.join(full, "cell", "left_semi").select("id", "bits").distinct()
    between = members.select("id", F.explode(F.array(F.col("bits"), *flipped)).alias("between"))
    centres = between.groupBy("between").agg(F.min("id").alias("low"), F.count("*").alias("n")).where("n > 1")
    stars = between.join(centres, "between").where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b"))
    return pairs.union(stars)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, fingerprint, component_id) of every document.

    ``component_id`` is the smallest key that can be reached over documents
    whose fingerprints differ in at most two bits. Texts without words have
    fingerprint 0 and are linked like any other.
    """
    found = frozen(fingerprints(docs.select(key, text), text, carry=[key]))
    prints = frozen(found.groupBy("bits").agg(F.min(key).alias("id")))
    groups = components(near_links(prints)).withColumnRenamed("node", "id")
    classes = prints.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return found.join(classes, "bits").select(key, F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """Documents without the near copies of one with a smaller ``doc_id``."""
    copies = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
