"""Descriptions that differ in a few characters only.

Two texts within ``d`` edits share at least one of any ``d + 1`` separate
pieces of the longer one, moved by at most ``d`` characters. So the longer text
gives that many pieces, the shorter one all its stretches of the same length,
and only texts that meet in such a stretch are compared. The work grows with
the length of the texts, and no text is compared with all others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.operators.ordering import with_positions
from tillpoint.session import freeze

# One edit is allowed for this many characters of the longer text.
CHARS_PER_EDIT = 10


def _edits(size: Column) -> Column:
    return F.floor(size / CHARS_PER_EDIT).cast("int")


def _piece(size: Column) -> Column:
    """Length of the pieces of a text of ``size`` characters."""
    return F.floor(size / (_edits(size) + 1)).cast("int")


def _cut(places: Column) -> Column:
    """(at, part) for each (at, size) in ``places``."""
    return F.transform(places, lambda p: F.struct(p["at"].alias("at"), F.substring("description", p["at"] + 1, p["size"]).alias("part")))


def _candidates(texts: DataFrame) -> DataFrame:
    """(longer, shorter) ids of the texts that share a piece near the same place."""
    size, edits = F.col("size"), F.col("edits")
    pieces = F.transform(F.sequence(F.lit(0), edits), lambda i: F.struct(F.floor(i * size / (edits + 1)).cast("int").alias("at"), _piece(size).alias("size")))
    longer = texts.where(edits > 0).select(F.col("id").alias("longer"), F.col("size").alias("longer_size"), "edits", F.inline(_cut(pieces)))
    # Sizes that a longer partner may have, and the piece lengths these lead to.
    partners = F.sequence(size, F.floor(size * CHARS_PER_EDIT / (CHARS_PER_EDIT - 1)).cast("int"))
    lengths = F.array_distinct(F.transform(partners, _piece))
    stretches = F.flatten(
        F.transform(lengths, lambda n: F.transform(F.sequence(F.lit(0), size - n), lambda at: F.struct(at.alias("at"), n.alias("size"))))
    )
    shorter = texts.where(size >= CHARS_PER_EDIT - 1).select(F.col("id").alias("shorter"), size.alias("shorter_size"), F.inline(_cut(stretches)).alias("place", "part"))
    near = (
        (F.abs(F.col("at") - F.col("place")) <= edits)
        & F.col("shorter_size").between(F.col("longer_size") - edits, F.col("longer_size"))
        & (F.col("longer") != F.col("shorter"))
    )
    return longer.join(shorter, "part").where(near).select("longer", "shorter").distinct()


def near_equal_products(lines: DataFrame) -> DataFrame:
    """Pairs of descriptions whose edit distance is at most a tenth of the longer one's length.

    Each pair appears once, the smaller description first, with the lines of
    each. Null and empty descriptions have no pairs.
    """
    counts = lines.where("description != ''").groupBy("description").agg(F.count(F.lit(1)).alias("lines"))
    size = F.char_length("description")
    texts = freeze(with_positions(counts, [("description", True, True)], "id").withColumns({"size": size, "edits": _edits(size)}))
    # Ids follow the order of the descriptions.
    pairs = _candidates(texts).select(F.least("longer", "shorter").alias("a"), F.greatest("longer", "shorter").alias("b")).distinct()
    first, second = (texts.select(F.col("id").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in ("description", "lines", "edits")]) for x in "ab")
    allowed = F.greatest("edits_a", "edits_b")
    distance = F.call_function("levenshtein", F.col("description_a"), F.col("description_b"), allowed)
    return (
        pairs.join(first, "a")
        .join(second, "b")
        .withColumn("distance", distance)
        .where("distance >= 0")  # -1: more than allowed
        .select("description_a", "description_b", "distance", "lines_a", "lines_b")
    )
