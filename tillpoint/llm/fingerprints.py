"""Compact fingerprints of texts that estimate how much two texts share.

One-permutation MinHash: every shingle of a text is hashed once. The top bits
of a hash choose one of ``BINS`` bins, and each bin keeps its least hash. A bin
that stays empty copies a filled one, which it finds along its own fixed random
order of all bins; two texts that agree in their filled bins then agree in the
copies too. Only the lowest ``KEPT_BITS`` bits of each bin are stored. Bins of
unrelated texts agree by chance once in 2 ** ``KEPT_BITS`` times, and the
estimate takes that share off again.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import xxhash
from pyspark.sql import DataFrame

from tillpoint.llm.tasks import with_columns

SHINGLE_WORDS = 5
BINS = 256
KEPT_BITS = 4
SEED = 11
ROWS_AT_ONCE = 1000


@lru_cache(maxsize=1)
def _donor_order() -> np.ndarray:
    """For each bin, all bins in the order in which it looks for a filled one."""
    return np.random.default_rng(SEED).permuted(np.tile(np.arange(BINS), (BINS, 1)), axis=1)


def _shingle_hashes(words: np.ndarray) -> np.ndarray:
    """Hashes of all runs of ``SHINGLE_WORDS`` word hashes (fewer words: of the whole run)."""
    size = min(SHINGLE_WORDS, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = (total ^ words[k : len(words) - size + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(32)
    total *= np.uint64(0xD6E8FEB86659FD93)
    return total ^ (total >> np.uint64(32))


def fingerprint(text: str | None) -> str:
    """The text's fingerprint in hexadecimal digits; empty for a text without words.

    Words are parted by white space, and upper and lower case count as equal.
    """
    words = np.fromiter(map(xxhash.xxh64_intdigest, (text or "").lower().split()), np.uint64)
    if not len(words):
        return ""
    shingles = _shingle_hashes(words)
    bins = (shingles >> np.uint64(56)).astype(np.int64)
    least, filled = np.full(BINS, np.iinfo(np.uint64).max), np.zeros(BINS, bool)
    np.minimum.at(least, bins, shingles)
    filled[bins] = True
    empty = np.flatnonzero(~filled)
    order = _donor_order()[empty]
    least[empty] = least[order[np.arange(len(empty)), filled[order].argmax(axis=1)]]
    bits = least[:, None] >> np.arange(KEPT_BITS, dtype=np.uint64) & np.uint64(1)
    return np.packbits(bits.astype(bool)).tobytes().hex()


def likeness(a: str | None, b: str | None) -> float | None:
    """Estimated share of common shingles (Jaccard similarity), from 0 to 1.

    Two texts without words are alike, one without words is like no other.
    Null for a missing fingerprint.
    """
    if a is None or b is None:
        return None
    if not a or not b:
        return float(a == b)
    different = np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8)
    same = 1 - np.unpackbits(different).reshape(BINS, KEPT_BITS).any(axis=1).mean()
    chance = 0.5**KEPT_BITS
    return float(max(0.0, (same - chance) / (1 - chance)))


def with_fingerprints(docs: DataFrame, texts: Sequence[str] = ("text",), names: Sequence[str] = ("fingerprint",)) -> DataFrame:
    """Add the fingerprint of each text column under the name given for it.

    A null text counts as empty. A column that has a new name is replaced.
    """
    schema = ", ".join(f"`{n}` string" for n in names)
    return with_columns(docs, texts, schema, lambda: lambda rows: (tuple(map(fingerprint, row)) for row in rows), rows_at_once=ROWS_AT_ONCE)


def with_likeness(docs: DataFrame, pairs: Sequence[tuple[str, str]], names: Sequence[str]) -> DataFrame:
    """Add the likeness of each pair of fingerprint columns under the name given for it."""
    schema = ", ".join(f"`{n}` double" for n in names)

    def compare(rows):
        for row in rows:
            yield tuple(map(likeness, row[::2], row[1::2]))

    return with_columns(docs, list(chain(*pairs)), schema, lambda: compare)
