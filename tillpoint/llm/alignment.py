"""Which tokens of two tokenizers cover the same stretches of a text.

Both tokenizers cut the same bytes, each at its own places. Where both cut at
the same byte, everything before is settled, so the common token ends split a
text into groups; tokens of one group are linked. The common ends are found
by galloping: the shorter list of ends drives, and each step doubles the range
of the longer list until it covers the ends at hand, then searches it by
halves. How far both lists have moved since the last common end gives the
tokens of a group.

How many documents link a pair of ids tells which id of the second vocabulary
stands for one of the first, e.g. to carry trained embeddings over.
"""

from __future__ import annotations

import array
import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.bpe import CACHED_LENGTH, CACHED_WORDS, read_spec
from tillpoint.llm.packing import fast_encoder
from tillpoint.llm.tasks import frozen, temporary_table

ENDS_AT_ONCE = 1024
ROWS_AT_ONCE = 500
# Groups with more links than this are counted by distinct ids, not link by link.
MANY_LINKS = 4096
# A blank after a visible character begins a new piece.
_WORD_START = re.compile(r"(?<=[^ ]) ")


class Pieces(dict):
    """A sentencepiece vocabulary, with the packed ids of words seen before.

    No piece goes on after a word's end into the next blank, so words can be
    encoded apart; the blank that the tokenizer puts before a text is the one
    that parted the word from the last.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.bytes = [
            bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ]
        self.sizes = np.array([len(b) for b in self.bytes])
        self.by_word = not any(" " in b.lstrip(b" ").decode("utf-8", "replace") for b in self.bytes)
        self[""] = array.array("I", [self.model.piece_to_id("▁")]).tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = array.array("I", self.model.encode(word)).tobytes()
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                blank = self[""]
                self.clear()
                self[""] = blank
            self[word] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text that isn't empty."""
        if not self.by_word:
            words = [text]
        elif "  " in text or text[0] == " ":
            words = _WORD_START.split(text)
        else:
            words = text.split(" ")
        return np.frombuffer(b"".join(map(self.__getitem__, words)), np.uint32)


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    """One vocabulary per worker process, so that its words outlive a task."""
    return Pieces(model)


@lru_cache(maxsize=1)
def byte_sizes(spec: bytes) -> np.ndarray:
    """Number of bytes of each id of a byte-level vocabulary."""
    tokens = fast_encoder(spec)[1].token_bytes
    sizes = np.zeros(max(tokens) + 1, np.int64)
    sizes[list(tokens)] = [len(b) for b in tokens.values()]
    return sizes


def common_ends(short: np.ndarray, long: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the values that two strictly rising lists share, in each list."""
    in_short, in_long, at = [], [], 0
    for start in range(0, len(short), ENDS_AT_ONCE):
        some = short[start : start + ENDS_AT_ONCE]
        reach = len(some)
        while at + reach < len(long) and long[at + reach - 1] < some[-1]:
            reach *= 2
        window = long[at : at + reach]
        place = np.searchsorted(window, some)
        hit = np.flatnonzero(np.append(window, -1)[place] == some)
        in_short.append(hit + start)
        in_long.append(place[hit] + at)
        at += int(place[-1])
    return (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (in_short, in_long))


class Aligned:
    """Tokens a and b of one text with the groups that their common ends make.

    ``size_a`` and ``size_b`` count the tokens of each group.
    """

    def __init__(self, a: np.ndarray, ends_a: np.ndarray, b: np.ndarray, ends_b: np.ndarray):
        self.a, self.b = a.astype(np.int64), b.astype(np.int64)
        if len(a) <= len(b):
            last_a, last_b = common_ends(ends_a, ends_b)
        else:
            last_b, last_a = common_ends(ends_b, ends_a)
        self.size_a, self.size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        self.links = int((self.size_a * self.size_b).sum())

    def pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Each linked pair of ids as a << 32 | b, and how many links it has."""
        start_a, start_b = np.cumsum(self.size_a) - self.size_a, np.cumsum(self.size_b) - self.size_b
        many = self.size_a * self.size_b > MANY_LINKS
        # How many partners each a has, and where they begin.
        partners = np.repeat(np.where(many, 0, self.size_b), self.size_a)
        first = np.repeat(start_b, self.size_a) - (np.cumsum(partners) - partners)
        partner = np.arange(partners.sum()) + np.repeat(first, partners)
        found, times = [np.repeat(self.a, partners) << 32 | self.b[partner]], [np.ones(len(partner))]
        for g in np.flatnonzero(many):
            a, n_a = np.unique(self.a[start_a[g] : start_a[g] + self.size_a[g]], return_counts=True)
            b, n_b = np.unique(self.b[start_b[g] : start_b[g] + self.size_b[g]], return_counts=True)
            found.append((a[:, None] << 32 | b).ravel())
            times.append(np.outer(n_a, n_b).ravel())
        pairs, at = np.unique(np.concatenate(found), return_inverse=True)
        return pairs, np.bincount(at, np.concatenate(times), len(pairs)).astype(np.int64)

    def digest(self, words: list[bytes]) -> str:
        """SHA-256 of the groups, written as ``a1,a2|b1;a3|b2,b3``.

        ``words`` holds every id with each sign that may follow it, see ``written_ids``.
        """
        out = np.empty(len(self.a) + len(self.b), np.int64)
        end_a, end_b = np.cumsum(self.size_a), np.cumsum(self.size_b)
        a, b = self.a * 3, self.b * 3
        a[end_a - 1] += 1
        b[end_b - 1] += 2
        out[np.arange(len(a)) + np.repeat(end_b - self.size_b, self.size_a)] = a
        out[np.arange(len(b)) + np.repeat(end_a, self.size_b)] = b
        return hashlib.sha256(b"".join(map(words.__getitem__, out.tolist()))[:-1]).hexdigest()


@lru_cache(maxsize=1)
def written_ids(count: int) -> list[bytes]:
    """Ids 0 to ``count`` - 1 in decimal, each followed by a comma, a bar and a semicolon."""
    return [b"%d%c" % (i, sign) for i in range(count) for sign in b",|;"]


NO_TOKENS = {"n_a": 0, "n_b": 0, "n_groups": 0, "n_links": 0, "groups_sha256": "", "pairs": []}
_FOUND = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<struct<pair: bigint, times: bigint>>"


def align(text: str | None, byte_spec: bytes, piece_model: bytes) -> dict:
    """Counts, digest and linked pairs of one text; ``NO_TOKENS`` if the tokenizers see different bytes."""
    if not text:
        return NO_TOKENS
    fast, exact = fast_encoder(byte_spec)
    other, whole = pieces(piece_model), " " + text
    try:
        a = fast.encode_to_numpy(whole, disallowed_special=())
    except ValueError:  # its pattern matcher gives up on very long runs of white space
        a = np.frombuffer(exact.encode_words(whole), np.uint32)
    b = other.encode(text)
    raw = whole.encode()
    ends_a, ends_b = np.cumsum(byte_sizes(byte_spec)[a]), np.cumsum(other.sizes[b])
    # Byte-level tokens always hold the text's own bytes; pieces may have lost or changed some.
    if b"".join(map(other.bytes.__getitem__, b.tolist())) != raw:
        return NO_TOKENS
    found = Aligned(a, ends_a, b, ends_b)
    pairs, times = found.pairs()
    return {
        "n_a": len(a),
        "n_b": len(b),
        "n_groups": len(found.size_a),
        "n_links": found.links,
        "groups_sha256": found.digest(written_ids(len(exact.token_bytes) + len(other.bytes))),
        "pairs": pa.StructArray.from_arrays([pa.array(pairs), pa.array(times)], ["pair", "times"]),
    }


def document_pairs(docs: DataFrame, tokenizer_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_a, n_b, n_groups, n_links, groups_sha256, pairs) of every document.

    ``pairs`` lists the linked pairs of ids with their numbers of links.
    """
    context = docs.sparkSession.sparkContext
    specs = context.broadcast((read_spec(tokenizer_file), read_spec(piece_file)))
    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, ROWS_AT_ONCE):
                batch = whole.slice(start, ROWS_AT_ONCE)
                found = [align(t.as_py(), *specs.value) for t in batch.column("text")]
                sizes = [len(f["pairs"]) for f in found]
                flat = [f["pairs"] for f in found if len(f["pairs"])]
                kind = pa.struct([("pair", pa.int64()), ("times", pa.int64())])
                pairs = pa.ListArray.from_arrays(
                    pa.array(np.cumsum([0, *sizes]), pa.int32()), pa.concat_arrays(flat) if flat else pa.array([], kind)
                )
                counts = [pa.array([f[c] for f in found], pa.int64()) for c in ("n_a", "n_b", "n_groups", "n_links")]
                digests = pa.array([f["groups_sha256"] for f in found], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), *counts, digests, pairs],
                    ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs"],
                )

    kind = narrow.schema["key"].dataType.simpleString()
    return narrow.mapInArrow(run, f"key {kind}, {_FOUND}").withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(pair, count, best): documents that link each pair, and whether none of its a's pairs has more."""
    counts = aligned.select(F.explode("pairs.pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("count"))
    counts = frozen(counts.withColumn("a", F.shiftright("pair", 32)))
    most = counts.groupBy("a").agg(F.max("count").alias("most"))
    return counts.join(most, "a").select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def token_alignment(docs: DataFrame, tokenizer_file: str, piece_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Alignment of every document and how usual its links are in the whole corpus.

    Adds ``n_best``, the links whose pair is the most frequent one of its first
    id (ties included), and ``count_sum``, the sum of all links' counts. Texts
    that are null, empty or not kept byte by byte by both tokenizers have no
    tokens: zeros and an empty digest. Repeated keys keep a row each; other
    columns are left out.
    """
    found = document_pairs(docs, tokenizer_file, piece_file, key, text).withColumn("row", F.monotonically_increasing_id())
    with temporary_table(found) as aligned:
        with temporary_table(pair_counts(aligned)) as counts:
            # A row's links lie together, so sums by row leave each task as one line per document.
            links = aligned.select("row", F.inline("pairs")).join(counts, "pair")
            sums = links.groupBy("row").agg(
                F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
                F.sum(F.col("times") * F.col("count")).alias("count_sum"),
            )
            found = aligned.drop("pairs").join(sums, "row", "left").fillna(0, ["n_best", "count_sum"])
            return frozen(found.select(key, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
