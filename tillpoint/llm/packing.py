"""Packing of tokenized documents into sequences of a fixed length.

Each document becomes its token ids plus an end mark. Only a document longer
than a sequence is cut; its first piece takes the remainder, all others fill a
sequence. Pieces are then placed largest first. Each goes into the open
sequence that leaves the sum of squares, over all residual gaps, of the number
of open sequences with that gap smallest; a new one is opened only if the
piece fits nowhere. Keeping the gaps varied this way leaves room for whatever
length comes next.

Pieces are dealt by hash to groups of bounded size, which are packed in
parallel. A group wastes a few sequences at most, so about 2,000 pieces each
keep the total within half a percent of what one group would reach.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.bpe import SPLIT, ByteBpe, codec, read_spec
from tillpoint.llm.tasks import frozen, row_buckets, with_columns

SEQUENCE_TOKENS = 1024
END_ID = 2
GROUP_PIECES = 2_000


@lru_cache(maxsize=1)
def fast_encoder(spec: bytes) -> tuple[tiktoken.Encoding, ByteBpe]:
    bpe = codec(spec)
    added = set(bpe.added.values())
    ranks = {token: i for i, token in bpe.token_bytes.items() if i not in added}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=bpe.added), bpe


def encoded(text: str, spec: bytes) -> np.ndarray:
    """Ids of a text as unsigned 32-bit numbers."""
    fast, exact = fast_encoder(spec)
    try:
        return fast.encode_to_numpy(text, allowed_special="all")
    except ValueError:  # its pattern matcher gives up on very long runs of white space
        return np.frombuffer(exact.encode(text), np.uint32)


def pieces(ids: np.ndarray, size: int) -> Iterable[np.ndarray]:
    """Cut ids into pieces of ``size``, the first one taking the remainder."""
    first = len(ids) % size or size
    return np.split(ids, range(first, len(ids), size))


def document_pieces(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text", size: int = SEQUENCE_TOKENS, keep_ids: bool = False
) -> DataFrame:
    """(key, piece, start, length, ids_crc32) of every piece of every document.

    ``start`` counts the document's ids before the piece. A null text is
    empty: one piece with the end mark only. ``keep_ids`` adds the packed
    32-bit ``ids``.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def of_text(text: str | None) -> list[dict]:
        ids, start, out = np.append(encoded(text or "", spec.value), np.uint32(END_ID)).astype("<u4"), 0, []
        for i, piece in enumerate(pieces(ids, size)):
            raw = piece.tobytes()
            out.append({"piece": i, "start": start, "length": len(piece), "ids_crc32": zlib.crc32(raw)})
            if keep_ids:
                out[-1]["ids"] = raw
            start += len(piece)
        return out

    fields = "piece: int, start: bigint, length: bigint, ids_crc32: bigint" + ", ids: binary" * keep_ids
    found = with_columns(
        docs.select(key, text), [text], f"pieces array<struct<{fields}>>", lambda: lambda rows: ((of_text(t),) for (t,) in rows), [key]
    )
    return found.select(key, F.inline("pieces"))


def place(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece of one group."""
    open_with_gap = np.zeros(size + 1, np.int64)
    waiting: list[list[int]] = [[] for _ in range(size + 1)]
    sequence, offset, opened = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        # Gap g becomes g - length: the sum of squares falls by 2 * (n[g] - n[g - length] - 1).
        gaps = np.flatnonzero(open_with_gap[length:size]) + length
        if len(gaps):
            after = open_with_gap[gaps - length]
            gap = int(gaps[(open_with_gap[gaps] - np.where(gaps == length, 0, after)).argmax()])
            open_with_gap[gap] -= 1
            number = waiting[gap].pop()
        else:
            gap, number = size, opened
            opened += 1
        sequence[i], offset[i] = number, size - gap
        if gap > length:
            open_with_gap[gap - length] += 1
            waiting[gap - length].append(number)
    return sequence, offset


def pack(items: DataFrame, size: int = SEQUENCE_TOKENS, group_rows: int = GROUP_PIECES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``size``."""
    items = frozen(items)
    groups = row_buckets(items, group_rows)
    dealt = items.withColumn("_group", F.pmod(F.xxhash64(*[c for c in items.columns if c != "ids"]), F.lit(groups)))

    def pack_group(table: pa.Table) -> pa.Table:
        sequence, offset = place(table.column("length").to_numpy(), size)
        first = table.column("_group")[0].as_py() << 32
        table = table.drop_columns("_group")
        return table.append_column("sequence_id", pa.array(sequence + first)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)
    return dealt.groupBy("_group").applyInArrow(pack_group, f"{schema}, sequence_id bigint, offset bigint")


def packed_documents(docs: DataFrame, tokenizer_file: str, keep_ids: bool = False) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with its ``ids`` if wanted."""
    return pack(document_pieces(docs, tokenizer_file, keep_ids=keep_ids))
