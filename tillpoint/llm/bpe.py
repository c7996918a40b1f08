"""Byte-level BPE encoding and decoding with bounded memory.

The encoder is a streaming transducer. How far to the right a byte can still
change a token is a property of the merge list: a new byte can undo at most a
chain of merges of rising rank, each of which gives up one token on the left.
``sufficient_lookahead`` follows those chains once per vocabulary. A word
longer than that is merged in windows; tokens that end before the lookahead
are stable, are emitted, and their bytes are forgotten. The decoder turns ids
into text through an incremental UTF-8 state machine, chunk by chunk.

Words repeat, so each worker keeps a bounded table of encoded words.
"""

from __future__ import annotations

import codecs
import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import regex
from pyspark.sql import DataFrame

from tillpoint.llm.tasks import with_columns

# The byte-level pre-tokenizer's public split pattern.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_WORDS = 500_000
CACHED_LENGTH = 64
DECODE_CHUNK = 1 << 16
_NO_MERGE = 1 << 62
_SHIFT = 24
_ID_MASK = (1 << _SHIFT) - 1
# White space as the split pattern sees it; str.isspace() also counts U+001C to U+001F.
_SPACES = frozenset(c for c in map(chr, range(0x3001)) if regex.match(r"\s", c))


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    symbols = {chr(b): b for b in plain}
    others = (b for b in range(256) if b not in set(plain))
    return symbols | {chr(256 + i): b for i, b in enumerate(others)}


class _NotAtWordStart(Exception):
    """A blank is followed by white space, so the text can't be cut there."""


class _Words(dict):
    """Ids of words that follow a blank, encoded on first sight; bounded."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if not word or word[0] in _SPACES:
            raise _NotAtWordStart
        ids = self.encode(" " + word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one vocabulary file's content.

    Ids travel as packed unsigned 32-bit little-endian integers. Added tokens
    (such as an end-of-text mark) are recognised inside texts.
    """

    def __init__(self, spec: bytes):
        data = json.loads(spec)
        model = data["model"]
        if model["type"] != "BPE" or (data["pre_tokenizer"] or {}).get("type") != "ByteLevel":
            raise ValueError("a byte-level BPE vocabulary is needed")
        symbols = byte_symbols()
        vocab = model["vocab"]
        self.token_bytes = {
            i: bytes(map(symbols.__getitem__, t))
            for t, i in vocab.items()
            if all(c in symbols for c in t)
        }
        self.added = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.token_bytes |= {i: t.encode() for t, i in self.added.items()}
        self.byte_ids = [0] * 256
        for symbol, b in symbols.items():
            self.byte_ids[b] = vocab[symbol]
        self.merges: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            key = vocab[left] << _SHIFT | vocab[right]
            self.merges.setdefault(key, rank << _SHIFT | vocab[left + right])
        self.lookahead = self.sufficient_lookahead()
        self.split = regex.compile(SPLIT)
        self.at_added = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")"
        )
        self.before_word = regex.compile(r" (?=\S)")
        self.words = _Words(self._encode_plain)
        self.parts: dict[str, bytes] = {}

    def sufficient_lookahead(self) -> int:
        """Bytes after which a token can no longer change.

        When text is appended, agreement with the old tokens can shrink only
        where a merge (u, v) takes the last agreed token u. The next loss needs
        a later merge whose right part starts with u. ``lost[u]`` is the most
        bytes a chain ending in u can have given up.
        """
        first_part: dict[int, int] = {}
        lost: dict[int, int] = {}
        for key, value in sorted(self.merges.items(), key=lambda kv: kv[1]):
            left, right = key >> _SHIFT, key & _ID_MASK
            before, start = 0, right
            while start is not None:
                before = max(before, lost.get(start, 0))
                start = first_part.get(start)
            lost[left] = max(lost.get(left, 0), before + len(self.token_bytes[left]))
            first_part.setdefault(value & _ID_MASK, left)
        return max(lost.values(), default=0)

    def _merged(self, ids: list[int]) -> list[int]:
        """Apply the merge list to one bounded run of byte ids, leftmost first."""
        found = self.merges.get
        ranks = [found(a << _SHIFT | b, _NO_MERGE) for a, b in zip(ids, ids[1:])]
        while ranks:
            best = min(ranks)
            if best == _NO_MERGE:
                break
            at = ranks.index(best)
            new = best & _ID_MASK
            ids[at : at + 2] = [new]
            del ranks[at]
            if at:
                ranks[at - 1] = found(ids[at - 1] << _SHIFT | new, _NO_MERGE)
            if at < len(ranks):
                ranks[at] = found(new << _SHIFT | ids[at + 1], _NO_MERGE)
        return ids

    def stream(self, word: bytes) -> Iterator[list[int]]:
        """Yield the ids of one word as they become stable."""
        size = 2 * self.lookahead + 64
        start = 0
        while len(word) - start > size:
            ids = self._merged([self.byte_ids[b] for b in word[start : start + size]])
            stable, end = 0, 0
            for i in ids:
                end += len(self.token_bytes[i])
                if end > size - self.lookahead:
                    break
                stable += 1
                start += len(self.token_bytes[i])
            yield ids[:stable]
        yield self._merged([self.byte_ids[b] for b in word[start:]])

    def _part(self, part: str) -> bytes:
        known = self.parts.get(part)
        if known is None:
            known = b"".join(array("I", ids).tobytes() for ids in self.stream(part.encode()))
            if len(part) <= CACHED_LENGTH:
                if len(self.parts) >= CACHED_WORDS:
                    self.parts.clear()
                self.parts[part] = known
        return known

    def _encode_plain(self, text: str) -> bytes:
        return b"".join([self._part(m[0]) for m in self.split.finditer(text)])

    def encode_words(self, text: str) -> bytes:
        """A blank before a visible character always starts a new word."""
        head, *rest = text.split(" ")
        try:
            return self._encode_plain(head) + b"".join(map(self.words.__getitem__, rest))
        except _NotAtWordStart:
            head, *rest = self.before_word.split(text)
            return self._encode_plain(head) + b"".join(map(self.words.__getitem__, rest))

    def encode(self, text: str) -> bytes:
        """Packed ids of a whole text."""
        if not any(token in text for token in self.added):
            return self.encode_words(text)
        return b"".join(
            array("I", [self.added[part]]).tobytes() if i % 2 else self.encode_words(part)
            for i, part in enumerate(self.at_added.split(text))
        )

    def decode(self, ids: bytes) -> Iterator[str]:
        """Yield the text of packed ids in chunks; broken UTF-8 becomes U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        view = memoryview(ids).cast("I")
        for at in range(0, len(view), DECODE_CHUNK):
            yield state.decode(b"".join(map(self.token_bytes.__getitem__, view[at : at + DECODE_CHUNK].tolist())))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=1)
def codec(spec: bytes) -> ByteBpe:
    """One codec per worker process, so that its word table outlives a task."""
    return ByteBpe(spec)


def read_spec(path: str) -> bytes:
    """Content of a vocabulary file (a few MB), to be broadcast."""
    with open(path, "rb") as f:
        return f.read()


ENCODED = "n_tokens bigint, ids_sha256 string, decoded_sha256 string"


def encoded_digests(docs: DataFrame, tokenizer_file: str, text: str = "text", carry=None) -> DataFrame:
    """Encode and decode every text; add token count and digests of both results.

    A null text counts as empty: no tokens, digests of nothing. Columns named
    like the new ones are replaced.
    """
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def start():
        bpe = codec(spec.value)

        def work(rows):
            for (value,) in rows:
                ids = bpe.encode(value or "")
                decoded = hashlib.sha256()
                for chunk in bpe.decode(ids):
                    decoded.update(chunk.encode())
                yield len(ids) // 4, hashlib.sha256(ids).hexdigest(), decoded.hexdigest()

        return work

    return with_columns(docs, [text], ENCODED, start, carry)


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text", carry=None) -> DataFrame:
    """Add ``token_ids``, the packed 32-bit ids of every text (null: empty)."""
    spec = docs.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def start():
        bpe = codec(spec.value)
        return lambda rows: ((bpe.encode(value or ""),) for (value,) in rows)

    return with_columns(docs, [text], "token_ids binary", start, carry)


def decode_documents(tokens: DataFrame, tokenizer_file: str, ids: str = "token_ids", carry=None) -> DataFrame:
    """Add ``decoded_text``, the text of packed ids (null: empty)."""
    spec = tokens.sparkSession.sparkContext.broadcast(read_spec(tokenizer_file))

    def start():
        bpe = codec(spec.value)
        return lambda rows: (("".join(bpe.decode(value or b"")),) for (value,) in rows)

    return with_columns(tokens, [ids], "decoded_text string", start, carry)
