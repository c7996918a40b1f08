"""Linked tokens of two tokenizers, against a plain version, on texts made up for the tests."""

import hashlib
import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillpoint.llm import alignment, bpe, jobs

TEXTS = [
    "The quick brown foxes jumped unexpectedly; 12345 apples cost £3.50!",
    "The quick brown foxes jumped unexpectedly; 12345 apples cost £3.50!",
    "  leading and  double   blanks and a trailing one ",
    "Ærøskøbing 東京タワー 😀👍🏽 naïve ﬁ\n\n\ttabs\r\n",
    "<|endoftext|> <s> </s> <0x41> as plain text",
    "a▁b can't be told from a blank",
    " ",
    "==================" * 30 + " " * 300 + "x" * 500,
    "",
    None,
]


@pytest.fixture(scope="module")
def tokenizers():
    first = Tokenizer.from_file(jobs.tokenizer_file())
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=jobs.piece_file())


def cut(text, tokenizers):
    """[(id, bytes)] of both tokenizers, or two empty lists."""
    first, second = tokenizers
    symbols = bpe.byte_symbols()
    a = [(i, bytes(symbols[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = []
    for i in second.encode(text):
        piece = second.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()))
    same = b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode()
    return (a, b) if same else ([], [])


def groups(a, b):
    """Tokens between common ends, by walking through both lists byte by byte."""
    ends = [np.cumsum([len(x) for _, x in side]).tolist() for side in (a, b)]
    out, start = [], [0, 0]
    for end in sorted(set(ends[0]) & set(ends[1])):
        stop = [e.index(end) + 1 for e in ends]
        out.append([[i for i, _ in side[s:t]] for side, s, t in zip((a, b), start, stop)])
        start = stop
    return out


def test_links_and_their_counts_equal_a_plain_version(spark, tokenizers):
    found_groups = [groups(*cut(t, tokenizers)) if t else [] for t in TEXTS]
    links = [[(x, y) for a, b in g for x in a for y in b] for g in found_groups]
    counts = Counter(pair for some in links for pair in set(some))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").selectExpr("*", "1 AS pairs", "2 AS row", "3 AS key")
    found = {r.doc_id: r for r in alignment.token_alignment(docs.repartition(3), jobs.tokenizer_file(), jobs.piece_file()).collect()}
    assert len(found) == len(TEXTS) and not links[5] and links[6]
    for i, g in enumerate(found_groups):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g)
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(links[i]))
        assert r.groups_sha256 == (hashlib.sha256(written.encode()).hexdigest() if g else "")
        assert r.count_sum == sum(counts[p] for p in links[i])
        assert r.n_best == sum(counts[p] == most[p[0]] for p in links[i])
    assert alignment.token_alignment(docs.limit(0), jobs.tokenizer_file(), jobs.piece_file()).count() == 0


def test_words_encoded_apart_equal_the_whole_text(tokenizers):
    with open(jobs.piece_file(), "rb") as f:
        pieces = alignment.Pieces(f.read())
    pick = np.random.default_rng(3)
    for _ in range(300):
        text = "".join(pick.choice(list("  ab,eé\n\t1") + ["the", "ing", "東"], pick.integers(1, 40)))
        assert pieces.encode(text).tolist() == tokenizers[1].encode(text), repr(text)


@pytest.mark.parametrize("at_once", [1, 3, 1024])
def test_common_ends(monkeypatch, at_once):
    monkeypatch.setattr(alignment, "ENDS_AT_ONCE", at_once)
    pick = np.random.default_rng(1)
    for _ in range(100):
        short, long = (np.unique(pick.integers(0, 200, n)) for n in (pick.integers(0, 20), pick.integers(1, 150)))
        i, j = alignment.common_ends(short, long)
        assert short[i].tolist() == long[j].tolist() == sorted(set(short.tolist()) & set(long.tolist()))


def test_large_groups_are_counted_by_distinct_ids(monkeypatch):
    pick = np.random.default_rng(2)
    a, b = pick.integers(0, 5, 60), pick.integers(0, 7, 80)
    ends_a, ends_b = np.append(np.arange(1, 60) * 4, 1000), np.append(np.arange(1, 80) * 6 + 1, 1000)
    found = alignment.Aligned(a, ends_a, b, ends_b)
    plain = found.pairs()
    monkeypatch.setattr(alignment, "MANY_LINKS", 0)
    assert found.links == plain[1].sum() == 4800
    assert all((x == y).all() for x, y in zip(plain, found.pairs()))
