"""Fingerprints estimate the share of common shingles; texts are made up for the tests."""

import numpy as np

from tillpoint.llm import fingerprints as fp


def shingles(text):
    words = text.lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_likeness_follows_the_share_of_common_shingles():
    pick = np.random.default_rng(4)
    errors, unrelated = [], []
    for size in (12, 60, 400, 3000):
        for share in (0.1, 0.5, 0.9, 1.0):
            for _ in range(8):
                words = [f"w{x}" for x in pick.integers(0, 10**9, 2 * size)]
                a = " ".join(words[:size])
                b = " ".join(words[: int(size * share)] + words[size : 2 * size - int(size * share)])
                true = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
                errors.append(fp.likeness(fp.fingerprint(a), fp.fingerprint(b)) - true)
                unrelated.append(fp.likeness(fp.fingerprint(a), fp.fingerprint(" ".join(words[size:]))))
    assert abs(np.mean(errors)) < 0.02 and np.abs(errors).max() < 0.35
    assert np.mean(unrelated) < 0.02
    assert len(fp.fingerprint("x")) == fp.BINS * fp.KEPT_BITS // 4


def test_few_words_white_space_and_case():
    assert fp.fingerprint("One  two\nTHREE") == fp.fingerprint("one two three") != fp.fingerprint("one two four")
    assert fp.fingerprint(None) == fp.fingerprint(" \t") == ""
    assert fp.likeness("", "") == 1 and fp.likeness("", fp.fingerprint("a")) == 0 and fp.likeness(None, "") is None
    assert fp.likeness(fp.fingerprint("a b"), fp.fingerprint("a b")) == 1


def test_columns_are_added(spark):
    long = "many words here " * 50_000
    rows = [(1, "a b c", "a b c", 7), (1, "a b c", None, 7), (2, long, long + "end", 7), (None, None, "", 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, other string, fingerprint int")
    both = fp.with_fingerprints(docs, ["text", "other"], ["fingerprint", "second"])
    found = fp.with_likeness(both, [("fingerprint", "second")], ["near"]).collect()
    assert [r.near for r in found[:2] + found[3:]] == [1, 0, 1] and found[2].near > 0.5
    assert found[0].fingerprint == fp.fingerprint("a b c") and found[0].doc_id == 1
    assert fp.with_fingerprints(docs.limit(0)).count() == 0
