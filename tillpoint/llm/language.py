"""Language identification for texts that mix languages.

Every word gets a score per language from hashed character trigrams. The
word's script narrows the candidates first: a language that never uses the
script can't take the word. A Viterbi pass with a penalty for switching then
labels whole spans, so a stray foreign-looking word doesn't break a span while
an inserted sentence does. The text's language is the one with most letters.

The model is a table of fixed size, fitted on a bounded sample of labelled
rows; labelling works on any number of texts, each in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import with_columns

UNDETERMINED = "und"
# Labelled rows of one language that a model is fitted on (in expectation).
FIT_ROWS = 2_000
SWITCH_PENALTY = 8.0
BUCKET_BITS = 15
SMOOTHING = 0.1
# A language uses a script if it writes at least this share of its letters in it.
SCRIPT_SHARE = 0.01
CHUNK_CHARS = 1_000_000
# How far, in nats per letter, a text may fall below one of a learned language before it counts as unknown.
UNKNOWN_MARGIN = 6.0

# First code point of each range and its script; 0 stands for everything else.
SCRIPTS = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
    (0x0590, "hebrew"), (0x0600, "arabic"), (0x0700, ""), (0x0750, "arabic"), (0x0780, ""),
    (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"), (0x0A80, "gujarati"),
    (0x0B00, ""), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"),
    (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10A0, "georgian"), (0x1100, "hangul"),
    (0x1200, "ethiopic"), (0x13A0, ""), (0x1780, "khmer"), (0x1800, ""), (0x1E00, "latin"),
    (0x1F00, "greek"), (0x2000, ""), (0x3040, "kana"), (0x3100, ""), (0x3130, "hangul"),
    (0x3190, ""), (0x31F0, "kana"), (0x3200, ""), (0x3400, "han"), (0xA000, ""),
    (0xAC00, "hangul"), (0xD7B0, ""), (0xF900, "han"), (0xFB00, "latin"), (0xFB07, ""),
    (0xFB1D, "hebrew"), (0xFB50, "arabic"), (0xFE00, ""), (0xFE70, "arabic"), (0xFF00, "latin"),
    (0xFF66, "kana"), (0xFFA0, ""), (0x20000, "han"),
]
SCRIPT_NAMES = ["", *dict.fromkeys(name for _, name in SCRIPTS if name)]


@lru_cache(maxsize=1)
def letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: the lower-case letter (0 if it is no letter) and its script."""
    folded = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        c = chr(code)
        if c.isalpha():
            low = c.lower()
            folded[code] = ord(low) if len(low) == 1 else code
    script = np.zeros(0x110000, np.uint8)
    for start, name in SCRIPTS:
        script[start:] = SCRIPT_NAMES.index(name)
    return folded, script


@dataclass(frozen=True)
class LanguageModel:
    """Scores [bucket, language], less their mean per bucket, and the scripts [script, language] uses.

    ``mean`` holds those means, and ``usual`` the average score of a letter in
    a text of its own language.
    """

    languages: tuple[str, ...]
    scores: np.ndarray
    scripts: np.ndarray
    mean: np.ndarray = field(default_factory=lambda: np.zeros(1 << BUCKET_BITS, np.float32))
    usual: float = 0.0


def with_unknown(model: LanguageModel) -> LanguageModel:
    """The model with one more label, ``UNDETERMINED``, for words that fit no learned language.

    It scores every letter alike, in any script.
    """
    unknown = (model.usual - UNKNOWN_MARGIN - model.mean)[:, None].astype(np.float32)
    return replace(
        model,
        languages=(*model.languages, UNDETERMINED),
        scores=np.hstack([model.scores, unknown]),
        scripts=np.hstack([model.scripts, np.ones((len(model.scripts), 1), bool)]),
    )


@dataclass
class Words:
    """The words of several texts in one row of arrays."""

    text: np.ndarray  # number of the word's text
    start: np.ndarray  # code points within the text
    end: np.ndarray
    script: np.ndarray
    first: np.ndarray  # the word's first letter in ``buckets``
    buckets: np.ndarray  # one trigram per letter


def words_of(texts: list[str]) -> Words:
    """Cut texts into runs of letters and hash the trigram around every letter."""
    folded, script = letter_tables()
    raw = "\n".join(["", *texts, ""]).encode("utf-32-le", "surrogatepass")
    codes = np.frombuffer(raw, np.uint32)
    letters = folded[codes]
    is_letter = letters != 0
    edges = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
    start, end = edges[::2], edges[1::2]
    at = np.flatnonzero(is_letter)
    mixed = (
        letters[at - 1] * np.uint32(0x9E3779B1)
        + letters[at] * np.uint32(0x85EBCA77)
        + letters[at + 1] * np.uint32(0xC2B2AE3D)
    )
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    begins = np.cumsum([1, *(len(t) + 1 for t in texts)])
    text = np.searchsorted(begins, start, side="right") - 1
    sizes = end - start
    return Words(
        text=text,
        start=start - begins[text],
        end=end - begins[text],
        script=script[codes[start]],
        first=np.cumsum(sizes) - sizes,
        buckets=(mixed >> np.uint32(32 - BUCKET_BITS)).astype(np.int32),
    )


def chunks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Group texts so that a group has few characters (one text at least)."""
    group: list[str] = []
    size = 0
    for text in texts:
        group.append(text or "")
        size += len(group[-1])
        if size >= CHUNK_CHARS:
            yield group
            group, size = [], 0
    if group:
        yield group


def fit(rows: DataFrame, key: str, text: str = "text", lang: str = "lang", fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Fit a model on about ``fit_rows`` rows of each value of ``lang``.

    ``key`` spreads the choice of rows; it and ``lang`` are never seen when
    texts are labelled. Rows with a null text or language teach nothing.
    """
    rows = rows.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang"))
    rows = rows.where("text IS NOT NULL AND lang IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = tuple(sorted(counts, key=lambda name: (-counts[name], name)))
    if not languages:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros((len(SCRIPT_NAMES), 0), bool))
    part = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    share = F.lit(0.0)
    for name in languages:
        share = F.when(F.col("lang") == name, F.lit(fit_rows / counts[name])).otherwise(share)
    buckets = 1 << BUCKET_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for name in batch.column("lang").unique().to_pylist():
                own = batch.filter(pa.compute.equal(batch.column("lang"), name)).column("text")
                total = seen.setdefault(name, np.zeros(buckets + len(SCRIPT_NAMES), np.int64))
                for group in chunks(t.as_py() for t in own):
                    w = words_of(group)
                    total[:buckets] += np.bincount(w.buckets, minlength=buckets)
                    total[buckets:] += np.bincount(w.script, weights=w.end - w.start, minlength=len(SCRIPT_NAMES)).astype(np.int64)
        for name, total in seen.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([name] * len(at), pa.string()), "feature": pa.array(at.astype(np.int32)), "n": pa.array(total[at])}
            )

    # At most one row per language and table entry reaches the driver.
    found = (
        rows.where(part < share)
        .select("lang", "text")
        .mapInArrow(count, "lang string, feature int, n bigint")
        .groupBy("lang", "feature")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    table = np.zeros((buckets + len(SCRIPT_NAMES), len(languages)))
    number = {name: i for i, name in enumerate(languages)}
    table[found["feature"], found["lang"].map(number)] = found["n"]
    grams = table[:buckets] + SMOOTHING
    shares = grams / grams.sum(axis=0)
    scores = np.log(shares)
    usual = float((shares * scores).sum(axis=0).mean())
    mean = scores.mean(axis=1)
    scores -= mean[:, None]
    scripts = table[buckets:]
    used = scripts >= np.maximum(1, SCRIPT_SHARE * scripts.sum(axis=0))
    return LanguageModel(languages, scores.astype(np.float32), used, mean.astype(np.float32), usual)


def best_path(scores: np.ndarray, sizes: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi labels of the words of several texts, one word of each at a time.

    ``scores`` holds the texts' words one text after another, ``sizes`` how
    many each has.
    """
    starts = np.cumsum(sizes) - sizes
    order = np.argsort(-sizes, kind="stable")
    sizes, starts = sizes[order], starts[order]
    longest = int(sizes[0]) if len(sizes) else 0
    # How many texts have more than t words.
    active = np.searchsorted(-sizes, -np.arange(longest), side="left")
    labels = np.arange(scores.shape[1], dtype=np.int16)
    came = np.empty(scores.shape, np.int16)
    total = np.zeros((len(sizes), scores.shape[1]), np.float32)
    for t in range(longest):
        n = active[t]
        rows, now = starts[:n] + t, total[:n]
        top = now.argmax(axis=1)
        # Only differences matter; small totals stay exact however long a text is.
        now -= now[np.arange(n), top, None]
        came[rows] = np.where(now < -penalty, top[:, None], labels)
        np.maximum(now, -penalty, out=now)
        now += scores[rows]
    path = np.empty(len(scores), np.int16)
    label = total.argmax(axis=1)
    for t in range(longest - 1, -1, -1):
        n = active[t]
        rows = starts[:n] + t
        path[rows] = label[:n]
        label[:n] = came[rows, label[:n]]
    return path


def label_texts(texts: list[str], model: LanguageModel, penalty: float) -> list[tuple[str, float, list[dict]]]:
    """(language, share of letters, spans) of each text."""
    w = words_of(texts)
    if not len(w.text) or not model.languages:
        return [(UNDETERMINED, 0.0, [])] * len(texts)
    scores = np.add.reduceat(model.scores[w.buckets], w.first, axis=0)
    possible = model.scripts[w.script]
    known = possible.any(axis=1)
    # A word in a script that no learned language uses says nothing.
    scores = np.where(possible, scores, np.where(known, -1e4, 0)[:, None]).astype(np.float32)
    label = best_path(scores, np.bincount(w.text, minlength=len(texts)), penalty)
    n = len(model.languages)
    sizes = w.end - w.start
    of_text = np.bincount(w.text, sizes, len(texts))
    share = np.bincount(w.text * n + label, sizes * known, len(texts) * n).reshape(-1, n)
    best = share.argmax(axis=1)
    # A span ends where the label or the text changes.
    cut = np.flatnonzero((np.diff(label) != 0) | (np.diff(w.text) != 0)) + 1
    first, last = np.concatenate([[0], cut]), np.concatenate([cut, [len(label)]]) - 1
    spans: list[list[dict]] = [[] for _ in texts]
    for text, start, end, lang in zip(
        w.text[first].tolist(), w.start[first].tolist(), w.end[last].tolist(), label[first].tolist(), strict=True
    ):
        spans[text].append({"start": start, "end": end, "lang": model.languages[lang]})
    return [
        (model.languages[best[i]], float(share[i, best[i]] / of_text[i]), spans[i]) if of_text[i] else (UNDETERMINED, 0.0, [])
        for i in range(len(texts))
    ]


IDENTIFIED = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", carry: list[str] | None = None, penalty: float = SWITCH_PENALTY
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the letters) and ``lang_spans``.

    Null texts and texts without a letter are ``und`` with score 0 and no
    spans. Texts in a script that no learned language uses get the language
    with most training rows and score 0. Columns named like the new ones are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        def work(rows):
            for group in chunks(value for (value,) in rows):
                yield from label_texts(group, shared.value, penalty)

        return work

    return with_columns(docs, [text], IDENTIFIED, start, carry)


def predictions(docs: DataFrame) -> DataFrame:
    """Language of every document by a model that two thirds of them taught.

    ``held_out`` marks the third by CRC-32 of ``doc_id`` that the model never
    saw, so accuracy can be measured on it.
    """
    held_out: Column = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = docs.select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = fit(docs.where(~F.col("held_out")), "doc_id")
    return identify(docs, model, carry=["doc_id", "held_out"]).drop("lang_spans")


def in_known_language(docs: DataFrame, least_share: float = 0.25) -> DataFrame:
    """Documents written at least in part in one of the languages that ``lang`` names.

    Those without letters go, and those whose letters mostly fit no learned
    language. A missing ``lang`` is filled in; other columns stay as they are.
    If no document has a language, nothing can be learned and all stay.
    """
    model = fit(docs, "doc_id")
    if not model.languages:
        return docs
    plain = {c: f"c{i}" for i, c in enumerate(docs.columns)}
    text, lang = (next(new for c, new in plain.items() if c.lower() == name) for name in ("text", "lang"))
    found = identify(docs.select([F.col(f"`{c}`").alias(new) for c, new in plain.items()]), with_unknown(model), text)
    found = found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least_share))
    found = found.withColumn(lang, F.coalesce(lang, "lang_pred"))
    return found.select([F.col(new).alias(c) for c, new in plain.items()])
