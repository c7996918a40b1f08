"""Secrets in texts, found alone or by the parts of a credential that belong together.

Assigned passwords, access identifiers and long hexadecimal keys are reported
wherever they stand. A random-looking word alone proves nothing. It is
reported only if a complementary part, an account identifier or an endpoint,
lies close to it in the same paragraph; the complementary part is then
reported too. An endpoint that carries a user and a password is complete by
itself. Parts are intervals in the text, and those of one text are
joined by their widened bounds within it, so nothing is shuffled.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import with_columns

Span = tuple[int, int, str]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
SURE_KINDS = ("assign", "access", "hex")

IDENTIFIER = re.compile(
    r"""\b(?:client|account|tenant|user|access_key|key)[_-]?(?:id|name)["']?\x20*[:=]\x20*["']?[\w.@-]{3,}""", re.IGNORECASE | re.ASCII
)
ENDPOINT = re.compile(r"""\b(?:https?|ftp|amqp|redis|mysql|postgres(?:ql)?|mongodb)://[^\s"'<>]+""", re.IGNORECASE)
PASSWORD = re.compile(r"""://[^\s/:@"'<>]+:([^\s/@"'<>]+)@""")
RANDOM_WORD = re.compile(r"(?<![\w+/=-])(?=[A-Za-z+/_-]*[0-9])[A-Za-z0-9+/_-]{16,}={0,2}(?![\w+/=-])", re.ASCII)
WEAK_KINDS = ("identifier", "endpoint", "password", "random")
KINDS = SURE_KINDS + WEAK_KINDS
# Code points between two parts of one credential.
REACH = 200
# Digits and letters of one case look random from this length on.
LONG_KEY = 20
MARK = "[secret]"


def sure_spans(text: str) -> Iterator[Span]:
    """Spans that are secrets wherever they stand."""
    if "=" in text or ":" in text:
        for m in ASSIGN.finditer(text):
            if m.end(2) - m.start(2) >= 6:
                yield m.start(), m.end(), "assign"
    for kind, pattern in (("access", ACCESS), ("hex", HEX)):
        for m in pattern.finditer(text):
            yield m.start(), m.end(), kind


def _looks_random(word: str) -> bool:
    if not any(c.isdigit() for c in word):
        return False
    mixed = any(c.islower() for c in word) and any(c.isupper() for c in word)
    return mixed or len(word) >= LONG_KEY and word.isalnum() and not word.isdigit()


def linked_spans(text: str, sure: list[Span]) -> set[Span]:
    """Random-looking words and the complementary parts within reach of them."""
    endpoints = [(m.start(), m.end(), "endpoint") for m in ENDPOINT.finditer(text)]
    found: set[Span] = set()
    for part in endpoints:
        if password := PASSWORD.search(text, part[0], part[1]):
            found |= {part, (*password.span(1), "password")}
    parts = [(m.start(), m.end(), "identifier") for m in IDENTIFIER.finditer(text)]
    parts = sorted(parts + endpoints + [s for s in sure if s[2] == "access"])
    if not parts:
        return found
    starts = [p[0] for p in parts]
    # Running maxima of the ends tell where parts begin that reach a place.
    parts_until = list(accumulate((p[1] for p in parts), max))
    taken = sorted(sure + endpoints)
    taken_starts = [s[0] for s in taken]
    taken_until = [0, *accumulate((s[1] for s in taken), max)]
    for m in RANDOM_WORD.finditer(text):
        start, end = m.span()
        if not _looks_random(m[0]) or taken_until[bisect_left(taken_starts, end)] > start:
            continue
        for part in parts[bisect_left(parts_until, start - REACH) : bisect_left(starts, end + REACH)]:
            between = text[min(end, part[1]) : max(start, part[0])]
            if len(between) <= REACH and "\n\n" not in between:
                found |= {part, (start, end, "random")}
    return found


def secrets_in(text: str) -> list[Span]:
    """All spans by start, then in the order of ``KINDS``."""
    sure = list(sure_spans(text))
    return sorted({*sure, *linked_spans(text, sure)}, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def find_secrets(docs: DataFrame, text: str = "text", carry: list[str] | None = None) -> DataFrame:
    """Add ``secrets``, the spans in code points (end exclusive); null texts have none."""

    def work(rows):
        for (value,) in rows:
            yield ([{"kind": kind, "start": a, "end": b} for a, b, kind in secrets_in(value or "")],)

    return with_columns(docs, [text], "secrets array<struct<kind: string, start: int, end: int>>", lambda: work, carry)


def redact(text: str) -> str:
    """The text with a mark in place of every secret; overlapping ones share one.

    Identifiers and endpoints that led to a secret stay.
    """
    out, done = [], 0
    for start, end, kind in secrets_in(text):
        if kind in ("identifier", "endpoint"):
            continue
        if start >= done:
            out += [text[done:start], MARK]
        done = max(done, end)
    return "".join(out) + text[done:]


def span_report(docs: DataFrame) -> DataFrame:
    """Counts, a digest of the sure spans and all spans of every document."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    sure = F.filter("secrets", lambda s: s["kind"].isin(*SURE_KINDS))
    found = find_secrets(docs.select("doc_id", "text"), carry=["doc_id"])
    return found.select(
        "doc_id", *map(count, SURE_KINDS), F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """All documents, with every secret in ``text`` replaced and ``n_chars`` counted anew."""
    clean = with_columns(
        docs, ["text"], "_clean string", lambda: lambda rows: ((None if t is None else redact(t),) for (t,) in rows)
    )
    return clean.withColumns({"text": F.col("_clean"), "n_chars": F.length("_clean").cast("bigint")}).select(docs.columns)
