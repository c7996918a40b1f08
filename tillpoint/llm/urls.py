"""URL filters: many wildcard rules matched at once by a bit-parallel automaton.

Every rule is a glob over the canonical address ``.host/path``: ``?`` stands
for one character and ``*`` for any number of them, both within one level,
``**`` for any number across levels. All rules share one number as state, with
one bit for each position of each rule; one shift and two masks per character
of the address move all rules forward together.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.llm.tasks import with_columns

# (action, host and path): fits the host and its subdomains, from that path down.
SITE_RULES = (
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
)
# Addresses without running text, blocked where no site rule fits.
BLOCKED = (
    "*.ads.**", "*.track*.**", "**/ads/**", "**/cart/**", "**/checkout/**", "**/login**", "**/signup**",
    "**/wp-admin/**", "**/cgi-bin/**", "**.css", "**.js", "**.exe", "**.zip", "**.gz", "**.jp?g", "**.png", "**.mp?",
)


@dataclass
class Automaton:
    """Shift-And masks of all rules: bit 0 of a rule is its start, its last bit the match."""

    start: int
    final: dict[int, int]
    step: dict[str, int]
    stay: dict[str, int]
    any_step: int
    any_stay: int

    @classmethod
    def of(cls, globs: list[str]) -> Automaton:
        start = any_step = wide = level = 0
        final, step = {}, defaultdict(int)
        bit = 1
        for number, glob in enumerate(globs):
            start |= bit
            for token in re.findall(r"\*+|.", glob, re.DOTALL):
                if token[0] == "*":
                    wide, level = (wide | bit, level) if len(token) > 1 else (wide, level | bit)
                    continue
                bit <<= 1
                if token == "?":
                    any_step |= bit
                else:
                    step[token] |= bit
            final[bit] = number
            bit <<= 1
        step = {c: mask | (0 if c == "/" else any_step) for c, mask in step.items()}
        step.setdefault("/", 0)
        return cls(start, final, step, {"/": wide}, any_step, wide | level)

    def matches(self, text: str) -> list[int]:
        """Numbers of the rules that fit the whole text."""
        state = self.start
        for c in text:
            state = state << 1 & self.step.get(c, self.any_step) | state & self.stay.get(c, self.any_stay)
            if not state:
                return []
        return [number for bit, number in self.final.items() if state & bit]


_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_ADDRESS = re.compile(r"([^/?#]*)([^?#]*)", re.DOTALL)


def split_url(url: str | None) -> tuple[str, str]:
    """Host in lower case and path; both empty without ``://``."""
    _, found, rest = (url or "").partition("://")
    host, path = _ADDRESS.match(rest).groups() if found else ("", "")
    return host.translate(_TO_LOWER), path


@lru_cache(maxsize=4)
def _automaton(site_rules: tuple[tuple[str, str], ...], blocked: tuple[str, ...]) -> Automaton:
    return Automaton.of([f"*.{rule}**" for _, rule in site_rules] + list(blocked))


def judge(url: str | None, site_rules=SITE_RULES, blocked=BLOCKED) -> tuple[str, str, str | None, str]:
    """(host, path, site rule, verdict). An address without a host is blocked."""
    host, path = split_url(url)
    fits = _automaton(site_rules, blocked).matches(f".{host}{path}")
    sites = [site_rules[i] for i in fits if i < len(site_rules)]
    if sites:
        action, rule = max(sites, key=lambda r: len(r[1]))
        return host, path, rule, action
    return host, path, None, "block" if fits or not host else "allow"


def filter_urls(pages: DataFrame, url: str = "url", carry: list[str] | None = None, site_rules=SITE_RULES, blocked=BLOCKED) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every address.

    Among the site rules that fit, the longest decides; elsewhere the blocked
    globs do. Columns named like the new ones are replaced.
    """

    def work(rows):
        return (judge(value, site_rules, blocked) for (value,) in rows)

    return with_columns(pages, [url], "host string, path string, rule string, verdict string", lambda: work, carry)


def page_verdicts(pages: DataFrame) -> DataFrame:
    """Verdict on the address of every page."""
    return filter_urls(pages.select(F.col("page_id"), F.col("url")), carry=["page_id"])
