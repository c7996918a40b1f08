"""Text normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space stripped from both ends of text: the ASCII controls tab, line
# feed, vertical tab, form feed and carriage return; the separators
# U+001C-U+001F; space; next line U+0085; no-break space U+00A0; ogham space
# U+1680; the spaces U+2000-U+200A; line and paragraph separators U+2028 and
# U+2029; narrow no-break space U+202F; medium mathematical space U+205F; and
# ideographic space U+3000.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a regular-expression class, for SQL engines without a
# character-set trim.
WHITESPACE_CLASS = (
    r"[\t\n\x{0B}\f\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
)


def strip_whitespace(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind; null stays null.

    A character-set trim, without regular expressions.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE_CHARS))
