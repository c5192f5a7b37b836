"""Text expressions: white space, words, tokens, keyword counts, stripping.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation with no Python in the data path. The character classes are
spelled out so that every engine reading the same pattern agrees:

- white space is every Unicode White_Space character plus U+001C..U+001F
  (the separators Python's ``str.split`` also treats as space);
- a word character is a Unicode letter, a Unicode number or underscore.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, U+001C..U+001F included, as a Java regex class.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
NON_WHITESPACE_CLASS = "[^" + WHITESPACE_CLASS[1:]
# White space except the ordinary space. Printable ASCII, most of any text, is ruled out by one comparison.
RARE_WHITESPACE_CLASS = "[[^ -~]&&" + WHITESPACE_CLASS + "]"
# A word character: Unicode letter, Unicode number or underscore.
WORD_CHAR_CLASS = "[\\p{L}\\p{N}_]"
# Tokens of the feature pipeline: runs of two or more word characters.
TOKEN_PATTERN = WORD_CHAR_CLASS + "{2,}"
# Words of the word-cloud tables: a word character, then word characters or
# apostrophes.
CLOUD_WORD_PATTERN = WORD_CHAR_CLASS + "[\\p{L}\\p{N}_']*"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_whitespace(text: str | Column) -> Column:
    """Collapse each run of white space to one ASCII space and trim both ends.

    Single spaces, the usual case, are left alone instead of being replaced by themselves.
    """
    spaced = F.regexp_replace(_col(text), RARE_WHITESPACE_CLASS, " ")
    return F.trim(F.regexp_replace(spaced, "  +", " "))


def is_blank(text: str | Column) -> Column:
    """True when the text is empty or only white space (null stays null)."""
    return _col(text).rlike("^" + WHITESPACE_CLASS + "*$")


def word_count(text: str | Column) -> Column:
    """Number of maximal runs of non-white-space characters (0 for empty)."""
    words = F.array_remove(F.split(normalize_whitespace(text), " "), "")
    return F.coalesce(F.when(_col(text).isNotNull(), F.size(words)), F.lit(0)).cast("bigint")


def tokens(text: str | Column) -> Column:
    """Lower-cased runs of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def substring_count(lowered: Column, needle: str) -> Column:
    """Non-overlapping left-to-right occurrences of ``needle`` in ``lowered``.

    Computed from the bytes lost when every occurrence is removed, which is
    exact because removal scans left to right without overlap. Most texts lack
    a given needle, and finding that out costs less than removing it.
    """
    size = len(needle.encode("utf-8"))
    removed = F.octet_length(F.replace(lowered, F.lit(needle), F.lit("")))
    found = ((F.octet_length(lowered) - removed) / F.lit(size)).cast("bigint")
    return F.when(~F.contains(lowered, F.lit(needle)), F.lit(0).cast("bigint")).otherwise(found)


def java_quote(term: str) -> str:
    """Escape a literal for a Java regular expression."""
    return re.sub(r"([\\.^$|?*+()\[\]{}-])", r"\\\1", term)


def strip_pattern(terms: list[str]) -> str:
    """Java regex matching any term as a whole word, ignoring case.

    A match must be bounded on each side by the text edge or a character that
    is not a word character; the neighbours are not consumed. Alternatives
    are tried in the given order at each position.
    """
    alternation = "|".join(java_quote(t) for t in terms)
    return f"(?iu)(?<!{WORD_CHAR_CLASS})(?:{alternation})(?!{WORD_CHAR_CLASS})"


def strip_terms(text: str | Column, terms: list[str]) -> Column:
    """Delete whole-word, case-insensitive occurrences of ``terms``."""
    return F.regexp_replace(_col(text), strip_pattern(terms), "")
