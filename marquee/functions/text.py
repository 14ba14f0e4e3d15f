"""Regular-expression cleaning of free text.

Patterns use Java regular-expression syntax as Spark evaluates it, where
``\\s`` and ``\\d`` are the ASCII classes. Scraped text often holds no-break
spaces, so patterns use ``SPACE`` instead of ``\\s``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space of any kind, as a character class and as what stands inside one.
SPACE_CHARS = r"\s\x1c-\x1f\x85\p{Z}"
SPACE = f"[{SPACE_CHARS}]"

# A money range: from the first dollar sign to the last hyphen, en dash or em
# dash that is not directly followed by a lower-case letter (greedy).
MONEY_RANGE = r"\$.*[-—–](?![a-z])"

# A footnote mark such as [3], with the white space directly after it.
FOOTNOTE_MARK = rf"\[[0-9]+\]{SPACE}*"


def first_match(text: Column, pattern: str) -> Column:
    """Leftmost match of ``pattern`` in ``text``; NULL when nothing matches."""
    return F.regexp_substr(text, F.lit(pattern))


def contains_match(text: Column, pattern: str, ignore_case: bool = False) -> Column:
    """True when ``text`` contains a match of ``pattern``; NULL for NULL text."""
    return text.rlike(("(?i)" if ignore_case else "") + pattern)


def collapse_ranges(text: Column) -> Column:
    """Reduce a money range to its upper end: ``$10–12 million`` becomes ``$12 million``."""
    return F.regexp_replace(text, MONEY_RANGE, r"\$")


def strip_footnotes(text: Column) -> Column:
    """Remove footnote marks like ``[3]`` and the white space after them."""
    return F.regexp_replace(text, FOOTNOTE_MARK, "")


def is_blank(text: Column) -> Column:
    """True for NULL or empty text (white space alone is not blank)."""
    return F.coalesce(text, F.lit("")) == ""
