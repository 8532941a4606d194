"""Tokenising text into words, on the JVM with built-in regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \W is ASCII-only: a word is a run of ASCII letters, digits and underscore, so a
# non-ASCII letter separates words ("größe" gives "gr" and "e").
ASCII_NON_WORD = r"\W+"
# Split on every character that is not a Unicode letter or digit.
UNICODE_NON_ALNUM = r"[^\p{L}\p{Nd}]+"


def words(text: Column, pattern: str = ASCII_NON_WORD) -> Column:
    """Array of lower-cased tokens of ``text`` split on ``pattern``, empty tokens removed."""
    return F.filter(F.split(F.lower(text), pattern), lambda t: F.length(t) > 0)
