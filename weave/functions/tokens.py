"""Tokenising text lines by single spaces.

A line is split at every space (U+0020) after its trailing spaces are removed: leading and inner
empty tokens stay, an empty line is one empty token, and an all-space line has no token. Other
white space (tabs, CR) does not split.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a token: every code point up to U+0020.
TRIM_CHARS = "".join(chr(i) for i in range(0x21))
# Tokens blanked when they are exactly one of these punctuation marks.
LONE_PUNCTUATION = [".", '"', ",", "?", "-"]


def split_tokens(line: Column) -> Column:
    """The line's tokens as an array."""
    return F.when(line.rlike(r"^ +\z"), F.array().cast("array<string>")).otherwise(F.split(F.rtrim(line), " ", -1))


def clean_token(token: Column) -> Column:
    """Trim control characters and spaces from both ends; blank a lone punctuation mark."""
    trimmed = F.btrim(token, F.lit(TRIM_CHARS))
    return F.when(trimmed.isin(*LONE_PUNCTUATION), F.lit("")).otherwise(trimmed)
