"""Text rules that several corpus operators share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character kept; null becomes empty."""
    return F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[bytes]:
    """The UTF-8 words of ``text``: A-Z lower-cased, separated by space and the controls 9 to 13.

    ``bytes.lower`` changes only A-Z and ``bytes.split`` splits only at those six characters, unlike
    their ``str`` counterparts.
    """
    return (text or "").encode("utf-8", "replace").lower().split()


def fold(key: Column, folds: int) -> Column:
    """A stable fold number, 0 to ``folds`` - 1, from the CRC-32 of ``key`` as text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores in front as long as ``df`` has a column of that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted = f"_{wanted}"
    return wanted
