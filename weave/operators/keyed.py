"""Keyed aggregates over (key, value) tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sum_by_key(df: DataFrame, key: str, value: str, name: str = "total") -> DataFrame:
    """Sum of ``value`` per ``key``, combined partially before the shuffle."""
    return df.groupBy(key).agg(F.sum(value).alias(name))


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Every value of each key, repeats kept, in ascending order.

    Use only where the list itself is the result: a key's whole list is built in one task.
    """
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))
