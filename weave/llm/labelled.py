"""Bounded samples of labelled documents."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows are 12 to 16 bytes, so a sample of this size is small enough to send to every executor.
MAX_LABELLED = 20_000


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, learn: Callable[[Column], Column], id_col: str, text_col: str, limit: int = MAX_LABELLED
) -> DataFrame:
    """``text``, ``y`` (0 or 1) and ``spare`` for at most ``limit`` labelled documents, the same ones each time.

    ``learn`` says, given the id column, which documents may be used. Of several labels for a document the largest counts;
    null labels don't. ``spare`` marks a fifth of the rows, kept back to calibrate on.
    """
    key = F.col("id")
    chosen = (
        labels.select(F.col(id_col).alias("id"), F.col(label).alias("y"))
        .filter(key.isNotNull() & F.col("y").isNotNull() & learn(key))
        .groupBy("id").agg(F.max("y").cast("int").alias("y"))
        .orderBy(F.xxhash64("id"), "id").limit(limit)
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(chosen), "id").select("text", "y", (F.pmod(F.xxhash64("id", F.lit(1)), F.lit(5)) == 0).alias("spare"))
