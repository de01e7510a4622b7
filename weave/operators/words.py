"""Word jobs: tokens, cleaned tokens, word counts and bounded-memory top words."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weave.functions.tokens import clean_token, split_tokens
from weave.operators.logs import deliver_rows, log_row
from weave.operators.sketches import heavy_hitters
from weave.sources.files import read_text


def tokenize(lines: DataFrame, text: str = "value", keep: list[str] = ["line_id"]) -> DataFrame:
    """One row per token of every non-null line: ``keep`` columns, pos (0-based), token."""
    return lines.filter(F.col(text).isNotNull()).select(
        *keep, F.posexplode(split_tokens(F.col(text))).alias("pos", "token")
    ).withColumn("pos", F.col("pos").cast("int"))


def clean_tokens(tokens: DataFrame, column: str = "token") -> DataFrame:
    return tokens.withColumn(column, clean_token(F.col(column)))


def cleaned_words(lines: DataFrame, text: str = "value") -> DataFrame:
    """Cleaned tokens of every non-null line as column ``word``."""
    return lines.filter(F.col(text).isNotNull()).select(
        F.explode(F.transform(split_tokens(F.col(text)), clean_token)).alias("word")
    )


def word_count(lines: DataFrame, text: str = "value", clean: bool = True) -> DataFrame:
    """Case-sensitive count per (cleaned) token, the empty token included."""
    words = (
        cleaned_words(lines, text)
        if clean
        else lines.filter(F.col(text).isNotNull()).select(F.explode(split_tokens(F.col(text))).alias("word"))
    )
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_file(spark: SparkSession, path: str, action: Callable[[object], None] = log_row) -> DataFrame:
    """Count cleaned words of the text files at ``path``; each (word, count) goes to ``action`` on the workers."""
    counts = word_count(read_text(spark, path, line_sep="\n"), "value").cache()
    deliver_rows(counts, action)
    return counts


def top_words(lines: DataFrame, k: int = 100, counters: int = 2000, text: str = "value") -> DataFrame:
    """The ``k`` most frequent cleaned words with counts within N/(counters+1) of the truth."""
    hits = heavy_hitters(cleaned_words(lines, text), "word", k, counters)
    return hits.select(F.col("item").alias("word"), "count_est")
