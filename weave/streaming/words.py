"""Running word counts over a stream of text lines (tokens split as the batch jobs do, no cleaning).

``run_word_count`` keeps per-word totals in a streaming aggregation and writes the complete table of
totals after every micro-batch. ``run_word_updates`` emits, per 20-second window, the running total
of each word that occurred in it; its state is the per-word total. ``word_snapshot`` reads the
totals as they stood after a micro-batch straight from the aggregation's checkpointed state.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from weave.functions.tokens import split_tokens
from weave.schemas import WORD_LINE
from weave.session import ship_package
from weave.sources.topics import open_stream
from weave.streaming.runner import read_sink, start, stream_session
from weave.streaming.windows import WINDOW_SECONDS


def stream_tokens(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("value").isNotNull()).select(
        "arrived", F.explode(split_tokens(F.col("value"))).alias("word")
    )


def run_word_count(spark: SparkSession, source: str | DataFrame, out: str, trigger: str | None = None,
                   state_partitions: int | None = None):
    """Complete totals after each micro-batch to ``out/totals/batch_id=N``."""
    counts = stream_tokens(open_stream(stream_session(spark, state_partitions), source, WORD_LINE)).groupBy("word").agg(
        F.count(F.lit(1)).alias("count")
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/totals/batch_id={batch_id}")

    return start(counts, write, f"{out}/checkpoint", trigger, output_mode="complete")


def latest_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals written after the last micro-batch."""
    totals = read_sink(spark, f"{out}/totals", "word string, count long, batch_id int")
    last = totals.agg(F.max("batch_id")).first()[0]
    return totals.filter(F.col("batch_id") == last).select("word", "count")


def word_snapshot(spark: SparkSession, checkpoint: str, batch_id: int) -> DataFrame:
    """Per-word totals after micro-batch ``batch_id``, from the aggregation's state store."""
    # Reading state needs the session's state-store coordinator, which starts with the stream manager.
    spark.streams
    state = spark.read.format("statestore").option("batchId", batch_id).load(checkpoint)
    return state.select(F.col("key.word").alias("word"), F.col("value.count").alias("count"))


def _count_words(frames):
    """Occurrences per word and window in each Arrow batch, so a frequent word is shuffled as counts."""
    for frame in frames:
        if len(frame):
            yield frame.groupby(["word", "window_s"], as_index=False).size()


def _update_word(key, frames, state):
    total = state.get[0] if state.exists else 0
    per_window = None
    for frame in frames:
        c = frame.groupby("window_s")["size"].sum()
        per_window = c if per_window is None else per_window.add(c, fill_value=0)
    if per_window is None:
        yield pd.DataFrame({"window_s": [], "word": [], "count": [], "found": []})
        return
    per_window = per_window.sort_index().astype("int64")
    running = per_window.cumsum() + total
    state.update((int(running.iloc[-1]),))
    yield pd.DataFrame({"window_s": per_window.index.astype("int64"), "word": key[0], "count": running.to_numpy(),
                        "found": per_window.to_numpy()})


def word_updates(lines: DataFrame) -> DataFrame:
    """batch_start, word, count, found: the running total of each word at the end of every window it occurs in, and
    how often this micro-batch found it there.

    Words are counted per window before the shuffle and the counts added up as they stream through
    Arrow batches, so a frequent word costs one row per window and batch."""
    ship_package(lines.sparkSession)
    windows = stream_tokens(lines).select(
        "word", (F.floor(F.unix_seconds("arrived") / WINDOW_SECONDS) * WINDOW_SECONDS).alias("window_s")
    )
    counts = windows.mapInPandas(_count_words, "word string, window_s long, size long")
    out = counts.groupBy("word").applyInPandasWithState(
        _update_word, "window_s long, word string, count long, found long", "total long", "append", GroupStateTimeout.NoTimeout
    )
    return out.select(F.timestamp_seconds("window_s").alias("batch_start"), "word", "count", "found")


def run_word_updates(spark: SparkSession, source: str | DataFrame, out: str, trigger: str | None = None,
                     state_partitions: int | None = None):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    lines = open_stream(stream_session(spark, state_partitions), source, WORD_LINE)
    return start(word_updates(lines), write, f"{out}/checkpoint", trigger)


def read_updates(spark: SparkSession, out: str) -> DataFrame:
    """One row per window and word with its running total: batch_start, word, count.

    The totals are added up from what each micro-batch found, so a line that came late counts in its own window and in
    all later ones, however the stream was cut. A word has one row a window here, whatever its number."""
    updates = read_sink(spark, f"{out}/updates", "batch_start timestamp, word string, count long, found long")
    running = F.sum("found").over(Window.partitionBy("word").orderBy("batch_start"))
    return updates.groupBy("batch_start", "word").agg(F.sum("found").alias("found")).select("batch_start", "word", running.alias("count"))
