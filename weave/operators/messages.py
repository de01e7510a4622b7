"""Batch jobs over message fragments: decoding, reassembly, ordering, paging and splitting.

A fragment is ``(key, value, sort, len)``: ``sort`` is its 0-based position in message ``key`` and
``len`` the number of fragments the message has. Topic records carry fragments as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weave.functions.fragments import classify_records
from weave.functions.ranking import with_row_number
from weave.sources.files import store_by

RECORD_ID = ["topic", "partition", "offset"]
# "Earliest wins" among fragments for the same position.
ARRIVAL_ORDER = ["arrived", "partition", "offset"]


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per stored record.

    Rows that share topic, partition and offset are identical copies of one record, so a plain
    ``distinct`` (a hash aggregate, combined before the shuffle) keeps exactly one of each.
    """
    return records.distinct()


def decode_fragments(records: DataFrame, dedupe: bool = True, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Split topic records into ``(fragments, rejects)``.

    ``fragments``: key, value, sort, len, partition, offset, arrived for every valid record.
    ``rejects``: partition, offset, value (raw text) and reason for every other record.
    With ``store``, a new folder, the records are parsed once for both: they are written there, rejects in
    one subfolder for each reason, and read back. Without it, each result parses the JSON text when it is used.
    """
    if dedupe:
        records = distinct_records(records)
    classified = classify_records(records)
    if store:
        rejected = F.col("reason").isNotNull()
        classified = store_by(classified.withColumn("raw", F.when(rejected, F.col("raw"))), "reason", store)
    fragments = classified.filter(F.col("reason").isNull()).select(
        F.col("f_key").alias("key"),
        F.col("f_value").alias("value"),
        F.col("f_sort").alias("sort"),
        F.col("f_len").alias("len"),
        "partition",
        "offset",
        "arrived",
    )
    rejects = classified.filter(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("raw").alias("value"), "reason"
    )
    return fragments, rejects


def stored_fragments(records: DataFrame) -> DataFrame:
    """Valid fragments with the id of their record (topic, partition, offset), each record once."""
    valid = classify_records(distinct_records(records)).filter(F.col("reason").isNull())
    return valid.select(*RECORD_ID, *[F.col(f"f_{c}").alias(c) for c in ("key", "value", "sort", "len")])


def first_per_position(fragments: DataFrame, order: list[str | Column]) -> DataFrame:
    """Keep one fragment per (key, sort): the one that is smallest in ``order``.

    The aggregate runs partially before the shuffle, so redelivered copies of a hot message
    collapse map-side. Output: key, sort, value, len and the winner's ``order`` fields as ``won``.
    """
    order_struct = F.struct(*order)
    return fragments.groupBy("key", "sort").agg(
        F.min_by(F.struct("value", "len", order_struct.alias("o")), order_struct).alias("w")
    ).select("key", "sort", F.col("w.value").alias("value"), F.col("w.len").alias("len"), F.col("w.o").alias("won"))


def _joined_values() -> Column:
    return F.expr("listagg(value, '') WITHIN GROUP (ORDER BY sort)")


def merge_positions(kept: DataFrame) -> DataFrame:
    """Per key: the values of its kept positions joined in position order, and completeness facts."""
    return kept.groupBy("key").agg(
        _joined_values().alias("value"),
        F.count(F.lit(1)).alias("fragments"),
        F.min("sort").alias("lo"),
        F.max("sort").alias("hi"),
        F.min_by("len", "sort").alias("len"),
    )


def is_complete() -> Column:
    """Kept positions are exactly 0..L-1, L being the len at the lowest position."""
    return (F.col("lo") == 0) & (F.col("hi") == F.col("len") - 1) & (F.col("fragments") == F.col("len"))


def complete_messages(fragments: DataFrame, order: list[str | Column] | None = None) -> DataFrame:
    """Messages whose fragments all arrived: key, value (joined text), len.

    Copies of one record tie in ``order`` and carry the same value, so they need no separate
    de-duplication here.
    """
    kept = first_per_position(fragments, order or ARRIVAL_ORDER)
    return merge_positions(kept).filter(is_complete()).select("key", "value", F.col("len").cast("int"))


def batch_merge(fragments: DataFrame, order: list[str | Column] | None = None) -> DataFrame:
    """Every key's kept values joined in position order, with no completeness test."""
    kept = first_per_position(fragments, order or ARRIVAL_ORDER)
    return merge_positions(kept).select("key", "value", F.col("fragments").cast("int"))


def sort_fragments(fragments: DataFrame) -> DataFrame:
    """Valid fragments in (key, sort, arrived, partition, offset) order with a 1-based ``rank``."""
    ranked = with_row_number(fragments, ["key", "sort", *ARRIVAL_ORDER], name="rank")
    return ranked.select("partition", "offset", "key", "sort", "value", "rank")


def group_positions(fragments: DataFrame) -> DataFrame:
    """Per key, every position received in ascending order, repeats kept."""
    return fragments.groupBy("key").agg(
        F.sort_array(F.collect_list("sort")).alias("positions"), F.count(F.lit(1)).alias("n")
    )


def fragment_payloads(fragments: DataFrame) -> DataFrame:
    """Fragments as topic records in (partition, offset) order: seq, rec_key (none), JSON value."""
    ranked = with_row_number(fragments, ["partition", "offset"], name="seq")
    return ranked.select(
        "seq",
        F.lit(None).cast("string").alias("rec_key"),
        F.to_json(F.struct("key", "value", "sort", "len")).alias("value"),
    )


def split_messages(messages: DataFrame, key: str, text: str) -> DataFrame:
    """Split each message's text at every single space into numbered fragments (reassembly's inverse).

    All pieces are kept, empty ones included; ``len`` is the piece count.
    """
    pieces = messages.filter(F.col(text).isNotNull()).select(
        F.col(key).cast("string").alias("key"), F.split(F.col(text), " ", -1).alias("_pieces")
    )
    return pieces.select(
        "key", F.posexplode("_pieces").alias("sort", "value"), F.size("_pieces").alias("len")
    ).select("key", "value", F.col("sort").cast("int"), F.col("len").cast("int"))


def count_rows(df: DataFrame) -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def arrival_lag(fragments: DataFrame) -> DataFrame:
    """Per key: distinct positions received, first and last arrival, and the seconds between them.

    The spread of a message's arrivals is what a reassembly state timeout must cover.
    """
    return fragments.groupBy("key").agg(
        F.count_distinct("sort").cast("int").alias("positions"),
        F.min("arrived").alias("first_arrived"),
        F.max("arrived").alias("last_arrived"),
    ).withColumn(
        "span_seconds", (F.unix_micros("last_arrived") - F.unix_micros("first_arrived")) / F.lit(1_000_000.0)
    )


def missing_runs(fragments: DataFrame, order: list[str | Column] | None = None) -> DataFrame:
    """The positions that no fragment of a message holds, as unbroken runs: key, first_missing, last_missing, len.

    A run lies between two neighbouring positions that arrived, so absent positions are never listed one by one:
    a message that claims two billion fragments and has one gives at most two rows.
    """
    by_position = Window.partitionBy("key").orderBy("sort")
    near = first_per_position(fragments, order or ARRIVAL_ORDER).select(
        "key", "sort",
        F.first("len").over(by_position).alias("len"),
        F.lag("sort").over(by_position).alias("before"),
        F.lead("sort").over(by_position).alias("after"),
    )
    # What comes before the first position that arrived, and what comes after each one.
    ahead = F.when(F.col("before").isNull(), F.struct(F.lit(0).alias("first_missing"), (F.col("sort") - 1).alias("last_missing")))
    behind = F.struct(
        (F.col("sort") + 1).alias("first_missing"), (F.least(F.coalesce("after", "len"), "len") - 1).alias("last_missing")
    )
    runs = near.filter("sort < len").select("key", F.inline(F.filter(F.array(ahead, behind), lambda r: r["first_missing"] <= r["last_missing"])), "len")
    return runs.select("key", "first_missing", "last_missing", "len")
