"""Change capture as a stream: a named subscription delivers replicated cells, and each
micro-batch becomes one bulk write of person documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weave.operators.changes import CHANGE_COLUMNS, delivered_values, event_fields, merge_fields, person_records
from weave.operators.wide import declared
from weave.schemas import PERSON_FIELDS, ROW_CHANGE
from weave.sources.topics import open_stream
from weave.streaming.runner import read_sink, start, stream_session


def run_change_sync(
    spark: SparkSession,
    source: str | DataFrame,
    families: DataFrame,
    out: str,
    subscription: str = "logger",
    trigger: str | None = None,
    state_partitions: int | None = None,
):
    """Append the person fields of every event with a delivered non-null cell to ``out/events``.

    The subscription keeps its position in ``out/subscriptions/<name>``. Every micro-batch has a folder of
    its own, rewritten on replay. ``read_documents`` merges what several micro-batches hold of one event,
    whether it was split or redelivered, so the stream needs no state. Write errors fail the batch.
    """
    session = stream_session(spark, state_partitions)
    changes = open_stream(session, source, ROW_CHANGE)
    families = families.cache()

    def write(batch: DataFrame, batch_id: int) -> None:
        events = event_fields(delivered_values(batch, families))
        events.write.mode("overwrite").parquet(f"{out}/events/batch_id={batch_id}")

    return start(changes, write, f"{out}/subscriptions/{subscription}", trigger, name=None)


def read_documents(spark: SparkSession, out: str) -> DataFrame:
    """One person document per event received so far."""
    fields = ", ".join(f"{f} struct<pos: int, value: string>" for f in PERSON_FIELDS)
    return person_records(merge_fields(read_sink(spark, f"{out}/events", f"seq long, rowkey string, {fields}")))


def run_subscription(
    spark: SparkSession,
    source: str | DataFrame,
    families: DataFrame,
    out: str,
    subscription: str,
    since: int = 0,
    trigger: str | None = None,
    state_partitions: int | None = None,
):
    """Deliver changed cells of replicated families with ``seq > since`` to ``out/cells``. A redelivered cell is written
    again and dropped by ``read_cells``, so the stream needs no state. The subscription's position is its checkpoint ``out/subscriptions/<name>``: a
    restart resumes after the last delivered micro-batch."""
    session = stream_session(spark, state_partitions)
    replicated = declared(families, replicated_only=True).cache()
    changes = open_stream(session, source, ROW_CHANGE).filter(F.col("seq") > since)
    changes = changes.join(replicated, ["tbl", "family"], "left_semi")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*CHANGE_COLUMNS).write.mode("overwrite").parquet(f"{out}/cells/batch_id={batch_id}")

    return start(changes, write, f"{out}/subscriptions/{subscription}", trigger)


def read_cells(spark: SparkSession, out: str) -> DataFrame:
    """The cells delivered so far, one row per (seq, pos): copies repeat a row exactly."""
    schema = (
        "seq long, tbl string, rowkey string, pos int, family string, qualifier string, value string, "
        "change_ts timestamp"
    )
    return read_sink(spark, f"{out}/cells", schema).drop("batch_id").distinct()
