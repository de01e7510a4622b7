"""Row-change events: delivery to subscriptions, payload extraction, pivoting to person records,
and merging into a current-record table.

A change table has one row per changed cell: (seq, tbl, rowkey, pos, family, qualifier, value,
change_ts); ``seq`` identifies the event, ``pos`` orders its cells, a null value is a deleted cell.
A redelivered event repeats its rows exactly, so per-event aggregates give the same result with
or without the copies and need no separate de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weave.operators.wide import declared
from weave.schemas import PERSON_FIELDS

CHANGE_COLUMNS = ["seq", "tbl", "rowkey", "pos", "family", "qualifier", "value", "change_ts"]
# Events of one record are walked in stretches of so many event ids, so a record that changes all the time
# spreads over many tasks.
STRETCH = 100_000
INT_TEXT = r"^[+-]?[0-9]+\z"


def delivered(changes: DataFrame, families: DataFrame, since: int = 0) -> DataFrame:
    """Cells of replicated families with ``seq > since``, one row per (seq, pos); tables are not filtered."""
    return (
        changes.filter(F.col("seq") > since)
        .join(declared(families, replicated_only=True), ["tbl", "family"], "left_semi")
        .select(*CHANGE_COLUMNS)
        .distinct()  # a redelivered event repeats its rows exactly
    )


def _last(value: Column, when: Column) -> Column:
    """The value of the highest-pos cell among those where ``when`` holds."""
    return F.max_by(value, F.when(when, F.col("pos")))


def parse_age(text: Column) -> Column:
    """An integer with optional surrounding spaces, else 0."""
    t = F.trim(text)
    return F.coalesce(F.when(t.rlike(INT_TEXT), t.try_cast("int")), F.lit(0))


def event_payload(changes: DataFrame, tbl: str, family: str, qualifier: str) -> DataFrame:
    """Per event: seq, rowkey and the value of its configured cell with the highest pos (null when
    absent or deleted)."""
    match = (F.col("tbl") == tbl) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    return changes.groupBy("seq").agg(F.max("rowkey").alias("rowkey"), _last(F.col("value"), match).alias("payload"))


def event_fields(changes: DataFrame) -> DataFrame:
    """Per event: seq, rowkey, and for each person field its last non-null cell as (pos, value).

    The rows of an event that was read in parts, or twice, are merged by ``merge_fields``."""
    def last_set(q: str) -> Column:
        is_set = (F.col("qualifier") == q) & F.col("value").isNotNull() & F.col("pos").isNotNull()
        return F.max(F.when(is_set, F.struct("pos", "value"))).alias(q)

    return changes.groupBy("seq").agg(F.max("rowkey").alias("rowkey"), *[last_set(q) for q in PERSON_FIELDS])


def merge_fields(parts: DataFrame) -> DataFrame:
    """One row per event from any number of ``event_fields`` rows."""
    return parts.groupBy("seq").agg(F.max("rowkey").alias("rowkey"), *[F.max(q).alias(q) for q in PERSON_FIELDS])


def person_records(events: DataFrame) -> DataFrame:
    """Events as person records: seq, rowId, name, age (0 when absent or not an integer), email, payload."""
    return events.select(
        "seq", F.col("rowkey").alias("rowId"), "name.value", parse_age(F.col("age.value")), "email.value", "payload.value"
    ).toDF("seq", "rowId", *PERSON_FIELDS)


def to_records(changes: DataFrame) -> DataFrame:
    """One person record per event, from the last non-null cell of each qualifier."""
    return person_records(event_fields(changes))


def delivered_values(changes: DataFrame, families: DataFrame) -> DataFrame:
    """Non-null cells of replicated families, redelivered copies included."""
    replicated = declared(families, replicated_only=True)
    return changes.join(replicated, ["tbl", "family"], "left_semi").filter(F.col("value").isNotNull())


def person_cells(changes: DataFrame, families: DataFrame, since: int = 0) -> DataFrame:
    """Per (rowkey, qualifier) of the person fields: the last delivered cell's value (null clears)
    and the highest seq that delivered one."""
    cells = delivered(changes, families, since).filter(F.col("qualifier").isin(*PERSON_FIELDS))
    return cells.groupBy("rowkey", "qualifier").agg(
        F.max_by("value", F.struct("seq", "pos")).alias("value"), F.max("seq").alias("seq")
    )


def person_values(cells: DataFrame, tbl: str = "people", family: str = "info") -> DataFrame:
    """Per (rowkey, qualifier) of the person fields in one family: the last cell's value (null clears) and its seq."""
    fields = cells.filter((F.col("tbl") == tbl) & (F.col("family") == family) & F.col("qualifier").isin(*PERSON_FIELDS))
    return fields.groupBy("rowkey", "qualifier").agg(F.max_by("value", F.struct("seq", "pos")).alias("value"), F.max("seq").alias("seq"))


def person_documents(records: DataFrame) -> DataFrame:
    """Person records as documents: the age as a number, 0 when it isn't one."""
    return records.select("rowId", "name", parse_age(F.col("age")).alias("age"), "email", "payload")


def merge_person_records(current: DataFrame | None, cells: DataFrame) -> DataFrame:
    """Merge per-field changes into the current-record table: touched fields take the new value
    (null clears), untouched fields keep theirs; rows left with no field set are removed."""
    if current is not None:
        old = current.select(
            F.col("rowId").alias("rowkey"),
            F.expr("stack(4, 'name', name, 'age', age, 'email', email, 'payload', payload) AS (qualifier, value)"),
            F.col("last_seq").alias("seq"),
        ).filter(F.col("value").isNotNull())
        both = old.withColumn("_new", F.lit(0)).unionByName(cells.withColumn("_new", F.lit(1)))
        cells = both.groupBy("rowkey", "qualifier").agg(
            F.max_by("value", "_new").alias("value"), F.max("seq").alias("seq")
        )
    fields = [F.max(F.when(F.col("qualifier") == q, F.col("value"))).alias(q) for q in PERSON_FIELDS]
    rows = cells.groupBy("rowkey").agg(*fields, F.max("seq").alias("last_seq"))
    any_set = F.col("name").isNotNull() | F.col("age").isNotNull() | F.col("email").isNotNull() | F.col("payload").isNotNull()
    return rows.filter(any_set).select(F.col("rowkey").alias("rowId"), *PERSON_FIELDS, "last_seq")


def person_history(changes: DataFrame, families: DataFrame, stretch: int = STRETCH) -> DataFrame:
    """Every past state of each person record: rowId, from_seq, to_seq (null while it holds) and the person fields.

    A state holds from the event that left it to the next event that left another one. Each field keeps its value
    until an event sets or clears it. States without any field only end the one before.
    """
    cells = delivered(changes, families).filter(F.col("qualifier").isin(*PERSON_FIELDS))
    # A struct around the value tells a cleared field (a struct with null) from an untouched one (null).
    touched = [F.max_by(F.when(F.col("qualifier") == q, F.struct("value")), F.when(F.col("qualifier") == q, F.col("pos"))).alias(q) for q in PERSON_FIELDS]
    events = cells.groupBy("rowkey", "seq").agg(*touched).withColumn("stretch", F.floor(F.col("seq") / stretch))

    # What each stretch of events starts from.
    earlier = Window.partitionBy("rowkey").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        events.groupBy("rowkey", "stretch").agg(*[F.max_by(q, F.when(F.col(q).isNotNull(), F.col("seq"))).alias(q) for q in PERSON_FIELDS])
        .select("rowkey", "stretch", *[F.last(q, ignorenulls=True).over(earlier).alias(f"start_{q}") for q in PERSON_FIELDS])
    )
    inside = Window.partitionBy("rowkey", "stretch").orderBy("seq")
    before, until = inside.rowsBetween(Window.unboundedPreceding, -1), inside.rowsBetween(Window.unboundedPreceding, 0)

    def state(frame) -> Column:
        return F.struct(*[F.coalesce(F.last(q, ignorenulls=True).over(frame), F.col(f"start_{q}"))["value"].alias(q) for q in PERSON_FIELDS])

    changed = (
        events.join(starts, ["rowkey", "stretch"])
        .select("rowkey", "stretch", "seq", state(before).alias("old"), state(until).alias("new"))
        .filter("NOT (old <=> new)")
    )
    # The next change is in the same stretch or the first one of a later stretch.
    later = Window.partitionBy("rowkey").orderBy("stretch")
    following = changed.groupBy("rowkey", "stretch").agg(F.min("seq").alias("first")).select(
        "rowkey", "stretch", F.lead("first").over(later).alias("next_first")
    )
    history = changed.withColumn("next", F.lead("seq").over(inside)).join(following, ["rowkey", "stretch"]).select(
        F.col("rowkey").alias("rowId"), F.col("seq").alias("from_seq"), F.coalesce("next", "next_first").alias("to_seq"), "new.*"
    )
    return history.filter(F.coalesce(*PERSON_FIELDS).isNotNull())
