"""Change-event jobs over ``row_changes``, ready to run as ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import functions as F

from weave.operators import changes as C
from weave.operators import wide as W
from weave.session import run_dir
from weave.sources.tables import read_table
from weave.sources.versions import last_version, write_version


def read_changes(spark, tables_dir, since: int = 0):
    """Changed cells of replicated families after event ``since``, one row per (seq, pos)."""
    return C.delivered(read_table(spark, tables_dir, "row_changes"), read_table(spark, tables_dir, "column_families"), since)


def change_payload(spark, tables_dir, tbl: str = "people", family: str = "info", qualifier: str = "payload"):
    return C.event_payload(read_table(spark, tables_dir, "row_changes"), tbl, family, qualifier)


def changes_to_records(spark, tables_dir):
    return C.to_records(read_table(spark, tables_dir, "row_changes"))


def person_current(spark, tables_dir, target: str | None = None):
    """Merge replicated person-field changes into the current-record table kept in ``target``.

    Events after the last one merged there are read; without ``target`` a new table is started."""
    target = target or run_dir(spark, "person_current")
    current, done = last_version(spark, target)
    done = done or 0
    changes = read_table(spark, tables_dir, "row_changes").filter(F.col("seq") > done)
    last = changes.agg(F.max("seq")).first()[0]
    if last is None and current is not None:
        return current
    cells = C.person_cells(changes, read_table(spark, tables_dir, "column_families"), done)
    return write_version(C.merge_person_records(current, cells), target, last or done)


def person_history(spark, tables_dir):
    """Every past state of each person record, with the events between which it held."""
    return C.person_history(read_table(spark, tables_dir, "row_changes"), read_table(spark, tables_dir, "column_families"))


def person_collection_rebuild(spark, tables_dir, target: str | None = None):
    """The person collection from the wide table and all changes logged since, stored in ``target``.

    Each version is named by the last event it holds. Run again, the job goes on from there and reads only later events;
    so can a change-capture stream, with that event as its ``since``."""
    target = target or run_dir(spark, "person_collection")
    current, done = last_version(spark, target)
    changes = read_table(spark, tables_dir, "row_changes").filter(F.col("seq") > (done or 0))
    last = changes.agg(F.max("seq")).first()[0]
    if current is None:
        stored = C.person_values(W.current_cells(read_table(spark, tables_dir, "wide_cells")).withColumn("pos", F.lit(0)).withColumn("seq", F.lit(0).cast("long")))
        current = C.merge_person_records(None, stored)
    elif last is None:
        return C.person_documents(current)
    return C.person_documents(write_version(C.merge_person_records(current, C.person_values(changes)), target, last or 0))


# Reference SQL (DuckDB dialect).
_REPLICATED = "(SELECT DISTINCT tbl, family FROM column_families WHERE replicated)"
READ_CHANGES_SQL = f"""
SELECT DISTINCT seq, tbl, rowkey, pos, family, qualifier, value, change_ts
FROM row_changes SEMI JOIN {_REPLICATED} USING (tbl, family) WHERE seq > 0
"""
CHANGE_PAYLOAD_SQL = """
SELECT seq, max(rowkey) AS rowkey,
       arg_max_null(value, pos) FILTER (WHERE tbl = 'people' AND family = 'info' AND qualifier = 'payload') AS payload
FROM row_changes GROUP BY seq
"""
_RECORDS = """
SELECT seq, max(rowkey) AS rowId,
       arg_max(value, pos) FILTER (WHERE qualifier = 'name' AND value IS NOT NULL) AS name,
       coalesce(CASE WHEN regexp_full_match(trim(arg_max(value, pos) FILTER (WHERE qualifier = 'age' AND value IS NOT NULL)), '[+-]?[0-9]+')
                     THEN try_cast(trim(arg_max(value, pos) FILTER (WHERE qualifier = 'age' AND value IS NOT NULL)) AS INT) END, 0) AS age,
       arg_max(value, pos) FILTER (WHERE qualifier = 'email' AND value IS NOT NULL) AS email,
       arg_max(value, pos) FILTER (WHERE qualifier = 'payload' AND value IS NOT NULL) AS payload
FROM {src} GROUP BY seq
"""
CHANGES_TO_RECORDS_SQL = _RECORDS.format(src="row_changes")
CHANGE_CAPTURE_SYNC_SQL = _RECORDS.format(
    src=f"(SELECT * FROM row_changes SEMI JOIN {_REPLICATED} USING (tbl, family) WHERE value IS NOT NULL)"
)
PERSON_CURRENT_SQL = f"""
WITH c AS (
  SELECT rowkey, qualifier, arg_max_null(value, (seq, pos)) AS value, max(seq) AS seq
  FROM row_changes SEMI JOIN {_REPLICATED} USING (tbl, family)
  WHERE qualifier IN ('name', 'age', 'email', 'payload') AND seq > 0
  GROUP BY rowkey, qualifier
), r AS (
  SELECT rowkey AS rowId,
         max(CASE WHEN qualifier = 'name' THEN value END) AS name,
         max(CASE WHEN qualifier = 'age' THEN value END) AS age,
         max(CASE WHEN qualifier = 'email' THEN value END) AS email,
         max(CASE WHEN qualifier = 'payload' THEN value END) AS payload,
         max(seq) AS last_seq
  FROM c GROUP BY rowkey
)
SELECT * FROM r WHERE name IS NOT NULL OR age IS NOT NULL OR email IS NOT NULL OR payload IS NOT NULL
"""
_STATES = ", ".join(
    f"last_value({q} IGNORE NULLS) OVER w AS {q}" for q in ["name", "age", "email", "payload"]
)
_TOUCHED = ", ".join(
    f"CASE WHEN bool_or(qualifier = '{q}') THEN {{'v': arg_max_null(value, pos) FILTER (WHERE qualifier = '{q}')}} END AS {q}"
    for q in ["name", "age", "email", "payload"]
)
PERSON_HISTORY_SQL = f"""
WITH cells AS (SELECT DISTINCT rowkey, seq, pos, qualifier, value FROM row_changes SEMI JOIN {_REPLICATED} USING (tbl, family)),
events AS (SELECT rowkey, seq, {_TOUCHED} FROM cells WHERE qualifier IN ('name', 'age', 'email', 'payload') GROUP BY rowkey, seq),
states AS (SELECT rowkey, seq, {_STATES} FROM events WINDOW w AS (PARTITION BY rowkey ORDER BY seq)),
plain AS (SELECT rowkey, seq, {{'name': name.v, 'age': age.v, 'email': email.v, 'payload': payload.v}} AS s FROM states),
old AS (
  SELECT *, lag(s, 1, {{'name': NULL, 'age': NULL, 'email': NULL, 'payload': NULL}}) OVER (PARTITION BY rowkey ORDER BY seq) AS o FROM plain
),
changed AS (
  SELECT rowkey, seq, s, lead(seq) OVER (PARTITION BY rowkey ORDER BY seq) AS next
  FROM old
  WHERE s.name IS DISTINCT FROM o.name OR s.age IS DISTINCT FROM o.age OR s.email IS DISTINCT FROM o.email
     OR s.payload IS DISTINCT FROM o.payload
)
SELECT rowkey AS rowId, seq AS from_seq, next AS to_seq, s.name AS name, s.age AS age, s.email AS email, s.payload AS payload
FROM changed WHERE coalesce(s.name, s.age, s.email, s.payload) IS NOT NULL
"""
PERSON_COLLECTION_REBUILD_SQL = """
WITH wanted AS (SELECT unnest(['name', 'age', 'email', 'payload']) AS qualifier),
cells AS (
  SELECT rowkey, qualifier, value, -1 AS seq, version AS pos FROM wide_cells WHERE tbl = 'people' AND family = 'info'
  UNION ALL
  SELECT rowkey, qualifier, value, seq, pos FROM row_changes WHERE tbl = 'people' AND family = 'info'
), last AS (
  SELECT rowkey, qualifier, arg_max_null(value, (seq, pos)) AS value FROM cells SEMI JOIN wanted USING (qualifier) GROUP BY rowkey, qualifier
), people AS (
  SELECT rowkey, max(value) FILTER (WHERE qualifier = 'name') AS name, max(value) FILTER (WHERE qualifier = 'age') AS age,
         max(value) FILTER (WHERE qualifier = 'email') AS email, max(value) FILTER (WHERE qualifier = 'payload') AS payload
  FROM last GROUP BY rowkey HAVING count(value) > 0
)
SELECT rowkey AS rowId, name, coalesce(CASE WHEN regexp_full_match(trim(age), '[+-]?[0-9]+') THEN try_cast(trim(age) AS INT) END, 0) AS age,
       email, payload
FROM people
"""
