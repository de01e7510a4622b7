"""Trade document jobs over ``trades`` and ``trade_ops``, ready to run as ``job(spark, tables_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import Window
from pyspark.sql import functions as F

from weave.operators import documents as D
from weave.session import run_dir
from weave.sources.files import write_parquet
from weave.sources.stored import append_rows, read_stored, replace_rows
from weave.sources.tables import read_table

TRADE_FIELDS = ["tradeId", "tradeType", "tradeTime"]
UPDATABLE = ["tradeType", "tradeTime"]


def _docs(spark, tables_dir, target=None):
    """The documents of the collection ``target``; a new one starts with all trades."""
    docs = read_stored(spark, target) if target else None
    return D.index_documents(read_table(spark, tables_dir, "trades"), "trade", TRADE_FIELDS) if docs is None else docs


def trade_index_bulk(spark, tables_dir, target: str | None = None):
    """Append every trade as a document to the collection ``target``, and return what it holds.

    Only documents that the collection lacks are written, so a retried load adds nothing."""
    target = target or run_dir(spark, "trade_collection")
    append_rows(D.new_documents(_docs(spark, tables_dir), read_stored(spark, target)), target, uuid.uuid4().hex)
    return read_stored(spark, target)


def trade_append_daily(spark, tables_dir, target: str | None = None):
    """Append the trades to the collection in ``target`` day by day; returns for each day: day, added, total.

    A day writes only its own documents, and one that the collection holds already adds nothing."""
    target = target or run_dir(spark, "trade_daily")
    trades = read_table(spark, tables_dir, "trades")
    day = F.floor(F.col("tradeTime") / F.lit(86_400_000)).alias("day")
    # One row per calendar day.
    for row in trades.select(day).distinct().orderBy(F.asc_nulls_last("day")).collect():
        docs = D.index_documents(trades.filter(day.eqNullSafe(F.lit(row.day))), "trade", TRADE_FIELDS)
        append_rows(docs, target, f"day-{row.day}")
    stored = read_stored(spark, target)
    if stored is None:
        return spark.createDataFrame([], "day long, added long, total long")
    total = F.sum("added").over(Window.orderBy(F.asc_nulls_last("day")))
    return stored.groupBy(day).agg(F.count(F.lit(1)).alias("added")).select("day", "added", total.alias("total"))


def trade_search(spark, tables_dir, query: str = "b", size: int = 200):
    """Search the trades by type; they are indexed once and the stored collection is searched."""
    return D.search(replace_rows(_docs(spark, tables_dir), run_dir(spark, "trade_searched")), "tradeType", query, size)


def trade_update(spark, tables_dir, target: str | None = None):
    """Apply the updates to the collection ``target``, which holds the result afterwards."""
    docs, unmatched = D.update_documents(_docs(spark, tables_dir, target), read_table(spark, tables_dir, "trade_ops"), UPDATABLE)
    write_parquet(unmatched, run_dir(spark, "trade_update_unmatched"))
    return replace_rows(docs, target or run_dir(spark, "trade_updated")).select("_id", *TRADE_FIELDS)


def trade_delete(spark, tables_dir, target: str | None = None):
    """Delete the requested trades from the collection ``target``, and report for each request what it removed."""
    remaining, report = D.delete_documents(_docs(spark, tables_dir, target), read_table(spark, tables_dir, "trade_ops"))
    # The report is about the collection as it was, so it is stored before the change.
    written = run_dir(spark, "trade_delete_report")
    write_parquet(report, written)
    replace_rows(remaining, target or run_dir(spark, "trade_deleted"))
    return spark.read.parquet(written)


def trade_apply_ops(spark, tables_dir, target: str | None = None):
    """Apply updates and deletes in order to the collection ``target``, which holds the result afterwards."""
    docs, unmatched = D.apply_ops(_docs(spark, tables_dir, target), read_table(spark, tables_dir, "trade_ops"), UPDATABLE)
    write_parquet(unmatched, run_dir(spark, "trade_ops_unmatched"))
    return replace_rows(docs, target or run_dir(spark, "trade_ops_applied")).select("_id", *TRADE_FIELDS)


def trade_collection_drop(spark, tables_dir, name: str | None = None):
    """Index the trades into a new collection table, then drop the whole collection with its files.

    Without ``name`` the table gets a name of its own. An existing table is never touched: the job fails.
    Returns one row: the collection, how many documents it held, and whether it still exists.
    """
    name = name or f"trade_docs_{uuid.uuid4().hex}"
    docs = _docs(spark, tables_dir)
    docs.write.mode("errorifexists").saveAsTable(name)
    held = spark.table(name).agg(F.count(F.lit(1)).alias("documents")).first()["documents"]
    D.drop_collection(spark, name)
    exists = spark.catalog.tableExists(name)
    return docs.agg(F.count(F.lit(1)).alias("documents")).select(
        F.lit(name).alias("collection"),
        F.lit(held).cast("bigint").alias("documents_dropped"),
        F.lit(exists).alias("exists_after"),
        F.col("documents"),
    )


# Reference SQL (DuckDB dialect).
DOCS_SQL = """
WITH docs AS (
  SELECT 'trade' AS _type,
         sha256(CAST(json_object('tradeId', tradeId, 'tradeType', tradeType, 'tradeTime', tradeTime) AS VARCHAR)
                || '#' || CAST(row_number() OVER (PARTITION BY tradeId, tradeType, tradeTime) AS VARCHAR)) AS _id,
         tradeId, tradeType, tradeTime
  FROM trades
)
"""
TRADE_INDEX_BULK_SQL = DOCS_SQL + "SELECT * FROM docs"
TRADE_SEARCH_SQL = DOCS_SQL + r"""
, d AS (
  SELECT _id, regexp_extract_all(lower(tradeType), '([\p{L}\p{N}]+)', 1) AS terms FROM docs
), d2 AS (SELECT _id, terms, len(terms) AS dl FROM d WHERE len(terms) > 0
), stats AS (SELECT count(*) AS n, avg(dl) AS avgdl FROM d2
), tf AS (
  SELECT _id, dl, term, count(*) AS tf FROM (SELECT _id, dl, unnest(terms) AS term FROM d2)
  WHERE term IN ('b') GROUP BY _id, dl, term
), dfs AS (SELECT term, count(*) AS df FROM tf GROUP BY term
), sc AS (
  SELECT _id, round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                        / (tf + 1.2 * (0.25 + 0.75 * dl / avgdl))), 6) AS score
  FROM tf JOIN dfs USING (term) CROSS JOIN stats GROUP BY _id
)
SELECT _id, tradeId, tradeType, tradeTime, score FROM sc JOIN docs USING (_id) ORDER BY score DESC, _id LIMIT 200
"""
_PATCHES = """
, p AS (
  SELECT tradeId,
         arg_max_null(tradeType, (op_ts, op_id)) FILTER (WHERE list_contains(fields, 'tradeType')) AS tt,
         bool_or(list_contains(fields, 'tradeType')) AS has_tt,
         arg_max_null(tradeTime, (op_ts, op_id)) FILTER (WHERE list_contains(fields, 'tradeTime')) AS tm,
         bool_or(list_contains(fields, 'tradeTime')) AS has_tm
  FROM trade_ops WHERE lower(op) = 'update' GROUP BY tradeId
)
"""
_PATCHED = """
SELECT _id, tradeId, CASE WHEN has_tt THEN tt ELSE d.tradeType END AS tradeType,
       CASE WHEN has_tm THEN tm ELSE d.tradeTime END AS tradeTime
FROM {docs} d LEFT JOIN p USING (tradeId)
"""
TRADE_UPDATE_SQL = DOCS_SQL + _PATCHES + _PATCHED.format(docs="docs")
TRADE_DELETE_SQL = DOCS_SQL + """
, r AS (
  SELECT op_id, tradeId, row_number() OVER (PARTITION BY tradeId ORDER BY op_ts, op_id) AS rn
  FROM trade_ops WHERE lower(op) = 'delete'
), c AS (SELECT tradeId, count(*) AS n FROM docs GROUP BY tradeId)
SELECT op_id, tradeId, CAST(CASE WHEN rn = 1 THEN coalesce(n, 0) ELSE 0 END AS INT) AS removed,
       CASE WHEN rn = 1 THEN coalesce(n, 0) ELSE 0 END > 0 AS found
FROM r LEFT JOIN c USING (tradeId)
"""
TRADE_APPLY_OPS_SQL = DOCS_SQL + _PATCHES + """
, survivors AS (
  SELECT * FROM docs WHERE tradeId NOT IN (SELECT tradeId FROM trade_ops WHERE lower(op) = 'delete')
)
""" + _PATCHED.format(docs="survivors")
TRADE_APPEND_DAILY_SQL = """
SELECT day, added, CAST(sum(added) OVER (ORDER BY day NULLS LAST) AS BIGINT) AS total
FROM (SELECT CAST(floor(tradeTime / 86400000.0) AS BIGINT) AS day, count(*) AS added FROM trades GROUP BY ALL)
"""
