"""Wide-column jobs over ``wide_cells`` and its change inputs, ready to run as ``job(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import functions as F

from weave.operators import messages as M
from weave.operators import wide as W
from weave.session import run_dir
from weave.sources.sinks import CellSink, write_through
from weave.sources.stored import read_stored, replace_rows
from weave.sources.tables import read_table
from weave.sources.versions import last_version, write_version


def _current(spark, tables_dir):
    return W.current_cells(read_table(spark, tables_dir, "wide_cells"))


def _stored(spark, tables_dir, target):
    """The cells of the stored table ``target``; a new one starts with the current cells of ``wide_cells``."""
    cells = read_stored(spark, target) if target else None
    return _current(spark, tables_dir) if cells is None else cells


def wide_version_prune(spark, tables_dir):
    """The cell table with at most the declared number of versions per cell, as a new version."""
    cells = read_table(spark, tables_dir, "wide_cells")
    pruned = W.prune_versions(cells, read_table(spark, tables_dir, "column_families"))
    return replace_rows(pruned, run_dir(spark, "wide_pruned"))


def wide_current_cells(spark, tables_dir):
    return _current(spark, tables_dir)


def wide_select_c1(spark, tables_dir):
    """Row keys of table ``test`` with their cf:c1 value, also registered as view ``test_c1``."""
    out = W.select_column(_current(spark, tables_dir), "test", "cf", "c1", "c1")
    out.createOrReplaceTempView("test_c1")
    return out


def wide_scan(spark, tables_dir, tbl: str = "people"):
    return W.scan(_current(spark, tables_dir), tbl)


def wide_get(spark, tables_dir):
    requests = read_table(spark, tables_dir, "row_requests").filter(F.col("op") == "get")
    return W.get_rows(_current(spark, tables_dir), requests)


def wide_put(spark, tables_dir, target: str | None = None):
    """Apply the cell writes to the stored table ``target``, which holds the result afterwards."""
    puts = read_table(spark, tables_dir, "cell_puts")
    families = read_table(spark, tables_dir, "column_families")
    out = replace_rows(W.put(_stored(spark, tables_dir, target), puts, families), target or run_dir(spark, "wide_put"))
    W.put_counts(puts, families).show()
    return out


def wide_put_counts(spark, tables_dir):
    return W.put_counts(read_table(spark, tables_dir, "cell_puts"), read_table(spark, tables_dir, "column_families"))


def wide_delete(spark, tables_dir, target: str | None = None):
    """Delete the requested rows from the stored table ``target``, which holds the result afterwards."""
    requests = read_table(spark, tables_dir, "row_requests").filter(F.col("op") == "delete")
    return replace_rows(W.delete_rows(_stored(spark, tables_dir, target), requests), target or run_dir(spark, "wide_delete"))


def rows_to_cells(spark, tables_dir, target: str | None = None):
    """Valid fragments as cells of table mgs, written into the stored table ``target``; returns the cells."""
    fragments, _ = M.decode_fragments(read_table(spark, tables_dir, "fragment_records"))
    rowkey = F.concat_ws(":", F.col("partition").cast("string"), F.col("offset").cast("string"))
    written = run_dir(spark, "fragment_cells")
    W.rows_to_cells(fragments, "mgs", "info", rowkey, ["key", "value", "sort", "len"]).write.parquet(written)
    cells = spark.read.parquet(written)
    replace_rows(W.upsert_cells(_stored(spark, tables_dir, target), cells), target or run_dir(spark, "wide_mgs_put"))
    return cells


def wide_test_load(spark, tables_dir, target: str | None = None, open_sink=lambda: CellSink("test", "cf", "c1")):
    """Write the lines of ``word_lines`` as cf:c1 into table test of the stored table ``target``, through a sink that is opened
    once per partition. Returns table test afterwards: rowkey, c1."""
    lines = read_table(spark, tables_dir, "word_lines").filter(F.col("value").isNotNull())
    records = lines.select(F.concat(F.lit("row-"), F.col("line_id").cast("string")).alias("rowkey"), F.col("value").alias("c1"))
    written = run_dir(spark, "wide_test_cells")
    write_through(records, open_sink, "tbl string, rowkey string, family string, qualifier string, value string").write.parquet(written)
    merged = W.upsert_cells(_stored(spark, tables_dir, target), spark.read.parquet(written))
    return W.select_column(replace_rows(merged, target or run_dir(spark, "wide_test")), "test", "cf", "c1", "c1")


def wide_fragment_merge(spark, tables_dir):
    return W.merge_stored_fragments(_current(spark, tables_dir), "mgs")


def wide_apply_changes(spark, tables_dir, since: int | None = None, target: str | None = None):
    """Merge row changes after event ``since`` into the cells, as a new version of the table in ``target``.

    Where ``target`` has a version already, newer events than it holds are merged into that version."""
    target = target or run_dir(spark, "wide_changes")
    current, done = last_version(spark, target)
    if current is None:
        done = since
    changes = read_table(spark, tables_dir, "row_changes")
    if done is not None:
        changes = changes.filter(F.col("seq") > done)
    last = changes.agg(F.max("seq")).first()[0]
    if last is None and current is not None:
        return current
    cells = _current(spark, tables_dir) if current is None else current
    merged = W.apply_changes(cells, changes, read_table(spark, tables_dir, "column_families"))
    return write_version(merged, target, last or done or 0)


def wide_create(spark, tables_dir, tbl: str = "people"):
    """Create wide table ``tbl`` (as ``wide_<tbl>``) if absent; returns the families that the table declares."""
    families = read_table(spark, tables_dir, "column_families").filter(F.col("tbl") == tbl)
    declared = [(r.family, r.replicated, r.max_versions) for r in families.collect()]
    W.create_table(spark, f"wide_{tbl}", declared, run_dir(spark, f"wide_table_{tbl}"))
    rows = [(tbl, *family) for family in W.declared_families(spark, f"wide_{tbl}")]
    return spark.createDataFrame(rows, "tbl string, family string, replicated boolean, max_versions int")


# Reference SQL (DuckDB dialect).
CURRENT_SQL = """
WITH cur AS (
  SELECT tbl, rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM wide_cells GROUP BY tbl, rowkey, family, qualifier
), declared AS (SELECT DISTINCT tbl, family FROM column_families)
"""
WIDE_CURRENT_CELLS_SQL = CURRENT_SQL + "SELECT * FROM cur"
WIDE_SELECT_C1_SQL = CURRENT_SQL + """
SELECT rowkey, max(CASE WHEN family = 'cf' AND qualifier = 'c1' THEN value END) AS c1
FROM cur WHERE tbl = 'test' GROUP BY rowkey
"""
WIDE_SCAN_SQL = CURRENT_SQL + """
, f AS (SELECT rowkey, family, map(list(qualifier), list(value)) AS q FROM cur WHERE tbl = 'people' GROUP BY rowkey, family)
SELECT rowkey, map(list(family), list(q)) AS families FROM f GROUP BY rowkey
"""
WIDE_GET_SQL = CURRENT_SQL + """
, req AS (SELECT DISTINCT tbl, rowkey FROM row_requests WHERE op = 'get')
, f AS (SELECT tbl, rowkey, family, map(list(qualifier), list(value)) AS q
        FROM cur SEMI JOIN req USING (tbl, rowkey) GROUP BY tbl, rowkey, family)
SELECT tbl, rowkey, map(list(family), list(q)) AS families FROM f GROUP BY tbl, rowkey
"""
WIDE_PUT_SQL = CURRENT_SQL + """
, win AS (
  SELECT tbl, rowkey, family, qualifier, arg_max(value, (put_ts, put_id)) AS value
  FROM (SELECT * FROM cell_puts SEMI JOIN declared USING (tbl, family) WHERE value IS NOT NULL)
  GROUP BY tbl, rowkey, family, qualifier
)
SELECT tbl, rowkey, family, qualifier, value FROM cur ANTI JOIN win USING (tbl, rowkey, family, qualifier)
UNION ALL SELECT tbl, rowkey, family, qualifier, value FROM win
"""
WIDE_PUT_COUNTS_SQL = CURRENT_SQL + """
, p AS (SELECT cell_puts.*, d.tbl IS NOT NULL AS dec FROM cell_puts LEFT JOIN declared d USING (tbl, family))
SELECT count(*) AS puts, count(*) FILTER (WHERE dec AND value IS NOT NULL) AS written,
       count(*) FILTER (WHERE NOT dec) AS undeclared, count(*) FILTER (WHERE dec AND value IS NULL) AS null_value
FROM p
"""
WIDE_DELETE_SQL = CURRENT_SQL + """
SELECT tbl, rowkey, family, qualifier, value FROM cur
ANTI JOIN (SELECT DISTINCT tbl, rowkey FROM row_requests WHERE op = 'delete') USING (tbl, rowkey)
"""
WIDE_FRAGMENT_MERGE_SQL = CURRENT_SQL + r"""
, r AS (
  SELECT rowkey,
         max(CASE WHEN family = 'info' AND qualifier = 'key' THEN value END) AS key,
         max(CASE WHEN family = 'info' AND qualifier = 'value' THEN value END) AS value,
         max(CASE WHEN family = 'info' AND qualifier = 'sort' THEN value END) AS s,
         max(CASE WHEN family = 'info' AND qualifier = 'len' THEN value END) AS l
  FROM cur WHERE tbl = 'mgs' GROUP BY rowkey
), t AS (
  SELECT rowkey, key, value,
         CASE WHEN regexp_full_match(s, '-?[0-9]+') THEN try_cast(s AS INT) END AS sort,
         CASE WHEN regexp_full_match(l, '-?[0-9]+') THEN try_cast(l AS INT) END AS len
  FROM r
), v AS (
  SELECT * FROM t WHERE key IS NOT NULL AND value IS NOT NULL AND sort >= 0 AND sort < len
), kept AS (
  SELECT key, sort, arg_min(value, (try_cast(rowkey AS DECIMAL(38, 0)), rowkey)) AS value,
         arg_min(len, (try_cast(rowkey AS DECIMAL(38, 0)), rowkey)) AS len
  FROM v GROUP BY key, sort
)
SELECT key, string_agg(value, '' ORDER BY sort) AS value, CAST(min_by(len, sort) AS INT) AS len
FROM kept GROUP BY key
HAVING min(sort) = 0 AND max(sort) = min_by(len, sort) - 1 AND count(*) = min_by(len, sort)
"""
WIDE_APPLY_CHANGES_SQL = CURRENT_SQL + """
, last AS (
  SELECT tbl, rowkey, family, qualifier, arg_max_null(value, (seq, pos)) AS value
  FROM (SELECT * FROM row_changes SEMI JOIN declared USING (tbl, family))
  GROUP BY tbl, rowkey, family, qualifier
)
SELECT tbl, rowkey, family, qualifier, value FROM cur ANTI JOIN last USING (tbl, rowkey, family, qualifier)
UNION ALL SELECT tbl, rowkey, family, qualifier, value FROM last WHERE value IS NOT NULL
"""
WIDE_CREATE_SQL = "SELECT tbl, family, replicated, max_versions FROM column_families WHERE tbl = 'people'"
WIDE_VERSION_PRUNE_SQL = """
WITH d AS (SELECT DISTINCT tbl, rowkey, family, qualifier, value, version FROM wide_cells),
l AS (SELECT tbl, family, max(max_versions) AS keep FROM column_families GROUP BY tbl, family),
r AS (
  SELECT d.*, l.keep,
         row_number() OVER (PARTITION BY d.tbl, rowkey, d.family, qualifier ORDER BY version DESC, value DESC) AS rn
  FROM d LEFT JOIN l ON d.tbl = l.tbl AND d.family = l.family
)
SELECT tbl, rowkey, family, qualifier, value, version FROM r WHERE keep IS NULL OR rn <= keep
"""
WIDE_TEST_LOAD_SQL = CURRENT_SQL + """
, old AS (SELECT rowkey, max(CASE WHEN family = 'cf' AND qualifier = 'c1' THEN value END) AS c1 FROM cur WHERE tbl = 'test' GROUP BY rowkey),
new AS (SELECT 'row-' || line_id AS rowkey, value AS c1 FROM word_lines WHERE value IS NOT NULL)
SELECT * FROM new UNION ALL SELECT * FROM old ANTI JOIN new USING (rowkey)
"""
