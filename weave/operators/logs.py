"""Log analytics and ETL jobs over the six-field log record (id, type, level, ip, url, times)."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weave.functions.ranking import with_row_number
from weave.functions.times import format_datetime, leading_date, parse_date, parse_datetime
from weave.schemas import LOG, LOG_COLUMNS
from weave.session import ship_package
from weave.sources.files import store_by

# ---------------------------------------------------------------- loading


def parse_tsv_lines(lines: DataFrame, line: str = "line") -> DataFrame:
    """Classify raw tab-separated log lines; adds ``fields`` (array) and ``reason`` (null when valid).

    One trailing CR is removed, then the line is split at every tab. A valid line has at least six
    fields and an id that, without surrounding spaces, is an optional minus and digits fitting 64 bits.
    """
    raw = F.col(line)
    body = F.when(raw.endswith("\r"), F.expr(f"substr(`{line}`, 1, length(`{line}`) - 1)")).otherwise(raw)
    fields = F.split(body, "\t", -1)
    id_text = F.trim(F.get(fields, 0))
    parsed_id = F.when(id_text.rlike(r"^-?[0-9]+\z"), id_text.try_cast("bigint"))  # try_cast: overflow -> null
    reason = F.when(F.size(fields) < 6, "too_few_fields").when(parsed_id.isNull(), "bad_id")
    return lines.withColumn("fields", fields).withColumn("id", parsed_id).withColumn("reason", reason)


def load_tsv_logs(lines: DataFrame, store: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``(logs, rejects)`` from log lines (line_id, file, line).

    ``logs`` has line_id plus the declared log schema; fields two to six are kept exactly as
    written and fields after the sixth are ignored. ``rejects`` has line_id, file, line, reason.
    With ``store``, a new folder, the lines are parsed once for both: they are written there, rejects in
    one subfolder for each reason, and read back.
    """
    parsed = parse_tsv_lines(lines)
    if store:
        rejected = F.col("reason").isNotNull()
        parsed = store_by(parsed.withColumn("line", F.when(rejected, F.col("line"))), "reason", store)
    logs = parsed.filter(F.col("reason").isNull()).select(
        "line_id",
        F.col("id").cast(LOG["id"].dataType),
        *[F.get("fields", i).alias(name) for i, name in enumerate(LOG_COLUMNS[1:], start=1)],
    )
    rejects = parsed.filter(F.col("reason").isNotNull()).select("line_id", "file", "line", "reason")
    return logs, rejects


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of tab-separated exports: file, line (CR kept) and a unique line_id."""
    return (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(F.input_file_name().alias("file"), F.col("value").alias("line"))
        .withColumn("line_id", F.monotonically_increasing_id())
    )


def merge_logs(table: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per id of both sources, with ``source`` and ``day``: the record of ``table`` if it has the id, else that of
    the last line (largest line_id). ``day`` is null without a real date, however the time is written."""
    record = F.struct(*LOG_COLUMNS[1:], "source").alias("record")
    rows = table.select("id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("line_id"), *LOG_COLUMNS[1:], F.lit("table").alias("source"))
    other = lines.select("id", F.lit(0).alias("rank"), "line_id", *LOG_COLUMNS[1:], F.lit("file").alias("source"))
    chosen = rows.unionByName(other).groupBy("id").agg(F.max_by(record, F.struct("rank", "line_id")).alias("record"))
    merged = chosen.select("id", "record.*").withColumn("day", leading_date(F.col("times")))
    return merged.hint("rebalance", "day")  # a few files a day, and several tasks for a day that is large


# ---------------------------------------------------------------- projections and filters


def project_columns(logs: DataFrame, cols: Iterable[str] = ("id", "type", "times")) -> DataFrame:
    return logs.select(*cols)


def filter_expr(logs: DataFrame, predicate: str) -> DataFrame:
    """Rows matching a SQL predicate such as ``id > 100 and level = 'debug'``."""
    return logs.filter(predicate)


def filter_like(logs: DataFrame, column: str, pattern: str, min_id: int) -> DataFrame:
    """Chained column predicates: ``id > min_id``, then ``column LIKE pattern``."""
    return logs.filter(F.col("id") > min_id).filter(F.col(column).like(pattern))


# ---------------------------------------------------------------- aggregates


def count_by(logs: DataFrame, *keys: str) -> DataFrame:
    """Rows per group; a null key is a group of its own."""
    return logs.groupBy(*keys).count()


LEVEL_COUNTS_SQL = "SELECT level, count(level) AS cnt FROM {view} GROUP BY level ORDER BY cnt DESC"


def sql_level_counts(logs: DataFrame, view: str = "logs") -> DataFrame:
    """Non-null count per exact level value via SQL over a registered view, largest first."""
    logs.createOrReplaceTempView(view)
    return logs.sparkSession.sql(LEVEL_COUNTS_SQL.format(view=view))


def daily_level_counts(logs: DataFrame) -> DataFrame:
    """Rows per (day, level), the day being the real date in the first 10 characters of ``times``."""
    return (
        logs.select(leading_date(F.col("times")).alias("day"), "level")
        .filter(F.col("day").isNotNull())
        .groupBy("day", "level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def hourly_level_counts(logs: DataFrame) -> DataFrame:
    """Rows per (hour, level) for rows whose ``times`` is a real date and time; the hour is the
    timestamp truncated to the hour."""
    ts = parse_datetime(F.col("times"))
    return (
        logs.select(F.date_trunc("hour", ts).alias("hour"), "level")
        .filter(F.col("hour").isNotNull())
        .groupBy("hour", "level")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def top_values(logs: DataFrame, column: str, k: int, count_name: str = "rows") -> DataFrame:
    """The ``k`` most frequent non-null values: rank, value, count; ties by value in byte order.

    The count runs partially before the shuffle, so a value holding a large share of the rows
    costs one partial count per task; the final order is a bounded top-k.
    """
    counts = logs.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias(count_name))
    top = counts.orderBy(F.desc(count_name), F.asc(column)).limit(k)
    # At most k rows remain, so ranking them in one partition is cheap.
    return top.select(
        F.row_number().over(Window.orderBy(F.desc(count_name), F.asc(column))).cast("int").alias("rank"),
        column,
        count_name,
    )


def approx_distinct_by(logs: DataFrame, key: str, column: str, lg_k: int = 14) -> DataFrame:
    """Exact rows and a sketch estimate of distinct non-null ``column`` values per ``key``.

    Each group keeps one HyperLogLog sketch of 2**lg_k slots (exact while it is small), merged
    across tasks, so memory does not grow with the data. Sketches skip empty text, so every value
    gets a character in front.
    """
    return logs.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), F.col(column)), lg_k)).alias("ips_est"),
    )


# ---------------------------------------------------------------- sorting and paging


def sort_desc(logs: DataFrame, column: str = "id") -> DataFrame:
    """All rows ordered by ``column`` descending with a 1-based ``rank``."""
    ranked = with_row_number(logs, [F.desc(column)], name="rank")
    return ranked.select("rank", *LOG_COLUMNS)


def page(logs: DataFrame, offset: int = 0, count: int | None = None, order: list | None = None) -> DataFrame:
    """Rows ``offset+1 .. offset+count`` of ``order`` (all remaining rows when ``count`` is None),
    with ``row`` counted from 1 within the page. ``count`` is a number of rows, not an end position.
    """
    if offset < 0 or (count is not None and count < 0):
        raise ValueError("offset and count must be >= 0")
    ranked = with_row_number(logs, order or ["id"], name="_pos")
    cond = F.col("_pos") > offset
    if count is not None:
        cond = cond & (F.col("_pos") <= offset + count)
    return ranked.filter(cond).withColumn("row", F.col("_pos") - offset).drop("_pos")


def tsv_line(cols: list[str] = LOG_COLUMNS, date_only: str | None = "times") -> Column:
    """Fields joined by tabs; a null field is the text ``null``; ``date_only`` is cut to its date."""
    parts = []
    for c in cols:
        v = F.col(c).cast("string")
        if c == date_only:
            v = F.substring(v, 1, 10)
        parts.append(F.coalesce(v, F.lit("null")))
    return F.concat_ws("\t", *parts)


def json_line(cols: list[str] = LOG_COLUMNS, date_only: str | None = "times") -> Column:
    """A JSON object of the fields with nulls written as JSON null; ``date_only`` is cut to its date."""
    fields = [F.substring(c, 1, 10).alias(c) if c == date_only else F.col(c) for c in cols]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def export_page(logs: DataFrame, line: Column, offset: int = 0, count: int | None = None) -> DataFrame:
    """A page of logs ordered by id as (row, line)."""
    return page(logs, offset, count).select("row", line.alias("line"))


# ---------------------------------------------------------------- joins and per-row actions


def self_join(logs: DataFrame, on: str = "id") -> DataFrame:
    """Inner equi-join of the table with itself: the key once, then left and ``r_``-prefixed right columns."""
    right = logs.select(on, *[F.col(c).alias(f"r_{c}") for c in logs.columns if c != on])
    return logs.join(right, on, "inner")


def format_rows(logs: DataFrame, template: str, cols: list[str], keep: list[str] = ["id"]) -> DataFrame:
    """``keep`` columns and ``line``: ``template`` (printf style) filled with ``cols``, nulls as ``null``."""
    args = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols]
    return logs.select(*keep, F.format_string(template, *args).alias("line"))


def for_each_row(df: DataFrame, template: str, cols: list[str], action: Callable[[object], None]) -> int:
    """Format each row with ``template`` (printf style, nulls as ``null``) and hand the line to
    ``action`` on the workers; returns the number of lines delivered."""
    return deliver_rows(format_rows(df, template, cols, keep=[]), action)


def for_each_partition(df: DataFrame, action: Callable[[Iterable], None]) -> None:
    """Run ``action`` once per partition on the workers with an iterator of its rows."""
    ship_package(df.sparkSession)
    df.foreachPartition(action)


def log_row(row) -> None:
    """The default action: write the row to the worker's log."""
    logging.getLogger("weave.rows").info("%s", row)


def deliver_rows(df: DataFrame, action: Callable[[object], None] = log_row) -> int:
    """Hand every row to ``action`` on the workers; returns the number of rows delivered."""
    delivered = df.sparkSession.sparkContext.accumulator(0)

    def run(rows):
        n = 0
        for r in rows:
            action(r)
            n += 1
        delivered.add(n)

    ship_package(df.sparkSession)
    df.foreachPartition(run)
    return delivered.value


# ---------------------------------------------------------------- schema and previews


def describe(df: DataFrame) -> DataFrame:
    """One row per column: position, col_name, data_type (Spark SQL name), nullable."""
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields, start=1)]
    return df.sparkSession.createDataFrame(
        rows, "position int, col_name string, data_type string, nullable boolean"
    )


def preview(logs: DataFrame, n: int = 20, truncate: bool = True, order: str = "id") -> DataFrame:
    """The first ``n`` rows by ``order`` as text; with ``truncate`` values over 20 characters are cut
    to 17 characters and ``...``, as ``DataFrame.show`` displays them."""
    first = logs.orderBy(order).limit(n)

    def text(c: str) -> Column:
        v = F.col(c).cast("string")
        if truncate:
            v = F.when(F.length(v) > 20, F.concat(F.substring(v, 1, 17), F.lit("..."))).otherwise(v)
        return v.alias(c)

    # At most n rows remain; numbering them in one partition is cheap.
    return first.select(
        F.row_number().over(Window.orderBy(order)).cast("bigint").alias("row"), *[text(c) for c in LOG_COLUMNS]
    )


def format_times(logs: DataFrame) -> DataFrame:
    """id, times, ts (strict parse), day (of ts, or of a bare date), text (ts rendered back)."""
    ts = parse_datetime(F.col("times"))
    return logs.select(
        "id",
        "times",
        ts.alias("ts"),
        F.coalesce(F.to_date(ts), parse_date(F.col("times"))).alias("day"),
        format_datetime(ts).alias("text"),
    )


def dedupe_by_id(logs: DataFrame) -> DataFrame:
    """One row per id. Rows sharing an id are identical copies of one record, so a hash-based
    ``distinct`` suffices (``dropDuplicates`` on a key would need a sort-based aggregate)."""
    return logs.distinct()


def level_num(counts: DataFrame, cnt: str = "cnt") -> DataFrame:
    """Counts narrowed to the 32-bit ``num`` of the result table; ANSI casts fail on overflow."""
    return counts.select("level", F.col(cnt).cast("int").alias("num"))


def explore(logs: DataFrame, action: Callable[[object], None] = log_row) -> DataFrame:
    """Interactive exploration steps over a log table, which is cached meanwhile; returns each step's row count.

    Steps: schema, preview, projection, renamed projection, SQL filter, chained filter, level
    counts, descending sort, per-row ``ip:url`` printing on the workers, and the self-join.
    """
    logs = logs.cache()
    logs.printSchema()
    logs.show(20, truncate=True)
    deliver_rows(format_rows(logs, "%s:%s", ["ip", "url"]), action)
    steps = {
        "preview": logs.orderBy("id").limit(20),
        "project": project_columns(logs),
        "project_alias": logs.select(F.col("id").alias("id-2")),
        "filter_sql": filter_expr(logs, "id > 100 and level = 'debug'"),
        "filter_like": filter_like(logs, "level", "waring", 100),
        "count_by_level": count_by(logs, "level"),
        "sort_desc": logs.orderBy(F.desc("id")),
        "ip_url_lines": format_rows(logs, "%s:%s", ["ip", "url"]),
        "self_join": self_join(logs).filter("id < 10"),
    }
    out = None
    for name, df in steps.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("step"), "rows")
        out = part if out is None else out.unionByName(part)
    # One row per step.
    counts = logs.sparkSession.createDataFrame(out.collect(), out.schema)
    logs.unpersist()
    return counts
