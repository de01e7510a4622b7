"""Log jobs over ``weblogs`` and ``log_lines``, ready to run as ``job(spark, tables_dir)``."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weave.operators import logs as L
from weave.operators import messages as M
from weave.operators import sessions as S
from weave.session import path_exists, run_dir
from weave.sources.files import read_json, write_json, write_parquet
from weave.sources.jdbc import read_jdbc, write_jdbc
from weave.sources.pages import number_rows, publish_pages, read_rows
from weave.sources.stored import read_stored, replace_rows
from weave.sources.tables import read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weblogs")


def project_columns(spark, tables_dir):
    return L.project_columns(_logs(spark, tables_dir))


def filter_debug_logs(spark, tables_dir):
    return L.filter_expr(_logs(spark, tables_dir), "id > 100 and level = 'debug'")


def filter_waring_logs(spark, tables_dir):
    # 'waring' is how the logging system spells the warning level.
    return L.filter_like(_logs(spark, tables_dir), "level", "waring", 100)


def count_by_level(spark, tables_dir):
    return L.count_by(_logs(spark, tables_dir), "level")


def log_sql_level_counts(spark, tables_dir):
    return L.sql_level_counts(_logs(spark, tables_dir), view="logs")


def sort_logs_desc(spark, tables_dir):
    return L.sort_desc(_logs(spark, tables_dir))


def self_join_logs(spark, tables_dir):
    return L.self_join(_logs(spark, tables_dir))


def ip_url_lines(spark, tables_dir, action=L.log_row):
    """``ip:url`` per row; every line is also handed to ``action`` on the workers."""
    lines = L.format_rows(_logs(spark, tables_dir), "%s:%s", ["ip", "url"])
    L.deliver_rows(lines, action)
    return lines


def describe_logs(spark, tables_dir):
    return L.describe(_logs(spark, tables_dir))


def preview_logs(spark, tables_dir, n: int = 20, truncate: bool = True):
    logs = _logs(spark, tables_dir)
    logs.orderBy("id").show(n, truncate=truncate)
    return L.preview(logs, n, truncate)


def format_log_times(spark, tables_dir):
    return L.format_times(_logs(spark, tables_dir))


def log_dedupe_by_id(spark, tables_dir, target: str | None = None):
    """One row per id, in place of what the stored table ``target`` held."""
    return replace_rows(L.dedupe_by_id(_logs(spark, tables_dir)), target or run_dir(spark, "weblogs_dedup"))


def daily_level_counts(spark, tables_dir):
    return L.daily_level_counts(_logs(spark, tables_dir))


def hourly_level_counts(spark, tables_dir):
    return L.hourly_level_counts(_logs(spark, tables_dir))


def top_client_ips(spark, tables_dir, k: int = 10):
    return L.top_values(_logs(spark, tables_dir), "ip", k)


def client_sessions(spark, tables_dir, gap_seconds: int = S.GAP_SECONDS):
    """Each client's requests in sessions that end when it is silent for longer than ``gap_seconds``."""
    return S.client_sessions(S.client_requests(_logs(spark, tables_dir)), gap_seconds)


def approx_distinct_ips(spark, tables_dir):
    return L.approx_distinct_by(_logs(spark, tables_dir), "level", "ip")


def _export(spark, tables_dir, line, job, offset, count, target, numbering):
    if numbering is None and offset == 0 and count is None:
        out = L.export_page(_logs(spark, tables_dir), line)
    else:
        page = read_rows(_numbered(spark, tables_dir, numbering), offset, count)
        # Only the page is put in order for its text files.
        out = page.repartitionByRange("row").sortWithinPartitions("row").select((F.col("row") - offset + 1).alias("row"), line.alias("line"))
    replace_rows(out.select(F.col("line").alias("value")), target or run_dir(spark, job), fmt="text", lineSep="\r\n")
    return out


def _numbered(spark, tables_dir, folder=None):
    """All logs numbered by id, kept in ``folder``: only the first call sorts them."""
    if folder and path_exists(spark, f"{folder}/_SUCCESS"):
        return spark.read.parquet(folder)
    return number_rows(_logs(spark, tables_dir), ["id"], folder or run_dir(spark, "logs_numbered"))


def log_export_tsv(spark, tables_dir, offset: int = 0, count: int | None = None, target: str | None = None, numbering: str | None = None):
    """A page of logs by id as tab-separated CRLF text with dates only; returns (row, line).

    The text replaces what the stored table ``target`` held. Give further pages the same folder ``numbering``: the first
    one numbers the logs there, the others don't sort the table again."""
    return _export(spark, tables_dir, L.tsv_line(), "logs_tsv", offset, count, target, numbering)


def log_export_jsonl(spark, tables_dir, offset: int = 0, count: int | None = None, target: str | None = None, numbering: str | None = None):
    """A page of logs by id as CRLF JSON lines with dates only; otherwise like ``log_export_tsv``."""
    return _export(spark, tables_dir, L.json_line(), "logs_jsonl", offset, count, target, numbering)


def log_publish(spark, tables_dir, topic: str | None = None):
    """Logs by id as JSON records keyed by their 0-based row index, appended to the folder ``topic``; returns what it holds."""
    ranked = L.page(_logs(spark, tables_dir))
    records = ranked.select(
        (F.col("row") - 1).cast("string").alias("rec_key"), L.json_line(date_only=None).alias("value")
    )
    target = topic or run_dir(spark, "logs_topic")
    write_json(records, target, mode="append")
    return read_json(spark, target, schema=records.schema)


def log_export_paged_publish(spark, tables_dir, topic: str | None = None, page_size: int = 1000):
    """Publish all logs by id to ``topic``, page by page, with dates only; a stopped export goes on after its last page.

    Returns what is on the topic: page, rec_key (the row's index in the export) and value."""
    topic = topic or run_dir(spark, "logs_paged_topic")
    publish_pages(_numbered(spark, tables_dir), [F.col("row").cast("string").alias("rec_key"), L.json_line().alias("value")], topic, page_size)
    published = read_stored(spark, topic)
    return spark.createDataFrame([], "page long, rec_key string, value string") if published is None else published.drop("row")


def log_store_merge(spark, tables_dir, target: str | None = None, quarantine: str | None = None):
    """One log store from the log table and the tab-separated exports, partitioned by day in ``target``.

    Rejected lines go to ``quarantine`` with their reason. Both folders hold stored tables, which this job replaces."""
    logs, rejects = L.load_tsv_logs(read_table(spark, tables_dir, "log_lines"), store=run_dir(spark, "logs_merged_lines"))
    replace_rows(rejects, quarantine or run_dir(spark, "logs_quarantine"))
    return replace_rows(L.merge_logs(_logs(spark, tables_dir), logs), target or run_dir(spark, "log_store"), partition_by=["day"])


def log_parquet_json_roundtrip(spark, tables_dir):
    """First 10 rows by id to one Parquet file, first 20 to JSON lines; the JSON is read back."""
    first = _logs(spark, tables_dir).orderBy("id").limit(20).cache()
    base = run_dir(spark, "logs_roundtrip")
    write_parquet(first.orderBy("id").limit(10), f"{base}/parquet", files=1)
    write_json(first, f"{base}/json")
    first.unpersist()
    back = read_json(spark, f"{base}/json")
    cols = ["id", "ip", "level", "times", "type", "url"]
    return back.select(
        *[F.col(c) if c in back.columns else F.lit(None).cast("bigint" if c == "id" else "string").alias(c) for c in cols]
    )


def log_tsv_load(spark, tables_dir):
    """Typed rows from tab-separated lines, as view ``logs_tsv``; rejects stay in the same folder, by reason."""
    logs, _ = L.load_tsv_logs(read_table(spark, tables_dir, "log_lines"), store=run_dir(spark, "logs_tsv"))
    logs.createOrReplaceTempView("logs_tsv")
    return logs


def log_tsv_rejects(spark, tables_dir):
    return L.load_tsv_logs(read_table(spark, tables_dir, "log_lines"))[1]


def fragment_db_load(spark, tables_dir, url: str | None = None, table: str = "fragments"):
    """Append valid fragments to a database table with columns k, v, sort, len; return its contents.

    Without ``url`` an in-process database private to this run is used.
    """
    url = url or f"jdbc:derby:memory:weave_{uuid.uuid4().hex};create=true"
    fragments, _ = M.decode_fragments(read_table(spark, tables_dir, "fragment_records"))
    write_jdbc(fragments.select("key", "value", "sort", "len"), url, table, DERBY, rename={"key": "k", "value": "v"})
    return read_jdbc(spark, url, table, {**DERBY, "pushDownPredicate": "false"})


def level_report(spark: SparkSession, url: str, table: str, parquet_target: str, result_table: str,
                 properties: dict | None = None, ranges: dict | None = None) -> DataFrame:
    """Copy the log table from a database to Parquet, append (level, num) counts to a result table.

    The database is read once, over parallel connections when ``ranges`` gives the ``partition_column``, ``lower``,
    ``upper`` and ``partitions`` of ``read_jdbc``; all else comes from the copy. Also shows up to 7 ``system``
    ``error`` rows, lowest ids first. Returns the appended rows.
    """
    props = properties or DERBY
    write_parquet(read_jdbc(spark, url, table, props, **(ranges or {})), parquet_target)
    logs = spark.read.parquet(parquet_target)
    logs.filter("type = 'system' and level = 'error'").orderBy("id").limit(7).show(truncate=False)
    counts = L.level_num(logs.groupBy("level").agg(F.count("level").alias("cnt")))
    write_jdbc(counts, url, result_table, props)
    return counts


# Reference SQL (DuckDB dialect) over the raw tables, registered as views under their own names.

PROJECT_COLUMNS_SQL = "SELECT id, type, times FROM weblogs"
FILTER_DEBUG_LOGS_SQL = "SELECT id, type, level, ip, url, times FROM weblogs WHERE id > 100 AND level = 'debug'"
FILTER_WARING_LOGS_SQL = "SELECT id, type, level, ip, url, times FROM weblogs WHERE id > 100 AND level LIKE 'waring'"
COUNT_BY_LEVEL_SQL = "SELECT level, count(*) AS count FROM weblogs GROUP BY level"
LOG_SQL_LEVEL_COUNTS_SQL = "SELECT level, count(level) AS cnt FROM weblogs GROUP BY level"
SORT_LOGS_DESC_SQL = """
SELECT row_number() OVER (ORDER BY id DESC) AS rank, id, type, level, ip, url, times FROM weblogs
"""
SELF_JOIN_LOGS_SQL = """
SELECT l.id, l.type, l.level, l.ip, l.url, l.times,
       r.type AS r_type, r.level AS r_level, r.ip AS r_ip, r.url AS r_url, r.times AS r_times
FROM weblogs l JOIN weblogs r ON l.id = r.id
"""
IP_URL_LINES_SQL = "SELECT id, coalesce(ip, 'null') || ':' || coalesce(url, 'null') AS line FROM weblogs"
PREVIEW_LOGS_SQL = """
WITH first AS (SELECT row_number() OVER (ORDER BY id) AS row, * FROM weblogs QUALIFY row <= 20)
SELECT row, {cols} FROM first
""".format(
    cols=", ".join(
        f"CASE WHEN length(CAST({c} AS VARCHAR)) > 20 THEN substr(CAST({c} AS VARCHAR), 1, 17) || '...' "
        f"ELSE CAST({c} AS VARCHAR) END AS {c}"
        for c in ["id", "type", "level", "ip", "url", "times"]
    )
)
FORMAT_LOG_TIMES_SQL = r"""
WITH p AS (
  SELECT id, times,
         CASE WHEN regexp_full_match(times, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(times, '%Y-%m-%d %H:%M:%S') END AS ts
  FROM weblogs
)
SELECT id, times, ts,
       coalesce(CAST(ts AS DATE),
                CASE WHEN regexp_full_match(times, '\d{4}-\d{2}-\d{2}')
                     THEN CAST(try_strptime(times, '%Y-%m-%d') AS DATE) END) AS day,
       strftime(ts, '%Y-%m-%d %H:%M:%S') AS text
FROM p
"""
LOG_DEDUPE_BY_ID_SQL = "SELECT DISTINCT ON (id) id, type, level, ip, url, times FROM weblogs"
DAILY_LEVEL_COUNTS_SQL = r"""
SELECT day, level, count(*) AS rows FROM (
  SELECT CASE WHEN regexp_full_match(substr(times, 1, 10), '\d{4}-\d{2}-\d{2}')
              THEN CAST(try_strptime(substr(times, 1, 10), '%Y-%m-%d') AS DATE) END AS day, level
  FROM weblogs
) WHERE day IS NOT NULL GROUP BY day, level
"""
TOP_CLIENT_IPS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY rows DESC, CAST(ip AS BLOB)) AS INT) AS rank, ip, rows
FROM (SELECT ip, count(*) AS rows FROM weblogs WHERE ip IS NOT NULL GROUP BY ip)
QUALIFY rank <= 10
"""
_TSV_LINE = " || chr(9) || ".join(
    f"coalesce(CAST({c} AS VARCHAR), 'null')" for c in ["id", "type", "level", "ip", "url"]
) + " || chr(9) || coalesce(substr(times, 1, 10), 'null')"
LOG_EXPORT_TSV_SQL = f"SELECT row_number() OVER (ORDER BY id) AS row, {_TSV_LINE} AS line FROM weblogs"
LOG_EXPORT_JSONL_SQL = """
SELECT row_number() OVER (ORDER BY id) AS row,
       CAST(json_object('id', id, 'type', type, 'level', level, 'ip', ip, 'url', url,
                        'times', substr(times, 1, 10)) AS VARCHAR) AS line
FROM weblogs
"""
LOG_PUBLISH_SQL = """
SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS VARCHAR) AS rec_key,
       CAST(json_object('id', id, 'type', type, 'level', level, 'ip', ip, 'url', url, 'times', times)
            AS VARCHAR) AS value
FROM weblogs
"""
LOG_PARQUET_JSON_ROUNDTRIP_SQL = "SELECT id, ip, level, times, type, url FROM weblogs ORDER BY id LIMIT 20"
_TSV_PARSED = r"""
WITH l AS (
  SELECT line_id, file, line,
         string_split(CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END,
                      chr(9)) AS f
  FROM log_lines
), c AS (
  SELECT *, CASE WHEN regexp_full_match(trim(f[1]), '-?[0-9]+') THEN try_cast(trim(f[1]) AS BIGINT) END AS id,
         CASE WHEN len(f) < 6 THEN 'too_few_fields'
              WHEN NOT regexp_full_match(trim(f[1]), '-?[0-9]+') OR try_cast(trim(f[1]) AS BIGINT) IS NULL
              THEN 'bad_id' END AS reason
  FROM l
)
"""
LOG_TSV_LOAD_SQL = _TSV_PARSED + """
SELECT line_id, id, f[2] AS type, f[3] AS level, f[4] AS ip, f[5] AS url, f[6] AS times FROM c WHERE reason IS NULL
"""
LOG_TSV_REJECTS_SQL = _TSV_PARSED + "SELECT line_id, file, line, reason FROM c WHERE reason IS NOT NULL"
LOG_LEVEL_REPORT_SQL = "SELECT level, CAST(count(level) AS INT) AS num FROM weblogs GROUP BY level"
HOURLY_LEVEL_COUNTS_SQL = r"""
SELECT date_trunc('hour', ts) AS hour, level, count(*) AS rows FROM (
  SELECT CASE WHEN regexp_full_match(times, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(times, '%Y-%m-%d %H:%M:%S') END AS ts, level
  FROM weblogs
) WHERE ts IS NOT NULL GROUP BY ALL
"""
REQUESTS_SQL = r"""
WITH requests AS (
  SELECT DISTINCT id, ip, url, level, try_strptime(times, '%Y-%m-%d %H:%M:%S') AS ts
  FROM weblogs
  WHERE ip IS NOT NULL AND regexp_full_match(times, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    AND try_strptime(times, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), marked AS (
  SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY ip ORDER BY ts, id) > INTERVAL 30 MINUTE, true) AS starts FROM requests
), sessions AS (
  SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY ip ORDER BY ts, id) AS session FROM marked
)
"""
CLIENT_SESSIONS_SQL = REQUESTS_SQL + """
SELECT ip, min(ts) AS started, max(ts) AS ended, count(*) AS requests, count(*) FILTER (WHERE level = 'error') AS errors
FROM sessions GROUP BY ip, session
"""
LOG_EXPORT_PAGED_PUBLISH_SQL = """
SELECT (row - 1) // 1000 AS page, CAST(row - 1 AS VARCHAR) AS rec_key, line AS value FROM (""" + LOG_EXPORT_JSONL_SQL + ")"
_DAY = r"""CASE WHEN regexp_full_match(substr(times, 1, 10), '\d{4}-\d{2}-\d{2}')
     THEN CAST(try_strptime(substr(times, 1, 10), '%Y-%m-%d') AS DATE) END"""
LOG_STORE_MERGE_SQL = _TSV_PARSED + f"""
, lines AS (
  SELECT id, f[2] AS type, f[3] AS level, f[4] AS ip, f[5] AS url, f[6] AS times, 'file' AS source
  FROM c WHERE reason IS NULL QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_id DESC) = 1
), stored AS (
  SELECT DISTINCT ON (id) id, type, level, ip, url, times, 'table' AS source FROM weblogs
), merged AS (SELECT * FROM stored UNION ALL SELECT * FROM lines ANTI JOIN stored USING (id))
SELECT *, {_DAY} AS day FROM merged
"""
