"""Reference SQL (DuckDB dialect) for the stream jobs whose final result is a plain query over the tables.

The reassembly streams (merge, pending, completed counts, expiry) are sequential per key and are
checked against a brute-force replay instead.
"""

from weave.plans.messages import VALID_FRAGMENTS_SQL
from weave.plans.words import TOKENS_SQL

_STREAM_TOKENS = r"""
WITH l AS (
  SELECT line_id, arrived, CASE WHEN regexp_full_match(value, ' +') THEN []
                                ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM word_lines WHERE value IS NOT NULL
), t AS (SELECT arrived, unnest(parts) AS word FROM l)
"""
STREAM_WORD_COUNT_SQL = f"SELECT token AS word, count(*) AS count FROM ({TOKENS_SQL}) GROUP BY token"
WORD_STATE_SNAPSHOT_SQL = _STREAM_TOKENS + """
SELECT word, count(*) AS count FROM t WHERE arrived < TIMESTAMPTZ '2026-03-04 12:00:00+00' GROUP BY word
"""
STREAM_WORD_UPDATES_SQL = _STREAM_TOKENS + """
, w AS (
  SELECT to_timestamp(CAST(floor(epoch(arrived) / 20) AS BIGINT) * 20) AS batch_start, word, count(*) AS n
  FROM t GROUP BY ALL
)
SELECT batch_start, word, sum(n) OVER (PARTITION BY word ORDER BY batch_start) AS count FROM w
"""
STREAM_BATCH_CONCAT_SQL = VALID_FRAGMENTS_SQL + """
SELECT to_timestamp(CAST(floor(epoch(arrived) / 20) AS BIGINT) * 20) AS batch_start, key,
       string_agg(value, '' ORDER BY arrived, "partition", "offset") AS value, CAST(count(*) AS INT) AS fragments
FROM valid GROUP BY ALL
"""
