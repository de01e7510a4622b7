"""Word jobs over ``word_lines``, ready to run as ``job(spark, tables_dir)``."""

from __future__ import annotations

from weave.operators import words as W
from weave.sources.tables import read_table


def tokenize_lines(spark, tables_dir):
    return W.tokenize(read_table(spark, tables_dir, "word_lines"))


def clean_tokens(spark, tables_dir):
    return W.clean_tokens(W.tokenize(read_table(spark, tables_dir, "word_lines")))


def approx_top_words(spark, tables_dir, k: int = 100):
    return W.top_words(read_table(spark, tables_dir, "word_lines"), k=k)


# Reference SQL (DuckDB dialect). DuckDB's string_split keeps every piece, like the job's split.
TOKENS_SQL = r"""
WITH l AS (
  SELECT line_id, CASE WHEN regexp_full_match(value, ' +') THEN []
                       ELSE string_split(rtrim(value, ' '), ' ') END AS parts
  FROM word_lines WHERE value IS NOT NULL
)
SELECT line_id, CAST(i - 1 AS INT) AS pos, token
FROM l, LATERAL (SELECT unnest(parts) AS token, generate_subscripts(parts, 1) AS i)
"""
TOKENIZE_LINES_SQL = TOKENS_SQL
_CLEAN = (
    "CASE WHEN trim(token, {chars}) IN ('.', '\"', ',', '?', '-') THEN '' ELSE trim(token, {chars}) END"
).format(chars=" || ".join(f"chr({i})" for i in range(1, 0x21)))
CLEAN_TOKENS_SQL = f"SELECT line_id, pos, {_CLEAN} AS token FROM ({TOKENS_SQL})"
WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM (SELECT {_CLEAN} AS word FROM ({TOKENS_SQL})) GROUP BY word"
