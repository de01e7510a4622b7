"""The corpus operators applied to the tables of a folder, each as ``query(spark, tables_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weave.llm.byte_bpe import encode_documents
from weave.llm.class_lm import score_texts
from weave.llm.divergence import source_divergence
from weave.llm.exact_dedup import DigestIndex, match_documents
from weave.llm.html_text import extract_text
from weave.llm.importance import importance_ranks
from weave.llm.neighbours import nearest
from weave.llm.packing import pack_documents
from weave.llm.quality import score_quality
from weave.llm.setsketch import near_duplicates as similar_documents
from weave.llm.simhash import near_duplicates
from weave.llm.text import fold
from weave.llm.toxicity import score_toxicity
from weave.llm.url_filter import judge_urls
from weave.session import run_dir
from weave.sources.tables import read_table

# Verdict per host and path prefix; subdomains are included and the longest rule wins.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    index = DigestIndex(spark, run_dir(spark, "digest-index"))
    try:
        return match_documents(read_table(spark, tables_dir, "documents"), index, run_dir(spark, "digests"))
    finally:
        index.close()


EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS h
  FROM documents
)
SELECT doc_id, max(doc_id) OVER w AS keep_id, count(*) OVER w AS group_size,
       row_number() OVER (PARTITION BY h ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, h AS text_sha256
FROM d WINDOW w AS (PARTITION BY h)
"""


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every page, whether its URL is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its fingerprint and the group of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))


def token_digests(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """For every document, the number and a digest of its byte-level BPE ids, and of the text decoded from them."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(read_table(spark, tables_dir, "documents"), rank_file, digests=True)


def packed_pieces(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Where each piece of every document lies in training sequences of 2,048 ids."""
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack_documents(read_table(spark, tables_dir, "documents"), rank_file)


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, its log10 probability under a class-based language model; a seventh is held out."""
    return score_texts(read_table(spark, tables_dir, "documents"), held_out=fold(F.col("doc_id"), 7) == 2)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the probability that it is toxic; a fifth is held out from training."""
    return _held_out(score_toxicity, spark, tables_dir, folds=5, spared=0)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the probability that it is of good quality; a third is held out from training."""
    return _held_out(score_quality, spark, tables_dir, folds=3, spared=1)


def _held_out(classifier: Callable[..., DataFrame], spark: SparkSession, tables_dir: str, folds: int, spared: int) -> DataFrame:
    """Score all documents with a ``classifier`` that learns from every fold but ``spared``."""
    docs, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    scores = classifier(docs, labels, learn=lambda key: fold(key, folds) != spared)
    return scores.select("doc_id", (fold(F.col("doc_id"), folds) == spared).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other vectors for every vector whose id is divisible by 20."""
    return nearest(read_table(spark, tables_dir, "embeddings"), is_query=F.col("vec_id") % 20 == 0)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every page."""
    return extract_text(read_table(spark, tables_dir, "pages"))


def target_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, how much it resembles the benchmark texts, and its rank among the tenth drawn by that."""
    return importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def vocabulary_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the vocabulary of each source lies from that of other sources, and by which terms from its language's."""
    return source_divergence(read_table(spark, tables_dir, "documents"))


VOCABULARY_DIVERGENCE_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                            '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words
  FROM documents
), uses AS (SELECT doc, lang, source, unnest(words) AS term FROM docs),
kept AS (SELECT lang, term, count(*) AS c FROM uses GROUP BY lang, term HAVING count(DISTINCT doc) >= 3),
langs AS (SELECT lang, sum(c) + count(*) AS total, count(*) AS v FROM kept GROUP BY lang),
counts AS (SELECT lang, source, term, count(*) AS c FROM uses SEMI JOIN kept USING (lang, term) GROUP BY ALL),
groups AS (
  SELECT g.lang, g.source, coalesce(s, 0) + coalesce(v, 0) AS total
  FROM (SELECT DISTINCT lang, source FROM docs) g LEFT JOIN langs USING (lang)
  LEFT JOIN (SELECT lang, source, sum(c) AS s FROM counts GROUP BY lang, source) USING (lang, source)
),
shares AS (
  SELECT g.lang, g.source, k.term, coalesce(n.c, 0) AS used,
         1 + (1000000000::HUGEINT * (coalesce(n.c, 0) + 1)) // g.total::HUGEINT AS p,
         1 + (1000000000::HUGEINT * (k.c + 1)) // l.total::HUGEINT AS q
  FROM groups g JOIN kept k USING (lang) JOIN langs l USING (lang) LEFT JOIN counts n USING (lang, source, term)
),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL
  GROUP BY ALL
),
found AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE used > 0 AND p > q
)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value, CAST(rank AS INT) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
WHERE part = 'pair' OR rank <= 200
"""


def shingle_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the group of documents that share at least 80 % of their four-word shingles with each other."""
    return similar_documents(read_table(spark, tables_dir, "documents"))
