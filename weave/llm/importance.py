"""Importance resampling: draw the documents that look most like a target text collection, with some chance.

Words and runs of words are hashed into a fixed number of buckets. A bucket's gain is the logarithm of how much
more frequent it is in the target texts than in the documents; a document's weight is the mean gain of its
features. Gumbel noise, fixed by the document's id and a seed, turns taking the highest scores into a weighted
draw without replacement.

The gains are one array whose length is the number of buckets, so every task scores with a small table,
whatever the size of the corpus. To find the cut-off score without sorting all documents, a quantile sketch gives a
bracket of scores. Exact counts of the documents above and inside it show whether the cut-off lies there; if not, the
bracket is widened. Only the bracket is then sorted to find the last document drawn, and only the documents drawn
are ranked.

A null text has no features and weight 0. A null id counts as empty text in the noise and comes last among equal
scores. Repeated rows are drawn one by one. An empty target gives every bucket a gain by its documents alone.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weave.functions.ranking import with_row_number
from weave.llm.text import free_name
from weave.session import run_dir, ship_package

# Digits, letters and everything beyond ASCII belong to words; A-Z are lower-cased, the rest separates.
_WORD_BYTES = bytes(
    b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256)
)
SCORES = "n_words long, n_features long, weight long, score long"


def feature_buckets(text: str | None, runs: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of 1 to ``runs`` consecutive words."""
    words = (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()
    features = list(words)
    for n in range(2, runs + 1):
        features += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return len(words), np.fromiter(map(zlib.crc32, features), np.uint32, len(features)) % buckets


def bucket_counts(texts: DataFrame, text_col: str, runs: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket. Every task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(feature_buckets(text.as_py(), runs, buckets)[1], minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["bucket", "n"])

    partial = texts.select(F.col(text_col).alias("text")).mapInArrow(run, "bucket long, n long")
    total = np.zeros(buckets, np.int64)
    for row in partial.groupBy("bucket").agg(F.sum("n").alias("n")).toLocalIterator():
        total[row.bucket] = row.n
    return total


def bucket_gains(found: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket: 1000 times the log ratio of its smoothed shares in target and documents, rounded down."""
    all_found, all_target, size = int(found.sum()), int(target.sum()), len(found)
    return np.array(
        [math.floor(1000 * math.log((t + 1) * (all_found + size) / ((s + 1) * (all_target + size)))) for s, t in zip(found.tolist(), target.tolist())],
        np.int64,
    )


def noise(doc_id: str | None, seed: int) -> int:
    """1000 times a Gumbel variate, rounded down, that depends on id and seed alone."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def score_documents(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = 1, buckets: int = 10_000,
    seed: int = 2024, target_col: str = "text",
) -> DataFrame:
    """``docs`` with its id, ``n_words``, ``n_features``, ``weight`` and ``score`` in one row per row."""
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, runs, buckets), bucket_counts(target, target_col, runs, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                words, found = feature_buckets(text.as_py(), runs, buckets)
                weight = int(gains[found].sum()) // len(found) if len(found) else 0
                rows.append((words, len(found), weight, weight + noise(key, seed)))
            columns = zip(*rows) if rows else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [batch["id"], *(pa.array(c, pa.int64()) for c in columns)], ["id", "n_words", "n_features", "weight", "score"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, {SCORES}").withColumnRenamed("id", id_col)


def cutoff_score(scores: DataFrame, score: str, draw: int, total: int, accuracy: int = 2000) -> tuple[int, int, int]:
    """A bracket of scores that holds the ``draw``-th highest of ``total``, and how many lie above the bracket.

    The sketch is off by at most ``total`` / ``accuracy`` places; exact counts decide, and a bracket that misses is
    made twice as wide until it covers everything.
    """
    middle, width = 1 - draw / total, 2 / accuracy
    while True:
        ends = [max(0.0, middle - width), min(1.0, middle + width)]
        low, high = scores.agg(F.percentile_approx(score, ends, accuracy)).first()[0]
        above, reached = scores.agg(F.count_if(F.col(score) > high), F.count_if(F.col(score) >= low)).first()
        if above < draw <= reached:
            return low, high, above
        width *= 2


def rank_drawn(scores: DataFrame, drawable: Column, percent: int, id_col: str = "doc_id") -> DataFrame:
    """``scores`` with ``rank``: 1, 2, 3… for the ``percent`` of the ``drawable`` rows with the highest scores, else null.

    ``scores`` is read several times: pass a stored table.
    """
    order = [F.col("score").desc(), F.col(id_col).asc_nulls_last()]
    pool = scores.filter(drawable)
    total = pool.count()
    draw = percent * total // 100
    if draw == 0:
        return scores.withColumn("rank", F.lit(None).cast("long"))
    low, high, above = cutoff_score(pool, "score", draw, total)
    bracket = with_row_number(pool.filter(F.col("score").between(low, high)).select("score", id_col), order, "place")
    last = bracket.filter(F.col("place") == draw - above).first()
    # Rows that tie with the last one in score go on to be ranked, so that equal ids are cut exactly.
    reached = (F.col("score") > last["score"]) | (
        (F.col("score") == last["score"]) & (F.lit(last[id_col] is None) | (F.col(id_col) <= F.lit(last[id_col])))
    )
    reached = F.coalesce(drawable & reached, F.lit(False))
    ranked = with_row_number(scores.filter(reached), order, "rank")
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= draw, F.col("rank")))
    return ranked.unionByName(scores.filter(~reached).withColumn("rank", F.lit(None).cast("long")))


def importance_ranks(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, id_col: str = "doc_id", **scoring
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``, null when not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn. ``scoring`` goes to ``score_documents``.
    """
    spark = docs.sparkSession
    store = run_dir(spark, "importance")
    score_documents(docs, target, id_col, **scoring).write.parquet(store)
    ranked = rank_drawn(spark.read.parquet(store), F.col("n_words") >= min_words, percent, id_col)
    return ranked.select(id_col, "n_features", "weight", "score", "rank")


def draw_documents(docs: DataFrame, target: DataFrame, percent: int = 10, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` whose id was drawn, with all their columns. Rows without an id aren't drawn."""
    ranks = importance_ranks(docs, target, percent, id_col=id_col, **settings).filter("rank IS NOT NULL")
    drawn = ranks.select(F.col(id_col).alias(free_name(docs, "drawn")))
    return docs.join(drawn, docs[id_col] == drawn[drawn.columns[0]], "left_semi")
