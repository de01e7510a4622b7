"""Document collections as tables ``(_type, _id, fields...)``: bulk indexing, updates, deletes,
match search with BM25 ranking, and dropping a collection."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Copies of one identical row are numbered in chunks of this many, so no single array grows with
# the number of copies.
COPY_CHUNK = 100_000
TOKEN_PATTERN = r"([\p{L}\p{N}]+)"
BM25_K1 = 1.2
BM25_B = 0.75


def document_id(fields: list[str], copy: Column) -> Column:
    """A stable id: SHA-256 of the fields as JSON (nulls written) and the copy number."""
    content = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return F.sha2(F.concat(content, F.lit("#"), copy.cast("string")), 256)


def index_documents(rows: DataFrame, doc_type: str, fields: list[str]) -> DataFrame:
    """One document per input row, repeated rows included, with an id that is the same whenever the
    same input is indexed again: identical rows are counted (partially, before the shuffle) and
    their copies numbered 1..n, so indexing is independent of file layout and task order."""
    n = F.col("_n")
    groups = rows.groupBy(*fields).agg(F.count(F.lit(1)).alias("_n"))
    chunks = groups.select(
        *fields, "_n", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / COPY_CHUNK).cast("long"))).alias("_chunk")
    )
    first = F.col("_chunk") * COPY_CHUNK + 1
    last = F.least(n, (F.col("_chunk") + 1) * COPY_CHUNK)
    # A row with very many copies is written out by several tasks.
    spread = chunks.repartition(*fields, "_chunk")
    copies = spread.select(*fields, F.explode(F.sequence(first, last)).alias("_copy"))
    return copies.select(F.lit(doc_type).alias("_type"), document_id(fields, F.col("_copy")).alias("_id"), *fields)


def new_documents(docs: DataFrame, collection: DataFrame | None) -> DataFrame:
    """Those of ``docs`` that ``collection`` lacks, so that loading a batch again adds nothing."""
    return docs if collection is None else docs.join(collection.select("_id"), "_id", "left_anti").select(docs.columns)


def _ops(ops: DataFrame, kind: str) -> DataFrame:
    return ops.filter(F.lower(F.col("op")) == kind)


def _op_order() -> Column:
    return F.struct("op_ts", "op_id")


def field_patches(updates: DataFrame, fields: list[str], key: str) -> DataFrame:
    """Per ``key``, for each field the value of the last update (op_ts, op_id) that names it, as a
    struct ``{v}``; a null struct means no update named the field, ``{v: null}`` sets it to null."""
    aggs = [
        F.max_by(F.struct(F.col(f).alias("v")), F.when(F.array_contains("fields", f), _op_order())).alias(f"_p_{f}")
        for f in fields
    ]
    return updates.groupBy(key).agg(*aggs)


def apply_patches(docs: DataFrame, patches: DataFrame, fields: list[str], key: str) -> DataFrame:
    joined = docs.join(patches, key, "left")
    out = [
        F.when(F.col(f"_p_{f}").isNotNull(), F.col(f"_p_{f}.v")).otherwise(F.col(f)).alias(f) if f in fields else F.col(f)
        for f in docs.columns
    ]
    return joined.select(*out)


def update_documents(docs: DataFrame, ops: DataFrame, fields: list[str], key: str = "tradeId") -> tuple[DataFrame, DataFrame]:
    """Apply update ops (never inserting) in (op_ts, op_id) order: ``(documents, unmatched updates)``."""
    updates = _ops(ops, "update")
    updated = apply_patches(docs, field_patches(updates, fields, key), fields, key)
    unmatched = updates.join(docs.select(key).distinct(), key, "left_anti")
    return updated, unmatched


def delete_documents(docs: DataFrame, ops: DataFrame, key: str = "tradeId") -> tuple[DataFrame, DataFrame]:
    """Apply delete ops: ``(remaining documents, report)``; the report has per op the number of
    documents it removed (only the first delete of an id removes any) and whether it found any."""
    deletes = _ops(ops, "delete")
    first = deletes.groupBy(key).agg(F.min_by("op_id", _op_order()).alias("_first"))
    counts = docs.groupBy(key).agg(F.count(F.lit(1)).alias("_docs"))
    report = (
        deletes.join(first, key)
        .join(counts, key, "left")
        .select(
            "op_id",
            key,
            F.when(F.col("op_id") == F.col("_first"), F.coalesce(F.col("_docs"), F.lit(0))).otherwise(0).cast("int").alias("removed"),
        )
        .withColumn("found", F.col("removed") > 0)
    )
    remaining = docs.join(deletes.select(key).distinct(), key, "left_anti")
    return remaining, report


def apply_ops(docs: DataFrame, ops: DataFrame, fields: list[str], key: str = "tradeId") -> tuple[DataFrame, DataFrame]:
    """Apply a mixed log of updates and deletes in (op_ts, op_id) order: ``(documents, unmatched ops)``.

    Updates never insert, so once an id is deleted it has no documents: an id with any delete ends
    empty, and the other ids receive all their updates. An op matched nothing when its id had no
    document at that point: unknown ids, and ops after the id's first delete.
    """
    ops = ops.filter(F.lower(F.col("op")).isin("update", "delete"))
    deleted = _ops(ops, "delete").groupBy(key).agg(F.min(_op_order()).alias("_first_delete"))
    survivors = docs.join(deleted.select(key), key, "left_anti")
    updated = apply_patches(survivors, field_patches(_ops(ops, "update"), fields, key), fields, key)
    known = docs.select(key).distinct().withColumn("_known", F.lit(True))
    unmatched = (
        ops.join(known, key, "left")
        .join(deleted, key, "left")
        .filter(F.col("_known").isNull() | (F.col("_first_delete").isNotNull() & (_op_order() > F.col("_first_delete"))))
        .drop("_known", "_first_delete")
    )
    return updated, unmatched


def tokens(c: Column) -> Column:
    """Lower-cased maximal runs of Unicode letters and digits."""
    return F.regexp_extract_all(F.lower(c), F.lit(TOKEN_PATTERN), 1)


def search(docs: DataFrame, field: str, query: str, size: int = 200) -> DataFrame:
    """Match query on ``field`` ranked by BM25 (k1 = 1.2, b = 0.75, non-negative IDF); documents
    with any query term, by score (rounded to 6 places) descending, then ``_id``; at most ``size``.

    Corpus statistics (document count, mean length, per-term document frequency) are small
    aggregates; scoring is a join-free pass over the matching terms only."""
    spark = docs.sparkSession
    terms = sorted(set(spark.range(1).select(tokens(F.lit(query))).first()[0]))
    cols = [c for c in docs.columns]
    tok = docs.select("_id", tokens(F.col(field)).alias("_terms")).filter(F.size("_terms") > 0)
    stats = tok.agg(F.count(F.lit(1)).alias("n"), F.avg(F.size("_terms")).alias("avgdl")).first()
    n_docs, avgdl = stats["n"], stats["avgdl"]
    if not terms or not n_docs:
        return docs.limit(0).select(*[c for c in cols if c != "_type"], F.lit(None).cast("double").alias("score"))
    tf = (
        tok.select("_id", F.size("_terms").alias("dl"), F.explode("_terms").alias("term"))
        .filter(F.col("term").isin(terms))
        .groupBy("_id", "dl", "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )
    df_rows = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).collect()  # at most len(terms) rows
    idf = {r["term"]: math.log(1 + (n_docs - r["df"] + 0.5) / (r["df"] + 0.5)) for r in df_rows}
    if not idf:
        return docs.limit(0).select(*[c for c in cols if c != "_type"], F.lit(None).cast("double").alias("score"))
    idf_map = F.create_map(*[x for t, v in idf.items() for x in (F.lit(t), F.lit(v))])
    norm = BM25_K1 * (1 - BM25_B + BM25_B * F.col("dl") / F.lit(avgdl))
    part = idf_map[F.col("term")] * F.col("tf") * (BM25_K1 + 1) / (F.col("tf") + norm)
    scores = tf.groupBy("_id").agg(F.round(F.sum(part), 6).alias("score"))
    top = scores.orderBy(F.desc("score"), "_id").limit(size)
    return top.join(docs, "_id").select(*[c for c in cols if c != "_type"], "score")


def drop_collection(spark: SparkSession, name: str) -> bool:
    """Drop a collection table; returns whether it existed."""
    existed = spark.catalog.tableExists(name)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    return existed
