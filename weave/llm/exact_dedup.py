"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, with one row per distinct text seen so far.
A batch of documents is first reduced to one row per text, so that a text copied millions of times sends
one row per task through the shuffle. A sort-merge anti-join leaves the texts that the index lacks; the
index side is read bucket by bucket and is not shuffled. Those texts are appended. The index then says
for every document which copy stays.

Running a batch again after a failure is safe: its texts are in the index already, with the same document
to keep, so the answer is the same.

Two texts are equal when they are identical after lower-casing A-Z; a null text counts as empty. Rows
repeated with the same id and text are one document stored twice: one of them is kept.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weave.llm.text import free_name, lower_ascii


def text_digest(text: Column) -> Column:
    """SHA-256 of the normalised text, as 32 bytes."""
    return F.unhex(F.sha2(lower_ascii(text), 256))


@dataclass
class DigestIndex:
    """The digest index in folder ``path``; ``buckets`` must stay the same over its life.

    Use some 100 MB of index a bucket: a row takes about 50 bytes.
    """

    spark: SparkSession
    path: str
    buckets: int = 64
    id_type: str = "bigint"

    def __post_init__(self):
        # The table is only a view of the folder for this session; dropping it leaves the files.
        self.table = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {self.table} (digest BINARY, keep_id {self.id_type}, copies BIGINT) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{self.path}'"
        )

    def add(self, texts: DataFrame) -> None:
        """Append the rows of ``texts`` (digest, keep_id, copies) whose digest the index lacks."""
        known = self.spark.table(self.table).select("digest")
        fresh = texts.join(known.hint("merge"), "digest", "left_anti")
        fresh.repartition(self.buckets, "digest").select("digest", "keep_id", "copies").write.insertInto(self.table)
        self.spark.catalog.refreshTable(self.table)

    def entries(self) -> DataFrame:
        """All rows, read as plain files, so that joins with hot texts can be split at run time."""
        schema = self.spark.table(self.table).schema
        return self.spark.read.schema(schema).parquet(self.path)

    def close(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")


def match_documents(docs: DataFrame, index: DigestIndex, work: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    New texts go into ``index``, which keeps the largest id among their copies and counts them.
    ``work`` is a new folder, shared by all executors, for the digests, so that texts are read once.
    """
    (
        docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
        .groupBy("id", "digest").agg(F.count(F.lit(1)).alias("rows"))
        .write.parquet(work)
    )
    seen = docs.sparkSession.read.parquet(work)
    index.add(seen.groupBy("digest").agg(F.max("id").alias("keep_id"), F.sum("rows").alias("copies")))
    return (
        seen.join(index.entries(), "digest")
        .select("*", F.explode(F.sequence(F.lit(1), F.col("rows"))).alias("row"))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            F.col("copies").alias("group_size"),
            (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("row") == 1)).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def drop_copies(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns; new texts go into ``index``.

    The join is on digest and id together, so the copies of a hot text spread over all partitions.
    """
    digest = free_name(docs, "text_digest")
    keyed = docs.withColumn(digest, text_digest(F.col(text_col)))
    index.add(
        keyed.groupBy(F.col(digest).alias("digest"))
        .agg(F.max(id_col).alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    )
    entries = index.entries()
    stays = (keyed[digest] == entries["digest"]) & keyed[id_col].eqNullSafe(entries["keep_id"])
    return keyed.join(entries, stays, "left_semi").dropDuplicates([id_col, digest]).drop(digest)
