"""From raw documents to packed training sequences: filters, de-duplication and packing, stage by stage.

Every stage takes the documents that its predecessor kept. All but the last return rows of ``documents`` with
the same columns, so stages can be left out or put in another order. The last returns pieces of training
sequences with their token ids.

Null texts count as empty. An empty table gives an empty result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weave.llm.exact_dedup import DigestIndex, drop_copies
from weave.llm.packing import pack_documents
from weave.llm.quality import keep_good
from weave.llm.simhash import drop_near_duplicates
from weave.llm.toxicity import drop_toxic
from weave.session import run_dir
from weave.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of poor quality, judged by what ``labels`` says of some of them."""
    return keep_good(docs, read_table(spark, sf_dir, "labels"), learn=lambda key: F.lit(True))


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents, judged by what ``labels`` says of some of them."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"), learn=lambda key: F.lit(True))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str, index_dir: str | None = None) -> DataFrame:
    """Keep one document of each text; with ``index_dir``, only texts that earlier runs with that folder didn't have."""
    index = DigestIndex(spark, index_dir or run_dir(spark, "digest-index"))
    try:
        return drop_copies(docs, index)
    finally:
        index.close()


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents out in training sequences of 2,048 ids, one row per piece of a document."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), with_ids=True)


STAGES = [
    ("quality", quality),
    ("toxicity", toxicity),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, index_dir: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents``; what each stage keeps is written and read again.

    ``index_dir`` is a shared folder that remembers the texts of every run that names it. A later run then drops
    copies of documents that an earlier one had; the same document with the same id stays, so a run can be repeated.
    """
    docs = read_table(spark, sf_dir, "documents")
    work = run_dir(spark, "corpus-pipeline")
    for name, stage in STAGES:
        settings = {"index_dir": index_dir} if stage is exact_copies else {}
        stage(spark, docs, sf_dir, **settings).write.parquet(f"{work}/{name}")
        docs = spark.read.parquet(f"{work}/{name}")
    return docs
