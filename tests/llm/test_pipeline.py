"""The corpus pipeline from documents to training sequences, with a digest index that a later run goes on with."""

import os

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.conftest import tables_dir


@pytest.fixture
def batches(spark, scratch):
    """Two folders of tables: all documents, then the same texts under new ids with one new text (made up)."""
    docs = spark.read.parquet(f"{tables_dir('sf0.001')}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir('sf0.001')}/labels.parquet")
    good = docs.join(labels.filter("quality = 1 and toxic = 0"), "doc_id", "left_semi").orderBy(F.length("text").desc()).first()
    new = spark.createDataFrame([good], docs.schema).withColumn("doc_id", F.lit(-5).cast("bigint"))
    new = new.withColumn("text", F.reverse(F.split("text", " "))).withColumn("text", F.array_join("text", " "))
    folders = [f"{scratch}/first", f"{scratch}/second"]
    for folder, rows in zip(folders, [docs, docs.withColumn("doc_id", -F.col("doc_id") - 1000).unionByName(new)]):
        rows.write.parquet(f"{folder}/documents.parquet")
        labels.write.parquet(f"{folder}/labels.parquet")
    return folders


def test_sequences_hold_the_ids_of_kept_documents(spark, scratch, batches, monkeypatch):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{batches[0]}/documents.parquet").collect()}
    first = corpus_pipeline.run(spark, batches[0], f"{scratch}/index").orderBy("doc_id", "start").collect()
    ids = {}
    for r in first:
        ids.setdefault(r.doc_id, []).extend(r.ids)
    assert 0 < len(ids) < len(texts)
    assert all(found == [*library.encode(texts[doc], add_special_tokens=False).ids, 1] for doc, found in ids.items())
    again = corpus_pipeline.run(spark, batches[0], f"{scratch}/index")
    assert {r.doc_id for r in again.collect()} == ids.keys()
    # The classifiers learn from labels of ids that the second folder's documents lack, so only de-duplication is of interest.
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[2:])
    corpus_pipeline.run(spark, batches[0], f"{scratch}/whole")
    assert {r.doc_id for r in corpus_pipeline.run(spark, batches[1], f"{scratch}/whole").collect()} == {-5}
