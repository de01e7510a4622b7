"""Global row numbering across many range partitions equals a single ordered numbering."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from weave.functions.ranking import with_row_number


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_numbering_matches_window(spark, partitions):
    df = spark.read.parquet(f"{tables_dir('sf0.01')}/fragment_records.parquet").select("partition", "offset").distinct()
    got = with_row_number(df, ["partition", "offset"], name="row", partitions=partitions)
    want = df.withColumn("row", F.row_number().over(Window.orderBy("partition", "offset")))
    assert sorted(map(tuple, got.select("partition", "offset", "row").collect())) == sorted(
        map(tuple, want.select("partition", "offset", "row").collect())
    )


def test_numbering_descending_with_ties(spark):
    # Made-up rows: tied values are interchangeable, so only the multiset of (value, rank) matters.
    df = spark.createDataFrame([(v,) for v in [5, 3, 3, 9, 1, 9, 9, 0]], "v int")
    got = sorted(tuple(r) for r in with_row_number(df, [F.desc("v")], name="r", partitions=3).collect())
    assert got == sorted([(9, 1), (9, 2), (9, 3), (5, 4), (3, 5), (3, 6), (1, 7), (0, 8)])


def test_numbering_with_adaptively_sized_partitions(spark):
    # A small advisory size makes adaptive execution keep several range partitions.
    sizes = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    old = {k: spark.conf.get(k) for k in sizes}
    for k, v in sizes.items():
        spark.conf.set(k, v)
    try:
        df = spark.read.parquet(f"{tables_dir('sf0.01')}/weblogs.parquet").select("id", "ip", "url")
        got = with_row_number(df, [F.desc("id")], name="r")
        parts = got.select(F.spark_partition_id()).distinct().count()
        rows = got.select("id", "r").collect()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert parts > 1
    by_rank = [r.id for r in sorted(rows, key=lambda r: r.r)]
    assert [r.r for r in sorted(rows, key=lambda r: r.r)] == list(range(1, len(rows) + 1))
    assert by_rank == sorted(by_rank, reverse=True)
