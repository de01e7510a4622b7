"""Global row numbering without funnelling the data through one task.

A window with ``orderBy`` and no ``partitionBy`` moves every row into a single partition. Instead the
rows are range-partitioned and sorted within partitions, each row gets its position inside its
partition, and a per-partition row count (one row per partition, so its size is bounded by the
partition count) gives the offset of every partition. The sorted data is checkpointed to the shared
folder first, so both passes see the same partitions and a lost executor recomputes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weave.session import work_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's position in its lower 33 bits


def with_row_number(
    df: DataFrame,
    order: list[Column | str],
    name: str = "row",
    partitions: int | None = None,
    start: int = 1,
) -> DataFrame:
    """Add ``name``: the row's position in ``order`` (``start``-based, unique, gap-free).

    Rows that tie on every ordering column are numbered in an unspecified order, so ``order`` should
    be a key unless tied rows are interchangeable. The result stays range-partitioned and sorted, so
    writing it keeps the order within and across part files.
    """
    work_dir(df.sparkSession)
    # Without an explicit count, adaptive execution sizes the range partitions from the data,
    # merging only neighbouring ranges, so the global order is kept.
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ordered = (
        ranged
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    ordered = ordered.withColumn("_part", F.shiftright("_mid", _LOCAL_BITS)).withColumn(
        "_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1)
    )
    # One row per partition: the offset is the number of rows in all earlier partitions.
    offsets = (
        ordered.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint"))
        .drop("_mid", "_part", "_local", "_offset")
    )
