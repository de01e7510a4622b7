"""Tables that jobs change, kept in a folder that the caller names.

``data/`` holds what was written, a folder for each write, and ``versions/`` a short list for each change that names the
data in force. A change counts once its list is complete, so an interrupted job leaves the table as it was and readers
always see whole changes. Replacing a table lists only the new data; appending lists it beside the old, whose
files aren't touched. Nothing is removed. A table has one writer at a time: of two, the second fails.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from weave.session import path_exists


def _children(spark: SparkSession, folder: str) -> list[str]:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path)) if fs.exists(path) else []


def batches(spark: SparkSession, folder: str) -> dict[str, str]:
    """The batches that the table holds, each with the name of its data; empty for a new table."""
    for version in reversed(_children(spark, f"{folder}/versions")):
        if path_exists(spark, f"{folder}/versions/{version}/_SUCCESS"):
            return {r.batch: r.data for r in spark.read.schema("batch string, data string").json(f"{folder}/versions/{version}").collect()}
    return {}


def _commit(spark: SparkSession, folder: str, parts: dict[str, str]) -> None:
    versions = _children(spark, f"{folder}/versions")
    number = int(versions[-1]) + 1 if versions else 0
    spark.createDataFrame(list(parts.items()), "batch string, data string").coalesce(1).write.json(f"{folder}/versions/{number:012d}")


def read_stored(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """The table's rows as of its last change, or None if it holds nothing yet. ``schema`` is needed for partitioned data."""
    found = [f"{folder}/data/{d}" for d in batches(spark, folder).values()]
    if not found:
        return None
    return (spark.read.schema(schema) if schema else spark.read).parquet(*found)


def replace_rows(df: DataFrame, folder: str, partition_by: list[str] = (), fmt: str = "parquet", **options) -> DataFrame | None:
    """Put ``df``, which may be computed from the table itself, in place of all its rows; returns the new rows."""
    data = uuid.uuid4().hex
    df.write.partitionBy(*partition_by).format(fmt).options(**options).save(f"{folder}/data/{data}")
    _commit(df.sparkSession, folder, {"all": data})
    return read_stored(df.sparkSession, folder, df.schema) if fmt == "parquet" else None


def append_rows(df: DataFrame, folder: str, batch: str) -> bool:
    """Add ``df`` as ``batch``. A batch that the table holds already adds nothing and isn't computed; returns whether it was new.

    If an earlier run wrote the batch but stopped before listing it, its data is taken as it is.
    """
    spark = df.sparkSession
    parts = batches(spark, folder)
    if batch in parts:
        return False
    data = batch
    if not path_exists(spark, f"{folder}/data/{data}/_SUCCESS"):
        if path_exists(spark, f"{folder}/data/{data}"):
            data = f"{batch}-{uuid.uuid4().hex}"
        df.write.parquet(f"{folder}/data/{data}")
    _commit(spark, folder, {**parts, batch: data})
    return True
