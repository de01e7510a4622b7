"""Tables kept as whole versions in one folder, each named by the last change that it holds.

A version counts once it is completely written: after an interrupted job the one before stays in force, and
the next run resumes from there. Nothing is replaced or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def last_version(spark: SparkSession, folder: str) -> tuple[DataFrame | None, int | None]:
    """The newest complete version in ``folder`` and the last change it holds; two times None without any."""
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = new_path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(new_path(folder)):
        return None, None
    names = [s.getPath().getName() for s in fs.listStatus(new_path(folder))]
    names = [n for n in names if fs.exists(new_path(f"{folder}/{n}/_SUCCESS"))]
    if not names:
        return None, None
    newest = max(names)
    return spark.read.parquet(f"{folder}/{newest}"), int(newest.split("-")[1])


def write_version(df: DataFrame, folder: str, last: int) -> DataFrame:
    """Write ``df`` as the version that holds all changes up to ``last``, and read it back."""
    target = f"{folder}/through-{last:019d}-{uuid.uuid4().hex}"
    df.write.parquet(target)
    return df.sparkSession.read.parquet(target)
