"""File readers and writers: text lines, JSON lines, Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_text(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row per line (column ``value``). Only ``line_sep`` ends a line, so a CR stays in the text."""
    return spark.read.option("lineSep", line_sep).text(path)


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read JSON lines; without ``schema`` it is inferred (columns in name order)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists", line_sep: str = "\n") -> None:
    """Write JSON lines; null fields are left out of each object."""
    df.write.mode(mode).option("lineSep", line_sep).json(path)


def write_parquet(df: DataFrame, path: str, files: int | None = None, mode: str = "errorifexists") -> None:
    """Write Parquet; an existing target is an error unless ``mode`` says otherwise. ``files`` coalesces only when a file count is required."""
    if files is not None:
        df = df.coalesce(files)
    df.write.mode(mode).parquet(path)


def store_by(df: DataFrame, column: str, path: str) -> DataFrame:
    """Write ``df`` to the new folder ``path``, with a subfolder for each value of ``column``, and read it back.

    A filter on ``column`` then reads only the subfolders it needs, so several results cost one pass over ``df``.
    """
    df.write.partitionBy(column).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
