"""JSON text to typed columns and back, with rejected records kept aside."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


def encode_json(df: DataFrame, cols: list[str], name: str = "value") -> DataFrame:
    """Each row's ``cols`` as one JSON object; null fields are written as JSON null."""
    return df.select(F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias(name))


def decode_json(df: DataFrame, column: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """``(decoded, rejected)``: rows whose ``column`` parses into ``schema``, and the others with
    their raw text. Unknown fields are ignored; a field of the wrong type rejects the record."""
    with_corrupt = StructType(list(schema.fields) + [StructField("_corrupt", StringType())])
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
    parsed = df.withColumn("_parsed", F.from_json(F.col(column), with_corrupt, options))
    ok = F.col(column).isNotNull() & F.col("_parsed").isNotNull() & F.col("_parsed._corrupt").isNull()
    decoded = parsed.filter(ok).select(*[c for c in df.columns if c != column], *[F.col(f"_parsed.{f.name}").alias(f.name) for f in schema.fields])
    rejected = parsed.filter(~ok).select(*df.columns)
    return decoded, rejected
