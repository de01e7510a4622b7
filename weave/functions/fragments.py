"""Decoding fragment records: JSON text to typed fragments, with a reason for every reject.

The JSON is parsed once into a VARIANT, so the type of each field can be checked exactly
(a quoted ``"3"`` is a string, ``3`` an integer) without a Python round trip. The parser ignores what
follows the first value, so the text is parsed as the first element of an array that must end right
after it. An object that names one field twice has no single meaning and counts as ``not_json``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("key", "value", "sort", "len")
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
INT_MIN, INT_MAX = -(2**31), 2**31 - 1


def classify_records(records: DataFrame) -> DataFrame:
    """Topic records with a ``reason`` column and the decoded fragment fields.

    ``reason`` is null for a valid fragment, else the first of ``not_json``, ``missing_field``,
    ``bad_type`` or ``out_of_range`` that applies. The JSON text is parsed once per record and each
    field is extracted once, in separate projections, so no parse is repeated per check.
    """
    parsed = records.select(
        "topic", "partition", "offset", "arrived", F.col("value").alias("raw"), F.try_parse_json(F.concat(F.lit("["), "value", F.lit(",7]"))).alias("_a")
    )
    whole = (F.try_variant_get("_a", "$[1]", "int") == 7) & F.variant_get("_a", "$[2]", "variant").isNull()
    parsed = parsed.select("*", F.when(whole, F.variant_get("_a", "$[0]", "variant")).alias("_j")).drop("_a")
    fields = parsed.select(
        "*",
        F.schema_of_variant("_j").alias("_kind"),
        *[F.variant_get("_j", f"$.{name}", "variant").alias(f"_v_{name}") for name in FIELDS],
    )
    typed = fields.select(
        "topic", "partition", "offset", "arrived", "raw", "_j", "_kind",
        *[(F.col(f"_v_{n}").isNull() | F.is_variant_null(f"_v_{n}")).alias(f"_miss_{n}") for n in FIELDS],
        *[F.schema_of_variant(f"_v_{n}").alias(f"_t_{n}") for n in FIELDS],
        F.try_variant_get("_v_key", "$", "string").alias("f_key"),
        F.try_variant_get("_v_value", "$", "string").alias("f_value"),
        F.try_variant_get("_v_sort", "$", "bigint").alias("_sort"),
        F.try_variant_get("_v_len", "$", "bigint").alias("_len"),
    )

    def is_int(name: str) -> Column:
        return F.col(f"_t_{name}").isin(*INTEGER_TYPES) & F.col(f"_{name}").between(INT_MIN, INT_MAX)

    missing = F.col("_miss_key") | F.col("_miss_value") | F.col("_miss_sort") | F.col("_miss_len")
    well_typed = (F.col("_t_key") == "STRING") & (F.col("_t_value") == "STRING") & is_int("sort") & is_int("len")
    reason = (
        F.when(F.col("raw").isNull() | F.col("_j").isNull() | ~F.col("_kind").startswith("OBJECT"), "not_json")
        .when(missing, "missing_field")
        .when(~well_typed, "bad_type")
        .when((F.col("_sort") < 0) | (F.col("_sort") >= F.col("_len")), "out_of_range")
    )
    # The decoded fields leave through a one-row generator: a filter on ``reason`` then stays above
    # it instead of being pushed beneath the parse, where it would repeat the parse per check.
    decoded = F.struct(
        reason.alias("reason"),
        F.col("f_key").alias("f_key"),
        F.col("f_value").alias("f_value"),
        F.col("_sort").try_cast("int").alias("f_sort"),
        F.col("_len").try_cast("int").alias("f_len"),
    )
    return typed.select("topic", "partition", "offset", "arrived", "raw", F.inline(F.array(decoded)))
