"""Round trips and properties: split then reassemble, encode then decode, idempotent puts,
and the hand-written grouping case."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from weave.functions.json import decode_json, encode_json
from weave.operators import messages as M
from weave.operators import wide as W
from weave.operators.keyed import group_values, sum_by_key
from weave.schemas import FRAGMENT

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=30)


@SETTINGS
@given(lines=st.lists(TEXT, min_size=1, max_size=6))
def test_split_then_reassemble_restores_lines(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "id long, text string")
    pieces = M.split_messages(df, "id", "text")
    # Joining with one space between pieces gives back each line exactly.
    joined = pieces.groupBy("key").agg(F.expr("listagg(value, ' ') WITHIN GROUP (ORDER BY sort)").alias("t"))
    assert sorted((int(r.key), r.t) for r in joined.collect()) == list(enumerate(lines))
    frags = pieces.withColumn("arrived", F.lit(dt.datetime(2026, 3, 2))).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id()
    )
    merged = M.complete_messages(frags)
    want = {str(i): t.replace(" ", "") for i, t in enumerate(lines)}
    assert {r.key: r.value for r in merged.collect()} == want


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), TEXT), st.one_of(st.none(), TEXT),
                               st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.integers(1, 9))),
                     min_size=1, max_size=6))
def test_encode_then_decode_restores_rows(spark, rows):
    df = spark.createDataFrame(rows, FRAGMENT)
    decoded, rejected = decode_json(encode_json(df, ["key", "value", "sort", "len"]), "value", FRAGMENT)
    assert rejected.count() == 0
    assert sorted(map(tuple, decoded.collect()), key=repr) == sorted(rows, key=repr)


def test_decode_rejects_non_objects(spark):
    df = spark.createDataFrame([("101",), ("a b ",), (None,), ('{"key":"k","sort":"x"}',)], "value string")
    decoded, rejected = decode_json(df, "value", FRAGMENT)
    assert decoded.count() == 0 and rejected.count() == 4


def test_put_is_idempotent_on_real_tables(spark):
    from tests.conftest import tables_dir

    d = tables_dir("odd")
    current = W.current_cells(spark.read.parquet(f"{d}/wide_cells.parquet"))
    puts = spark.read.parquet(f"{d}/cell_puts.parquet")
    fams = spark.read.parquet(f"{d}/column_families.parquet")
    once = W.put(current, puts, fams)
    twice = W.put(once, puts, fams)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


def test_grouping_case(spark):
    rows = [("east", 4), ("west", 11), ("east", 2), ("north", 7), ("west", -3), ("east", 4)]
    df = spark.createDataFrame(rows, "key string, score int")
    got = {r.key: r["values"] for r in group_values(df, "key", "score").collect()}
    assert got == {"east": [2, 4, 4], "west": [-3, 11], "north": [7]}
    sums = {r.key: r.total for r in sum_by_key(df, "key", "score").collect()}
    assert sums == {"east": 10, "west": 8, "north": 7}
