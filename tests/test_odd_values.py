"""Odd values in records and lines, each with its expected result. All rows are made up for the tests."""

import json
import os
import time

import pytest

from weave.functions.times import parse_datetime
from weave.functions.tokens import split_tokens
from weave.operators import logs as L
from weave.operators.changes import parse_age
from weave.operators.messages import decode_fragments
from weave.plans import documents, wide
from weave.schemas import TOPIC_RECORD
from tests.conftest import tables_dir

GOOD = '{"key":"k","value":"v","sort":0,"len":1}'


@pytest.mark.parametrize(
    ("value", "reason"),
    [
        (GOOD, None),
        (f" {GOOD} ", None),
        (GOOD.replace('"len":1', '"len":3000000000'), "bad_type"),
        (f"{GOOD} garbage", "not_json"),
        (f"{GOOD}{GOOD}", "not_json"),
        (f"{GOOD},{GOOD}", "not_json"),
        (f"{GOOD}],[7", "not_json"),
        (GOOD.replace("}", ',"x":1,"x":2}'), "not_json"),
        (f"[{GOOD}]", "not_json"),
        ("", "not_json"),
        (None, "not_json"),
    ],
)
def test_fragment_record(spark, value, reason):
    records = spark.createDataFrame([("t", 0, 1, None, value, None)], TOPIC_RECORD)
    fragments, rejects = decode_fragments(records)
    assert [r.reason for r in rejects.collect()] == ([reason] if reason else [])
    assert fragments.count() == (reason is None)


def one(spark, column, value):
    return spark.createDataFrame([(value,)], "v string").select(column("v").alias("r")).first().r


@pytest.mark.parametrize(
    ("value", "ok"),
    [("2026-03-02 10:00:59", True), ("2026-03-02 10:00:60", False), ("2026-03-02 10:00:00\n", False), ("2026-03-02 10:00:00\r", False)],
)
def test_times_have_no_line_end_and_real_seconds(spark, value, ok):
    from pyspark.sql import functions as F

    assert (one(spark, lambda c: parse_datetime(F.col(c)), value) is not None) == ok


def test_line_of_spaces_and_a_carriage_return_has_tokens(spark):
    from pyspark.sql import functions as F

    assert one(spark, lambda c: split_tokens(F.col(c)), "  \r") == ["", "", "\r"]
    assert one(spark, lambda c: split_tokens(F.col(c)), "  ") == []


def test_numbers_followed_by_a_line_end_are_no_numbers(spark):
    from pyspark.sql import functions as F

    assert one(spark, lambda c: parse_age(F.col(c)), "42\n") == 0
    assert one(spark, lambda c: parse_age(F.col(c)), " 42 ") == 42
    lines = spark.createDataFrame([("7\r\ta\tb\tc\td\te",), (" 7 \ta\tb\tc\td\te\r",)], "line string")
    assert [r.reason for r in L.parse_tsv_lines(lines).collect()] == ["bad_id", None]


def test_empty_address_counts_as_a_value(spark):
    logs = spark.createDataFrame([("a", ""), ("a", "1.1.1.1"), ("a", None)], "level string, ip string")
    assert L.approx_distinct_by(logs, "level", "ip").first().ips_est == 2


def test_each_row_reaches_the_action(spark, scratch):
    def note(row):
        with open(os.path.join(scratch, f"{hash(str(row))}"), "w") as file:
            file.write(str(row))

    rows = spark.createDataFrame([("1.1.1.1", "u"), (None, "w")], "ip string, url string")
    assert L.for_each_row(rows, "%s:%s", ["ip", "url"], note) == 2
    assert len(os.listdir(scratch)) == 2


def test_dropping_a_collection_removes_its_files_and_no_other_table(spark):
    spark.range(3).write.mode("overwrite").saveAsTable("trade_docs")
    row = documents.trade_collection_drop(spark, tables_dir("sf0.001")).first()
    assert row.documents_dropped > 0 and not row.exists_after
    assert spark.table("trade_docs").count() == 3
    warehouse = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:")
    assert row.collection not in os.listdir(warehouse)
    spark.sql("DROP TABLE trade_docs")


def test_existing_wide_table_reports_its_own_families(spark, scratch):
    from weave.operators.wide import create_table

    create_table(spark, "wide_own", [("f1", True, 2), ("f2", False, 1)], f"{scratch}/own")
    got = {tuple(r) for r in wide.wide_create(spark, tables_dir("sf0.001"), "own").collect()}
    assert got == {("own", "f1", True, 2), ("own", "f2", False, 1)}
    spark.sql("DROP TABLE wide_own")
