"""Wide-column jobs against their reference SQL, and hand-written put/get/delete cases."""

import datetime as dt

import pytest
from weave.operators import wide as W


def _cells(spark, rows):
    return spark.createDataFrame(rows, "tbl string, rowkey string, family string, qualifier string, value string, version bigint")


FAMILIES = [("t", "info", True, 1)]


def test_put_keeps_other_cells_and_drops_undeclared(spark):
    current = W.current_cells(_cells(spark, [("t", "r", "info", "a", "1", 1), ("t", "r", "info", "c", "4", 1)]))
    ts = dt.datetime(2026, 3, 2)
    puts = spark.createDataFrame(
        [(1, "t", "r", "info", "a", "2", ts), (2, "t", "r", "other", "b", "3", ts)],
        "put_id long, tbl string, rowkey string, family string, qualifier string, value string, put_ts timestamp",
    )
    families = spark.createDataFrame(FAMILIES, "tbl string, family string, replicated boolean, max_versions int")
    got = sorted(tuple(r) for r in W.put(current, puts, families).collect())
    assert got == [("t", "r", "info", "a", "2"), ("t", "r", "info", "c", "4")]
    counts = W.put_counts(puts, families).first()
    assert (counts.puts, counts.written, counts.undeclared, counts.null_value) == (2, 1, 1, 0)
    # Applying the same batch twice gives the same cells.
    again = sorted(tuple(r) for r in W.put(W.put(current, puts, families).withColumn("version", W.F.lit(0)), puts, families).collect())
    assert again == got


def test_scan_keeps_every_cell_of_a_wide_row(spark):
    rows = [("t", "r", "cf", f"q{i}", str(i), 1) for i in range(25)]
    out = W.scan(W.current_cells(_cells(spark, rows)), "t").first()
    assert len(out.families["cf"]) == 25


def test_get_unknown_key_gives_no_row(spark):
    current = W.current_cells(_cells(spark, [("t", "r", "cf", "a", "1", 1)]))
    keys = spark.createDataFrame([("t", "missing"), ("t", "r"), ("t", "r")], "tbl string, rowkey string")
    assert [r.rowkey for r in W.get_rows(current, keys).collect()] == ["r"]
