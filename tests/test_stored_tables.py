"""Jobs that change named tables, page by number or publish to topics: reference SQL, repeated runs and interruptions."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.oracle import assert_same, duck, duck_rows, spark_rows
from weave.plans import changes as PC
from weave.plans import documents as PD
from weave.plans import logs as PL
from weave.plans import wide as PW
from weave.sources.sinks import write_through
from weave.sources.stored import append_rows, batches, read_stored, replace_rows

JOBS = [
    (PL.log_export_paged_publish, PL.LOG_EXPORT_PAGED_PUBLISH_SQL), (PL.log_store_merge, PL.LOG_STORE_MERGE_SQL),
    (PD.trade_append_daily, PD.TRADE_APPEND_DAILY_SQL), (PC.person_collection_rebuild, PC.PERSON_COLLECTION_REBUILD_SQL),
    (PW.wide_test_load, PW.WIDE_TEST_LOAD_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize(("job", "sql"), JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_matches_reference_sql(spark, scale, job, sql):
    assert_same(job(spark, tables_dir(scale)), duck(tables_dir(scale)), sql)


@pytest.mark.parametrize("job", [PL.log_store_merge, PC.person_collection_rebuild, PW.wide_test_load, PD.trade_index_bulk])
def test_running_again_changes_nothing(spark, scratch, job):
    d = tables_dir("odd")
    first = spark_rows(job(spark, d, target=f"{scratch}/table"))
    assert spark_rows(job(spark, d, target=f"{scratch}/table")) == first


def test_put_then_delete_take_effect(spark, scratch):
    d = tables_dir("odd")
    PW.wide_put(spark, d, target=scratch)
    PW.wide_delete(spark, d, target=scratch)
    PW.wide_test_load(spark, d, target=scratch)
    cells = read_stored(spark, scratch)
    gone = duck_rows(duck(d), "SELECT DISTINCT tbl, rowkey FROM row_requests WHERE op = 'delete'")
    assert gone and not set(gone) & {(r.tbl, r.rowkey) for r in cells.select("tbl", "rowkey").distinct().collect()}
    left = duck_rows(duck(d), PW.WIDE_PUT_SQL + " ")
    written = Counter({r: n for r, n in left.items() if r[:2] not in gone})
    assert written - spark_rows(cells.filter("NOT (tbl = 'test' AND rowkey LIKE 'row-%')")) == Counter(
        {r: n for r, n in written.items() if r[0] == "test" and r[1].startswith("row-")})


def test_trade_changes_take_effect(spark, scratch):
    d = tables_dir("odd")
    PD.trade_index_bulk(spark, d, target=scratch)
    PD.trade_update(spark, d, target=scratch)
    removed = sum(r.removed for r in PD.trade_delete(spark, d, target=scratch).collect())
    assert removed and read_stored(spark, scratch).count() == duck(d).sql("SELECT count(*) FROM trades").fetchall()[0][0] - removed
    assert_same(read_stored(spark, scratch).select("_id", *PD.TRADE_FIELDS), duck(d), PD.TRADE_APPLY_OPS_SQL)


def files(folder):
    return {os.path.join(at, n): os.stat(os.path.join(at, n)).st_mtime_ns for at, _, names in os.walk(folder) for n in names}


def test_append_leaves_earlier_files_alone(spark, scratch):
    assert append_rows(spark.range(5), scratch, "one")
    before = files(f"{scratch}/data")
    assert append_rows(spark.range(5, 9), scratch, "two") and not append_rows(spark.range(99), scratch, "two")
    after = files(f"{scratch}/data")
    assert before.items() <= after.items() and read_stored(spark, scratch).count() == 9
    # An append that stopped halfway is no part of the table, nor is a list that was cut off.
    spark.range(3).write.parquet(f"{scratch}/data/three")
    os.remove(f"{scratch}/data/three/_SUCCESS")
    os.makedirs(f"{scratch}/versions/000000000002")
    assert read_stored(spark, scratch).count() == 9
    assert append_rows(spark.range(3), scratch, "three") and read_stored(spark, scratch).count() == 12
    assert replace_rows(read_stored(spark, scratch).filter("id < 2"), scratch).count() == 4


def test_days_are_appended_once(spark, scratch):
    d = tables_dir("odd")
    want = spark_rows(PD.trade_append_daily(spark, d, target=scratch))
    before = files(scratch)
    assert spark_rows(PD.trade_append_daily(spark, d, target=scratch)) == want and files(scratch) == before


def test_exports_replace_their_target(spark, scratch):
    d, n = tables_dir("odd"), 7
    PL.log_export_jsonl(spark, d, target=f"{scratch}/out")
    page = [r.line for r in PL.log_export_tsv(spark, d, 5, n, f"{scratch}/out", f"{scratch}/numbers").orderBy("row").collect()]
    again = PL.log_export_tsv(spark, d, 5 + n, n, f"{scratch}/out", f"{scratch}/numbers")
    (data,) = batches(spark, f"{scratch}/out").values()
    text = "".join(open(f, newline="").read() for f in sorted(files(f"{scratch}/out/data/{data}")) if f.endswith(".txt"))
    assert text == "".join(f"{r.line}\r\n" for r in again.orderBy("row").collect())
    everything = duck(d).sql(PL.LOG_EXPORT_TSV_SQL + " ORDER BY row").fetchall()
    ids = [r[1].split("\t")[0] for r in everything[5 : 5 + n]]
    assert [line.split("\t")[0] for line in page] == ids


def test_sinks_are_opened_once_and_closed_after_errors(spark, scratch):
    class NotingSink:
        """Writes down when it is opened and closed, and fails at a given number."""

        def __init__(self, folder, fail_at=None):
            self.folder, self.fail_at = folder, fail_at

        def note(self, what):
            os.makedirs(f"{self.folder}/{what}-{os.urandom(8).hex()}")

        def __enter__(self):
            self.note("open")
            return self

        def __exit__(self, *error):
            self.note("failed" if error[0] else "closed")

        def write(self, frame):
            if self.fail_at in set(frame["id"]):
                raise ValueError("made-up sink error")
            return frame

    os.makedirs(f"{scratch}/good"), os.makedirs(f"{scratch}/bad")
    records = spark.range(40, numPartitions=4)
    assert write_through(records, lambda: NotingSink(f"{scratch}/good"), "id long").count() == 40
    assert Counter(n.split("-")[0] for n in os.listdir(f"{scratch}/good")) == {"open": 4, "closed": 4}
    with pytest.raises(Exception, match="made-up sink error"):
        write_through(records, lambda: NotingSink(f"{scratch}/bad", 15), "id long").collect()
    noted = Counter(n.split("-")[0] for n in os.listdir(f"{scratch}/bad"))
    assert noted["failed"] >= 1 and noted["open"] >= noted["failed"]
