"""Running word counts and change capture resume from their checkpoints without losing or
repeating input."""

import datetime as dt
from weave.schemas import ROW_CHANGE, WORD_LINE
from weave.streaming import changes as SC
from weave.streaming import words as SW

T0 = dt.datetime(2026, 3, 2)


def _lines(spark, folder, i, rows):
    spark.createDataFrame(rows, WORD_LINE).coalesce(1).write.parquet(f"{folder}/source/slice_{i:04d}")


def test_word_count_resumes(spark, scratch):
    # Made-up lines, written in two deliveries with a stop in between.
    _lines(spark, scratch, 0, [(1, T0, "a b a"), (2, T0, " a  b"), (3, T0, None)])
    SW.run_word_count(spark, f"{scratch}/source/*/*.parquet", f"{scratch}/out").awaitTermination()
    _lines(spark, scratch, 1, [(4, T0 + dt.timedelta(seconds=40), "b c\r"), (5, T0 + dt.timedelta(seconds=41), "")])
    SW.run_word_count(spark, f"{scratch}/source/*/*.parquet", f"{scratch}/out").awaitTermination()
    got = {r.word: r["count"] for r in SW.latest_totals(spark, f"{scratch}/out").collect()}
    assert got == {"a": 3, "b": 3, "": 3, "c\r": 1}
    # The state after the first micro-batch holds only the first delivery's counts.
    first = {r.word: r["count"] for r in SW.word_snapshot(spark, f"{scratch}/out/checkpoint", 0).collect()}
    assert first == {"a": 3, "b": 2, "": 2}


def test_word_updates_per_window(spark, scratch):
    _lines(spark, scratch, 0, [(1, T0, "x y"), (2, T0 + dt.timedelta(seconds=25), "x"), (3, T0 + dt.timedelta(seconds=61), "y x")])
    SW.run_word_updates(spark, f"{scratch}/source/*/*.parquet", f"{scratch}/out").awaitTermination()
    got = sorted((r.batch_start, r.word, r["count"]) for r in SW.read_updates(spark, f"{scratch}/out").collect())
    w = [T0, T0 + dt.timedelta(seconds=20), T0 + dt.timedelta(seconds=60)]
    assert got == sorted([(w[0], "x", 1), (w[0], "y", 1), (w[1], "x", 2), (w[2], "x", 3), (w[2], "y", 2)])


def test_late_line_counts_in_later_windows_too(spark, scratch):
    _lines(spark, scratch, 0, [(1, T0 + dt.timedelta(seconds=25), "x"), (2, T0 + dt.timedelta(seconds=61), "x")])
    run = lambda: SW.run_word_updates(spark, f"{scratch}/source/*/*.parquet", f"{scratch}/out").awaitTermination()
    run()
    _lines(spark, scratch, 1, [(3, T0, "x x"), (4, T0 + dt.timedelta(seconds=26), "x")])  # both belong before the last window
    run()
    got = sorted((r.batch_start, r["count"]) for r in SW.read_updates(spark, f"{scratch}/out").collect())
    assert got == [(T0, 2), (T0 + dt.timedelta(seconds=20), 4), (T0 + dt.timedelta(seconds=60), 5)]


def _changes(spark, folder, i, rows):
    spark.createDataFrame(rows, ROW_CHANGE).coalesce(1).write.parquet(f"{folder}/source/slice_{i:04d}")


def test_change_sync_adds_each_event_once(spark, scratch):
    # Made-up change events for made-up people.
    families = spark.createDataFrame(
        [("people", "info", True, 3), ("people", "cf", False, 1)], "tbl string, family string, replicated boolean, max_versions int"
    )
    ev1 = [(1, "people", "r1", 0, "info", "name", "Ann", T0), (1, "people", "r1", 1, "info", "age", " 42", T0)]
    ev2 = [(2, "people", "r2", 0, "cf", "c1", "x", T0)]  # not replicated: no document
    _changes(spark, scratch, 0, ev1 + ev2)
    run = lambda: SC.run_change_sync(spark, f"{scratch}/source/*/*.parquet", families, f"{scratch}/out").awaitTermination()
    run()
    run()  # restart with nothing new
    _changes(spark, scratch, 1, ev1 + [(3, "people", "r1", 0, "info", "email", "a@x.example", T0)])  # ev1 redelivered
    run()
    docs = sorted(tuple(r) for r in SC.read_documents(spark, f"{scratch}/out").select("seq", "rowId", "name", "age", "email").collect())
    assert docs == [(1, "r1", "Ann", 42, None), (3, "r1", None, 0, "a@x.example")]
