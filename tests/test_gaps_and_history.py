"""Missing fragments, client sessions and person histories: reference SQL and the cases at their edges."""

import datetime as dt

import pytest

from tests.conftest import tables_dir
from tests.oracle import  spark_rows
from weave.operators import changes as C
from weave.operators import messages as M
from weave.operators import sessions as S
from weave.plans import changes as PC


def test_runs_of_missing_positions_are_not_listed_one_by_one(spark):
    # Made-up fragments: a message of two billion with one fragment, a gap inside, and positions beyond the length.
    rows = [("huge", "x", 5, 2_000_000_000), ("gap", "a", 0, 5), ("gap", "e", 4, 5), ("long", "a", 0, 1), ("long", "b", 7, 9), ("last", "a", 0, 2)]
    fragments = spark.createDataFrame([(*r, 0, i, dt.datetime(2026, 3, 2)) for i, r in enumerate(rows * 2)],
                                      "key string, value string, sort int, len int, partition int, offset long, arrived timestamp")
    got = sorted(tuple(r) for r in M.missing_runs(fragments).collect())
    assert got == [
        ("gap", 1, 3, 5), ("huge", 0, 4, 2_000_000_000), ("huge", 6, 1_999_999_999, 2_000_000_000), ("last", 1, 1, 2),
    ]


def test_silence_of_exactly_the_gap_continues_a_session(spark):
    # Made-up requests around midnight: 30:00 apart, then 30:01.
    times = ["2026-03-02 23:40:00", "2026-03-03 00:10:00", "2026-03-03 00:40:01", "2026-03-03 00:40:01", "2026-03-03 25:00:00", None]
    logs = spark.createDataFrame([(i, "custom", "error", "-", "u", t) for i, t in enumerate(times)] * 2,
                                 "id long, type string, level string, ip string, url string, times string")
    got = sorted(tuple(r)[1:] for r in S.client_sessions(S.client_requests(logs)).collect())
    day = dt.datetime(2026, 3, 3)
    assert got == [
        (day - dt.timedelta(minutes=20), day + dt.timedelta(minutes=10), 2, 2),
        (day + dt.timedelta(minutes=40, seconds=1), day + dt.timedelta(minutes=40, seconds=1), 2, 2),
    ]


@pytest.fixture(scope="module")
def odd_logs(spark):
    # Made-up requests: copies, ids that come again with another page, level, client or time, missing values, and times on both sides of a stretch's end.
    times = ["23:54:59", "23:55:00", "23:59:59", "23:59:59", "24:00:00", "23:05:00", "23:05:10", "23:05:21", "00:00:00"]
    rows = [(i, "t", ["error", "info", None][i % 3], ip, f"u{i}", f"2026-03-02 {t}") for ip in ("a", "A", "") for i, t in enumerate(times)]
    odd = [
        (1, "t", "error", "a", None, "2026-03-02 23:54:59"), (1, "t", "error", "a", "v", "2026-03-02 23:54:59"), (1, "t", "info", "a", "v", "2026-03-02 23:54:59"),
        (None, "t", "error", "a", "v", "2026-03-02 23:54:59"), (2, "t", "error", None, "v", "2026-03-02 23:54:59"), (3, "t", "error", "a", "v", None),
        (4, "t", "error", "b", "v", "0001-01-01 00:00:00"), (4, "u", "error", "b", "v", "0001-01-01 00:00:00"), (5, "t", "error", "b", "v", "9999-12-31 23:59:59"),
    ]
    return spark.createDataFrame(rows * 2 + odd * 3, "id long, type string, level string, ip string, url string, times string").repartition(5)


@pytest.mark.parametrize("gap", [0, 10, 299, 300, 1800, 86400])
def test_sessions_hold_whatever_the_gap(odd_logs, gap):
    requests = {}
    for _, ip, _, level, at in {(r.id, r.ip, r.url, r.level, r.times) for r in odd_logs.collect() if r.ip is not None and r.times and " 24:" not in r.times}:
        requests.setdefault(ip, []).append((dt.datetime.fromisoformat(at), level == "error"))
    want = []
    for ip, seen in requests.items():
        last = None
        for at, error in sorted(seen):
            if last is None or (at - last).total_seconds() > gap:
                want.append([ip, at, at, 0, 0])
            want[-1][2:] = [at, want[-1][3] + 1, want[-1][4] + error]
            last = at
    assert sorted(map(list, S.client_sessions(S.client_requests(odd_logs), gap).collect())) == sorted(want)


def test_requests_are_shuffled_once_and_without_their_pages(odd_logs):
    plan = S.client_sessions(S.client_requests(odd_logs))._jdf.queryExecution().executedPlan().toString()
    deals = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert [line.split("hashpartitioning(")[1].count("#") for line in deals] == [1, 2]  # parts by client, requests by client and stretch
    window = next(line for line in plan.splitlines() if "Sort [" in line and "_page" in line)
    assert "url#" not in window


@pytest.fixture(scope="module")
def families(spark):
    return spark.createDataFrame([("people", "info", True, 3)], "tbl string, family string, replicated boolean, max_versions int")


@pytest.mark.parametrize("stretch", [1, 2, 3, 100])
def test_states_hold_from_change_to_change(spark, families, stretch):
    # Made-up events: name set, set again to the same, cleared, set to the same value; age set and cleared in one event.
    events = [(1, 0, "name", "Ann"), (2, 0, "name", "Ann"), (3, 0, "name", None), (4, 0, "age", "4"), (4, 1, "age", None), (5, 0, "name", "Ann"), (6, 0, "email", "")]
    changes = spark.createDataFrame([(s, "people", "r", p, "info", q, v, dt.datetime(2026, 3, 2)) for s, p, q, v in events * 2],
                                    "seq long, tbl string, rowkey string, pos int, family string, qualifier string, value string, change_ts timestamp")
    got = sorted(tuple(r) for r in C.person_history(changes, families, stretch).collect())
    assert got == [("r", 1, 3, "Ann", None, None, None), ("r", 5, 6, "Ann", None, None, None), ("r", 6, None, "Ann", None, "", None)]


def test_states_that_still_hold_are_the_current_records(spark):
    d = tables_dir("sf0.01")
    now = PC.person_history(spark, d).filter("to_seq IS NULL").drop("from_seq", "to_seq")
    assert spark_rows(now) == spark_rows(PC.person_current(spark, d).drop("last_seq"))
