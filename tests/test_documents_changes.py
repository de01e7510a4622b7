"""Document and change-event jobs against their reference SQL, plus hand-written cases."""

import pytest

from tests.conftest import tables_dir
from tests.oracle import assert_same, duck
from weave.operators import changes as C
from weave.operators import documents as D
from weave.plans import changes as PC
from weave.plans import documents as PD
from weave.plans import wide as PW

CASES = [
    (PD, "trade_index_bulk", PD.TRADE_INDEX_BULK_SQL),
    (PD, "trade_search", PD.TRADE_SEARCH_SQL),
    (PD, "trade_update", PD.TRADE_UPDATE_SQL),
    (PD, "trade_delete", PD.TRADE_DELETE_SQL),
    (PD, "trade_apply_ops", PD.TRADE_APPLY_OPS_SQL),
    (PC, "read_changes", PC.READ_CHANGES_SQL),
    (PC, "change_payload", PC.CHANGE_PAYLOAD_SQL),
    (PC, "changes_to_records", PC.CHANGES_TO_RECORDS_SQL),
    (PC, "person_current", PC.PERSON_CURRENT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("mod,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, scale, mod, name, sql):
    d = tables_dir(scale)
    assert_same(getattr(mod, name)(spark, d), duck(d), sql)


def test_index_twice_adds_nothing_and_copies_get_distinct_ids(spark):
    rows = spark.createDataFrame([("t1", "A", 1), ("t1", "A", 1), ("t1", None, 2)], "tradeId string, tradeType string, tradeTime long")
    docs = D.index_documents(rows, "trade", ["tradeId", "tradeType", "tradeTime"])
    ids = [r._id for r in docs.collect()]
    assert len(ids) == 3 == len(set(ids))
    assert D.new_documents(docs, docs).count() == 0


def test_search_caps_hits(spark):
    rows = spark.createDataFrame([(f"t{i}", "B", i) for i in range(250)], "tradeId string, tradeType string, tradeTime long")
    docs = D.index_documents(rows, "trade", ["tradeId", "tradeType", "tradeTime"])
    assert D.search(docs, "tradeType", "b").count() == 200


def test_event_with_only_name(spark):
    import datetime as dt

    # A made-up change event naming a made-up person.
    ev = spark.createDataFrame(
        [(1, "people", "r1", 0, "info", "name", "Ann", dt.datetime(2026, 3, 2))],
        "seq long, tbl string, rowkey string, pos int, family string, qualifier string, value string, change_ts timestamp",
    )
    r = C.to_records(ev).first()
    assert (r.rowId, r.name, r.age, r.email, r.payload) == ("r1", "Ann", 0, None, None)


@pytest.mark.parametrize("job", [PC.person_current, PW.wide_apply_changes])
def test_merge_resumes_after_the_last_event(spark, scratch, job):
    source = tables_dir("odd")
    changes = spark.read.parquet(f"{source}/row_changes.parquet")
    middle = changes.approxQuantile("seq", [0.5], 0.0)[0]
    for part, rows in (("early", changes.filter(f"seq <= {middle}")), ("all", changes), ("late", changes.filter(f"seq > {middle}"))):
        rows.write.parquet(f"{scratch}/{part}/row_changes.parquet")
        for table in ("column_families", "wide_cells"):
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{scratch}/{part}/{table}.parquet")
    key = lambda df: sorted(map(repr, df.collect()))
    job(spark, f"{scratch}/early", target=f"{scratch}/kept")
    merged = key(job(spark, f"{scratch}/late", target=f"{scratch}/kept"))
    assert merged == key(job(spark, f"{scratch}/all"))
    # Without newer events the table stays as it is.
    assert key(job(spark, f"{scratch}/early", target=f"{scratch}/kept")) == merged
