"""Log jobs against their reference SQL, at sf0.01 and on the odd tables."""

import pytest

from tests.conftest import tables_dir
from tests.oracle import duck
from weave.plans import logs as P


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_ips_within_bounds(spark, scale):
    d = tables_dir(scale)
    got = {r["level"]: (r["rows"], r["ips_est"]) for r in P.approx_distinct_ips(spark, d).collect()}
    exact = duck(d).sql(
        "SELECT level, count(*), count(DISTINCT ip) FROM weblogs GROUP BY level"
    ).fetchall()
    assert len(got) == len(exact)
    for level, rows, distinct in exact:
        n, est = got[level]
        assert n == rows
        if distinct < 100:
            assert est == distinct
        else:
            assert abs(est - distinct) <= 0.05 * distinct


def test_describe_logs(spark):
    rows = P.describe_logs(spark, tables_dir("sf0.01")).collect()
    assert [(r.position, r.col_name, r.data_type) for r in rows] == [
        (1, "id", "bigint"), (2, "type", "string"), (3, "level", "string"),
        (4, "ip", "string"), (5, "url", "string"), (6, "times", "string"),
    ]
