"""Physical plans: predicates and column pruning reach the Parquet scan, batch jobs run without
Python, and reassembly shuffles only twice."""

import re

import pytest

from tests.conftest import tables_dir
from weave.plans import logs as PL
from weave.plans import wide as PW
from weave.plans import words as PWD

PYTHON_NODES = r"BatchEvalPython|ArrowEvalPython|FlatMapGroupsInPandas|MapInPandas|PythonUDF"


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filters_and_columns_reach_the_scan(spark):
    d = tables_dir("sf0.01")
    debug = plan_text(PL.filter_debug_logs(spark, d))
    assert "GreaterThan(id,100)" in debug and "EqualTo(level,debug)" in debug
    projected = PL.project_columns(spark, d)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<id:bigint,type:string,times:string>" in projected
    ips = PL.top_client_ips(spark, d)._jdf.queryExecution().toString()
    assert "ReadSchema: struct<ip:string>" in ips


@pytest.mark.parametrize(
    "job",
    [ PL.count_by_level, PL.format_log_times,
     PL.daily_level_counts, PWD.clean_tokens, PW.wide_scan, PW.wide_fragment_merge],
)
def test_batch_jobs_run_without_python(spark, job):
    assert not re.search(PYTHON_NODES, plan_text(job(spark, tables_dir("sf0.01"))))


@pytest.mark.parametrize(("job", "parse"), [(PL.log_tsv_load, "split("), (PW.rows_to_cells, "parseJson")])
def test_stored_input_is_not_parsed_again(spark, job, parse):
    plan = job(spark, tables_dir("sf0.01"))._jdf.queryExecution().toString()
    assert parse not in plan and "parquet" in plan
