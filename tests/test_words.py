"""Word jobs: hand-written split and clean cases, reference SQL, and sketch error bounds."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from tests.oracle import assert_same, duck
from weave.functions.tokens import clean_token, split_tokens
from weave.operators import words as W
from weave.plans import words as P

SPLIT_CASES = [
    ("a b ", ["a", "b"]),
    (" a  b", ["", "a", "", "b"]),
    ("", [""]),
    ("  ", []),
    ("Hi , hi, --", ["Hi", ",", "hi,", "--"]),
    ("\ta b\tc", ["\ta", "b\tc"]),
    ("a\r", ["a\r"]),
]
CLEAN_CASES = [("Hi , hi, --", ["Hi", "", "hi,", "--"]), ("\ta b\tc", ["a", "b\tc"]), (' " ', ["", ""])]


def test_split_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in SPLIT_CASES], "v string")
    got = [r[0] for r in df.select(split_tokens(F.col("v"))).collect()]
    assert got == [want for _, want in SPLIT_CASES]


def test_clean_rules(spark):
    df = spark.createDataFrame([(t,) for t, _ in CLEAN_CASES], "v string")
    got = [r[0] for r in df.select(F.transform(split_tokens(F.col("v")), clean_token)).collect()]
    assert got == [want for _, want in CLEAN_CASES]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", [("tokenize_lines", P.TOKENIZE_LINES_SQL), ("clean_tokens", P.CLEAN_TOKENS_SQL)])
def test_matches_reference_sql(spark, scale, name, sql):
    d = tables_dir(scale)
    assert_same(getattr(P, name)(spark, d), duck(d), sql)


def test_word_count_file_reads_text(spark, scratch):
    d = tables_dir("odd")
    lines = spark.read.parquet(f"{d}/word_lines.parquet").filter("value IS NOT NULL").select("value")
    lines.write.option("lineSep", "\n").text(f"{scratch}/corpus")
    delivered = []
    got = W.word_count_file(spark, f"{scratch}/corpus")
    assert_same(got, duck(d), P.WORD_COUNT_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_words_error_bounds(spark, scale):
    d = tables_dir(scale)
    exact = dict(duck(d).sql(P.WORD_COUNT_SQL).fetchall())
    n = sum(exact.values())
    got = {r.word: r.count_est for r in P.approx_top_words(spark, d).collect()}
    assert len(got) <= 100
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.001 * n
    kth = sorted(exact.values(), reverse=True)[99]
    for w, c in exact.items():
        if c > kth + 0.002 * n:
            assert w in got


def test_top_words_small_summary_still_bounded(spark):
    # Made-up skewed tokens: one word takes a third of all tokens.
    rows = [("hot",)] * 3000 + [(f"w{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "value string").repartition(4)
    got = {r.word: r.count_est for r in W.top_words(df, k=5, counters=50).collect()}
    assert "hot" in got and abs(got["hot"] - 3000) <= 9000 / 51

LINE = st.text(alphabet=st.sampled_from([" ", " ", "\t", "\r", "a", "B", "é", "中", ".", ",", "-", '"', "?", "x", "\x01"]), max_size=12)


def split_rule(line: str) -> list[str]:
    if line and set(line) == {" "}:
        return []
    return line.rstrip(" ").split(" ")


def clean_rule(token: str) -> str:
    t = token.strip("".join(chr(i) for i in range(0x21)))
    return "" if t in {".", '"', ",", "?", "-"} else t


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=st.lists(LINE, min_size=1, max_size=40))
def test_split_and_clean_follow_the_rules(spark, lines):
    df = spark.createDataFrame([(t,) for t in lines], "v string")
    got = df.select(split_tokens(F.col("v")).alias("t"), F.transform(split_tokens(F.col("v")), clean_token).alias("c")).collect()
    assert [r.t for r in got] == [split_rule(t) for t in lines]
    assert [r.c for r in got] == [[clean_rule(x) for x in split_rule(t)] for t in lines]
