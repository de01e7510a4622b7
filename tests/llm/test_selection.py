"""Importance resampling, the vocabulary audit and shingle groups, against plain versions and reference SQL."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.conftest import tables_dir
from weave.llm import divergence, queries, setsketch
from weave.llm.divergence import source_divergence
from weave.llm.importance import cutoff_score, draw_documents, importance_ranks
from weave.llm.setsketch import drop_near_duplicates, near_duplicates

# Made-up rows: null and empty texts, a repeated row, a null id, very long texts and names that the operators use too.
ODD = [
    (1, None, None, None), (2, "", "en", "a"), (3, "one two", "en", "a"), (3, "one two", "en", "a"), (4, "ONE two", "en", None),
    (None, "x y z", "de", "b"), (5, "the cat sat on the mat " * 3000, "en", "b"), (6, "w" * 70_000, "en", "c"), (7, "é\0\n\n  ß", "de", "b"),
]


@pytest.fixture(scope="module")
def odd(spark):
    rows = spark.createDataFrame(ODD, "doc_id bigint, text string, lang string, source string")
    return rows.withColumns({c: F.lit(0) for c in ("rank", "score", "node", "root", "term", "drawn", "gone", "id", "bucket", "size")})


def plain_ranks(docs, target, percent, min_words):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    bucket = lambda w: zlib.crc32(w.encode()) % 10_000
    found = Counter(bucket(w) for _, t in docs for w in words(t))
    wanted = Counter(bucket(w) for t in target for w in words(t))
    s_all, t_all = found.total(), wanted.total()
    out, pool = {}, []
    for i, t in docs:
        ws = words(t)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((found[b] + 1) * (t_all + 10_000)))) for b in map(bucket, ws)]
        weight = sum(gains) // len(ws) if ws else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[i] = [len(ws), weight, score, None]
        if len(ws) >= min_words:
            pool.append((-score, i))
    for rank, (_, i) in enumerate(sorted(pool)[: percent * len(pool) // 100], 1):
        out[i][3] = rank
    return {(i, *v) for i, v in out.items()}


@pytest.mark.parametrize(("percent", "min_words"), [(10, 20), (100, 1), (0, 1)])
def test_ranks_equal_a_plain_version(spark, percent, min_words):
    docs, bench = (spark.read.parquet(f"{tables_dir('sf0.001')}/{t}.parquet") for t in ("documents", "benchmark"))
    got = {tuple(r) for r in importance_ranks(docs, bench, percent, min_words).collect()}
    want = plain_ranks([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in bench.collect()], percent, min_words)
    assert got == want


def test_cutoff_is_bracketed_among_ties(spark):
    scores = spark.range(5000).select((F.col("id") % 3).alias("score"))
    for draw in (1, 1666, 1667, 4999, 5000):
        low, high, above = cutoff_score(scores, "score", draw, 5000, accuracy=10)
        values = sorted((i % 3 for i in range(5000)), reverse=True)
        assert low <= values[draw - 1] <= high and above == sum(v > high for v in values)


def test_odd_rows_are_ranked(spark, odd):
    ranks = importance_ranks(odd, odd.limit(0), percent=100, min_words=0).collect()
    assert sorted(r["rank"] for r in ranks) == list(range(1, len(ODD) + 1))
    assert {r.weight for r in ranks if r.n_features == 0} == {0}
    assert importance_ranks(odd.limit(0), odd).count() == 0
    drawn = draw_documents(odd, odd, percent=100, min_words=2)
    assert drawn.columns == odd.columns and {r.doc_id for r in drawn.collect()} == {3, 4, 5, 7}


def test_runs_of_words_are_features(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id int, text string")
    assert importance_ranks(docs, docs, runs=2).first()["n_features"] == 5


def sql_rows(documents):
    con = duckdb.connect()
    con.register("documents", documents)
    return Counter(con.sql(queries.VOCABULARY_DIVERGENCE_SQL).fetchall())


@pytest.mark.parametrize("held", [200_000, 50])
def test_vocabulary_divergence_equals_sql(spark, held, monkeypatch):
    monkeypatch.setattr(divergence, "MAX_HELD", held)
    tables = tables_dir("odd")
    got = Counter(map(tuple, queries.vocabulary_divergence(spark, tables).collect()))
    assert got == sql_rows(duckdb.read_parquet(f"{tables}/documents.parquet").arrow())


def test_long_and_missing_terms_in_the_audit(spark, odd):
    docs = odd.unionByName(odd).unionByName(odd)
    got = Counter(map(tuple, source_divergence(docs).collect()))
    assert got == sql_rows(docs.select("lang", "source", "text").toArrow())
    assert "w" * 70_000 in {r[3] for r in got}
    assert source_divergence(odd.limit(0)).count() == 0


def plain_groups(texts):
    sets = {}
    for i, text in texts.items():
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in texts}
    for i in sorted(sets):
        for j in sorted(sets):
            if j < i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((root[i], root[j]))
                root = {k: a if v == b else v for k, v in root.items()}
    return {(i, len(sets[i]), root[i], root[i] == i) for i in sets}


def test_shingle_groups_equal_all_pairs(spark):
    # Made-up texts: chains of copies that drift apart word by word, so that groups hold pairs without a link.
    rng, texts = random.Random(3), {}
    for chain in range(12):
        words = [f"w{rng.randrange(400)}" for _ in range(rng.choice([3, 5, 30, 60, 200]))]
        for _ in range(25):
            texts[len(texts)] = " ".join(words)
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == plain_groups(texts)


def test_edited_copies_are_not_compared_in_all_pairs(spark, monkeypatch):
    # Made-up texts: one text and 300 copies of it, each with up to seven words of its own, so that most pairs have no link.
    rng, base = random.Random(5), [f"w{k}" for k in range(150)]
    texts = {0: " ".join(base)}
    for i in range(1, 301):
        words = list(base)
        for at in rng.sample(range(150), i % 8):
            words[at] = f"own{i}-{at}"
        texts[i] = " ".join(words)
    compared, likely_links = [], setsketch.likely_links

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return likely_links(pairs, *rest)

    monkeypatch.setattr(setsketch, "likely_links", counted)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {tuple(r) for r in near_duplicates(docs).collect()} == plain_groups(texts)
    assert sum(compared) < 20 * len(texts)


def test_shingle_groups_of_odd_rows(spark, odd):
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd).collect())
    assert got == [
        (0, 1, None, True), (1, 0, 1, True), (2, 0, 2, True), (3, 1, 3, True), (3, 1, 3, True), (4, 1, 3, False), (5, 6, 5, True),
        (6, 1, 6, True), (7, 1, 7, True),
    ]
    assert near_duplicates(odd.limit(0)).count() == 0
    left = drop_near_duplicates(odd)
    assert left.columns == odd.columns and left.count() == len(ODD) - 1
