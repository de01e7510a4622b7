"""Corpus operators against brute force, round trips, reference SQL and held-out labels."""

import os
import random
import zlib

import duckdb
import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.conftest import tables_dir
from weave.llm import neighbours, packing, queries, simhash
from weave.llm.byte_bpe import PATTERN, BytePairEncoder, encode_documents, read_ranks
from weave.llm.class_lm import Settings, exchange_classes, score_texts, smoothed_triples
from weave.llm.exact_dedup import DigestIndex, drop_copies, match_documents
from weave.llm.html_text import visible_text
from weave.llm.neighbours import nearest
from weave.llm.packing import pack_documents
from weave.llm.quality import keep_good, score_quality
from weave.llm.simhash import drop_near_duplicates, near_duplicates
from weave.llm.toxicity import drop_toxic, score_toxicity
from weave.llm.url_filter import judge_urls, merged_siblings

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
MULTI = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
# Made-up rows: null and empty texts, a repeated row, a null id, and columns whose names the operators use too.
ODD = [
    (1, None, "a"), (2, "", "b"), (3, "one", "c"), (3, "one", "c"), (4, "ONE", "d"), (None, "x y z", "e"),
    (5, "the cat sat on the mat " * 3000, "f"), (6, "the cat sat on the mat " * 3000, "g"), (7, "é\0\n\n  ß", "h"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, "doc_id bigint, text string, digest string").withColumns(
        {c: F.lit(0) for c in ("gone", "quality_score", "toxicity_score", "fp", "score", "word")}
    )


@pytest.fixture(scope="module")
def documents(spark):
    return spark.read.parquet(f"{tables_dir('sf0.01')}/documents.parquet")


def index(spark, folder):
    return DigestIndex(spark, f"{folder}/index", buckets=4)


def test_exact_copies_match_sql(spark):
    tables = tables_dir("odd")
    got = queries.exact_copies(spark, tables).collect()
    duckdb.sql(f"CREATE OR REPLACE VIEW documents AS SELECT * FROM '{tables}/documents.parquet'")
    want = duckdb.sql(queries.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


def test_index_keeps_earlier_texts_and_reruns_agree(spark, odd, scratch):
    known = index(spark, scratch)
    first = match_documents(odd, known, f"{scratch}/1").collect()
    again = match_documents(odd, known, f"{scratch}/2").collect()
    assert sorted(map(repr, first)) == sorted(map(repr, again))
    assert {r.doc_id for r in first if r.kept} == {2, 4, None, 6, 7}
    later = spark.createDataFrame([(90, "One"), (91, "new")], "doc_id bigint, text string")
    assert {r.doc_id: r.kept for r in match_documents(later, known, f"{scratch}/3").collect()} == {90: False, 91: True}
    known.close()
    known = index(spark, scratch)  # another session finds the index in its folder
    assert drop_copies(later, known).collect()[0].doc_id == 91
    left = drop_copies(odd, known)
    assert left.columns == odd.columns and left.count() == 5
    known.close()


def literal_fingerprint(text):
    words = [w for w in (text or "").encode().lower().split()]
    if not words:
        return 0
    grams = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def literal_groups(fingerprints):
    """Smallest id of each document's group, by comparing all pairs."""
    group = {i: i for i in fingerprints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in fingerprints:
        for b in fingerprints:
            if a < b and (fingerprints[a] ^ fingerprints[b]).bit_count() <= 4:
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {i: root(i) for i in group}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    rng = random.Random(3)
    base = [" ".join(rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(60)).split() for _ in range(25)]
    texts = ["", None, "one two", "a", "a"]
    for words in base:
        for _ in range(6):
            changed = list(words)
            for _ in range(rng.randint(0, 2)):
                changed[rng.randrange(60)] = "new"
            texts.append(" ".join(changed))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    fingerprints = {i: literal_fingerprint(t) for i, t in enumerate(texts)}
    want = {i: (f"{fingerprints[i]:016x}", c) for i, c in literal_groups(fingerprints).items()}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == want
    monkeypatch.setattr(simhash, "MAX_BUCKET", 3)  # every bucket is divided again, several times
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()} == want
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {c for _, c in want.values()}


@pytest.mark.parametrize("n", [10, 10**6, 10**11])
def test_parts_cover_every_link(n):
    """Whatever four bits differ, some part differs within its threshold."""
    sample = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, 500)
    parts = simhash.plan_parts(sample, n, 4)
    assert sum(t + 1 for _, t in parts) == 5
    for bits in np.random.default_rng(1).integers(0, 64, (2000, 4)):
        assert any(len(set(bits.tolist()) & set(part)) <= t for part, t in parts)


def test_encoder_equals_library():
    ranks = read_ranks(open(MULTI, "rb").read())
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = BytePairEncoder(ranks), random.Random(5)
    texts = ["".join(rng.choice("ab'st  \n\t\0é日🙂019._-THEing") for _ in range(rng.randint(0, 80))) for _ in range(4000)]
    for text in [*texts, "a" * 5000, " " * 99, "a   b", "a \n b", "<|endoftext|>", "日本" * 900]:
        ids = encoder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert encoder.decode(ids) == text.encode()


def test_encode_documents(spark, odd):
    rows = {r.doc_id: r for r in encode_documents(odd, MULTI).collect()}
    assert rows[1].ids == [] and rows[2].n_tokens == 0 and rows[5].n_tokens == len(rows[5].ids)
    assert encode_documents(odd.limit(0), MULTI, digests=True).count() == 0


@pytest.mark.parametrize("pool", [8192, 16])
def test_packing_covers_every_id_once(spark, odd, documents, pool):
    library = Tokenizer.from_file(RANKS.replace(".tiktoken", ".json"))
    docs = documents.select("doc_id", "text").filter("doc_id >= 10").unionByName(odd.select("doc_id", "text").filter("doc_id != 3"))
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    pieces, sequences = {}, {}
    for r in pack_documents(docs, RANKS, most_waiting=pool, with_ids=True).collect():
        pieces.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, text in texts.items():
        ids, at = np.array([*library.encode(text, add_special_tokens=False).ids, 1], dtype="<u4"), 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            assert r.ids == ids[at : at + r.length].tolist()
            at += r.length
        assert at == len(ids)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end and length > 0
            end += length
        assert end <= 2048 and end.bit_count() == 1  # full, or a power of two: no padding


@pytest.mark.parametrize("length", [1025, 1500, 2047])
def test_packing_many_copies_leaves_no_padding(length):
    packer = packing.Packer(2048, 0)
    for doc in range(9000):
        packer.add(doc, np.full(length, doc, dtype="<u4"))
    packer.finish()
    sizes, covered = {}, {}
    for doc, start, n, _, _, sequence, *_ in packer.rows:
        sizes[sequence] = sizes.get(sequence, 0) + n
        covered.setdefault(doc, []).append((start, n))
    assert sum(size != 2048 for size in sizes.values()) <= 11 and all(size.bit_count() == 1 for size in sizes.values())
    for pieces in covered.values():
        ends = [start + n for start, n in sorted(pieces)]
        assert [start for start, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] == length


def test_closest_fill_is_the_best_sum():
    rng = random.Random(1)
    for _ in range(200):
        counts = {rng.randint(1, 40): rng.randint(1, 3) for _ in range(5)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + length * k for s in sums for k in range(n + 1)}
        used = packing.closest_fill(counts, 60)
        assert sum(n * k for n, k in used.items()) == max(s for s in sums if s <= 60)
        assert all(k <= counts[n] for n, k in used.items())


def test_language_model(spark, odd, documents):
    rows = score_texts(documents, F.col("doc_id") % 5 == 0).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == documents.count() and sum(r.score for r in held) > sum(r.base_score for r in held)
    assert all(r.n_known == r.n_tokens for r in rows if not r.held_out)
    got = {r.doc_id: r for r in score_texts(odd, F.col("text") == "ONE").collect()}  # null text: neither
    assert len(got) == 8 and got[2].n_tokens == 1 and got[4].n_known == 2
    assert all(r.score < 0 for r in score_texts(odd, F.lit(True)).collect())


def test_single_word_counts_by_hand(spark):
    docs = spark.createDataFrame([(1, "a b a"), (2, "A c")], "doc_id bigint, text string")
    row = score_texts(docs, F.col("doc_id") == 2).filter("doc_id = 2").first()
    assert (row.n_tokens, row.n_known, row.train_tokens) == (3, 2, 4)
    assert row.base_score == pytest.approx(np.log10([3 / 8, 1 / 8, 2 / 8]).sum())


def test_rare_words_take_the_class_of_their_neighbours(spark):
    # Made-up language: words of a and words of b take turns, and most of them are too rare to be clustered.
    rng = random.Random(3)
    texts = [" ".join(f"{'ab'[i % 2]}{min(int(rng.paretovariate(0.5)), 300)}" for i in range(60)) for _ in range(300)]
    texts += ["a290 b291 a292 b293 a294 b295", "a290 a292 a294 b291 b293 b295"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for head in (20, 1000):
        got = score_texts(docs, F.col("doc_id") >= 300, settings=Settings(head=head, clustered=12, classes=4)).filter("held_out")
        turns, mixed = (r.score for r in got.orderBy("doc_id").collect())
        assert turns > mixed + 2


def test_classes_separate_words_that_follow_each_other():
    pairs = np.zeros((6, 6), dtype=np.int64)
    pairs[:3, 3:] = pairs[3:, :3] = 50
    of = exchange_classes(pairs, 2, 10)
    assert len(set(of[:3])) == len(set(of[3:])) == 1 and of[0] != of[3]
    assert np.allclose((10 ** smoothed_triples(np.random.default_rng(0).integers(0, 5, (4, 4, 4)), 2.0)).sum(axis=2), 1)


@pytest.mark.parametrize(("score", "label", "least"), [(score_toxicity, "toxic", 0.9), (score_quality, "quality", 0.95)])
def test_classifiers_on_held_out_documents(spark, documents, score, label, least):
    labels = spark.read.parquet(f"{tables_dir('sf0.01')}/labels.parquet")
    got = score(documents, labels, lambda key: key % 3 != 0)
    held = got.join(labels, "doc_id").filter("doc_id % 3 = 0")
    right = held.agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).first()[0]
    assert right >= least and got.filter("score is null or score < 0 or score > 1").isEmpty()


@pytest.mark.parametrize("keep", [drop_toxic, keep_good])
def test_filters_keep_columns_and_odd_rows(spark, odd, keep):
    labels = spark.createDataFrame([(1, None, None), (3, 1, 0), (3, 1, 0), (5, 1, 1)], "doc_id bigint, quality int, toxic int")
    assert keep(odd, labels, lambda key: F.lit(True)).columns == odd.columns
    assert keep(odd, labels.limit(0), lambda key: F.lit(True)).count() == odd.count()
    assert keep(odd.limit(0), labels, lambda key: F.lit(True)).count() == 0


def test_nearest_recall_and_odd_vectors(spark, monkeypatch):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, (1500, 1))
    x[100:160] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd_rows = [(2000, None), (2020, [0.0] * 16), (2040, [float("nan")] * 16), (2060, [None] + [1.0] * 15), (2080, [1.0])]
    vectors = spark.createDataFrame(rows + odd_rows, "vec_id bigint, embedding array<double>")
    monkeypatch.setattr(neighbours, "MAX_BUCKET", 50)
    got = {}
    for r in nearest(vectors, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    hits = 0
    for q in range(0, 1500, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        best = np.lexsort((np.arange(1500), -scores.round(9)))[:20]
        found = sorted(got.pop(q))
        assert [r for r, _, _ in found] == list(range(1, 21))
        assert all(s == pytest.approx(scores[v]) for _, v, s in found)
        hits += len({v for _, v, _ in found} & set(best.tolist()))
    assert not got and hits / (75 * 20) >= 0.9
    few = vectors.filter("vec_id < 5 or vec_id >= 2000")
    assert [r.vec_id for r in nearest(few, F.col("vec_id") == 0).orderBy("rank").collect()] == (np.argsort(-(x[1:5] @ x[0])) + 1).tolist()
    assert nearest(vectors.limit(0), F.lit(True)).count() == 0
    # A vector of another size than most takes no part, even if it has the smallest id.
    stray = vectors.filter("vec_id < 5").unionByName(spark.createDataFrame([(-20, [1.0, 2.0])], vectors.schema))
    assert nearest(stray, F.col("vec_id") % 20 == 0).count() == 4


@pytest.mark.parametrize("size", [64, 384, 768])
@pytest.mark.parametrize("clusters", [0, 100])
def test_fitted_hashing_finds_neighbours_outside_its_sample(size, clusters):
    rng = np.random.default_rng(size)
    x = rng.normal(size=(6000, size))
    if clusters:
        x = rng.normal(size=(clusters, size))[rng.integers(0, clusters, len(x))] + x / 2
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    x[3] *= 10
    longest = np.where(np.arange(len(x)) == 3, 10.0, 1.0)
    hashing = neighbours.fitted(x[:3000], longest[:3000], 20, 10**9)
    asks = x[-100:]
    met = hashing.turns(neighbours.lifted(asks), neighbours.lifted(x[:-100], longest[:-100])) < hashing.probes
    near = np.argsort(-(asks @ x[:-100].T), axis=1)[:, :20]
    assert np.take_along_axis(met, near, axis=1).mean() >= 0.9
    assert not clusters or met.mean() < 0.7


def test_url_rules_and_templates(spark):
    urls = [
        "http://a.net/x", "HTTP://EXAMPLE.net/en/1", "https://x.example.com/de/", "https://example.com/de", "http://b.org/fr/?q=/de/",
        "ftp://net?x", "http://notnet.com/", None, "no url", "http://a.net:80/x", "http://a.net", "",
    ]
    rules = queries.URL_RULES
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").withColumn("host", F.lit(1))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(rows, rules).collect()}
    assert got[0] == ("a.net", "/x", "net/", "block") and got[1] == ("example.net", "/en/1", "example.net/en/", "allow")
    assert got[2][2] == "example.com/de/" and got[3] == ("example.com", "/de", None, "allow") and got[4][1:3] == ("/fr/", "org/fr/")
    assert got[5] == ("net", "", None, "allow") and got[7] == got[8] == got[11] == ("", "", None, "allow")
    assert got[9][2] is None and got[10][2] is None and got[6][2] is None and len(got) == len(urls)
    # A template takes on the labels of its URLs: here a rule blocks most of the pages of one numbered section.
    many = spark.createDataFrame([(i, f"http://shop.io/item/{i}") for i in range(100, 200)], "page_id bigint, url string")
    judged = judge_urls(many, {f"shop.io/item/{i}": "block" for i in range(11, 20)})
    assert {r.template for r in judged.collect()} == {"/item/*"} and judged.filter("verdict = 'block'").count() == 100


def test_url_templates_keep_frequent_sections_apart(spark):
    # Made-up sites: one with many rare sections beside two frequent ones, one of single pages, one with mixed labels.
    letters = [a + b for a in "abcdefghijklmnop" for b in "qrstuvwxyz"]
    urls = [f"http://wide.io/{s}/{i}" for s, n in [("de", 40), ("en", 40), *[(x, 1) for x in letters]] for i in range(n)]
    urls += [f"http://flat.io/{x}" for x in letters[:50]]
    urls += [f"http://mix.io/a/b/{s}/{i}" for s in ("hot", "cold") for i in range(10, 41)]
    rules = {"wide.io/de/": "block", **{f"flat.io/{x}": "block" for x in letters[:45]}}
    rules |= {f"mix.io/a/b/{s}/{i}": v for s, v in [("hot", "block"), ("cold", "allow")] for i in (1, 2)}
    rules |= {"mix.io/a/b/hot/30": "allow", "mix.io/a/b/cold/30": "block"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    free = judge_urls(pages, rules).filter("rule is null").collect()
    assert {r.template for r in free if r.host == "wide.io"} == {"/en/*", "/*/*"}
    assert {r.verdict for r in free if r.host == "wide.io"} == {"allow"}
    assert [r.verdict for r in free if r.host == "flat.io"] == ["block"] * 5
    assert {(r.path.split("/")[3], r.verdict) for r in free if r.host == "mix.io"} == {("hot", "block"), ("cold", "allow")}


def test_url_templates_follow_paths_to_their_end(spark):
    # Made-up site whose sections part in the fifth segment; one path is far longer than all others.
    urls = [f"http://deep.io/a/b/c/d/{s}/{i}/x" for s in ("hot", "cold") for i in range(10, 41)] + ["http://deep.io/a" + "/b" * 3000]
    rules = {f"deep.io/a/b/c/d/{s}/{i}": v for s, v in [("hot", "block"), ("cold", "allow")] for i in (1, 2)}
    judged = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string"), rules).filter("rule is null").collect()
    assert {(r.template, r.verdict) for r in judged if len(r.path) < 99} == {("/a/b/c/d/hot/*/x", "block"), ("/a/b/c/d/cold/*/x", "allow")}
    assert [(r.template, r.verdict) for r in judged if len(r.path) > 99] == [("/a/b" + "/*" * 2999, "allow")]


def test_sibling_templates_merge_by_label_counts(spark):
    counts = {"/a": (1000, 390), "/b": (1000, 410), "/c": (1000, 900), "/d": (2, 1), "/e": (0, 0), "/f": (0, 0), "/g": (1000, 0)}
    nodes = spark.createDataFrame([("x.io", k, "", *v) for k, v in counts.items()], "host string, node string, parent string, n bigint, bad bigint")
    groups = {}
    for r in merged_siblings(nodes).collect():
        groups.setdefault(r.merged, set()).add(r.node)
    assert sorted(map(sorted, groups.values())) == [["/a", "/b", "/d"], ["/c"], ["/e", "/f"], ["/g"]]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""), ("", ""), ("plain &amp; simple", "plain & simple"), ("<p>a<p>b<br>c", "a\n\nb\nc"),
        ("<ul><li>a<li>b<ol><li>x<li>y</ol></ul>z", "- a\n- b\n  1. x\n  2. y\n\nz"),
        ("<table><tr><th>Name<th>N<tr><td>Long name<td>1</table>", "Name       N\nLong name  1"),
        ("<script>var a='<p>'</script>x<style>y</style><div hidden>n<div>n</div></div><i style='display: none'>n</i>", "x"),
        ("<title>t</title><b>un<i>closed", "unclosed"), ("a <!-- b --> c <", "a c <"), ("<pre>a  b\n  c</pre>", "a  b\n  c"),
        ("</p></div></table>x" + "<div>" * 3000 + "deep", "x\ndeep"),
        ("<p class='nav hidden md:flex' title=\"A hidden gem\" data-x='display:none'>a<i data-hidden>b</i>", "ab"),
        ("<i HIDDEN=''>n</i><i title='x' style=\"color:red; Display : none\">n</i><i style=visibility:hidden>n</i>x", "x"),
        ("<head><title>t</title><p>text", "text"), ("<html><head><meta charset=x>\n<title>t</title>\ntext", "text"),
        ("<head><noscript><p>n</p></noscript><style>s</style></head><body>x", "x"),
        ("<p><a href=x title=Bob's>Bob's page</a> and more <a title=\"a > b\">x</a>", "Bob's page and more x"),
        ("<p>a<noscript><p>Enable JS</p></noscript>b", "ab"), ("<p>a<template><p>t</p></template>b<object><div>o</p></div></object>c", "abc"),
        ("<ul><li>a<template><li>t</template>b<li>c</ul>", "- ab\n- c"), ("<ul><li hidden>n<li>x</ul>", "- x"),
        ("<div style='visibility:hidden'>n<b style='visibility:visible'>x<i>y</i></b>n</div>z", "xy\nz"),
        ("<table><tr><td colspan=2>A title over both<td>c<tr><td rowspan='2'>1<td>2<td>3<tr><td>5<td>6</table>",
         "A title over both  c\n1  2  3\n   5  6"),
        ("<table><tr><td colspan=2>ab<td>c<tr><td>long<td>cell<td>x</table>", "ab          c\nlong  cell  x"),
        ("<p>a<svg width='1'/>b<svg><title/><path d='M0'/></svg>c<svg>n</svg>d", "abcd"),
    ],
)
def test_visible_text(page, text):
    assert visible_text(page) == text
