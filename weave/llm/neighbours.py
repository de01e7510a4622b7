"""Approximate nearest neighbours by largest inner product, with multiprobe p-stable hashing.

One more component gives all vectors the same length without changing their inner products with a query, so
the largest inner product is the smallest distance. Vectors of very different lengths are kept in separate
bands, each with a common length of its own, so that a few long ones don't press all others together. Several tables of random projections, cut into cells,
then put near vectors into the same bucket. A query visits its own bucket and those around it, in the order
of how likely they are to hold its neighbours, judged by how close its projections lie to the cells' edges.
Candidates of all tables are ranked by their exact inner product.

How wide the cells are and how many buckets a query visits is fitted to the vectors: of the settings that find
``RECALL`` of the true neighbours within a sample of ``SAMPLE`` vectors, the one with the least work for the whole
table. In a larger table neighbours lie closer than in its sample, so recall there is rather higher.

Of identical vectors only the smallest ids can be among the nearest, so only these are indexed, and identical
queries are searched once. Buckets of more than ``MAX_BUCKET`` vectors are divided over several tasks. A query
that finds too few candidates is compared with all vectors instead.

Null and zero vectors, those with null or non-finite components, and those with another number of components
than most vectors have take no part.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weave.session import run_dir, ship_package

MAX_BUCKET = 4096
SAMPLE = 4096
RECALL = 0.96
WIDTHS = (1.0, 1.5, 2.0, 3.0, 4.0)
# Sending a query to a bucket costs about as much as this many comparisons.
VISIT = 100
# Rows of results that a task gathers before it keeps only each query's best.
GATHERED = 1_000_000


@dataclass(frozen=True)
class Hashing:
    """``tables`` tables of ``functions`` projections each, in cells ``width`` wide (vectors have length 1)."""

    tables: int = 2
    functions: int = 8
    width: float = 3.0
    probes: int = 200

    def places(self, x: np.ndarray) -> np.ndarray:
        """Where the vectors lie on each projection, in cells."""
        rng = np.random.default_rng(0)
        n = self.tables * self.functions
        return x @ rng.normal(size=(x.shape[1], n)) / self.width + rng.uniform(0, 1, n)

    def factors(self) -> np.ndarray:
        """The multipliers that turn cells into bucket numbers."""
        return np.random.default_rng(1).integers(1, 1 << 62, self.tables * self.functions) | 1

    def perturbations(self) -> np.ndarray:
        """Steps of -1, 0 or 1 for each function, at most four of them not 0."""
        steps = itertools.product((0, -1, 1), repeat=self.functions)
        return np.array([s for s in steps if np.count_nonzero(s) <= 4]).reshape(-1, self.functions)

    def visits(self, low: np.ndarray) -> np.ndarray:
        """Numbers of all perturbations, the likeliest first, for queries that lie ``low`` above their cells' lower edges."""
        steps = self.perturbations()
        return np.argsort(low**2 @ (steps == -1).T + (1 - low) ** 2 @ (steps == 1).T, axis=1, kind="stable")

    def turns(self, queries: np.ndarray, members: np.ndarray) -> np.ndarray:
        """For each query and member (lifted vectors), after how many visited buckets they meet; the number of all if never."""
        steps, powers = self.perturbations(), 3 ** np.arange(self.functions)
        number = np.full(3**self.functions, len(steps))
        number[(steps + 1) @ powers] = np.arange(len(steps))
        asked, held = self.places(queries), np.floor(self.places(members)).astype(int)
        cells = np.floor(asked).astype(int)
        met = np.full((len(queries), len(members)), len(steps))
        for t in range(self.tables):
            own = range(t * self.functions, (t + 1) * self.functions)
            code, near = np.zeros(met.shape, int), np.ones(met.shape, bool)
            for power, f in zip(powers, own):
                apart = held[:, f] - cells[:, f, None]
                near &= np.abs(apart) <= 1
                code += (apart + 1) * power
            order = np.argsort(self.visits((asked - cells)[:, own]), axis=1)
            order = np.c_[order, np.full(len(order), len(steps))]
            met = np.minimum(met, np.take_along_axis(order, number[np.where(near, code, 0)], axis=1) * near + len(steps) * ~near)
        return met


def lifted(x: np.ndarray, longest: np.ndarray | None = None) -> np.ndarray:
    """Vectors of length 1 with one more component: members divided by their band's ``longest``, or queries (None)."""
    peak = np.abs(x).max(axis=1, keepdims=True)
    length = np.linalg.norm(x / peak, axis=1, keepdims=True)
    if longest is None:
        return np.c_[x / peak / length, np.zeros(len(x))]
    return np.c_[x / longest[:, None], np.sqrt(np.maximum(0, 1 - (peak / longest[:, None] * length) ** 2))]


def fitted(x: np.ndarray, longest: np.ndarray, k: int, n: int, queries: int = 256) -> Hashing:
    """The settings that find ``RECALL`` of the ``k`` nearest within the sample ``x``, with the least work among ``n`` vectors.

    If none does, the widest cells with every perturbation.
    """
    everything = len(Hashing().perturbations())
    best, least = Hashing(width=WIDTHS[-1], probes=everything), np.inf
    if len(x) <= k + 1:
        return best
    asks, members = x[:queries], lifted(x, longest)
    scores = asks @ x.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, k, axis=1)[:, :k]
    for width in WIDTHS:
        met = Hashing(width=width).turns(lifted(asks), members)
        needed = int(np.quantile(np.take_along_axis(met, near, axis=1), RECALL, method="higher")) + 1
        work = (met < needed).mean() * n + VISIT * best.tables * needed
        if needed <= everything and work < least:
            best, least = Hashing(width=width, probes=needed), work
    return best


def vectors_of(batch: pa.RecordBatch) -> np.ndarray:
    rows = batch["vector"]
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _buckets(vectors: DataFrame, hashing: Hashing, longest: dict[int, float], query: bool) -> DataFrame:
    """``bucket``, ``id`` and ``vector``: once per table, or for a query once per visited bucket of each band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, factors = hashing.perturbations(), hashing.factors()
        for batch in batches:
            if not batch.num_rows:
                continue
            x = vectors_of(batch)
            if query:
                places, bands = hashing.places(lifted(x)), list(longest)
            else:
                own_band = batch["band"].to_numpy()
                places, bands = hashing.places(lifted(x, np.array([longest[b] for b in own_band]))), [own_band[:, None]]
            cells = np.floor(places).astype(np.int64)
            for t in range(hashing.tables):
                own = slice(t * hashing.functions, (t + 1) * hashing.functions)
                found = (cells[:, own] * factors[own]).sum(axis=1)[:, None] + t
                if query:
                    chosen = hashing.visits(places[:, own] - cells[:, own])[:, : hashing.probes]
                    found = found + (steps @ factors[own])[chosen]
                at = pa.array(np.repeat(np.arange(len(x)), found.shape[1]))
                for band in bands:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array((found + band * hashing.tables).ravel()), batch["id"].take(at), batch["vector"].take(at)],
                        ["bucket", "id", "vector"],
                    )

    columns = ["id", "vector"] if query else ["id", "vector", "band"]
    return vectors.select(columns).mapInArrow(run, "bucket bigint, id bigint, vector array<double>")


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best different candidates of every query."""
    order = np.lexsort((ids, -scores, query))
    query, ids, scores = query[order], ids[order], scores[order]
    new = np.r_[True, (query[1:] != query[:-1]) | (ids[1:] != ids[:-1])][: len(query)]
    query, ids, scores = query[new], ids[new], scores[new]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < k
    return query[kept], ids[kept], scores[kept]


def _joined(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best of several results."""
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    return _best(*[np.concatenate(c) for c in zip(*found)], k)


def _ranked(members: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``query``, ``id`` and ``score`` of the best candidates that share a bucket with a query."""
    counts = members.groupBy("bucket").count().filter(F.col("count") > MAX_BUCKET)
    parts = counts.select("bucket", F.ceil(F.col("count") / MAX_BUCKET).cast("int").alias("parts")).checkpoint()
    split = F.coalesce("parts", F.lit(1))
    members = members.join(parts, "bucket", "left").withColumn("part", F.pmod(F.hash("id"), split)).withColumn("asks", F.lit(False))
    queries = queries.join(parts, "bucket", "left").withColumn("part", F.explode(F.sequence(F.lit(0), split - 1))).withColumn("asks", F.lit(True))
    both = members.unionByName(queries).select("bucket", "part", "asks", "id", "vector")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        current, found, size = None, [], 0

        def compare(ids: np.ndarray, x: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
            other, y = (np.concatenate(p) for p in zip(*held))
            for at in range(0, len(x), 256):
                scores = x[at : at + 256] @ y.T
                least = np.partition(scores, -k, axis=1)[:, -k] if len(y) > k else np.full(len(scores), -np.inf)
                # The product of matrices may differ in the last bits; equal vectors must get equal scores.
                i, j = np.nonzero(scores >= least[:, None] - 1e-9 * np.abs(least[:, None]).clip(1e-3, 1e300))
                yield ids[at + i], other[j], np.einsum("ij,ij->i", x[at + i], y[j])

        def ready() -> pa.RecordBatch:
            asked, ids, scores = _joined(found, k)
            starts = np.flatnonzero(np.r_[True, asked[1:] != asked[:-1]][: len(asked)])
            ends = pa.array(np.r_[starts, len(asked)], pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(c)) for c in (ids, scores)]
            return pa.RecordBatch.from_arrays([pa.array(asked[starts]), *lists], ["query", "ids", "scores"])

        for batch in batches:
            if not batch.num_rows:
                continue
            bucket, part, asks, ids = (batch[c].to_numpy(zero_copy_only=False) for c in ("bucket", "part", "asks", "id"))
            x = vectors_of(batch)
            cuts = np.flatnonzero((np.diff(bucket) != 0) | (np.diff(part) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for i, j in zip([0, *cuts], [*cuts, len(ids)]):
                if current != (bucket[i], part[i]):
                    current, held = (bucket[i], part[i]), []
                if not asks[i]:
                    held.append((ids[i:j], x[i:j]))
                elif held:
                    for result in compare(ids[i:j], x[i:j]):
                        found.append(result)
                        size += len(result[0])
                        if size > GATHERED:
                            yield ready()
                            found, size = [], 0
        yield ready()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            ids, scores = (batch[c].flatten().to_numpy() for c in ("ids", "scores"))
            lengths = batch["ids"].value_lengths().to_numpy()
            found.append((np.repeat(batch["query"].to_numpy(), lengths), ids, scores))
            size += len(ids)
            if size > GATHERED:
                found = [_joined(found, k)]
                size = 0
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _joined(found, k)], ["query", "id", "score"])

    sorted_rows = both.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "asks")
    # One row per query and task; what the tasks found for a query is merged where its rows meet.
    rows = sorted_rows.mapInArrow(run, "query bigint, ids array<bigint>, scores array<double>")
    return rows.repartition("query").mapInArrow(merge, "query bigint, id bigint, score double")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", hashing: Hashing | None = None) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``id_col`` and ``score`` of the ``k`` nearest found for each query row.

    ``is_query`` marks the rows to search for; a query's own row is no candidate. Ties go to the smaller id.
    Without ``hashing`` its settings are fitted to the vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work = run_dir(spark, "neighbours")
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    valid = vectors.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector"), is_query.alias("asks")).filter(usable & F.col("id").isNotNull())
    usual = valid.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    copies = Window.partitionBy("vector").orderBy("id")
    valid = valid.filter(F.size("vector") == (usual["size"] if usual else 0)).distinct()
    peak = F.array_max(F.transform("vector", F.abs))
    length = F.aggregate(F.transform("vector", lambda v: v / peak), F.lit(0.0), lambda s, v: s + v * v)
    (
        valid.withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= k + 1)
        .withColumn("length", peak * F.sqrt(length))
        # Lengths in one band differ by less than twice; those around 1 share a band.
        .withColumn("band", F.floor(F.log2("length") + 0.5)).write.parquet(f"{work}/members")
    )
    members = spark.read.parquet(f"{work}/members")
    valid.filter("asks").groupBy("vector").agg(F.min("id").alias("id")).write.parquet(f"{work}/queries")
    queries = spark.read.parquet(f"{work}/queries")

    # One row per power of two, so at most some 2,000.
    bands = members.groupBy("band").agg(F.max("length").alias("longest"), F.count(F.lit(1)).alias("n")).collect()
    longest, n = {r["band"]: r["longest"] for r in bands}, sum(r["n"] for r in bands)
    if hashing is None:
        sample = members.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector", "band").toArrow().combine_chunks().to_batches()
        hashing = fitted(vectors_of(sample[0]), np.array([longest[b] for b in sample[0]["band"].to_pylist()]), k, n) if sample else Hashing()
    found = _ranked(_buckets(members, hashing, longest, False), _buckets(queries, hashing, longest, True), k + 1)
    found.write.parquet(f"{work}/found")
    found = spark.read.parquet(f"{work}/found")
    enough = found.groupBy("query").count().filter(F.col("count") >= min(k + 1, n)).select(F.col("query").alias("id"))
    short = queries.join(enough, "id", "left_anti").checkpoint()
    if not short.isEmpty():
        all_in_one = [d.select(F.lit(0).cast("bigint").alias("bucket"), "id", "vector") for d in (members, short)]
        found = found.join(short.select(F.col("id").alias("query")), "query", "left_anti").unionByName(_ranked(*all_in_one, k + 1))
    each = valid.filter("asks").select(F.col("id").alias("query_id"), "vector").join(queries.withColumnRenamed("id", "query"), "vector")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        each.select("query_id", "query").join(found, "query").filter("id != query_id")
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", F.col("id").alias(id_col), "score")
    )
