"""Near-duplicate detection with 64-bit SimHash fingerprints and the generalised pigeonhole principle.

Two documents are linked when their fingerprints differ in at most ``max_bits`` bits; links are followed
to whole groups. To find every link without comparing all pairs, the 64 bits are divided into parts. If the
parts have thresholds t1, t2, … with (t1+1) + (t2+1) + … = max_bits + 1, two linked fingerprints differ by
at most the threshold in at least one part. Bits that tend to agree go into one part. The number of parts
and their thresholds are those with the least estimated cost, found by dynamic programming over candidate
counts estimated from a bounded sample; the choice affects time only, never the result.

Every fingerprint enters one bucket per part and per variant within the part's threshold. Buckets with more
than ``MAX_BUCKET`` fingerprints are divided again by the same principle. Within a bucket, whole distances
are checked and each local group is reported as links to one member, never as all pairs.

A text of fewer words than a shingle is one shingle; a text without words has fingerprint zero, and all
such texts are linked. Null texts count as empty.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weave.llm.components import connected_components
from weave.llm.text import free_name, words
from weave.session import run_dir, ship_package

SAMPLE = 4096
MAX_BUCKET = 4096
# Cost of shuffling one bucket entry, in fingerprint comparisons.
ENTRY_COST = 1000


def fingerprint(text: str | None, shingle: int) -> int:
    """A bit is set when more than half of the shingles' XXH64 values (seed 42) have it set."""
    parts = words(text)
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts])
    starts = [0, *ends[:-1].tolist()][: max(1, len(parts) - shingle + 1)]
    stops = (ends[min(shingle, len(parts)) - 1 :] - 1).tolist()
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, stops)], dtype="<u8")
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[at : at + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """``id`` and ``fp``, the fingerprint as a signed 64-bit number, for every row of ``docs``."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = np.array([fingerprint(t, shingle) for t in batch["text"].to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(fps.view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fp bigint")


def _correlated_parts(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the columns of ``bits`` into equal parts; each part takes in the bit that agrees most with it."""
    with np.errstate(invalid="ignore", divide="ignore"):
        like = np.abs(np.nan_to_num(np.corrcoef(bits.T)))
    free, out = list(range(64)), []
    for k in range(parts, 0, -1):
        part = [free.pop(0)]
        while len(part) < math.ceil((len(free) + len(part)) / k) and free:
            part.append(free.pop(int(np.argmax(like[np.ix_(part, free)].sum(axis=0)))))
        out.append(part)
    return out


def plan_parts(sample: np.ndarray, n: int, max_bits: int) -> list[tuple[list[int], int]]:
    """Parts of the 64 bits, each with its threshold, that cost least for ``n`` fingerprints like ``sample``."""
    if len(sample) < 2:
        sample = np.array([0, -1], dtype=np.int64)
    bits = np.unpackbits(sample.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    rng = np.random.default_rng(0)
    a, b = rng.integers(0, len(bits), (2, 200_000))
    differs = bits[a[a != b]] != bits[b[a != b]]
    best: tuple[float, list] = (math.inf, [])
    for count in range(1, max_bits + 2):
        parts = _correlated_parts(bits, count)
        # plans[s]: least cost so far with thresholds (plus one each) that sum to s.
        plans: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for part in parts:
            near = np.bincount(differs[:, part].sum(axis=1), minlength=max_bits + 1)[: max_bits + 1].cumsum() / len(differs)
            after: dict[int, tuple[float, list]] = {}
            for spent, (cost, chosen) in plans.items():
                for t in range(-1, max_bits - spent + 1):
                    variants = sum(math.comb(len(part), i) for i in range(t + 1))
                    # The sample misses rare agreement; random bits give its least share.
                    share = max(near[t], variants / 2 ** len(part)) if t >= 0 else 0
                    total = cost + n * variants * ENTRY_COST + n * n / 2 * share
                    if variants <= 700 and total < after.get(spent + t + 1, (math.inf,))[0]:
                        after[spent + t + 1] = (total, [*chosen, (part, t)] if t >= 0 else chosen)
            plans = after
        if max_bits + 1 in plans and plans[max_bits + 1][0] < best[0]:
            best = plans[max_bits + 1]
    return best[1]


def _mask(bits: list[int]) -> int:
    """The given bits set, as a signed 64-bit number."""
    value = sum(1 << b for b in bits)
    return value - (1 << 64) if value >= 1 << 63 else value


def _variants(part: list[int], threshold: int) -> list[int]:
    """Masks that flip up to ``threshold`` bits of ``part``."""
    flips = [[]]
    for _ in range(threshold):
        flips += [[*f, b] for f in flips for b in part if not f or b > f[-1]]
    return sorted({_mask(f) for f in flips})


def _divide(buckets: DataFrame, max_bits: int, work: str) -> DataFrame:
    """Divide buckets of more than ``MAX_BUCKET`` rows until none is left.

    Two linked fingerprints agree wholly in at least one of ``max_bits`` + 1 groups of bits. The groups
    differ from level to level, so a bucket soon holds only fingerprints that agree in nearly all bits.
    """
    spark = buckets.sparkSession
    for level in range(8):
        large = buckets.groupBy("bucket").count().filter(F.col("count") > MAX_BUCKET).select("bucket").checkpoint()
        if large.isEmpty():
            break
        order = np.random.default_rng(level).permutation(64).tolist()
        masks = [_mask(order[k :: max_bits + 1]) for k in range(max_bits + 1)]
        finer = buckets.join(large, "bucket").select(
            F.explode(F.array(*[F.xxhash64("bucket", F.lit(k), F.col("fp").bitwiseAND(F.lit(m))) for k, m in enumerate(masks)])).alias("bucket"),
            "fp",
        )
        buckets.join(large, "bucket", "left_anti").unionByName(finer.distinct()).write.parquet(f"{work}/{level}")
        buckets = spark.read.parquet(f"{work}/{level}")
    return buckets


def _group(fps: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, int]]:
    """The groups of linked fingerprints in one bucket: the other members, and the first one."""
    while len(fps) > 1:
        first, queue, members = fps[0], [fps[0]], []
        fps = fps[1:]
        while queue and len(fps):
            near = np.bitwise_count(fps ^ queue.pop()) <= max_bits
            if near.any():
                members.append(fps[near])
                queue.extend(members[-1])
                fps = fps[~near]
        if members:
            yield np.concatenate(members), first


def bucket_links(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Links (u, v) that join the linked fingerprints of every bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest_b, rest_f = np.empty(0, np.int64), np.empty(0, np.int64)

        def links(b: np.ndarray, f: np.ndarray) -> pa.RecordBatch:
            us, vs = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            cuts = np.flatnonzero(np.diff(b)) + 1
            starts, stops = np.r_[0, cuts], np.r_[cuts, len(b)]
            several = stops - starts > 1
            for i, j in zip(starts[several], stops[several]):
                for members, first in _group(np.unique(f[i:j]), max_bits):
                    us.append(members)
                    vs.append(np.full(len(members), first))
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate(us)), pa.array(np.concatenate(vs))], ["u", "v"])

        for batch in batches:
            b = np.concatenate([rest_b, batch["bucket"].to_numpy()])
            f = np.concatenate([rest_f, batch["fp"].to_numpy()])
            if len(b):
                cut = int(np.searchsorted(b, b[-1]))  # the last bucket may go on in the next batch
                rest_b, rest_f = b[cut:], f[cut:]
                yield links(b[:cut], f[:cut])
        yield links(rest_b, rest_f)

    return buckets.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(run, "u bigint, v bigint")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id in its group of linked documents."""
    spark = docs.sparkSession
    work = run_dir(spark, "simhash")
    fingerprints(docs, id_col, text_col, shingle).write.parquet(f"{work}/fingerprints")
    rows = spark.read.parquet(f"{work}/fingerprints")
    rows.groupBy("fp").agg(F.min("id").alias("least_id")).write.parquet(f"{work}/distinct")
    distinct = spark.read.parquet(f"{work}/distinct")

    sample = distinct.select("fp").orderBy(F.xxhash64("fp")).limit(SAMPLE).toPandas()["fp"].to_numpy(np.int64)
    keys = [
        F.xxhash64(F.lit(k), F.col("fp").bitwiseXOR(F.lit(flip)).bitwiseAND(F.lit(_mask(part))))
        for k, (part, threshold) in enumerate(plan_parts(sample, distinct.count(), max_bits))
        for flip in _variants(part, threshold)
    ]
    buckets = distinct.select(F.explode(F.array(*keys)).alias("bucket"), "fp")
    links = bucket_links(_divide(buckets, max_bits, f"{work}/buckets"), max_bits)
    groups = connected_components(links)

    least = distinct.join(groups, distinct["fp"] == groups["node"], "left").select(
        "fp", "least_id", F.coalesce("root", "fp").alias("root")
    )
    ids = least.groupBy("root").agg(F.min("least_id").alias("component_id"))
    least.join(ids, "root").select("fp", "component_id").write.parquet(f"{work}/components")
    return rows.join(spark.read.parquet(f"{work}/components"), "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, max_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` that stay: of each group of linked documents, the one with the smallest id.

    Rows without an id belong to no group and all stay.
    """
    found = near_duplicates(docs, id_col, text_col, shingle, max_bits)
    gone = found.filter(F.col(id_col) != F.col("component_id")).select(F.col(id_col).alias(free_name(docs, "gone")))
    left = docs.join(gone, docs[id_col] == gone[gone.columns[0]], "left_anti")
    return left
