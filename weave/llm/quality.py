"""Quality scores from document statistics, by kernel ridge regression with random Fourier features.

Each text becomes some twenty numbers: shares of kinds of characters, lengths, repetition of words and lines.
Random cosines of these approximate a Gaussian kernel, so a linear fit on them is a smooth non-linear one.
Every partition sums its part of the normal equations; the sums, of fixed size, are added and solved once.
Isotonic regression on documents kept back turns the fitted value into a probability.

A null or empty text is scored like any other, from statistics that are all zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weave.llm.labelled import MAX_LABELLED, labelled_sample
from weave.llm.text import free_name
from weave.session import run_dir, ship_package

COSINES = 256
RIDGE = 1e-3
WIDTH = 4.0
# One row per kind of character: letters, capitals, digits, spaces, line ends, sentence marks, other marks, non-ASCII.
KINDS = np.zeros((256, 8))
for _kind, _bytes in enumerate(
    (range(97, 123), range(65, 91), range(48, 58), b" \t", b"\n\r", b".,;:?!'\"", b"#$%&()*+-/<=>@[\\]^_`{|}~", range(128, 256))
):
    KINDS[list(_bytes), _kind] = 1


def statistics(text: str | None) -> np.ndarray:
    """The numbers that describe ``text``."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return np.zeros(20)
    kinds = np.bincount(np.frombuffer(data, dtype=np.uint8), minlength=256) @ KINDS / len(data)
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, counts = max(1, len(words)), Counter(words)
    most = [c for _, c in counts.most_common(3)] + [0, 0, 0]
    ends = Counter(w[-1:] for w in words)
    marks = [c for e, c in ends.items() if not e.isalnum() and e < b"\x80"]
    return np.array([
        *np.sqrt(kinds),
        np.log1p(len(words)),
        np.log1p(len(data) / n),
        len(counts) / n,
        np.log1p(n) * len(counts) / n,
        most[0] / n,
        sum(most[:3]) / n,
        np.sqrt(sum(marks) / n),
        np.sqrt(max(marks, default=0) / n),
        sum(w[:1].isupper() for w in words) / n,
        len(set(lines)) / max(1, len(lines)),
        np.log1p(len(lines)),
        np.log1p(n / max(1, len(lines))),
    ])


class Cosines:
    """Random cosines of standardised statistics."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        rng = np.random.default_rng(0)
        self.mean, self.scale = mean, scale
        self.directions = rng.normal(0, 1 / WIDTH, (len(mean), COSINES))
        self.shifts = rng.uniform(0, 2 * np.pi, COSINES)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        z = np.clip((x - self.mean) / self.scale, -8, 8)
        return np.c_[np.cos(z @ self.directions + self.shifts) * np.sqrt(2 / COSINES), np.ones(len(x))]


def isotonic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising function closest to ``y``, by pooling neighbours that fall; one count is added
    to either label of each pool, so that none is certain."""
    pools: list[list[float]] = []
    for at, value in sorted(zip(x.tolist(), y.tolist())):
        pools.append([value, 1, at, at])
        while len(pools) > 1 and (pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]):
            total, n, _, last = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2], last]
    points = np.array([(at, (total + 0.5) / (n + 1)) for total, n, first, last in pools for at in (first, last)])
    if not len(points):
        return np.zeros(1), np.full(1, 0.5)
    return points[:, 0], np.maximum.accumulate(points[:, 1])


def quality_of(
    docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], id_col: str = "doc_id", text_col: str = "text",
    label: str = "quality", max_labelled: int = MAX_LABELLED,
) -> Column:
    """Fit the model and return a column for ``docs``: the probability that ``text_col`` is of good quality.

    Learns from at most ``max_labelled`` labelled documents that ``learn`` (given the id column) allows;
    without any, every score is one half.
    """
    spark = docs.sparkSession
    ship_package(spark)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pa.array([statistics(t.as_py()) for t in batch["text"]], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([x, batch["y"], batch["spare"]], ["x", "y", "spare"])

    work = run_dir(spark, "quality")
    labelled_sample(docs, labels, label, learn, id_col, text_col, max_labelled).mapInArrow(
        describe, "x array<double>, y int, spare boolean"
    ).write.parquet(work)
    sample = spark.read.parquet(work)
    at = F.posexplode("x").alias("k", "v")
    moments = sample.select(at).groupBy("k").agg(F.avg("v").alias("mean"), F.stddev_pop("v").alias("sd")).orderBy("k").toPandas()
    if moments.empty:
        return F.lit(0.5)
    cosines = Cosines(moments["mean"].to_numpy(), moments["sd"].to_numpy() + 1e-3)

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((COSINES + 1, COSINES + 2))
        for batch in batches:
            if batch.num_rows:
                z = cosines(np.stack(batch["x"].to_numpy(zero_copy_only=False)))
                total += z.T @ np.c_[z, batch["y"].to_numpy()]
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    parts = sample.filter(~F.col("spare")).select("x", "y").coalesce(16).mapInArrow(equations, "sums binary").collect()
    sums = sum(np.frombuffer(p["sums"]).reshape(COSINES + 1, COSINES + 2) for p in parts)
    fitted = np.linalg.solve(sums[:, :-1] + RIDGE * np.eye(COSINES + 1), sums[:, -1])
    spare = sample.filter("spare").select("x", "y").toPandas()
    known = cosines(np.stack(spare["x"])) @ fitted if len(spare) else np.zeros(0)
    xs, ys = isotonic(known, spare["y"].to_numpy(float))

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            x = np.array([statistics(t.as_py()) for t in batch]).reshape(len(batch), -1)
            yield pa.array(np.interp(cosines(x) @ fitted, xs, ys) if len(x) else [], pa.float64())

    return F.arrow_udf(score, "double")(F.col(text_col))


def score_quality(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], id_col: str = "doc_id", **settings) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``score`` and ``predicted`` (1 from a score of one half)."""
    scores = docs.select(F.col(id_col), quality_of(docs, labels, learn, id_col, **settings).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], **settings) -> DataFrame:
    """The rows of ``docs`` with a score of one half or more, with the same columns."""
    score = free_name(docs, "quality_score")
    return docs.withColumn(score, quality_of(docs, labels, learn, **settings)).filter(F.col(score) >= 0.5).drop(score)
