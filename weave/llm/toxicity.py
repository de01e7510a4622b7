"""Toxicity scores from class-conditional Kneser-Ney models.

Two models give the probability of each expression (a word without the punctuation around it) in toxic and
in ordinary text. Counts are lowered by a discount, and what that frees goes to the expression's stem, by the
number of different expressions with that stem, then to stem counts that both models share. So new forms of a
known insult are recognised, and expressions that neither class has enough of weigh next to nothing.

Few words of a toxic text are toxic. It is therefore taken as ordinary text with a share ``mix`` of toxic
expressions, and the score compares its log-likelihood with that of ordinary text, per word. Documents kept
back from training turn this into a probability. A null or empty text has no toxic expression.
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

STEM = 4
DISCOUNT = 0.75
MIX = 0.005
PUNCTUATION = "".join(map(chr, [*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)])) + "«»“”„‘’…¡¿–—"
KEPT = 500_000


class Weights(dict):
    """What a word adds to the log-likelihood ratio of a text; remembers recent words."""

    def __init__(self, expressions: dict[str, float], stems: dict[str, float], other: float):
        self.expressions, self.stems, self.other = expressions, stems, other

    def __missing__(self, word: str) -> float:
        bare = word.strip(PUNCTUATION)
        weight = self.expressions.get(bare)
        if weight is None:
            weight = self.stems.get(bare[:STEM], self.other) if bare else 0.0
        if len(self) < KEPT and len(word) < 64:
            self[word] = weight
        return weight

    def ratio(self, text: str | None) -> float:
        found = (text or "").lower().split()
        return sum(map(self.__getitem__, found)) / (len(found) + 1)


def expression_counts(sample: DataFrame) -> DataFrame:
    """``word`` with its number of occurrences in toxic (``n1``) and ordinary (``n0``) texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: tuple[Counter[str], Counter[str]] = Counter(), Counter()
            for text, y in zip(batch["text"], batch["y"].to_pylist()):
                counts[y > 0].update((text.as_py() or "").lower().split())
            for y, found in enumerate(counts):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64()), pa.array([y] * len(found), pa.int32())],
                    ["word", "n", "y"],
                )

    bare = F.btrim("word", F.lit(PUNCTUATION)).alias("word")
    per_class = [F.sum(F.when(F.col("y") == y, F.col("n")).otherwise(0)).alias(f"n{y}") for y in (0, 1)]
    return sample.select("text", "y").mapInArrow(run, "word string, n bigint, y int").groupBy(bare).agg(*per_class).filter("word != ''")


def train(sample: DataFrame) -> Weights:
    """Estimate both models on ``sample`` (text, y) and keep the weights that differ from their stem's."""
    spark = sample.sparkSession
    work = run_dir(spark, "toxicity")
    expression_counts(sample).write.parquet(work)
    words = spark.read.parquet(work).withColumn("stem", F.substring("word", 1, STEM))
    size = words.agg(
        *[x for y in (0, 1) for x in (F.sum(f"n{y}").alias(f"tokens{y}"), F.count_if(F.col(f"n{y}") > 0).alias(f"types{y}"))]
    ).first()
    if not size["types0"] or not size["types1"]:
        return Weights({}, {}, 0.0)
    stems = words.groupBy("stem").agg(
        F.count(F.lit(1)).alias("types"), F.count_if(F.col("n0") > 0).alias("s0"), F.count_if(F.col("n1") > 0).alias("s1")
    )
    per = stems.agg(F.count_if(F.col("s0") > 0).alias("stems0"), F.count_if(F.col("s1") > 0).alias("stems1"), F.count(F.lit(1)).alias("stems")).first()
    shared = (F.col("s0") + F.col("s1") + 1) / (size["types0"] + size["types1"] + per["stems"] + 1)

    def of_stem(y: int, seen: Column, common: Column) -> Column:
        return F.greatest(seen - DISCOUNT, F.lit(0.0)) / size[f"types{y}"] + DISCOUNT * per[f"stems{y}"] / size[f"types{y}"] * common

    def freed(y: int) -> float:
        return DISCOUNT * size[f"types{y}"] / size[f"tokens{y}"]

    def weight(toxic: Column, ordinary: Column) -> Column:
        return F.log1p(MIX * (toxic / ordinary - 1))

    stems = stems.select("stem", "types", *[(freed(y) * of_stem(y, F.col(f"s{y}"), shared)).alias(f"q{y}") for y in (0, 1)])
    stems = stems.withColumn("stem_weight", weight(F.col("q1"), F.col("q0")))
    ordinary, toxic = (
        F.greatest(F.col(f"n{y}") - DISCOUNT, F.lit(0.0)) / size[f"tokens{y}"] + F.col(f"q{y}") / (F.col("types") + 1) for y in (0, 1)
    )
    expressions = (
        words.join(stems, "stem").select("word", weight(toxic, ordinary).alias("weight"), "stem_weight")
        .filter(F.abs(F.col("weight") - F.col("stem_weight")) > 0.002)
    )
    other = float(np.log1p(MIX * (freed(1) * per["stems1"] / size["types1"] / (freed(0) * per["stems0"] / size["types0"]) - 1)))
    kept = stems.filter(F.abs(F.col("stem_weight") - other) > 0.002).select("stem", "stem_weight")
    return Weights(dict(expressions.select("word", "weight").toPandas().itertuples(index=False)), dict(kept.toPandas().itertuples(index=False)), other)


def logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-2) -> tuple[float, float]:
    """Slope and offset of P(y = 1 | x), by Newton's method with a small penalty on the slope."""
    if len(set(y.tolist())) < 2:
        return 0.0, 4.0 if len(y) and y[0] else -4.0
    scale = x.std() or 1.0
    design, w = np.c_[x / scale, np.ones(len(x))], np.zeros(2)
    penalty = np.diag([ridge, 1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        hessian = (design * (p * (1 - p))[:, None]).T @ design + penalty
        step = np.linalg.solve(hessian, design.T @ (y - p) - penalty @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w[0] / scale, w[1]


def toxicity_of(
    docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], id_col: str = "doc_id", text_col: str = "text",
    label: str = "toxic", max_labelled: int = MAX_LABELLED,
) -> Column:
    """Train the models and return a column for ``docs``: the probability that ``text_col`` is toxic.

    Learns from at most ``max_labelled`` labelled documents that ``learn`` (given the id column) allows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work = run_dir(spark, "toxicity-sample")
    labelled_sample(docs, labels, label, learn, id_col, text_col, max_labelled).write.parquet(work)
    sample = spark.read.parquet(work)
    weights = train(sample.filter(~F.col("spare")))
    model = spark.sparkContext.broadcast((weights.expressions, weights.stems, weights.other))
    workers: dict[int, Weights] = {}

    def ratio(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not workers:
            workers[0] = Weights(*model.value)
        for batch in texts:
            yield pa.array([workers[0].ratio(t.as_py()) for t in batch], pa.float64())

    ratio_of = F.arrow_udf(ratio, "double")
    spare = sample.filter("spare").select(ratio_of("text").alias("x"), "y").toPandas()
    slope, offset = logistic(spare["x"].to_numpy(float), spare["y"].to_numpy(float))
    return 1 / (1 + F.exp(-(ratio_of(F.col(text_col)) * float(slope) + float(offset))))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], id_col: str = "doc_id", **settings) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``score`` and ``predicted`` (1 from a score of one half)."""
    scores = docs.select(F.col(id_col), toxicity_of(docs, labels, learn, id_col, **settings).alias("score"))
    return scores.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, learn: Callable[[Column], Column], **settings) -> DataFrame:
    """The rows of ``docs`` with a score below one half, with the same columns."""
    score = free_name(docs, "toxicity_score")
    return docs.withColumn(score, toxicity_of(docs, labels, learn, **settings)).filter(F.col(score) < 0.5).drop(score)
