"""Scoring texts with a class-based n-gram language model.

Every word of the training text has a class. The most frequent words get theirs by exchange clustering: each
word moves to the class that raises the likelihood of the training text most, until the rounds are over. All
rarer words count there as one class of their own, so no pair of words is left out. Each rarer word then joins
the class that suits its neighbours best by the same measure. The first placing knows the classes of the most
frequent words only, the next one those of all ``head`` words. Unseen words form one more class, whose
probability comes from the number of words seen once.

A word's probability is that of its class after the two classes before it, times that of the word within its
class. Class sequences are smoothed with shorter ones.

Texts are split once. Each word is then a 64-bit hash, and all later steps read those; two words with the same
hash would count as one, which is unlikely below a billion different words. Counts cover every training text.
Only tables of fixed size leave the executors: the ``head`` most frequent words, and counts of word pairs and
class triples. Rarer words find their counts and classes by a join.

Words are separated by ASCII white space, with A-Z lower-cased, and every text ends with one end token. A
null text counts as empty: it has the end token alone. With no training text at all, every word is unknown.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weave.llm.text import words
from weave.session import run_dir, ship_package

# Tokens that a task works on at once.
PORTION = 400_000
BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@dataclass(frozen=True)
class Settings:
    head: int = 131_072
    clustered: int = 2048
    classes: int = 32
    rounds: int = 8
    placings: int = 2
    discount: float = 0.7
    prior: float = 20.0


@contextmanager
def small_batches(spark: SparkSession, rows: int = 500) -> Iterator[None]:
    """Let tasks hand their Python workers few texts at once, as hashed texts are long; then restore the setting."""
    before = spark.conf.get(BATCH)
    spark.conf.set(BATCH, str(rows))
    try:
        yield
    finally:
        spark.conf.set(BATCH, before)


def hashes(tokens: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(tokens, dtype=object), categorize=False).view(np.int64)


# The end token: no word holds a space.
END = b" "
END_HASH = int(hashes([END])[0])


def hashed_texts(rows: DataFrame) -> DataFrame:
    """``rows`` (id, text, held_out) with a number per row, and the hashes of its words and end token for its text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                tokens = pa.array([hashes([*words(text.as_py()), END]).tobytes() for text in batch["text"]], pa.binary())
                numbers = pa.array(np.arange(row, row + len(tokens)))
                row += len(tokens)
                yield pa.RecordBatch.from_arrays([batch["id"], batch["held_out"], numbers, tokens], ["id", "held_out", "row", "tokens"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, held_out boolean, row bigint, tokens binary")


def unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers of all texts in a packed column, one text after the other, and where each text begins."""
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64) // np.dtype(kind).itemsize
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind), np.r_[0, ends[:-1]].astype(np.int64)


def portions(batches: Iterator[pa.RecordBatch], column: str = "tokens") -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``PORTION`` tokens, or of one longer text."""
    for batch in batches:
        if batch.num_rows:
            size = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64)
            cuts = [*np.unique(size // (8 * PORTION), return_index=True)[1].tolist(), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n`` over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches):
            found, times = np.unique(unpacked(batch["tokens"], np.int64)[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["word", "n"])

    return texts.select("tokens").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def summed(values: DataFrame, numbers: Callable[[pa.Array], np.ndarray], *shape: int) -> np.ndarray:
    """How often each number occurs in ``numbers(column)`` over the only column, as a table of ``shape``.

    Only numbers that occur are counted and sent.
    """
    name = values.columns[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, name):
            found, times = np.unique(numbers(batch[name]).astype(np.int32), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["number", "times"])

    total = np.zeros(int(np.prod(shape)), dtype=np.int64)
    sums = values.mapInArrow(count, "number int, times long").groupBy("number").agg(F.sum("times").alias("times")).toArrow()
    total[sums["number"].to_numpy()] = sums["times"].to_numpy()
    return total.reshape(shape)


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int, rest: bool = False) -> np.ndarray:
    """The class of every word, from ``pairs[v, w]``, how often word w follows word v.

    With ``rest``, the last word stands for all words without a number; it alone has class ``classes``.
    """
    size, free = len(pairs), len(pairs) - rest
    of = np.arange(size) % classes
    of[free:] = classes
    member = np.zeros((size, classes + rest))
    member[np.arange(size), of] = 1
    before, after = pairs.T @ member, pairs @ member
    between = member.T @ after
    firsts, seconds = pairs.sum(axis=1).astype(float), pairs.sum(axis=0).astype(float)
    n_first, n_second = firsts @ member, seconds @ member

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    for _ in range(rounds):
        moved = 0
        for w in range(free):
            a, own = of[w], pairs[w, w]
            into, out = before[w].copy(), after[w].copy()
            into[a] -= own
            out[a] -= own
            between[:, a] -= into
            between[a, :] -= out
            between[a, a] -= own
            n_first[a] -= firsts[w]
            n_second[a] -= seconds[w]
            now = f(between)
            gain_in, gain_out = f(between + into[:, None]) - now, f(between + out[None, :]) - now
            both = np.diag(between) + into + out + own
            gain = gain_in.sum(axis=0) - np.diag(gain_in) + gain_out.sum(axis=1) - np.diag(gain_out) + f(both) - np.diag(now)
            gain -= f(n_first + firsts[w]) - f(n_first) + f(n_second + seconds[w]) - f(n_second)
            b = int(np.argmax(gain[:classes]))
            between[:, b] += into
            between[b, :] += out
            between[b, b] += own
            n_first[b] += firsts[w]
            n_second[b] += seconds[w]
            if b != a:
                of[w] = b
                before[:, a] -= pairs[w]
                before[:, b] += pairs[w]
                after[:, a] -= pairs[:, w]
                after[:, b] += pairs[:, w]
                moved += 1
        if not moved:
            break
    return of


def gains(table: np.ndarray, owner: np.ndarray, neighbour: np.ndarray, times: np.ndarray) -> np.ndarray:
    """What each class gains when a word joins it, from ``table[neighbour, class]`` and the word's own neighbours.

    ``owner`` numbers the words from 0 in ascending order; each has at least one neighbour.
    """

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    first = np.flatnonzero(np.diff(owner, prepend=-1))
    total, more = table.sum(axis=0), np.add.reduceat(times, first)[:, None]
    found = f(table[neighbour] + times[:, None]) - f(table)[neighbour]
    return np.add.reduceat(found, first, axis=0) - f(total + more) + f(total)


def placed_words(train: DataFrame, known: pd.Index, class_of: np.ndarray, fixed: pd.Index, between: np.ndarray) -> DataFrame:
    """``word``, ``n`` and ``class`` of every word outside ``fixed``, placed by the classes of its neighbours.

    ``class_of`` follows ``known`` and ends with the class of all other words.
    """
    size = len(between)
    shared = train.sparkSession.sparkContext.broadcast((known, class_of, fixed))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, class_of, fixed = shared.value
        for batch in portions(batches):
            tokens = unpacked(batch["tokens"], np.int64)[0]
            c = class_of[known.get_indexer(tokens)].astype(np.int64)
            # The end token is fixed, so every free word has a token after it; the end of a text stands before the next.
            free = np.flatnonzero(fixed.get_indexer(tokens) < 0)
            before = np.r_[class_of[known.get_indexer([END_HASH])], c[:-1]]
            found, number = np.unique(tokens[free], return_inverse=True)
            seen = np.r_[number * 2 * size + before[free], (number * 2 + 1) * size + c[(free + 1) % len(c)]]
            seen, times = np.unique(seen, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found[seen // (2 * size)]), pa.array((seen % (2 * size)).astype(np.int32)), pa.array(times)], ["word", "side", "times"]
            )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 4096):
                batch = whole.slice(at, 4096)
                lists = batch["seen"]
                owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
                side, times = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
                left = side < size
                gain = gains(between, owner[left], side[left], times[left]) + gains(between.T, owner[~left], side[~left] - size, times[~left])
                n = np.bincount(owner[left], times[left]).astype(np.int64)
                best = np.argmax(gain[:, :-1], axis=1).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch["word"], pa.array(n), pa.array(best)], ["word", "n", "class"])

    # Dealt by word alone, both groupings need one shuffle; the most frequent words are fixed and not among these.
    seen = train.select("tokens").mapInArrow(neighbours, "word bigint, side int, times bigint").repartition("word")
    by_word = seen.groupBy("word", "side").agg(F.sum("times").alias("times")).groupBy("word")
    return by_word.agg(F.collect_list(F.struct("side", "times")).alias("seen")).mapInArrow(place, "word bigint, n bigint, class int")


def smoothed_triples(triples: np.ndarray, prior: float) -> np.ndarray:
    """log10 P(c | a, b) from counts[a, b, c]; each order adds ``prior`` counts from the shorter one."""
    one = triples.sum(axis=(0, 1)) + 1.0
    one /= one.sum()
    two = triples.sum(axis=0) + prior * one
    two /= two.sum(axis=1, keepdims=True)
    three = triples + prior * two[None]
    return np.log10(three / three.sum(axis=2, keepdims=True))


def with_unseen(sequence: np.ndarray, new: float) -> np.ndarray:
    """Give the last class, that of unseen words, probability ``new`` after any two classes; the others share the rest."""
    seen = sequence[..., :-1]
    seen = seen - np.log10((10**seen).sum(axis=2, keepdims=True)) + np.log10(1 - new)
    return np.concatenate([seen, np.full_like(sequence[..., -1:], np.log10(new))], axis=2)


def scored(docs: DataFrame, held_out: Column, id_col: str, text_col: str, settings: Settings) -> DataFrame:
    spark = docs.sparkSession
    ship_package(spark)
    work, classes = run_dir(spark, "class-lm"), settings.classes
    hashed_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), held_out.alias("held_out"))).write.parquet(f"{work}/texts")
    texts = spark.read.parquet(f"{work}/texts")
    train = texts.filter(~F.col("held_out"))
    word_counts(train).write.parquet(f"{work}/counts")
    counts = spark.read.parquet(f"{work}/counts")
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n"), F.count_if(F.col("n") == 1)).first()
    top = counts.orderBy(F.col("word") != END_HASH, F.desc("n"), "word").limit(settings.clustered).toArrow()
    fixed, clustered = pd.Index(top["word"].to_numpy()), len(top)

    def pair_numbers(tokens: pa.Array) -> np.ndarray:
        # The end token is word 0. It ends every text, so it also stands before the next one.
        ids = np.r_[0, fixed.get_indexer(unpacked(tokens, np.int64)[0])]
        ids[ids < 0] = clustered
        return ids[:-1] * (clustered + 1) + ids[1:]

    pairs = summed(train.select("tokens"), pair_numbers, clustered + 1, clustered + 1)
    class_of = exchange_classes(pairs, classes, settings.rounds, rest=True)
    member = np.eye(classes + 1)[class_of]
    between = member.T @ pairs @ member
    top_words = spark.createDataFrame(list(zip(top["word"].to_pylist(), top["n"].to_pylist(), class_of[:-1].tolist())), "word bigint, n bigint, class int")
    known = fixed
    for k in range(settings.placings):
        placed_words(train, known, class_of, fixed, between).unionByName(top_words).write.parquet(f"{work}/words-{k}")
        vocabulary = spark.read.parquet(f"{work}/words-{k}")
        head = vocabulary.orderBy(F.col("word") != END_HASH, F.desc("n"), "word").limit(settings.head).toArrow()
        known = pd.Index(head["word"].to_numpy())
        class_of = np.r_[head["class"].to_numpy(), classes]
    start = int(class_of[0])
    class_n = np.ones(classes + 1)
    for c, n in vocabulary.groupBy("class").agg(F.sum("n")).collect():
        class_n[c] = n

    # Texts look words up in this table; words outside it get the last entry.
    head_n = head["n"].to_numpy()
    within = np.log10(head_n / class_n[class_of[:-1]])
    base = np.log10((head_n + 1) / (total + distinct + 1))
    table = spark.sparkContext.broadcast((known, class_of.astype(np.uint8), np.r_[within, 0.0], np.r_[base, 0.0]))
    kind = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary()
    names = ["id", "held_out", "row", "word", "place", "n_tokens", "n_known", "base_score", "within", "codes"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per text a row with the classes of its tokens, and one for each word outside the table with its place."""
        known, class_of, within, base = table.value
        for batch in portions(batches):
            tokens, first = unpacked(batch["tokens"], np.int64)
            ids = known.get_indexer(tokens)
            sizes = np.diff(first, append=len(tokens))
            codes = class_of[ids].tobytes()
            sums = [np.add.reduceat(x, first) for x in ((ids >= 0).astype(np.int64), base[ids], within[ids])]
            columns = batch["row"], None, sizes, *sums, [codes[a : a + n] for a, n in zip(first.tolist(), sizes.tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["held_out"], batch["row"], *[pa.nulls(len(first), k) if c is None else pa.array(c, k) for c, k in zip(columns, kind)]], names
            )
            far = np.flatnonzero(ids < 0)
            owner = np.repeat(np.arange(len(first)), sizes)[far]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.nulls(len(far), batch["id"].type), pa.nulls(len(far), pa.bool_()), batch["row"].take(pa.array(owner)),
                    pa.array(tokens[far]), pa.array((far - first[owner]).astype(np.int32)), *[pa.nulls(len(far), k) for k in kind[2:]],
                ],
                names,
            )

    def complete(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        """The classes of each text's tokens, with those that the join has found."""
        for codes, far in batches:
            all_codes, first = unpacked(codes, np.uint8)
            place, found = (x.to_numpy(zero_copy_only=False) for x in far.flatten().flatten())
            all_codes = all_codes.copy()
            all_codes[np.repeat(first, far.value_lengths().to_numpy(zero_copy_only=False)) + place] = found
            done = all_codes.tobytes()
            yield pa.array([done[a:b] for a, b in zip(first.tolist(), [*first[1:].tolist(), len(done)])], pa.binary())

    n = F.coalesce("n", F.lit(0))
    is_far = F.col("place").isNotNull()
    sizes = F.array(*[F.lit(float(x)) for x in class_n])
    far_within = F.when(n > 0, F.log10(n / F.get(sizes, F.col("class")))).otherwise(0.0)
    far_base = F.log10((n + 1) / F.lit(float(total + distinct + 1)))
    encoded = texts.mapInArrow(
        encode,
        f"id {texts.schema['id'].dataType.simpleString()}, held_out boolean, row bigint, word bigint, place int, n_tokens bigint, "
        "n_known bigint, base_score double, within double, codes binary",
    )
    # A text's own row has its number for a word, which spreads these rows; it joins nothing.
    (
        encoded.join(vocabulary.withColumnRenamed("word", "known"), (F.col("word") == F.col("known")) & is_far, "left")
        .groupBy("row")
        .agg(
            F.max("id").alias(id_col),
            F.max("held_out").alias("held_out"),
            F.max("n_tokens").alias("n_tokens"),
            F.sum(F.when(is_far, (n > 0).cast("bigint")).otherwise(F.col("n_known"))).alias("n_known"),
            F.sum(F.when(is_far, far_base).otherwise(F.col("base_score"))).alias("base_score"),
            F.sum(F.when(is_far, far_within).otherwise(F.col("within"))).alias("within"),
            F.max("codes").alias("codes"),
            F.collect_list(F.when(is_far & (n > 0), F.struct("place", "class"))).alias("far"),
        )
        .withColumn("codes", F.arrow_udf(complete, "binary")("codes", "far"))
        .drop("row", "far")
        .write.parquet(f"{work}/coded")
    )
    table.unpersist()
    coded = spark.read.parquet(f"{work}/coded")
    size = classes + 1

    def triple_numbers(codes: pa.Array) -> np.ndarray:
        c, first = unpacked(codes, np.uint8)
        c = c.astype(np.int64)
        one, two = np.r_[start, c[:-1]], np.r_[start, start, c[:-2]][: len(c)]
        one[first] = two[first] = start
        second = first + 1
        two[second[second < len(c)]] = start
        return (two * size + one) * size + c

    triples = summed(coded.filter(~F.col("held_out")).select("codes"), triple_numbers, size, size, size)
    new = (settings.discount * once + 1) / (total + 2)
    sequence = spark.sparkContext.broadcast(with_unseen(smoothed_triples(triples, settings.prior), new).ravel())

    def follow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for codes in batches:
            yield pa.array(np.add.reduceat(sequence.value[triple_numbers(codes)], unpacked(codes, np.uint8)[1]) if len(codes) else [], pa.float64())

    return coded.withColumn("score", F.col("within") + F.arrow_udf(follow, "double")("codes")).select(
        id_col, "held_out", "n_tokens", "n_known",
        F.lit(int(total)).cast("bigint").alias("train_tokens"), "base_score", "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", settings: Settings = Settings()) -> DataFrame:
    """Train on the rows where ``held_out`` is false and score every row.

    Returns ``id_col``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under single-word counts plus one), ``score`` (under the model) and
    ``perplexity``.
    """
    with small_batches(docs.sparkSession):
        return scored(docs, held_out, id_col, text_col, settings)
