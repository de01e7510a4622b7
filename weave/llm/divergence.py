"""Source divergence audit: how far the vocabulary of each source lies from that of its language and of other sources.

Only terms found in at least ``min_docs`` documents of a language count. To find them without shuffling the long
tail of rare terms, byte prefixes are refined level by level: each level counts the distinct documents of every term
up to a length, and of the prefixes of longer terms. A prefix in too few documents can't lead to a term in enough of
them, so the next level only looks at terms whose prefix was kept. Levels end when no kept prefix is left, at
which point every kept term is complete and counted.

Each task merges what it read before anything is shuffled, so a hot source or term costs one row per task. The
kept prefixes go to the tasks as a bit table of fixed size: where two prefixes share a bit, a rare term may be
counted in vain, but the exact count drops it.

Shares are whole numbers, p = 1 + floor(10^9 (count + 1) / (all + terms)). The divergence of p from q sums
floor((p - q)^2 / q), all in exact arithmetic. Null texts, languages and sources count as empty text. A source
without kept terms is still compared with the others. Repeated rows are documents of their own.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weave.session import run_dir, ship_package

# Letters and everything beyond ASCII belong to terms; A-Z are lower-cased, the rest separates.
_TERM_BYTES = bytes(b if b >= 0x80 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
FIRST_PREFIX = 8  # bytes; each level's prefixes are eight times as long
PREFIX_BITS = 1 << 24
MAX_HELD = 400_000  # different terms and prefixes that a task merges before it sends them on
_SCALE = 1_000_000_000


def count_level(docs: DataFrame, above: int, length: int, kept: np.ndarray | None) -> DataFrame:
    """Per language, source and term of more than ``above`` and at most ``length`` bytes: ``docs`` and ``uses``.

    Longer terms are counted by their first ``length`` bytes, with null in ``source`` and ``uses``. Terms whose prefix of
    ``above`` bytes isn't in the bit table ``kept`` are left out. The same key may come in several rows.
    """
    names = ["lang", "source", "term", "docs", "uses"]

    def rows(held: dict) -> pa.RecordBatch:
        out = []
        for (lang, source), (docs_with, uses, prefixes) in held.items():
            if kept is not None:
                start = zlib.crc32(lang.encode("utf-8", "replace") + b"\0")
                for found in docs_with, prefixes:
                    slots = np.fromiter((zlib.crc32(t[:above], start) for t in found), np.int64, len(found)) % PREFIX_BITS
                    for t in compress(list(found), (kept[slots >> 3] >> (slots & 7) & 1) == 0):
                        del found[t]
            out += [(lang, source, t, n, uses[t]) for t, n in docs_with.items()]
            out += [(lang, None, p, n, None) for p, n in prefixes.items()]
        types = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 5, types)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = defaultdict(lambda: (Counter(), Counter(), Counter()))
        size = 0
        for batch in batches:
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
                docs_with, uses, prefixes = held[lang, source]
                size -= len(docs_with) + len(prefixes)
                terms = text.as_py().translate(_TERM_BYTES).split()
                whole = [t for t in terms if above < len(t) <= length]
                uses.update(whole)
                docs_with.update(set(whole))
                if len(whole) < len(terms):
                    prefixes.update({t[:length] for t in terms if len(t) > length})
                size += len(docs_with) + len(prefixes)
                if size > MAX_HELD:
                    yield rows(held)
                    held.clear()
                    size = 0
        yield rows(held)

    return docs.withColumn("text", F.col("text").cast("binary")).mapInArrow(run, "lang string, source string, term binary, docs long, uses long")


def kept_terms(docs: DataFrame, min_docs: int, work: str) -> DataFrame:
    """``lang``, ``term`` and ``counts`` (source, uses) of every term in at least ``min_docs`` documents of its language.

    ``docs`` has the text columns lang, source and text without nulls. ``work`` is a new folder for the levels.
    """
    spark = docs.sparkSession
    above, length, kept, levels = 0, FIRST_PREFIX, None, []
    complete = F.col("uses").isNotNull()
    while True:
        levels.append(f"{work}/terms-to-{length}")
        (
            count_level(docs, above, length, kept).withColumn("complete", complete)
            # Dealt by term, so that its sources and then their sum need no second shuffle.
            .repartition("lang", "term", "complete")
            .groupBy("lang", "term", "complete", "source").agg(F.sum("docs").alias("docs"), F.sum("uses").alias("uses"))
            .groupBy("lang", "term", "complete")
            .agg(F.sum("docs").alias("docs"), F.collect_list(F.when(complete, F.struct("source", "uses"))).alias("counts"))
            .filter(F.col("docs") >= min_docs)
            .write.parquet(levels[-1])
        )
        slot = F.crc32(F.concat(F.encode("lang", "UTF-8"), F.lit(b"\0"), F.col("term"))) % PREFIX_BITS
        table = (
            spark.read.parquet(levels[-1]).filter("NOT complete")
            .select(F.shiftright(slot, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(63).cast("int")).alias("bit"))
            .groupBy("at").agg(F.bit_or("bit").alias("bits")).toPandas()
        )
        if table.empty:
            terms = spark.read.parquet(*levels).filter("complete")
            return terms.select("lang", F.decode("term", "UTF-8").alias("term"), "counts")
        words = np.zeros(PREFIX_BITS // 64, np.int64)
        words[table["at"].to_numpy()] = table["bits"].to_numpy()
        kept, above, length = words.view(np.uint8), length, length * 8


def shares(uses: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10^9 (uses + 1) / total), by long division in steps that fit 64 bits."""
    rest, share = uses + 1, 0
    for _ in range(3):
        share, rest = share * 1000 + rest * 1000 // total, rest * 1000 % total
    return share + 1


def pair_sums(terms: DataFrame, groups: list) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: partial sums of the divergence of each source from each other one.

    ``groups`` has one row per language and source with its ``total``; the result has the square of that per task.
    """
    places: dict = defaultdict(dict)
    for g in groups:
        places[g.lang][g.source] = len(places[g.lang])
    totals = {lang: np.array([g.total for g in groups if g.lang == lang], np.int64) for lang in places}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(t), len(t)), np.int64) for lang, t in totals.items()}
        for batch in batches:
            by_lang = defaultdict(list)
            for lang, counts in zip(batch["lang"].to_pylist(), batch["counts"].to_pylist()):
                by_lang[lang].append(counts)
            for lang, rows in by_lang.items():
                total, place = totals[lang], places[lang]
                step = max(1, 1_000_000 // len(total))
                for at in range(0, len(rows), step):
                    part = rows[at : at + step]
                    uses = np.zeros((len(part), len(total)), np.int64)
                    for i, counts in enumerate(part):
                        for c in counts:
                            uses[i, place[c["source"]]] = c["uses"]
                    p = shares(uses, total)
                    for j in range(len(total)):
                        q = p[:, j : j + 1]
                        sums[lang][:, j] += ((p - q) ** 2 // q).sum(axis=0)
        out = [(lang, a, b, int(sums[lang][i, j])) for lang, at in places.items() for a, i in at.items() for b, j in at.items() if i != j]
        types = [pa.string(), pa.string(), pa.string(), pa.int64()]
        columns = [pa.array(c, t) for c, t in zip(zip(*out) if out else [()] * 4, types)]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    return terms.select("lang", "counts").mapInArrow(run, "lang string, source string, item string, value long")


def _share(uses: str, total: str) -> Column:
    return F.expr(f"1 + (CAST({uses} + 1 AS DECIMAL(20, 0)) * {_SCALE}) DIV {total}")


def source_divergence(
    docs: DataFrame, min_docs: int = 3, top: int = 200, lang_col: str = "lang", source_col: str = "source", text_col: str = "text"
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` of each source's divergences, greatest first.

    Part ``pair``: the divergence from each other source of the language, over all kept terms. Part ``term``: the
    ``top`` terms that the source uses more than its language does, each with its share of the divergence from it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = {"lang": lang_col, "source": source_col, "text": text_col}
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for n, c in names.items()])
    terms = kept_terms(docs, min_docs, run_dir(spark, "divergence"))

    uses = terms.select("lang", "term", F.inline("counts"), F.expr("aggregate(counts, 0L, (a, c) -> a + c.uses)").alias("lang_uses"))
    langs = terms.groupBy("lang").agg(
        F.count(F.lit(1)).alias("terms"), F.sum(F.expr("aggregate(counts, 0L, (a, c) -> a + c.uses)")).alias("lang_total")
    )
    groups = (
        docs.select("lang", "source").distinct()
        .join(uses.groupBy("lang", "source").agg(F.sum("uses").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .select("lang", "source", (F.coalesce("total", F.lit(0)) + F.coalesce("terms", F.lit(0))).alias("total"),
                (F.col("lang_total") + F.col("terms")).alias("lang_total"))
        .checkpoint()
    )
    # The report itself has a row for each two sources of a language, so one row a source is small beside it.
    sums = pair_sums(terms, groups.collect()).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = (
        groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").filter("source != item")
        .join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    )
    above = (
        uses.join(groups, ["lang", "source"])
        .select("lang", "source", F.col("term").alias("item"), _share("uses", "total").alias("p"), _share("lang_uses", "lang_total").alias("q"))
        .filter("p > q")
        .select("lang", "source", "item", F.expr("(p - q) * (p - q) DIV q").alias("value"))
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumn("part", F.lit("pair")).withColumn("rank", rank)
    above = above.withColumn("part", F.lit("term")).withColumn("rank", rank).filter(F.col("rank") <= top)
    return pairs.select(columns).unionByName(above.select(columns))
