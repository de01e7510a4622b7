"""Near-duplicate detection by word-shingle similarity, with SetSketch registers.

A document is the set of its distinct shingles. Two documents are linked when their sets' intersection holds at least
``min_percent`` of the union; links are followed to whole groups.

Each set is summarised by registers. A register is the smallest hash value that its own hash function gives to any
member, rounded down on an exponential scale and cut off at zero. Registers of parts of a set merge by taking
the larger one, and two sets agree in a register about as often as they share members. Runs of registers (bands) name
buckets: linked sets meet in one with a chance of more than 0.999995. For sets that meet, the numbers of registers in
which one is above, below or equal to the other give the likelihood of every similarity. Pairs for which a link
is e^12 times less likely than the best explanation are left out; the others are confirmed on their full sets.

Documents with equal sets are one node. A bucket's nodes are first compared with two of them: one that differs from
bucket to bucket, and the one that meets most others. This joins most of a large group. What is left are nodes that meet some of another group. Their shingles are put
in one order, rare ones first. Two linked sets share so much that their first common shingle comes early in both, so
only nodes for which it does are compared. Edited copies of one text each start with shingles of their own; those
too far apart for a link are thus never paired, and yet no link is left out.

A text of fewer words than a shingle is one shingle. A text without words, null included, has an empty set and is
linked with nothing. Repeated rows share all their results, so each of them is kept or none. Rows without an id join groups
but don't name them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weave.llm.components import connected_components
from weave.llm.text import free_name, words
from weave.session import run_dir, ship_package

BANDS, BAND = 32, 5
REGISTERS = BANDS * BAND
BASE = 1.01  # each register value stands for minima 1 % smaller than the one before
RATE = 64.0  # keeps the registers of the smallest sets above zero
MAX_LOG_RATIO = 12.0
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, (REGISTERS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, shingle: int) -> np.ndarray:
    """The distinct 64-bit hashes of the shingles of ``text``, in ascending order."""
    parts = words(text)
    if not parts:
        return np.empty(0, np.uint64)
    joined = b" ".join(parts)
    ends = np.cumsum([len(w) + 1 for w in parts]) - 1
    stops = ends[min(shingle, len(parts)) - 1 :].tolist()
    starts = [0, *(ends[: len(stops) - 1] + 1).tolist()]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(joined[a:b]) for a, b in zip(starts, stops)), np.uint64, len(stops)))


def registers(members: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes; all zero for the empty set."""
    least = np.full(REGISTERS, (1 << 64) - 1, np.uint64)
    for at in range(0, len(members), 1024):
        np.minimum(least, (members[at : at + 1024] * _FACTORS).min(axis=1), out=least)
    if not len(members):
        return np.zeros(REGISTERS, np.uint16)
    waits = -np.log1p(-np.minimum((least.astype(np.float64) + 0.5) / 2.0**64, 1 - 2.0**-53)) / RATE
    return np.maximum(np.floor(1 - np.log(waits) / math.log(BASE)), 0).astype(np.uint16)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """Per row of ``docs``: ``id``, ``size`` of its set, ``node`` (the set's own hash), ``sketch`` and ``members``."""
    ship_package(docs.sparkSession)
    names = ["id", "size", "node", "sketch", "members"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):  # sets are about as large as the texts
                part = batch.slice(at, 500)
                sets = [shingle_set(t.as_py(), shingle) for t in part["text"]]
                nodes = np.array([xxhash.xxh64_intdigest(s.tobytes()) for s in sets], np.uint64).view(np.int64)
                sketches = [registers(s).tobytes() for s in sets]
                columns = [part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(nodes), pa.array(sketches, pa.binary()),
                           pa.array([s.tobytes() for s in sets], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, size long, node long, sketch binary, members binary")


def _for_both(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """``pairs`` (u, v) with ``column`` of both nodes as ``a`` and ``b``, and their sizes."""
    for end, name in (("u", "a"), ("v", "b")):
        pairs = pairs.join(nodes.select(F.col("node").alias(end), F.col(column).alias(name), F.col("size").alias(f"size_{name}")), end)
    return pairs


def log_likelihoods(above: np.ndarray, below: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, similarity: np.ndarray) -> np.ndarray:
    """Log likelihood of each ``similarity`` when ``above`` and ``below`` of the registers of a lie above and below those of b."""
    share = size_a / (size_a + size_b)

    def chance(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / math.log(BASE), 1e-9, 1)

    up, down = chance(share - (1 - share) * similarity), chance(1 - share - share * similarity)
    return above * np.log(up) + below * np.log(down) + (REGISTERS - above - below) * np.log(np.maximum(1 - up - down, 1e-9))


def likely_links(pairs: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` whose registers don't speak against a link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint16).reshape(-1, REGISTERS) for c in "ab")
            sizes = [batch[c].to_numpy().astype(np.float64)[:, None] for c in ("size_a", "size_b")]
            above, below = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
            most = np.minimum(*sizes) / np.maximum(*sizes)  # no similarity can be higher than this
            grid = np.linspace(0, 1, 41)[None, :] * most
            best = log_likelihoods(above, below, *sizes, grid).max(axis=1)
            linked = log_likelihoods(above, below, *sizes, min_percent / 100 + np.linspace(0, 1, 9) * np.maximum(most - min_percent / 100, 0)).max(axis=1)
            yield batch.select(["u", "v"]).filter(pa.array(linked >= best - MAX_LOG_RATIO))

    return _for_both(pairs, nodes, "sketch").mapInArrow(run, "u long, v long")


def confirmed_links(pairs: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """The ``pairs`` whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["a"], batch["b"]):
                a, b = np.frombuffer(x.as_py(), np.uint64), np.frombuffer(y.as_py(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * shared >= min_percent * (len(a) + len(b) - shared))
            yield batch.select(["u", "v"]).filter(pa.array(keep, pa.bool_()))

    return _for_both(pairs, nodes, "members").mapInArrow(run, "u long, v long")


def exploded_sets(sets: DataFrame) -> DataFrame:
    """One row per ``node`` and ``shingle`` of its set, given in ``members``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.slice(at, 100)
                members = [np.frombuffer(m.as_py(), np.int64) for m in part["members"]]
                nodes = np.repeat(part["node"].to_numpy(), [len(m) for m in members])
                yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(np.concatenate(members))], ["node", "shingle"])

    return sets.select("node", "members").mapInArrow(run, "node long, shingle long")


def early_shingles(shingles: DataFrame, nodes: DataFrame, min_percent: int) -> DataFrame:
    """The shingles by which a set may first meet a linked one, when all sets are put in one order, rare shingles first.

    Returns ``nodes`` (node, size, root) with ``shingle`` and ``left``, the number of members from there on."""
    counted = shingles.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("shingle")))
    # Shingles of a single set come first of all. They meet nothing and only take up places.
    met = counted.filter("n > 1").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("met"))
    enough = F.ceil(F.col("size") * min_percent / 100).cast("int")  # any linked set shares at least as many
    early = F.slice("met", F.lit(1), F.greatest(F.size("met") - enough + 1, F.lit(0)))
    placed = met.join(nodes, "node").select(*nodes.columns, F.size("met").alias("places"), F.posexplode(early).alias("at", "m"))
    return placed.select(*nodes.columns, F.col("m.shingle").alias("shingle"), (F.col("places") - F.col("at")).alias("left"))


def early_meetings(early: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (u, v) of nodes with different roots that may be linked, given their ``early_shingles``.

    Linked sets of a and b members share at least min_percent * (a + b) / (100 + min_percent) of them. None comes before the
    first one that they share, so from there on both must have as many left."""
    other = early.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "size", "root", "left")])
    room = F.least("left", "other_left") * (100 + min_percent) >= (F.col("size") + F.col("other_size")) * min_percent
    met = early.join(other, "shingle").filter("node < other_node AND root != other_root").filter(room)
    return met.select(F.col("node").alias("u"), F.col("other_node").alias("v"))


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4, min_percent: int = 80
) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles``, ``component_id`` (the smallest id in its group) and ``kept``,
    true for that document."""
    spark = docs.sparkSession
    work = run_dir(spark, "setsketch")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    rows = stored(sketch_documents(docs, id_col, text_col, shingle), "sketches")
    filled = rows.filter("size > 0")
    nodes = stored(filled.groupBy("node").agg(F.min("id").alias("least_id"), F.first("size").alias("size"), F.first("sketch").alias("sketch")), "nodes")

    keys = [F.xxhash64(F.lit(k), F.substring("sketch", 2 * BAND * k + 1, 2 * BAND)) for k in range(BANDS)]
    entries = nodes.select("node", "size", F.explode(F.array(*keys)).alias("bucket"))
    centre = F.min(F.struct(F.xxhash64("bucket", "node"), "node", "size"))
    centres = stored(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), centre.alias("centre")).filter("n > 1"), "centres")
    shared = stored(entries.join(centres, "bucket").select("bucket", "node", "size", "n", "centre"), "shared")
    meetings = shared.groupBy("node").agg(F.sum("n").alias("meetings"))
    hubs = shared.join(meetings, "node").groupBy("bucket").agg(F.max(F.struct("meetings", "node", "size")).alias("hub"))

    def similar_size(a: str, b: str):
        return F.least(a, b) * 100 >= F.greatest(a, b) * min_percent

    def confirm(pairs: DataFrame, name: str) -> DataFrame:
        """Links among ``pairs``, each compared once."""
        likely = stored(likely_links(pairs.distinct(), nodes, min_percent), f"{name}-likely")
        # Stored, so that its size is known: where it is small, the sets of all other nodes aren't shuffled.
        ends = stored(likely.select(F.explode(F.array("u", "v")).alias("node")).distinct(), f"{name}-ends")
        members = filled.select("node", "size", "members").join(ends, "node", "left_semi").dropDuplicates(["node"])
        return stored(confirmed_links(likely, stored(members, f"{name}-sets"), min_percent), name)

    def pair(a: str, b: str):
        return F.least(a, b).alias("u"), F.greatest(a, b).alias("v")

    centred = [df.select("node", "size", F.col(f"{c}.node").alias("centre"), F.col(f"{c}.size").alias("centre_size"))
               for df, c in ((shared, "centre"), (shared.join(hubs, "bucket"), "hub"))]
    centred = centred[0].unionByName(centred[1]).filter(F.col("node") != F.col("centre")).filter(similar_size("size", "centre_size"))
    links = confirm(centred.select(*pair("node", "centre")), "first")
    groups = stored(connected_components(links), "first-groups")
    apart = stored(
        shared.join(groups, "node", "left").select("bucket", "node", "size", F.coalesce("root", "node").alias("root")), "rest"
    )
    mixed = apart.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high").select("bucket")
    apart = stored(apart.join(mixed, "bucket", "left_semi").select("node", "size", "root").distinct(), "apart")
    sets = filled.select("node", "members").join(apart, "node", "left_semi").dropDuplicates(["node"])
    missed = early_meetings(stored(early_shingles(exploded_sets(sets), apart, min_percent), "early"), min_percent)
    links = links.unionByName(confirm(missed, "second"))
    groups = connected_components(links)

    least = nodes.join(groups, "node", "left").select("node", "least_id", F.coalesce("root", "node").alias("root"))
    ids = least.groupBy("root").agg(F.min("least_id").alias("component_id"))
    components = stored(least.join(ids, "root").select("node", "component_id"), "components")
    found = filled.join(components, "node").select("id", "size", "component_id").unionByName(
        rows.filter("size = 0").select("id", "size", F.col("id").alias("component_id"))
    )
    return found.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **settings) -> DataFrame:
    """The rows of ``docs`` that are kept: of each group of linked documents, the one with the smallest id.

    Rows without an id all stay, and so do all rows of an id that is kept.
    """
    gone = near_duplicates(docs, id_col, **settings).filter(~F.col("kept")).select(F.col(id_col).alias(free_name(docs, "gone")))
    return docs.join(gone, docs[id_col] == gone[gone.columns[0]], "left_anti")
