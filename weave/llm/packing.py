"""Packing tokenised documents into sequences of a fixed length with next to no padding.

Whole windows are cut from long documents as they come. The rest of each document waits in a bounded pool.
Windows are filled from the pool by minimum bin slack: the longest rest is placed first, then a subset-sum
search over the waiting lengths, held as a bit set, finds the sum closest to the remaining capacity.
Backtracking gives how often each length is used, and the same choice fills as many windows as the pool
allows. Where no sum fills a window, another waiting piece is cut to the room left and its rest waits on.
What is left at the end of a partition, less than a window, is cut into powers of two, which need no padding.

Every partition packs its own documents, so there is no shuffle and a lost task is simply run again. The
result is the same when the input is read in the same partitions.

A null text counts as empty; an empty text is one id, the end of a document.
"""

from __future__ import annotations

import array
import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weave.llm.byte_bpe import PATTERN, CachedIds, read_ranks
from weave.session import ship_package

END_ID = 1
POOL = 8192
COLUMNS = "start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"


class LibraryEncoder(CachedIds):
    """Ids from the tokenizer library, kept for frequent words."""

    def __init__(self, vocabulary: bytes):
        self.library = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=read_ranks(vocabulary), special_tokens={})

    def fresh(self, text: str) -> bytes:
        return array.array("I", self.library.encode_ordinary(text)).tobytes()


_encoders: dict[str, LibraryEncoder] = {}


def worker_encoder(vocabulary: bytes) -> LibraryEncoder:
    """The encoder of a rank file's content, built once in each Python worker."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = LibraryEncoder(vocabulary)
    return _encoders[key]


def closest_fill(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How often to use each length so that the sum comes closest to ``capacity`` without passing it.

    Bit s of the set is on when the lengths seen so far can sum to s.
    """
    reachable, steps, limit = 1, [], (1 << capacity + 1) - 1
    for length in sorted((n for n in counts if n <= capacity), reverse=True):
        steps.append((length, reachable))
        left, block = min(counts[length], capacity // length), 1
        while left:
            block = min(block, left)
            reachable |= reachable << block * length & limit
            left -= block
            block *= 2
        if reachable >> capacity & 1:
            break
    total, used = reachable.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            used[length] = used.get(length, 0) + 1
    return used


class Packer:
    """Packs pieces ``(doc, start, ids, doc_tokens)`` into numbered sequences of ``window`` ids."""

    def __init__(self, window: int, first_sequence: int, most_waiting: int = POOL):
        self.window, self.sequence, self.most_waiting = window, first_sequence, most_waiting
        self.pool: dict[int, list[tuple]] = {}
        self.waiting = 0
        self.rows: list[tuple] = []

    def place(self, pieces: list[tuple]) -> None:
        """Write one sequence that holds ``pieces`` in order."""
        offset = 0
        for doc, start, ids, doc_tokens in pieces:
            self.rows.append((doc, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, self.sequence, offset, ids))
            offset += len(ids)
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> None:
        whole = len(ids) - len(ids) % self.window
        for start in range(0, whole, self.window):
            self.place([(doc, start, ids[start : start + self.window], len(ids))])
        if whole < len(ids):
            self.pool.setdefault(len(ids) - whole, []).append((doc, whole, ids[whole:].copy(), len(ids)))
            self.waiting += 1
        if self.waiting >= self.most_waiting:
            self.fill(self.most_waiting // 2)

    def fill(self, keep: int) -> None:
        """Fill whole windows until at most ``keep`` pieces wait, or until all that wait don't fill one."""
        while self.waiting > keep:
            counts = {n: len(pieces) for n, pieces in self.pool.items()}
            longest = max(counts)
            counts[longest] -= 1
            used = closest_fill(counts, self.window - longest)
            used[longest] = used.get(longest, 0) + 1
            room, needed, cut = self.window - sum(n * k for n, k in used.items()), dict(used), 0
            if room:
                # Every piece not used is longer than the room; a shorter one would have been part of the sum.
                cut = max((n for n, pieces in self.pool.items() if len(pieces) > used.get(n, 0)), default=0)
                if not cut:
                    return
                needed[cut] = needed.get(cut, 0) + 1
            rests = []
            for _ in range(min(len(self.pool[n]) // k for n, k in needed.items())):
                pieces = [self.pool[n].pop() for n, k in used.items() for _ in range(k)]
                if cut:
                    doc, start, ids, doc_tokens = self.pool[cut].pop()
                    pieces.append((doc, start, ids[:room], doc_tokens))
                    rests.append((doc, start + room, ids[room:], doc_tokens))
                self.place(pieces)
                self.waiting -= sum(used.values())
            if rests:
                self.pool.setdefault(cut - room, []).extend(rests)
            self.pool = {n: pieces for n, pieces in self.pool.items() if pieces}

    def finish(self) -> None:
        """Place all that waits: fill whole windows, then join the rest and cut it into powers of two."""
        self.fill(0)
        rest = [p for n in sorted(self.pool, reverse=True) for p in self.pool[n]]
        left = sum(len(p[2]) for p in rest)
        self.pool, self.waiting = {}, 0
        while left:
            room = size = 1 << left.bit_length() - 1
            pieces = []
            while room:
                doc, start, ids, doc_tokens = rest.pop(0)
                pieces.append((doc, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    rest.insert(0, (doc, start + room, ids[room:], doc_tokens))
                room -= len(pieces[-1][2])
            self.place(pieces)
            left -= size


def pack_documents(
    docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", window: int = 2048, most_waiting: int = POOL,
    with_ids: bool = False,
) -> DataFrame:
    """One row per piece of a document: ``id_col``, ``start`` (ids before it in its document), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers), ``doc_tokens``, ``sequence_id``, ``offset``,
    and with ``with_ids`` the piece's ``ids`` themselves. A sequence is the ids of its pieces in the order of ``offset``.

    ``rank_file`` is read here and sent to the executors; it holds the fixed vocabulary. Each task keeps fewer than
    ``most_waiting`` pieces in its pool.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = worker_encoder(vocabulary.value), np.array([END_ID], dtype="<u4")
        packer = Packer(window, TaskContext.get().partitionId() << 33, most_waiting)
        id_type = None

        def ready() -> pa.RecordBatch:
            *columns, pieces = list(zip(*packer.rows)) or [()] * 8
            packer.rows = []
            arrays = [pa.array(columns[0], id_type), *[pa.array(c, pa.int64()) for c in columns[1:]]]
            names = ["id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                ends = np.cumsum([0, *map(len, pieces)], dtype=np.int32)
                arrays.append(pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int32), *pieces]).astype(np.int32)))
                names.append("ids")
            return pa.RecordBatch.from_arrays(arrays, names)

        for batch in batches:
            id_type = batch["id"].type
            for doc, text in zip(batch["id"].to_pylist(), batch["text"]):
                packer.add(doc, np.concatenate([encoder.encode(text.as_py()), end]))
            yield ready()
        if id_type is not None:
            packer.finish()
            yield ready()

    columns = f"{COLUMNS}, ids array<int>" if with_ids else COLUMNS
    return rows.mapInArrow(run, f"id {kind}, {columns}").withColumnRenamed("id", id_col)
