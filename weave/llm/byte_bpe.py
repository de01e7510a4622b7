"""Byte-level BPE encoding and decoding with a published vocabulary.

A text is split by the vocabulary's pattern and every match is encoded on its own. The bytes of a match are
mapped to Latin-1 characters, so that the trie of an Aho-Corasick automaton finds the longest vocabulary
entry at a position. Starting with the longest entries, an entry is accepted when it may follow the one before it:
when the merges, applied to just these two, would leave them apart. Otherwise a shorter entry is tried, and
when none is left the last choice is taken back. A sequence whose neighbours all pass is exactly what the
merges produce on the whole match, and no position is given up twice, so the time is linear. The answers
for neighbours, and the codes of recent matches, are kept in bounded memory of each Python worker.

A null text counts as empty; an empty text has no ids. Text is encoded as ordinary text, also where it
spells a special token.
"""

from __future__ import annotations

import array
import base64
import hashlib
import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weave.session import ship_package

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT = 600_000


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The vocabulary of a rank file: lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


class _WhiteSpaceRun(Exception):
    """A space next to other white space: the text can't be cut there."""


class CachedIds(dict):
    """Ids of whole texts, put together from kept ids of their words.

    The split pattern never joins a word to what precedes its space, so a text can be cut before every
    space that has no other white space beside it. Texts with longer runs are encoded in one piece.
    As a dict it maps such words, with their space, to packed ids of 4 bytes each.
    """

    def fresh(self, text: str) -> bytes:
        """The packed ids of ``text``, computed anew."""
        raise NotImplementedError

    def __missing__(self, word: str) -> bytes:
        if word[1:2].isspace() or word[-1:].isspace():
            raise _WhiteSpaceRun
        ids = self.fresh(word)
        if len(self) < KEPT and len(word) < 64:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """The ids of a whole text, as unsigned 32-bit numbers."""
        text = text or ""
        try:
            packed = self.fresh(text) if "\0" in text else b"".join(map(self.__getitem__, text.replace(" ", "\0 ").split("\0")))
        except _WhiteSpaceRun:
            packed = self.fresh(text)
        return np.frombuffer(packed, dtype="<u4")


class BytePairEncoder(CachedIds):
    """Encoding and decoding under the vocabulary ``ranks``."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.matches = regex.compile(pattern).findall
        self.chains: dict[tuple[bytes, int], list[tuple[float, bytes]]] = {}
        self.apart: dict[tuple[bytes, bytes], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for token in ranks:
            self.automaton.add_word(token.decode("latin-1"), token)
        self.longest = max(map(len, ranks))

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge into ``token`` joins: neighbours of lowest rank go first."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            found = [self.ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            at = found.index(min(found))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def chain(self, token: bytes, side: int) -> list[tuple[float, bytes]]:
        """How the outermost part of ``token`` grows, from one byte on, at its start (side 0) or end (-1).

        Each part comes with the rank of the merge that ends it; that of the whole token is infinite.
        """
        known = self.chains.get((token, side))
        if known is None:
            part, until, known = token, math.inf, []
            while True:
                known.append((until, part))
                if len(part) == 1:
                    break
                until, part = self.ranks[part], self.halves(part)[side]
            known.reverse()
            self.chains[token, side] = known
        return known

    def may_follow(self, before: bytes, token: bytes) -> bool:
        """Whether the merges, applied to both together, leave them apart: no merge across comes first.

        Of equal ranks the merge further left goes first.
        """
        known = self.apart.get((before, token))
        if known is None:
            left, right = self.chain(before, -1), self.chain(token, 0)
            i = j = 0
            while True:
                (left_ends, a), (right_ends, b) = left[i], right[j]
                across = self.ranks.get(a + b, math.inf)
                if across < left_ends and across <= right_ends and across < math.inf:
                    known = False
                    break
                if left_ends == right_ends == math.inf:
                    known = True
                    break
                if left_ends <= right_ends:
                    i += 1
                else:
                    j += 1
            if len(self.apart) >= KEPT:
                self.apart.clear()
            self.apart[before, token] = known
        return known

    def split(self, data: bytes) -> list[bytes]:
        """The tokens of one match."""
        ranks = self.ranks
        if data in ranks:
            return [data]
        latin, size = data.decode("latin-1"), len(data)
        longest_prefix, apart = self.automaton.longest_prefix, self.apart
        out: list[bytes] = []
        given_up: set[int] = set()
        at, end, before = 0, longest_prefix(latin), None
        while True:
            while end > at:
                token = data[at:end]
                if token in ranks and end not in given_up:
                    if before is None:
                        break
                    follows = apart.get((before, token))
                    if follows or (follows is None and self.may_follow(before, token)):
                        break
                end -= 1
            if end > at:
                out.append(token)
                if end == size:
                    return out
                before, at = token, end
                end += longest_prefix(latin[end : end + self.longest])
            else:
                given_up.add(at)
                end = at - 1
                at -= len(out.pop())
                before = out[-1] if out else None

    def fresh(self, text: str) -> bytes:
        packed = []
        for match in self.matches(text):
            ids = self.get(match)
            if ids is None:
                ids = array.array("I", [self.ranks[t] for t in self.split(match.encode("utf-8", "replace"))]).tobytes()
                if len(self) < KEPT and len(match) < 64 and not match[-1].isspace():
                    self[match] = ids
            packed.append(ids)
        return b"".join(packed)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


_encoders: dict[str, BytePairEncoder] = {}


def worker_encoder(vocabulary: bytes) -> BytePairEncoder:
    """The encoder of a rank file's content, built once in each Python worker."""
    key = hashlib.sha256(vocabulary).hexdigest()
    if key not in _encoders:
        _encoders[key] = BytePairEncoder(read_ranks(vocabulary))
    return _encoders[key]


def encode_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text", digests: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_tokens`` and ``ids``.

    With ``digests``, the ids are decoded again and SHA-256 values stand in place of ``ids``:
    ``ids_sha256`` of the decimal ids joined by commas and ``decoded_sha256`` of the decoded bytes.
    ``rank_file`` is read here and sent to the executors, which need no copy; it holds the fixed vocabulary.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(rank_file, "rb") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary.value)
        for batch in batches:
            counts, results = [], []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                counts.append(len(ids))
                if digests:
                    listed = ",".join(map(str, ids.tolist())).encode()
                    results.append((hashlib.sha256(listed).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest()))
                else:
                    results.append(ids.astype(np.int32))
            columns = [pa.array(list(c), pa.string()) for c in zip(*results)] if digests else [pa.array(results, pa.list_(pa.int32()))]
            if digests and not results:
                columns = [pa.array([], pa.string())] * 2
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(counts, pa.int64()), *columns], names)

    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"] if digests else ["id", "n_tokens", "ids"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    rest = "ids_sha256 string, decoded_sha256 string" if digests else "ids array<int>"
    return rows.mapInArrow(run, f"id {kind}, n_tokens bigint, {rest}").withColumnRenamed("id", id_col)
