"""Packing tokenised documents into training sequences of equal length.

Texts are encoded and cut into pieces of at most one sequence; the pieces keep their
document and offset, so nothing is lost. Each task collects pieces into pools of bounded
size and packs a pool best fit first, longest piece first: a piece goes to the sequence
whose free space it leaves smallest. A segment tree over the free spaces finds that
sequence in a few steps.

A sequence is one row of the id matrix. With it come the bounds of its segments
(cumulative lengths, as attention kernels for packed sequences take them) and the
positions, which start anew at each segment.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space that a token can share with a following space: such texts are encoded whole.
JOINED_SPACE = re.compile(r"\s (?:\s|$)")
CACHED_CHUNKS = 500_000
SEQUENCE = "pack_id long, n_tokens int, ids binary, positions binary, cu_seqlens array<int>, doc_ids array<long>, doc_offsets array<long>"


class Ranks:
    """A byte-level BPE vocabulary given as ranks, with a cache of encoded chunks."""

    def __init__(self, lines: Iterable[bytes]):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.pad = len(ranks)
        self.chunks: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text. Tokens reach over a space only from its front, so a text without
        `JOINED_SPACE` is encoded space by space."""
        if JOINED_SPACE.search(text):
            return np.array(self.encoding.encode_ordinary(text), np.uint32)
        first, *rest = text.split(" ")
        chunks, encode = self.chunks, self.encoding.encode_ordinary
        if len(chunks) > CACHED_CHUNKS:
            chunks.clear()
        for chunk in set(rest).difference(chunks):
            chunks[chunk] = array("I", encode(" " + chunk)).tobytes()
        return np.frombuffer(array("I", encode(first)).tobytes() + b"".join(map(chunks.__getitem__, rest)), np.uint32)


class Piece(NamedTuple):
    doc_id: int | None
    offset: int  # of the first token in the document
    ids: np.ndarray


class FreeSpace:
    """A segment tree over the free spaces 1 to `length`: how many sequences have each."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(length + 1)]

    def _add(self, space: int, change: int) -> None:
        node = self.leaves + space
        while node:
            self.count[node] += change
            node >>= 1

    def put(self, sequence: int, space: int) -> None:
        if space:
            self.open[space].append(sequence)
            self._add(space, 1)

    def take(self, needed: int) -> tuple[int, int] | None:
        """The sequence with the least free space that is at least `needed`, and that space."""
        node = self.leaves + needed
        if not self.count[node]:
            # Up to the first subtree on the right that has a sequence, then down to its first.
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        space = node - self.leaves
        self._add(space, -1)
        return self.open[space].pop(), space


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Best fit decreasing: the pieces (by number) of each sequence of at most `length` tokens."""
    free, sequences = FreeSpace(length), []
    for k in sorted(range(len(sizes)), key=lambda k: (-sizes[k], k)):
        found = free.take(sizes[k])
        if found is None:
            found = len(sequences), length
            sequences.append([])
        sequences[found[0]].append(k)
        free.put(found[0], found[1] - sizes[k])
    return sequences


@lru_cache(maxsize=2)
def _loaded(file_name: str) -> Ranks:
    with open(SparkFiles.get(file_name), "rb") as file:
        return Ranks(file)


def pack_documents(docs: DataFrame, ranks: str, length: int = 2048, pool_tokens: int = 4_000_000) -> DataFrame:
    """Sequences of `length` token ids that hold every token of every document once.

    `ranks` is the path, on the machine that runs the session, of a vocabulary file with one
    base64 token and its rank per line. Columns: pack_id; n_tokens without padding; ids and
    positions, little-endian unsigned 32-bit integers, `length` each, padded with the first
    free id and with 0; cu_seqlens, the bounds of the segments from 0 to n_tokens; doc_ids and
    doc_offsets, the document of each segment and where in its tokens the segment begins.

    Null and empty texts have no tokens and no segment. A null doc_id stays null. Each task
    packs at most about `pool_tokens` tokens at once, which bounds its memory.
    """
    docs.sparkSession.sparkContext.addFile(ranks)
    name = ranks.rpartition("/")[2]
    ramp = np.arange(length, dtype="<u4")

    def sequences(pieces: list[Piece], first_id: int, pad: int) -> Iterator[pa.RecordBatch]:
        packed = pack([len(p.ids) for p in pieces], length)
        for start in range(0, len(packed), 500):
            columns = [[] for _ in range(7)]
            for k, members in enumerate(packed[start : start + 500], first_id + start):
                own = [pieces[m] for m in members]
                bounds = np.cumsum([0, *(len(p.ids) for p in own)])
                ids, positions = np.full(length, pad, "<u4"), np.zeros(length, "<u4")
                for p, begin, end in zip(own, bounds.tolist(), bounds[1:].tolist()):
                    ids[begin:end] = p.ids
                    positions[begin:end] = ramp[: end - begin]
                row = k, int(bounds[-1]), ids.tobytes(), positions.tobytes(), bounds.tolist(), [p.doc_id for p in own], [p.offset for p in own]
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())
            names = [field.split()[0] for field in SEQUENCE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _loaded(name)
        next_id = TaskContext.get().partitionId() << 40
        pool, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = vocabulary.encode(text.as_py() or "")
                pool += [Piece(doc_id, k, ids[k : k + length]) for k in range(0, len(ids), length)]
                held += len(ids)
                if held >= pool_tokens:
                    for out in sequences(pool, next_id, vocabulary.pad):
                        next_id += out.num_rows
                        yield out
                    pool, held = [], 0
        yield from sequences(pool, next_id, vocabulary.pad)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rows, SEQUENCE)
