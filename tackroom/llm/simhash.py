"""Near-duplicate documents by SimHash, found with a self-join of a binary trie.

Fingerprints are the leaves of a trie, one bit per level. Two nodes of the same depth
are visited together with the number of bits in which their paths differ; a pair of
nodes whose count exceeds the allowance is dropped with everything below it.

If two fingerprints of 64 bits differ in at most k bits, then one of k + 1 blocks of
their bits is the same in both. So the trie is built k + 1 times, each time with
another block on top, and the subtrees below the top block are joined each with itself,
all over the cluster. Equal fingerprints are one leaf, however many documents share it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.llm.components import connected_components, local_roots
from tackroom.sources.lake import Scratch

BITS = 64
SEED = 42
LEAF_PAIRS = 64  # node pairs with no more pairs of leaves than this are compared leaf by leaf
FRONTIER = 20_000  # node pairs taken further at once
BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


def simhash(text: str | None, shingle: int = 3) -> int:
    """Bit i is set if it is set in over half of the hashes of the text's shingles.

    Words end at ASCII white space, A-Z count as a-z. A text of fewer words than a shingle
    is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    columns = [words[k:] for k in range(min(shingle, len(words)))]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, zip(*columns))], dtype=">u8")
    places = hashes.view(np.uint8).reshape(-1, 8) + 256 * np.arange(8)
    per_byte = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ BITS_OF_BYTE
    return int.from_bytes(np.packbits(2 * per_byte.ravel() > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """(doc_id, fingerprint as bigint with the same bits) of every document."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([simhash(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(rows, "doc_id long, fingerprint long")


def _product(a_from: np.ndarray, a_size: np.ndarray, b_from: np.ndarray, b_size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of places in the ranges a and b, range by range."""
    sizes = a_size * b_size
    which = np.repeat(np.arange(len(sizes)), sizes)
    k = np.arange(len(which)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return a_from[which] + k // b_size[which], b_from[which] + k % b_size[which]


def trie_links(leaves: np.ndarray, top_bits: int, max_bits: int) -> np.ndarray:
    """Joins every subtree below the top `top_bits` bits with itself.

    `leaves` are distinct, ascending 64-bit values. Returns for each leaf the place of the
    first leaf it is linked with, directly or through others.
    """
    top = leaves >> np.uint64(BITS - top_bits)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]]) if len(leaves) else np.empty(0, np.int64)
    ends = np.r_[starts[1:], len(leaves)].astype(np.int64)
    roots = np.arange(len(leaves))
    # A node is the range of leaves below it; a pair is (a from, a to, b from, b to, differing bits).
    todo = [(top_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            todo += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        a0, a1, b0, b1, differing = pairs
        few = (a1 - a0) * (b1 - b0) <= LEAF_PAIRS
        i, j = _product(a0[few], (a1 - a0)[few], b0[few], (b1 - b0)[few])
        near = (i < j) & (np.bitwise_count(leaves[i] ^ leaves[j]) <= max_bits)
        if near.any():
            own, inverse = np.unique(np.r_[roots[i[near]], roots[j[near]]], return_inverse=True)
            half = len(inverse) // 2
            moved = own[local_roots(len(own), inverse[:half], inverse[half:])]
            changed = np.arange(len(leaves))
            changed[own] = moved
            roots = changed[roots]
        a0, a1, b0, b1, differing = pairs[:, ~few]
        if not len(a0):
            continue
        bit = np.uint64(1 << (BITS - 1 - depth))
        below = ~np.uint64((int(bit) << 1) - 1)
        a_mid = np.clip(np.searchsorted(leaves, (leaves[a0] & below) | bit), a0, a1)
        b_mid = np.clip(np.searchsorted(leaves, (leaves[b0] & below) | bit), b0, b1)
        apart = a0 != b0
        children = np.concatenate(
            [
                np.stack([a0, a_mid, b0, b_mid, differing]),
                np.stack([a_mid, a1, b_mid, b1, differing]),
                np.stack([a0, a_mid, b_mid, b1, differing + 1]),
                np.stack([a_mid, a1, b0, b_mid, differing + 1])[:, apart],
            ],
            axis=1,
        )
        alive = (children[4] <= max_bits) & (children[0] < children[1]) & (children[2] < children[3])
        todo.append((depth + 1, children[:, alive]))
    return roots


def near_links(leaves: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links (a, b) that join all leaves at most `max_bits` bits apart into components.

    `leaves` holds distinct fingerprints, each with the doc_id that stands for it. Within a
    subtree only enough links are returned to keep each component together.
    """
    blocks = max_bits + 1
    top_bits = BITS // blocks

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gathered = list(batches)
        if not gathered:
            return
        table = pa.Table.from_batches(gathered)
        block = table.column("block").to_numpy()
        value = table.column("turned").to_numpy().view(np.uint64)
        doc = table.column("doc_id").to_numpy()
        for k in range(blocks):
            own = np.flatnonzero(block == k)
            own = own[np.argsort(value[own])]
            root = trie_links(value[own], top_bits, max_bits)
            linked = np.flatnonzero(root != np.arange(len(own)))
            yield pa.RecordBatch.from_arrays([pa.array(doc[own[root[linked]]]), pa.array(doc[own[linked]])], ["a", "b"])

    turned = [
        F.struct(F.lit(k).alias("block"), F.expr(f"shiftleft(fingerprint, {k * top_bits}) | shiftrightunsigned(fingerprint, {BITS - k * top_bits})" if k else "fingerprint").alias("turned"))
        for k in range(blocks)
    ]
    subtree = F.shiftrightunsigned("turned", BITS - top_bits)
    return (
        leaves.select("doc_id", F.inline(F.array(*turned)))
        .repartition("block", subtree)
        .mapInArrow(rows, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document.

    Documents whose fingerprints differ in at most `max_bits` bits are linked;
    component_id is the smallest doc_id that links reach, the document's own included.
    A null or empty text has the fingerprint 0 and is linked like any other. Documents
    without a doc_id are left out.
    """
    scratch = Scratch(docs.sparkSession)
    own = scratch.store(fingerprints(docs.where(F.col("doc_id").isNotNull()), shingle), "fingerprints")
    leaves = scratch.store(own.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "leaves")
    components = connected_components(near_links(leaves, max_bits), scratch)
    labels = leaves.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "doc_id").alias("component_id")
    )
    return own.join(labels, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest doc_id of each group of near duplicates, all columns kept.

    Documents without a doc_id stay.
    """
    copies = near_duplicates(docs, shingle, max_bits).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)
