"""Near-duplicate vectors by cosine, found with products of small integers.

Each vector is scaled to length 1 and rounded to 8-bit integers, and the length of the
rounding error is kept. The product of two rounded vectors is then off by a known amount
at most. Tiles of vectors are multiplied whole; only pairs that could reach the threshold
within that error are computed again in double precision. So no pair is missed and none
below the threshold gets in.

Equal vectors are compared once. Every tile meets every other, which is what comparing
all vectors takes; each pair of tiles is a task of its own with a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tackroom.llm.components import connected_components, local_roots
from tackroom.sources.lake import Scratch

TILE_ROWS = 4096
STRIP_ROWS = 512  # rows of a tile that are multiplied at once
CHECKED_NUMBERS = 1 << 22  # components of pairs that are computed again at once
SLACK = 1e-5  # covers the rounding of the 32-bit comparison


def quantise(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale that turns them back into unit vectors, and the error's length."""
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    small = np.rint(unit / scale).astype(np.int8)
    return small, scale[:, 0], np.linalg.norm(unit - small * scale, axis=1)


def near_pairs(a: np.ndarray, b: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows (i, j) of `a` and `b` whose cosine in double precision is at least `threshold`, a strip
    of `a` at a time, so that memory stays bounded even if all vectors are near each other."""
    qa, scale_a, error_a = quantise(a)
    qb, scale_b, error_b = quantise(b)
    # As 32-bit floats, sums of products of 8-bit integers are exact for up to 1040 dimensions;
    # beyond that their rounding stays below SLACK.
    right = qb.astype(np.float32).T
    norm_a, norm_b = np.linalg.norm(a, axis=1), np.linalg.norm(b, axis=1)
    step = max(1, CHECKED_NUMBERS // a.shape[1])
    for k in range(0, len(a), STRIP_ROWS):
        strip = slice(k, k + STRIP_ROWS)
        product = qa[strip].astype(np.float32) @ right
        # |u.v - u'.v'| <= |u - u'| |v| + |u'| |v - v'|, and |u'| <= 1 + |u - u'|
        error = error_a[strip].max()
        reach = threshold - SLACK - error - (1 + error) * error_b
        i, j = np.nonzero(product >= np.multiply.outer((1 / scale_a[strip]).astype(np.float32), (reach / scale_b).astype(np.float32)))
        i += k
        near = np.empty(len(i), bool)
        for part in (slice(s, s + step) for s in range(0, len(i), step)):
            near[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) / (norm_a[i[part]] * norm_b[j[part]]) >= threshold
        yield i[near], j[near]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not null, not zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def near_vectors(vectors: DataFrame, threshold: float = 0.9, tile_rows: int = TILE_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Two vectors are linked if they have the same number of dimensions and a cosine of at
    least `threshold`. n_links counts the other vectors linked directly; component_id is the
    smallest vec_id that links reach, the vector's own included; kept marks the vector that
    stands for its component. Vectors without a direction are linked with nothing. Rows
    without a vec_id are left out; repeated vec_ids count as vectors of their own.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark)
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(F.col("vec_id").isNotNull())
    good = rows.where(usable(F.col("embedding"))).withColumn("embedding", F.transform("embedding", lambda x: x + F.lit(0.0)))
    different = scratch.store(
        good.groupBy("embedding").agg(F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies")), "vectors"
    )
    tiles = max(1, -(-different.count() // tile_rows))
    place = F.pmod(F.xxhash64("embedding"), F.lit(tiles)).cast("int")
    met = F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))
    pairs = different.withColumn("tile", place).withColumn("other", met).select(
        F.size("embedding").alias("width"), F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        "tile", "first", "copies", "embedding",
    )

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        tile, first, copies = (table.column(c).to_numpy() for c in ("tile", "first", "copies"))
        flat = np.concatenate([c.flatten().to_numpy() for c in table.column("embedding").chunks])
        matrix = flat.reshape(len(tile), -1)
        a = np.flatnonzero(tile == table.column("low")[0].as_py())
        b = np.flatnonzero(tile == table.column("high")[0].as_py())
        within = len(a) == len(b) and np.array_equal(a, b)
        count, root = np.zeros(len(tile)), np.arange(len(tile))
        for i, j in near_pairs(matrix[a], matrix[b], threshold):
            i, j = a[i], b[j]
            i, j = (i[i < j], j[i < j]) if within else (i, j)
            count += np.bincount(i, copies[j], len(tile)) + np.bincount(j, copies[i], len(tile))
            # A strip's links join the groups that earlier strips made.
            root = local_roots(len(tile), root[i], root[j])[root]
        linked = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays(
            [pa.array(first[linked]), pa.array(first[root[linked]]), pa.array(count[linked].astype(np.int64))], ["a", "b", "links"]
        )

    found = scratch.store(pairs.groupBy("width", "low", "high").applyInArrow(links, "a long, b long, links long"), "vector-links")
    components = connected_components(found, scratch)
    totals = found.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
    labels = (
        different.join(totals, "first", "left")
        .join(components, F.col("first") == F.col("node"), "left")
        .select("embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = good.join(labels, "embedding").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable(F.col("embedding"))).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
