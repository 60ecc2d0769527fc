"""Connected components: of links inside one task, and of a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tackroom.sources.lake import Scratch


def local_roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to size - 1 linked pairwise by `a` and `b`: the smallest node each reaches."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while True:
            above = root[root]
            if np.array_equal(above, root):
                break
            root = above
        if np.array_equal(root[a], root[b]):
            return root


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) for every node of `links` (columns a and b, bigint); the component
    is the smallest node that can be reached. Nodes linked with nothing else are left out.

    Every round hangs each node's larger neighbours, then its smaller ones, on its
    smallest neighbour, until all links point at the component's smallest node. The
    number of rounds grows with the logarithm of the longest chain. Each round is stored,
    so a lost executor repeats one round at most.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = scratch.store(links.where("a <> b").select(high.alias("node"), low.alias("to")).distinct(), "links-0")
    seen, number = None, 0
    while True:
        signature = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if signature == seen:
            break
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("lowest"))
        upper = both.where("to > node").join(lowest, "node").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        upper = scratch.store(upper.distinct(), f"upper-{number}")
        lowest = upper.groupBy("node").agg(F.min("to").alias("lowest"))
        lower = upper.join(lowest, "node").where("to <> lowest").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
        following = lower.unionByName(lowest.select("node", F.col("lowest").alias("to"))).distinct()
        following = scratch.store(following, f"links-{number + 1}")
        scratch.drop(f"upper-{number}", f"links-{number}")
        seen, links, number = signature, following, number + 1
    return links.select("node", F.col("to").alias("component"))
