"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinefold.llm.staging import staged


def _with_smallest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``m``, the smallest node among u and its neighbours."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    smallest = staged(smallest.select("u", F.least("u", "m").alias("m")), "component-minima")
    return edges.join(smallest, "u")


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node of ``links`` (u, v: long); component is the smallest node reachable.

    Each round points every node's larger neighbours, then its smaller ones, at
    its smallest neighbour, until the links form stars. Rounds grow with the
    logarithm of the longest chain. Links stay distributed; the driver sees a
    count and a checksum per round. Links with a null end are ignored.
    """
    edges = staged(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "component-links"
    )
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
        before = state
        both = edges.union(edges.select("v", "u"))
        edges = _with_smallest_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = staged(edges.where("u <> v").distinct(), "component-links")
        down = _with_smallest_neighbour(edges)
        edges = down.select(F.col("v").alias("u"), F.col("m").alias("v")).union(down.select("u", "m"))
        edges = staged(edges.where("u <> v").distinct(), "component-links")


def join_roots(root: np.ndarray, u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Merge the trees of ``root`` that the index pairs (u, v) connect; every node then points at its tree's smallest index."""
    while True:
        ru, rv = root[u], root[v]
        open_pairs = ru != rv
        if not open_pairs.any():
            return root
        ru, rv = ru[open_pairs], rv[open_pairs]
        u, v = u[open_pairs], v[open_pairs]
        np.minimum.at(root, np.maximum(ru, rv), np.minimum(ru, rv))
        while True:
            further = root[root]
            if np.array_equal(further, root):
                break
            root = further
