"""Connected components of a link table, computed with joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node that occurs in ``links(a, b)`` with the smallest node it can reach.

    Returns ``node, component`` (longs), one row per node; self-links and NULL ends are ignored, an
    empty link table gives an empty result. Each round hooks the larger neighbours of a node, then
    its smaller ones, onto the smallest known neighbour, which halves path lengths, so long chains
    need few rounds. Minima combine before the shuffle and rows of a hot node stay separate rows, so
    no task holds the neighbourhood of a node. Every round is checkpointed.
    """
    child, parent = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = cut_lineage(links.where("a <> b").select(child, parent).distinct())
    while _unsettled(edges):
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        hooked = (both.where("b > a").join(smallest, "a")
                  .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        smallest = hooked.groupBy("a").agg(F.min("b").alias("m"))
        moved = hooked.join(smallest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = cut_lineage(moved.union(smallest.select("a", F.col("m").alias("b"))).distinct())
    roots = edges.select(F.col("b").alias("node")).distinct()
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(roots.select("node", F.col("node").alias("component"))))


def _unsettled(edges: DataFrame) -> bool:
    """Whether some node still has two parents, or a parent that has a parent itself."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    seen = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return not seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def join_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the groups of positions ``a[i]`` and ``b[i]``; ``roots[p]`` is the lowest position of p's group.

    For links found inside one task: sending each position's root instead of every pair keeps the
    number of links linear in the rows.
    """
    while len(a):
        ra, rb = roots[a], roots[b]
        apart = ra != rb
        if not apart.any():
            break
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(roots, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := roots[roots], roots):
            roots = up
    return roots
