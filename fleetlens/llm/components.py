"""Connected components of links, and of the pairs found inside one group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from fleetlens.llm.common import settle


def local_links(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that connect what the pairs (i, j) connect among ``size`` places.

    Each place that has a partner is linked to the first place of its component, so a group of m
    places gives fewer than m links however many pairs it holds.
    """
    label = np.arange(size)
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    member = np.flatnonzero(label != np.arange(size))
    return member, label[member]


def _summary(edges: DataFrame):
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """Node and smallest reachable node (``node``, ``component``) for links ``a``, ``b``.

    Links are turned into stars in alternating steps: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours.  It ends when no link changes.  The smallest
    neighbours are stored before the join that deals them out, so that Spark can split the
    partition of a node with very many links.
    """
    ordered = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = settle(edges.where("a <> b").select(*ordered).distinct())
    seen = _summary(edges)
    while seen[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = settle(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        large = both.join(lowest, "a").where("b > a and b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settle(large.distinct())
        lowest = settle(edges.groupBy("a").agg(F.min("b").alias("low")))
        rest = edges.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = settle(lowest.select("a", F.col("low").alias("b")).union(rest).distinct())
        now = _summary(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
