"""Connected components of a large link table, by repeatedly hanging nodes on smaller neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.sources.storage import stage


def connected_components(links: DataFrame) -> DataFrame:
    """Group linked nodes: one row ``(node, component)`` per node that has a link.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in any direction, with
    repeats allowed. ``component`` is the smallest node reachable.

    Each pass hangs every node's larger neighbours on the smallest node next to it, then
    its smaller ones, until every component is a star around its smallest node. The number
    of passes grows with the logarithm of the longest chain. Neighbourhoods are only ever
    reduced to their minimum, so a node with very many links costs no task more than its share.
    """
    edges = stage(_ordered(links), "links")
    state = _state(edges)
    while state[0]:
        edges = stage(_hang(_hang(edges, larger=True), larger=False), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    centres = edges.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(centres).distinct()


def _ordered(links: DataFrame) -> DataFrame:
    """Links from the larger node ``a`` to the smaller node ``b``, each once."""
    return (links.where(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _hang(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on the smallest node next to it."""
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("other"))
    if larger:
        pairs = pairs.union(edges.select(F.col("b").alias("node"), F.col("a").alias("other")))
    least = pairs.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    moved = (pairs.where(F.col("other") > F.col("node")) if larger else pairs).join(least, "node")
    moved = moved.select(F.col("other").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.union(least.select(F.col("node").alias("a"), F.col("least").alias("b")))
    return _ordered(moved)


def _state(edges: DataFrame) -> tuple:
    """Equal for two link tables with the same links."""
    key = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(key)).first())
