"""Connected components of an undirected graph.

Edges are turned into stars around the smallest id of each component by alternating two
steps: every node hands its larger neighbours to its smallest one, then its smaller ones.
The number of rounds grows with the logarithm of the graph's size, not with the length of
its paths, and no component is ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _links_to_smallest(links: DataFrame) -> DataFrame:
    """``(u, v, m)``: each link of ``u`` with the smallest id among ``u`` and its neighbours."""
    # checkpointed, so that both sides of the join have an exchange that can be split
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).checkpoint()
    return links.join(smallest, "u").select("u", "v", F.least("u", "m").alias("m"))


def _distinct(links: DataFrame) -> DataFrame:
    return links.where("u != v").distinct().checkpoint()


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node``, ``component``: every node of ``edges`` with the smallest id that it is connected to.

    Links count in both directions; loops name a node that may have no other link. Rows
    with a null end are ignored. Reliable checkpoints cut the lineage after each step.
    """
    edges = edges.select(F.col(a).alias("u"), F.col(b).alias("v")).where("u IS NOT NULL AND v IS NOT NULL").checkpoint()
    nodes = edges.select("u").union(edges.select("v")).distinct()
    links, before = _distinct(edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("v", "u"))
        links = _distinct(_links_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        downward = _links_to_smallest(links)
        links = _distinct(downward.select(F.col("v").alias("u"), F.col("m").alias("v")).union(downward.select("u", "m")))
    return nodes.join(links, "u", "left").select(F.col("u").alias("node"), F.coalesce("v", "u").alias("component"))
