"""Connected components of large graphs by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thresher.llm.shared import join_groups, stored


def _to_smallest(edges: DataFrame, total: int, keep: str) -> DataFrame:
    """Link the neighbours ``v`` of each ``u`` that pass ``keep`` to the smallest node beside u."""
    least = edges.groupBy("u").agg(F.count("*").alias("size"), F.least("u", F.min("v")).alias("m"))
    near = join_groups(edges, least, "u", "size", total)
    return near.filter(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links(a, b)`` can reach: (node, component).

    Each round first links all larger neighbours of a node, then all its smaller ones, to the
    smallest of them. Paths shorten fast, until every node is linked to the smallest of its
    component only; a node never gathers its neighbours in memory.
    """
    edges = stored(links.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        total, mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if not total or (total, mark) == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = total, mark
        both = edges.union(edges.select("v", "u"))
        larger = stored(_to_smallest(both, 2 * total, "v > u").filter("u <> v").distinct())
        smaller = _to_smallest(larger, total, "true").union(larger.groupBy("u").agg(F.min("v").alias("v")))
        edges = stored(smaller.filter("u <> v").distinct())
