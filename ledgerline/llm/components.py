"""Groups of documents that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.shared import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): component is the smallest node reachable from it.

    Each round hangs the larger neighbours of every node on its smallest neighbour, and then the
    smaller ones too, until every node hangs on its component's smallest one. The number of rounds
    grows with the logarithm of the longest chain. A node with very many links is pre-aggregated
    and otherwise split like any skewed join key. Nulls link nothing.
    """
    edges, state = _settled(links.select(F.greatest("a", "b"), F.least("a", "b")).filter("a is not null and b is not null"))
    while True:
        both = edges.union(edges.select("low", "high")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.min("near").alias("lowest"))
        hung = _edges(both.join(lowest, "node").filter("near > node").select("near", F.least("node", "lowest")))
        lowest = hung.groupBy("high").agg(F.min("low").alias("lowest"))
        edges, now = _settled(hung.join(lowest, "high").select("low", "lowest").union(lowest))
        if now == state:
            break
        state = now
    roots = edges.select("low", "low").distinct()
    return edges.union(roots).toDF("node", "component")


def _edges(frame: DataFrame) -> DataFrame:
    return frame.toDF("high", "low").filter("high <> low").distinct()


def _settled(frame: DataFrame) -> tuple[DataFrame, tuple]:
    edges = saved(_edges(frame), "links")
    return edges, tuple(edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(high, low))")).first())
