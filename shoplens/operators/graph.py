"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.sources.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """For every node of ``edges`` (a, b: long) the smallest node it can reach.

    Returns (node, component).  NULL ends, loops and repeated edges are ignored.
    Each pass hangs the larger neighbours of every node onto its smallest one
    (first over all neighbours, then over smaller ones), until only stars
    around the smallest nodes remain.  A pass keeps at most the number of edges
    and finds smallest neighbours before the shuffle; the joins by node rely on
    adaptive execution to split a node with very many neighbours.
    """
    links = (
        edges.where("a <> b")
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    links, before = stored(links, "components"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
        both = links.union(links.select("low", "high")).toDF("node", "other")
        lowest = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("least"))
        hung = both.where("other > node").join(lowest, "node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        lowest = hung.groupBy("high").agg(F.min("low").alias("least"))
        inner = hung.join(lowest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        links = stored(inner.union(lowest.toDF("high", "low")).distinct(), "components")
    centres = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return links.toDF("node", "component").union(centres)
