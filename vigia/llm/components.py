"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigia.llm.storage import stored


def _hook(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Link every neighbour ``v`` in ``links`` (u, v) to the smallest node next to its ``u``."""
    lowest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    moved = targets.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = lowest.select("u", F.col("low").alias("v"))
    return moved.unionByName(own).where("u > v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every linked node.

    ``links`` has two long columns ``a`` and ``b``; direction, repeats and loops do not
    matter, and rows with a null are ignored. Returns (node, component), one row per node
    with a link to another one; isolated nodes are not listed. An empty table gives an
    empty result.

    Alternates two steps until nothing changes: first every larger neighbour of a node, then
    every smaller one, is linked to the smallest node in its neighbourhood. Each pass halves
    long chains at least, never grows the table, and leaves stars around the smallest nodes.
    """
    current = stored(
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )
    state = None
    while True:
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _hook(both, both.where("v > u"))
        current = stored(_hook(large, large))
        seen = current.agg(
            F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
        ).first()
        if seen == state or not seen[0]:
            break
        state = seen
    lows = current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(lows)
