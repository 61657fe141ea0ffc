"""Connected components of an undirected graph given as an edge list.

Every vertex points to a vertex of its component, at first to its least neighbour. Each
round lets it, and the vertex it points to, take over the least pointer found two steps up
from a neighbour, then shortens its own chain (the "FastSV" scheme of Zhang, Azad and Hu,
2020), so the number of rounds grows with the logarithm of the component's diameter.

A round is made of joins and grouped minima over stored tables. A hub's edges are therefore
split over tasks: adaptive execution cuts skewed joins whose sides are both shuffled for
the join, and minima are combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwatch.sources.tables import stored


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every vertex on an edge: ``component`` is the least
    vertex id reachable from ``node``. Self-loops and repeated edges change nothing."""
    a, b = F.col(src), F.col(dst)
    links = stored(edges.select(F.explode(F.array(F.struct(a.alias("node"), b.alias("near")),
                                                  F.struct(b.alias("node"), a.alias("near")))).alias("e"))
                   .select("e.*").distinct(), "component-edges")
    state = stored(links.groupBy("node").agg(F.min("near").alias("near"))
                   .select("node", F.least("node", "near").alias("up"), F.lit(True).alias("moved")), "components")
    while not state.filter("moved").isEmpty():
        tops = state.select(F.col("node").alias("up"), F.col("up").alias("top"))
        chains = state.select("node", "up").join(tops, "up")
        least = (links.join(chains.select(F.col("node").alias("near"), "top"), "near")
                 .groupBy("node").agg(F.min("top").alias("least")))
        offers = chains.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.least("top", "least").alias("up"), F.col("up").alias("old")),
            F.struct(F.col("up").alias("node"), F.col("least").alias("up"),
                     F.when(F.lit(False), F.col("up")).alias("old")))).alias("o")).select("o.*")
        state = stored(offers.groupBy("node").agg(F.min("up").alias("up"), F.max("old").alias("old"))
                       .select("node", "up", (F.col("up") != F.col("old")).alias("moved")), "components")
    return state.select("node", F.col("up").alias("component"))


def with_component_size(labels: DataFrame) -> DataFrame:
    """Add ``component_size``. The counts are stored first, so that the members of a giant
    component can be split over tasks when they are joined with its size."""
    sizes = stored(labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size")), "component-sizes")
    return labels.join(sizes, "component")
