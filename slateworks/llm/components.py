"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slateworks.llm.common import stored


def _to_lowest_neighbour(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours to the smallest node around it."""
    both = links.union(links.select("low", "node")).toDF("at", "other")
    lowest = both.groupBy("at").agg(F.min("other").alias("least")).withColumn("least", F.least("at", "least"))
    return (
        both.where(F.col("other") > F.col("at"))
        .join(lowest, "at")
        .select(F.col("other").alias("node"), F.col("least").alias("low"))
        .distinct()
    )


def _to_lowest_below(links: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("node").agg(F.min("low").alias("least"))
    below = links.join(lowest, "node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    return below.where(F.col("node") != F.col("low")).union(lowest).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Root of every linked node: ``node, root``, the root being its component's smallest node.

    ``links`` has two columns of the same type, one row per link; nodes
    without a link do not appear.  The two steps above alternate until
    nothing changes; the number of rounds grows with the logarithm of the
    longest chain.  Each round groups (with partial sums on the map side)
    and joins, so a node with very many links can be split over tasks, and
    stores its links in the shared run folder.  An empty table gives an
    empty result.
    """
    a, b = links.columns
    ordered = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low"))
    state, before = stored(ordered.distinct(), "links"), None
    while True:
        digest = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()
        if digest == before or not digest[0]:
            break
        before = digest
        state = stored(_to_lowest_below(_to_lowest_neighbour(state)), "links")
    roots = state.select(F.col("low").alias("node")).distinct()
    return state.toDF("node", "root").union(roots.select("node", F.col("node").alias("root")))
