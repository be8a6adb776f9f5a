"""Connected components of a link table, by joins and minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from possum.session import workspace


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from there."""
    workspace(df.sparkSession)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node`` and ``root``: the smallest node reachable over ``links`` (long columns a, b).

    Each round points every neighbour of a node at the smallest one (first the
    larger neighbours, then the smaller ones), which keeps components whole and
    turns each into a star. Only minima are gathered per node, so a node with
    very many links costs one row per task. Roots themselves, unlinked nodes
    and NULL ends are not listed; an empty table gives an empty result.
    """
    edges = settle(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return edges
        seen = state
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
        outer = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), F.col("low").alias("root"))
        outer = outer.distinct()
        least = outer.groupBy("node").agg(F.min("root").alias("low"))
        inner = outer.join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root")).where("node <> root")
        edges = settle(least.toDF("node", "root").union(inner).distinct())
