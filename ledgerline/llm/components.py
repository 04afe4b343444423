"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every end of ``links`` (``a``, ``b``, integers).

    A component is named by its smallest node. In turn, every node hands its
    larger and then its smaller neighbours to the smallest node it knows, until
    each component is a star around its smallest node. Each turn is written to
    shared storage, so a lost executor costs no more than one turn. Links to
    itself are ignored, NULL ends too.
    """
    def handed(pairs: DataFrame, larger: bool) -> DataFrame:
        """Neighbours on one side of each node ``a``, linked to the smallest node among all of them."""
        side = pairs if larger else pairs.filter(F.col("b") < F.col("a"))
        least = side.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        if larger:
            moved = pairs.filter(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        else:
            moved = (side.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                         .unionByName(least.select("a", F.col("least").alias("b"))))
        return moved.filter(F.col("a") != F.col("b")).distinct()

    both_ways = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = materialize(links.select("a", "b").filter(F.col("a") != F.col("b")).distinct(), "links")
    state = None
    while True:
        edges = materialize(handed(both_ways(edges), larger=True), "links")
        edges = materialize(handed(both_ways(edges), larger=False), "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
