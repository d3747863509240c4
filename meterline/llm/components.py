"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.session import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node``, ``root``.

    ``links`` has two columns ``a`` and ``b`` of one comparable type. In turn,
    every node's larger neighbours are linked to its smallest one, then its
    smaller ones and itself, until nothing changes; the rounds grow with the
    logarithm of the longest path. Neighbours are only reduced to their
    minimum, never gathered, and each round is written to the shared folder.
    """
    edges = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "component_links",
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Minima are written first, so that the join can split a node with very many neighbours.
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "component_minima")
        edges = materialize(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(),
            "component_links",
        )
        least = materialize(edges.groupBy("a").agg(F.min("b").alias("least")), "component_minima")
        smaller = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = materialize(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "component_links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
