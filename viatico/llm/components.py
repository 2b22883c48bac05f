"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viatico.llm import storage


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(links: DataFrame) -> DataFrame:
    """Component of each node: (node, component), the component being its smallest node.

    ``links`` has a and b, in any direction, repeated or not; a link of a node to itself
    adds nothing.  Each round ties the larger neighbours of every node, then the smaller
    ones, to the smallest of them, which ends in stars after a logarithmic number of
    rounds.  Hubs cost no more than their links: every step is a join or a minimum.
    """
    links = storage.materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                                .filter("a > b").distinct(), "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (both.join(_least_neighbours(both), "a").filter("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
                   .filter("a > b").distinct())
        links = storage.materialize(smaller, "links")
        # Done when every node has one link, and it leads to a node without any.
        centres = links.select(F.col("b").alias("a")).distinct()
        if links.join(centres, "a", "left_semi").isEmpty() and links.groupBy("a").count().filter("count > 1").isEmpty():
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
