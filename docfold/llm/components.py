"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Alternates two steps until the links no longer change: each node hands its
    larger neighbours to its smallest one, then its smaller neighbours. Every step
    is a minimum per node and a join, so a node with very many neighbours is
    aggregated before the shuffle and its join can be split. The links of each round are
    written to the checkpoint folder, so a lost executor costs one round at most.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    links = materialize(links.where("a <> b").select(low.alias("a"), high.alias("b")).distinct())
    state = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state or not seen[0]:
            break
        state = seen
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = both.where("b > a").join(least, "a").select(F.col("m").alias("a"), "b")
        links = links.where("a <> b").distinct()
        least = links.groupBy("b").agg(F.min("a").alias("m"))
        hooked = links.join(least, "b")
        links = materialize(
            hooked.select(F.col("m").alias("a"), F.col("a").alias("b"))
            .where("a <> b")
            .union(least.select(F.col("m").alias("a"), "b"))
            .distinct()
        )
    members = links.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("component"))
    return members.union(links.select("a", "a").distinct())
