"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dukkan.sources.sinks import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component: (node, root), from links (a, b).

    Nodes are numbers or texts. Alternates two steps that tie every node to the smallest one it
    knows: first its larger neighbours, then its smaller ones. Each step is an aggregation and a join,
    so a node with very many links is no single task's work.
    """

    def tie(pairs: DataFrame) -> DataFrame:
        least = pairs.groupBy("u").agg(F.min("v").alias("least")).withColumn("least", F.least("least", "u"))
        return pairs.join(least, "u")

    links = materialize(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u <> v").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = tie(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        stars = tie(larger)
        smaller = stars.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(stars.select("u", F.col("least").alias("v")))
        tied = materialize(smaller.where("u <> v").distinct(), "links")
        release(links)
        links = tied
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
