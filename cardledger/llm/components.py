"""Connected components of a distributed graph, by repeated contraction to stars (after Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import Stages


def connected_components(edges: DataFrame, stage: Stages) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``), the component being its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to its smallest neighbour. The number
    of edges never grows, and a node with any number of neighbours is only aggregated, never gathered. Rounds end
    when the edges no longer change; each is written to the shared folder.
    """
    links = stage(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while (now := links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % (1 << 40))).first()) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("root"))
        larger = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = (larger.join(least, "a")
                   .select(F.explode(F.array(F.struct("a", F.col("root").alias("b")),
                                             F.struct(F.col("b").alias("a"), F.col("root").alias("b")))).alias("e"))
                   .select("e.a", "e.b").where("a <> b").distinct())
        links = stage(smaller, "links")
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
