"""Shards of equal row counts from a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands at many places of a ring, and a document belongs to the first shard clockwise from its own place. No
shard takes more than its quota (Mirrokni et al., 2018): what a full shard refuses continues clockwise to the next one
that has room. Only such rows leave the shard that the ring gives them, so another shard count moves few others.

The ring has a fixed number of places, so all decisions are made on one count per place, in built-in functions. The
documents themselves are only counted, ordered within their places and told their shards.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.session import Stages, table_path

SHARDS = 40
PLACES = 1 << 16
VIRTUAL_NODES = 128


def _place(*keys: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(PLACES)).cast("int")


def ring(spark: SparkSession, shards: int) -> DataFrame:
    """``place, shard`` of the virtual nodes; where several meet, the smallest shard keeps the place."""
    nodes = spark.range(shards).select(F.col("id").cast("int").alias("shard"),
                                       F.explode(F.sequence(F.lit(1), F.lit(VIRTUAL_NODES))).alias("node"))
    return nodes.groupBy(_place(F.lit("node"), "shard", "node").alias("place")).agg(F.min("shard").alias("shard"))


def _next_open(waiting: DataFrame, nodes: DataFrame) -> DataFrame:
    """``waiting`` with the ``shard`` of the first node at its place or clockwise from there."""
    again = nodes.select((F.col("place") + PLACES).alias("place"), "shard")  # the ring closes
    stops = nodes.unionByName(again).select("place", "shard", F.lit(None).cast("struct<place:int,n:bigint,first:bigint>").alias("w"))
    asking = waiting.select("place", F.lit(None).cast("int").alias("shard"), F.struct("place", "n", "first").alias("w"))
    backwards = Window.orderBy(F.desc("place")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (stops.unionByName(asking).withColumn("shard", F.last("shard", ignorenulls=True).over(backwards))
            .where("w IS NOT NULL").select("w.*", "shard"))


def bounded_loads(counts: DataFrame, shards: int, stage: Stages, headroom: float = 0.0) -> DataFrame:
    """``place, first, n, shard, slot``: which rows of a place go where, from the rows per place (``place, n``).

    The ``n`` rows of a place from its ``first`` on get the slots of ``shard`` from ``slot`` on. A shard's quota is an
    equal part of all rows, ``headroom`` times larger if given; without headroom all shards end up full. In each round
    all waiting rows ask the next shard that has room, which takes those of the earliest places. A round with rows left
    over fills a shard, so there are at most as many rounds as shards. All tables here are bounded by the ring.
    """
    spark = counts.sparkSession
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    quota = int(total * (1 + headroom))
    nodes = stage(ring(spark, shards), "ring")
    rooms = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(0).cast("bigint").alias("taken"),
                                       (F.lit(quota // shards) + (F.col("id") < quota % shards).cast("int")).alias("quota"))
    waiting = counts.select("place", "n", F.lit(0).cast("bigint").alias("first"))
    decided = []
    while total:
        asking = _next_open(waiting, nodes.join(rooms.where("taken < quota"), "shard", "left_semi").select("place", "shard"))
        before = Window.partitionBy("shard").orderBy("place", "first").rowsBetween(Window.unboundedPreceding, -1)
        asked = (asking.join(rooms, "shard").withColumn("slot", F.col("taken") + F.coalesce(F.sum("n").over(before), F.lit(0)))
                 .withColumn("fits", F.greatest(F.least(F.col("n"), F.col("quota") - F.col("slot")), F.lit(0))))
        asked = stage(asked, "asked")
        decided.append(asked.where("fits > 0").select("place", "first", F.col("fits").alias("n"), "shard", "slot"))
        waiting = asked.where("fits < n").select("place", (F.col("n") - F.col("fits")).alias("n"),
                                                 (F.col("first") + F.col("fits")).alias("first"))
        if waiting.isEmpty():
            break
        took = asked.groupBy("shard").agg(F.sum("fits").alias("more"))
        rooms = stage(rooms.join(took, "shard", "left")
                      .select("shard", (F.col("taken") + F.coalesce("more", F.lit(0))).alias("taken"), "quota"), "rooms")
    empty = counts.where(F.lit(False)).select("place", "n", F.lit(0).cast("bigint").alias("first"),
                                              F.lit(0).alias("shard"), F.lit(0).cast("bigint").alias("slot"))
    return reduce(DataFrame.unionByName, decided, empty)


def shard_documents(docs: DataFrame, stage: Stages, shards: int = SHARDS, headroom: float = 0.0) -> DataFrame:
    """``doc_id, size, text_crc32, ring_shard, shard, slot`` for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes plus 16, a null text having none; ``slot`` numbers a shard's rows from 0 without
    gaps. Without ``headroom`` the shards' row counts differ by one at most. ``ring_shard`` is where the ring alone would
    put the row. Rows without ``doc_id`` are placed by their text. Equal texts may be in different shards.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    key = F.coalesce(F.col("doc_id"), F.col("text_crc32"))
    rows = stage(rows.withColumn("place", _place(F.lit("document"), key)), "places")
    dealt = stage(bounded_loads(rows.groupBy("place").agg(F.count(F.lit(1)).alias("n")), shards, stage, headroom), "dealt")
    within = Window.partitionBy("place").orderBy("doc_id", "text_crc32", "size")
    ranked = rows.withColumn("at", F.row_number().over(within) - 1)
    home = _next_open(dealt.select("place", "n", "first"), ring(docs.sparkSession, shards)).select(
        "place", "first", F.col("shard").alias("ring_shard"))
    dealt = F.broadcast(dealt.join(home, ["place", "first"]))  # a few rows for each of the ring's places at most
    here = (ranked["place"] == dealt["place"]) & (F.col("at") >= F.col("first")) & (F.col("at") < F.col("first") + F.col("n"))
    return ranked.join(dealt, here).select("doc_id", "size", "text_crc32", "ring_shard", "shard",
                                           (F.col("slot") + F.col("at") - F.col("first")).alias("slot"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and its slot there; the shards' row counts are at most one apart."""
    dealt = shard_documents(spark.read.parquet(table_path(folder, "documents")), Stages(spark, "sharding"))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "ring_shard")
