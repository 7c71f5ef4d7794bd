"""Approximate nearest neighbours with robust-pruned graphs (after Subramanya et al., 2019).

Vectors are dealt into shards, and each shard gets a directed graph. A greedy search for each new vector proposes its
neighbours; pruning keeps a proposal only if no kept neighbour is much closer to it, which leaves a few diverse edges
that lead anywhere in few steps. A query is searched in every shard with a beam of candidates, and the shards' finds are
merged. Searches run for many vectors at once, as array operations.
"""

from __future__ import annotations

import io
import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.session import Stages, table_path

SHARD_VECTORS = 5_000
QUERY_BLOCK = 1_000
DEGREE = 24
ROOM = 48
RELAXATION = 1.2
BUILD_BEAM = 48
SEARCH_BEAM = 96
WIDTH = 4
BATCH = 256


class Graph:
    """``vectors`` and up to ``ROOM`` edges each (-1: none); vector 0 is where searches start."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = vectors
        self.edges = np.full((len(vectors), ROOM), -1, dtype=np.int32) if edges is None else edges

    @classmethod
    def build(cls, vectors: np.ndarray) -> Graph:
        """Add vectors in batches that grow with the graph, each batch being searched in the graph so far.

        ``vectors`` start with a central one; the others come in an order that has nothing to do with their values.
        """
        graph, done = cls(vectors), 1
        while done < len(vectors):
            new = np.arange(done, min(len(vectors), done + min(max(1, done), BATCH)))
            found, away = graph.search(vectors[new], BUILD_BEAM)
            graph.edges[new, :DEGREE] = chosen = graph._pruned(found, away)
            graph._link_back(np.repeat(new, DEGREE), chosen.ravel())
            done = int(new[-1]) + 1
        return graph

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest vectors that a beam search meets, and their squared distances; -1 and infinity fill up."""
        n = len(queries)
        found = np.full((n, beam), -1, dtype=np.int32)
        away = np.full((n, beam), np.inf, dtype=np.float32)
        fresh = np.zeros((n, beam), dtype=bool)
        met = np.zeros((n, len(self.vectors) + 1), dtype=bool)  # the last column stands for -1
        met[:, [0, -1]] = True
        found[:, 0], fresh[:, 0] = 0, True
        away[:, 0] = ((queries - self.vectors[0]) ** 2).sum(axis=1)
        while True:
            live = np.flatnonzero(fresh.any(axis=1))
            if not len(live):
                return found, away
            order = np.argsort(~fresh[live], axis=1, kind="stable")[:, :WIDTH]  # the nearest that are still fresh
            use = np.take_along_axis(fresh[live], order, axis=1)
            from_ = np.where(use, np.take_along_axis(found[live], order, axis=1), -1)
            fresh[live[:, None], order] = False
            next_ = np.where(from_[:, :, None] >= 0, self.edges[from_], -1).reshape(len(live), -1)
            next_ = np.sort(next_, axis=1)
            next_[:, 1:][next_[:, 1:] == next_[:, :-1]] = -1
            next_[met[live[:, None], next_]] = -1
            next_ = -np.sort(-next_, axis=1)[:, :max(1, int((next_ >= 0).sum(axis=1).max()))]
            met[live[:, None], next_] = True
            steps = self.vectors[next_] - queries[live][:, None, :]
            distance = np.where(next_ >= 0, np.einsum("bkd,bkd->bk", steps, steps), np.inf)
            all_away = np.hstack([away[live], distance])
            best = np.argsort(all_away, axis=1, kind="stable")[:, :beam]
            away[live] = np.take_along_axis(all_away, best, axis=1)
            found[live] = np.take_along_axis(np.hstack([found[live], next_]), best, axis=1)
            fresh[live] = np.take_along_axis(np.hstack([fresh[live], next_ >= 0]), best, axis=1)

    def _pruned(self, found: np.ndarray, away: np.ndarray) -> np.ndarray:
        """Up to ``DEGREE`` of the proposals (sorted by distance), none much closer to a kept one than to the vector."""
        at = self.vectors[found]
        square = np.einsum("bkd,bkd->bk", at, at)
        between = square[:, :, None] + square[:, None, :] - 2 * (at @ at.transpose(0, 2, 1))
        open_ = found >= 0
        kept = np.full((len(found), DEGREE), -1, dtype=np.int32)
        rows = np.arange(len(found))
        for k in range(DEGREE):
            first = open_.argmax(axis=1)
            some = open_[rows, first]
            if not some.any():
                break
            kept[some, k] = found[rows, first][some]
            open_ &= RELAXATION ** 2 * between[rows, first] > away
            open_[rows, first] = False
        return kept

    def _link_back(self, from_: np.ndarray, to: np.ndarray) -> None:
        """Add the edges' opposites; vectors without room for them are pruned again."""
        from_, to = from_[to >= 0], to[to >= 0]
        order = np.argsort(to, kind="stable")
        from_, to = from_[order], to[order]
        nodes, first, count = np.unique(to, return_index=True, return_counts=True)
        taken = (self.edges[nodes] >= 0).sum(axis=1)
        place = np.arange(len(to)) - np.repeat(first, count) + np.repeat(taken, count)
        fits = np.repeat(taken + count <= ROOM, count)
        self.edges[to[fits], place[fits]] = from_[fits]
        full = taken + count > ROOM
        if full.any():
            width = int((taken + count)[full].max())
            row_of = np.cumsum(full) - 1
            some = np.full((int(full.sum()), width), -1, dtype=np.int32)
            some[:, :ROOM] = self.edges[nodes[full]]
            some[np.repeat(row_of, count)[~fits], place[~fits]] = from_[~fits]
            steps = self.vectors[some] - self.vectors[nodes[full]][:, None, :]
            away = np.where(some >= 0, np.einsum("bkd,bkd->bk", steps, steps), np.inf)
            order = np.argsort(away, axis=1, kind="stable")
            self.edges[nodes[full]] = -1
            self.edges[nodes[full], :DEGREE] = self._pruned(np.take_along_axis(some, order, axis=1),
                                                           np.take_along_axis(away, order, axis=1))


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    """One row with the shard's graph, its vectors and the ids that share each vector."""
    vectors = np.array(table.column("vector").to_pylist(), dtype=np.float32)
    order = np.argsort(pd.util.hash_array(np.arange(len(vectors))), kind="stable")
    centre = int(((vectors - vectors.mean(axis=0)) ** 2).sum(axis=1).argmin())
    order = np.concatenate(([centre], order[order != centre]))
    ids = [table.column("ids")[int(k)].as_py() for k in order]
    graph = Graph.build(np.ascontiguousarray(vectors[order]))
    out = io.BytesIO()
    np.savez(out, vectors=graph.vectors, edges=graph.edges, ids=np.array([i for x in ids for i in x], dtype=np.int64),
             ends=np.cumsum([len(x) for x in ids]))
    return pa.table({"size": [key[0].as_py()], "shard": [key[1].as_py()], "graph": [out.getvalue()]},
                    schema=pa.schema([("size", pa.int32()), ("shard", pa.int64()), ("graph", pa.binary())]))


def _search_shards(k: int):
    def search(batches):
        for batch in batches:
            last, graph = None, None
            for row in range(batch.num_rows):
                shard = (batch.column("size")[row].as_py(), batch.column("shard")[row].as_py())
                if shard != last:
                    held = np.load(io.BytesIO(batch.column("graph")[row].as_py()))
                    last, graph, ids = shard, Graph(held["vectors"], held["edges"]), np.split(held["ids"], held["ends"][:-1])
                queries = batch.column("queries")[row].as_py()
                at = np.array([q["vector"] for q in queries], dtype=np.float32)
                out = []
                for a in range(0, len(at), BATCH):
                    found, _ = graph.search(at[a:a + BATCH], SEARCH_BEAM)
                    for query, vector, near in zip(queries[a:a + BATCH], at[a:a + BATCH].astype(float), found):
                        near = near[near >= 0][:2 * k]
                        exact = np.sqrt(((graph.vectors[near].astype(float) - vector) ** 2).sum(axis=1))
                        hits = [(s, i) for s, n in zip(exact.tolist(), near.tolist()) for i in ids[n].tolist()
                                if i != query["vec_id"]]
                        out += [(query["vec_id"], i, s) for s, i in sorted(hits)[:k]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[0] for x in out], pa.int64()), pa.array([x[1] for x in out], pa.int64()),
                     pa.array([x[2] for x in out], pa.float64())], names=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(embeddings: DataFrame, query_every: int, k: int, stage: Stages) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows found for each ``vec_id`` divisible by ``query_every``.

    ``score`` is the Euclidean distance in double precision; ties go to the smaller ``vec_id``, and a query does not
    find itself. Vectors that are null, all zero, or hold null or non-finite components take no part, nor do rows
    without ``vec_id``; vectors of different length are never compared. A repeated row counts once.

    Equal vectors are one vertex, with the ``k + 1`` smallest of their ids: no query can need more of them.
    """
    usable = (F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("vector", lambda x: x != 0))
    rows = (embeddings.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                              F.col("embedding").cast("array<float>").alias("vector"))
            .where(F.col("vec_id").isNotNull() & usable).distinct())
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    distinct = stage(rows.withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
                     .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "vectors")
    shards = max(1, math.ceil(distinct.count() / SHARD_VECTORS))
    graphs = stage(distinct.select("vector", "ids", F.size("vector").alias("size"),
                                   F.pmod(F.xxhash64("vector"), F.lit(shards)).alias("shard"))
                   .groupBy("size", "shard").applyInArrow(_build_shard, "size int, shard bigint, graph binary"), "graphs")
    queries = rows.where(F.col("vec_id") % query_every == 0)
    blocks = max(1, math.ceil(queries.count() / QUERY_BLOCK))
    queries = (queries.withColumn("size", F.size("vector"))
               .groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"))
               .agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
               .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<bigint>"))))
    found = (graphs.join(queries, ["size", "shard"]).select("size", "shard", "graph", "queries")
             .mapInArrow(_search_shards(k), "query_id bigint, vec_id bigint, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    return nearest_neighbours(spark.read.parquet(table_path(folder, "embeddings")), 100, 10, Stages(spark, "neighbours"))
