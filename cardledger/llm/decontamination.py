"""Find benchmark passages in documents by greedy string tiling, which catches reordered passages too.

Documents and benchmark items that share a run of five words are compared. Karp-Rabin hashes of all runs find the
shared seeds, seeds that follow one another are one match, and the longest matches are marked first; what is left of
a match after its words are marked stays in play as long as it has five words. The tiles then show how much of the
item the document holds, in whatever order.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm.text import shingle_hashes, words
from cardledger.session import table_path

TILE_WORDS = 5
COVERAGE = 0.8
BLOCK_WORDS = 2_000_000


def greedy_tiles(seeds: list[tuple[int, int]], size: int = TILE_WORDS) -> list[tuple[int, int, int]]:
    """Non-overlapping matches ``(document word, item word, length)``, longest first, from seeds of ``size`` words.

    ``seeds`` are pairs of positions at which both texts have the same ``size`` words. Of equally long matches
    the first in the item, then in the document, is marked.
    """
    matches = []
    follows = set(seeds)
    for i, j in follows:
        if (i - 1, j - 1) not in follows:
            length = 1
            while (i + length, j + length) in follows:
                length += 1
            matches.append((-(length + size - 1), j, i))
    heapq.heapify(matches)
    in_document, in_item, tiles = set(), set(), []
    while matches:
        length, j, i = heapq.heappop(matches)
        free, parts = 0, []
        for k in range(-length):
            if i + k in in_document or j + k in in_item:
                parts.append((k - free, free))
                free = 0
            else:
                free += 1
        parts.append((-length - free, free))
        if free == -length:
            tiles.append((i, j, free))
            in_document.update(range(i, i + free))
            in_item.update(range(j, j + free))
        else:
            for start, free in parts:
                if free >= size:
                    heapq.heappush(matches, (-free, j + start, i + start))
    return tiles


class BenchmarkBlock:
    """The word runs of some benchmark items, ready for comparison with any number of documents."""

    def __init__(self, items: list[tuple[int, list[str]]]):
        self.items = [(key, len(found)) for key, found in items]
        self.codes = {w: k for k, w in enumerate(sorted({w for _, found in items for w in found}), 1)}
        where = defaultdict(list)
        for number, (_, found) in enumerate(items):
            for j, seed in enumerate(self.runs(found).tolist()):
                where[seed].append((number, j))
        self.where = dict(where)
        self.seeds = np.array(sorted(where), dtype=np.uint64)

    def runs(self, found: list[str]) -> np.ndarray:
        codes = np.fromiter((self.codes.get(w, 0) for w in found), dtype=np.uint64, count=len(found))
        return shingle_hashes(codes, TILE_WORDS)

    def matches(self, text: str | None, coverage: float) -> list[dict]:
        """``item_id, coverage, tiles`` for each item of which the text holds at least ``coverage``."""
        found = words(text)
        if len(found) < TILE_WORDS or not len(self.seeds):
            return []
        runs = self.runs(found)
        at = np.minimum(np.searchsorted(self.seeds, runs), len(self.seeds) - 1)
        shared = defaultdict(list)
        for i in np.flatnonzero(self.seeds[at] == runs).tolist():
            for number, j in self.where[int(runs[i])]:
                shared[number].append((i, j))
        out = []
        for number, seeds in shared.items():
            key, length = self.items[number]
            if len({j for _, j in seeds}) * TILE_WORDS < coverage * length:
                continue  # even without overlaps these seeds cannot cover enough
            tiles = greedy_tiles(seeds)
            share = sum(n for _, _, n in tiles) / length
            if share >= coverage:
                out.append({"item_id": key, "coverage": share, "tiles": len(tiles)})
        return sorted(out, key=lambda m: m["item_id"])


def benchmark_blocks(benchmark: DataFrame, block_words: int = BLOCK_WORDS) -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``block_words`` words, so that what is sent to a task is bounded.

    Items without id or with fewer words than a tile cannot be told from chance and are left out.
    """
    items, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").toLocalIterator():
        found = words(row.text)
        if row.item_id is not None and len(found) >= TILE_WORDS:
            items.append((row.item_id, found))
            held += len(found)
            if held >= block_words:
                yield BenchmarkBlock(items)
                items, held = [], 0
    if items:
        yield BenchmarkBlock(items)


def benchmark_matches(block: BenchmarkBlock, text: Column, coverage: float = COVERAGE) -> Column:
    """The benchmark items that a text holds, as an array of ``item_id, coverage, tiles``; empty for null texts."""
    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("coverage", pa.float64()), ("tiles", pa.int32())]))

    @F.arrow_udf("array<struct<item_id:bigint,coverage:double,tiles:int>>")
    def matches(texts: pa.Array) -> pa.Array:
        return pa.array([block.matches(x, coverage) for x in texts.to_pylist()], kind)

    return matches(text)


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """``doc_id, item_id, coverage, tiles``: every document that holds at least ``coverage`` of a benchmark item.

    A repeated item or document row gives a row each.
    """
    found = [docs.select("doc_id", F.explode(benchmark_matches(block, F.col("text"), coverage)).alias("m"))
             .select("doc_id", "m.*") for block in benchmark_blocks(benchmark)]
    if not found:
        return docs.limit(0).selectExpr("doc_id", "0L AS item_id", "0D AS coverage", "0 AS tiles")
    return reduce(DataFrame.unionByName, found)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold benchmark items, with the items."""
    return contaminated(spark.read.parquet(table_path(folder, "documents")),
                        spark.read.parquet(table_path(folder, "benchmark")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    for block in benchmark_blocks(spark.read.parquet(table_path(folder, "benchmark"))):
        docs = docs.where(F.size(benchmark_matches(block, F.col("text"))) == 0)
    return docs
