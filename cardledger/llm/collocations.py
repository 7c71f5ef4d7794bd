"""Word pairs, triples and quadruples that occur together more often than apart, from truncated suffix trees.

A suffix tree of all texts, cut off below four words, holds the count of every phrase of up to four words. It is built
in parts (vertical partitioning, after Mansour et al., 2011): suffixes are grouped by their first words, as many to a
group as a memory budget allows, and every group builds its subtree alone. A prefix that exceeds the budget is split by
the words that follow it. As the texts are read, equal suffixes of a task become one with a count.

Most suffixes cannot reach the least count. A first pass therefore counts words exactly and word pairs in a table of
fixed size. Where all pairs that share a cell stay below the least count together, a suffix ends. In a corpus so large
that every cell is full, nothing is cut off and only more suffixes travel.

Words stand in for themselves as 64-bit hashes until the phrases to report are known.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from cardledger.llm.text import CACHED_WORDS, mixed
from cardledger.session import Stages, table_path

LEAST_COUNT = 30
LONGEST = 4
REPORTED = 2000
COVERED_PERCENT = 80
BUDGET = 2_000_000        # suffixes of one group
_SLICES = 4096            # of the first words' hashes
_CELL_BITS, _PART_BITS = 24, 20
_POSITIONS = 2_000_000    # read before equal suffixes are combined

# Capital letters become small, what ends a piece becomes a full stop; all other bytes stay.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)
_COUNTS = "lang string, word string, n bigint, part int, cells binary"
_SUFFIXES = "w1 bigint, w2 bigint, w3 bigint, w4 bigint, n bigint"
_WORDS = ["w1", "w2", "w3", "w4"]


def tokens(text: str | None) -> list[bytes]:
    """The words of a text in small letters; a full stop stands between its pieces."""
    return (text or "").encode().translate(_PLAIN).replace(b".", b" . ").split()


class _Hashes(dict):
    """Hashes of the words of one language; 0 for the end of a piece."""

    def __init__(self, lang: str):
        super().__init__()
        self.seed = xxhash.xxh3_64_intdigest(lang)

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = 0 if word == b"." else xxhash.xxh3_64_intdigest(word, self.seed) or 1
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        """The words' hashes and a 0 after them."""
        return np.fromiter((*map(self.__getitem__, found), 0), dtype=np.uint64, count=len(found) + 1)


def _cells(hashes: np.ndarray) -> np.ndarray:
    """The cell of each pair of neighbours."""
    pairs = mixed(hashes[:-1] * np.uint64(3) + hashes[1:])
    return (pairs >> np.uint64(64 - _CELL_BITS)).astype(np.int64)


def _neighbours(hashes: np.ndarray) -> np.ndarray:
    """Whether a word and the one after it are in the same piece."""
    return (hashes[:-1] != 0) & (hashes[1:] != 0)


def _positions(batches, counters: dict[str, Counter] | None = None):
    """Hashes of the words of many texts at a time; words are also counted into ``counters``."""
    hashes: dict[str, _Hashes] = {}
    waiting, size = [], 0
    for batch in batches:
        for lang, text in zip(*(batch.column(x).to_pylist() for x in ("lang", "text"))):
            found = tokens(text)
            if counters is not None:
                counters[lang].update(found)
            if lang not in hashes:
                hashes[lang] = _Hashes(lang)
            waiting.append(hashes[lang].of(found))
            size += len(found)
            if size >= _POSITIONS:
                yield np.concatenate(waiting)
                waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


def _first_pass(least_count: int):
    """Counts of words, and of word pairs by cell; a cell stops counting at ``least_count`` or 255."""
    schema = pa.schema([("lang", pa.string()), ("word", pa.string()), ("n", pa.int64()), ("part", pa.int32()),
                        ("cells", pa.binary())])

    def words_of(counters):
        for lang, counter in counters.items():
            counter.pop(b".", None)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counter), pa.string()), pa.array(counter, pa.binary()).cast(pa.string()),
                 pa.array(counter.values(), pa.int64()), pa.nulls(len(counter), pa.int32()),
                 pa.nulls(len(counter), pa.binary())], schema=schema)
        counters.clear()

    def count(batches):
        counters: dict[str, Counter] = defaultdict(Counter)
        cells = np.zeros(1 << _CELL_BITS, dtype=np.uint8)
        for hashes in _positions(batches, counters):
            met, times = np.unique(_cells(hashes)[_neighbours(hashes)], return_counts=True)
            cells[met] = np.minimum(cells[met] + times, min(least_count, 255))
            if sum(map(len, counters.values())) > CACHED_WORDS:
                yield from words_of(counters)
        yield from words_of(counters)
        parts = cells.reshape(-1, 1 << _PART_BITS)
        used = np.flatnonzero(parts.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [*(pa.nulls(len(used), schema.field(k).type) for k in range(3)), pa.array(used, pa.int32()),
             pa.array([zlib.compress(parts[k], 1) for k in used], pa.binary())], schema=schema)

    return count


@F.arrow_udf(LongType())
def _word_hash(lang: pa.Array, word: pa.Array) -> pa.Array:
    hashes: dict[str, _Hashes] = {}
    out = [hashes.setdefault(x, _Hashes(x))[y.encode()] for x, y in zip(lang.to_pylist(), word.to_pylist())]
    return pa.array(np.array(out, dtype=np.uint64).view(np.int64))


def _frequent_cells(least_count: int):
    """One bit per cell of a part: whether the tasks' counts reach ``least_count`` together."""
    def add(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _PART_BITS, dtype=np.int64)
        for batch in batches:
            for cells in batch.column("cells"):
                total += np.frombuffer(zlib.decompress(cells.as_buffer()), dtype=np.uint8)
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()),
                                          pa.array([np.packbits(total >= min(least_count, 255)).tobytes()], pa.binary())],
                                         names=["part", "bits"])

    return add


def _suffixes(frequent: np.ndarray):
    """Suffixes of 2 to 4 words with their counts; a suffix ends before the first pair that is too rare."""
    schema = pa.schema([(x, pa.int64()) for x in (*_WORDS, "n")])

    def collect(batches):
        for hashes in _positions(batches):
            cells = _cells(hashes)
            goes_on = _neighbours(hashes) & (frequent[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8) & 1).astype(bool)
            goes_on = np.concatenate([goes_on, np.zeros(LONGEST, dtype=bool)])
            hashes = np.concatenate([hashes, np.zeros(LONGEST, dtype=np.uint64)])
            at = np.flatnonzero(goes_on)
            third = goes_on[at + 1]
            fourth = third & goes_on[at + 2]
            found = [hashes[at], hashes[at + 1], hashes[at + 2] * third, hashes[at + 3] * fourth]
            key = reduce(lambda seen, word: mixed(seen * np.uint64(3) + word), found)
            _, first, times = np.unique(key, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(x[first].view(np.int64)) for x in found), pa.array(times)],
                                             schema=schema)

    return collect


def subtree_counts(suffixes: pa.Table) -> pa.Table:
    """Counts of all phrases of 2 to 4 words that start one of the suffixes (``w1`` to ``w4``, 0 after the end, ``n``).

    In sorted order the suffixes below a node of the tree are neighbours, so a node's count is the total of a run.
    """
    words = np.stack([suffixes.column(x).to_numpy() for x in _WORDS])
    order = np.lexsort(words[::-1])
    words, n = words[:, order], suffixes.column("n").to_numpy()[order]
    changed = words[:, 1:] != words[:, :-1]
    found = []
    for depth in range(2, LONGEST + 1):
        starts = np.flatnonzero(np.concatenate([[True], changed[:depth].any(axis=0)]))
        node = words[:, starts].copy()
        node[depth:] = 0
        found.append(np.vstack([node, np.add.reduceat(n, starts)])[:, node[depth - 1] != 0])
    return pa.table(dict(zip([*_WORDS, "n"], np.concatenate(found, axis=1))))


def phrase_counts(texts: DataFrame, stage: Stages, least_count: int = LEAST_COUNT,
                  budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """Words (``lang, word, hash, n``) and phrases (``words``, an array of hashes, and ``a``) of ``lang, text``.

    All words are counted; phrases of 2 to 4 words are those that occur ``least_count`` times or more.
    """
    first = stage(texts.mapInArrow(_first_pass(least_count), _COUNTS), "first-pass")
    words = stage(first.where("part IS NULL").groupBy("lang", "word").agg(F.sum("n").alias("n"))
                  .withColumn("hash", _word_hash("lang", "word")), "words")
    frequent = np.zeros(1 << _CELL_BITS - 3, dtype=np.uint8)
    # The table of pairs has the same 2 MB whatever the input.
    for row in (first.where("part IS NOT NULL").select("part", "cells").groupBy("part")
                .applyInArrow(_frequent_cells(least_count), "part int, bits binary").collect()):
        bits = np.frombuffer(row["bits"], dtype=np.uint8)
        frequent[row["part"] * len(bits):][:len(bits)] = bits

    # First words are dealt to groups in the order of their hashes; there are never more slices than ``_SLICES``.
    def slice_of(word: str) -> F.Column:
        return F.pmod(F.col(word), F.lit(_SLICES)).cast("int")

    sizes = (words.where(F.col("n") >= least_count).groupBy(slice_of("hash").alias("slice")).agg(F.sum("n").alias("size")))
    before = F.coalesce(F.sum("size").over(Window.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    groups = sizes.select("slice", F.floor(before / budget).alias("group"), F.ceil(F.col("size") / budget).alias("parts"))
    suffixes = texts.mapInArrow(_suffixes(frequent), _SUFFIXES).withColumn("slice", slice_of("w1"))
    split = F.pmod(F.xxhash64("w2", "w3"), F.col("parts"))
    dealt = (suffixes.join(F.broadcast(groups), "slice")
             .select(*_WORDS, "n", (F.col("group") + split).alias("group"), (F.col("parts") == 1).alias("whole")))

    def counts_of(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        found = subtree_counts(table)
        partial = pc.and_(pc.equal(found["w3"], 0), not key[1].as_py())
        return found.filter(pc.or_(pc.greater_equal(found["n"], least_count), partial))

    counted = dealt.groupBy("group", "whole").applyInArrow(counts_of, _SUFFIXES)
    # A prefix that was split has its pairs in several groups; only their total tells whether a pair is frequent.
    phrases = counted.groupBy(*_WORDS).agg(F.sum("n").alias("a")).where(F.col("a") >= least_count)
    return words, stage(phrases.select(F.filter(F.array(*_WORDS), lambda w: w != 0).alias("words"), "a"), "phrases")


def _parts_of(phrases: DataFrame) -> DataFrame:
    """``part, whole``: every shorter phrase of two words or more inside each phrase, with the phrase's count."""
    size = F.size("words")
    spans = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(
        F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("words", at, n))))
    return (phrases.where(size > 2).select(F.explode(spans).alias("part"), F.col("a").alias("whole"))
            .groupBy("part").agg(F.max("whole").alias("whole")))


def collocations(docs: DataFrame, stage: Stages, least_count: int = LEAST_COUNT, reported: int = REPORTED,
                 covered_percent: int = COVERED_PERCENT, budget: int = BUDGET) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``reported`` strongest phrases of 2 to 4 words.

    Phrases don't cross punctuation or line ends. Where a phrase is cut in two parts that occur ``l`` and ``r`` times,
    its own count ``a`` gives it 2,000,000 a / (l + r), rounded down: a million if no part ever occurs without the
    other. The cut with the lowest score counts, the earliest of several. A phrase is left out if a longer one holds it
    at least ``covered_percent`` of the time. ``n`` is the number of words in the language. Null texts are empty, and a
    null language is ``und``. Repeated rows count as often as they occur, whatever their ids.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words, phrases = phrase_counts(texts, stage, least_count, budget)
    known = (phrases.unionByName(words.where(F.col("n") >= least_count)
                                 .select(F.array("hash").alias("words"), F.col("n").alias("a"))))
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("left"),
                       F.expr("slice(words, k + 1, size(words) - k)").alias("right"))
    left, right = (known.select(F.col("words").alias(side), F.col("a").alias(side[0])) for side in ("left", "right"))
    score = F.expr("(cast(a AS decimal(20, 0)) * 2000000) div (cast(l AS decimal(20, 0)) + r)")
    scored = (cuts.join(left, "left").join(right, "right").withColumn("score", score)
              .groupBy("words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("words", "a", "cut.l", "cut.r", "cut.score"))
    covered = F.expr(f"cast(whole AS decimal(20, 0)) * 100 >= cast(a AS decimal(20, 0)) * {int(covered_percent)}")
    kept = (scored.join(_parts_of(phrases), F.col("words") == F.col("part"), "left")
            .where(~F.coalesce(covered, F.lit(False))).drop("part", "whole"))
    # The spelling only decides between equals, so it is looked up for those that can be reported.
    spelled = words.select("lang", "word", "hash")
    kept = kept.join(spelled.select("lang", "hash"), F.col("words")[0] == F.col("hash")).drop("hash")
    strongest = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    kept = stage(kept.withColumn("place", F.rank().over(strongest)).where(F.col("place") <= reported).drop("place"), "strongest")
    phrase = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ")
    named = (kept.select("words", F.posexplode("words").alias("at", "hash")).join(spelled.select("hash", "word"), "hash")
             .groupBy("words").agg(phrase.alias("phrase")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))  # one row per language
    final = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.join(named, "words").join(totals, "lang").withColumn("rank", F.row_number().over(final).cast("bigint"))
            .where(F.col("rank") <= reported)
            .select("lang", "rank", "phrase", "a", "l", "r", "n", F.col("score").cast("bigint").alias("score")))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases in the documents of each language."""
    return collocations(spark.read.parquet(table_path(folder, "documents")), Stages(spark, "collocations"))
