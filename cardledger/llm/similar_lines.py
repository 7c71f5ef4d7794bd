"""Lines that differ by a few characters, by a segment-partition edit join (after Li et al., 2011).

If two lines are at most t edits apart and one is cut into t + 1 segments, at least one segment is untouched and appears
in the other line, shifted by no more than the edits allow. Every line is therefore indexed by its segments and looks
up its own substrings of the right length at the few places where a segment could have gone. Pairs that meet are
verified by banded edit distance.

Short lines may differ less than long ones, or nearly all of them would be alike: one edit for each ten characters.
Still shorter lines may differ in one character that is neither a letter nor a digit, such as a full stop. They meet under
a key of their letters and digits.
"""

from __future__ import annotations

import re
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.joins import checked_broadcast
from cardledger.llm.components import connected_components
from cardledger.llm.edits import banded_edit_distance
from cardledger.session import Stages, table_path

MOST_EDITS = 2
LETTERS_PER_EDIT = 10
WHITE_SPACE = " \t\x0b\f\r"
_BUCKETS = 16
_KEYS = "id bigint, letters bigint, keys array<bigint>"


def allowed_edits(length: int, most: int) -> int:
    """How many edits a line of ``length`` may be away from one that is as long or longer."""
    return min(most, length // LETTERS_PER_EDIT)


def letters_and_digits(line: str) -> str:
    return re.sub(r"[\W_]+", "", line)


def similar(a: str, b: str, most: int) -> bool:
    """Whether two lines differ by no more than the shorter one allows."""
    edits = allowed_edits(min(len(a), len(b)), most)
    if not edits and most:
        return letters_and_digits(a) == letters_and_digits(b) != "" and banded_edit_distance(a, b, 1) is not None
    return banded_edit_distance(a, b, edits) is not None


def segments(length: int, edits: int) -> list[tuple[int, int]]:
    """Start and length of each of the ``edits + 1`` segments of a line; the last ones are longer by one at most."""
    count = edits + 1
    short, longer = divmod(length, count)
    sizes = [short + (k >= count - longer) for k in range(count)]
    return [(sum(sizes[:k]), size) for k, size in enumerate(sizes)]


def probes(length: int, most: int) -> list[tuple[int, int, int, int]]:
    """``indexed length, segment, start, size`` of the substrings to look up among lines no longer than this one.

    A segment with k others before it can be shifted by at most k edits there, and by what the others after it leave.
    """
    out = []
    for other in range(max(length - most, 0), length + 1):
        shift, edits = length - other, allowed_edits(other, most)
        if shift > edits or not edits:
            continue
        for k, (start, size) in enumerate(segments(other, edits)):
            low = max(start - k, start + shift - (edits - k), 0)
            high = min(start + k, start + shift + (edits - k), length - size)
            out += [(other, k, at, size) for at in range(low, high + 1)]
    return out


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _line_keys(most: int, probing: bool):
    """For each line: hashes of its segments or probes, and letter counts in 16 groups of four bits."""
    plans: dict[int, list[tuple[int, int, int, int]]] = {}

    def keys(line: str) -> tuple[int, list[int]]:
        n = len(line)
        if n not in plans:
            edits = allowed_edits(n, most)
            plans[n] = probes(n, most) if probing else [(n, k, *s) for k, s in enumerate(segments(n, edits)) if edits]
        hashed = [_signed(xxhash.xxh3_64_intdigest(line[a:a + size], other * (most + 1) + k))
                  for other, k, a, size in plans[n]]
        if n < LETTERS_PER_EDIT + probing and (own := letters_and_digits(line)):
            hashed.append(_signed(xxhash.xxh3_64_intdigest(own, most)))
        counts = np.bincount(np.frombuffer(line.encode("utf-32-le"), dtype="<u4") % _BUCKETS, minlength=_BUCKETS) % 16
        return _signed(sum(c << 4 * k for k, c in enumerate(counts.tolist()))), hashed

    def rows(batches):
        for batch in batches:
            found = [keys(x) for x in batch.column("line").to_pylist()]
            letters, hashed = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(letters, pa.int64()), pa.array(hashed, pa.list_(pa.int64()))],
                names=["id", "letters", "keys"])

    return rows


def _letter_difference(a: Column, b: Column) -> Column:
    """At least this many letters were added or removed between two lines; a substitution counts twice."""
    def group(x: Column, k: int) -> Column:
        return F.shiftrightunsigned(x, 4 * k).bitwiseAND(15)

    steps = [F.abs(group(a, k) - group(b, k)) for k in range(_BUCKETS)]
    return reduce(add, [F.least(s, 16 - s) for s in steps])


def _within(most: int):
    @F.arrow_udf("boolean")
    def within(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(a, b, most) for a, b in zip(left.to_pylist(), right.to_pylist())], pa.bool_())

    return within


def similar_lines(docs: DataFrame, stage: Stages, most_edits: int = MOST_EDITS) -> DataFrame:
    """``doc_id, line_id, copies, class_id, links`` for every document and every different line in it.

    ``copies`` is how often the line occurs in all documents, ``links`` how many other lines are within ``most_edits``
    (fewer for short lines, see ``similar``), and ``class_id`` the smallest ``line_id`` that links of links lead to. White
    space around a line doesn't count; blank lines and null texts have no rows.
    """
    held = (docs.select("doc_id", F.explode(F.split("text", "\n")).alias("line"))
            .select("doc_id", F.trim("line", F.lit(WHITE_SPACE)).alias("line")).where("line <> ''"))
    lines = (held.groupBy("line").agg(F.count(F.lit(1)).alias("copies"))
             .select(F.xxhash64("line").alias("id"), "line", "copies"))
    lines = stage(lines, "lines")
    indexed, sought = (lines.select("id", "line").mapInArrow(_line_keys(most_edits, probing), _KEYS)
                       .select(F.col("id").alias(k), F.col("letters").alias(f"{k}_letters"),
                               F.explode(F.array_distinct("keys")).alias("key"))
                       for k, probing in (("a", False), ("b", True)))
    close = _letter_difference(F.col("a_letters"), F.col("b_letters")) <= 2 * most_edits
    met = indexed.join(sought, (indexed["key"] == sought["key"]) & (F.col("a") != F.col("b")) & close)
    pairs = stage(met.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")
    # Few lines have a candidate: a short list of them, checked to be short, saves moving all the others.
    met_lines = checked_broadcast(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct())
    met = stage(lines.select("id", "line").join(met_lines, "id", "left_semi"), "met-lines")
    left, right = (met.select(F.col("id").alias(k), F.col("line").alias(f"{k}_line")) for k in "ab")
    links = stage(pairs.join(left, "a").join(right, "b").where(_within(most_edits)("a_line", "b_line")).select("a", "b"),
                  "links")
    classes = connected_components(links, stage)
    counts = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count(F.lit(1)).alias("links"))
    linked = classes.join(counts, "node").select(F.col("node").alias("id"), "component", "links")
    # Most lines occur once and have no link; only the others are looked up.
    known = stage(lines.select("id", "copies").join(linked, "id", "left").where("copies > 1 OR links > 0"), "known")
    return (held.select("doc_id", F.xxhash64("line").alias("id")).distinct().join(checked_broadcast(known), "id", "left")
            .select("doc_id", F.col("id").alias("line_id"), F.coalesce("copies", F.lit(1)).alias("copies"),
                    F.coalesce("component", "id").alias("class_id"), F.coalesce("links", F.lit(0)).alias("links")))


def line_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The different lines of each document, with the class of lines that nearly equal each."""
    return similar_lines(spark.read.parquet(table_path(folder, "documents")), Stages(spark, "similar-lines"))
