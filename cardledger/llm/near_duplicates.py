"""Near-duplicate documents by order-preserving MinHash, verified by banded alignment.

A sketch slot samples the two smallest of a document's five-word shingles under the slot's own hash order and keeps
them in text order (Marçais et al., 2019). Repeated shingles are told apart by their occurrence number. Two texts
agree in a slot only if they share shingles in the same order, which follows their edit similarity more closely than
plain MinHash does. Documents that agree in any slot are candidates; a word-level alignment decides. Candidates that
other links already connect are not aligned, so a large group of near copies costs little more than its size.

Many unlike documents can agree in a slot because they hold the same passage, such as a license. All of them are still
compared, in blocks of bounded size, but only pairs with enough words in common are aligned.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType

from cardledger.functions.joins import checked_broadcast
from cardledger.llm.components import connected_components
from cardledger.llm.edits import banded_edit_distance
from cardledger.llm.text import WordHashes, mixed, shingle_hashes, words
from cardledger.session import Stages, table_path

SHINGLE_WORDS = 5
SLOTS = 24
SIMILARITY = 0.8
BLOCK = 512
_MULTIPLIERS = mixed(np.arange(1, SLOTS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = np.arange(SLOTS) / SLOTS


def _numbered(hashes: np.ndarray) -> np.ndarray:
    """``hashes`` with further occurrences of the same value told apart; a first one looks the same in every text."""
    order = np.argsort(hashes, kind="stable")
    in_order = hashes[order]
    starts = np.flatnonzero(np.concatenate(([True], in_order[1:] != in_order[:-1])))
    if len(starts) < len(hashes):
        occurrence = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
        further = occurrence > 0
        hashes = hashes.copy()
        hashes[order[further]] = mixed(in_order[further] + occurrence[further].astype(np.uint64))
    return hashes


def order_min_hashes(shingles: np.ndarray) -> np.ndarray:
    """One key per slot from the hashes of a text's shingles, in text order."""
    shingles = _numbered(shingles)
    ranks = shingles[None, :] * _MULTIPLIERS[:, None]
    slots = np.arange(SLOTS)
    one = ranks.argmin(axis=1)
    ranks[slots, one] = np.uint64(2**64 - 1)
    two = ranks.argmin(axis=1)
    first, last = shingles[np.minimum(one, two)], shingles[np.maximum(one, two)]
    # Texts of very different length are not similar: the length, on a grid that each slot shifts, is in the key.
    length = np.floor(np.log2(len(shingles)) + _SHIFTS).astype(np.uint64)
    return mixed(mixed(first * np.uint64(3) + last) + mixed(length * np.uint64(SLOTS) + slots.astype(np.uint64)))


def _sketches(batches):
    hashes = WordHashes()
    schema = pa.schema([("id", pa.int64()), ("content", pa.binary()), ("keys", pa.list_(pa.int64()))])
    for batch in batches:
        contents, keys = [], []
        for text in map(pa.StringScalar.as_py, batch.column("text")):
            found = words(text)
            if found:
                own = hashes.of(found)
                contents.append(xxhash.xxh3_128_digest(own.tobytes()))
                keys.append(order_min_hashes(shingle_hashes(own, SHINGLE_WORDS)).view(np.int64))
            else:
                contents.append(b"-" + xxhash.xxh3_128_digest(text.encode()))
                keys.append([])
        yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(contents, pa.binary()),
                                          pa.array(keys, pa.list_(pa.int64()))], schema=schema)


@F.arrow_udf(BinaryType())
def _word_codes(texts: pa.Array) -> pa.Array:
    """A text's words as 32-bit codes."""
    hashes = WordHashes()
    return pa.array([hashes.of(words(x)).astype(np.uint32).tobytes() for x in texts.to_pylist()], pa.binary())


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the edit distance in words leaves at least the wanted share of the longer text."""
    a, b = a.tolist(), b.tolist()
    longer = max(len(a), len(b))
    limit = int((1 - SIMILARITY) * longer + 1e-9)
    # Each word of the longer text that the other lacks takes an edit, which settles most unlike pairs at once.
    return (longer - min(len(a), len(b)) <= limit and longer - (Counter(a) & Counter(b)).total() <= limit
            and banded_edit_distance(a, b, limit) is not None)


def _texts(codes: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """The word codes of each text, without copying them."""
    return [np.frombuffer(x.as_buffer(), dtype=np.uint32) for x in codes]


@F.arrow_udf(BooleanType())
def _similar(left: pa.Array, right: pa.Array) -> pa.Array:
    return pa.array(map(_alike, _texts(left), _texts(right)), pa.bool_())


def _kinds(codes: np.ndarray, size: int) -> np.ndarray:
    """How often each of ``size`` kinds of codes occurs, up to 255 times."""
    return np.minimum(np.bincount(codes % np.uint64(size), minlength=size), 255).astype(np.uint8)


def _in_common(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """At most so many words or word pairs are in both texts."""
    common = np.minimum(one, others)
    return np.where((common == 255).any(axis=1), np.inf, common.sum(axis=1, dtype=np.int64))


def _links_between_parts(members: pa.Table) -> pa.Table:
    """``a, b``: similar members of one or two blocks, enough of them to connect all parts that any similar pair connects.

    An edit changes one word and two word pairs, so similar texts have most of both in common. Of the members that have
    enough, the closest are aligned first, and none that a link already connects. So a group of near copies takes a few
    alignments for each of its members, not one for each pair. Two texts that meet in several buckets (``keys``) are
    aligned in the first of them only.
    """
    ids, parts, own = (members.column(x).to_numpy().copy() for x in ("id", "part", "own"))
    texts = _texts(members.column("codes"))
    lengths = np.array([len(x) for x in texts])
    single = np.stack([_kinds(x, 256) for x in texts])
    double = np.stack([_kinds(mixed(x[:-1].astype(np.uint64) * np.uint64(3) + x[1:]), 2048) for x in texts])
    words_of = [mixed(_numbered(x.astype(np.uint64))).astype(np.uint16) for x in texts]
    keys, key = [set(x) for x in members.column("keys").to_pylist()], members.column("key")[0].as_py()
    two_blocks = members.column("i")[0].as_py() != members.column("j")[0].as_py()
    links = []
    for k in range(len(ids) - 1):
        rest = np.arange(k + 1, len(ids))
        longer = np.maximum(lengths[k], lengths)
        limit = np.floor((1 - SIMILARITY) * longer + 1e-9)
        rest = rest[(parts[rest] != parts[k]) & (np.abs(lengths[rest] - lengths[k]) <= limit[rest])]
        if two_blocks:
            rest = rest[own[rest] != own[k]]
        rest = rest[_in_common(single[k], single[rest]) >= (longer - limit)[rest]]
        common = _in_common(double[k], double[rest])
        enough = common >= (longer - 1 - 2 * limit)[rest]
        held = np.zeros(1 << 16, dtype=bool)
        held[words_of[k]] = True
        for other in rest[enough][np.argsort(-common[enough], kind="stable")]:
            if (parts[other] != parts[k] and np.count_nonzero(held[words_of[other]]) >= longer[other] - limit[other]
                    and min(keys[k] & keys[other]) == key and _alike(texts[k], texts[other])):
                links.append((ids[k], ids[other]))
                parts[parts == parts[other]] = parts[k]
    a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
    return pa.table({"a": np.maximum(a, b), "b": np.minimum(a, b)})


def _links_across(members: DataFrame, sizes: DataFrame, texts: DataFrame, block: int) -> DataFrame:
    """``a, b``: links that connect those parts of a bucket that have similar members.

    A bucket is cut into blocks of about ``block`` members, and each two blocks meet under a key of their own, so that
    a task never holds more than two blocks of a large bucket.
    """
    dealt = (members.join(sizes, "key").withColumn("blocks", F.ceil(F.col("members") / block).cast("int"))
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).join(texts, "id")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return (dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id",
                         "part", "codes", "keys")
            .groupBy("key", "i", "j").applyInArrow(_links_between_parts, "a bigint, b bigint").distinct())


def bucket_components(buckets: DataFrame, codes: DataFrame, stage: Stages, block: int = BLOCK) -> DataFrame:
    """``node, component``: what the links between similar members of the same bucket (``key, id, reach``) connect.

    The members of a bucket are first compared with the one of the largest ``reach``, which is then done with. Most
    buckets end there, with all members connected. In the others, every two members that are still in different parts
    are compared, however many there are; only the links found leave the tasks that compare them.
    """
    left, right = (codes.select(F.col("id").alias(k), F.col("codes").alias(f"{k}_codes")) for k in "ab")

    middles = buckets.groupBy("key").agg(F.max_by("id", F.struct("reach", "id")).alias("middle"))
    others = buckets.select("key", "id").join(middles, "key").where("id <> middle")
    pairs = stage(others.select(F.greatest("id", "middle").alias("a"), F.least("id", "middle").alias("b")).distinct(),
                  "candidates")
    groups = connected_components(pairs.join(left, "a").join(right, "b").where(_similar("a_codes", "b_codes")), stage)
    parts = stage(others.join(groups, F.col("id") == F.col("node"), "left")
                  .select("key", "id", F.coalesce("component", "id").alias("part")), "parts")
    sizes = stage(parts.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("part").alias("p"), F.max("part").alias("q"))
                  .where("p < q").select("key", "members"), "sizes")
    if sizes.isEmpty():
        return groups
    keys = buckets.groupBy("id").agg(F.collect_set("key").alias("keys"))
    across = _links_across(parts, sizes, codes.join(keys, "id"), block)
    return connected_components(
        across.unionByName(groups.select(F.col("node").alias("a"), F.col("component").alias("b"))), stage)


def near_duplicate_groups(docs: DataFrame, stage: Stages) -> DataFrame:
    """``doc_id, group_id`` for every distinct non-null ``doc_id``; a group's id is its smallest ``doc_id``.

    Texts with the same words are copies whatever their case and punctuation, and so are equal texts without
    words, such as empty ones. A null text is alone in its group. An id that stands for several texts gets the
    smallest of their groups.

    Copies are reduced to one representative before any comparison. Any two representatives that agree in a slot are
    compared, unless links between others connect them already.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text").where("id IS NOT NULL")
    texts = rows.where("text IS NOT NULL")
    sketches = stage(texts.mapInArrow(_sketches, "id bigint, content binary, keys array<bigint>"), "sketches")
    copies = sketches.groupBy("content").agg(F.min("id").alias("first"))
    representatives = stage(sketches.select("id", "content").join(copies, "content").select("id", "first").distinct(),
                            "copies")
    slots = (sketches.join(representatives.select(F.col("first").alias("id")).distinct(), "id", "left_semi")
             .select("id", F.explode("keys").alias("key")).distinct())
    shared = slots.groupBy("key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    slots = stage(slots.join(shared, "key"), "slots")
    # The text that others were made from meets the most of them.
    reach = stage(slots.groupBy("id").agg(F.sum("members").alias("reach")), "reach")
    codes = stage(texts.join(checked_broadcast(reach.select("id")), "id", "left_semi")
                  .select("id", _word_codes("text").alias("codes")).dropDuplicates(["id"]), "words")
    groups = bucket_components(slots.select("key", "id").join(reach, "id"), codes, stage)
    found = (representatives.join(groups, representatives["first"] == groups["node"], "left")
             .groupBy("id").agg(F.min(F.coalesce("component", "first")).alias("group_id")))
    return (rows.select("id").distinct().join(found, "id", "left")
            .select(F.col("id").alias("doc_id"), F.coalesce("group_id", "id").alias("group_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id of its group of near copies."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    return near_duplicate_groups(docs, Stages(spark, "near-duplicates"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``docs`` with one row of each group of near copies, that of the smallest ``doc_id``; rows without id stay."""
    groups = near_duplicate_groups(docs, Stages(spark, "near-duplicates"))
    kept = groups.where("doc_id = group_id").select("doc_id")
    return (docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
            .unionByName(docs.where("doc_id IS NULL")))
