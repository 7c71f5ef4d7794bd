"""The tree of shared conversation openings, to process a common prefix once, built from hashed blocks of turns.

Conversations are cut into blocks of a fixed number of turns. A block's digest covers everything up to its end, so two
conversations have a digest in common only if they agree so far. Grouping whole blocks is enough wherever all
conversations go on alike; single turns are compared only in blocks where siblings diverge.

Every node belongs to the smallest conversation that passes through it. The nodes of one conversation are then the lower
part of its path, so a subtree's total is a running total along that path plus the totals of conversations that branch
off below. Each of those reports its total to the blocks that it shares with others.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import Stages

BLOCK_TURNS = 4
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_ROOT = bytes(16)
_ROWS = 10_000
_IDS = 4096  # written together before their digest is taken
_BLOCKS = pa.schema([("conv_id", pa.int64()), ("above", pa.int32()), ("parent", pa.binary()), ("key", pa.binary()),
                     ("nodes", pa.list_(pa.binary())), ("words", pa.list_(pa.int64())), ("ends", pa.bool_())])
_NO_IDS = hashlib.sha256().hexdigest()


def _blocks(batches):
    """Blocks of turns from rows in the order of conversations and turns; ``above`` counts the turns before a block."""
    out: list[tuple] = []
    current, above, parent, nodes, words = None, 0, _ROOT, [], []
    for batch in batches:
        for conv_id, digest, n in zip(*(batch.column(x).to_pylist() for x in ("conv_id", "digest", "words"))):
            if nodes and (conv_id != current or len(nodes) == BLOCK_TURNS):
                out.append((current, above, parent, nodes[-1], nodes, words, conv_id != current))
                above, parent, nodes, words = above + len(nodes), nodes[-1], [], []
            if conv_id != current:
                current, above, parent = conv_id, 0, _ROOT
            nodes.append(xxhash.xxh3_128_digest((nodes[-1] if nodes else parent) + digest))
            words.append(n)
        if len(out) >= _ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), _BLOCKS)], schema=_BLOCKS)
            out = []
    if nodes:
        out.append((current, above, parent, nodes[-1], nodes, words, True))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), _BLOCKS)], schema=_BLOCKS)


def _listed_ids(batches):
    """``node, first, ids``: ids of a node in ascending order, joined by commas, a bounded number to a row."""
    node, held = None, []

    def row():
        return pa.RecordBatch.from_pydict({"node": [node], "first": pa.array([held[0]], pa.int64()),
                                           "ids": [",".join(map(str, held)).encode()]})

    for batch in batches:
        rows = []
        for key, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
            if held and (key != node or len(held) == _IDS):
                rows.append(row())
                held = []
            node = key
            held.append(conv_id)
        if rows:
            yield from pa.Table.from_batches(rows).combine_chunks().to_batches()
    if held:
        yield row()


def _digests(batches):
    """``node, ends_sha256`` from the lists of ids in order; one list after the other is fed to the hash."""
    node, digest = None, None
    for batch in batches:
        found = []
        for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key == node:
                digest.update(b"," + ids)
                continue
            if digest:
                found.append((node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids)
        yield _digest_rows(found)
    if digest:
        yield _digest_rows([(node, digest.hexdigest())])


def _digest_rows(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.binary()),
                                       pa.array([x[1] for x in found], pa.string())], names=["node", "ends_sha256"])


def _turns(groups: DataFrame) -> DataFrame:
    """One row for each turn of each group's block."""
    parents = F.expr("concat(array(parent), slice(nodes, 1, size(nodes) - 1)) AS parents")
    zipped = groups.select("n_convs", "conv_id", "above", "nodes", "words", parents)
    return (zipped.select("n_convs", "conv_id", "above", F.posexplode(F.arrays_zip("nodes", "parents", "words")).alias("at", "t"))
            .select(F.col("t.nodes").alias("node"), F.col("t.parents").alias("parent"), F.col("t.words").alias("words"),
                    (F.col("above") + F.col("at") + 1).cast("bigint").alias("depth"), "n_convs", "conv_id"))


def conversation_tree(turns: DataFrame, stage: Stages, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different opening of ``turns`` (``conv_id, turn, role, text``), whatever its length.

    ``conv_id`` is the smallest conversation that starts this way, ``depth`` the opening's number of turns,
    ``parent_conv_id`` the ``conv_id`` of the opening without its last turn, ``n_convs`` the conversations that start
    this way, ``n_children`` the openings one turn longer and ``n_leaves`` the ones that nothing continues.
    ``saved_tokens`` are the words that need not be processed again if this opening and all longer ones are kept, and
    ``ends_sha256`` is the digest of the ascending, comma-joined ids of conversations that end here.

    Turns are taken in the order of ``turn``, null first; equal places are ordered by a digest of role and text. A null
    role or text is empty. Rows without ``conv_id`` are left out. ``conversations`` (``conv_id``) may name further
    conversations that have no turns. The empty opening has a row unless there are no conversations.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.char_length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", digest.alias("digest"),
        F.regexp_count(text, F.lit(WORD_PATTERN)).cast("bigint").alias("words"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "digest"]
    blocks = stage(rows.repartition("conv_id").sortWithinPartitions(*order).select("conv_id", "digest", "words").mapInArrow(
        _blocks, "conv_id bigint, above int, parent binary, key binary, nodes array<binary>, words array<bigint>, ends boolean"),
        "blocks")
    with_turns = blocks.where("ends").select(F.col("key").alias("node"), "conv_id")
    ends = with_turns
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("bigint").alias("conv_id")).distinct()
        ends = ends.unionByName(ids.join(with_turns, "conv_id", "left_anti").select(F.lit(_ROOT).alias("node"), "conv_id"))
    ends = stage(ends, "ends")

    content = [F.first(c).alias(c) for c in ("parent", "above", "nodes", "words")]
    groups = stage(blocks.groupBy("key").agg(*content, F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")),
                   "groups")
    alone = groups.groupBy("parent").agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("key")).where("n = 1").select("key")
    diverging = (_turns(groups.join(alone, "key", "left_anti")).groupBy("node")
                 .agg(*(F.first(c).alias(c) for c in ("parent", "words", "depth")), F.sum("n_convs").alias("n_convs"),
                      F.min("conv_id").alias("conv_id")))
    nodes = stage(diverging.unionByName(_turns(groups.join(alone, "key", "left_semi"))), "nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    path = Window.partitionBy("conv_id")
    below = path.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    nodes = nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
        F.col("n_children").isNull().cast("bigint").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved"))
    nodes = stage(nodes.withColumn("own_leaves", F.sum("leaf").over(below)).withColumn("own_saved", F.sum("saved").over(below))
                  .withColumn("top", F.min("depth").over(path)), "paths")

    # What a conversation adds to the nodes above its own: first summed by block, then dealt to the block's turns.
    branches = nodes.where("depth = top AND top > 1").select("conv_id", "top", "own_leaves", "own_saved")
    shared = F.least(F.col("top") - 1 - F.col("above"), F.size("nodes").cast("bigint")).cast("int")
    added = (blocks.join(branches, "conv_id").where("above < top - 1").groupBy("key", shared.alias("shared"))
             .agg(F.first("nodes").alias("nodes"), F.sum("own_leaves").alias("leaves"), F.sum("own_saved").alias("saved"))
             .select("leaves", "saved", F.explode(F.slice("nodes", F.lit(1), F.col("shared"))).alias("node"))
             .groupBy("node").agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")))

    everything = ends.agg(F.min("conv_id").alias("first_id"), F.count(F.lit(1)).alias("n"))  # one row
    owners = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("owner"))
    crossing = nodes.where("depth = top AND top > 1").select("node", "parent").join(owners, "parent").select("node", "owner")
    digests = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
               .mapInArrow(_listed_ids, "node binary, first bigint, ids binary")
               .repartition("node").sortWithinPartitions("node", "first").mapInArrow(_digests, "node binary, ends_sha256 string"))
    found = (nodes.join(added, "node", "left").join(crossing, "node", "left").crossJoin(F.broadcast(everything))
             .select("node", "conv_id", "depth",
                     F.when(F.col("depth") == 1, F.col("first_id")).otherwise(F.coalesce("owner", "conv_id")).alias("parent_conv_id"),
                     "n_convs", "n_children", (F.col("own_leaves") + F.coalesce("more_leaves", F.lit(0))).alias("n_leaves"),
                     (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens")))
    totals = nodes.agg(F.count_if(F.col("depth") == 1).alias("n_children"), F.sum("leaf").alias("n_leaves"),
                       F.sum("saved").alias("saved_tokens"))
    root = everything.where("n > 0").crossJoin(totals).select(
        F.lit(_ROOT).alias("node"), F.col("first_id").alias("conv_id"), F.lit(0).cast("bigint").alias("depth"),
        F.lit(None).cast("bigint").alias("parent_conv_id"), F.col("n").alias("n_convs"), "n_children",
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"))
    return (found.unionByName(root).join(digests, "node", "left").drop("node")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(_NO_IDS))))
