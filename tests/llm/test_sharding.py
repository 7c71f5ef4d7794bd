"""Shards of equal row counts: balance, slots, and how few rows move."""

from __future__ import annotations

import zlib
from collections import defaultdict

from cardledger.llm.sharding import shard_documents
from cardledger.session import Stages

SCHEMA = "doc_id bigint, text string, shard string, n int"


def shards_of(rows) -> dict[int, list]:
    found = defaultdict(list)
    for row in rows:
        found[row.shard].append(row)
    return found


def test_shards_are_full_and_slots_have_no_gaps(spark):
    docs = [(k, f"text é {k % 7}", "x", 1) for k in range(2000)] + [(5, "again", "x", 1)] * 300 + [(None, None, None, None)] * 303
    docs.append((-1, "long " * 500_000, "x", 1))
    rows = shard_documents(spark.createDataFrame(docs, SCHEMA), Stages(spark, "test"), shards=7).collect()
    assert sorted((r.doc_id or 0, r.size, r.text_crc32) for r in rows) == sorted(
        (d or 0, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for d, t, *_ in docs)
    found = shards_of(rows)
    assert {len(x) for x in found.values()} == {372} and len(found) == 7
    assert all(sorted(r.slot for r in x) == list(range(372)) for x in found.values())


def test_few_rows_leave_the_shard_of_the_ring(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'x' AS text")
    rows, grown = (shard_documents(docs, Stages(spark, "test"), shards=n, headroom=0.1).collect() for n in (10, 11))
    assert max(map(len, shards_of(rows).values())) <= 2200
    assert sum(r.shard != r.ring_shard for r in rows) < 0.1 * len(rows)
    before = {r.doc_id: r.shard for r in rows}
    assert sum(r.shard != before[r.doc_id] for r in grown) < 0.25 * len(rows)  # a new shard must take 0.09


def test_fewer_rows_than_shards(spark):
    for n in (0, 1, 3):
        rows = shard_documents(spark.createDataFrame([(k, "x", "", 0) for k in range(n)], SCHEMA), Stages(spark, "test")).collect()
        assert len({r.shard for r in rows}) == n and all(r.slot == 0 for r in rows)
