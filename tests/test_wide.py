"""The wide table on a hand-sized ledgerand generated tables, and its refresh laws."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest


FINGERPRINT = """
SELECT COUNT(*) AS n, COUNT(DISTINCT member_no) AS members,
       SUM(charge_amt) AS charges, SUM(payment_amt) AS payments, SUM(statement_amt) AS statements,
       SUM(charge_no) AS charge_nos, SUM(payment_no) AS payment_nos, SUM(statement_no) AS statement_nos,
       SUM(prev_balance) AS prev, SUM(curr_balance) AS curr,
       SUM(CASE WHEN operation_type = 'payment' THEN 1 ELSE 0 END) AS paying,
       SUM(length(coalesce(provider_name, '')) + length(coalesce(category_desc, ''))
           + length(coalesce(region_name, '')) + length(coalesce(corp_name, ''))
           + length(coalesce(lastname, ''))) AS text_len,
       COUNT(provider_no) AS providers, COUNT(category_no) AS categories
FROM wide
"""


def _fingerprint_spark(df):
    df.createOrReplaceTempView("wide")
    return tuple(df.sparkSession.sql(FINGERPRINT).first())


def test_rows_in_order_are_written_as_they_come(spark, scratch):
    from cardledger.sources import snapshots
    before = spark.conf.get(snapshots.OPEN_FILES)
    rows = spark.createDataFrame([(k, k % 2) for k in (5, 3, 8, 1, 2)], "k int, _bucket int").coalesce(1)
    paths = snapshots.write_buckets(rows, scratch, "k", 2, in_order=True)
    assert {b: [r.k for r in spark.read.parquet(p).collect()] for b, p in paths.items()} == {0: [8, 2], 1: [5, 3, 1]}
    assert spark.conf.get(snapshots.OPEN_FILES) == before
