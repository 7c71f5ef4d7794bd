"""Statement runs against SQL, and the laws of billing and period close."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardledger.functions.numbering import number_in_order
from cardledger.operators import billing
from cardledger.plans import billing as jobs
from cardledger.plans import result_sql
from cardledger.session import Stages
from cardledger.sources.tables import read_ledger
from tests.compare import assert_same_rows


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_statements_and_stamps_match_sql(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(jobs.generate_statements(spark, folder, out_folder=scratch), folder,
                     result_sql("generate_statements"))
    assert_same_rows(spark.read.parquet(f"{scratch}/stamped_charges.parquet"), folder,
                     result_sql("link_billed_charges"))


def test_second_run_bills_nothing(spark, odd):
    ledger = read_ledger(spark, odd)
    first = billing.generate_statements(ledger, "2025-01-31")
    assert first.statements.count() > 0
    second = billing.generate_statements(first.ledger, "2025-02-28")
    assert second.statements.count() == 0
    assert first.ledger.charge.count() == ledger.charge.count()


def test_month_end_close_bills_posted_ledger_once(spark, sf_small, scratch):
    statements = jobs.month_end_close(spark, sf_small, out_folder=scratch)
    n = statements.count()
    assert n > 0
    assert statements.select("member_no").distinct().count() == n
    nums = sorted(r[0] for r in statements.select("statement_no").collect())
    assert nums == list(range(nums[0], nums[0] + n))
    closed = read_ledger(spark, scratch)
    assert closed.statement.count() == read_ledger(spark, sf_small).statement.count() + n
    assert billing.generate_statements(closed, "2025-01-31").statements.count() == 0


def test_numbering_is_dense_across_partitions(spark):
    # Made-up keys spread over several range partitions.
    df = spark.range(0, 5000).select((F.col("id") * 7 + 3).alias("k"))
    out = number_in_order(df, "k", Stages(spark, "numbering-test"), rows_per_partition=700)
    rows = sorted((r["k"], r["position"]) for r in out.collect())
    assert [p for _, p in rows] == list(range(1, 5001))
