"""Archiving loses nothing, keeps balances, and gives the same result in one run or several."""

from __future__ import annotations

from functools import partial

import pytest

from cardledger.operators.audit import balance_mismatch
from cardledger.plans import archive, billing, repair, result_sql
from cardledger.sources.tables import read_ledger
from tests.compare import assert_same_rows


def same(a, b) -> bool:
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_archive(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    run = partial(archive.archive_ledger, spark)
    assert_same_rows(run(folder, "2023-01-01", f"{scratch}/once"), folder, result_sql("archive_ledger"))
    run(folder, "2022-03-01", f"{scratch}/first")
    twice = run(f"{scratch}/first", "2023-01-01", f"{scratch}/second")
    assert same(twice, spark.read.parquet(f"{scratch}/once/opening_balances.parquet"))

    before, once, second = (read_ledger(spark, f) for f in (folder, f"{scratch}/once", f"{scratch}/second"))
    for name in ("card_charge", "card_payment"):
        archived = archive.archived_rows(spark, f"{scratch}/second", name)
        assert same(archived, archive.archived_rows(spark, f"{scratch}/once", name))
        assert same(second.table(name), once.table(name))
        assert same(archived.unionByName(second.table(name)), before.table(name))
    assert same(balance_mismatch(second).select("member_no"), balance_mismatch(before).select("member_no"))


def test_later_jobs_keep_the_archive(spark, sf_small, scratch):
    balances = archive.archive_ledger(spark, sf_small, "2023-01-01", f"{scratch}/archived")
    billing.generate_statements(spark, f"{scratch}/archived", "2025-01-31", f"{scratch}/billed")
    repair.repair_ledger(spark, f"{scratch}/billed", f"{scratch}/repaired")
    repaired = read_ledger(spark, f"{scratch}/repaired")
    assert same(repaired.opening, balances)
    assert balance_mismatch(repaired).isEmpty()
    repair.repair_ledger(spark, sf_small, f"{scratch}/whole")
    assert same(repaired.member, read_ledger(spark, f"{scratch}/whole").member)
    gathered = repaired.write(f"{scratch}/gathered")
    assert same(gathered.opening, balances)
