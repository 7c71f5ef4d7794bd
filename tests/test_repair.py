"""A repaired ledger passes the audit, loses nothing, and stays as it is when repaired again."""

from __future__ import annotations

from collections import defaultdict
from decimal import Decimal

import pytest

from cardledger.plans import audit, repair
from cardledger.sources.tables import read_ledger
from tests.edge_ledger import edge_ledger


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_repair_of_a_dirty_ledger(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    actions = repair.repair_ledger(spark, folder, f"{scratch}/repaired").collect()
    before, after = read_ledger(spark, folder), read_ledger(spark, f"{scratch}/repaired")
    assert [r.n for r in audit.audit_report(spark, f"{scratch}/repaired").collect()] == [0] * 5

    known = {r.member_no for r in before.member.select("member_no").collect()}
    listed = defaultdict(set)
    for r in actions:
        listed[r.table_name].add(r.key_no)
        assert r.action == ("balance corrected" if r.table_name == "card_member" else "quarantined")
    for name in ("card_charge", "card_payment", "card_statement"):
        rows = before.table(name)
        quarantined = spark.read.parquet(f"{scratch}/repaired/quarantined_{name}.parquet")
        assert after.table(name).unionByName(quarantined).exceptAll(rows).isEmpty()
        assert rows.count() == after.table(name).count() + quarantined.count()
        key = rows.columns[0]
        assert listed[name] == {r[key] for r in rows.select(key, "member_no").collect() if r.member_no not in known}

    owed = defaultdict(Decimal)
    for name, sign in (("charge", 1), ("payment", -1)):
        for r in before.table(f"card_{name}").collect():
            owed[r.member_no] += sign * (r[f"{name}_amt"] or 0)
    old = {r.member_no: r.curr_balance for r in before.member.collect()}
    assert {r.member_no: r.curr_balance for r in after.member.collect()} == {m: owed[m] for m in known}
    assert {r.key_no: (r.old_balance, r.new_balance) for r in actions if r.table_name == "card_member"} == {
        m: (old[m], owed[m]) for m in known if old[m] != owed[m]}
    assert after.member.drop("curr_balance").exceptAll(before.member.drop("curr_balance")).isEmpty()

    assert repair.repair_ledger(spark, f"{scratch}/repaired", f"{scratch}/again").isEmpty()
    assert read_ledger(spark, f"{scratch}/again").files == after.files  # nothing was copied


def test_repair_refuses_the_folder_that_it_reads(spark, scratch):
    edge_ledger(spark).write(f"{scratch}/ledger")
    with pytest.raises(ValueError):
        repair.repair_ledger(spark, f"{scratch}/ledger", f"{scratch}/ledger")
