"""Changes between two ledgers: hand-made rows, and a month-end close applied to a copy."""

from __future__ import annotations

import pytest

from cardledger.operators.changes import apply_changes, differing_records
from cardledger.plans import changes
from cardledger.sources.tables import read_ledger


def test_kinds_of_changes(spark):
    schema = "no bigint, street string, city string"
    before = spark.createDataFrame([(1, "A", "B"), (2, "a", None), (3, "x", "y"), (4, None, None), (5, "s ", "t")], schema)
    after = spark.createDataFrame([(1, "A", "B"), (2, "A", ""), (4, None, None), (5, "s", "t"), (6, None, "z")], schema)
    found = differing_records(before, after)
    assert {(r.key_no, r.change, r.changed_columns) for r in found.collect()} == {
        (2, "changed", "city,street"), (3, "removed", None), (5, "changed", "street"), (6, "added", None)}
    updated = apply_changes(before, found.where("record IS NOT NULL").select("record.*"), found.where("record IS NULL"))
    assert sorted(updated.collect()) == sorted(after.collect())


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_changes_of_a_close_bring_a_copy_up_to_date(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    listed = changes.ledger_changes(spark, folder, "2025-01-31", scratch)
    kinds = {(r.table_name, r.change) for r in listed.select("table_name", "change").distinct().collect()}
    assert {("card_charge", "added"), ("card_charge", "changed"), ("card_payment", "added")} <= kinds
    before, after = read_ledger(spark, folder), read_ledger(spark, f"{scratch}/closed")
    for name in changes.COMPARED:
        upserts, removed = (spark.read.parquet(f"{scratch}/changes/{kind}_{name}.parquet") for kind in ("upserts", "removed"))
        copy = apply_changes(before.table(name), upserts, removed)
        assert copy.exceptAll(after.table(name)).isEmpty()
        assert copy.count() == after.table(name).count()
        assert listed.where(f"table_name = '{name}'").count() == upserts.count() + removed.count()
    assert changes.changes_between(spark, f"{scratch}/closed", f"{scratch}/closed", f"{scratch}/none").isEmpty()
