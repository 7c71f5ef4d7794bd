"""Constraint checks, cascades, trimming and loading."""

from __future__ import annotations

from functools import partial

import pytest

from cardledger import schemas
from cardledger.operators import integrity
from cardledger.plans import integrity as jobs
from cardledger.plans import result_sql
from cardledger.sources.tables import read_ledger
from tests.compare import assert_same_rows

JOBS = {
    "constraint_violations": jobs.constraint_violations,
    "trim_charges": jobs.trim_charges,
    "drop_member_photograph": jobs.drop_member_photograph,
    "cascade_delete": partial(jobs.cascade_delete, deleted=(3, 9)),
    "cascade_rekey": partial(jobs.cascade_rekey, mapping={9: 19, 3: 13}),
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(JOBS[name](spark, folder), folder, result_sql(name))


def test_seeded_violations_are_found(spark, sf_small):
    ledger = read_ledger(spark, sf_small)
    region = ledger.region
    # A repeated region key, an over-long name and a NULL code, made up for the test.
    bad = spark.createDataFrame(
        [(1, "A REGION NAME THAT IS TOO LONG", "", "", "", "", "", "", None)], region.schema)
    broken = ledger.with_tables(region=region.unionByName(bad))
    got = {(r["table_name"], r["rule"], r["column_name"]): r["violations"]
           for r in integrity.constraint_violations(broken).collect()}
    assert got[("card_region", "primary_key", "region_no")] == 2
    assert got[("card_region", "width", "region_name")] == 1
    assert got[("card_region", "not_null", "region_code")] == 1
    assert got[("card_charge", "foreign_key", "member_no")] > 0


def test_each_table_is_scanned_twice(spark, sf_small, capsys):
    jobs.constraint_violations(spark, sf_small).explain()
    plan = capsys.readouterr().out
    for name in schemas.LEDGER_TABLES:
        assert sum("FileScan" in line and f"/{name}.parquet" in line for line in plan.splitlines()) == 2, name


def test_load_ledger_round_trips_and_reruns(spark, odd, scratch):
    counts = {r["table_name"]: r["row_count"] for r in jobs.load_ledger(spark, odd, scratch).collect()}
    source = read_ledger(spark, odd)
    for name, n in counts.items():
        written = spark.read.parquet(f"{scratch}/{name}.parquet")
        original = source.table(name)
        assert n == original.count()
        assert written.columns == original.columns
        assert written.exceptAll(original).count() == 0 and original.exceptAll(written).count() == 0
    again = {r["table_name"]: r["row_count"] for r in jobs.load_ledger(spark, odd, scratch).collect()}
    assert again == counts
    assert "photograph" not in spark.read.parquet(f"{scratch}/card_member.parquet").columns
