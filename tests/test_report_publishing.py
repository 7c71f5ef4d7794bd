"""Six reports change together or not at all."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.plans import report_publishing
from cardledger.sources.tables import read_ledger
from tests.edge_ledger import edge_ledger


def rows(reports) -> dict[str, list]:
    return {name: sorted(map(str, df.collect())) for name, df in reports.items()}


def test_published_reports_equal_their_jobs(spark, sf_small, scratch):
    summary = {r.report: r for r in report_publishing.publish_reports(spark, sf_small, scratch).collect()}
    first = rows(report_publishing.published_reports(spark, scratch))
    ledger = read_ledger(spark, sf_small)
    assert set(first) == set(report_publishing.REPORTS)
    for name, (report, amount) in report_publishing.REPORTS.items():
        expected = report(ledger).collect()
        assert first[name] == sorted(map(str, expected))
        assert (summary[name].row_count, summary[name].total_amt) == (len(expected), sum(r[amount] or 0 for r in expected))
    report_publishing.publish_reports(spark, sf_small, scratch)
    assert rows(report_publishing.published_reports(spark, scratch)) == first


def test_a_run_that_fails_halfway_changes_nothing(spark, scratch, monkeypatch):
    edge_ledger(spark).write(f"{scratch}/ledger")
    assert report_publishing.published_reports(spark, f"{scratch}/reports") == {}
    report_publishing.publish_reports(spark, f"{scratch}/ledger", f"{scratch}/reports")
    before = rows(report_publishing.published_reports(spark, f"{scratch}/reports"))

    failing = {**report_publishing.REPORTS, "monthly_payment_trends": (
        lambda ledger: ledger.payment.select(F.raise_error(F.lit("stopped")).alias("total_payments")), "total_payments")}
    edge_ledger(spark).with_tables(charge=spark.createDataFrame([], schemas.CHARGE)).write(f"{scratch}/later")
    with monkeypatch.context() as patched:
        patched.setattr(report_publishing, "REPORTS", failing)
        with pytest.raises(Exception, match="stopped"):
            report_publishing.publish_reports(spark, f"{scratch}/later", f"{scratch}/reports")
    assert rows(report_publishing.published_reports(spark, f"{scratch}/reports")) == before

    report_publishing.publish_reports(spark, f"{scratch}/later", f"{scratch}/reports")
    after = rows(report_publishing.published_reports(spark, f"{scratch}/reports"))
    assert after["provider_charge_summary"] == [] and before["provider_charge_summary"]  # published empty
    assert after["monthly_payment_trends"] == before["monthly_payment_trends"]
