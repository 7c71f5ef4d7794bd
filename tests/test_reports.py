"""Reports and the consistency audit against their SQL statements."""

from __future__ import annotations

from datetime import datetime, timedelta
from decimal import Decimal
from functools import partial

import pytest

from cardledger import schemas
from cardledger.operators import reports as report_operators
from cardledger.operators import screening
from cardledger.plans import audit, documents, reports
from tests.edge_ledger import edge_ledger

JOBS = {
    "audit_balance_mismatch": audit.audit_balance_mismatch,
    "audit_orphan_charges": audit.audit_orphan_charges,
    "audit_orphan_payments": audit.audit_orphan_payments,
    "audit_orphan_statements": audit.audit_orphan_statements,
    "audit_report": audit.audit_report,
    "member_financial_summary": reports.member_financial_summary,
    "top_outstanding_members": reports.top_outstanding_members,
    "member_balance_trend": reports.member_balance_trend,
    "monthly_statements_summary": reports.monthly_statements_summary,
    "provider_charge_summary": reports.provider_charge_summary,
    "top_providers": reports.top_providers,
    "geographical_summary": reports.geographical_summary,
    "monthly_payment_trends": reports.monthly_payment_trends,
    "payment_seasonality": reports.payment_seasonality,
    "category_monthly_trends": reports.category_monthly_trends,
    "category_month_over_month": reports.category_month_over_month,
    "monthly_ledger_summary": reports.monthly_ledger_summary,
    "recent_payment_activity": reports.recent_payment_activity,
    "statement_payment_status": reports.statement_payment_status,
    "overdue_statements": reports.overdue_statements,
    "provider_region_summary": reports.provider_region_summary,
    "member_lifetime_value": reports.member_lifetime_value,
    "payment_delinquency_by_region": reports.payment_delinquency_by_region,
    "card_expiry_report": reports.card_expiry_report,
    "member_churn": reports.member_churn,
    "provider_concentration": reports.provider_concentration,
    "statement_reconciliation": reports.statement_reconciliation,
    "aged_receivables": reports.aged_receivables,
    "unusual_charges": partial(reports.unusual_charges, days=90, least=10, factor=10),
    "average_daily_balance": partial(reports.average_daily_balance, last_month="2024-12"),
    "provider_affinity": partial(reports.provider_affinity, min_shared=10),
    "statement_documents": partial(documents.statement_documents, run_date="2024-10-31"),
}


def test_audit_report_wording_when_clean(spark, sf_small):
    from cardledger.operators.audit import audit_report
    from cardledger.sources.tables import read_ledger
    ledger = read_ledger(spark, sf_small)
    # A ledger with no activity and no members has nothing to report.
    empty = ledger.with_tables(member=ledger.member.limit(0), charge=ledger.charge.limit(0),
                               payment=ledger.payment.limit(0), statement=ledger.statement.limit(0))
    rows = [tuple(r) for r in audit_report(empty).orderBy("step").collect()]
    assert rows == [
        (1, 0, "No balance inconsistencies found."),
        (2, 0, "No orphaned records found in charge table."),
        (3, 0, "No orphaned records found in payment table."),
        (4, 0, "No orphaned records found in statement table."),
        (5, 0, "Data consistency check completed successfully. No inconsistencies found."),
    ]


def test_reports_ignore_what_comes_after_their_date(spark):
    from cardledger.operators.reports import member_churn, member_lifetime_value
    from tests.edge_ledger import edge_ledger
    ledger = edge_ledger(spark)

    def lifetime(day):
        row = member_lifetime_value(ledger, day).where("member_no = 1").first()
        return float(row["total_charges"]), float(row["total_payments"]), row["active_months"]

    assert lifetime("2024-10-31") == (100.0, 60.0, 1)
    assert lifetime("2024-11-15") == (150.0, 60.0, 2)
    assert lifetime("2024-12-15") == (180.0, 80.0, 2)

    def churned(day):
        return sum(r["churned"] for r in member_churn(ledger, day, months=1).collect())

    assert churned("2024-10-15") == 0  # member 5 charged in September
    assert churned("2024-11-15") == 1  # members 1 to 3 have since
    assert churned("2024-12-15") == 1
    assert churned("2025-01-15") == 4


def test_paid_late_is_about_reaching_the_amount(spark):
    from datetime import datetime
    from decimal import Decimal

    from cardledger import schemas
    from cardledger.operators.reports import statement_payment_status
    from tests.edge_ledger import edge_ledger
    due, early, late = (datetime(2024, 5, d) for d in (20, 10, 30))
    statements = [(k, 1, early, due, Decimal(100), "MTH") for k in (1, 2, 3)]
    payments = [(1, 1, Decimal(100), early, "", 1), (2, 1, Decimal(-10), late, "", 1),
                (3, 1, Decimal(60), early, "", 2), (4, 1, Decimal(40), late, "", 2), (5, 1, Decimal(60), late, "", 3)]
    ledger = edge_ledger(spark).with_tables(statement=spark.createDataFrame(statements, schemas.STATEMENT),
                                            payment=spark.createDataFrame(payments, schemas.PAYMENT))
    found = {r["statement_no"]: r["paid_late"] for r in statement_payment_status(ledger).collect()}
    assert found == {1: False, 2: True, 3: None}


def test_a_payment_at_the_end_of_the_window_is_later(spark):
    payments = [(1, 1, Decimal(5), datetime(2024, 11, 15, 23, 59, 59), "", None),
                (2, 1, Decimal(7), datetime(2024, 11, 16), "", None), (3, 2, Decimal(7), datetime(2024, 11, 16), "", None),
                (4, 3, None, datetime(2024, 10, 16), "", None), (5, 3, Decimal(1), datetime(2024, 10, 15, 23, 59, 59), "", None)]
    ledger = edge_ledger(spark).with_tables(payment=spark.createDataFrame(payments, schemas.PAYMENT))
    found = report_operators.recent_payment_activity(ledger, "2024-11-15").orderBy("member_no").collect()
    assert [tuple(r) for r in found] == [(1, 1, Decimal(5), datetime(2024, 11, 15, 23, 59, 59), 0),
                                         (3, 1, None, datetime(2024, 10, 16), 30)]


def test_unusual_charges_follow_the_history_of_each_moment(spark):
    """A busy member over many blocks of time, with ties, refunds and charges exactly at the edge of the history."""
    start = datetime(2023, 12, 31, 23, 59, 59, 999_999)
    charges = []
    for k in range(900):
        at = start + timedelta(hours=6 * (k // 3), microseconds=k % 2)
        charges.append((k, 1, 1, 1, Decimal(k % 17 - 2 if k % 41 else 90), at, "", None))
    charges += [(1000 + k, 2, 1, 1, Decimal(2), start, "", None) for k in range(3)]
    charges += [(1010, 2, 1, 1, Decimal(50), start + timedelta(days=5), "", None),
                (1011, 2, 1, 1, Decimal(50), start + timedelta(days=5, microseconds=1), "", None),
                (1012, None, 1, 1, Decimal(999), start + timedelta(days=5), "", None),
                (1013, 2, 1, 1, Decimal(999), None, "", None), (1014, 2, 1, 1, None, start + timedelta(days=5), "", None)]
    expected = []
    for no, member, _, _, amount, at, *_ in charges:
        if member is None or at is None or amount is None:
            continue
        history = [c[4] for c in charges if c[1] == member and c[5] and c[4] and c[4] > 0 and at - timedelta(days=5) <= c[5] < at]
        if len(history) >= 3 and amount * len(history) > 8 * sum(history):
            expected.append((no, len(history), round(float(sum(history)) / len(history), 8)))
    ledger = edge_ledger(spark).with_tables(charge=spark.createDataFrame(charges, schemas.CHARGE))
    found = screening.unusual_charges(ledger, days=5, least=3, factor=8).collect()
    assert sorted((r.charge_no, r.history_count, float(r.history_avg)) for r in found) == expected
    assert {1010} < {no for no, *_ in expected}


def test_daily_balances_take_more_tasks_for_more_rows(spark):
    from cardledger.operators import balances
    ledger = edge_ledger(spark)
    cores = spark.sparkContext.defaultParallelism
    few, many = (balances.average_daily_balance(ledger, "2025-01", n) for n in (balances.ROWS_PER_TASK, 1 / cores))
    tasks = cores * (ledger.charge.count() + ledger.payment.count())
    assert f", {tasks})" in many._jdf.queryExecution().toString() and sorted(few.collect()) == sorted(many.collect())
