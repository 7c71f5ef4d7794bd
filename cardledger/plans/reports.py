"""Member, provider, category, region and calendar reports over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import affinity, balances, reports, screening
from cardledger.plans.views import DEFAULT_AS_OF
from cardledger.sources.tables import read_ledger


def member_financial_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime charges, payments, outstanding balance and latest activity for every member."""
    return reports.member_financial_summary(read_ledger(spark, folder))


def top_outstanding_members(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The members with the highest outstanding balances, for follow-up."""
    return reports.top_outstanding_members(read_ledger(spark, folder), k)


def member_balance_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each member's charges, payments and running balance month by month."""
    return reports.member_balance_trend(read_ledger(spark, folder))


def monthly_statements_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Billing by statement month: statements, members billed, total and mean amount."""
    return reports.monthly_statements_summary(read_ledger(spark, folder))


def provider_charge_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Charges by provider and category number: frequency, total and mean amount."""
    return reports.provider_charge_summary(read_ledger(spark, folder))


def top_providers(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The providers that earn the most in charges, with their charge counts."""
    return reports.top_providers(read_ledger(spark, folder), k)


def geographical_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Members, charges and payments by region and corporation, by region, by corporation."""
    return reports.geographical_summary(read_ledger(spark, folder))


def monthly_payment_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per calendar month with the change of the mean from the month before."""
    return reports.monthly_payment_trends(read_ledger(spark, folder))


def payment_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Seasonal profile of payments by month of the year."""
    return reports.payment_seasonality(read_ledger(spark, folder))


def category_monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """Charges per category per calendar month."""
    return reports.category_monthly_trends(read_ledger(spark, folder))


def category_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Month-over-month growth of charge totals per category."""
    return reports.category_month_over_month(read_ledger(spark, folder))


def monthly_ledger_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Charges, payments, net flow and cumulative net per calendar month."""
    return reports.monthly_ledger_summary(read_ledger(spark, folder))


def recent_payment_activity(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each member's payments in the 30 days up to ``as_of`` and days since the last one."""
    return reports.recent_payment_activity(read_ledger(spark, folder), as_of)


def statement_payment_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each statement with what its payments paid: unpaid, partial, paid or overpaid, and lateness."""
    return reports.statement_payment_status(read_ledger(spark, folder))


def overdue_statements(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Statements past due on ``as_of`` whose payments so far fall short, with shortfall and days overdue."""
    return reports.overdue_statements(read_ledger(spark, folder), as_of)


def provider_region_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Charges, charging members and active providers by the provider's region."""
    return reports.provider_region_summary(read_ledger(spark, folder))


def member_lifetime_value(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Tenure, lifetime totals, monthly charge rate and statements paid in full per member."""
    return reports.member_lifetime_value(read_ledger(spark, folder), as_of)


def payment_delinquency_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Share of statements not paid in full by their due date, per member region and statement month."""
    return reports.payment_delinquency_by_region(read_ledger(spark, folder))


def card_expiry_report(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members, corporations and providers expiring in the 90 days from ``as_of``, by region."""
    return reports.card_expiry_report(read_ledger(spark, folder), as_of)


def member_churn(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Members per region and corporation, and those with no charge in the six months before ``as_of``."""
    return reports.member_churn(read_ledger(spark, folder), as_of)


def provider_concentration(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Per category and month, how much of the charges the largest providers take."""
    return reports.provider_concentration(read_ledger(spark, folder), k)


def statement_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Statements that do not agree with the charges stamped with their number."""
    return reports.statement_reconciliation(read_ledger(spark, folder))


def aged_receivables(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open amounts per member on ``as_of``, by days past due."""
    return reports.aged_receivables(read_ledger(spark, folder), as_of)


def unusual_charges(spark: SparkSession, folder: str, days: int, least: int, factor: int) -> DataFrame:
    """Charges far above what their members spent in the days before, for review."""
    return screening.unusual_charges(read_ledger(spark, folder), days, least, factor)


def average_daily_balance(spark: SparkSession, folder: str, last_month: str) -> DataFrame:
    """Each member's mean, highest and closing daily balance per month, the base for interest."""
    return balances.average_daily_balance(read_ledger(spark, folder), last_month)


def provider_affinity(spark: SparkSession, folder: str, min_shared: int) -> DataFrame:
    """Pairs of providers that share more or fewer members than chance would give."""
    return affinity.provider_affinity(read_ledger(spark, folder), min_shared)
