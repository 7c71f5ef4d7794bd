"""The consistency audit over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import audit
from cardledger.sources.tables import read_ledger


def audit_balance_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Members whose stored balance differs from lifetime charges minus payments."""
    return audit.balance_mismatch(read_ledger(spark, folder))


def audit_orphan_charges(spark: SparkSession, folder: str) -> DataFrame:
    """Charges whose member is missing or unknown."""
    return audit.orphan_charges(read_ledger(spark, folder))


def audit_orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Payments whose member is missing or unknown."""
    return audit.orphan_payments(read_ledger(spark, folder))


def audit_orphan_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statements whose member is missing or unknown."""
    return audit.orphan_statements(read_ledger(spark, folder))


def audit_report(spark: SparkSession, folder: str) -> DataFrame:
    """The four checks with one message each, then the total."""
    return audit.audit_report(read_ledger(spark, folder))
