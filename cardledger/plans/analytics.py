"""Distribution, activity and seasonality analytics over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import analytics
from cardledger.sources.tables import read_ledger


def charge_amount_quantiles_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile charge amount per category."""
    return analytics.charge_amount_quantiles_by_category(read_ledger(spark, folder))


def monthly_active_members_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct charging members per region and month, within a few percent at any size."""
    return analytics.monthly_active_members(read_ledger(spark, folder))


def payment_seasonality_model(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly payment totals fitted to a linear trend plus month-of-year effects."""
    return analytics.payment_seasonality_model(read_ledger(spark, folder))
