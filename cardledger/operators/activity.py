"""Per-member activity aggregates shared by views, reports and the audit.

Each fact table is aggregated to one row per member *before* it meets the
member table. Partial (map-side) aggregation collapses a busy member's rows
inside each task, so a member holding a large share of all charges costs no
more shuffle than any other member, and later joins are one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import money
from cardledger.sources.tables import Ledger


def charge_totals(charge: DataFrame) -> DataFrame:
    """``member_no, charge_count, charge_sum, last_charge_dt`` per non-NULL member."""
    return (charge.where(F.col("member_no").isNotNull())
            .groupBy("member_no")
            .agg(F.count(F.lit(1)).alias("charge_count"),
                 F.sum("charge_amt").alias("charge_sum"),
                 F.max("charge_dt").alias("last_charge_dt")))


def payment_totals(payment: DataFrame) -> DataFrame:
    """``member_no, payment_count, payment_sum, last_payment_dt`` per non-NULL member."""
    return (payment.where(F.col("member_no").isNotNull())
            .groupBy("member_no")
            .agg(F.count(F.lit(1)).alias("payment_count"),
                 F.sum("payment_amt").alias("payment_sum"),
                 F.max("payment_dt").alias("last_payment_dt")))


def statement_counts(statement: DataFrame) -> DataFrame:
    """``member_no, statement_count`` per non-NULL member."""
    return (statement.where(F.col("member_no").isNotNull())
            .groupBy("member_no").agg(F.count(F.lit(1)).alias("statement_count")))


def add_opening_balances(per_member: DataFrame, ledger: Ledger) -> DataFrame:
    """``per_member`` plus ``opening_balance``: what archived activity left on each balance, else 0."""
    if ledger.opening is None:
        return per_member.withColumn("opening_balance", money.zero())
    return (per_member.join(ledger.opening.select("member_no", "opening_balance"), "member_no", "left")
            .withColumn("opening_balance", F.coalesce("opening_balance", money.zero())))


def member_totals(member: DataFrame, charge: DataFrame, payment: DataFrame,
                  member_cols: tuple[str, ...] = ()) -> DataFrame:
    """Every member with its charge and payment aggregates (NULL when none).

    Columns: ``member_no``, ``member_cols``, and the columns of
    ``charge_totals`` and ``payment_totals``.
    """
    base = member.select("member_no", *member_cols)
    return (base.join(charge_totals(charge), "member_no", "left")
            .join(payment_totals(payment), "member_no", "left"))
