"""Separation of old, settled activity from the working ledger."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import calendar, money
from cardledger.operators.activity import charge_totals, payment_totals
from cardledger.operators.repair import split_by_member
from cardledger.sources.tables import Ledger


@dataclass(frozen=True)
class Archive:
    """Rows that leave the working ledger and rows that stay, by table."""

    archived: dict[str, DataFrame]
    kept: dict[str, DataFrame]


def split_ledger(ledger: Ledger, cutoff: str) -> Archive:
    """Take out known members' billed charges and payments from before ``cutoff``.

    Unbilled charges stay because they still await billing, and rows of unknown members because the audit must find them.
    """
    before = calendar.ts_literal(calendar.day_start(calendar.as_date(cutoff)))
    old = {"card_charge": F.col("statement_no").isNotNull() & (F.col("charge_dt") < before),
           "card_payment": F.col("payment_dt") < before}
    archived, kept = {}, {}
    for name, is_old in old.items():
        is_old, rows = F.coalesce(is_old, F.lit(False)), ledger.table(name)
        archived[name], orphans = split_by_member(rows.where(is_old), ledger.member)
        kept[name] = rows.where(~is_old).unionByName(orphans)
    return Archive(archived, kept)


def opening_balances(archived: dict[str, DataFrame], earlier: DataFrame | None) -> DataFrame:
    """Per member, the number of archived rows and the balance they leave, those of ``earlier`` archives included."""
    columns = ("archived_charges", "archived_payments", "opening_balance")
    none = F.lit(0).cast("bigint")
    parts = (charge_totals(archived["card_charge"])
             .select("member_no", F.col("charge_count").alias(columns[0]), none.alias(columns[1]),
                     F.coalesce("charge_sum", money.zero()).alias(columns[2]))
             .unionByName(payment_totals(archived["card_payment"])
                          .select("member_no", none.alias(columns[0]), F.col("payment_count").alias(columns[1]),
                                  (-F.coalesce("payment_sum", money.zero())).alias(columns[2]))))
    if earlier is not None:
        parts = parts.unionByName(earlier)
    return parts.groupBy("member_no").agg(*(F.sum(c).alias(c) for c in columns)).withColumn(
        columns[2], F.col(columns[2]).cast(money.SUM_TYPE))
