"""Repair of a ledger that fails the consistency audit: orphans set aside, balances recomputed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import money
from cardledger.functions.joins import checked_broadcast
from cardledger.operators.activity import add_opening_balances, member_totals
from cardledger.schemas import MONEY
from cardledger.sources.tables import Ledger

ACTIVITY = ("card_charge", "card_payment", "card_statement")


@dataclass(frozen=True)
class Repair:
    """A ledger without orphans and with right balances, and what was changed for it."""

    ledger: Ledger
    quarantined: dict[str, DataFrame]
    corrected: DataFrame  # member_no, old_balance, new_balance

    def actions(self) -> DataFrame:
        """One row per quarantined row and corrected balance."""
        none = F.lit(None).cast(MONEY)
        moved = [rows.select(F.lit(name).alias("table_name"), F.col(rows.columns[0]).alias("key_no"),
                             F.lit("quarantined").alias("action"), none.alias("old_balance"), none.alias("new_balance"))
                 for name, rows in self.quarantined.items()]
        corrected = self.corrected.select(F.lit("card_member").alias("table_name"), F.col("member_no").alias("key_no"),
                                          F.lit("balance corrected").alias("action"), "old_balance", "new_balance")
        return reduce(DataFrame.unionByName, moved, corrected)


def split_by_member(rows: DataFrame, member: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``rows`` with a known member, and those without one.

    Both sides pick by the same list of unknown members, one entry each however many rows they have. While the list is
    short it is broadcast and the rows are only scanned.
    """
    values = rows.select("member_no").where("member_no IS NOT NULL").distinct()
    unknown = checked_broadcast(values.join(member.select("member_no"), "member_no", "left_anti"))
    named = rows.where("member_no IS NOT NULL")
    orphans = rows.where("member_no IS NULL").unionByName(named.join(unknown, "member_no", "left_semi").select(rows.columns))
    return named.join(unknown, "member_no", "left_anti").select(rows.columns), orphans


def repair_ledger(ledger: Ledger) -> Repair:
    """Set aside all activity of unknown members and set every balance to charges minus payments (archived ones included).

    Nothing else changes: a charge keeps its statement number even if that statement was set aside.
    """
    kept, quarantined = {}, {}
    for name in ACTIVITY:
        kept[name.removeprefix("card_")], quarantined[name] = split_by_member(ledger.table(name), ledger.member)
    totals = member_totals(ledger.member, ledger.charge, ledger.payment, ("curr_balance",))
    balances = (add_opening_balances(totals, ledger)
                .select("member_no", F.col("curr_balance").alias("old_balance"),
                        (F.col("opening_balance") + F.coalesce("charge_sum", money.zero()) - F.coalesce("payment_sum", money.zero()))
                        .cast(MONEY).alias("new_balance")))
    corrected = balances.where(~F.col("old_balance").eqNullSafe(F.col("new_balance")))
    member = (ledger.member.join(corrected.select("member_no", "new_balance"), "member_no", "left")
              .withColumn("curr_balance", F.coalesce("new_balance", "curr_balance")).select(ledger.member.columns))
    return Repair(ledger.with_tables(member=member, **kept), quarantined, corrected)
