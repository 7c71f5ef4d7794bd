"""The five-part consistency audit: balances and orphaned records.

Each check is a plan over the base tables; the report evaluates all four
counts in one job. Orphan checks compare distinct member numbers, not rows,
with the member table: rows with a NULL member can never match and are taken
directly, and a member holding a third of all rows is one value among many.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions import money
from cardledger.functions.joins import checked_broadcast
from cardledger.operators.activity import add_opening_balances, charge_totals, payment_totals
from cardledger.sources.tables import Ledger


def rows_without_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or absent from ``parent.key``.

    Only the child's distinct key values are shuffled and compared with the
    parent keys; the (usually few) unknown values are then broadcast, after a
    size check, to pick the child rows out of a plain scan. A value held by a
    third of the child rows never lands in one join task.
    """
    values = child.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = checked_broadcast(values.join(parent.select(key), key, "left_anti"))
    return child.where(F.col(key).isNull()).unionByName(child.join(unknown, key, "left_semi"))


def count_without_parent(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row ``n``: how many ``child`` rows have a NULL or unknown ``key``.

    Counts per key value first (map-side), so no child row is joined at all.
    """
    per_value = child.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    missing = per_value.where(F.col(key).isNull()).unionByName(
        per_value.where(F.col(key).isNotNull()).join(parent.select(key), key, "left_anti"))
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("n"))


def balance_mismatch(ledger: Ledger) -> DataFrame:
    """Members whose non-NULL balance differs from lifetime charges minus payments.

    Archived charges and payments count by the opening balance that they left.
    """
    zero = F.lit(0).cast(money.SUM_TYPE)
    per_member = (ledger.member.where(F.col("curr_balance").isNotNull())
                  .select("member_no", "curr_balance")
                  .join(charge_totals(ledger.charge).select("member_no", "charge_sum"), "member_no", "left")
                  .join(payment_totals(ledger.payment).select("member_no", "payment_sum"), "member_no", "left")
                  .select("member_no", "curr_balance",
                          F.coalesce("charge_sum", zero).alias("total_charges"),
                          F.coalesce("payment_sum", zero).alias("total_payments")))
    return (add_opening_balances(per_member, ledger)
            .where(F.col("curr_balance") != F.col("opening_balance") + F.col("total_charges") - F.col("total_payments"))
            .drop("opening_balance"))


def orphan_charges(ledger: Ledger) -> DataFrame:
    return rows_without_parent(ledger.charge, ledger.member, "member_no")


def orphan_payments(ledger: Ledger) -> DataFrame:
    return rows_without_parent(ledger.payment, ledger.member, "member_no")


def orphan_statements(ledger: Ledger) -> DataFrame:
    return rows_without_parent(ledger.statement, ledger.member, "member_no")


def _count(df: DataFrame, step: int) -> DataFrame:
    return df.groupBy().agg(F.count(F.lit(1)).alias("n")).select(F.lit(step).alias("step"), "n")


def audit_report(ledger: Ledger) -> DataFrame:
    """Five rows ``(step, n, message)``: four checks and their total.

    The four counts are packed into one row of at most four elements, so the
    total is taken without evaluating any check twice.
    """
    member = ledger.member
    counts = (_count(balance_mismatch(ledger), 1)
              .unionByName(count_without_parent(ledger.charge, member, "member_no")
                           .select(F.lit(2).alias("step"), "n"))
              .unionByName(count_without_parent(ledger.payment, member, "member_no")
                           .select(F.lit(3).alias("step"), "n"))
              .unionByName(count_without_parent(ledger.statement, member, "member_no")
                           .select(F.lit(4).alias("step"), "n")))
    packed = counts.groupBy().agg(
        F.sort_array(F.collect_list(F.struct("step", "n"))).alias("checks"),
        F.sum("n").alias("total"))
    rows = packed.select(F.explode(F.concat(
        "checks", F.array(F.struct(F.lit(5).alias("step"), F.col("total").alias("n"))))).alias("r"))
    step, n = F.col("r.step").cast("int"), F.col("r.n").cast("bigint")
    table = (F.when(step == 2, F.lit("charge")).when(step == 3, F.lit("payment"))
             .otherwise(F.lit("statement")))
    digits = n.cast("string")
    message = (
        F.when(step == 1, F.when(n > 0, F.concat(F.lit("Balance inconsistency found for "), digits,
                                                 F.lit(" members.")))
               .otherwise(F.lit("No balance inconsistencies found.")))
        .when(step == 5, F.when(n > 0, F.concat(F.lit("Data consistency check completed with "), digits,
                                                F.lit(" inconsistencies found.")))
              .otherwise(F.lit("Data consistency check completed successfully. "
                               "No inconsistencies found.")))
        .otherwise(F.when(n > 0, F.concat(F.lit("Orphaned records found in "), table,
                                          F.lit(" table: "), digits))
                   .otherwise(F.concat(F.lit("No orphaned records found in "), table, F.lit(" table."))))
    )
    return rows.select(step.alias("step"), n.alias("n"), message.alias("message"))
