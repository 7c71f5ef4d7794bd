"""Monthly billing: one statement per member with unbilled charges, then stamping.

A statement run sums each member's unbilled charges (those with no
statement), rounds the total to cents, and bills members whose total is
positive. Payments and dates play no part. Statement numbers continue after
the current maximum, consecutive in ascending member order. Stamping writes
the new number into exactly the charges that were summed, so a second run
bills nothing. Statements and stamps come from one written result.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions import calendar, money
from cardledger.functions.joins import checked_broadcast
from cardledger.functions.numbering import number_in_order
from cardledger.session import Stages
from cardledger.sources.tables import Ledger

STATEMENT_CODE = "MTH"  # code of a monthly statement
DAYS_DUE = 30           # a statement is due 30 days after its date

STATEMENT_COLUMNS = [f.name for f in schemas.STATEMENT.fields]
CHARGE_COLUMNS = [f.name for f in schemas.CHARGE.fields]


@dataclass(frozen=True)
class Billing:
    statements: DataFrame      # the new statements
    stamped_charges: DataFrame  # charge_no, member_no, statement_no of charges now billed
    ledger: Ledger              # statements appended, charges stamped


def unbilled_totals(ledger: Ledger) -> DataFrame:
    """``member_no, statement_amt``: known members' unbilled totals, rounded, when positive."""
    totals = (ledger.charge.where(F.col("statement_no").isNull() & F.col("member_no").isNotNull())
              .groupBy("member_no").agg(F.sum("charge_amt").alias("_total")))
    members = ledger.member.select("member_no").where(F.col("member_no").isNotNull()).distinct()
    return (totals.join(members, "member_no", "left_semi")
            .select("member_no", money.to_cents(F.col("_total")).alias("statement_amt"))
            .where(F.col("statement_amt") > 0))


def generate_statements(ledger: Ledger, statement_dt: str | date,
                        stage: Stages | None = None) -> Billing:
    """Bill every member's unbilled charges on ``statement_dt`` and stamp them."""
    stage = stage or Stages(ledger.spark, "generate_statements")
    d = calendar.as_date(statement_dt)
    # The current largest statement number: one value, fetched to the driver.
    base = ledger.statement.agg(F.max("statement_no")).first()[0] or 0
    numbered = number_in_order(unbilled_totals(ledger), "member_no", stage)
    statements = stage(
        numbered.select(
            (F.lit(base).cast("bigint") + F.col("position")).alias("statement_no"),
            "member_no",
            calendar.ts_literal(calendar.day_start(d)).alias("statement_dt"),
            calendar.ts_literal(calendar.day_start(d, DAYS_DUE)).alias("due_dt"),
            F.col("statement_amt").cast(schemas.MONEY).alias("statement_amt"),
            F.lit(STATEMENT_CODE).alias("statement_code")),
        "statements")
    stamped, charges = stamp_charges(ledger.charge, statements)
    new_ledger = ledger.with_tables(
        statement=ledger.statement.select(*STATEMENT_COLUMNS).unionByName(statements),
        charge=charges)
    return Billing(statements, stamped, new_ledger)


def stamp_charges(charge: DataFrame, statements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give each unbilled charge of a billed member its new statement number.

    Returns the changed rows (``charge_no, member_no, statement_no``) and the
    whole charge table after stamping. Only unbilled charges meet the join;
    billed ones pass through untouched.
    """
    new_numbers = checked_broadcast(statements.select("member_no", F.col("statement_no").alias("_new")))
    open_rows = F.col("statement_no").isNull() & F.col("member_no").isNotNull()
    unbilled = charge.where(open_rows)
    billed = charge.where(~F.coalesce(open_rows, F.lit(False)))
    joined = unbilled.join(new_numbers, "member_no", "left")
    stamped = joined.where(F.col("_new").isNotNull()).select(
        "charge_no", "member_no", F.col("_new").alias("statement_no"))
    restamped = joined.select(*[F.coalesce("statement_no", "_new").alias(c) if c == "statement_no"
                                else F.col(c) for c in CHARGE_COLUMNS])
    return stamped, billed.select(*CHARGE_COLUMNS).unionByName(restamped)
