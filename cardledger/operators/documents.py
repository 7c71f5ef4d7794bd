"""Bills of a statement run, composed line by line."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import calendar
from cardledger.schemas import CONTACT_FIELDS, TEXT
from cardledger.session import Stages
from cardledger.sources.tables import Ledger

LINES_PER_PAGE = 1000
LINE = ("line_no", "kind", "source_no", "line_dt", "provider_name", "amount")


@dataclass(frozen=True)
class Documents:
    """Bills page by page, and all their lines."""

    pages: DataFrame  # statement_no, page, member and statement fields, lines
    lines: DataFrame  # statement_no and the columns of a line


def _numbered(lines: DataFrame) -> DataFrame:
    """``lines`` with ``line_no``: charges before payments, by time (unknown first), then by number.

    Lines are ranked within their day, after the number of lines on the bill's earlier days, so that a bill of any length
    is spread over as many tasks as it has days.
    """
    day = ["statement_no", "kind", "day"]
    lines = lines.withColumn("day", F.coalesce(F.unix_date(F.to_date("line_dt")), F.lit(-2**31)))
    earlier = Window.partitionBy("statement_no").orderBy("kind", "day").rowsBetween(Window.unboundedPreceding, -1)
    starts = (lines.groupBy(*day).agg(F.count(F.lit(1)).alias("n"))
              .select(*day, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
    within = Window.partitionBy(*day).orderBy(F.col("line_dt").asc_nulls_first(), "source_no")
    return lines.join(starts, day).withColumn("line_no", (F.col("before") + F.row_number().over(within)).cast("int"))


def statement_documents(ledger: Ledger, run_date: str, stage: Stages) -> Documents:
    """The bills dated ``run_date``: their own charges, and payments since the member's previous statement.

    A bill has one page for each ``LINES_PER_PAGE`` lines, and one page if it has none; every page repeats the member's
    name and address, the amount and the due date.
    """
    run = calendar.as_date(run_date)
    start, end = calendar.day_start(run), calendar.day_start(run, 1)
    previous = (ledger.statement.where(F.col("statement_dt") < calendar.ts_literal(start))
                .groupBy("member_no").agg(F.to_date(F.max("statement_dt")).alias("previous_dt")))
    bills = stage(ledger.statement.where(calendar.in_range(F.col("statement_dt"), start, end))
                  .select("statement_no", "member_no", "statement_dt", "due_dt", "statement_amt")
                  .join(ledger.member.select("member_no", "firstname", "middleinitial", "lastname", *CONTACT_FIELDS), "member_no")
                  .join(previous, "member_no", "left"), "bills")

    names = ledger.dim("card_provider").select("provider_no", "provider_name")
    charges = (ledger.charge.join(bills.select("statement_no", "member_no"), ["statement_no", "member_no"])
               .join(names, "provider_no", "left")
               .select("statement_no", F.lit("charge").alias("kind"), F.col("charge_no").alias("source_no"),
                       F.col("charge_dt").alias("line_dt"), "provider_name", F.col("charge_amt").alias("amount")))
    payments = (ledger.payment.where(F.col("payment_dt") < calendar.ts_literal(end)).drop("statement_no")
                .join(bills.select("statement_no", "member_no", "previous_dt"), "member_no")
                .where(F.col("previous_dt").isNull() | (F.to_date("payment_dt") > F.col("previous_dt")))
                .select("statement_no", F.lit("payment").alias("kind"), F.col("payment_no").alias("source_no"),
                        F.col("payment_dt").alias("line_dt"), F.lit(None).cast(TEXT).alias("provider_name"),
                        F.col("payment_amt").alias("amount")))
    lines = stage(_numbered(stage(charges.unionByName(payments), "unnumbered")).select("statement_no", *LINE), "lines")

    page = F.floor((F.col("line_no") - 1) / LINES_PER_PAGE).cast("int") + 1
    filled = lines.groupBy("statement_no", page.alias("page")).agg(F.sort_array(F.collect_list(F.struct(*LINE))).alias("lines"))
    pages = (bills.drop("previous_dt").join(filled, "statement_no", "left")
             .withColumn("page", F.coalesce("page", F.lit(1))).withColumn("lines", F.coalesce("lines", F.array())))
    return Documents(pages, lines)
