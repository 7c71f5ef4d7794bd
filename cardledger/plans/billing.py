"""Billing jobs over a ledger folder: statement runs, stamping and period close."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions import money
from cardledger.functions.numbering import number_in_order
from cardledger.operators import billing, posting
from cardledger.plans.posting import REQUEST_KINDS, post_request_log, write_posting
from cardledger.session import Stages, run_folder, table_path, write_table
from cardledger.sources.tables import (Ledger, files_of, read_ledger, read_requests, refuse_own_files,
                                       write_file_list)

# Closing date used when none is given: the end of January 2025, the month in
# which the request batches arrive.
DEFAULT_STATEMENT_DT = "2025-01-31"


def write_billing(before: Ledger, result: billing.Billing, out_folder: str) -> Ledger:
    """Write new statements, the stamped charge table and the stamps; return the billed ledger read back.

    New statements become a further file of the statement table. The charge
    table is rewritten, because stamps change it in place.
    """
    files = files_of(before, out_folder, *(n for n in schemas.LEDGER_TABLES if n != "card_charge"))
    for name, table, rows in (("card_statement", "new_statements", result.statements),
                              ("card_charge", "card_charge", result.ledger.charge)):
        write_table(rows, table_path(out_folder, table))
        files[name] = [*files.get(name, []), table_path(out_folder, table)]
    write_table(result.stamped_charges, table_path(out_folder, "stamped_charges"))
    return write_file_list(before.spark, out_folder, files)


def _bill(ledger: Ledger, statement_dt: str, out: str) -> tuple[Ledger, DataFrame]:
    result = billing.generate_statements(ledger, statement_dt, Stages(ledger.spark, "billing"))
    billed = write_billing(ledger, result, out)
    return billed, ledger.spark.read.parquet(table_path(out, "new_statements"))


def _open(spark: SparkSession, folder: str, out: str) -> Ledger:
    ledger = read_ledger(spark, folder)
    refuse_own_files(ledger, out)
    return ledger


def generate_statements(spark: SparkSession, folder: str, statement_dt: str = DEFAULT_STATEMENT_DT,
                        out_folder: str | None = None) -> DataFrame:
    """Bill each member's unbilled charges on ``statement_dt``; write statements and stamps."""
    out = out_folder or run_folder(spark, "generate_statements")
    _, statements = _bill(_open(spark, folder, out), statement_dt, out)
    return statements


def link_billed_charges(spark: SparkSession, folder: str, statement_dt: str = DEFAULT_STATEMENT_DT,
                        out_folder: str | None = None) -> DataFrame:
    """Charges stamped with their new statement number by a statement run."""
    out = out_folder or run_folder(spark, "link_billed_charges")
    _bill(_open(spark, folder, out), statement_dt, out)
    return spark.read.parquet(table_path(out, "stamped_charges"))


def month_end_close(spark: SparkSession, folder: str, statement_dt: str = DEFAULT_STATEMENT_DT,
                    out_folder: str | None = None) -> DataFrame:
    """Post the whole request log, then bill and stamp on the closing date."""
    out = out_folder or run_folder(spark, "month_end_close")
    posted = post_request_log(spark, folder, out)
    _, statements = _bill(posted, statement_dt, out)
    return statements


def _measure(run_no: int, name: str, rows: DataFrame, value: Column) -> DataFrame:
    return rows.agg(value.cast("decimal(38,4)").alias("value")).select(
        F.lit(run_no).alias("run_no"), F.lit(name).alias("measure"), "value")


def close_periods(spark: SparkSession, folder: str, statement_dates: tuple[str, ...],
                  out_folder: str | None = None) -> DataFrame:
    """Work through the request log in equal shares, closing one period after each.

    Every period opens the ledger that the one before wrote, posts its share
    of the requests in call order, bills on its date and writes a complete
    ledger to ``period-<n>`` of the output folder. A period that runs again
    from the same ledger writes the same tables. Returns one row per period:
    refused requests, table sizes, the billed amount and the sum of balances.
    """
    out = out_folder or run_folder(spark, "close_periods")
    requests = {k: read_requests(spark, folder, k) for k in REQUEST_KINDS}
    stage = Stages(spark, "close_periods")
    seqs = reduce(DataFrame.unionByName, [r.select("seq") for r in requests.values()]).distinct()
    numbered = stage(number_in_order(seqs, "seq", stage), "numbered")
    total, periods = numbered.count(), len(statement_dates)
    lasts = [total * k // periods for k in range(periods + 1)]
    # One row per period: the seq at which its share ends.
    ends = {r["position"]: r["seq"] for r in numbered.where(F.col("position").isin(lasts)).collect()}
    measures, ledger = [], read_ledger(spark, folder)
    for run_no, statement_dt in enumerate(statement_dates, 1):
        period = f"{out}/period-{run_no}"
        after, last = ends.get(lasts[run_no - 1]), ends.get(lasts[run_no])
        due = (F.lit(True) if after is None else F.col("seq") > after) & (F.col("seq") <= F.lit(last))
        posted = write_posting(
            posting.post_requests(ledger, **{k: r.where(due) for k, r in requests.items()}), period)
        ledger, statements = _bill(posted, statement_dt, period)
        rejects = spark.read.parquet(table_path(period, "rejects"))
        measures += [
            _measure(run_no, "rejected", rejects, F.count_distinct("table_name", "seq")),
            _measure(run_no, "billed_amt", statements, F.coalesce(F.sum("statement_amt"), money.zero())),
            _measure(run_no, "balance_total", ledger.member, F.sum("curr_balance")),
            *(_measure(run_no, f"{t}s", ledger.table(t), F.count(F.lit(1)))
              for t in ("member", "charge", "payment", "statement"))]
    rows = ["rejected", "members", "charges", "payments", "statements"]
    return (reduce(DataFrame.unionByName, measures)
            .groupBy("run_no").pivot("measure", [*rows, "billed_amt", "balance_total"]).agg(F.first("value"))
            .select("run_no", *(F.col(c).cast("bigint").alias(c) for c in rows),
                    F.col("billed_amt").cast(money.SUM_TYPE).alias("billed_amt"), "balance_total"))
