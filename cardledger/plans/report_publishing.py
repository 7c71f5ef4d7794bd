"""The six reports of the analytics plan, refreshed from one ledger and published together.

A run writes every report under ``<root>/runs/<run>`` and then adds one file to ``<root>/published.parquet`` that names
them all. Readers follow the latest run named there, so they see six old reports or six new ones. A run that stops before
that file is written changes nothing for readers and can simply be started again. One run at a time is assumed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators import reports, views
from cardledger.session import new_run_id, run_folder, table_path, write_table
from cardledger.sources.tables import read_ledger

# Each report with the amount that its summary line adds up.
REPORTS = {
    "member_financial_summary": (reports.member_financial_summary, "total_charges"),
    "monthly_statements_summary": (reports.monthly_statements_summary, "total_amt"),
    "provider_charge_summary": (reports.provider_charge_summary, "total_charges"),
    "geographical_summary": (reports.geographical_summary, "total_charges"),
    "monthly_payment_trends": (reports.monthly_payment_trends, "total_payments"),
    "category_analysis": (views.category_analysis, "total_charges"),
}
PUBLISHED_SCHEMA = "run string, report string, path string"


def publish_reports(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh all reports under ``root``; one row per report: its rows and the total of its amounts.

    All reports read the files that the ledger has when the run starts.
    """
    root = root or run_folder(spark, "publish_reports")
    run = new_run_id()
    ledger = read_ledger(spark, folder)
    summaries, published = [], []
    for name, (report, amount) in REPORTS.items():
        path = table_path(f"{root}/runs/{run}", name)
        written = write_table(report(ledger), path)
        total = F.coalesce(F.sum(amount), F.lit(0)).cast("decimal(38,4)")
        summaries.append(written.agg(F.count(F.lit(1)).alias("row_count"), total.alias("total_amt"))
                         .select(F.lit(name).alias("report"), "row_count", "total_amt"))
        published.append((run, name, path))
    (spark.createDataFrame(published, PUBLISHED_SCHEMA).coalesce(1)
     .write.mode("append").parquet(table_path(root, "published")))
    return reduce(DataFrame.unionByName, summaries)


def published_reports(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The reports of the latest complete run under ``root``, all from the same run; empty before the first one."""
    try:
        runs = spark.read.schema(PUBLISHED_SCHEMA).parquet(table_path(root, "published"))
        latest = runs.agg(F.max("run")).first()[0]
    except AnalysisException:
        return {}
    # One row per report.
    return {r["report"]: spark.read.parquet(r["path"]) for r in runs.where(F.col("run") == latest).collect()}
