"""Bills of a statement run, written for sending."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.operators import documents
from cardledger.session import Stages, run_folder, table_path, write_table
from cardledger.sources.tables import read_ledger


def statement_documents(spark: SparkSession, folder: str, run_date: str, out_folder: str | None = None) -> DataFrame:
    """Write the bills dated ``run_date`` to ``documents`` in the output folder; return all their lines."""
    out = out_folder or run_folder(spark, "statement_documents")
    composed = documents.statement_documents(read_ledger(spark, folder), run_date, Stages(spark, "statement_documents"))
    write_table(composed.pages, table_path(out, "documents"))
    return composed.lines.select("statement_no", *documents.LINE)
