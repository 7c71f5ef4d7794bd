"""Archiving of old activity, so that the working ledger stays small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger import schemas
from cardledger.operators import archive
from cardledger.session import run_folder, table_path, write_table
from cardledger.sources.tables import OPENING_BALANCES, files_of, read_ledger, refuse_own_files, write_file_list


def archive_ledger(spark: SparkSession, folder: str, cutoff: str, out_folder: str | None = None) -> DataFrame:
    """Write a ledger without old settled activity; return what was archived per member and the balance it leaves.

    The new ledger lists the files of its archive too, as ``archived_card_charge``, ``archived_card_payment`` and
    ``opening_balances``, and so do the ledgers that later jobs make from it. A later run adds to them. The list is written
    last: a run that stops before leaves the old ledger as it was and can be started again, into the same folder too.
    """
    out = out_folder or run_folder(spark, "archive_ledger")
    ledger = read_ledger(spark, folder)
    refuse_own_files(ledger, out)
    split = archive.split_ledger(ledger, cutoff)
    files = files_of(ledger, out, *(n for n in schemas.LEDGER_TABLES if n not in split.kept))
    archived = {}
    for name, rows in split.archived.items():
        archived[name] = write_table(rows, table_path(out, f"archived_{name}"))
        files[f"archived_{name}"] = [*files.get(f"archived_{name}", []), table_path(out, f"archived_{name}")]
        write_table(split.kept[name], table_path(out, name))
        files[name] = [table_path(out, name)]
    balances = write_table(archive.opening_balances(archived, ledger.opening), table_path(out, OPENING_BALANCES))
    files[OPENING_BALANCES] = [table_path(out, OPENING_BALANCES)]
    write_file_list(spark, out, files)
    return balances


def archived_rows(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """All archived rows of ``card_charge`` or ``card_payment`` of the ledger in ``folder``; none if it has no archive."""
    files = read_ledger(spark, folder).files.get(f"archived_{name}")
    schema = schemas.LEDGER_TABLES[name]
    return spark.read.schema(schema).parquet(*files) if files else spark.createDataFrame([], schema)
