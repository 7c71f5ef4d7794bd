"""Repair of a ledger folder that fails the audit."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from cardledger import schemas
from cardledger.operators import repair
from cardledger.session import run_folder, table_path, write_table
from cardledger.sources.tables import files_of, read_ledger, refuse_own_files, write_file_list


def repair_ledger(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Write a ledger that passes the audit, and list what was set aside or corrected for it.

    The output folder opens as a ledger once all its tables are written. Beside them, ``quarantined_<table>`` holds the
    orphans with all their columns, and ``actions`` what this returns. A table without orphans is not copied; the new
    ledger keeps using its files.
    """
    out = out_folder or run_folder(spark, "repair_ledger")
    ledger = read_ledger(spark, folder)
    refuse_own_files(ledger, out)
    result = repair.repair_ledger(ledger)
    result = replace(result, corrected=write_table(result.corrected, table_path(out, "corrected_balances")), quarantined={
        name: write_table(rows, table_path(out, f"quarantined_{name}")) for name, rows in result.quarantined.items()})
    changed = [name for name, rows in result.quarantined.items() if not rows.isEmpty()]
    if not result.corrected.isEmpty():
        changed.append("card_member")
    files = files_of(ledger, out, *(n for n in schemas.LEDGER_TABLES if n not in changed))
    for name in changed:
        write_table(result.ledger.table(name), table_path(out, name))
        files[name] = [table_path(out, name)]
    write_file_list(spark, out, files)
    return write_table(result.actions(), table_path(out, "actions"))
