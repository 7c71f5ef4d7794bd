"""Change lists between two ledgers, for copies that are kept elsewhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import changes
from cardledger.plans.billing import month_end_close
from cardledger.session import run_folder, table_path, write_table
from cardledger.sources.tables import Ledger, read_ledger

COMPARED = ("card_member", "card_charge", "card_payment", "card_statement")


def _own_rows(ledger: Ledger, other: Ledger, name: str) -> DataFrame:
    """Rows of a table that aren't in files which both ledgers list."""
    files = [path for path in ledger.files[name] if path not in other.files[name]]
    schema = schemas.LEDGER_TABLES[name]
    return ledger.spark.read.schema(schema).parquet(*files) if files else ledger.spark.createDataFrame([], schema)


def changes_between(spark: SparkSession, earlier: str, later: str, out_folder: str) -> DataFrame:
    """List the records that differ between the ledgers in two folders, and write them for copies to take over.

    For each table, ``upserts_<table>`` holds added and changed records with all their columns and ``removed_<table>``
    the keys of removed ones; ``operators.changes.apply_changes`` brings a copy up to date with them. Files that both
    ledgers use are not read, so added rows cost no comparison with the rows before them.
    """
    before, after = read_ledger(spark, earlier), read_ledger(spark, later)
    listed = []
    for name in COMPARED:
        found = write_table(changes.differing_records(_own_rows(before, after, name), _own_rows(after, before, name)),
                            table_path(out_folder, f"changes_{name}"))
        write_table(found.where("change <> 'removed'").select("record.*"), table_path(out_folder, f"upserts_{name}"))
        write_table(found.where("change = 'removed'").select("key_no"), table_path(out_folder, f"removed_{name}"))
        listed.append(found.select(F.lit(name).alias("table_name"), "key_no", "change", "changed_columns"))
    return reduce(DataFrame.unionByName, listed)


def ledger_changes(spark: SparkSession, folder: str, statement_dt: str, out_folder: str | None = None) -> DataFrame:
    """Close the period on ``statement_dt`` and list every record that this added, removed or changed."""
    out = out_folder or run_folder(spark, "ledger_changes")
    month_end_close(spark, folder, statement_dt, f"{out}/closed")
    return changes_between(spark, folder, f"{out}/closed", f"{out}/changes")
