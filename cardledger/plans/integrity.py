"""Loading, constraint checks and structural changes over a ledger folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger import schemas
from cardledger.operators import integrity
from cardledger.session import run_folder
from cardledger.sources import tables
from cardledger.sources.tables import read_ledger, read_table

# Default charge cap: the clean-up keeps charges numbered up to this value, to
# make a small working copy of the ledger.
DEFAULT_CHARGE_CAP = 100000


def load_ledger(spark: SparkSession, folder: str, out_folder: str | None = None) -> DataFrame:
    """Read the eight tables with declared schemas, drop the photograph, write a conformed copy."""
    return tables.load_ledger(spark, folder, out_folder or run_folder(spark, "load_ledger", "ledger"))


def drop_member_photograph(spark: SparkSession, folder: str) -> DataFrame:
    """Every member row without the raw photograph column, other columns unchanged."""
    return tables.member_without_photograph(read_table(spark, folder, "card_member", schemas.MEMBER_RAW))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rows breaking key, not-null, width and reference rules, per table, rule and column."""
    return integrity.constraint_violations(read_ledger(spark, folder))


def trim_charges(spark: SparkSession, folder: str, cap: int = DEFAULT_CHARGE_CAP) -> DataFrame:
    """Charges numbered at most ``cap``; nothing else changes."""
    return integrity.trim_charges(read_table(spark, folder, "card_charge"), cap)


def cascade_delete(spark: SparkSession, folder: str,
                   deleted: tuple[int, ...]) -> DataFrame:
    """Remaining region, corporation and provider keys after deleting regions with cascade."""
    return integrity.region_tree_keys(integrity.cascade_delete(read_ledger(spark, folder), deleted))


def cascade_rekey(spark: SparkSession, folder: str,
                  mapping: dict[int, int]) -> DataFrame:
    """Region, corporation and provider keys with region numbers after renumbering."""
    renumbered = integrity.cascade_rekey(read_ledger(spark, folder), mapping)
    return integrity.region_tree_keys(renumbered, with_region=True)
