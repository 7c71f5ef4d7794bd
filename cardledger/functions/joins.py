"""Join helpers: broadcast only sides whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table we ship to every executor. Keys and dimension rows are
# small, so this keeps a broadcast side well under a few hundred MB.
BROADCAST_MAX_ROWS = 2_000_000


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task only sends its own count."""
    return df.count() <= max_rows


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` hinted for broadcast if it is small enough, else unchanged.

    Beyond the bound the join falls back to whatever the planner chooses
    (sort-merge, or a broadcast that adaptive execution decides at runtime).
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def restrict_to_keys(table: DataFrame, keys: DataFrame, key: str,
                     small: bool | None = None) -> DataFrame:
    """Rows of a large ``table`` whose ``key`` occurs in ``keys``.

    A request batch is usually far smaller than the ledger table it is checked
    against. When its distinct keys fit the broadcast bound, the ledger table
    is only scanned and probed, never shuffled; beyond the bound this is an
    ordinary shuffled semi join. Pass ``small`` when the caller has already
    bounded the size of ``keys``; otherwise it is counted here.
    """
    wanted = keys.select(key).where(F.col(key).isNotNull()).distinct()
    # One small job gives the key range (and the key count, when not already bounded).
    if small is None:
        n, low, high = wanted.agg(F.count(F.lit(1)), F.min(key), F.max(key)).first()
        small = n <= BROADCAST_MAX_ROWS
    else:
        low, high = wanted.agg(F.min(key), F.max(key)).first()
    if low is None:
        return table.where(F.lit(False))
    # The keys' range, pushed into the scan, lets Parquet skip row groups
    # whose min/max statistics lie outside it before anything is joined.
    table = table.where(F.col(key).between(low, high))
    return table.join(F.broadcast(wanted) if small else wanted, key, "left_semi")
