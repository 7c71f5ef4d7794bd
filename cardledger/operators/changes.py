"""Differences between two states of a table whose rows have a unique key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def differing_records(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """``key_no, change, changed_columns, record`` for every record that is not the same in both states.

    The first column is the key. ``record`` holds the later values, NULL for removed records. Values differ if they are not
    equal or only one is NULL; ``changed_columns`` lists them by name for changed records.
    """
    key = later.columns[0]
    before = earlier.select(F.col(key).alias("key_no"), F.struct(*later.columns).alias("old"))
    after = later.select(F.col(key).alias("key_no"), F.struct(*later.columns).alias("record"))
    differing = F.concat_ws(",", *(F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"record.{c}")), F.lit(c))
                                   for c in sorted(later.columns)))
    change = (F.when(F.col("old").isNull(), "added").when(F.col("record").isNull(), "removed")
              .when(differing != "", "changed"))
    return (before.join(after, "key_no", "full").withColumn("change", change).where(F.col("change").isNotNull())
            .select("key_no", "change", F.when(F.col("change") == "changed", differing).alias("changed_columns"), "record"))


def apply_changes(table: DataFrame, upserts: DataFrame, removed: DataFrame) -> DataFrame:
    """``table`` with added and changed records taken over from ``upserts`` and ``removed`` keys left out."""
    key = table.columns[0]
    replaced = upserts.select(key).unionByName(removed.select(F.col("key_no").alias(key)))
    return table.join(replaced, key, "left_anti").select(table.columns).unionByName(upserts)
