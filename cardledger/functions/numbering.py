"""Dense, repeatable numbering of rows in key order, without a single-task window.

A global ``row_number()`` over an unpartitioned window moves every row into
one task. Instead the rows are range-partitioned by the key, each partition
is counted, the (few) partition counts give each partition's starting offset,
and rows are numbered within their partition. The input and the partition
assignment are written before numbering, so recomputing any part after a lost
executor gives the same numbers.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.session import Stages

ROWS_PER_PARTITION = 1_000_000


def number_in_order(df: DataFrame, key: str, stage: Stages, out: str = "position",
                    rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """``df`` plus ``out``: 1-based position in ascending order of the unique ``key``."""
    staged = stage(df, "to_number")
    n = staged.count()
    parts = max(1, math.ceil(n / rows_per_partition))
    ranged = stage(staged.repartitionByRange(parts, key).withColumn("_part", F.spark_partition_id()),
                   "ranged")
    # One row per partition: at most n / rows_per_partition + 1 rows.
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(key)
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(out, (F.col("_offset") + F.row_number().over(within)).cast("bigint"))
            .drop("_part", "_offset"))
