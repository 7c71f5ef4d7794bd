"""Small DataFrame helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty DataFrame the optimizer knows is empty, so joins with it are pruned."""
    return spark.createDataFrame([], schema).where(F.lit(False))
