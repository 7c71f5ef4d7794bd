"""Semicolon-separated exports with a quoted header and double-quoted text.

Empty quoted text ``""`` stays an empty string: only the explicit ``\\N``
marker reads as NULL. Separators and other characters inside quotes are part
of the value, and a doubled quote inside quotes is a literal quote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "\\N",
    "mode": "FAILFAST",
}


def read_semicolon_csv(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read a semicolon export with a declared schema (never inferred)."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(path)
