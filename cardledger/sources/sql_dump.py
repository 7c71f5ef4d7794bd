"""Rows of ``INSERT INTO `t` VALUES (...),(...);`` dump files, without running SQL.

A dump writes a whole table in one line, so lines are no unit of work. Files are read in pieces that end at ``),(``,
which Spark takes from any block of a file, also from the middle of a line. Most pieces are one row. A quoted text may
hold ``),(`` too; then the next piece goes on inside quotes. Whether it does follows from the number of quotes before it
in its line, so every block is told how its first line stood at the end of the block before: one short record a block.

Quoted text is decoded from its backslash escapes, an unquoted ``NULL`` is a missing value, and values are typed by the
table's declared schema. Line breaks in text must be escaped, as dumps do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BETWEEN_ROWS = "),("
# What comes before the first row of an INSERT line; the table name stands between backticks.
INSERT_START = r"^INSERT INTO `([^`]+)` VALUES \("
INSERT_END = r"\);\s*$"
# One value of a row: a quoted string (with backslash escapes) or an unquoted value.
VALUE = r"('(?:[^'\\]++|\\.)*+'|[^',]++)"
# Backslash escapes other than that of the backslash itself.
ESCAPES = {"\\n": "\n", "\\r": "\r", "\\t": "\t", "\\0": "\0", "\\Z": "\x1a", "\\b": "\b", "\\'": "'", '\\"': '"'}


def _stored_value(written: Column) -> Column:
    """The text that a written value stands for; NULL for an unquoted ``NULL``."""
    def unescaped(part: Column) -> Column:
        for escape, character in ESCAPES.items():
            part = F.replace(part, F.lit(escape), F.lit(character))
        return part

    inside = F.substring(written, F.lit(2), F.length(written) - 2)
    # Between doubled backslashes, every backslash starts another escape.
    text = F.array_join(F.transform(F.split(inside, r"\\\\"), unescaped), "\\")
    return F.when(written.startswith("'"), text).when(F.upper(written) != "NULL", written)


def dump_tuples(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``table, tuple``: the text inside each row tuple of every INSERT line."""
    pieces = (spark.read.option("lineSep", BETWEEN_ROWS).text(paths)
              .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                      F.monotonically_increasing_id().alias("at"), F.split("value", "\n").alias("lines"))
              .select("file", "block", "at", F.posexplode("lines").alias("line", "text")))
    # A line starts after each line break, and at the start of the file.
    starts = (F.col("line") > 0) | ((F.col("block") == 0) & (F.row_number().over(
        Window.partitionBy("file", "block").orderBy("at", "line")) == 1))
    table = F.regexp_extract("text", INSERT_START, 1)  # empty for other lines
    quotes = F.length(F.regexp_replace(F.regexp_replace("text", r"\\.", ""), "[^']", ""))
    pieces = (pieces.withColumn("starts", starts.cast("int")).withColumn("table", F.when(F.col("starts") == 1, table))
              .withColumn("quotes", quotes))
    so_far = Window.partitionBy("file", "block").orderBy("at", "line")
    pieces = pieces.withColumn("in_block", F.sum("starts").over(so_far))
    in_line = Window.partitionBy("file", "block", "in_block").orderBy("at", "line")
    pieces = (pieces.withColumn("table", F.first("table").over(in_line))
              .withColumn("before", F.coalesce(F.sum("quotes").over(in_line.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))

    # One row per block: the line that is open at its end, and the quotes of that line within the block.
    last = F.max_by(F.struct("table", (F.col("before") + F.col("quotes")).alias("quotes")), F.struct("at", "line"))
    blocks = pieces.groupBy("file", "block").agg(F.max("in_block").alias("started"), last.alias("last"))
    by_block = Window.partitionBy("file").orderBy("block")
    blocks = blocks.withColumn("line", F.sum((F.col("started") > 0).cast("int")).over(by_block))
    open_line = Window.partitionBy("file", "line").orderBy("block")
    blocks = (blocks.withColumn("open_table", F.first("last.table").over(open_line))
              .withColumn("open_quotes", F.sum("last.quotes").over(open_line))
              .select("file", "block", F.lag("open_table").over(by_block).alias("open_table"),
                      F.lag("open_quotes").over(by_block).alias("open_quotes")))

    goes_on = F.col("in_block") == 0
    pieces = (pieces.join(blocks, ["file", "block"])
              .withColumn("table", F.when(goes_on, F.col("open_table")).otherwise(F.col("table"))).where("table <> ''")
              .withColumn("inside", (F.col("before") + F.when(goes_on, F.col("open_quotes")).otherwise(0)) % 2 == 1))
    # Pieces inside quotes belong to the last row that started before them, be it in an earlier block.
    order = ["block", "at", "line"]
    row_start = F.when(~F.col("inside"), F.struct(*order))
    known = pieces.withColumn("row", F.last(row_start, ignorenulls=True).over(so_far))
    last_rows = (known.groupBy("file", "block").agg(F.max("row").alias("row"))
                 .select("file", "block", F.last("row", ignorenulls=True).over(
                     by_block.rowsBetween(Window.unboundedPreceding, -1)).alias("open_row")))
    rows = known.join(last_rows, ["file", "block"]).withColumn("row", F.coalesce("row", "open_row"))
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "text"))), lambda p: p["text"]), BETWEEN_ROWS)
    return (rows.groupBy("file", "table", "row").agg(text.alias("text"))
            .select("table", F.regexp_replace(F.regexp_replace("text", INSERT_START, ""), INSERT_END, "").alias("tuple")))


def read_dump_table(tuples: DataFrame, table: str, schema: T.StructType) -> DataFrame:
    """The rows of ``table`` in the dump, typed by ``schema``."""
    values = (tuples.where(F.col("table") == table)
              .select(F.regexp_extract_all("tuple", F.lit(VALUE), 1).alias("v")))
    return values.select(*[_stored_value(F.trim(F.col("v")[k])).cast(f.dataType).alias(f.name)
                           for k, f in enumerate(schema.fields)])


def read_sql_dump(spark: SparkSession, paths: list[str] | str,
                  tables: dict[str, T.StructType]) -> dict[str, DataFrame]:
    """Each named table's rows from the dump files, typed by its declared schema."""
    tuples = dump_tuples(spark, paths)
    return {name: read_dump_table(tuples, name, schema) for name, schema in tables.items()}


def row_text(df: DataFrame) -> DataFrame:
    """``key_no, row_text``: the first column, if it is a number, and all values joined by ``|`` (NULL as ``\\N``)."""
    key = df.schema.fields[0]
    number = F.col(key.name) if isinstance(key.dataType, T.IntegralType) else F.lit(None)
    values = [F.coalesce(F.col(c).cast("string"), F.lit("\\N")) for c in df.columns]
    return df.select(number.cast("bigint").alias("key_no"), F.concat_ws("|", *values).alias("row_text"))
