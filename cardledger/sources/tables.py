"""Typed reads of the ledger tables and the ``Ledger`` snapshot type.

A ledger folder holds one Parquet table per name (``card_member.parquet``
and so on). Tables are read with their declared schemas; Parquet column
pruning and filter pushdown keep each scan to the columns a plan uses.

A folder written by a job instead lists the Parquet files of each table in
``ledger_files.parquet``: rows are added to a table by naming one more file,
so a large table is never copied. Files stay where earlier jobs wrote them;
``Ledger.write`` gathers a ledger into a folder of its own.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from functools import reduce
from posixpath import normpath
from urllib.parse import urlsplit

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger import schemas
from cardledger.functions.joins import BROADCAST_MAX_ROWS, checked_broadcast
from cardledger.session import table_path, write_table


FILE_LIST = "ledger_files"
FILE_LIST_SCHEMA = "table_name string, position int, path string"
OPENING_BALANCES = "opening_balances"


def listed_files(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """The files of each table as listed in ``folder``; empty for a folder of plain tables."""
    try:
        rows = spark.read.schema(FILE_LIST_SCHEMA).parquet(table_path(folder, FILE_LIST)).collect()
    except AnalysisException:
        return {}
    files: dict[str, list[str]] = {}
    for row in sorted(rows):  # one row per table and job that added to it
        files.setdefault(row["table_name"], []).append(row["path"])
    return files


def read_table(spark: SparkSession, folder: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from a ledger folder with its declared schema."""
    if schema is None:
        schema = schemas.LEDGER_TABLES.get(name) or schemas.REQUEST_TABLES[name]
    files = listed_files(spark, folder).get(name) if name in schemas.LEDGER_TABLES else None
    return spark.read.schema(schema).parquet(*(files or [table_path(folder, name)]))


def read_requests(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a request batch with its declared schema."""
    return read_table(spark, folder, name, schemas.REQUEST_TABLES[name])


@dataclass(frozen=True)
class Ledger:
    """One consistent version of the eight ledger and dimension tables.

    Operators never mutate a ledger; posting returns a new ``Ledger`` whose
    changed tables are new DataFrames. ``dim`` returns a dimension hinted for
    broadcast once its size has been checked. ``files`` names the files of the
    tables that were read as they are; derived tables have none. ``opening``
    holds what archived charges and payments left on members' balances.
    """

    region: DataFrame
    corporation: DataFrame
    provider: DataFrame
    category: DataFrame
    member: DataFrame
    charge: DataFrame
    statement: DataFrame
    payment: DataFrame
    opening: DataFrame | None = None
    files: dict[str, list[str]] = field(default_factory=dict, compare=False, repr=False)
    _small: dict = field(default_factory=dict, compare=False, repr=False)

    @property
    def spark(self) -> SparkSession:
        return self.member.sparkSession

    def table(self, name: str) -> DataFrame:
        return getattr(self, name.removeprefix("card_"))

    def dim(self, name: str) -> DataFrame:
        """A dimension table, broadcast if its row count is within bounds.

        The first call checks the sizes of all four dimensions in one job.
        """
        if name not in self._small:
            unchecked = [d for d in schemas.DIMENSIONS if d not in self._small]
            counts = reduce(DataFrame.unionByName, [
                self.table(d).limit(BROADCAST_MAX_ROWS + 1).groupBy().count()
                .select(F.lit(d).alias("name"), "count") for d in unchecked])
            # One row per dimension.
            for row in counts.collect():
                df = self.table(row["name"])
                self._small[row["name"]] = F.broadcast(df) if row["count"] <= BROADCAST_MAX_ROWS else df
        if name not in self._small:
            self._small[name] = checked_broadcast(self.table(name))
        return self._small[name]

    def is_small(self, name: str) -> bool:
        """Whether dimension ``name`` passed the broadcast size check."""
        dim = self.dim(name)
        return dim is not self.table(name)

    def with_tables(self, **tables: DataFrame) -> "Ledger":
        """A new ledger with some tables replaced (dimension checks kept)."""
        kept = {k: v for k, v in self._small.items()
                if k.removeprefix("card_") not in tables}
        files = {k: v for k, v in self.files.items() if k.removeprefix("card_") not in tables}
        return replace(self, _small=kept, files=files, **tables)

    def write(self, folder: str) -> "Ledger":
        """Write every table to ``folder`` and return the ledger read back."""
        refuse_own_files(self, folder)
        for name in schemas.LEDGER_TABLES:
            write_table(self.table(name), table_path(folder, name))
        return write_file_list(self.spark, folder, {n: [table_path(folder, n)] for n in schemas.LEDGER_TABLES}
                               | archive_files(self))


def read_ledger(spark: SparkSession, folder: str) -> Ledger:
    """Read the eight tables of a ledger folder (the member photograph is never read)."""
    files = {name: [table_path(folder, name)] for name in schemas.LEDGER_TABLES} | listed_files(spark, folder)
    tables = {name.removeprefix("card_"): spark.read.schema(schema).parquet(*files[name])
              for name, schema in schemas.LEDGER_TABLES.items()}
    opening = files.get(OPENING_BALANCES)
    return Ledger(**tables, files=files,
                  opening=spark.read.schema(schemas.OPENING_BALANCES).parquet(*opening) if opening else None)


def archive_files(ledger: Ledger) -> dict[str, list[str]]:
    """The files of a ledger's archive, which every ledger made from it keeps listing."""
    return {name: paths for name, paths in ledger.files.items() if name not in schemas.LEDGER_TABLES}


def _place(path: str) -> str:
    parts = urlsplit(path)
    return f"{parts.netloc}{normpath(parts.path)}/"


def refuse_own_files(ledger: Ledger, out_folder: str) -> None:
    """Raise ValueError if ``out_folder`` holds files of ``ledger``, which writing there would replace."""
    taken = [p for paths in ledger.files.values() for p in paths if _place(p).startswith(_place(out_folder))]
    if taken:
        raise ValueError(f"{out_folder} holds tables that this job reads; write to another folder")


def files_of(ledger: Ledger, folder: str, *names: str) -> dict[str, list[str]]:
    """The files of the named tables and of the archive; a table that was only derived is first written to ``folder``."""
    files = archive_files(ledger)
    for name in names:
        if name not in ledger.files:
            write_table(ledger.table(name), table_path(folder, f"carried_{name}"))
        files[name] = ledger.files.get(name) or [table_path(folder, f"carried_{name}")]
    return files


def write_file_list(spark: SparkSession, folder: str, files: dict[str, list[str]]) -> Ledger:
    """Make ``folder`` a ledger whose tables consist of ``files``; return it as read back."""
    rows = [(name, k, path) for name, paths in files.items() for k, path in enumerate(paths)]
    write_table(spark.createDataFrame(rows, FILE_LIST_SCHEMA).coalesce(1), table_path(folder, FILE_LIST))
    return read_ledger(spark, folder)


def member_without_photograph(raw_member: DataFrame) -> DataFrame:
    """The member table without its raw photograph column, other columns unchanged."""
    return raw_member.drop("photograph")


def load_ledger(spark: SparkSession, folder: str, out_folder: str) -> DataFrame:
    """Read the eight tables with declared schemas and write a conformed copy.

    The member table loses only its photograph; text, NULLs, repeated rows
    and bad references are kept as they are (validation is a separate job).
    Each table is written with overwrite, so a rerun replaces the folder's
    tables instead of appending. Returns ``(table_name, row_count)`` counted
    on the written files.
    """
    counts = []
    for name, schema in schemas.LEDGER_TABLES.items():
        if name == "card_member":
            df = member_without_photograph(read_table(spark, folder, name, schemas.MEMBER_RAW))
        else:
            df = read_table(spark, folder, name, schema)
        written = write_table(df, table_path(out_folder, name))
        counts.append(written.groupBy().agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result
