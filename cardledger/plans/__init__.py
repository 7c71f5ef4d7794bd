"""Named jobs over a ledger folder, and the SQL that states what they return.

Every job here takes ``(spark, folder)`` and optional parameters and returns
a DataFrame. Where a job's result can be stated in plain SQL, a ``.sql`` file
of the same name beside its module holds that statement, written against the
source tables by name; the test suite runs it in DuckDB and compares.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str:
    """The SQL statement of what job ``name`` returns, from ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
