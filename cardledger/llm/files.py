"""Plain files in the shared folder, written and read by tasks.

Spark's writers only write its own formats. Where a file has a format of its own, a task writes it under a new name
and reports the name in its rows. A task that runs again writes another file; only files named in the rows that Spark
kept belong to the result, so lost executors and repeated tasks do no harm.
"""

from __future__ import annotations

import uuid
from typing import BinaryIO

from pyarrow import fs


def new_name(folder: str) -> str:
    """A path in ``folder`` that no other task uses."""
    return f"{folder}/{uuid.uuid4().hex}"


def create_file(path: str) -> BinaryIO:
    store, inside = fs.FileSystem.from_uri(path)
    store.create_dir(inside.rpartition("/")[0], recursive=True)
    return store.open_output_stream(inside, compression=None)  # the name may end like a compressed file


def open_file(path: str) -> BinaryIO:
    """A file for reading at any position."""
    store, inside = fs.FileSystem.from_uri(path)
    return store.open_input_file(inside)
