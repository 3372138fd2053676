"""Replay a stored table through a streaming job in its arrival order.

A backfill feeds a table that has already landed to the same streaming job that
handles live arrivals.  The stream reads the table's own files; those of a table
are named in the order of their arrival, while their times of change may differ
from it after a copy, so the job takes one group of names after the other.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from churnkit.sources.warehouse import Warehouse


def stream_path(warehouse: Warehouse, table: str) -> str:
    """The table's path for the file source, as a pattern: only so may it be a single file as well as a folder."""
    path = warehouse.path(table)
    return f"{path[:-1]}[{path[-1]}]"


def file_groups(warehouse: Warehouse, table: str, files_per_batch: int) -> list[str | None]:
    """Name patterns of the table's files, ``files_per_batch`` to each, in file order; None stands for all files."""
    names = [unquote(path.rsplit("/", 1)[-1]) for path in sorted(warehouse.table(table).inputFiles())]
    if len(names) <= files_per_batch:
        return [None]
    escaped = [re.sub(r"([\\{}\[\]*?,])", r"\\\1", name) for name in names]
    return ["{" + ",".join(escaped[k : k + files_per_batch]) + "}" for k in range(0, len(names), files_per_batch)]
