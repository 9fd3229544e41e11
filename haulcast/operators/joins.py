"""Joins of data rows with small tables of statistics or codes, without moving the data rows.

A table with one row per column, label or group has few keys.  Shuffling data
rows on those keys would put most of them into a handful of tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulcast.operators.ordering import checkpointed

#: Rows of a few short fields; so many take some tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 100_000


def join_small(
    data: DataFrame, table: DataFrame, on: str | list[str] | Column, how: str = "inner", n_rows: int | None = None, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join ``data`` with ``table``, which is sent to every executor if it has at most ``max_rows`` rows.

    The table is counted, unless ``n_rows`` tells its size.  A larger one is
    written out and joined by a shuffle, where Spark can then split hot keys.
    """
    if n_rows is None:
        n_rows = table.count()
    return data.join(F.broadcast(table) if n_rows <= max_rows else checkpointed(table), on, how)
