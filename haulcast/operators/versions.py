"""Rows that replace each other over time, and what was known at a given moment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_spans(rows: DataFrame, key: str, recorded: str) -> DataFrame:
    """Number the versions of each key and add the time until which each one holds.

    Rows equal in key and ``recorded`` are copies and count once. Adds
    ``version`` from 1, ``valid_to`` (the next version's time, null for the
    last) and ``is_current``. All rows of a key meet in one shuffle.
    """
    versions = rows.repartition(key).dropDuplicates([key, recorded])
    in_order = Window.partitionBy(key).orderBy(recorded)
    return versions.withColumns({"version": F.row_number().over(in_order), "valid_to": F.lead(recorded).over(in_order)}).withColumn(
        "is_current", F.col("valid_to").isNull()
    )


def held_at(moment: Column, recorded: str) -> Column:
    """Whether a version held at a moment: it was recorded by then, and the next one was not."""
    return (F.col(recorded) <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment))


def known_before(moment: Column, recorded: str) -> Column:
    """Whether a version was the latest of those recorded before a moment."""
    return (F.col(recorded) < moment) & (F.col("valid_to").isNull() | (F.col("valid_to") >= moment))
