"""Chronological hold-outs and contiguous cross-validation folds.

The cut-off is an order statistic of the date column.  Instead of sorting
every row, the job counts rows per day (a table with one row per calendar
day), takes running totals there, and picks the first day whose total passes
the wanted position.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.operators.ordering import ordered_index

SPLITS = {"80_20": 0.8, "70_30": 0.7}


def cutoff_date(df: DataFrame, date_col: str, fraction: float):
    """Date at 0-based position ``floor(n * fraction)`` of the sorted dates (a Python ``date``), or None."""
    per_day = df.groupBy(F.col(date_col).alias("d")).agg(F.count(F.lit(1)).alias("c"))
    w = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.withColumn("cum", F.sum("c").over(w))
    n = running.agg(F.max("cum")).first()[0]
    if not n:
        return None
    pos = math.floor(n * float(fraction))
    if pos >= n:
        return None
    return running.where(F.col("cum") > pos).agg(F.min("d")).first()[0]


def split_side(date_col: str, cutoff) -> F.Column:
    """``'train'`` before the cut-off day, ``'holdout'`` on or after it."""
    if cutoff is None:
        return F.lit("train")
    return F.when(F.col(date_col) < F.lit(cutoff), F.lit("train")).otherwise(F.lit("holdout"))


def time_split(df: DataFrame, date_col: str, fraction: float) -> tuple[object, DataFrame, DataFrame]:
    """``(cutoff, train, holdout)`` for a chronological hold-out."""
    cut = cutoff_date(df, date_col, fraction)
    if cut is None:
        return None, df, df.limit(0)
    return cut, df.where(F.col(date_col) < F.lit(cut)), df.where(F.col(date_col) >= F.lit(cut))


def contiguous_folds(df: DataFrame, order_cols: list[str], k: int = 5, fold_col: str = "fold") -> DataFrame:
    """Unshuffled consecutive folds; the first ``n % k`` folds hold one row more."""
    n = df.count()
    q, r = divmod(n, k)
    idx = ordered_index(df, order_cols, "_idx")
    big = (q + 1) * r
    fold = F.when(F.col("_idx") < F.lit(big), F.floor(F.col("_idx") / F.lit(q + 1))).otherwise(
        F.lit(r) + F.floor((F.col("_idx") - F.lit(big)) / F.lit(max(q, 1)))
    )
    return idx.withColumn(fold_col, fold.cast("int")).drop("_idx")
