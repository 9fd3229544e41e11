"""Exact interpolated quantiles that never gather a whole group in one task.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, which does not survive a hot group holding a large share
of a big table.  :func:`exact_quantiles` instead brackets each wanted rank
with ``percentile_approx`` (whose rank error is at most ``n / accuracy``),
counts the values below the bracket, and sorts only the distinct values that
fall inside it.  The bracket holds about ``8 n / accuracy`` values, and the
accuracy grows with the square root of the largest group, so the per-task
sort stays around ``sqrt(8 n)`` values at any scale while the answer is the
exact linear interpolation between order statistics (NumPy's default).  Data
rows are compared with the brackets where they lie; only counted values move.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.operators.joins import join_small

MIN_ACCURACY = 10000


def _lerp(v0, v1, t):
    # Same two-sided form as NumPy's quantile interpolation, for bit-identical results.
    return F.when(t >= 0.5, v1 - (v1 - v0) * (F.lit(1.0) - t)).otherwise(v0 + (v1 - v0) * t)


def exact_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: list[float],
    names: list[str] | None = None,
    accuracy: int | None = None,
) -> DataFrame:
    """Per group of ``keys``: ``n`` and the exact quantiles of ``value``.

    NULL and NaN values are skipped; groups with no value are absent from the
    result.  Quantile ``p`` sits at 0-based position ``p * (n - 1)`` of the
    sorted values, interpolated linearly.
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    group_keys = list(keys) if keys else ["_all"]
    base = df if keys else df.withColumn("_all", F.lit(0))
    data = base.select(*group_keys, F.col(value).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan(F.col("_v"))
    )
    groups = data.groupBy(*group_keys).count().agg(F.count(F.lit(1)).alias("n"), F.max("count").alias("largest")).first()
    if accuracy is None:
        accuracy = max(MIN_ACCURACY, int(math.sqrt(8.0 * (groups["largest"] or 0))) + 1)
    acc = int(accuracy)
    delta = 4.0 / acc
    lo_p = [max(0.0, p - delta) for p in probs]
    hi_p = [min(1.0, p + delta) for p in probs]

    stats = data.groupBy(*group_keys).agg(
        F.count("_v").alias("n"),
        F.min("_v").alias("_mn"),
        F.max("_v").alias("_mx"),
        F.percentile_approx("_v", lo_p, acc).alias("_alo"),
        F.percentile_approx("_v", hi_p, acc).alias("_ahi"),
    )
    small = F.col("n") <= F.lit(acc)
    brackets = stats.select(
        *group_keys,
        "n",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i).alias("_qi"),
                        F.lit(float(p)).alias("_p"),
                        F.when(small, F.col("_mn")).otherwise(F.col("_alo")[i]).alias("_lo"),
                        F.when(small, F.col("_mx")).otherwise(F.col("_ahi")[i]).alias("_hi"),
                    )
                    for i, p in enumerate(probs)
                ]
            )
        ).alias("_b"),
    ).select(*group_keys, "n", "_b.*")

    # One aggregate tags every value as below its bracket (NULL) or inside it;
    # values above the bracket are dropped before the shuffle.
    tagged = (
        join_small(data, brackets, group_keys, n_rows=groups["n"] * len(probs))
        .where(F.col("_v") <= F.col("_hi"))
        .select(
            *group_keys,
            "n",
            "_qi",
            "_p",
            F.when(F.col("_v") < F.col("_lo"), F.lit(None).cast("double")).otherwise(F.col("_v")).alias("_x"),
        )
        .groupBy(*group_keys, "n", "_qi", "_p", "_x")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    # NULL comes first, so the running count starts with the values below the bracket.
    w = Window.partitionBy(*group_keys, "_qi").orderBy(F.asc_nulls_first("_x")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (
        tagged.withColumn("_start", F.sum("_c").over(w) - F.col("_c"))
        .withColumn("_pos", F.col("_p") * (F.col("n") - 1).cast("double"))
        .withColumn("_r0", F.floor(F.col("_pos")))
        .withColumn("_r1", F.least(F.col("_r0") + 1, F.col("n") - 1))
    )

    def hit(r):
        return (F.col("_start") <= F.col(r)) & (F.col(r) < F.col("_start") + F.col("_c"))

    picked = ranked.groupBy(*group_keys, "_qi", "n", "_pos", "_r0").agg(
        F.max(F.when(hit("_r0"), F.col("_x"))).alias("_v0"),
        F.max(F.when(hit("_r1"), F.col("_x"))).alias("_v1"),
    )
    t = F.col("_pos") - F.col("_r0")
    missed = F.raise_error(F.lit(f"a quantile of {value} lies outside its bracket; pass a higher accuracy"))
    found = F.col("_v0").isNotNull() & F.col("_v1").isNotNull()
    picked = picked.withColumn("_q", F.when(found, _lerp(F.col("_v0"), F.col("_v1"), t)).otherwise(missed))
    out = picked.groupBy(*group_keys).agg(
        F.first("n").alias("n"),
        *[F.max(F.when(F.col("_qi") == i, F.col("_q"))).alias(nm) for i, nm in enumerate(names)],
    )
    return out if keys else out.drop("_all")


def exact_quantiles_wide(
    df: DataFrame, columns: list[str], probs: list[float], names: list[str] | None = None, keys: list[str] | None = None
) -> DataFrame:
    """Quantiles of several columns at once: one row per (keys, ``column_name``)."""
    keys = list(keys or [])
    long = unpivot(df, columns, keys)
    return exact_quantiles(long, keys + ["column_name"], "value", probs, names)


def unpivot(df: DataFrame, columns: list[str], keys: list[str] | None = None) -> DataFrame:
    """Long form ``(keys..., column_name, value)`` of numeric columns, as doubles."""
    keys = list(keys or [])
    return df.select(
        *keys,
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
        ).alias("_kv"),
    ).select(*keys, "_kv.column_name", "_kv.value")
