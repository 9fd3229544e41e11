"""Label vocabularies: text values to 0-based codes in code-point order.

The vocabulary is explicit fitted state (a small ``column_name, value,
code`` table), so training and scoring rows encode alike.  Encoding a value
outside the vocabulary fails the job and names the value.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulcast.operators.joins import join_small
from haulcast.operators.ordering import checkpointed


def fit_vocabulary(frames: list[DataFrame], cols: list[str]) -> DataFrame:
    """``(column_name, value, code)`` over the distinct non-null values of ``cols`` in all ``frames``."""
    parts = []
    for df in frames:
        parts.append(
            df.select(
                F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in cols])).alias(
                    "_kv"
                )
            ).select("_kv.*")
        )
    values = reduce(DataFrame.unionByName, parts).where(F.col("value").isNotNull()).distinct()
    # The window ranks one column's vocabulary (distinct labels), not data rows.
    w = Window.partitionBy("column_name").orderBy("value")
    return values.select("column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("code"))


def encode(df: DataFrame, vocab: DataFrame, cols: list[str], suffix: str = "_enc") -> DataFrame:
    """Add ``<col><suffix>`` codes for each column; an unknown value raises an error naming it."""
    out, vocab = df, checkpointed(vocab)
    for c in cols:
        v = vocab.where(F.col("column_name") == c).select(F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"_code_{c}"))
        out = join_small(out, v, out[c].cast("string") == v[f"_v_{c}"], "left")
        code = F.when(
            F.col(c).isNotNull() & F.col(f"_code_{c}").isNull(),
            F.raise_error(F.concat(F.lit(f"unknown {c} label: '"), F.col(c).cast("string"), F.lit("'"))),
        ).otherwise(F.col(f"_code_{c}"))
        out = out.withColumn(f"{c}{suffix}", code.cast("int")).drop(f"_v_{c}", f"_code_{c}")
    return out
