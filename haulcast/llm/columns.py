"""Keeping columns that an operator does not use out of its way, whatever their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, dict[str, Column]]:
    """Pack all columns but those used into one, ``others``; return that frame and how to get each column back."""
    others = [c for c in docs.columns if c not in used]
    packed = F.struct(*(F.col(f"`{c}`") for c in others)) if others else F.lit(None)
    return docs.select(*used, packed.alias("others")), {c: F.col(c) if c in used else F.col(f"others.`{c}`").alias(c) for c in docs.columns}
