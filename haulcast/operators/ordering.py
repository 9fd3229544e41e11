"""Global row numbering without a single-partition window.

``row_number() OVER (ORDER BY ...)`` with no partition moves every row into
one task.  :func:`ordered_index` range-partitions on the sort key instead,
numbers rows inside each partition, and adds per-partition offsets from a
tiny count table, so a hot date or key is split across tasks like any other.
The sort key must be unique for the numbering to be deterministic.  The
numbered rows are checkpointed (reliably, into the session's checkpoint
folder) before the offsets are counted, so both uses see the same partition
ids even if the range bounds would be re-sampled on recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ID_SHIFT = 33  # monotonically_increasing_id puts the partition id in the upper bits


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` with a reliable checkpoint, cutting its lineage."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for jobs that cut lineage")
        sc.setCheckpointDir(folder)
    return df.checkpoint(eager=True)


def ordered_index(df: DataFrame, order_cols: list[str], index_col: str = "row_index", partitions: int | None = None) -> DataFrame:
    """Add a 0-based ``index_col`` following ``order_cols`` ascending."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n_parts, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), _ID_SHIFT))
    )
    ranged = checkpointed(ranged)
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a window over this small table is cheap.
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_cnt").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    return (
        ranged.join(F.broadcast(offsets), "_pid")
        .withColumn(index_col, F.col("_offset") + F.col("_local"))
        .drop("_pid", "_local", "_offset")
    )
