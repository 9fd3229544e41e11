"""Several feeds as one table: some must have arrived, others may be absent."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Feed:
    """A Parquet table to read, the tag its rows get, and whether the job can do without it."""

    tag: str
    path: str
    required: bool = True


def _read(spark: SparkSession, feed: Feed, schema: T.StructType) -> DataFrame | None:
    try:
        return spark.read.schema(schema).parquet(feed.path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if feed.required:
            raise FileNotFoundError(f"required feed '{feed.tag}' is absent: {feed.path}") from error
        log.warning("optional feed '%s' is absent and was skipped: %s", feed.tag, feed.path)
        return None


def read_feeds(spark: SparkSession, feeds: list[Feed], schema: T.StructType, tag_column: str = "source") -> DataFrame:
    """All rows of the feeds that have arrived, each with its feed's tag in ``tag_column``.

    Columns are found by name, whatever their order; one that a feed lacks is
    null there. An absent required feed, or having no feed at all, is an error.
    """
    arrived = [(feed, rows) for feed in feeds if (rows := _read(spark, feed, schema)) is not None]
    if not arrived:
        raise FileNotFoundError(f"none of the feeds has arrived: {[feed.tag for feed in feeds]}")
    return reduce(DataFrame.unionByName, [rows.select(F.lit(feed.tag).alias(tag_column), "*") for feed, rows in arrived])
