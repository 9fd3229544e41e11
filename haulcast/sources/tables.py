"""Declared schemas and readers for the freight tables.

Every table is read with its declared schema (never inferred).  Doubles may
carry NaN in the raw feed; :func:`nan_to_null` turns those into NULL so that
aggregates, comparisons and gap counts treat them as missing.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOADS_SCHEMA = T.StructType(
    [
        T.StructField("load_id", T.StringType()),
        T.StructField("pickup", T.StringType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("pickup_lat", T.DoubleType()),
        T.StructField("pickup_lon", T.DoubleType()),
        T.StructField("delivery_lat", T.DoubleType()),
        T.StructField("delivery_lon", T.DoubleType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("equipment", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("market_index", T.DoubleType()),
        T.StructField("quote_signal", T.DoubleType()),
        T.StructField("posted_rate", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

SCORING_SCHEMA = T.StructType([f for f in LOADS_SCHEMA.fields if f.name != "posted_rate"])

TEMPLATE_SCHEMA = T.StructType(
    [T.StructField("load_id", T.StringType()), T.StructField("predicted_rate", T.DoubleType())]
)

MODEL_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("split", T.StringType()),
        T.StructField("cutoff_date", T.DateType()),
        T.StructField("params", T.StringType()),
        T.StructField("trained_at", T.TimestampNTZType()),
    ]
)

RATE_QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("quote_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("load_id", T.StringType()),
        T.StructField("fold", T.IntegerType()),
        T.StructField("predicted_rate", T.DoubleType()),
        T.StructField("quoted_at", T.TimestampNTZType()),
    ]
)

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("pickup", T.StringType()),
        T.StructField("delivery", T.StringType()),
        T.StructField("distance", T.DoubleType()),
        T.StructField("equipment", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("date", T.DateType()),
        T.StructField("predicted_rate", T.DoubleType()),
    ]
)

SCHEMAS = {
    "loads": LOADS_SCHEMA,
    "scoring_loads": SCORING_SCHEMA,
    "score_template": TEMPLATE_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
    "rate_quotes": RATE_QUOTES_SCHEMA,
    "scenario_inputs": SCENARIO_SCHEMA,
}

# The nine coordinates of a labelled load, in the order the profiles report them.
NUMERIC_COLUMNS = [
    "pickup_lat",
    "pickup_lon",
    "delivery_lat",
    "delivery_lon",
    "distance",
    "weight",
    "market_index",
    "quote_signal",
    "posted_rate",
]
TEXT_COLUMNS = ["pickup", "delivery", "equipment"]


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as Parquet under ``folder``."""
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a freight table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV export of a freight table.

    Columns are found by their names in the header, whatever their order; an
    empty field is missing. A file that lacks a column, or has one that the
    table does not, is refused.
    """
    fields = {field.name: field for field in SCHEMAS[name].fields}
    header = spark.read.option("header", True).csv(path).columns
    if sorted(header) != sorted(fields):
        raise ValueError(f"{path} has the columns {header}, but {name} has {list(fields)}")
    rows = spark.read.option("header", True).option("enforceSchema", False).schema(T.StructType([fields[c] for c in header])).csv(path)
    return rows.select(*fields)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every double column, leaving other columns untouched."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def latest_per_key(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``order_col``.

    Runs as one hash aggregate with a map-side partial ``max_by`` so each key
    ships at most one row per map task; rows tying on ``order_col`` are
    identical copies, so which one wins does not matter.
    """
    cols = df.columns
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order_col)).alias("_row"))
        .select(*[F.col(f"_row.{c}").alias(c) for c in cols])
    )


def current_loads_of(loads: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of each load: latest ``recorded_at`` per ``load_id``, NaN as NULL.

    ``columns`` limits the carried columns (the key and ``recorded_at`` are
    always used), so the scan reads only what the caller needs.
    """
    if columns is not None:
        keep = list(dict.fromkeys(["load_id", *columns, "recorded_at"]))
        loads = loads.select(*keep)
        out = nan_to_null(latest_per_key(loads, "load_id", "recorded_at"))
        return out.select(*list(dict.fromkeys(["load_id", *columns])))
    return nan_to_null(latest_per_key(loads, "load_id", "recorded_at"))


def current_loads(spark: SparkSession, folder: str, columns: list[str] | None = None) -> DataFrame:
    """Current labelled loads read from ``folder`` (optionally only ``columns`` besides the key)."""
    return current_loads_of(read_table(spark, folder, "loads"), columns)


def distinct_scoring_loads_of(scoring: DataFrame) -> DataFrame:
    """One row per scoring ``load_id`` (repeats are exact copies), NaN as NULL."""
    return nan_to_null(latest_per_key(scoring, "load_id", "recorded_at"))


def distinct_scoring_loads(spark: SparkSession, folder: str) -> DataFrame:
    return distinct_scoring_loads_of(read_table(spark, folder, "scoring_loads"))


def distinct_quotes(spark: SparkSession, folder: str, where: Column | None = None) -> DataFrame:
    """One row per ``quote_id`` (repeats are exact copies), NaN as NULL.

    ``where`` is applied before the de-duplication; since copies of a quote are
    identical, that is exact and lets the predicate reach the Parquet scan.
    """
    quotes = read_table(spark, folder, "rate_quotes")
    if where is not None:
        quotes = quotes.where(where)
    return nan_to_null(latest_per_key(quotes, "quote_id", "quoted_at"))


def simple_type(dt: T.DataType) -> str:
    """Spark's simple type name, with ``timestamp_ntz`` reported as ``timestamp``."""
    name = dt.simpleString()
    return "timestamp" if name == "timestamp_ntz" else name


def is_finite(c: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))
