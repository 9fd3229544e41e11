"""A profile of every column of any tables, with plans built from the types that are stored."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.sources.tables import SCHEMAS, table_path

#: Text columns that name rows instead of describing them.
KEY_COLUMNS = ("load_id",)


def kind_of(field: T.StructField) -> str:
    """``numeric`` for any number, ``text`` for strings that are no keys, else ``other``."""
    if isinstance(field.dataType, T.NumericType):
        return "numeric"
    return "text" if isinstance(field.dataType, T.StringType) and field.name not in KEY_COLUMNS else "other"


def columns_of_kind(schema: T.StructType, kind: str) -> list[str]:
    return [f.name for f in schema.fields if kind_of(f) == kind]


def _quoted(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def _present(field: T.StructField) -> Column:
    """The value, or null if it is missing: null, or NaN in a floating-point column."""
    value = _quoted(field.name)
    return F.when(~F.isnan(value), value) if isinstance(field.dataType, (T.DoubleType, T.FloatType)) else value


def _as_text(field: T.StructField) -> Column:
    """A text that is the same for equal values of one column."""
    value = _present(field)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        value = value + F.lit(0.0).cast(field.dataType)  # -0.0 equals 0.0
    if isinstance(field.dataType, T.BinaryType):
        return F.hex(value)
    return value.cast("string") if isinstance(field.dataType, T.AtomicType) else F.when(value.isNotNull(), F.to_json(F.struct(value)))


def profile_columns(table: DataFrame) -> DataFrame:
    """One row per stored column: kind, missing and distinct values, and figures that suit its kind.

    Numbers are summed up in one pass without a shuffle of rows. Distinct and
    most frequent values come from one count of each column's values, which is
    added up before it is sent, so a value that fills a column is sent once a task.
    """
    fields = table.schema.fields
    null, none = F.lit(None).cast("double"), F.lit(None).cast("string")
    sums = [F.count("*").alias("n_rows")]
    rows = []
    for i, field in enumerate(fields):
        value, numeric = _present(field), kind_of(field) == "numeric"
        sums.append(F.count(value).alias(f"n{i}"))
        figures = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max} if numeric else {}
        sums += [f(value.cast("double")).alias(f"{name}{i}") for name, f in figures.items()]
        rows.append(
            F.struct(
                F.lit(i).alias("position"),
                F.lit(field.name).alias("column_name"),
                F.lit(kind_of(field)).alias("kind"),
                "n_rows",
                (F.col("n_rows") - F.col(f"n{i}")).alias("n_missing"),
                *((F.col(f"{name}{i}") if numeric else null).alias(name) for name in ("mean", "std", "min", "max")),
            )
        )
    summed = table.agg(*sums).select(F.inline(F.array(*rows)))

    values = table.select(F.posexplode(F.array(*map(_as_text, fields))).alias("position", "value")).filter("value IS NOT NULL")
    counted = values.groupBy("position", "value").agg(F.count("*").alias("n"))
    distinct = counted.groupBy("position").agg(F.count("*").alias("n_distinct"), F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("first"))
    is_text = F.col("kind") == "text"
    return summed.join(distinct, "position", "left").select(
        "column_name",
        "kind",
        "n_rows",
        "n_missing",
        F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
        "mean",
        "std",
        "min",
        "max",
        F.when(is_text, F.col("first.value")).otherwise(none).alias("top"),
        F.when(is_text, -F.col("first.less")).alias("freq"),
    )


def profile_tables(spark: SparkSession, folder: str, tables: list[str] | None = None) -> DataFrame:
    """Profile all columns of the named tables (the freight tables unless told otherwise), whatever columns they hold by now."""
    names = tables or list(SCHEMAS)
    return reduce(DataFrame.unionByName, [profile_columns(spark.read.parquet(table_path(folder, n))).select(F.lit(n).alias("table_name"), "*") for n in names])


def _profile_sql(table: str, field: T.StructField) -> str:
    column, kind = field.name, kind_of(field)
    value = f"CASE WHEN NOT isnan({column}) THEN {column} END" if field.dataType.typeName() == "double" else column
    numbers = "avg(x), stddev_samp(x), min(x)::DOUBLE, max(x)::DOUBLE" if kind == "numeric" else "NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE"
    most = "SELECT {} FROM v WHERE x IS NOT NULL GROUP BY x ORDER BY count(*) DESC, x LIMIT 1"
    top = f"({most.format('x')}), ({most.format('count(*)')})" if kind == "text" else "NULL::VARCHAR, NULL::BIGINT"
    return (
        f"(WITH v AS (SELECT {value} AS x FROM {table}) SELECT '{table}' AS table_name, '{column}' AS column_name, '{kind}' AS kind, "
        f"count(*) AS n_rows, count(*) - count(x) AS n_missing, count(DISTINCT x) AS n_distinct, {numbers}, {top} FROM v)"
    )


PROFILE_TABLES_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(_profile_sql(table, field) for table, schema in SCHEMAS.items() for field in schema.fields)
    + ") t(table_name, column_name, kind, n_rows, n_missing, n_distinct, mean, std, min, max, top, freq)"
)
