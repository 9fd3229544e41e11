"""One spelling for every city and equipment type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.plans.sql_common import CURRENT_LOADS_CTE
from haulcast.sources.store import commit_version, table_root
from haulcast.sources.tables import LOADS_SCHEMA, current_loads

#: Columns whose labels form one set, by the name of the set.
LABEL_SETS = {"city": ["pickup", "delivery"], "equipment": ["equipment"]}
#: Runs of white space of any kind in Unicode.
SPACE = r"(?U)\s+"


def tidy(label: Column | str) -> Column:
    """Drop white space at both ends and make each run inside one space."""
    return F.regexp_replace(F.regexp_replace(label, SPACE, " "), "^ | $", "")


def spellings(loads: DataFrame) -> DataFrame:
    """Map each stored spelling to the one shown: (label_set, stored, shown).

    Labels are the same if they are equal in lower case without white space.
    Shown is the most frequent tidied spelling, ties to the smallest. The table
    has a row for each spelling in use, not for each load.
    """
    labels = F.array(*(F.struct(F.lit(name).alias("label_set"), F.col(c).alias("stored")) for name, columns in LABEL_SETS.items() for c in columns))
    stored = loads.select(F.inline(labels)).filter("stored IS NOT NULL").groupBy("label_set", "stored").agg(F.count("*").alias("n"))
    stored = stored.withColumn("tidied", tidy("stored")).withColumn("label", F.lower(F.regexp_replace("tidied", " ", "")))
    tidied = stored.groupBy("label_set", "label", "tidied").agg(F.sum("n").alias("n"))
    shown = tidied.groupBy("label_set", "label").agg(F.min(F.struct(-F.col("n"), "tidied")).alias("best"))
    return stored.join(shown, ["label_set", "label"]).select("label_set", "stored", F.col("best.tidied").alias("shown"))


def with_one_spelling(loads: DataFrame, shown: DataFrame) -> DataFrame:
    """Replace each label by the spelling shown; ``labels_changed`` tells whether any differs from what was stored."""
    changed = F.lit(False)
    for name, columns in LABEL_SETS.items():
        for column in columns:
            names = shown.filter(F.col("label_set") == name).select(F.col("stored").alias(column), F.col("shown").alias(f"_{column}"))
            loads = loads.join(names, column, "left")
            changed = changed | ~F.col(column).eqNullSafe(F.col(f"_{column}"))
    replaced = [F.col(f"_{c}").alias(c) if c in sum(LABEL_SETS.values(), []) else F.col(c) for c in LOADS_SCHEMA.names]
    return loads.select(*replaced, changed.alias("labels_changed"))


def conform_load_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Write the map of spellings, then the current loads with one spelling for each label; return the loads."""
    loads = current_loads(spark, folder)
    # Read back from its file, the map has a known size, and small ones are sent to the loads, not the loads to them.
    shown = spark.read.parquet(commit_version(spellings(loads), table_root(spark, "label_spellings")))
    return spark.read.parquet(commit_version(with_one_spelling(loads, shown), table_root(spark, "conformed_loads")))


_SQL_SPACE = r"[\s\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


def _tidy_sql(column: str) -> str:
    return f"regexp_replace(regexp_replace({column}, '{_SQL_SPACE}', ' ', 'g'), '^ | $', '', 'g')"


def _shown_sql(label_set: str, column: str) -> str:
    label = f"lower(replace({_tidy_sql('cur.' + column)}, ' ', ''))"
    return f"(SELECT best.tidied FROM best WHERE label_set = '{label_set}' AND label = {label}) AS {column}"


_COLUMNS = [(name, column) for name, columns in LABEL_SETS.items() for column in columns]
CONFORM_LOAD_LABELS_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, s AS ("
    + " UNION ALL ".join(f"SELECT '{name}' AS label_set, {_tidy_sql(c)} AS tidied FROM cur WHERE {c} IS NOT NULL" for name, c in _COLUMNS)
    + "), t AS (SELECT label_set, lower(replace(tidied, ' ', '')) AS label, tidied, count(*) AS n FROM s GROUP BY ALL), "
    "best AS (SELECT * FROM t QUALIFY row_number() OVER (PARTITION BY label_set, label ORDER BY n DESC, tidied) = 1), "
    f"c AS (SELECT * REPLACE ({', '.join(_shown_sql(*x) for x in _COLUMNS)}), pickup AS p0, delivery AS d0, equipment AS e0 FROM cur) "
    f"SELECT {', '.join(LOADS_SCHEMA.names)}, pickup IS DISTINCT FROM p0 OR delivery IS DISTINCT FROM d0 OR equipment IS DISTINCT FROM e0 AS labels_changed FROM c"
)
