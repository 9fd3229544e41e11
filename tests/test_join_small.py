"""Data rows must stay where they are when they meet a table of few keys."""

import re

import pytest
from pyspark.sql import functions as F

from haulcast.operators import encode
from haulcast.operators.joins import join_small


@pytest.fixture()
def no_automatic_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _rows(spark):
    return spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "dry van").otherwise("reefer").alias("equipment"), (F.col("id") % 97).cast("double").alias("value")
    )


def _moved(plan: str) -> list[str]:
    """What each shuffle moves: the operator right below it."""
    lines = [re.sub(r"^[\s:|*+\-()\d]+", "", line) for line in plan.splitlines()]
    return [below for line, below in zip(lines, lines[1:]) if line.startswith("Exchange hashpartitioning")]


def test_labels_are_encoded_without_a_shuffle(spark, no_automatic_broadcast):
    rows = _rows(spark)
    coded = encode.encode(rows, encode.fit_vocabulary([rows], ["equipment"]), ["equipment"])
    assert "Exchange hashpartitioning" not in _plan(coded)
    assert {(r.equipment, r.equipment_enc) for r in coded.distinct().collect()} == {("dry van", 0), ("reefer", 1)}


def test_a_table_above_the_bound_is_not_broadcast(spark, no_automatic_broadcast):
    rows, table = _rows(spark), spark.createDataFrame([("dry van", 1), ("reefer", 2)], "equipment string, code int")
    few, many = (join_small(rows, table, "equipment", max_rows=n) for n in (2, 1))
    assert "BroadcastHashJoin" in _plan(few) and "BroadcastHashJoin" not in _plan(many)
    assert few.groupBy("code").count().orderBy("code").collect() == many.groupBy("code").count().orderBy("code").collect()
