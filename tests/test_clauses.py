"""Single rules of the freight jobs on hand-made rows with hand-worked results."""

import math
import os
from datetime import datetime

import pytest

from haulcast.operators import  impute
from haulcast.plans import linear_models, profiling, quotes
from haulcast.sources.tables import LOADS_SCHEMA


def test_neighbours_without_one_anchor(spark):
    rows = [(str(i), float(i), None, 10.0 * i if i != 3 else None) for i in range(7)]
    df = spark.createDataFrame(rows, "id string, x double, w double, y double")
    fill = impute.knn_fill_values(df, "id", ["y"], ["x", "w", "y"], ("x", "w"), k=2).collect()
    assert [(r["id"], r["fill"]) for r in fill] == [("3", 30.0)]


def test_approximate_profile_counts_infinite_values(spark, tmp_path):
    row = dict.fromkeys(LOADS_SCHEMA.names) | {"load_id": "a", "weight": math.inf, "recorded_at": datetime(2025, 1, 1)}
    other = dict(row, load_id="b", weight=math.nan)
    spark.createDataFrame([row, other], LOADS_SCHEMA).write.parquet(str(tmp_path / "loads.parquet"))
    found = {r["column_name"]: r for r in profiling.approx_numeric_profile(spark, str(tmp_path)).collect()}
    assert (found["weight"]["count"], found["weight"]["max"]) == (1, math.inf)


def test_unknown_model_family_is_an_error():
    with pytest.raises(ValueError, match="Random Forest"):
        linear_models._candidates("Random Forest")


def test_leaderboard_is_written(spark, sf001):
    board = quotes.model_leaderboard(spark, sf001)
    assert board.inputFiles() and board.count() == 16
