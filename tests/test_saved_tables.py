"""Saved feature tables, reordered exports and missing stream tables."""

import shutil

import pytest
from pyspark.sql import functions as F

from haulcast.plans import features
from haulcast.sources.tables import SCHEMAS, read_csv_table, read_table, table_path


def test_feature_table_is_built_again_only_when_loads_change(spark, sf001, tmp_path, monkeypatch):
    built = []
    whole = features.feature_table_of
    monkeypatch.setattr(features, "feature_table_of", lambda loads: built.append(1) or whole(loads))
    shutil.copyfile(table_path(sf001, "loads"), tmp_path / "loads.parquet")
    first = features.saved_feature_table(spark, str(tmp_path)).count()
    assert features.saved_feature_table(spark, str(tmp_path)).count() == first and len(built) == 1
    rest = read_table(spark, sf001, "loads").filter(F.col("date") < "2025-06-01").toPandas()
    rest.to_parquet(tmp_path / "loads.parquet", coerce_timestamps="us")
    assert 0 < features.saved_feature_table(spark, str(tmp_path)).count() < first and len(built) == 2


def test_columns_of_an_export_are_found_by_name(spark, tmp_path):
    # Made up for the test.
    (tmp_path / "template.csv").write_text("predicted_rate,load_id\n12.5,a\n,b\n")
    rows = read_csv_table(spark, str(tmp_path / "template.csv"), "score_template")
    assert rows.columns == SCHEMAS["score_template"].names and sorted(map(tuple, rows.collect())) == [("a", 12.5), ("b", None)]
    (tmp_path / "short.csv").write_text("load_id\na\n")
    with pytest.raises(ValueError, match="score_template has"):
        read_csv_table(spark, str(tmp_path / "short.csv"), "score_template")
