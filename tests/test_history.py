"""Feeds, versions and past prices on hand-worked rows, all made up for the tests."""

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from haulcast.plans import history
from haulcast.sources.feeds import Feed, read_feeds
from haulcast.sources.tables import LOADS_SCHEMA


def load(load_id, date, recorded, rate=100.0, pickup="A", delivery="B", distance=10.0):
    values = dict.fromkeys(LOADS_SCHEMA.names) | {
        "load_id": load_id, "date": dt.date.fromisoformat(date), "recorded_at": dt.datetime.fromisoformat(recorded),
        "posted_rate": rate, "pickup": pickup, "delivery": delivery, "distance": distance,
    }
    return tuple(values.values())


def write(spark, folder, name, rows, columns=None):
    frame = spark.createDataFrame(rows, LOADS_SCHEMA)
    frame.select(*(columns or LOADS_SCHEMA.names)).write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_absent_feeds(spark, tmp_path, caplog):
    write(spark, tmp_path, "loads", [load("a", "2025-01-02", "2025-01-02T00:00:00")], ["posted_rate", "recorded_at", "load_id"])
    with caplog.at_level(logging.WARNING):
        found = history.combine_load_feeds(spark, str(tmp_path)).collect()
    assert [(r["source"], r["load_id"], r["posted_rate"], r["pickup"]) for r in found] == [("labelled", "a", 100.0, None)]
    assert "'scoring' is absent" in caplog.text
    with pytest.raises(FileNotFoundError, match="'labelled' is absent"):
        history.combine_load_feeds(spark, str(tmp_path / "nowhere"))
    with pytest.raises(FileNotFoundError, match="none of the feeds"):
        read_feeds(spark, [Feed("x", str(tmp_path / "nowhere"), required=False)], LOADS_SCHEMA)


def test_the_board_of_a_past_moment(spark):
    rows = [load("a", "2025-01-02", f"2025-01-0{day}T00:00:00", rate) for day, rate in ((2, 100.0), (4, 130.0), (4, 130.0), (9, 120.0))]
    rows.append(load("b", "2025-01-03", "2025-01-05T00:00:00", 50.0))
    versions = history.versions_of(spark.createDataFrame(rows, LOADS_SCHEMA))
    found = sorted((r["load_id"], r["version"], r["rate_change"], r["is_current"]) for r in versions.filter("version > 1 OR load_id = 'b'").collect())
    assert found == [("a", 2, 30.0, False), ("a", 3, -10.0, True), ("b", 1, None, True)]
    boards = {"2025-01-01": {}, "2025-01-03 23:59:59": {"a": 100.0}, "2025-01-04": {"a": 130.0}, "2025-01-08": {"a": 130.0, "b": 50.0}, "2025-02-01": {"a": 120.0, "b": 50.0}}
    for moment, expected in boards.items():
        assert {r["load_id"]: r["posted_rate"] for r in history.board_at(versions, moment).collect()} == expected


def test_later_news_changes_no_earlier_features(spark, tmp_path):
    first = [
        load("a", "2025-01-02", "2025-01-02T00:00:00", 100.0),
        load("b", "2025-01-20", "2025-01-21T00:00:00", 300.0),
        load("c", "2025-01-20", "2025-01-21T00:00:00", 900.0, delivery="C"),
        load("zero", "2025-01-20", "2025-01-21T00:00:00", 900.0, distance=0.0),
        load("d", "2025-02-10", "2025-02-10T00:00:00", 500.0),
    ]
    later = [
        load("a", "2025-01-02", "2025-02-01T00:00:00", 9000.0),  # corrected at the very moment the month began
        load("late", "2025-01-30", "2025-02-15T00:00:00", 9000.0),
    ]
    write(spark, tmp_path, "scoring_loads", [load("s", "2025-02-03", "2025-02-03T00:00:00")], [c for c in LOADS_SCHEMA.names if c != "posted_rate"])
    for rows in (first, later):
        write(spark, tmp_path, "loads", rows)
        found = {r["load_id"]: tuple(r)[3:] for r in history.lane_history_features(spark, str(tmp_path)).filter(F.col("month_start") == "2025-02-01").collect()}
        assert found == {"d": (2, 20.0, 3, 30.0), "s": (2, 20.0, 3, 30.0)}
