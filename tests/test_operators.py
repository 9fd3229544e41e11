"""Operator edge cases, compared with NumPy or hand-worked values on small frames."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from haulcast.functions.columns import date_parts, round_even, safe_ratio, weight_bucket
from haulcast.operators import impute as I
from haulcast.operators.split import contiguous_folds, cutoff_date
from haulcast.sources.tables import nan_to_null


def test_median_fill_interpolates(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [1.0, 2.0, 2.0, 7.0, 20.0, 45.0, None]}))
    assert I.median_fills(df, ["x"])["x"] == 4.5


def test_calendar_parts_iso_week(spark):
    df = spark.createDataFrame([(dt.date(2025, 12, 28),), (dt.date(2025, 12, 29),)], "d date")
    rows = df.select(*[v.alias(k) for k, v in date_parts("d").items()]).collect()
    assert [(r.dayofweek, r.weekofyear, r.year) for r in rows] == [(6, 52, 2025), (0, 1, 2025)]
    assert [r.is_weekend for r in rows] == [1, 0]


def test_ratio_bucket_rounding(spark):
    df = spark.createDataFrame([(-5.0, 0.0), (10000.0, 1.0), (10001.0, 2.0), (None, 4.0)], "w double, d double")
    got = df.select(weight_bucket("w").alias("b"), safe_ratio("w", "d").alias("r")).collect()
    assert [g.b for g in got] == ["lt10k", "lt10k", "10_20k", None]
    assert got[0].r is None and got[1].r == 10000.0
    nums = spark.createDataFrame([(0.625,), (2.675,), (1.015,)], "x double")
    assert [r.y for r in nums.select(round_even("x", 2).alias("y")).collect()] == [0.62, 2.68, 1.01]


def test_cutoff_and_folds(spark):
    days = [dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    df = spark.createDataFrame([(d, f"k{i:03d}") for i, d in enumerate(days)], "date date, load_id string")
    cut = cutoff_date(df, "date", 0.7)
    # 90 * 0.7 is 62.999... in floating point, so 62 days train.
    assert df.where(F.col("date") < F.lit(cut)).count() == 62
    assert cut == days[62]
    one_day = spark.createDataFrame([(days[0], "a"), (days[0], "b")], "date date, load_id string")
    c = cutoff_date(one_day, "date", 0.8)
    assert one_day.where(F.col("date") < F.lit(c)).count() == 0
    thirteen = df.limit(13)
    sizes = contiguous_folds(thirteen, ["date", "load_id"], 5).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in sizes] == [3, 3, 3, 2, 2]


def _brute_knn(pdf, target, coords, k):
    fills = {}
    donors = pdf[pdf[target].notna()]
    for _, r in pdf[pdf[target].isna()].iterrows():
        best = []
        for _, d in donors.iterrows():
            if d["id"] == r["id"]:
                continue
            both = [c for c in coords if pd.notna(r[c]) and pd.notna(d[c])]
            if not both:
                continue
            s = sum((r[c] - d[c]) ** 2 for c in both)
            best.append((math.sqrt(len(coords) / len(both) * s), d["id"], d[target]))
        best.sort()
        if best:
            fills[r["id"]] = float(np.mean([b[2] for b in best[:k]]))
    return fills


def test_knn_matches_brute_force_with_ties_and_gaps(spark):
    rng = np.random.default_rng(3)
    n = 400
    pdf = pd.DataFrame(
        {
            "id": [f"r{i:04d}" for i in range(n)],
            "a": rng.integers(0, 20, n).astype(float),
            "b": rng.integers(0, 5, n).astype(float),
            "c": np.round(rng.normal(0, 3, n), 0),
            "w": np.round(rng.normal(10, 2, n), 1),
            "m": np.round(rng.normal(1, 0.1, n), 2),
        }
    )
    # Made-up gaps, including rows missing both target columns and an isolated far-away row.
    pdf.loc[rng.choice(n, 40, replace=False), "w"] = np.nan
    pdf.loc[rng.choice(n, 40, replace=False), "m"] = np.nan
    pdf.loc[[5, 6], ["w", "m"]] = np.nan
    pdf.loc[7, ["a", "b"]] = [500.0, 90.0]
    pdf.loc[7, "w"] = np.nan
    coords = ["a", "b", "c", "w", "m"]
    df = nan_to_null(spark.createDataFrame(pdf))
    got = I.impute_knn(df, "id", ["w", "m"], coords, ("a", "b", "w"), k=5).toPandas().set_index("id")
    for target in ("w", "m"):
        want = _brute_knn(pdf, target, coords, 5)
        for key, v in want.items():
            assert math.isclose(got.loc[key, target], v, rel_tol=1e-12), (target, key)
            assert got.loc[key, f"{target}_filled"]
    observed = pdf.set_index("id")["w"].dropna()
    assert (got.loc[observed.index, "w"] == observed).all()


def test_iterative_fill_stays_in_range(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(0, 1, 300)
    pdf = pd.DataFrame({"id": [str(i) for i in range(300)], "x": x, "y": 2 * x + rng.normal(0, 0.1, 300), "z": rng.normal(0, 1, 300)})
    pdf.loc[:29, "y"] = np.nan
    got = I.impute_iterative(nan_to_null(spark.createDataFrame(pdf)), "id", ["y"], ["x", "z"]).toPandas().set_index("id")
    filled = got[got["y_filled"]]
    assert len(filled) == 30
    lo, hi = pdf["y"].min(), pdf["y"].max()
    assert filled["y"].between(lo, hi).all()
    truth = 2 * pdf.loc[:29, "x"].values
    assert np.corrcoef(filled["y"].values, truth)[0, 1] > 0.95
