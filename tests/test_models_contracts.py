"""Linear solvers against NumPy, and one failing table per contract rule."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from haulcast.operators.encode import encode, fit_vocabulary
from haulcast.plans.features import lookup_coordinates


def _frame(spark, n=500, p=4, seed=1):
    rng = np.random.default_rng(seed)
    X = rng.normal(size=(n, p))
    X[:, 3] = X[:, 0] + X[:, 1]  # an exact combination, as with road and great-circle distance
    t = X @ np.array([1.0, -2.0, 0.5, 0.0]) + 3 + rng.normal(0, 0.1, n)
    pdf = pd.DataFrame(X, columns=[f"x{i}" for i in range(p)])
    pdf["t"] = t
    pdf["fold"] = np.arange(n) % 5
    return spark.createDataFrame(pdf), pdf


def _rules(df):
    return {r.rule: r.violations for r in df.collect()}


def test_unknown_labels_and_cities_fail_naming_them(spark):
    known = spark.createDataFrame([("Dry Van",), ("Reefer",)], "equipment string")
    vocab = fit_vocabulary([known], ["equipment"])
    codes = {r.value: r.code for r in vocab.collect()}
    assert codes == {"Dry Van": 0, "Reefer": 1}
    other = spark.createDataFrame([("Flatbed",)], "equipment string")
    with pytest.raises(Exception, match="Flatbed"):
        encode(other, vocab, ["equipment"]).collect()
    coords = spark.createDataFrame([("pickup", "A", 1.0, 2.0), ("delivery", "B", 3.0, 4.0)], "role string, city string, lat double, lon double")
    lanes = spark.createDataFrame([("A", "Nowhere")], "pickup string, delivery string")
    with pytest.raises(Exception, match="Nowhere"):
        lookup_coordinates(lanes, coords).collect()
