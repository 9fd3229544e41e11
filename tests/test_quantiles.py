import numpy as np
import pandas as pd

from haulcast.operators.quantiles import exact_quantiles


def test_small_matches_numpy(spark):
    vals = [1, 2, 2, 3, 3, 7, 20, 45]
    df = spark.createDataFrame(pd.DataFrame({"g": ["a"] * len(vals), "x": [float(v) for v in vals]}))
    row = exact_quantiles(df, ["g"], "x", [0.25, 0.5, 0.75], ["q1", "q2", "q3"]).first()
    assert row.n == 8
    assert row.q1 == np.quantile(vals, 0.25) == 2.0
    assert row.q3 == np.quantile(vals, 0.75) == 10.25


def test_bracket_path_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 20000
    # one hot group holding most rows, with heavy ties, plus small groups and NaN/NULL
    g = np.where(rng.random(n) < 0.6, "hot", rng.choice(["b", "c", "d"], n))
    x = np.round(rng.normal(100, 30, n), 1)
    x[:500] = 42.0
    pdf = pd.DataFrame({"g": g, "x": x})
    pdf.loc[5, "x"] = np.nan
    df = spark.createDataFrame(pdf)
    probs = [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "x", probs, accuracy=200).collect()}
    for key, sub in pdf.dropna().groupby("g"):
        want = np.quantile(sub.x.values, probs)
        r = got[key]
        assert r.n == len(sub)
        assert [r[f"q{i}"] for i in range(len(probs))] == list(want)


def test_no_keys(spark):
    df = spark.createDataFrame(pd.DataFrame({"x": [5.0, 1.0, 3.0, None]}))
    r = exact_quantiles(df, [], "x", [0.5], ["med"]).first()
    assert r.med == 3.0 and r.n == 3
