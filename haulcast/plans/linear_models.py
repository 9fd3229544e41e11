"""Linear pricing models on the log price: ridge, lasso and elastic net.

Features are the 24 model features of the engineered table, NULLs filled
with training medians and standardised by training mean and population std.
Fits and cross-validation run from aggregated moments (see
:mod:`haulcast.operators.linear`).
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.columns import from_log
from haulcast.operators import linear as L
from haulcast.operators.encode import encode
from haulcast.operators.evaluate import regression_metrics
from haulcast.operators.impute import apply_fills, median_fills
from haulcast.operators.ordering import checkpointed
from haulcast.operators.split import SPLITS, contiguous_folds
from haulcast.plans.features import (
    GAP_COLUMNS,
    LABEL_COLUMNS,
    MODEL_FEATURES,
    apply_standardizer,
    engineer,
    saved_feature_table,
    fill_feature_medians,
    fit_standardizer,
    label_vocabulary_of,
    training_side,
)
from haulcast.sources.tables import current_loads, distinct_scoring_loads

# Penalty grids searched for each linear family.
RIDGE_ALPHAS = [0.01, 0.1, 1, 10, 100, 500, 1000]
LASSO_ALPHAS = [0.0001, 0.001, 0.01, 0.1, 1, 10]
ENET_ALPHAS = [0.001, 0.01, 0.1, 1, 10]
ENET_RATIOS = [0.1, 0.3, 0.5, 0.7, 0.9]


@dataclass
class Prepared:
    cutoff: object
    train: DataFrame
    holdout: DataFrame
    state: dict


def prepare(rows: DataFrame, split: str = "80_20") -> Prepared:
    """Split by time, fill NULL features with training medians, standardise, add the log target ``t``."""
    cut, train, hold = training_side(rows, split)
    train, (hold,), _ = fill_feature_medians(train, [hold], MODEL_FEATURES)
    state = {r["feature"]: (r["center"], r["scale"]) for r in fit_standardizer(train, MODEL_FEATURES).collect()}
    state = {k: (v[0] if v[0] is not None else 0.0, v[1] if v[1] is not None else 1.0) for k, v in state.items()}
    t = F.log1p("posted_rate").alias("t")
    keep = ["load_id", "date", "posted_rate"]
    tr = apply_standardizer(train, state).select(*keep, *MODEL_FEATURES, t)
    ho = apply_standardizer(hold, state).select(*keep, *MODEL_FEATURES, t)
    return Prepared(cut, tr, ho, state)


def feature_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The engineered table, written once for all jobs that read the same loads."""
    return saved_feature_table(spark, folder)


def _coefficients(spark: SparkSession, b: float, w: np.ndarray) -> DataFrame:
    rows = [(f, float(x)) for f, x in zip(MODEL_FEATURES, w)] + [("intercept", float(b))]
    return spark.createDataFrame(rows, "feature string, coefficient double")


def ridge_fit(spark: SparkSession, folder: str, alpha: float = 10.0) -> DataFrame:
    """Ridge coefficients of the log price on the standardised features of the 80/20 training side."""
    prep = prepare(feature_rows(spark, folder), "80_20")
    m = L.gram_moments(prep.train, MODEL_FEATURES, "t")[None]
    b, w = L.ridge(m, alpha)
    return _coefficients(spark, b, w)


def enet_penalties(alpha: float, l1_ratio: float) -> tuple[float, float]:
    return alpha * l1_ratio, alpha * (1.0 - l1_ratio)


def elastic_net_fit(spark: SparkSession, folder: str, alpha: float = 0.001, l1_ratio: float = 0.5) -> DataFrame:
    """Elastic-net coefficients of the log price on the standardised 80/20 training side."""
    prep = prepare(feature_rows(spark, folder), "80_20")
    m = L.gram_moments(prep.train, MODEL_FEATURES, "t")[None]
    b, w = L.elastic_net(m, *enet_penalties(alpha, l1_ratio))
    return _coefficients(spark, b, w)


def lasso_fit(spark: SparkSession, folder: str, alpha: float = 0.0001) -> DataFrame:
    """Lasso fit on the 80/20 training side; log and dollar predictions for each hold-out load."""
    prep = prepare(feature_rows(spark, folder), "80_20")
    m = L.gram_moments(prep.train, MODEL_FEATURES, "t")[None]
    b, w = L.elastic_net(m, alpha, 0.0)
    pred = L.predict_expr(MODEL_FEATURES, b, w)
    return prep.holdout.select("load_id", pred.alias("predicted_log"), from_log(pred, 0.0).alias("predicted_rate"))


def ridge_holdout_metrics(spark: SparkSession, folder: str, alpha: float = 10.0) -> DataFrame:
    """End-to-end slice: time split, training-median gap fill, features, scaling, ridge, hold-out error."""
    cur = checkpointed(current_loads(spark, folder))
    vocab = checkpointed(label_vocabulary_of(cur, distinct_scoring_loads(spark, folder)))
    cut, train, hold = training_side(cur, "80_20")
    meds = median_fills(train, GAP_COLUMNS)
    rows = [checkpointed(encode(engineer(apply_fills(x, meds)), vocab, LABEL_COLUMNS)) for x in (train, hold)]
    train_f, (hold_f,), _ = fill_feature_medians(rows[0], [rows[1]], MODEL_FEATURES)
    state = {r["feature"]: (r["center"], r["scale"]) for r in fit_standardizer(train_f, MODEL_FEATURES).collect()}
    tr = apply_standardizer(train_f, state).withColumn("t", F.log1p("posted_rate"))
    ho = apply_standardizer(hold_f, state)
    m = L.gram_moments(tr, MODEL_FEATURES, "t")[None]
    b, w = L.ridge(m, alpha)
    scored = ho.select(F.col("posted_rate").alias("y"), from_log(L.predict_expr(MODEL_FEATURES, b, w), 0.0).alias("p"))
    metrics = regression_metrics(scored.withColumn("_g", F.lit(1)), ["_g"])
    return metrics.select(
        F.lit(int(m.n)).cast("long").alias("n_train"), F.col("n").alias("n_holdout"), "MAE", "RMSE", "R2", "MAPE"
    )


def _fold_moments(prep: Prepared) -> dict:
    folded = contiguous_folds(prep.train, ["date", "load_id"], 5)
    return L.gram_moments(folded, MODEL_FEATURES, "t", by="fold")


def summarise(scores):
    """Mean RMSE, mean R2 and spread of R2 of fold scores (fold, RMSE, R2)."""
    rmse = [s[1] for s in scores]
    r2 = np.array([s[2] for s in scores], dtype=float)
    return float(np.mean(rmse)), float(np.nanmean(r2)), float(np.nanstd(r2))


def ridge_cv_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold scores of each ridge penalty on the training side of both splits; the lowest mean RMSE is chosen."""
    rows = feature_rows(spark, folder)
    out = []
    for split in SPLITS:
        folds = _fold_moments(prepare(rows, split))
        scored = []
        for alpha in RIDGE_ALPHAS:
            mean_rmse, r2m, r2s = summarise(L.fold_scores(folds, lambda m, a=alpha: L.ridge(m, a)))
            scored.append((split, float(alpha), mean_rmse, r2m, r2s))
        best = min(range(len(scored)), key=lambda i: (scored[i][2], i))
        out += [s + (i == best,) for i, s in enumerate(scored)]
    return spark.createDataFrame(out, "split string, alpha double, mean_rmse double, cv_r2_mean double, cv_r2_std double, chosen boolean")


def _candidates(family: str):
    if family == "Ridge":
        return [({"alpha": a}, lambda m, a=a: L.ridge(m, a)) for a in RIDGE_ALPHAS]
    if family == "Lasso":
        return [({"alpha": a}, lambda m, a=a: L.elastic_net(m, a, 0.0, tol=1e-10)) for a in LASSO_ALPHAS]
    if family != "ElasticNet":
        raise ValueError(f"no grid for {family!r}; there are grids for Ridge, Lasso and ElasticNet")
    return [
        ({"alpha": a, "l1_ratio": r}, lambda m, a=a, r=r: L.elastic_net(m, *enet_penalties(a, r), tol=1e-10))
        for a in ENET_ALPHAS
        for r in ENET_RATIOS
    ]


def tune_linear_models(spark: SparkSession, folder: str) -> DataFrame:
    """Grid-search ridge, lasso and elastic net on both splits with five folds; hold-out metrics per model.

    Candidates are ranked by mean fold RMSE on the log scale (earlier wins
    ties), the winner is refitted on the whole training side and scored in
    dollars on the hold-out (predictions floored at 0).
    """
    rows = feature_rows(spark, folder)
    results = []
    for split in SPLITS:
        prep = prepare(rows, split)
        folds = _fold_moments(prep)
        total = None
        for m in folds.values():
            total = m if total is None else total + m
        for family in ("Ridge", "Lasso", "ElasticNet"):
            cands = _candidates(family)
            summaries = [summarise(L.fold_scores(folds, fit)) for _, fit in cands]
            best = min(range(len(cands)), key=lambda i: (summaries[i][0], i))
            params, fit = cands[best]
            b, w = fit(total)
            scored = prep.holdout.select(F.col("posted_rate").alias("y"), from_log(L.predict_expr(MODEL_FEATURES, b, w), 0.0).alias("p"))
            met = regression_metrics(scored.withColumn("_g", F.lit(1)), ["_g"]).first()
            results.append(
                (
                    family,
                    split,
                    json.dumps(params, sort_keys=True),
                    summaries[best][1],
                    summaries[best][2],
                    met["MAE"],
                    met["RMSE"],
                    met["R2"],
                    met["MAPE"],
                    "Linear",
                )
            )
    return spark.createDataFrame(
        results,
        "model string, split string, best_params string, cv_r2_mean double, cv_r2_std double, MAE double, RMSE double, R2 double, MAPE double, group string",
    )


def search_linear(prep: Prepared, family: str) -> tuple[list[dict], list[tuple], int, DataFrame]:
    """Score every candidate of a linear family and refit the best.

    Returns the candidates' parameters, their mean fold RMSE, mean and spread
    of R2, the place of the best, and the hold-out with ``predicted_log``.
    """
    candidates = _candidates(family)
    folds = _fold_moments(prep)
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    summaries = [summarise(L.fold_scores(folds, fit)) for _, fit in candidates]
    best = min(range(len(candidates)), key=lambda i: (summaries[i][0], i))
    b, w = candidates[best][1](total)
    return [p for p, _ in candidates], summaries, best, prep.holdout.withColumn("predicted_log", L.predict_expr(MODEL_FEATURES, b, w))
