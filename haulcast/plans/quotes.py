"""Reports over the logged predictions of candidate pricing models.

A usable quote is one row per ``quote_id`` with a predicted price and a load
that exists in the current labelled loads.  Hold-out quotes have a NULL
fold; folds 0-4 are out-of-fold predictions from cross-validation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.columns import round_even, weight_bucket
from haulcast.operators.evaluate import metric_aggs, r2, regression_metrics as metrics_by
from haulcast.plans.sql_common import CURRENT_LOADS_CTE, QUOTES_CTE
from haulcast.sources.store import commit_version, table_root
from haulcast.sources.tables import current_loads, distinct_quotes, read_table

TUNED_SPLITS = ["80_20", "70_30"]


def usable_quotes(spark: SparkSession, folder: str, cur: DataFrame | None = None, holdout_only: bool = False) -> DataFrame:
    """Distinct quotes with a price, joined to their current load (``y`` actual, ``p`` predicted)."""
    cur = cur if cur is not None else current_loads(spark, folder, ["date", "equipment", "weight", "posted_rate"])
    priced = F.col("predicted_rate").isNotNull() & ~F.isnan("predicted_rate")
    q = distinct_quotes(spark, folder, (priced & F.col("fold").isNull()) if holdout_only else priced)
    loads = cur.select("load_id", "date", "equipment", "weight", F.col("posted_rate").alias("y"))
    return q.join(loads, "load_id").withColumn("p", F.col("predicted_rate"))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Dollar-scale hold-out error of every model run."""
    runs = read_table(spark, folder, "model_runs").select("run_id", "model", "split")
    hold = usable_quotes(spark, folder, holdout_only=True)
    m = metrics_by(hold, ["run_id"]).drop("mean_residual")
    return runs.join(m, "run_id", "left").select(
        "run_id", "model", "split", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "MAE", "RMSE", "R2", "MAPE"
    )


_USABLE_CTE = (
    f"{CURRENT_LOADS_CTE}, {QUOTES_CTE}, u AS (SELECT q.*, c.posted_rate AS y, q.predicted_rate AS p, c.date, c.equipment, c.weight "
    "FROM q JOIN cur c USING (load_id) WHERE q.predicted_rate IS NOT NULL)"
)
_METRICS = (
    "count(*)::BIGINT AS n, avg(abs(y - p)) AS MAE, sqrt(avg((y - p) * (y - p))) AS RMSE, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS R2, "
    "100 * avg(abs(y - p) / (y + 1e-9)) AS MAPE"
)
REGRESSION_METRICS_SQL = (
    f"WITH {_USABLE_CTE}, m AS (SELECT run_id, {_METRICS} FROM u WHERE fold IS NULL GROUP BY run_id) "
    "SELECT r.run_id, r.model, r.split, coalesce(m.n, 0)::BIGINT AS n, m.MAE, m.RMSE, m.R2, m.MAPE FROM model_runs r LEFT JOIN m USING (run_id)"
)


def leaderboard_of(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_table(spark, folder, "model_runs").where(F.col("split").isin(TUNED_SPLITS))
    quotes = usable_quotes(spark, folder)
    hold = metrics_by(quotes.where(F.col("fold").isNull()), ["run_id"]).drop("mean_residual")
    folds = quotes.where(F.col("fold").isNotNull()).select(
        "run_id", "fold", F.log1p("y").alias("ly"), F.log1p("p").alias("lp")
    )
    per_fold = folds.groupBy("run_id", "fold").agg(
        F.sum(F.pow(F.col("ly") - F.col("lp"), 2)).alias("_sse"), (F.var_pop("ly") * F.count(F.lit(1))).alias("_sst")
    )
    cv = per_fold.select("run_id", r2(F.col("_sse"), F.col("_sst")).alias("fold_r2")).groupBy("run_id").agg(
        F.avg("fold_r2").alias("cv_mean"), F.stddev_pop("fold_r2").alias("cv_std")
    )
    board = (
        runs.join(hold, "run_id", "left")
        .join(cv, "run_id", "left")
        .select(
            "model",
            "split",
            F.col("params").alias("best_params"),
            round_even("cv_mean", 4).alias("cv_r2_mean"),
            round_even("cv_std", 4).alias("cv_r2_std"),
            round_even("MAE", 2).alias("MAE"),
            round_even("RMSE", 2).alias("RMSE"),
            round_even("R2", 4).alias("R2"),
            round_even("MAPE", 2).alias("MAPE"),
            F.col("family").alias("group"),
            "run_id",
        )
    )
    # A ranking over the run table (one row per tuned run), not over quotes.
    w = Window.orderBy(F.desc_nulls_last("R2"), "model", "split")
    return board.withColumn("rank", F.row_number().over(w).cast("int")).withColumn("is_best", F.col("rank") == 1)


def model_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Every tuned run ranked by hold-out R2 in dollars, with its fold R2 on the log scale; also written as ``leaderboard``."""
    return spark.read.parquet(commit_version(leaderboard_of(spark, folder).drop("run_id"), table_root(spark, "leaderboard")))


_BOARD_CTES = (
    f"{_USABLE_CTE}, h AS (SELECT run_id, {_METRICS} FROM u WHERE fold IS NULL GROUP BY run_id), "
    "f AS (SELECT run_id, fold, CASE WHEN var_pop(ln(1 + y)) > 0 THEN 1 - sum(pow(ln(1 + y) - ln(1 + p), 2)) / (var_pop(ln(1 + y)) * count(*)) END AS r2 "
    "FROM u WHERE fold IS NOT NULL GROUP BY run_id, fold), cv AS (SELECT run_id, avg(r2) AS m, stddev_pop(r2) AS s FROM f GROUP BY run_id), "
    "b AS (SELECT r.model, r.split, r.params AS best_params, round_even(cv.m, 4) AS cv_r2_mean, round_even(cv.s, 4) AS cv_r2_std, "
    "round_even(h.MAE, 2) AS MAE, round_even(h.RMSE, 2) AS RMSE, round_even(h.R2, 4) AS R2, round_even(h.MAPE, 2) AS MAPE, r.family AS \"group\", r.run_id "
    "FROM model_runs r LEFT JOIN h USING (run_id) LEFT JOIN cv USING (run_id) WHERE r.split IN ('80_20', '70_30')), "
    "lb AS (SELECT *, (row_number() OVER (ORDER BY R2 DESC NULLS LAST, model, split))::INTEGER AS rank FROM b)"
)
MODEL_LEADERBOARD_SQL = (
    f"WITH {_BOARD_CTES} SELECT model, split, best_params, cv_r2_mean, cv_r2_std, MAE, RMSE, R2, MAPE, \"group\", rank, rank = 1 AS is_best FROM lb"
)


def holdout_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Actual, prediction and residual of each hold-out quote of the leaderboard's best run."""
    best = leaderboard_of(spark, folder).where(F.col("rank") == 1).select("run_id")
    hold = usable_quotes(spark, folder, holdout_only=True)
    return hold.join(F.broadcast(best), "run_id").select(
        "quote_id", "load_id", "date", F.col("y").alias("posted_rate"), "predicted_rate", (F.col("y") - F.col("p")).alias("residual")
    )


def cv_spread(spark: SparkSession, folder: str, split: str = "70_30") -> DataFrame:
    """Mean and spread of fold R2 per model at one split, best first."""
    board = leaderboard_of(spark, folder).where(F.col("split") == split)
    w = Window.orderBy(F.desc_nulls_last("cv_r2_mean"), "model")
    return board.select("model", "cv_r2_mean", "cv_r2_std", F.row_number().over(w).cast("int").alias("rank"))


def top_models_normalized(spark: SparkSession, folder: str, split: str = "70_30", k: int = 5) -> DataFrame:
    """The best runs of one split by hold-out R2, with error scores normalised by the worst run of both splits."""
    board = leaderboard_of(spark, folder)
    worst = board.agg(F.max("RMSE").alias("_mr"), F.max("MAE").alias("_mm")).first()
    w = Window.orderBy(F.desc_nulls_last("R2"), "model")
    top = board.where(F.col("split") == split).withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return top.select(
        "model",
        "rank",
        "R2",
        "cv_r2_mean",
        (F.lit(1.0) - F.col("RMSE") / F.lit(worst["_mr"]).cast("double")).alias("rmse_score"),
        (F.lit(1.0) - F.col("MAE") / F.lit(worst["_mm"]).cast("double")).alias("mae_score"),
    )


def training_fit(spark: SparkSession, folder: str) -> DataFrame:
    """In-sample error of the run fitted on all labelled loads."""
    runs = read_table(spark, folder, "model_runs").where(F.col("split") == "full").select("run_id")
    q = usable_quotes(spark, folder)
    agg = q.groupBy("run_id").agg(*metric_aggs())
    return runs.join(agg, "run_id", "left").select(
        "run_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "MAE", r2(F.col("_sse"), F.col("_sst")).alias("R2")
    )


TRAINING_FIT_SQL = (
    f"WITH {_USABLE_CTE}, m AS (SELECT run_id, count(*) AS n, avg(abs(y - p)) AS MAE, "
    "CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) * (y - p)) / (var_pop(y) * count(*)) END AS R2 FROM u GROUP BY run_id) "
    "SELECT r.run_id, coalesce(m.n, 0)::BIGINT AS n, m.MAE, m.R2 FROM model_runs r LEFT JOIN m USING (run_id) WHERE r.split = 'full'"
)


def prediction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Range, mean and population std of each run's hold-out predictions."""
    runs = read_table(spark, folder, "model_runs").select("run_id")
    q = distinct_quotes(spark, folder, F.col("fold").isNull() & F.col("predicted_rate").isNotNull() & ~F.isnan("predicted_rate"))
    agg = q.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("predicted_rate").alias("min_pred"),
        F.max("predicted_rate").alias("max_pred"),
        F.avg("predicted_rate").alias("mean_pred"),
        F.stddev_pop("predicted_rate").alias("std_pred"),
    )
    return runs.join(agg, "run_id", "left").select(
        "run_id", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "min_pred", "max_pred", "mean_pred", "std_pred"
    )


PREDICTION_SUMMARY_SQL = (
    f"WITH {QUOTES_CTE}, m AS (SELECT run_id, count(*) AS n, min(predicted_rate) AS min_pred, max(predicted_rate) AS max_pred, "
    "avg(predicted_rate) AS mean_pred, stddev_pop(predicted_rate) AS std_pred FROM q WHERE fold IS NULL AND predicted_rate IS NOT NULL GROUP BY run_id) "
    "SELECT r.run_id, coalesce(m.n, 0)::BIGINT AS n, min_pred, max_pred, mean_pred, std_pred FROM model_runs r LEFT JOIN m USING (run_id)"
)

PIVOT_METRICS = ["MAE", "RMSE", "R2", "MAPE", "cv_r2_mean", "cv_r2_std"]


def metric_pivot(spark: SparkSession, folder: str, metric: str = "R2") -> DataFrame:
    """Model by split grid of one leaderboard metric; a split without a row gives 0."""
    if metric not in PIVOT_METRICS:
        raise ValueError(f"metric must be one of {PIVOT_METRICS}")
    board = leaderboard_of(spark, folder)
    cols = []
    for s in TUNED_SPLITS:
        present = F.max(F.when(F.col("split") == s, 1))
        value = F.first(F.when(F.col("split") == s, F.col(metric)), ignorenulls=True)
        cols.append(F.when(present.isNull(), F.lit(0.0)).otherwise(value).alias(f"value_{s}"))
    return board.groupBy("model").agg(*cols)


METRIC_PIVOT_SQL = (
    f"WITH {_BOARD_CTES} SELECT model, CASE WHEN count(*) FILTER (WHERE split = '80_20') = 0 THEN 0.0 "
    "ELSE max(R2) FILTER (WHERE split = '80_20') END AS value_80_20, "
    "CASE WHEN count(*) FILTER (WHERE split = '70_30') = 0 THEN 0.0 ELSE max(R2) FILTER (WHERE split = '70_30') END AS value_70_30 "
    "FROM lb GROUP BY model"
)


def error_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of each run per equipment type and per weight band."""
    hold = usable_quotes(spark, folder, holdout_only=True)
    long = hold.select(
        "run_id",
        "y",
        "p",
        F.explode(
            F.array(
                F.struct(F.lit("equipment").alias("grouping"), F.col("equipment").alias("group")),
                F.struct(F.lit("weight_bucket").alias("grouping"), weight_bucket("weight").alias("group")),
            )
        ).alias("g"),
    ).select("run_id", "y", "p", "g.grouping", "g.group")
    return metrics_by(long, ["run_id", "grouping", "group"]).select("run_id", "grouping", "group", "n", "MAE", "MAPE", "mean_residual")


ERROR_BY_SEGMENT_SQL = (
    f"WITH {_USABLE_CTE}, h AS (SELECT *, CASE WHEN weight IS NULL THEN NULL WHEN weight <= 10000 THEN 'lt10k' WHEN weight <= 20000 THEN '10_20k' "
    "WHEN weight <= 30000 THEN '20_30k' WHEN weight <= 40000 THEN '30_40k' ELSE 'gt40k' END AS wb FROM u WHERE fold IS NULL), "
    "g AS (SELECT run_id, 'equipment' AS grouping, equipment AS \"group\", y, p FROM h UNION ALL SELECT run_id, 'weight_bucket', wb, y, p FROM h) "
    "SELECT run_id, grouping, \"group\", count(*)::BIGINT AS n, avg(abs(y - p)) AS MAE, 100 * avg(abs(y - p) / (y + 1e-9)) AS MAPE, "
    "avg(y - p) AS mean_residual FROM g GROUP BY run_id, grouping, \"group\""
)


def holdout_error_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out error of each tuned run per month of the load date."""
    runs = read_table(spark, folder, "model_runs").where(F.col("split").isin(TUNED_SPLITS)).select("run_id")
    hold = usable_quotes(spark, folder, holdout_only=True).join(F.broadcast(runs), "run_id")
    return metrics_by(hold.withColumn("month", F.month("date").cast("int")), ["run_id", "month"]).select(
        "run_id", "month", "n", "MAE", "RMSE", "MAPE"
    )


HOLDOUT_ERROR_BY_MONTH_SQL = (
    f"WITH {_USABLE_CTE} SELECT run_id, month(date)::INTEGER AS month, count(*)::BIGINT AS n, avg(abs(y - p)) AS MAE, "
    "sqrt(avg((y - p) * (y - p))) AS RMSE, 100 * avg(abs(y - p) / (y + 1e-9)) AS MAPE FROM u "
    "WHERE fold IS NULL AND run_id IN (SELECT run_id FROM model_runs WHERE split IN ('80_20', '70_30')) GROUP BY 1, 2"
)

HOLDOUT_RESIDUALS_SQL = (
    f"WITH {_BOARD_CTES} SELECT quote_id, load_id, date, y AS posted_rate, predicted_rate, y - predicted_rate AS residual "
    "FROM u WHERE fold IS NULL AND run_id = (SELECT run_id FROM lb WHERE rank = 1)"
)

CV_SPREAD_SQL = (
    f"WITH {_BOARD_CTES} SELECT model, cv_r2_mean, cv_r2_std, "
    "(row_number() OVER (ORDER BY cv_r2_mean DESC NULLS LAST, model))::INTEGER AS rank FROM lb WHERE split = '70_30'"
)

TOP_MODELS_NORMALIZED_SQL = (
    f"WITH {_BOARD_CTES}, mx AS (SELECT max(RMSE) AS mr, max(MAE) AS mm FROM lb), "
    "t AS (SELECT *, row_number() OVER (ORDER BY R2 DESC NULLS LAST, model) AS rk FROM lb WHERE split = '70_30') "
    "SELECT model, rk::INTEGER AS rank, R2, cv_r2_mean, 1 - RMSE / mr AS rmse_score, 1 - MAE / mm AS mae_score FROM t, mx WHERE rk <= 5"
)


def quote_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: logged quotes, resends, missing prices, quotes for unknown loads, hold-out and fold counts.

    A feed-quality view of the quote log: every stored quote row is counted.
    """
    runs = read_table(spark, folder, "model_runs").select("run_id", "model", "split")
    raw = read_table(spark, folder, "rate_quotes")
    known = current_loads(spark, folder, []).select("load_id", F.lit(True).alias("_known"))
    q = raw.join(known, "load_id", "left")
    agg = q.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("quote_id").alias("n_quotes"),
        F.count_if(F.col("predicted_rate").isNull() | F.isnan("predicted_rate")).alias("n_missing_price"),
        F.count_if(F.col("_known").isNull()).alias("n_unknown_load"),
        F.count_if(F.col("fold").isNull()).alias("n_holdout_rows"),
        F.count_if(F.col("fold").isNotNull()).alias("n_fold_rows"),
    )
    return runs.join(agg, "run_id", "left").select(
        "run_id",
        "model",
        "split",
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
            for c in ["n_rows", "n_quotes", "n_missing_price", "n_unknown_load", "n_holdout_rows", "n_fold_rows"]
        ],
    )


QUOTE_COVERAGE_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, a AS (SELECT run_id, count(*) AS n_rows, count(DISTINCT quote_id) AS n_quotes, "
    "count(*) FILTER (WHERE predicted_rate IS NULL OR isnan(predicted_rate)) AS n_missing_price, "
    "count(*) FILTER (WHERE load_id NOT IN (SELECT load_id FROM cur)) AS n_unknown_load, "
    "count(*) FILTER (WHERE fold IS NULL) AS n_holdout_rows, count(*) FILTER (WHERE fold IS NOT NULL) AS n_fold_rows "
    "FROM rate_quotes GROUP BY run_id) SELECT r.run_id, r.model, r.split, "
    + ", ".join(
        f"coalesce(a.{c}, 0)::BIGINT AS {c}"
        for c in ["n_rows", "n_quotes", "n_missing_price", "n_unknown_load", "n_holdout_rows", "n_fold_rows"]
    )
    + " FROM model_runs r LEFT JOIN a USING (run_id)"
)
