"""Profiling jobs over the labelled load feed.

Each job reads the tables under ``folder`` and returns a small DataFrame.
Where a DuckDB statement can state the result, it sits beside the job as a
``*_SQL`` constant and the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.functions.columns import week_start
from haulcast.operators import profile as P
from haulcast.operators.quantiles import exact_quantiles
from haulcast.plans.sql_common import CURRENT_LOADS_CTE, NUMERIC, SCORING_LOADS_CTE
from haulcast.sources.tables import (
    LOADS_SCHEMA,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    current_loads,
    distinct_scoring_loads,
    read_table,
    table_path,
    simple_type,
)


def schema_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Position and type of each stored column, with raw row count and distinct loads."""
    raw = spark.read.parquet(table_path(folder, "loads"))
    counts = raw.agg(F.count(F.lit(1)).alias("n_rows"), F.count_distinct("load_id").alias("n_loads"))
    fields = raw.schema.fields
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(i + 1).alias("position"),
                        F.lit(f.name).alias("column_name"),
                        F.lit(simple_type(f.dataType)).alias("data_type"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("c"),
        "n_rows",
        "n_loads",
    ).select(
        F.col("c.position").cast("int").alias("position"),
        "c.column_name",
        "c.data_type",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_loads").cast("long").alias("n_loads"),
        F.lit(len(fields)).cast("int").alias("n_columns"),
    )


SCHEMA_OVERVIEW_SQL = (
    "WITH c AS (SELECT count(*)::BIGINT AS n_rows, count(DISTINCT load_id)::BIGINT AS n_loads FROM loads), "
    "cols(position, column_name, data_type) AS (VALUES "
    + ", ".join(
        f"({i + 1}, '{f.name}', '{simple_type(f.dataType)}')" for i, f in enumerate(LOADS_SCHEMA.fields)
    )
    + f") SELECT position::INTEGER AS position, column_name, data_type, n_rows, n_loads, {len(LOADS_SCHEMA.fields)}::INTEGER AS n_columns FROM cols, c"
)


def missing_summary(spark: SparkSession, folder: str, only_gaps: bool = False) -> DataFrame:
    """Missing cells per column of current loads, most missing first."""
    return P.missing_summary(current_loads(spark, folder), only_gaps)


_MISSING_PARTS = " UNION ALL ".join(
    f"SELECT '{f.name}' AS column_name, count(*) FILTER (WHERE {f.name} IS NULL)::BIGINT AS missing_count, "
    f"count(*)::BIGINT AS n, '{simple_type(f.dataType)}' AS data_type FROM cur"
    for f in LOADS_SCHEMA.fields
)
MISSING_SUMMARY_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, m AS ({_MISSING_PARTS}) "
    "SELECT column_name, missing_count, round_even(100.0 * missing_count / n, 2)::DOUBLE AS missing_pct, "
    "(n - missing_count)::BIGINT AS present_count, data_type, "
    "(row_number() OVER (ORDER BY missing_count DESC, column_name))::INTEGER AS rank FROM m"
)


def numeric_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, quartiles, extremes, adjusted skewness and kurtosis of the nine numeric columns."""
    return P.numeric_profile(current_loads(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


_NUM_PROFILE_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c}) AS mean, stddev_samp({c}) AS std, "
    f"min({c}) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, max({c}) AS max, "
    f"CASE WHEN count({c}) < 3 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0.0 ELSE skewness({c}) END AS skewness, "
    f"CASE WHEN count({c}) < 4 THEN NULL WHEN stddev_pop({c}) = 0 THEN 0.0 ELSE kurtosis({c}) END AS kurtosis FROM cur"
    for c in NUMERIC
)
NUMERIC_PROFILE_SQL = f"WITH {CURRENT_LOADS_CTE} {_NUM_PROFILE_PARTS}"


def categorical_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count, distinct values and the most frequent value of pickup, delivery and equipment."""
    return P.categorical_profile(current_loads(spark, folder, TEXT_COLUMNS), TEXT_COLUMNS)


_CAT_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS cnt FROM cur WHERE {c} IS NOT NULL GROUP BY {c}"
    for c in TEXT_COLUMNS
)
CATEGORICAL_PROFILE_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, vc AS ({_CAT_PARTS}) "
    "SELECT column_name, sum(cnt)::BIGINT AS count, count(*)::BIGINT AS n_distinct, "
    "arg_min(value, (-cnt, value)) AS top, max(cnt)::BIGINT AS freq FROM vc GROUP BY column_name"
)


def top_values(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The twenty most frequent values of each text column."""
    return P.top_values(current_loads(spark, folder, TEXT_COLUMNS), TEXT_COLUMNS, k)


TOP_VALUES_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, vc AS ({_CAT_PARTS}), r AS (SELECT column_name, value, cnt, "
    "row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value) AS rk FROM vc) "
    "SELECT column_name, rk::INTEGER AS rank, value, cnt::BIGINT AS count FROM r WHERE rk <= 20"
)


def iqr_outliers(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Values outside the interquartile fences of each numeric column."""
    return P.iqr_outliers(current_loads(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS, k)


_IQR_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, v.q1, v.q3, v.q3 - v.q1 AS iqr, v.q1 - 1.5 * (v.q3 - v.q1) AS lower, "
    f"v.q3 + 1.5 * (v.q3 - v.q1) AS upper, "
    f"(SELECT count(*) FROM cur WHERE {c} < v.q1 - 1.5 * (v.q3 - v.q1) OR {c} > v.q3 + 1.5 * (v.q3 - v.q1))::BIGINT AS n_outliers, "
    f"100.0 * (SELECT count(*) FROM cur WHERE {c} < v.q1 - 1.5 * (v.q3 - v.q1) OR {c} > v.q3 + 1.5 * (v.q3 - v.q1)) "
    f"/ nullif((SELECT count({c}) FROM cur), 0) AS pct_outliers "
    f"FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM cur) v"
    for c in NUMERIC
)
IQR_OUTLIERS_SQL = f"WITH {CURRENT_LOADS_CTE} {_IQR_PARTS}"


def zscore_outliers(spark: SparkSession, folder: str, z: float = 3.0) -> DataFrame:
    """Values more than three population standard deviations from the mean."""
    return P.zscore_outliers(current_loads(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS, z)


_Z_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, s.m AS mean, s.sd AS std_pop, "
    f"(SELECT count(*) FROM cur WHERE s.sd > 0 AND abs({c} - s.m) / s.sd > 3)::BIGINT AS n_outliers, "
    f"100.0 * (SELECT count(*) FROM cur WHERE s.sd > 0 AND abs({c} - s.m) / s.sd > 3) / nullif(s.n, 0) AS pct_outliers "
    f"FROM (SELECT avg({c}) AS m, stddev_pop({c}) AS sd, count({c}) AS n FROM cur) s"
    for c in NUMERIC
)
ZSCORE_OUTLIERS_SQL = f"WITH {CURRENT_LOADS_CTE} {_Z_PARTS}"


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of numeric columns."""
    return P.correlation_matrix(current_loads(spark, folder, NUMERIC_COLUMNS), NUMERIC_COLUMNS)


_CORR_PARTS = " UNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL)::BIGINT AS n_pairs, "
    + (
        f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
        f"AND var_pop({a}) FILTER (WHERE {b} IS NOT NULL) > 0 THEN 1.0 END AS corr FROM cur"
        if a == b
        else f"CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2 "
        f"AND regr_sxx({b}, {a}) > 0 AND regr_syy({b}, {a}) > 0 "
        f"THEN regr_sxy({b}, {a}) / sqrt(regr_sxx({b}, {a}) * regr_syy({b}, {a})) END AS corr FROM cur"
    )
    for a in NUMERIC
    for b in NUMERIC
)
CORRELATION_MATRIX_SQL = f"WITH {CURRENT_LOADS_CTE} {_CORR_PARTS}"


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric columns ranked by correlation with the posted rate."""
    cols = [c for c in NUMERIC_COLUMNS if c != "posted_rate"]
    return P.target_correlation(current_loads(spark, folder, NUMERIC_COLUMNS), cols, "posted_rate")


_TC_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CASE WHEN count(*) FILTER (WHERE {c} IS NOT NULL AND posted_rate IS NOT NULL) >= 2 "
    f"AND regr_sxx(posted_rate, {c}) > 0 AND regr_syy(posted_rate, {c}) > 0 "
    f"THEN regr_sxy(posted_rate, {c}) / sqrt(regr_sxx(posted_rate, {c}) * regr_syy(posted_rate, {c})) END AS corr FROM cur"
    for c in NUMERIC
    if c != "posted_rate"
)
TARGET_CORRELATION_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, t AS ({_TC_PARTS}) SELECT column_name, corr, "
    "(row_number() OVER (ORDER BY corr DESC NULLS LAST, column_name))::INTEGER AS rank FROM t"
)


def target_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Adjusted skewness of the posted rate before and after log1p."""
    cur = current_loads(spark, folder, ["posted_rate"]).select(F.col("posted_rate").alias("y")).where(F.col("y").isNotNull())
    lg = F.log1p("y")
    one = cur.agg(
        F.count(F.lit(1)).alias("n"),
        F.skewness("y").alias("g_raw"),
        F.stddev_pop("y").alias("s_raw"),
        F.skewness(lg).alias("g_log"),
        F.stddev_pop(lg).alias("s_log"),
    )
    return one.select(
        F.col("n").cast("long").alias("n"),
        P.adjusted_skewness(F.col("n"), F.col("g_raw"), F.col("s_raw")).alias("skew_raw"),
        P.adjusted_skewness(F.col("n"), F.col("g_log"), F.col("s_log")).alias("skew_log"),
    )


TARGET_SKEW_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT count(posted_rate)::BIGINT AS n, "
    "CASE WHEN count(posted_rate) < 3 THEN NULL WHEN stddev_pop(posted_rate) = 0 THEN 0.0 ELSE skewness(posted_rate) END AS skew_raw, "
    "CASE WHEN count(posted_rate) < 3 THEN NULL WHEN stddev_pop(ln(1 + posted_rate)) = 0 THEN 0.0 ELSE skewness(ln(1 + posted_rate)) END AS skew_log "
    "FROM cur"
)


def rate_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Mean posted rate and load count per calendar month."""
    cur = current_loads(spark, folder, ["date", "posted_rate"])
    return (
        cur.groupBy(F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("n_loads"), F.avg("posted_rate").alias("mean_rate"))
        .select(F.col("month").cast("int"), F.col("n_loads").cast("long"), "mean_rate")
    )


RATE_BY_MONTH_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT month(date)::INTEGER AS month, count(*)::BIGINT AS n_loads, "
    "avg(posted_rate) AS mean_rate FROM cur GROUP BY 1"
)


def rate_by_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Mean posted rate and load count per weekday, Monday = 0."""
    cur = current_loads(spark, folder, ["date", "posted_rate"])
    return (
        cur.groupBy(F.weekday("date").alias("dayofweek"))
        .agg(F.count(F.lit(1)).alias("n_loads"), F.avg("posted_rate").alias("mean_rate"))
        .select(F.col("dayofweek").cast("int"), F.col("n_loads").cast("long"), "mean_rate")
    )


RATE_BY_WEEKDAY_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT (isodow(date) - 1)::INTEGER AS dayofweek, count(*)::BIGINT AS n_loads, "
    "avg(posted_rate) AS mean_rate FROM cur GROUP BY 1"
)


def distinct_cities(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted distinct pickup and delivery names with their position and load counts."""
    vc = P.value_counts(current_loads(spark, folder, ["pickup", "delivery"]), ["pickup", "delivery"])
    # Windows run per column over its (small) vocabulary, not over load rows.
    w = Window.partitionBy("column_name").orderBy("value")
    return vc.select(
        "column_name",
        "value",
        F.row_number().over(w).cast("int").alias("position"),
        F.count(F.lit(1)).over(Window.partitionBy("column_name")).cast("int").alias("n_distinct"),
        F.col("count").cast("long").alias("n_loads"),
    )


DISTINCT_CITIES_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, vc AS (SELECT 'pickup' AS column_name, pickup AS value, count(*) AS n FROM cur GROUP BY 2 "
    "UNION ALL SELECT 'delivery', delivery, count(*) FROM cur GROUP BY 2) "
    "SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value))::INTEGER AS position, "
    "(count(*) OVER (PARTITION BY column_name))::INTEGER AS n_distinct, n::BIGINT AS n_loads FROM vc"
)


def _gap(c: str):
    return F.col(c).isNull() | F.isnan(c)


def load_quality_rules(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """Violation count per data-quality rule over the raw feed, every stored row counted."""
    raw = read_table(spark, folder, "loads")
    doubles = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "double"]
    inf = F.lit(float("inf"))
    late = F.col("recorded_at") > (F.col("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(late_days)))
    rules = ["missing_weight", "missing_market_index", "negative_weight", "zero_distance", "bad_rate", "non_finite", "late_arrival"]
    counts = raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("load_id").alias("keys"),
        F.count_if(_gap("weight")).alias("missing_weight"),
        F.count_if(_gap("market_index")).alias("missing_market_index"),
        F.count_if(F.col("weight") < 0).alias("negative_weight"),
        F.count_if(F.col("distance") == 0).alias("zero_distance"),
        F.count_if(_gap("posted_rate") | (F.abs("posted_rate") == inf) | (F.col("posted_rate") <= 0)).alias("bad_rate"),
        F.count_if(F.greatest(*[F.abs(F.col(c)) == inf for c in doubles])).alias("non_finite"),
        F.count_if(late).alias("late_arrival"),
    )
    simple = counts.select(
        F.explode(
            F.array(
                F.struct(F.lit("repeated_key").alias("rule"), (F.col("rows") - F.col("keys")).alias("violations")),
                *[F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in rules],
            )
        ).alias("r")
    ).select("r.*")
    # Copies beyond the first of each distinct full row (grouping treats NaN as equal to NaN).
    exact = (
        raw.groupBy(*raw.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .agg(F.sum(F.col("copies") - 1).alias("violations"))
        .select(F.lit("exact_repeat").alias("rule"), F.coalesce(F.col("violations"), F.lit(0)).alias("violations"))
    )
    return simple.unionByName(exact).select(
        "rule", F.col("violations").cast("long").alias("violations"), (F.col("violations") == 0).alias("passed")
    )


LOAD_QUALITY_RULES_SQL = (
    "WITH c AS (SELECT count(*) AS rows, count(DISTINCT load_id) AS keys, "
    "count(*) FILTER (WHERE weight IS NULL OR isnan(weight)) AS missing_weight, "
    "count(*) FILTER (WHERE market_index IS NULL OR isnan(market_index)) AS missing_market_index, "
    "count(*) FILTER (WHERE weight < 0) AS negative_weight, count(*) FILTER (WHERE distance = 0) AS zero_distance, "
    "count(*) FILTER (WHERE posted_rate IS NULL OR isnan(posted_rate) OR isinf(posted_rate) OR posted_rate <= 0) AS bad_rate, "
    "count(*) FILTER (WHERE isinf(pickup_lat) OR isinf(pickup_lon) OR isinf(delivery_lat) OR isinf(delivery_lon) "
    "OR isinf(distance) OR isinf(weight) OR isinf(market_index) OR isinf(quote_signal) OR isinf(posted_rate)) AS non_finite, "
    "count(*) FILTER (WHERE recorded_at > CAST(date AS TIMESTAMP) + INTERVAL 7 DAY) AS late_arrival FROM loads), "
    "d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM loads)), "
    "r(rule, violations) AS (SELECT 'repeated_key', rows - keys FROM c UNION ALL SELECT 'exact_repeat', rows - distinct_rows FROM c, d "
    "UNION ALL SELECT 'missing_weight', missing_weight FROM c UNION ALL SELECT 'missing_market_index', missing_market_index FROM c "
    "UNION ALL SELECT 'negative_weight', negative_weight FROM c UNION ALL SELECT 'zero_distance', zero_distance FROM c "
    "UNION ALL SELECT 'bad_rate', bad_rate FROM c UNION ALL SELECT 'non_finite', non_finite FROM c "
    "UNION ALL SELECT 'late_arrival', late_arrival FROM c) "
    "SELECT rule, violations::BIGINT AS violations, violations = 0 AS passed FROM r"
)


def monthly_lane_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per lane and month: loads, exact median rate per mile and mean posted rate."""
    cur = current_loads(spark, folder, ["pickup", "delivery", "date", "distance", "posted_rate"]).where(F.col("distance") > 0)
    keyed = cur.select(
        "pickup", "delivery", F.month("date").alias("month"), (F.col("posted_rate") / F.col("distance")).alias("rpm"), "posted_rate"
    )
    keys = ["pickup", "delivery", "month"]
    agg = keyed.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_loads"), F.avg("posted_rate").alias("mean_rate"))
    med = exact_quantiles(keyed, keys, "rpm", [0.5], ["median_rpm"]).drop("n")
    return agg.join(med, keys, "left").select(
        "pickup", "delivery", F.col("month").cast("int"), F.col("n_loads").cast("long"), "median_rpm", "mean_rate"
    )


MONTHLY_LANE_RATES_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT pickup, delivery, month(date)::INTEGER AS month, count(*)::BIGINT AS n_loads, "
    "quantile_cont(posted_rate / distance, 0.5) AS median_rpm, avg(posted_rate) AS mean_rate "
    "FROM cur WHERE distance > 0 GROUP BY 1, 2, 3"
)


def equipment_market_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly median rate per mile and mean market index per equipment type."""
    cur = current_loads(spark, folder, ["date", "equipment", "distance", "posted_rate", "market_index"]).select(
        week_start("date").alias("week_start"),
        "equipment",
        F.when(F.col("distance") > 0, F.col("posted_rate") / F.col("distance")).alias("rpm"),
        "market_index",
    )
    keys = ["week_start", "equipment"]
    agg = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_loads"), F.avg("market_index").alias("mean_market"))
    med = exact_quantiles(cur, keys, "rpm", [0.5], ["median_rpm"]).drop("n")
    return agg.join(med, keys, "left").select(
        "week_start", "equipment", F.col("n_loads").cast("long"), "median_rpm", "mean_market"
    )


EQUIPMENT_MARKET_TREND_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT (date - CAST(isodow(date) - 1 AS INTEGER)) AS week_start, equipment, "
    "count(*)::BIGINT AS n_loads, quantile_cont(CASE WHEN distance > 0 THEN posted_rate / distance END, 0.5) AS median_rpm, "
    "avg(market_index) AS mean_market FROM cur GROUP BY 1, 2"
)


SHARED_NUMERIC = [c for c in NUMERIC_COLUMNS if c != "posted_rate"]


def scoring_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled against scoring inputs: means, spreads, gap rates and standardised mean difference."""
    train = current_loads(spark, folder)
    score = distinct_scoring_loads(spark, folder)

    def side(df: DataFrame, tag: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(SHARED_NUMERIC):
            aggs += [F.count(c).alias(f"n{i}"), F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
        one = df.agg(*aggs)
        return one.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(c).alias("column_name"),
                            F.lit(i).alias("_o"),
                            F.col(f"n{i}").alias(f"n_{tag}"),
                            F.col(f"m{i}").alias(f"mean_{tag}"),
                            F.col(f"s{i}").alias(f"std_{tag}"),
                            (F.lit(100.0) * (F.col("_rows") - F.col(f"n{i}")) / F.col("_rows")).alias(f"missing_pct_{tag}"),
                        )
                        for i, c in enumerate(SHARED_NUMERIC)
                    ]
                )
            ).alias("r")
        ).select("r.*")

    t = side(train, "train")
    s = side(score, "score").drop("_o")
    return (
        t.join(s, "column_name")
        .select(
            "column_name",
            F.col("n_train").cast("long"),
            F.col("n_score").cast("long"),
            "mean_train",
            "mean_score",
            "std_train",
            "std_score",
            "missing_pct_train",
            "missing_pct_score",
            F.when(F.col("std_train") > 0, (F.col("mean_score") - F.col("mean_train")) / F.col("std_train")).alias("smd"),
            "_o",
        )
        .orderBy("_o")
        .drop("_o")
    )


_DRIFT_PARTS = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, t.n AS n_train, s.n AS n_score, t.m AS mean_train, s.m AS mean_score, "
    f"t.sd AS std_train, s.sd AS std_score, t.mp AS missing_pct_train, s.mp AS missing_pct_score, "
    f"CASE WHEN t.sd > 0 THEN (s.m - t.m) / t.sd END AS smd FROM "
    f"(SELECT count({c})::BIGINT AS n, avg({c}) AS m, stddev_samp({c}) AS sd, 100.0 * (count(*) - count({c})) / count(*) AS mp FROM cur) t, "
    f"(SELECT count({c})::BIGINT AS n, avg({c}) AS m, stddev_samp({c}) AS sd, 100.0 * (count(*) - count({c})) / count(*) AS mp FROM sc) s"
    for c in SHARED_NUMERIC
)
SCORING_DRIFT_SQL = f"WITH {CURRENT_LOADS_CTE}, {SCORING_LOADS_CTE} {_DRIFT_PARTS}"


def approx_numeric_profile(spark: SparkSession, folder: str, accuracy: int = 1000) -> DataFrame:
    """Exact count, min and max with sketch quartiles (rank error at most 1% of n) per numeric column."""
    cur = current_loads(spark, folder, NUMERIC_COLUMNS)
    aggs = []
    for i, c in enumerate(NUMERIC_COLUMNS):
        v = F.when(~F.isnan(c), F.col(c))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
            F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    one = cur.agg(*aggs)
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n{i}").cast("long").alias("count"),
                        F.col(f"lo{i}").alias("min"),
                        F.col(f"q{i}")[0].alias("q25"),
                        F.col(f"q{i}")[1].alias("q50"),
                        F.col(f"q{i}")[2].alias("q75"),
                        F.col(f"hi{i}").alias("max"),
                    )
                    for i, c in enumerate(NUMERIC_COLUMNS)
                ]
            )
        ).alias("r")
    ).select("r.*")


def approx_distinct_lanes(spark: SparkSession, folder: str, log_size: int = 14) -> DataFrame:
    """Per pickup: exact loads and sketched counts of distinct deliveries and delivery-equipment pairs.

    The sketches keep small sets whole, so only large counts are estimates (standard error 0.8%).
    """
    cur = current_loads(spark, folder, ["pickup", "delivery", "equipment"])
    agg = cur.groupBy("pickup").agg(
        F.count(F.lit(1)).alias("n_loads"),
        F.hll_sketch_estimate(F.hll_sketch_agg("delivery", log_size)).alias("d"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("delivery", "equipment"), log_size)).alias("l"),
    )
    return agg.select(
        "pickup",
        F.col("n_loads").cast("long"),
        F.least("d", "n_loads").cast("long").alias("approx_deliveries"),
        F.least("l", "n_loads").cast("long").alias("approx_lanes"),
    )


def approx_lane_rate_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per lane: exact load count and sketch median and 90th percentile of the posted rate."""
    cur = current_loads(spark, folder, ["pickup", "delivery", "posted_rate"])
    agg = cur.groupBy("pickup", "delivery").agg(
        F.count(F.lit(1)).alias("n_loads"), F.percentile_approx("posted_rate", [0.5, 0.9], accuracy).alias("q")
    )
    return agg.select("pickup", "delivery", F.col("n_loads").cast("long"), F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def arrival_lag(spark: SparkSession, folder: str, late_days: int = 7) -> DataFrame:
    """Feed latency per load month: current loads, mean and max days from load date to arrival, late share.

    The lag is whole days from ``date`` to the day of ``recorded_at``; a load is
    late when it arrives more than ``late_days`` days after its date.
    """
    cur = current_loads(spark, folder, ["date", "recorded_at"])
    lag = F.datediff(F.to_date("recorded_at"), F.col("date"))
    return (
        cur.select(F.month("date").alias("month"), lag.alias("lag"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("n_loads"),
            F.avg("lag").alias("mean_lag_days"),
            F.max("lag").alias("max_lag_days"),
            F.count_if(F.col("lag") > late_days).alias("n_late"),
        )
        .select(
            F.col("month").cast("int"),
            F.col("n_loads").cast("long"),
            "mean_lag_days",
            F.col("max_lag_days").cast("int"),
            F.col("n_late").cast("long"),
            (F.col("n_late") * 100.0 / F.col("n_loads")).alias("late_pct"),
        )
    )


ARRIVAL_LAG_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, l AS (SELECT month(date)::INTEGER AS month, date_diff('day', date, CAST(recorded_at AS DATE)) AS lag FROM cur) "
    "SELECT month, count(*)::BIGINT AS n_loads, avg(lag) AS mean_lag_days, max(lag)::INTEGER AS max_lag_days, "
    "count(*) FILTER (WHERE lag > 7)::BIGINT AS n_late, 100.0 * count(*) FILTER (WHERE lag > 7) / count(*) AS late_pct FROM l GROUP BY month"
)
