"""Feature, imputation, split and distribution jobs over current labelled loads."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulcast.functions.columns import date_parts, haversine_miles, lane_geo_columns, round_even, weight_bucket
from haulcast.operators import distributions as D
from haulcast.operators import impute as I
from haulcast.operators.encode import encode, fit_vocabulary
from haulcast.operators.quantiles import exact_quantiles, exact_quantiles_wide, unpivot
from haulcast.operators.split import SPLITS, contiguous_folds as assign_folds, cutoff_date, split_side
from haulcast.plans.sql_common import CURRENT_LOADS_CTE, NUMERIC, SCORING_LOADS_CTE
from haulcast.sources.store import commit_version, input_key, read_latest, table_root
from haulcast.sources.tables import (
    NUMERIC_COLUMNS,
    current_loads,
    distinct_scoring_loads,
    read_table,
    table_path,
)

GAP_COLUMNS = ["weight", "market_index"]
# Nearest-neighbour coordinates: the nine unscaled doubles, the label included.
KNN_COORDS = NUMERIC_COLUMNS
# Wide-ranging coordinates that bound the neighbour search (weight may be missing; the search allows for it).
KNN_ANCHORS = ("posted_rate", "distance", "weight")
LABEL_COLUMNS = ["equipment", "pickup", "delivery"]

# The 24 model features, in model order.
MODEL_FEATURES = [
    "distance",
    "weight",
    "market_index",
    "quote_signal",
    "pickup_lat",
    "pickup_lon",
    "delivery_lat",
    "delivery_lon",
    "haversine_miles",
    "distance_diff",
    "lat_diff",
    "lon_diff",
    "mkt_x_quote",
    "weight_per_mile",
    "year",
    "month",
    "day",
    "dayofweek",
    "weekofyear",
    "quarter",
    "is_weekend",
    "equipment_enc",
    "pickup_enc",
    "delivery_enc",
]

FEATURE_TABLE_COLUMNS = [
    "load_id", "pickup", "delivery", "pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon", "distance",
    "equipment", "weight", "date", "market_index", "quote_signal", "posted_rate", "weight_neg_flag",
    "target_outlier_flag", "year", "month", "day", "dayofweek", "weekofyear", "quarter", "is_weekend",
    "haversine_miles", "distance_diff", "lat_diff", "lon_diff", "rate_per_mile", "weight_per_mile", "mkt_x_quote",
    "weight_bucket", "equipment_enc", "pickup_enc", "delivery_enc", "weight_bucket_enc",
]


# ---------------------------------------------------------------------------
# Row-level features
# ---------------------------------------------------------------------------


def with_date_parts(df: DataFrame, date_col: str = "date") -> DataFrame:
    return df.withColumns({k: v.cast("int") for k, v in date_parts(date_col).items()})


def engineer(df: DataFrame, include_rate: bool = True) -> DataFrame:
    """Calendar, geographic, ratio and interaction features; needs no fitted state."""
    return with_date_parts(df).withColumns(lane_geo_columns(include_rate))


def date_features(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of each current load's date."""
    cur = current_loads(spark, folder, ["date"])
    return with_date_parts(cur).select("load_id", "year", "month", "day", "dayofweek", "weekofyear", "quarter", "is_weekend")


DATE_FEATURES_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT load_id, year(date)::INTEGER AS year, month(date)::INTEGER AS month, "
    "day(date)::INTEGER AS day, (isodow(date) - 1)::INTEGER AS dayofweek, weekofyear(date)::INTEGER AS weekofyear, "
    "quarter(date)::INTEGER AS quarter, (CASE WHEN isodow(date) >= 6 THEN 1 ELSE 0 END)::INTEGER AS is_weekend FROM cur"
)


def lane_geo_features(spark: SparkSession, folder: str) -> DataFrame:
    """Great-circle miles, road gap, coordinate differences, per-mile ratios and market-quote product."""
    cur = current_loads(spark, folder, ["pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon", "distance", "weight", "market_index", "quote_signal", "posted_rate"]).withColumns(lane_geo_columns(True))
    return cur.select(
        "load_id", "haversine_miles", "distance_diff", "lat_diff", "lon_diff", "rate_per_mile", "weight_per_mile", "mkt_x_quote"
    )


_HAV = (
    "2 * 6371.0 * asin(sqrt(least(pow(sin((radians(delivery_lat) - radians(pickup_lat)) / 2), 2) + "
    "cos(radians(pickup_lat)) * cos(radians(delivery_lat)) * pow(sin((radians(delivery_lon) - radians(pickup_lon)) / 2), 2), 1.0))) * 0.621371"
)
LANE_GEO_FEATURES_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT load_id, {_HAV} AS haversine_miles, distance - {_HAV} AS distance_diff, "
    "delivery_lat - pickup_lat AS lat_diff, delivery_lon - pickup_lon AS lon_diff, "
    "CASE WHEN distance = 0 THEN NULL ELSE posted_rate / distance END AS rate_per_mile, "
    "CASE WHEN distance = 0 THEN NULL ELSE weight / distance END AS weight_per_mile, "
    "market_index * quote_signal AS mkt_x_quote FROM cur"
)


def weight_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Right-closed weight band of each current load's raw weight."""
    cur = current_loads(spark, folder, ["weight"])
    return cur.select("load_id", "weight", weight_bucket("weight").alias("weight_bucket"))


WEIGHT_BUCKETS_SQL = (
    f"WITH {CURRENT_LOADS_CTE} SELECT load_id, weight, CASE WHEN weight IS NULL THEN NULL WHEN weight <= 10000 THEN 'lt10k' "
    "WHEN weight <= 20000 THEN '10_20k' WHEN weight <= 30000 THEN '20_30k' WHEN weight <= 40000 THEN '30_40k' "
    "ELSE 'gt40k' END AS weight_bucket FROM cur"
)


def _log_rate_bounds(df: DataFrame, z: float = 3.0) -> tuple[float | None, float | None]:
    s = df.agg(F.avg(F.log1p("posted_rate")).alias("m"), F.stddev_samp(F.log1p("posted_rate")).alias("s")).first()
    if s["m"] is None or s["s"] is None:
        return None, None
    return s["m"] - z * s["s"], s["m"] + z * s["s"]


def _outlier_flag(lo, hi) -> F.Column:
    lr = F.log1p("posted_rate")
    if lo is None:
        return F.lit(0)
    return F.when((lr < F.lit(lo)) | (lr > F.lit(hi)), 1).otherwise(0)


def rate_outlier_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Log-price outliers beyond three sample standard deviations, and negative weights; rows kept."""
    cur = current_loads(spark, folder, ["weight", "posted_rate"])
    lo, hi = _log_rate_bounds(cur)
    return cur.select(
        "load_id",
        F.log1p("posted_rate").alias("log_rate"),
        _outlier_flag(lo, hi).cast("int").alias("target_outlier_flag"),
        F.when(F.col("weight") < 0, 1).otherwise(0).cast("int").alias("weight_neg_flag"),
    )


RATE_OUTLIER_FLAGS_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, s AS (SELECT avg(ln(1 + posted_rate)) AS m, stddev_samp(ln(1 + posted_rate)) AS sd FROM cur) "
    "SELECT load_id, ln(1 + posted_rate) AS log_rate, "
    "(CASE WHEN ln(1 + posted_rate) < m - 3 * sd OR ln(1 + posted_rate) > m + 3 * sd THEN 1 ELSE 0 END)::INTEGER AS target_outlier_flag, "
    "(CASE WHEN weight < 0 THEN 1 ELSE 0 END)::INTEGER AS weight_neg_flag FROM cur, s"
)


# ---------------------------------------------------------------------------
# Imputation
# ---------------------------------------------------------------------------

_IMPUTE_COLS = ["load_id", "weight", "market_index", "weight_filled", "market_index_filled"]


def impute_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Fill weight and market_index gaps with each column's mean."""
    return I.impute_constant(current_loads(spark, folder), GAP_COLUMNS, "mean").select(*_IMPUTE_COLS)


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    """Fill weight and market_index gaps with each column's exact interpolated median."""
    return I.impute_constant(current_loads(spark, folder), GAP_COLUMNS, "median").select(*_IMPUTE_COLS)


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    """Fill weight and market_index gaps with each column's most frequent value, smallest on ties."""
    return I.impute_constant(current_loads(spark, folder), GAP_COLUMNS, "mode").select(*_IMPUTE_COLS)


def knn_filled(cur: DataFrame) -> DataFrame:
    """Current loads with weight and market_index gaps filled by their five nearest neighbours."""
    return I.impute_knn(cur, "load_id", GAP_COLUMNS, KNN_COORDS, KNN_ANCHORS, k=5)


def impute_knn(spark: SparkSession, folder: str) -> DataFrame:
    """Fill each gap with the mean of that column over the five nearest current loads that have it."""
    return knn_filled(current_loads(spark, folder)).select(*_IMPUTE_COLS)


def impute_iterative(spark: SparkSession, folder: str) -> DataFrame:
    """Fill weight and market_index by chained Bayesian ridge regressions on the other numeric columns."""
    cur = current_loads(spark, folder)
    others = [c for c in NUMERIC_COLUMNS if c not in GAP_COLUMNS]
    return I.impute_iterative(cur, "load_id", GAP_COLUMNS, others).select(*_IMPUTE_COLS)


def _constant_fill_sql(agg: str) -> str:
    return (
        f"WITH {CURRENT_LOADS_CTE} SELECT load_id, coalesce(weight, (SELECT {agg.format(c='weight')} FROM cur)) AS weight, "
        f"coalesce(market_index, (SELECT {agg.format(c='market_index')} FROM cur)) AS market_index, "
        "weight IS NULL AS weight_filled, market_index IS NULL AS market_index_filled FROM cur"
    )


IMPUTE_MEAN_SQL = _constant_fill_sql("avg({c})")
IMPUTE_MEDIAN_SQL = _constant_fill_sql("quantile_cont({c}, 0.5)")
IMPUTE_MODE_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, "
    "mw AS (SELECT weight AS v FROM cur WHERE weight IS NOT NULL GROUP BY weight ORDER BY count(*) DESC, weight LIMIT 1), "
    "mm AS (SELECT market_index AS v FROM cur WHERE market_index IS NOT NULL GROUP BY market_index ORDER BY count(*) DESC, market_index LIMIT 1) "
    "SELECT load_id, coalesce(weight, (SELECT v FROM mw)) AS weight, coalesce(market_index, (SELECT v FROM mm)) AS market_index, "
    "weight IS NULL AS weight_filled, market_index IS NULL AS market_index_filled FROM cur"
)


def _knn_brute_sql(target: str) -> str:
    """Brute-force neighbour fill for one column: all recipient-donor pairs (small tables only)."""
    present = " + ".join(f"(CASE WHEN r.{c} IS NOT NULL AND d.{c} IS NOT NULL THEN 1 ELSE 0 END)" for c in NUMERIC)
    ssum = " + ".join(f"coalesce(pow(r.{c} - d.{c}, 2), 0)" for c in NUMERIC)
    return (
        f"SELECT r.load_id, d.load_id AS donor, d.{target} AS dv, sqrt(9.0 / ({present}) * ({ssum})) AS dist "
        f"FROM cur r JOIN cur d ON r.{target} IS NULL AND d.{target} IS NOT NULL AND r.load_id <> d.load_id"
    )


IMPUTE_KNN_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, "
    f"pw AS ({_knn_brute_sql('weight')}), pm AS ({_knn_brute_sql('market_index')}), "
    "fw AS (SELECT load_id, avg(dv) AS f FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY dist, donor) AS rn FROM pw) WHERE rn <= 5 GROUP BY load_id), "
    "fm AS (SELECT load_id, avg(dv) AS f FROM (SELECT *, row_number() OVER (PARTITION BY load_id ORDER BY dist, donor) AS rn FROM pm) WHERE rn <= 5 GROUP BY load_id) "
    "SELECT c.load_id, coalesce(c.weight, fw.f, (SELECT avg(weight) FROM cur)) AS weight, "
    "coalesce(c.market_index, fm.f, (SELECT avg(market_index) FROM cur)) AS market_index, "
    "c.weight IS NULL AS weight_filled, c.market_index IS NULL AS market_index_filled "
    "FROM cur c LEFT JOIN fw ON c.load_id = fw.load_id LEFT JOIN fm ON c.load_id = fm.load_id"
)


def _filled_cells(filled: DataFrame, strategy: str) -> DataFrame:
    return unpivot(
        filled.select(
            *[F.when(F.col(f"{c}_filled"), F.col(c)).alias(c) for c in GAP_COLUMNS],
        ),
        GAP_COLUMNS,
    ).select(F.lit(strategy).alias("strategy"), F.col("column_name").alias("column"), "value")


def _strategy_fills(cur: DataFrame, strategies: list[str]) -> dict[str, DataFrame]:
    out = {}
    for s in strategies:
        if s in ("mean", "median", "mode"):
            out[s] = I.impute_constant(cur, GAP_COLUMNS, s)
        elif s == "knn":
            out[s] = knn_filled(cur)
        elif s == "iterative":
            others = [c for c in NUMERIC_COLUMNS if c not in GAP_COLUMNS]
            out[s] = I.impute_iterative(cur, "load_id", GAP_COLUMNS, others)
    return out


def compare_imputations(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of the values each of five strategies puts into the empty cells."""
    cur = current_loads(spark, folder)
    strategies = ["mean", "median", "mode", "knn", "iterative"]
    fills = _strategy_fills(cur, strategies)
    cells = reduce(DataFrame.unionByName, [_filled_cells(fills[s], s) for s in strategies])
    stats = cells.groupBy("strategy", "column").agg(
        F.count("value").alias("n_filled"),
        F.avg("value").alias("m"),
        F.stddev_samp("value").alias("s"),
        F.min("value").alias("lo"),
        F.max("value").alias("hi"),
    )
    grid = spark.createDataFrame(
        [(s, c, i * 10 + j) for i, s in enumerate(strategies) for j, c in enumerate(GAP_COLUMNS)], "strategy string, column string, _o int"
    )
    return (
        grid.join(stats, ["strategy", "column"], "left")
        .select(
            "strategy",
            "column",
            F.coalesce(F.col("n_filled"), F.lit(0)).cast("long").alias("n_filled"),
            round_even("m", 4).alias("imputed_mean"),
            round_even("s", 4).alias("imputed_std"),
            round_even("lo", 4).alias("imputed_min"),
            round_even("hi", 4).alias("imputed_max"),
            "_o",
        )
        .orderBy("_o")
        .drop("_o")
    )


def imputation_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density histograms of observed (40 bins) and filled (20 bins) values per exact strategy."""
    cur = current_loads(spark, folder)
    strategies = ["mean", "median", "mode", "knn"]
    fills = _strategy_fills(cur, strategies)
    observed = unpivot(cur, GAP_COLUMNS)
    parts = []
    for s in strategies:
        obs = D.histogram_long(observed.withColumn("strategy", F.lit(s)).withColumn("kind", F.lit("observed")), ["column_name", "strategy", "kind"], 40)
        cells = _filled_cells(fills[s], s).select("strategy", F.col("column").alias("column_name"), "value")
        fil = D.histogram_long(cells.withColumn("kind", F.lit("filled")), ["column_name", "strategy", "kind"], 20)
        parts += [obs, fil]
    hist = reduce(DataFrame.unionByName, parts)
    return hist.select(
        "column_name",
        "strategy",
        "kind",
        "bin",
        "lower",
        "upper",
        "count",
        (F.col("count") / (F.col("n") * F.col("width"))).alias("density"),
    )


# ---------------------------------------------------------------------------
# Engineered table and label vocabularies
# ---------------------------------------------------------------------------


def feature_table_of(cur: DataFrame) -> DataFrame:
    """The 35-column engineered table of current loads (gaps filled by nearest neighbours)."""
    filled = knn_filled(cur)
    gaps = filled.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in GAP_COLUMNS]).first()
    for c in GAP_COLUMNS:
        if gaps[c]:
            raise ValueError(f"{c} still has {gaps[c]} gaps after neighbour filling")
    lo, hi = _log_rate_bounds(filled)
    feats = engineer(filled).withColumns(
        {
            "weight_neg_flag": F.when(F.col("weight") < 0, 1).otherwise(0).cast("int"),
            "target_outlier_flag": _outlier_flag(lo, hi).cast("int"),
            "weight_bucket": weight_bucket("weight"),
        }
    )
    vocab = fit_vocabulary([feats], LABEL_COLUMNS + ["weight_bucket"])
    return encode(feats, vocab, LABEL_COLUMNS + ["weight_bucket"]).select(*FEATURE_TABLE_COLUMNS)


def build_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Current loads as the 35-column engineered table, written as a new version of ``engineered_loads``."""
    return spark.read.parquet(commit_version(feature_table_of(current_loads(spark, folder)), _feature_root(spark, folder)))


def _feature_root(spark: SparkSession, folder: str) -> str:
    return table_root(spark, f"engineered_loads/{input_key(spark, [table_path(folder, 'loads')])}")


def saved_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The engineered table as written for the present loads; built first if they have changed since, or it never was."""
    saved = read_latest(spark, _feature_root(spark, folder))
    return build_feature_table(spark, folder) if saved is None else saved


def feature_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per engineered column: type, then mean and sample std if numeric, else distinct count."""
    ft = saved_feature_table(spark, folder)
    fields = [f for f in ft.schema.fields if f.name not in ("load_id", "date")]
    aggs = []
    for i, f in enumerate(fields):
        if f.dataType.simpleString() == "string":
            aggs.append(F.count_distinct(f.name).alias(f"d{i}"))
        else:
            aggs += [F.avg(f.name).alias(f"m{i}"), F.stddev_samp(f.name).alias(f"s{i}")]
    one = ft.agg(*aggs)
    structs = []
    for i, f in enumerate(fields):
        is_text = f.dataType.simpleString() == "string"
        structs.append(
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                (F.lit(None).cast("double") if is_text else F.col(f"m{i}")).alias("mean"),
                (F.lit(None).cast("double") if is_text else F.col(f"s{i}")).alias("std"),
                (F.col(f"d{i}").cast("long") if is_text else F.lit(None).cast("long")).alias("n_distinct"),
            )
        )
    return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def label_vocabulary_of(cur: DataFrame, scoring: DataFrame) -> DataFrame:
    return fit_vocabulary([cur.select(*LABEL_COLUMNS), scoring.select(*LABEL_COLUMNS)], LABEL_COLUMNS)


def label_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """One shared code per equipment, pickup and delivery value across labelled and scoring loads."""
    return label_vocabulary_of(current_loads(spark, folder), distinct_scoring_loads(spark, folder))


LABEL_VOCABULARY_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, {SCORING_LOADS_CTE}, v AS ("
    + " UNION ".join(
        f"SELECT '{c}' AS column_name, {c} AS value FROM {t} WHERE {c} IS NOT NULL" for c in LABEL_COLUMNS for t in ("cur", "sc")
    )
    + ") SELECT column_name, value, (row_number() OVER (PARTITION BY column_name ORDER BY value) - 1)::INTEGER AS code FROM v"
)


def city_coordinates_of(cur: DataFrame, scoring: DataFrame) -> DataFrame:
    both = cur.select("load_id", "date", "pickup", "pickup_lat", "pickup_lon", "delivery", "delivery_lat", "delivery_lon").unionByName(
        scoring.select("load_id", "date", "pickup", "pickup_lat", "pickup_lon", "delivery", "delivery_lat", "delivery_lon")
    )
    parts = []
    for role in ("pickup", "delivery"):
        lat, lon = F.col(f"{role}_lat"), F.col(f"{role}_lon")
        parts.append(
            both.where(lat.isNotNull() & lon.isNotNull())
            .groupBy(F.col(role).alias("city"))
            .agg(F.min_by(F.struct(lat.alias("lat"), lon.alias("lon")), F.struct("date", "load_id")).alias("c"))
            .select(F.lit(role).alias("role"), "city", "c.lat", "c.lon")
        )
    return parts[0].unionByName(parts[1])


def city_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of each pickup and delivery city from its earliest load."""
    return city_coordinates_of(current_loads(spark, folder), distinct_scoring_loads(spark, folder))


CITY_COORDINATES_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, {SCORING_LOADS_CTE}, b AS (SELECT load_id, date, pickup, pickup_lat, pickup_lon, delivery, delivery_lat, delivery_lon FROM cur "
    "UNION ALL SELECT load_id, date, pickup, pickup_lat, pickup_lon, delivery, delivery_lat, delivery_lon FROM sc) "
    "SELECT 'pickup' AS role, pickup AS city, arg_min(pickup_lat, (date, load_id)) AS lat, arg_min(pickup_lon, (date, load_id)) AS lon "
    "FROM b WHERE pickup_lat IS NOT NULL AND pickup_lon IS NOT NULL GROUP BY pickup "
    "UNION ALL SELECT 'delivery', delivery, arg_min(delivery_lat, (date, load_id)), arg_min(delivery_lon, (date, load_id)) "
    "FROM b WHERE delivery_lat IS NOT NULL AND delivery_lon IS NOT NULL GROUP BY delivery"
)


def recent_levels_of(scoring: DataFrame, days: int = 30) -> DataFrame:
    end = scoring.agg(F.max("date")).first()[0]
    spark = scoring.sparkSession
    if end is None:
        return spark.createDataFrame([], "window_start date, window_end date, n_rows bigint, market_index double, quote_signal double")
    start = F.date_sub(F.lit(end), days)
    recent = scoring.where(F.col("date") >= start)
    n = recent.agg(F.count(F.lit(1)).alias("n_rows"))
    med = exact_quantiles_wide(recent, ["market_index", "quote_signal"], [0.5], ["m"]).collect()
    got = {r["column_name"]: r["m"] for r in med}
    return n.select(
        start.alias("window_start"),
        F.lit(end).alias("window_end"),
        F.col("n_rows").cast("long"),
        F.lit(got.get("market_index")).cast("double").alias("market_index"),
        F.lit(got.get("quote_signal")).cast("double").alias("quote_signal"),
    )


def recent_market_levels(spark: SparkSession, folder: str, days: int = 30) -> DataFrame:
    """Median market index and quote signal over the last thirty days of scoring loads."""
    return recent_levels_of(distinct_scoring_loads(spark, folder), days)


RECENT_MARKET_LEVELS_SQL = (
    f"WITH {SCORING_LOADS_CTE}, e AS (SELECT max(date) AS d FROM sc) "
    "SELECT (e.d - 30)::DATE AS window_start, e.d AS window_end, count(*)::BIGINT AS n_rows, "
    "quantile_cont(market_index, 0.5) AS market_index, quantile_cont(quote_signal, 0.5) AS quote_signal "
    "FROM sc, e WHERE sc.date >= e.d - 30 GROUP BY e.d"
)


def scoring_medians(cur: DataFrame) -> dict[str, float | None]:
    """Medians of weight and market_index over neighbour-filled labelled loads (fitted state)."""
    return I.median_fills(knn_filled(cur), GAP_COLUMNS)


def fill_scoring_medians(spark: SparkSession, folder: str) -> DataFrame:
    """Scoring gaps filled with medians learned on the neighbour-filled labelled loads."""
    meds = scoring_medians(current_loads(spark, folder))
    return I.apply_fills(distinct_scoring_loads(spark, folder), meds).select(*_IMPUTE_COLS)


# ---------------------------------------------------------------------------
# Splits, folds, scaling
# ---------------------------------------------------------------------------


def time_split(spark: SparkSession, folder: str) -> DataFrame:
    """Cut-off day, size and date range of each side of the 80/20 and 70/30 hold-outs."""
    cur = current_loads(spark, folder, ["date"]).select("date")
    parts = []
    for name, frac in SPLITS.items():
        cut = cutoff_date(cur, "date", frac)
        sides = cur.withColumn("side", split_side("date", cut))
        agg = sides.groupBy("side").agg(F.count(F.lit(1)).alias("n_rows"), F.min("date").alias("min_date"), F.max("date").alias("max_date"))
        grid = spark.createDataFrame([(name, "train"), (name, "holdout")], "split string, side string")
        parts.append(
            grid.join(agg, "side", "left").select(
                "split",
                "side",
                F.lit(cut).cast("date").alias("cutoff_date"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                "min_date",
                "max_date",
            )
        )
    return parts[0].unionByName(parts[1])


def _split_sql(name: str, frac: float) -> str:
    return (
        f"SELECT '{name}' AS split, s.side, c.d AS cutoff_date, count(x.date)::BIGINT AS n_rows, min(x.date) AS min_date, max(x.date) AS max_date "
        f"FROM (SELECT d FROM (SELECT date AS d, row_number() OVER (ORDER BY date) - 1 AS pos FROM cur) "
        f"WHERE pos = CAST(floor((SELECT count(*) FROM cur) * CAST({frac} AS DOUBLE)) AS BIGINT)) c "
        "CROSS JOIN (VALUES ('train'), ('holdout')) s(side) "
        "LEFT JOIN cur x ON (CASE WHEN x.date < c.d THEN 'train' ELSE 'holdout' END) = s.side GROUP BY s.side, c.d"
    )


TIME_SPLIT_SQL = f"WITH {CURRENT_LOADS_CTE} " + " UNION ALL ".join(_split_sql(n, f) for n, f in SPLITS.items())


def training_side(df: DataFrame, split: str = "80_20") -> tuple[object, DataFrame, DataFrame]:
    cut = cutoff_date(df, "date", SPLITS[split])
    if cut is None:
        return None, df, df.limit(0)
    return cut, df.where(F.col("date") < F.lit(cut)), df.where(F.col("date") >= F.lit(cut))


def contiguous_folds(spark: SparkSession, folder: str, split: str = "80_20", k: int = 5) -> DataFrame:
    """Five unshuffled consecutive folds over the training side, ordered by (date, load_id)."""
    _, train, _ = training_side(current_loads(spark, folder, ["date"]), split)
    return assign_folds(train.select("load_id", "date"), ["date", "load_id"], k).select("load_id", "fold")


CONTIGUOUS_FOLDS_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, c AS (SELECT d FROM (SELECT date AS d, row_number() OVER (ORDER BY date) - 1 AS pos FROM cur) "
    "WHERE pos = CAST(floor((SELECT count(*) FROM cur) * CAST(0.8 AS DOUBLE)) AS BIGINT)), "
    "t AS (SELECT load_id, row_number() OVER (ORDER BY date, load_id) - 1 AS i FROM cur, c WHERE date < c.d), "
    "n AS (SELECT count(*) AS n, count(*) // 5 AS q, count(*) % 5 AS r FROM t) "
    "SELECT load_id, (CASE WHEN i < (q + 1) * r THEN i // (q + 1) ELSE r + (i - (q + 1) * r) // q END)::INTEGER AS fold FROM t, n"
)


def fill_feature_medians(train: DataFrame, others: list[DataFrame], cols: list[str]) -> tuple[DataFrame, list[DataFrame], dict]:
    """Fill NULL features with training medians, on the training rows and any other rows alike.

    One count pass finds the columns that have gaps on any side; only those
    need a median.
    """
    frames = [train] + list(others)
    gappy = set()
    for frame in frames:
        row = frame.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
        gappy |= {c for c in cols if row[c]}
    wanted = [c for c in cols if c in gappy]
    meds = I.median_fills(train, wanted) if wanted else {}
    fill = {c: v for c, v in meds.items() if v is not None}
    return train.fillna(fill), [o.fillna(fill) for o in others], meds


def fit_standardizer(train: DataFrame, cols: list[str]) -> DataFrame:
    """``(feature, center, scale)``: training mean and population std (1 when 0)."""
    one = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)])
    return one.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature"),
                        F.col(f"m{i}").alias("center"),
                        F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("r")
    ).select("r.*")


def apply_standardizer(df: DataFrame, state: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in state.items()})


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Centre and scale of each model feature, learned on the 80/20 training side."""
    ft = saved_feature_table(spark, folder)
    _, train, _ = training_side(ft, "80_20")
    train, _, _ = fill_feature_medians(train, [], MODEL_FEATURES)
    return fit_standardizer(train, MODEL_FEATURES)


# ---------------------------------------------------------------------------
# What-if calendar
# ---------------------------------------------------------------------------

SCENARIO_COLUMNS = [
    "pickup", "delivery", "distance", "equipment", "weight", "date", "pickup_lat", "pickup_lon", "delivery_lat",
    "delivery_lon", "market_index", "quote_signal", "year", "month", "day", "dayofweek", "weekofyear", "quarter",
    "is_weekend", "haversine_miles", "distance_diff", "lat_diff", "lon_diff", "weight_per_mile", "mkt_x_quote",
    "equipment_enc", "pickup_enc", "delivery_enc",
]


def lookup_coordinates(df: DataFrame, coords: DataFrame) -> DataFrame:
    """Attach pickup and delivery coordinates by city; an unknown city fails naming it."""
    out = df
    for role in ("pickup", "delivery"):
        dim = coords.where(F.col("role") == role).select(
            F.col("city").alias(f"_{role}_city"), F.col("lat").alias(f"{role}_lat"), F.col("lon").alias(f"{role}_lon")
        )
        out = out.join(dim, out[role] == dim[f"_{role}_city"], "left")
        missing = F.col(f"{role}_lat").isNull()
        out = out.withColumn(
            f"{role}_lat",
            F.when(missing, F.raise_error(F.concat(F.lit(f"unknown {role} city: '"), F.col(role), F.lit("'")))).otherwise(
                F.col(f"{role}_lat")
            ),
        ).drop(f"_{role}_city")
    return out


def scenario_features(scenario: DataFrame, cur: DataFrame, scoring: DataFrame, vocab: DataFrame | None = None) -> DataFrame:
    coords = city_coordinates_of(cur, scoring)
    levels = recent_levels_of(scoring).first()
    vocab = vocab if vocab is not None else label_vocabulary_of(cur, scoring)
    base = scenario.select("pickup", "delivery", "distance", "equipment", "weight", "date")
    rows = lookup_coordinates(base, coords).withColumns(
        {
            "market_index": F.lit(levels["market_index"] if levels else None).cast("double"),
            "quote_signal": F.lit(levels["quote_signal"] if levels else None).cast("double"),
        }
    )
    rows = engineer(rows, include_rate=False)
    return encode(rows, vocab, LABEL_COLUMNS).select(*SCENARIO_COLUMNS)


def build_scenario_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """What-if calendar rows with looked-up coordinates, recent market levels, features and shared codes."""
    return scenario_features(
        read_table(spark, folder, "scenario_inputs"), current_loads(spark, folder), distinct_scoring_loads(spark, folder)
    )


# ---------------------------------------------------------------------------
# Distribution tables
# ---------------------------------------------------------------------------


def rate_histogram(spark: SparkSession, folder: str, bins: int = 80) -> DataFrame:
    """Eighty equal-width bins of the posted rate and of its log1p."""
    cur = current_loads(spark, folder, ["posted_rate"])
    long = cur.select(
        F.explode(
            F.array(
                F.struct(F.lit("raw").alias("scale"), F.col("posted_rate").alias("value")),
                F.struct(F.lit("log").alias("scale"), F.log1p("posted_rate").alias("value")),
            )
        ).alias("r")
    ).select("r.*")
    return D.histogram_long(long, ["scale"], bins).select("scale", "bin", "lower", "upper", "count")


def _hist_ctes(keyed_values: str, keys: str, bins: int) -> tuple[str, str]:
    """CTEs and final SELECT of an equal-width histogram with empty bins, for the reference SQL."""
    key_list = [k.strip() for k in keys.split(",")]
    ctes = (
        f"v AS ({keyed_values}), s AS (SELECT {keys}, min(value) AS lo0, max(value) AS hi0 FROM v WHERE value IS NOT NULL GROUP BY {keys}), "
        f"s2 AS (SELECT {keys}, CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo, "
        f"(CASE WHEN hi0 = lo0 THEN lo0 + 0.5 ELSE hi0 END - CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END) / {float(bins)} AS w FROM s), "
        f"c AS (SELECT {', '.join('v.' + k for k in key_list)}, least(CAST(floor((v.value - s2.lo) / s2.w) AS INTEGER), {bins - 1}) AS bin, count(*) AS cnt "
        f"FROM v JOIN s2 USING ({keys}) WHERE v.value IS NOT NULL GROUP BY ALL), "
        f"g AS (SELECT s2.*, b.bin FROM s2, range({bins}) b(bin))"
    )
    final = (
        f"SELECT {', '.join('g.' + k for k in key_list)}, g.bin::INTEGER AS bin, g.lo + g.bin * g.w AS lower, g.lo + (g.bin + 1) * g.w AS upper, "
        f"coalesce(c.cnt, 0)::BIGINT AS count FROM g LEFT JOIN c USING ({keys}, bin)"
    )
    return ctes, final


_RATE_HIST = _hist_ctes(
    "SELECT 'raw' AS scale, posted_rate AS value FROM cur UNION ALL SELECT 'log', ln(1 + posted_rate) FROM cur", "scale", 80
)
RATE_HISTOGRAM_SQL = f"WITH {CURRENT_LOADS_CTE}, {_RATE_HIST[0]} {_RATE_HIST[1]}"


def feature_histograms(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """Fifty equal-width bins per numeric column, with the column's mean and exact median."""
    cur = current_loads(spark, folder, NUMERIC_COLUMNS)
    long = unpivot(cur, NUMERIC_COLUMNS)
    hist = D.histogram_long(long, ["column_name"], bins)
    stats = long.groupBy("column_name").agg(F.avg("value").alias("mean"))
    med = exact_quantiles(long, ["column_name"], "value", [0.5], ["median"]).drop("n")
    return hist.join(stats, "column_name").join(med, "column_name", "left").select(
        "column_name", "bin", "lower", "upper", "count", "mean", "median"
    )


_FEAT_HIST = _hist_ctes(" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM cur" for c in NUMERIC), "column_name", 50)
FEATURE_HISTOGRAMS_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, {_FEAT_HIST[0]}, h AS ({_FEAT_HIST[1]}), "
    "m AS (SELECT column_name, avg(value) AS mean, quantile_cont(value, 0.5) AS median FROM v GROUP BY column_name) "
    "SELECT h.column_name, h.bin, h.lower, h.upper, h.count, m.mean, m.median FROM h JOIN m USING (column_name)"
)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of each numeric column."""
    cur = current_loads(spark, folder, NUMERIC_COLUMNS)
    stats = D.box_stats_long(unpivot(cur, NUMERIC_COLUMNS), ["column_name"]).drop("n")
    columns = spark.createDataFrame([(c,) for c in NUMERIC_COLUMNS], "column_name string")
    return columns.join(stats, "column_name", "left").fillna(0, ["n_outliers"])


_BOX_VALUES = " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS value FROM cur WHERE {c} IS NOT NULL" for c in NUMERIC)
BOX_STATS_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, v AS ({_BOX_VALUES}), "
    "q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY 1), "
    "w AS (SELECT v.column_name, min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS whisker_low, "
    "max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS whisker_high FROM v JOIN q USING (column_name) GROUP BY 1) "
    "SELECT q.column_name, q1, median, q3, whisker_low, whisker_high, "
    "(SELECT count(*) FROM v WHERE v.column_name = q.column_name AND (value < whisker_low OR value > whisker_high))::BIGINT AS n_outliers "
    "FROM q JOIN w USING (column_name)"
)


def rate_box_by_group(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot numbers of the posted rate per equipment type and per weight bucket of the engineered table."""
    ft = saved_feature_table(spark, folder)
    long = ft.select(
        F.explode(
            F.array(
                F.struct(F.lit("equipment").alias("grouping"), F.col("equipment").alias("group"), F.col("posted_rate").alias("value")),
                F.struct(F.lit("weight_bucket").alias("grouping"), F.col("weight_bucket").alias("group"), F.col("posted_rate").alias("value")),
            )
        ).alias("r")
    ).select("r.*")
    return D.box_stats_long(long, ["grouping", "group"])


def density_curve(spark: SparkSession, folder: str, points: int = 100) -> DataFrame:
    """Gaussian kernel density of the posted rate at one hundred points."""
    return D.density_curve(current_loads(spark, folder, ["posted_rate"]), "posted_rate", points)


DENSITY_CURVE_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, s AS (SELECT count(*) AS n, stddev_samp(posted_rate) AS sd, min(posted_rate) AS lo, max(posted_rate) AS hi, "
    "quantile_cont(posted_rate, 0.5) AS med FROM cur WHERE posted_rate IS NOT NULL), "
    "h AS (SELECT *, sd * pow(n, -0.2) AS bw FROM s WHERE n >= 2 AND sd > 0), "
    "g AS (SELECT p.point, CASE WHEN p.point = 99 THEN h.hi ELSE h.lo + CAST(p.point AS DOUBLE) * ((h.hi - h.lo) / 99) END AS x FROM h, range(100) p(point)) "
    "SELECT g.point::INTEGER AS point, g.x, sum(exp(-pow(g.x - c.posted_rate, 2) / (2 * h.bw * h.bw))) / (h.n * h.bw * sqrt(2 * pi())) AS density, "
    "h.med AS median, h.lo AS min, h.hi AS max FROM g, h, cur c WHERE c.posted_rate IS NOT NULL GROUP BY g.point, g.x, h.n, h.bw, h.med, h.lo, h.hi"
)


def scatter_bins(spark: SparkSession, folder: str, bins: int = 50) -> DataFrame:
    """2-D counts of distance against posted rate and against great-circle miles."""
    cur = current_loads(spark, folder, ["pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon", "distance", "posted_rate"])
    hv = haversine_miles("pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon")
    long = cur.select(
        F.explode(
            F.array(
                F.struct(F.lit("rate").alias("pair"), F.col("distance").alias("x"), F.col("posted_rate").alias("y")),
                F.struct(F.lit("haversine").alias("pair"), F.col("distance").alias("x"), hv.alias("y")),
            )
        ).alias("r")
    ).select("r.*")
    return D.scatter_bins(long, bins).select("pair", F.col("x_bin").cast("int"), F.col("y_bin").cast("int"), F.col("count").cast("long"))


def missing_map(spark: SparkSession, folder: str, block_size: int = 1000) -> DataFrame:
    """Missing-cell counts per column over consecutive blocks of loads in (date, load_id) order."""
    return D.missing_map(current_loads(spark, folder), ["date", "load_id"], block_size)


MISSING_MAP_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, b AS (SELECT *, (row_number() OVER (ORDER BY date, load_id) - 1) // 1000 AS block FROM cur) "
    + " UNION ALL ".join(
        f"SELECT block::BIGINT AS block, '{c}' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE {c} IS NULL)::BIGINT AS n_missing FROM b GROUP BY block"
        for c in ["load_id", "pickup", "delivery"] + NUMERIC[:5] + ["equipment", "weight", "date", "market_index", "quote_signal", "posted_rate", "recorded_at"]
    )
)
