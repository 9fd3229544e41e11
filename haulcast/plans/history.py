"""Jobs on the feeds as they arrived: one combined table, all versions of each load, and past lane prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulcast.operators.ordering import checkpointed
from haulcast.operators.quantiles import exact_quantiles
from haulcast.operators.versions import held_at, known_before, version_spans
from haulcast.plans.sql_common import CURRENT_LOADS_CTE, SCORING_LOADS_CTE, clean_columns
from haulcast.sources.feeds import Feed, read_feeds
from haulcast.sources.store import commit_version, table_root
from haulcast.sources.tables import LOADS_SCHEMA, current_loads, distinct_scoring_loads, latest_per_key, nan_to_null, read_table, table_path


def combine_load_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled and scoring loads as one table tagged by ``source``; the scoring feed may be absent.

    Keeps the latest version of each load in each source. Scoring loads have no posted_rate.
    """
    feeds = [Feed("labelled", table_path(folder, "loads")), Feed("scoring", table_path(folder, "scoring_loads"), required=False)]
    rows = read_feeds(spark, feeds, LOADS_SCHEMA)
    return nan_to_null(latest_per_key(rows, ["source", "load_id"], "recorded_at"))


COMBINE_LOAD_FEEDS_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, {SCORING_LOADS_CTE} "
    f"SELECT 'labelled' AS source, {', '.join(LOADS_SCHEMA.names)} FROM cur UNION ALL "
    f"SELECT 'scoring', {', '.join('NULL' if c == 'posted_rate' else c for c in LOADS_SCHEMA.names)} FROM sc"
)


def versions_of(loads: DataFrame) -> DataFrame:
    """Every version of each load with the span in which it held, and how its rate changed."""
    versions = version_spans(nan_to_null(loads), "load_id", "recorded_at")
    before = F.lag("posted_rate").over(Window.partitionBy("load_id").orderBy("recorded_at"))
    return versions.withColumn("rate_change", F.col("posted_rate") - before)


def load_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history of all loads; :func:`board_at` reads the load board of a past moment from it."""
    return spark.read.parquet(commit_version(versions_of(read_table(spark, folder, "loads")), table_root(spark, "load_versions")))


def board_at(history: DataFrame, moment: str) -> DataFrame:
    """The loads as they stood at a moment, such as ``2025-06-30 12:00:00``."""
    return history.filter(held_at(F.lit(moment).cast("timestamp_ntz"), "recorded_at")).select(*LOADS_SCHEMA.names)


_VERSIONS = (
    f"SELECT *, (row_number() OVER w)::INTEGER AS version, lead(recorded_at) OVER w AS valid_to, lead(recorded_at) OVER w IS NULL AS is_current, "
    f"posted_rate - lag(posted_rate) OVER w AS rate_change FROM (SELECT DISTINCT ON (load_id, recorded_at) {clean_columns(LOADS_SCHEMA)} FROM loads) "
    "WINDOW w AS (PARTITION BY load_id ORDER BY recorded_at)"
)
LOAD_VERSION_HISTORY_SQL = _VERSIONS


def past_prices(versions: DataFrame) -> DataFrame:
    """Rows of (month_start, pickup, delivery, rpm): what each load showed when the month after its date began.

    A version belongs to one month only, so no row is repeated.
    """
    next_month = F.add_months(F.trunc("date", "month"), 1)
    known = versions.withColumn("month_start", next_month).filter(known_before(F.col("month_start").cast("timestamp_ntz"), "recorded_at"))
    return known.filter("distance > 0").select("month_start", "pickup", "delivery", (F.col("posted_rate") / F.col("distance")).alias("rpm"))


def lane_history_features(spark: SparkSession, folder: str) -> DataFrame:
    """What the lane and the pickup city of each load paid in the month before, as known when its month began.

    Corrections and loads that arrived later change nothing, so models can
    learn from these columns without seeing the future.
    """
    past = checkpointed(past_prices(version_spans(nan_to_null(read_table(spark, folder, "loads")), "load_id", "recorded_at")))
    columns = ["load_id", "date", "pickup", "delivery"]
    rows = current_loads(spark, folder, columns[1:]).select(F.lit("labelled").alias("source"), *columns)
    rows = rows.unionByName(distinct_scoring_loads(spark, folder).select(F.lit("scoring").alias("source"), *columns))
    rows = rows.withColumn("month_start", F.trunc("date", "month"))
    for name, keys in (("lane", ["month_start", "pickup", "delivery"]), ("pickup", ["month_start", "pickup"])):
        counts = past.groupBy(*keys).agg(F.count("*").alias(f"{name}_n"))
        medians = exact_quantiles(past, keys, "rpm", [0.5], [f"{name}_rpm"]).drop("n")
        # Written out, so that the join knows how small it is.
        rows = rows.join(checkpointed(counts.join(medians, keys, "left")), keys, "left")
    return rows.select(
        "source", "load_id", "month_start", *(x for name in ("lane", "pickup") for x in (F.coalesce(f"{name}_n", F.lit(0)).alias(f"{name}_n"), f"{name}_rpm"))
    )


_PAST = (
    f"v AS ({_VERSIONS}), m AS (SELECT *, (date_trunc('month', date) + INTERVAL 1 MONTH)::DATE AS month_start FROM v), "
    "past AS (SELECT month_start, pickup, delivery, posted_rate / distance AS rpm FROM m WHERE distance > 0 "
    "AND recorded_at < month_start AND (valid_to IS NULL OR valid_to >= month_start))"
)
LANE_HISTORY_FEATURES_SQL = (
    f"WITH {CURRENT_LOADS_CTE}, {SCORING_LOADS_CTE}, {_PAST}, "
    "r AS (SELECT 'labelled' AS source, load_id, date_trunc('month', date)::DATE AS month_start, pickup, delivery FROM cur "
    "UNION ALL SELECT 'scoring', load_id, date_trunc('month', date)::DATE, pickup, delivery FROM sc), "
    "l AS (SELECT month_start, pickup, delivery, count(*) AS n, quantile_cont(rpm, 0.5) AS rpm FROM past GROUP BY ALL), "
    "p AS (SELECT month_start, pickup, count(*) AS n, quantile_cont(rpm, 0.5) AS rpm FROM past GROUP BY ALL) "
    "SELECT r.source, r.load_id, r.month_start, coalesce(l.n, 0) AS lane_n, l.rpm AS lane_rpm, coalesce(p.n, 0) AS pickup_n, p.rpm AS pickup_rpm "
    "FROM r LEFT JOIN l USING (month_start, pickup, delivery) LEFT JOIN p USING (month_start, pickup)"
)
