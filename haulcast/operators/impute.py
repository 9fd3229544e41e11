"""Gap filling for numeric columns: constant fills, exact nearest neighbours, chained ridge.

Every fill returns the input rows with the filled columns and a boolean
``<col>_filled`` flag per column; observed values never change.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from haulcast.operators.neighbours import cut_tiles, home_tile, nearest_in_tiles, other_tiles
from haulcast.operators.ordering import checkpointed as _cut_lineage
from haulcast.operators.quantiles import exact_quantiles_wide, unpivot


def apply_fills(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULLs of each column by its fill value and add ``<col>_filled`` flags."""
    out = df
    for c, v in fills.items():
        out = out.withColumn(f"{c}_filled", F.col(c).isNull() & F.lit(v is not None)).withColumn(
            c, F.coalesce(F.col(c), F.lit(v).cast("double"))
        )
    return out


def mean_fills(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    row = df.agg(*[F.avg(c).alias(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def median_fills(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact interpolated medians (never a value picked by approximation)."""
    rows = exact_quantiles_wide(df, cols, [0.5], ["median"]).collect()
    got = {r["column_name"]: r["median"] for r in rows}
    return {c: got.get(c) for c in cols}


def mode_fills(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Most frequent observed value per column, the numerically smallest on ties."""
    long = unpivot(df, cols).where(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("column_name").agg(
        F.min_by("value", F.struct((-F.col("n")).alias("negn"), F.col("value").alias("v"))).alias("mode")
    )
    got = {r["column_name"]: r["mode"] for r in best.collect()}
    return {c: got.get(c) for c in cols}


def impute_constant(df: DataFrame, cols: list[str], strategy: str) -> DataFrame:
    """Fill with the column's mean, exact median or mode over ``df``."""
    fit = {"mean": mean_fills, "median": median_fills, "mode": mode_fills}[strategy]
    return apply_fills(df, fit(df, cols))


# ---------------------------------------------------------------------------
# Exact k-nearest-neighbour fill
# ---------------------------------------------------------------------------


def knn_fill_values(df: DataFrame, key: str, targets: list[str], coords: list[str], anchors: tuple[str, ...], k: int = 5) -> DataFrame:
    """``(key, target, fill)`` for each gap: the mean of that column over the row's k nearest donors.

    Exact, without forming all recipient-donor pairs.  The scaled distance is
    at least the Euclidean distance over any coordinates present in both rows,
    so a donor within radius ``r`` lies within ``r`` on each shared anchor.
    The ``anchors`` that have values span the tiles of the search.
    Ties are broken by the smaller key.  Only recipients are replicated, and
    the gaps of all target columns are searched in the same passes (a donor
    counts for a target only when it has that column).
    """
    full = reduce(and_, [F.col(t).isNotNull() for t in targets])
    st = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(full).alias("full"), *[F.count(a).alias(f"n_{a}") for a in anchors]).first()
    if len(targets) > 1 and 2 * st["full"] < st["n"]:
        # Tiles cut for rows that have all columns would hold too few of them.
        return reduce(DataFrame.unionByName, [knn_fill_values(df, key, [t], coords, anchors, k) for t in targets])
    anchors = [a for a in anchors if st[f"n_{a}"]]  # a column without values tells no distances
    if not anchors or not st["full"]:
        return df.sparkSession.createDataFrame([], T.StructType([df.schema[key]]).add("target", "string").add("fill", "double"))
    tiles = cut_tiles(df.where(full), anchors, [st[f"n_{a}"] < st["n"] for a in anchors], st["full"])
    at = [f"c_{coords.index(a)}" for a in anchors]
    places = [F.col(c).cast("double").alias(f"c_{i}") for i, c in enumerate(coords)]
    near = [f"c_{i}" for i in range(len(coords))]
    rows = df.where(F.col(key).isNotNull()).withColumn("tile", home_tile(tiles, anchors))
    donors = rows.select(F.col(key).alias("d_id"), "tile", *[F.col(t).cast("double").alias(f"t_{t}") for t in targets], *places)
    gaps = F.filter(F.array(*[F.when(F.col(t).isNull(), F.lit(t)) for t in targets]), lambda t: t.isNotNull())
    rec = rows.select(F.col(key).alias("r_id"), F.explode(gaps).alias("target"), "tile", *places)
    rec = _cut_lineage(rec)
    at_home = _cut_lineage(nearest_in_tiles(rec, donors, near, k))
    radius = at_home.groupBy("target", "r_id").agg(F.when(F.count(F.lit(1)) >= k, F.max("dist")).alias("radius"))
    reach = rec.join(radius, ["target", "r_id"], "left").withColumn("tile", F.explode(other_tiles(tiles, at, "radius")))
    found = at_home.unionByName(nearest_in_tiles(reach.drop("radius"), donors, near, k))
    top_k = Window.partitionBy("target", "r_id").orderBy("dist", "d_id")
    nearest = found.withColumn("_rn", F.row_number().over(top_k)).where(F.col("_rn") <= k)
    return nearest.groupBy(F.col("r_id").alias(key), "target").agg(F.avg("d_value").alias("fill"))


def impute_knn(
    df: DataFrame,
    key: str,
    cols: list[str],
    coords: list[str],
    anchors: tuple[str, ...],
    k: int = 5,
) -> DataFrame:
    """Fill each gap with the mean of that column over the k nearest rows that have it.

    Donors are chosen per column from the original (unfilled) values; a row
    with no usable donor takes the column's observed mean.
    """
    df = _cut_lineage(df)  # every pass reads the rows again
    means = mean_fills(df, cols)
    coords_only = df.select(key, *list(dict.fromkeys(coords + cols)))
    # A gap column cannot bound its own search (its recipients lack it), so each
    # column searches on the other anchors; columns sharing an anchor set share passes.
    by_anchors: dict[tuple[str, ...], list[str]] = {}
    for c in cols:
        by_anchors.setdefault(tuple(a for a in anchors if a != c), []).append(c)
    parts = [knn_fill_values(coords_only, key, group, coords, axes, k) for axes, group in by_anchors.items()]
    # One row per gap; materialising it keeps later passes from redoing the search.
    fills = _cut_lineage(reduce(DataFrame.unionByName, parts))
    wide = fills.groupBy(key).agg(*[F.max(F.when(F.col("target") == c, F.col("fill"))).alias(f"_fill_{c}") for c in cols])
    # Only rows with gaps have to meet their fills.
    whole = reduce(and_, [F.col(c).isNotNull() for c in cols])
    out = df.where(~whole).join(wide, key, "left").unionByName(df.where(whole), allowMissingColumns=True)
    for c in cols:
        filled = F.coalesce(F.col(c), F.col(f"_fill_{c}"), F.lit(means[c]).cast("double"))
        out = out.withColumn(f"{c}_filled", F.col(c).isNull() & filled.isNotNull()).withColumn(c, filled).drop(f"_fill_{c}")
    return out


# ---------------------------------------------------------------------------
# Chained Bayesian ridge (iterative) fill
# ---------------------------------------------------------------------------


def _bayesian_ridge(xtx: np.ndarray, xty: np.ndarray, yty: float, n: int, max_iter: int = 300, tol: float = 1e-3):
    """Evidence-maximising ridge on centred moments (MacKay's updates); returns weights."""
    p = xtx.shape[0]
    eps = np.finfo(np.float64).eps
    var_y = yty / max(n, 1)
    alpha = 1.0 / (var_y + eps)
    lam = 1.0
    eigval, eigvec = np.linalg.eigh(xtx)
    eigval = np.clip(eigval, 0.0, None)
    coef = np.zeros(p)
    for _ in range(max_iter):
        coef_new = eigvec @ ((eigvec.T @ xty) / (eigval + lam / alpha))
        rss = yty - 2 * coef_new @ xty + coef_new @ xtx @ coef_new
        gamma = float(np.sum(alpha * eigval / (lam + alpha * eigval)))
        lam = (gamma + 2e-6) / (float(coef_new @ coef_new) + 2e-6)
        alpha = (n - gamma + 2e-6) / (max(rss, 0.0) + 2e-6)
        if np.sum(np.abs(coef - coef_new)) < tol:
            coef = coef_new
            break
        coef = coef_new
    return coef


def impute_iterative(
    df: DataFrame, key: str, cols: list[str], predictors: list[str], max_iter: int = 10, tol: float = 1e-3
) -> DataFrame:
    """Rounds of chained Bayesian ridge regressions of each gappy column on the others.

    Starts from column means and visits gappy columns from fewest to most
    gaps.  Each regression needs only the centred cross-products of the
    current values, which one Spark aggregate computes; the driver solves the
    small system.  Fills stay inside the column's observed range.  Stops after
    ``max_iter`` rounds or when the largest change falls below ``tol`` times
    the largest absolute observed value.  Lineage is cut after every round.
    """
    features = list(dict.fromkeys(cols + predictors))
    stats = df.agg(
        *[F.avg(c).alias(f"m_{c}") for c in features],
        *[F.count_if(F.col(c).isNull()).alias(f"g_{c}") for c in cols],
        *[F.min(c).alias(f"lo_{c}") for c in cols],
        *[F.max(c).alias(f"hi_{c}") for c in cols],
        *[F.max(F.abs(c)).alias(f"abs_{c}") for c in features],
    ).first()
    order = sorted([c for c in cols if stats[f"g_{c}"] > 0], key=lambda c: stats[f"g_{c}"])
    scale = max(float(stats[f"abs_{c}"] or 0.0) for c in features)
    cur = df.select(
        key,
        *[F.col(c).isNull().alias(f"{c}_filled") for c in cols],
        *[F.coalesce(F.col(c), F.lit(stats[f"m_{c}"])).alias(c) for c in features],
    )
    cur = _cut_lineage(cur)
    for _ in range(max_iter):
        biggest = 0.0
        for c in order:
            others = [f for f in features if f != c]
            obs = cur.where(~F.col(f"{c}_filled"))
            mom = obs.agg(
                F.count(F.lit(1)).alias("n"),
                *[F.avg(f).alias(f"mu_{f}") for f in others + [c]],
            ).first()
            n = int(mom["n"])
            mu = np.array([mom[f"mu_{f}"] for f in others])
            mu_y = mom[f"mu_{c}"]
            cross = obs.agg(
                *[
                    F.sum((F.col(a) - F.lit(mu[i])) * (F.col(b) - F.lit(mu[j]))).alias(f"x_{i}_{j}")
                    for i, a in enumerate(others)
                    for j, b in enumerate(others)
                    if j >= i
                ],
                *[F.sum((F.col(a) - F.lit(mu[i])) * (F.col(c) - F.lit(mu_y))).alias(f"y_{i}") for i, a in enumerate(others)],
                F.sum(F.pow(F.col(c) - F.lit(mu_y), 2)).alias("yy"),
            ).first()
            p = len(others)
            xtx = np.zeros((p, p))
            for i in range(p):
                for j in range(i, p):
                    xtx[i, j] = xtx[j, i] = cross[f"x_{i}_{j}"]
            xty = np.array([cross[f"y_{i}"] for i in range(p)])
            coef = _bayesian_ridge(xtx, xty, float(cross["yy"]), n)
            intercept = float(mu_y - coef @ mu)
            pred = F.lit(intercept) + sum(F.lit(float(w)) * F.col(f) for w, f in zip(coef, others))
            pred = F.least(F.greatest(pred, F.lit(stats[f"lo_{c}"])), F.lit(stats[f"hi_{c}"]))
            nxt = cur.withColumn("_new", F.when(F.col(f"{c}_filled"), pred).otherwise(F.col(c)))
            change = nxt.agg(F.max(F.abs(F.col("_new") - F.col(c)))).first()[0] or 0.0
            biggest = max(biggest, float(change))
            cur = _cut_lineage(nxt.withColumn(c, F.col("_new")).drop("_new"))
        if biggest < tol * scale:
            break
    return cur.select(key, *cols, *[f"{c}_filled" for c in cols])
