"""Column expressions used by the feature, profile and scoring jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Great-circle constants: mean Earth radius in kilometres and miles per kilometre.
EARTH_RADIUS_KM = 6371.0
MILES_PER_KM = 0.621371

# Right-closed weight bands (pounds): upper edges and their labels, then the open top band.
WEIGHT_EDGES = [10000, 20000, 30000, 40000]
WEIGHT_LABELS = ["lt10k", "10_20k", "20_30k", "30_40k", "gt40k"]


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine_miles(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle miles between two points given in degrees.

    The inner term is capped at 1 so rounding can never push ``asin`` out of
    its domain; a NULL coordinate gives NULL.
    """
    la1, lo1, la2, lo2 = (F.radians(col_of(c)) for c in (lat1, lon1, lat2, lon2))
    a = F.pow(F.sin((la2 - la1) / 2), 2) + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(a, F.lit(1.0)))) * F.lit(MILES_PER_KM)


def safe_ratio(num, den) -> Column:
    """``num / den``, NULL when the divisor is 0 or either side is NULL."""
    return F.try_divide(col_of(num), col_of(den))


def weekday_from_monday(d) -> Column:
    """Day of week with Monday = 0 and Sunday = 6."""
    return F.weekday(col_of(d))


def date_parts(d) -> dict[str, Column]:
    """Calendar parts of a date: year, month, day, weekday from Monday, ISO week, quarter, weekend flag."""
    d = col_of(d)
    dow = F.weekday(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "dayofweek": dow,
        "weekofyear": F.weekofyear(d),
        "quarter": F.quarter(d),
        "is_weekend": F.when(dow >= 5, 1).otherwise(0),
    }


def weight_bucket(w) -> Column:
    """Right-closed weight band label; NULL weight gives NULL (never a text 'nan')."""
    w = col_of(w)
    expr = F.when(w.isNull(), F.lit(None).cast("string"))
    for edge, label in zip(WEIGHT_EDGES, WEIGHT_LABELS):
        expr = expr.when(w <= edge, F.lit(label))
    return expr.otherwise(F.lit(WEIGHT_LABELS[-1]))


def round_even(c, digits: int) -> Column:
    """Half-to-even rounding on the binary value, as NumPy's ``round`` does.

    ``rint(x * 10^d) / 10^d``: 0.625 gives 0.62, 2.675 gives 2.68 and 1.015
    gives 1.01 at two places.
    """
    scale = float(10**digits)
    return F.rint(col_of(c) * F.lit(scale)) / F.lit(scale)


def log_target(c) -> Column:
    return F.log1p(col_of(c))


def from_log(c, floor: float | None = 0.0) -> Column:
    """``expm1`` of a log prediction, floored; a NULL prediction stays NULL."""
    e = F.expm1(col_of(c))
    if floor is None:
        return e
    return F.when(e.isNull(), F.lit(None).cast("double")).otherwise(F.greatest(e, F.lit(float(floor))))


def week_start(d) -> Column:
    """The Monday on or before a date."""
    d = col_of(d)
    return F.date_sub(d, F.weekday(d))


def lane_geo_columns(include_rate: bool = True) -> dict[str, Column]:
    """Geographic, ratio and interaction features of a load row."""
    hv = haversine_miles("pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon")
    out = {
        "haversine_miles": hv,
        "distance_diff": F.col("distance") - hv,
        "lat_diff": F.col("delivery_lat") - F.col("pickup_lat"),
        "lon_diff": F.col("delivery_lon") - F.col("pickup_lon"),
    }
    if include_rate:
        out["rate_per_mile"] = safe_ratio("posted_rate", "distance")
    out["weight_per_mile"] = safe_ratio("weight", "distance")
    out["mkt_x_quote"] = F.col("market_index") * F.col("quote_signal")
    return out
