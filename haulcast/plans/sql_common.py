"""SQL building blocks for the reference queries that state what a job returns.

The reference queries are written for DuckDB over views named like the
tables (``loads``, ``scoring_loads``, ...).  They restate each job's result
declaratively and are compared with the Spark jobs in the test suite.
"""


def _clean(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END AS {col}"


def clean_columns(schema) -> str:
    """All columns of a table, NaN as NULL."""
    return ", ".join(_clean(f.name) if f.dataType.typeName() == "double" else f.name for f in schema.fields)


_DOUBLES = [
    "pickup_lat",
    "pickup_lon",
    "delivery_lat",
    "delivery_lon",
    "distance",
    "weight",
    "market_index",
    "quote_signal",
]

# Current version of each labelled load (latest recorded_at per load_id), NaN as NULL.
CURRENT_LOADS_CTE = (
    "cur AS (SELECT load_id, pickup, delivery, "
    + ", ".join(_clean(c) for c in _DOUBLES[:5])
    + ", equipment, "
    + _clean("weight")
    + ", date, "
    + _clean("market_index")
    + ", "
    + _clean("quote_signal")
    + ", "
    + _clean("posted_rate")
    + ", recorded_at FROM loads "
    "QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY recorded_at DESC) = 1)"
)

# One row per scoring load_id, NaN as NULL.
SCORING_LOADS_CTE = (
    "sc AS (SELECT load_id, pickup, delivery, "
    + ", ".join(_clean(c) for c in _DOUBLES[:5])
    + ", equipment, "
    + _clean("weight")
    + ", date, "
    + _clean("market_index")
    + ", "
    + _clean("quote_signal")
    + ", recorded_at FROM scoring_loads "
    "QUALIFY row_number() OVER (PARTITION BY load_id ORDER BY recorded_at DESC) = 1)"
)

# One row per quote_id, NaN as NULL.
QUOTES_CTE = (
    "q AS (SELECT quote_id, run_id, load_id, fold, "
    + _clean("predicted_rate")
    + ", quoted_at FROM rate_quotes "
    "QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY quoted_at DESC) = 1)"
)

NUMERIC = _DOUBLES + ["posted_rate"]
