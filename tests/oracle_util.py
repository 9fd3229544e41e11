"""Compare a Spark job with its DuckDB reference statement."""

import math
import os

import duckdb
import pandas as pd

TABLES = ["loads", "scoring_loads", "score_template", "model_runs", "rate_quotes", "scenario_inputs"]


def duck(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return pd.Timestamp(v)
    return v


def assert_same_rows(spark_df, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-9):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    g_rows = [tuple(_norm(v) for v in r) for r in got.itertuples(index=False, name=None)]
    e_rows = [tuple(_norm(v) for v in r) for r in expected.itertuples(index=False, name=None)]

    def key(r):
        return tuple((v is None, str(v) if not isinstance(v, float) else f"{v:.6g}") for v in r)

    g_rows.sort(key=key)
    e_rows.sort(key=key)
    for gr, er in zip(g_rows, e_rows):
        for c, a, b in zip(cols, gr, er):
            if a is None or b is None:
                assert a is None and b is None, (c, gr, er)
            elif isinstance(a, float) or isinstance(b, float):
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (c, gr, er)
            else:
                assert a == b, (c, gr, er)
