"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "payments",
    "payment_messages",
    "prediction_log",
    "drift_reference",
    "account_embeddings",
    "earlier_embeddings",
    "scoring_times",
    "model_runs",
    "booster_trees",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, (int, float, str, bytes))):
        seq = v.tolist() if hasattr(v, "tolist") else v
        if isinstance(seq, list):
            return tuple(_norm(x) for x in seq)
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float)) else f"{v:.9e}") for v in row)


def assert_same(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected.itertuples(index=False)), key=_key)
    assert len(a) == len(b), (len(a), len(b))
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            _same(x, y, rel, abs_tol, (ra, rb))


def _same(x, y, rel, abs_tol, ctx):
    if isinstance(x, tuple) and isinstance(y, tuple):
        assert len(x) == len(y), ctx
        for a, b in zip(x, y):
            _same(a, b, rel, abs_tol, ctx)
    elif isinstance(x, float) or isinstance(y, float):
        assert x is not None and y is not None and math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol), ctx
    else:
        assert x == y, ctx
