"""Comparison helpers: Spark results against DuckDB statements."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["contacts", "assignment2", "acts", "actions"]


def sf_dir(name: str) -> str:
    """A folder of test tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def duck_frame(data_dir: str, sql: str) -> pd.DataFrame:
    return duck(data_dir).execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    try:
        from decimal import Decimal

        if isinstance(v, Decimal):
            return float(v)
    except ImportError:
        pass
    if v is pd.NaT:
        return None
    return v


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str], rel: float = 1e-9, abs_tol: float = 1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    assert list(expected.columns) == cols, (list(expected.columns), cols)
    assert len(got) == len(expected), (len(got), len(expected))
    g = sorted(rows_of(got, cols), key=lambda r: tuple((x is None, x) for x in (r[cols.index(k)] for k in key)))
    e = sorted(rows_of(expected, cols), key=lambda r: tuple((x is None, x) for x in (r[cols.index(k)] for k in key)))
    for rg, re_ in zip(g, e):
        for name, a, b in zip(cols, rg, re_):
            if isinstance(a, float) or isinstance(b, float):
                if a is None or b is None:
                    assert a is None and b is None, (name, rg, re_)
                else:
                    assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol), (name, rg, re_)
            else:
                if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
                    a, b = (pd.Timestamp(v).tz_localize(None) for v in (a, b))
                assert a == b, (name, rg, re_)


def compare_sql(spark_df, data_dir: str, sql: str, key: list[str], **tol):
    assert_same_rows(spark_df, duck_frame(data_dir, sql), key, **tol)
