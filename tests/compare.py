"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["funnel_events", "site_sessions", "study_units", "cohort_export_lines"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql).df()


def _cell(x):
    """One comparable value; NULL and NaN both become None, because pandas
    cannot tell them apart in numeric columns on either side."""
    if x is None or x is pd.NaT or x is pd.NA:
        return None
    if isinstance(x, float) and math.isnan(x):
        return None
    if isinstance(x, (list, tuple, np.ndarray)):
        return tuple(_cell(y) for y in x)
    if isinstance(x, decimal.Decimal):
        return float(x)
    if isinstance(x, pd.Timestamp):
        return x.to_pydatetime().replace(tzinfo=None)
    if type(x) is datetime.date:  # pandas reads dates as midnights
        return datetime.datetime(x.year, x.month, x.day)
    if isinstance(x, np.generic):
        return _cell(x.item())
    return x


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    return [tuple(_cell(x) for x in rec) for rec in pdf.astype(object).itertuples(index=False, name=None)]


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def _close(a, b, rel=1e-7, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def assert_same(spark_df, expected: pd.DataFrame, ordered: bool = False, rel: float = 1e-7):
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g, e = _rows(got), _rows(expected)
    assert len(g) == len(e), (len(g), len(e))
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    for rg, re_ in zip(g, e):
        assert all(_close(a, b, rel=rel) for a, b in zip(rg, re_)), (rg, re_)
