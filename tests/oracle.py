"""Run a expected SQL text with DuckDB over a data folder and compare results."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["transactions", "transactions_incoming", "ledger", "risk_labels", "export_lines",
          "variable_definitions"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, (list, np.ndarray)):
        return tuple(v)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(x) for x in r) for r in df.astype(object).itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((0, "") if x is None else (1, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in r))


def assert_same(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns)
    assert len(got) == len(want)
    for a, b in zip(rows(got), rows(want)):
        for u, v in zip(a, b):
            if isinstance(u, float) and isinstance(v, float):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (a, b)
            else:
                assert u == v or str(u) == str(v), (a, b)
