"""Helpers shared by the tests: sessions, test folders and result comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pandas as pd

from primeledger.sources.schemas import SCHEMAS

INPUT_TABLES = tuple(SCHEMAS)


def data_dir(name: str) -> str:
    """A test folder (sf0.001, sf0.01, sf0.1 or odd) under the folder named by TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``root`` registered as a view."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6) + 0.0
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).to_datetime64().astype("datetime64[us]").astype(str)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as normalised tuples: NaN and None are null, numbers rounded to 6 places."""
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-6, abs_tol=2e-6)
        except (TypeError, ValueError):
            return False
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def diff_results(got: pd.DataFrame, want: pd.DataFrame, ordered: bool = False, limit: int = 5) -> list[str]:
    """Differences between two results as readable lines; empty when they agree."""
    problems = []
    if list(got.columns) != list(want.columns):
        problems.append(f"columns {list(got.columns)} != {list(want.columns)}")
        common = [c for c in got.columns if c in set(want.columns)]
    else:
        common = list(got.columns)
    g, w = rows_of(got, common), rows_of(want, common)
    if len(g) != len(w):
        problems.append(f"row count {len(g)} != {len(w)}")
    if not ordered:
        g, w = sorted(g, key=_key), sorted(w, key=_key)
    shown = 0
    for a, b in zip(g, w):
        if not all(_close(x, y) for x, y in zip(a, b)):
            problems.append(f"got {a}\n     want {b}")
            shown += 1
            if shown >= limit:
                break
    return problems


def scratch_dir() -> str:
    """A fresh folder for one test run's outputs."""
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")
