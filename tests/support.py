"""Helpers: run reference SQL in DuckDB over the delivered tables and compare results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("yellow_trips", "yellow_trips_2023", "taxi_zones", "pipeline_events")


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        v = v.to_pydatetime().replace(tzinfo=None)
        # A date column may arrive as a midnight timestamp; both sides are normalised alike.
        return v.date() if v.time() == dt.time(0) else v
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.date() if v.time() == dt.time(0) else v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 6), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def _close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    return a == b


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), rows_of(pdf, list(pdf.columns))


def compare(spark_df, data_dir: str, sql: str, ordered: bool = False, tol: float = 1e-9) -> None:
    cols, srows = spark_rows(spark_df)
    ref = duckdb_result(data_dir, sql)
    assert list(ref.columns) == cols, f"columns differ: {cols} vs {list(ref.columns)}"
    rrows = rows_of(ref, cols)
    assert len(srows) == len(rrows), f"row counts differ: spark {len(srows)} vs expected {len(rrows)}"
    if not ordered:
        srows, rrows = sorted(srows, key=_key), sorted(rrows, key=_key)
    for i, (a, b) in enumerate(zip(srows, rrows)):
        for c, x, y in zip(cols, a, b):
            assert _close(x, y, tol), f"row {i} column {c}: spark {x!r} vs expected {y!r}\n{a}\n{b}"


def compare_frames(got, expected, tol: float = 1e-9) -> None:
    """Same columns (by name) and the same multiset of rows, doubles within ``tol``."""
    cols = expected.columns
    assert sorted(got.columns) == sorted(cols)
    a = sorted(rows_of(got.select(*cols).toPandas(), cols), key=_key)
    b = sorted(rows_of(expected.toPandas(), cols), key=_key)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for c, u, v in zip(cols, x, y):
            assert _close(u, v, tol), f"column {c}: {u!r} vs {v!r}\n{x}\n{y}"
