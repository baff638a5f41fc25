"""Order-insensitive comparison of a Spark result with a DuckDB reference query."""

from __future__ import annotations

import datetime as dt
import decimal
import math

from pyspark.sql import DataFrame


def _norm(v, digits: int = 9):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits) if abs(v) < 1e12 else float(f"{v:.{digits + 3}g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df: DataFrame):
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_duck(con, sql: str):
    return sorted((tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()), key=_key)


def assert_same_rows(df: DataFrame, con, sql: str, columns: list[str] | None = None,
                     rel_tol: float = 1e-9):
    if columns is not None:
        assert df.columns == columns, df.columns
    got = rows_of_spark(df)
    want = rows_of_duck(con, sql)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)


def assert_frames_close(got: DataFrame, want: DataFrame, rel_tol: float = 1e-9):
    """Order-insensitive equality of two Spark results, floats within ``rel_tol``."""
    a, b = rows_of_spark(got), rows_of_spark(want)
    assert len(a) == len(b), (len(a), len(b))
    for g, w in zip(a, b):
        for x, y in zip(g, w):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-9), (g, w)
            else:
                assert x == y, (g, w)
