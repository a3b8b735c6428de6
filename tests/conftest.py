"""Shared fixtures: one local Spark session, DuckDB views over the test tables, a frame comparer."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from featureforge.session import local_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(data_root(), scale)


def odd_dir() -> str | None:
    for candidate in (os.path.join(data_root(), "odd"),
                      os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")):
        if os.path.isdir(candidate):
            return candidate
    return None


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=8, app="featureforge-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ff-test-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if pd.api.types.is_integer_dtype(s) and pd.api.types.is_extension_array_dtype(s):
            # Nullable integers: Spark hands these over as float64 with NaN, DuckDB as Int32 with NA.
            s = s.astype("float64") if s.isna().any() else s.astype("int64")
            out[c] = s
        if pd.api.types.is_float_dtype(s):
            out[c] = s.astype(float).round(9)
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else s
        elif s.dtype == object:
            out[c] = s.map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else
                           (tuple(v.tolist()) if hasattr(v, "tolist") else tuple(v) if isinstance(v, (list, tuple)) else v))
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows {len(actual)} != {len(expected)}"
    a, e = _norm(actual), _norm(expected)
    keys = [c for c in a.columns if not pd.api.types.is_float_dtype(a[c])]
    floats = [c for c in a.columns if pd.api.types.is_float_dtype(a[c])]

    def order(frame: pd.DataFrame) -> pd.DataFrame:
        tmp = frame.copy()
        for c in keys:
            tmp[f"__k_{c}"] = tmp[c].astype(str)
        for c in floats:
            tmp[f"__k_{c}"] = tmp[c].astype(float).round(6)
        cols = [f"__k_{c}" for c in keys + floats]
        return tmp.sort_values(cols, na_position="first").drop(columns=cols).reset_index(drop=True)

    a, e = order(a), order(e)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if x is None or (isinstance(x, float) and math.isnan(x)):
                assert y is None or (isinstance(y, float) and math.isnan(y)) or pd.isna(y), (c, i, x, y)
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert y is not None and not pd.isna(y), (c, i, x, y)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9), (c, i, x, y)
            else:
                if isinstance(x, (datetime.date, pd.Timestamp)) or isinstance(y, (datetime.date, pd.Timestamp)):
                    assert pd.Timestamp(x) == pd.Timestamp(y), (c, i, x, y)
                    continue
                if hasattr(x, "item"):
                    x = x.item()
                if hasattr(y, "item"):
                    y = y.item()
                assert str(x) == str(y) or x == y, (c, i, x, y)


def compare_with_sql(spark, func, sql: str, folder: str) -> None:
    actual = func(spark, folder).toPandas()
    expected = duck(folder).sql(sql).df()
    assert_frames_match(actual, expected)
