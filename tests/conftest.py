"""Shared fixtures: one local Spark session, the test tables and a DuckDB runner."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from rootscope.session import build_session

TABLES = ["metric_points", "series_exports", "metric_catalog", "metric_sources",
          "watched_metrics", "alert_thresholds", "subscribers", "alert_rules",
          "incident_reports", "alert_records", "articles_archive", "article_searches",
          "alert_resolutions", "metric_history"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "rootscope-tests", master="local[4]",
        conf={"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


def duck(sql: str, source_dir: str, extra: dict[str, pd.DataFrame] | None = None) -> pd.DataFrame:
    """Run DuckDB SQL with every stored table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(source_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    for name, frame in (extra or {}).items():
        con.register(name, frame)
    return con.execute(sql).df()


def to_utc_naive(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for col in out.columns:
        if isinstance(out[col].dtype, pd.DatetimeTZDtype):
            out[col] = out[col].dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[col]):
            out[col] = out[col].astype("datetime64[us]")
    return out


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str],
                        rtol: float = 1e-7, atol: float = 1e-7) -> None:
    """Same rows by key, same columns, numbers within tolerance."""
    actual = to_utc_naive(actual)
    expected = to_utc_naive(expected)
    assert sorted(actual.columns) == sorted(expected.columns), (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.sort_values(keys, na_position="first").reset_index(drop=True)
    e = expected[list(actual.columns)].sort_values(keys, na_position="first").reset_index(drop=True)
    for col in actual.columns:
        left, right = a[col], e[col]
        if pd.api.types.is_float_dtype(left) or pd.api.types.is_float_dtype(right):
            pd.testing.assert_series_equal(left.astype(float), right.astype(float), check_names=False,
                                           rtol=rtol, atol=atol)
        elif pd.api.types.is_datetime64_any_dtype(left):
            assert (left.fillna(pd.Timestamp(0)) == right.fillna(pd.Timestamp(0))).all(), col
        else:
            lv = [_plain(v) for v in left]
            rv = [_plain(v) for v in right]
            lv = [list(v) if hasattr(v, "__len__") and not isinstance(v, str) else v for v in lv]
            rv = [list(v) if hasattr(v, "__len__") and not isinstance(v, str) else v for v in rv]
            bad = [i for i, (x, y) in enumerate(zip(lv, rv)) if x != y and not _num_eq(x, y)]
            assert not bad, (col, [(lv[i], rv[i]) for i in bad[:5]])


def _plain(v):
    """None for any missing marker; other values unchanged."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and v != v:
        return None
    return v


def _num_eq(x, y) -> bool:
    try:
        return int(x) == int(y) and float(x) == float(y)
    except (TypeError, ValueError):
        return False
