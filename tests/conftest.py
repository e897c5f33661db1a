"""Shared fixtures: one local Spark session, the data folders and DuckDB views."""

from __future__ import annotations

import math
import os
import tempfile
from pathlib import Path

import pytest

TABLES = ("listings", "calendar_days", "guest_reviews", "sentiment_words", "listing_scrapes", "language_words")


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    from lodgelens.session import build_session
    session = build_session("local[4]", app_name="lodgelens-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lodgelens-tests-"))
    yield session


@pytest.fixture
def scratch(spark):
    """A new shared folder for one test, below the session's checkpoint folder."""
    from lodgelens.session import run_folder
    return run_folder(spark, "tests")


def duck(data_dir: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    import datetime

    import numpy as np
    import pandas as pd
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        ts = v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
        return ts.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc)
        return v.replace(tzinfo=None)
    if isinstance(v, np.generic):
        return _norm(v.item())
    return v


def rows_of(pdf) -> list[tuple]:
    """Rows of a pandas frame as comparable tuples: NaN as None, floats to 9 places."""
    out = []
    for rec in pdf.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def sql_result(con, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and normalised rows of a DuckDB query."""
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def same_bag(a: list[tuple], b: list[tuple]) -> bool:
    return sorted(a, key=repr) == sorted(b, key=repr)
