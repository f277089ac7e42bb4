"""Shared fixtures: one local Spark session and DuckDB runs of the same rules.

The folder holding sf0.001, sf0.01 and sf0.1 comes from TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import pytest

from roadlens.session import build_session

TABLES = (
    "tmc_counts", "era5_hourly", "station_hourly", "ksi_persons",
    "police_collisions", "score_requests", "gazetteer",
)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="roadlens-tests-")
    session = build_session(
        "roadlens-tests",
        master="local[*]",
        shuffle_partitions=8,
        conf={"spark.driver.memory": "8g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    yield session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture
def tmp_out(tmp_path) -> str:
    return str(tmp_path)


def duck_query(sql: str, data_dir: str):
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _cell(v, digits: int = 6) -> str:
    """One value as comparable text: NULL and NaN alike, whole floats as
    integers (pandas turns nullable integers into floats), floats rounded."""
    import math

    import pandas as pd

    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return "<null>"
    if hasattr(v, "isoformat"):
        text = str(v)
        return text[:-9] if text.endswith(" 00:00:00") else text
    if isinstance(v, float):
        r = round(v, digits)
        return str(int(r)) if r == int(r) else repr(r)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _cell(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return str([_cell(x, digits) for x in list(v)])
    return str(v)


def _close_enough(a, b) -> bool:
    """Same rows, with floats equal to a relative 1e-6 (sums may run in
    another order in each engine)."""
    import numpy as np
    import pandas as pd

    floats = [c for c in a.columns if a[c].dtype.kind == "f" or b[c].dtype.kind == "f"]
    other = [c for c in a.columns if c not in floats]

    def prep(df):
        df = df.copy()
        for c in other:
            df[c] = df[c].map(_cell)
        for c in floats:
            df[c] = pd.to_numeric(df[c], errors="coerce").astype(float)
            df["_r_" + c] = df[c].round(3)
        keys = other + ["_r_" + c for c in floats]
        return df.sort_values(keys, na_position="first").reset_index(drop=True)

    x, y = prep(a), prep(b)
    if not all((x[c] == y[c]).all() for c in other):
        return False
    return all(np.allclose(x[c], y[c], rtol=1e-6, atol=1e-9, equal_nan=True) for c in floats)


def normalise(pdf, columns=None, digits: int = 6):
    pdf = pdf.copy()
    if columns is not None:
        pdf = pdf[columns]
    for c in pdf.columns:
        pdf[c] = pdf[c].map(lambda v: _cell(v, digits))
    return pdf.sort_values(list(pdf.columns)).reset_index(drop=True)


def assert_same_rows(spark_df, sql: str, data_dir: str, digits: int = 6):
    got = spark_df.toPandas()
    want = duck_query(sql, data_dir)
    assert sorted(got.columns) == sorted(want.columns)
    a = normalise(got, digits=digits)
    b = normalise(want, list(got.columns), digits=digits)
    assert len(a) == len(b), (len(a), len(b))
    if a.equals(b) or _close_enough(got, want[list(got.columns)]):
        return
    diff = a.merge(b, how="outer", indicator=True)
    bad = diff[diff["_merge"] != "both"]
    assert bad.empty, bad.head(10).to_string()
