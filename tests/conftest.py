"""Shared fixtures: one local session and a DuckDB connection over the
tables of a test-data folder.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pandas as pd
import pytest

from tickframe.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    """A scale's folder; the folder of odd rows falls back to sf0.01 when
    the data root has none."""
    path = os.path.join(DATA_ROOT, scale)
    if scale == "odd" and not os.path.isdir(path):
        return os.path.join(DATA_ROOT, "sf0.01")
    return path


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="tickframe-tests")
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def counted(spark, rows, schema):
    """A table of ``rows``, and how many of them were read so far."""
    read = spark.sparkContext.accumulator(0)

    def seen(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 3).map(seen), schema), read


def canonical(df: pd.DataFrame) -> pd.DataFrame:
    """Rows as sorted text, numbers rounded to 9 places, dates as text."""
    df = df.copy()
    for c in df.columns:
        kind = str(df[c].dtype)
        if df[c].dtype.kind in "fiub" or kind in ("Int64", "Int32", "Int16", "Float64", "boolean"):
            df[c] = pd.to_numeric(df[c].astype("Float64"), errors="coerce").astype(float).round(9)
        elif df[c].dtype == object:
            sample = df[c].dropna()
            if len(sample) and isinstance(sample.iloc[0], dt.date):
                df[c] = pd.to_datetime(df[c])
        if str(df[c].dtype).startswith("datetime64"):
            df[c] = df[c].dt.strftime("%Y-%m-%d %H:%M:%S.%f")
    df = df.astype(str)
    return df.sort_values(list(df.columns)).reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, expected: pd.DataFrame) -> None:
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    a, b = canonical(got), canonical(expected)
    if not a.equals(b):
        merged = a.merge(b, how="outer", indicator=True)
        raise AssertionError("rows differ:\n" + merged[merged["_merge"] != "both"].head(10).to_string())
