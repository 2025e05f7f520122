"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``,
``sf0.1`` and ``odd``; it has no default.
"""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from cardwatch.session import local_session


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="cardwatch-tests-")
    session = local_session("cardwatch-tests", cores=4, checkpoint_dir=checkpoints)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``tables_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(df, columns=None):
    """Rows of a pandas frame as sorted tuples of comparable values:
    instants and dates as UTC-naive microsecond timestamps, floats rounded."""
    import datetime
    import math

    import pandas as pd

    columns = list(columns or df.columns)

    def value(v):
        if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
            return None
        if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
            v = pd.Timestamp(v)
        if isinstance(v, pd.Timestamp):
            if v.tzinfo is not None:
                v = v.tz_convert("UTC").tz_localize(None)
            return v.value // 1000
        if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
            v = v.tolist()
        if isinstance(v, float):
            return v
        if isinstance(v, dict):
            return tuple(sorted((k, value(x)) for k, x in v.items()))
        if isinstance(v, (list, tuple)):
            return tuple(value(x) for x in list(v))
        return v

    rows = [tuple(value(v) for v in row) for row in df[columns].itertuples(index=False, name=None)]
    return sorted(rows, key=repr)


def same_rows(got, expected) -> bool:
    """Canonical rows of two pandas frames equal, floats within 1e-9
    relative (so a sum taken in another order still matches)."""
    import math

    def coarse(row):
        return repr(tuple(round(v, 3) if isinstance(v, float) else v for v in row))

    a = sorted(canonical(got), key=coarse)
    b = sorted(canonical(expected), key=coarse)
    if len(a) != len(b):
        return False
    for ra, rb in zip(a, b):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                    return False
            elif x != y:
                return False
    return True
