"""Shared fixtures: one local Spark session per test run, and the folder of
test tables taken from TEST_DATA_DIR."""

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest

from barlab.session import local_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["train_bars", "extra_bars", "feed_bars", "prediction_template", "asset_details", "feature_memo", "stored_keys"]


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-")
    os.environ.setdefault("PYSPARK_PYTHON", "python")
    s = local_session(cores=8, shuffle_partitions=8, app="barlab-tests", warehouse=os.path.join(scratch, "warehouse"))
    s.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield s


def duck(scale: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir(scale)}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys, rtol=1e-6, atol=1e-9):
    """Compare two result frames as sets of rows keyed by ``keys``; floats
    within tolerance, NULL and NaN equal."""
    assert sorted(got.columns) == sorted(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    cols = list(got.columns)
    g = got[cols].sort_values(keys, na_position="first").reset_index(drop=True)
    w = want[cols].sort_values(keys, na_position="first").reset_index(drop=True)
    bad = []
    for c in cols:
        for i, (a, b) in enumerate(zip(g[c].tolist(), w[c].tolist())):
            a, b = _norm(a), _norm(b)
            if a is None or b is None:
                ok = a is None and b is None
            elif isinstance(a, float) or isinstance(b, float):
                ok = math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
            else:
                ok = a == b
            if not ok:
                bad.append((c, i, a, b))
                if len(bad) > 5:
                    break
    assert not bad, bad
