import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["stock_files", "stock_lines", "sheet_rows", "column_notes", "file_years"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("stockroom-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
    )
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="stockroom-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="stockroom-test-")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "isoformat"):
        ts = v
        if getattr(ts, "tzinfo", None) is not None:
            ts = ts.replace(tzinfo=None) if ts.utcoffset() is None else (ts - ts.utcoffset()).replace(tzinfo=None)
        return ("t", ts.isoformat())
    return v


def _key(row):
    return tuple(repr(("F", round(x[1], 6)) if isinstance(x, tuple) and x and x[0] == "f" else x) for x in row)


def _close(a, b, rel=1e-9):
    if isinstance(a, tuple) and a and a[0] == "f" and isinstance(b, tuple) and b and b[0] == "f":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= rel * max(abs(x), abs(y), 1e-300) or abs(x - y) < 1e-12
    if isinstance(a, tuple) and isinstance(b, tuple) and len(a) == len(b) and a[:1] != ("f",):
        return all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, columns, skip=()):
    """Compare two row multisets, floats within a relative tolerance."""
    keep = [i for i, c in enumerate(columns) if c not in skip]
    left = sorted((tuple(_norm(r[i]) for i in keep) for r in spark_rows), key=_key)
    right = sorted((tuple(_norm(r[i]) for i in keep) for r in duck_rows), key=_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs reference {len(right)}"
    for a, b in zip(left, right):
        assert all(_close(x, y) for x, y in zip(a, b)), f"rows differ:\n spark     {a}\n reference {b}"
