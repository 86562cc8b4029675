import datetime as dt
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def tables_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def tables_dir(scale: str = "sf0.01") -> str:
    return os.path.join(tables_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .appName("lastmile-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    return v


def normalised(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck_rows(sql: str, scale: str = "sf0.01", tables=None):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    folder = tables_dir(scale) if tables is None else tables
    for name in ("geo_dim", "shipments", "delivery_tasks", "mart_history", "upload_files", "upload_lines"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same_rows(df, expected_rows):
    got = normalised(spark_rows(df))
    exp = normalised(expected_rows)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, diff[:5]
