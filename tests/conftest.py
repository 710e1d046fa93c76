import datetime
import math
import os
import time

import duckdb
import pytest

from meterwise.session import local_session

DATA_DIR = os.environ["TEST_DATA_DIR"]

# Collected timestamps are rendered in the process zone; keep it UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def tables_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark():
    session = local_session("meterwise-tests", cores="4", partitions=4)
    yield session


def _canon(v):
    if v is None:
        return "null"
    if isinstance(v, float):
        return "nan" if math.isnan(v) else repr(float(v))
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "item"):
        return _canon(v.item())
    return str(v)


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    return con


def spark_rows(df):
    return sorted(tuple(_duck_value(v) for v in r) for r in df.collect())


def _duck_value(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return _canon(v)


def duck_result(folder: str, sql: str):
    cur = duck(folder).execute(sql)
    names = [d[0] for d in cur.description]
    rows = sorted(tuple(_duck_value(v) for v in r) for r in cur.fetchall())
    return names, rows


def assert_same_rows(df, folder: str, sql: str):
    names, want = duck_result(folder, sql)
    got = spark_rows(df)
    assert list(df.columns) == names
    assert len(got) == len(want), (len(got), len(want))
    diff = [(g, w) for g, w in zip(got, want) if g != w]
    assert not diff, diff[:5]
