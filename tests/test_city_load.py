"""Hourly load of cities from a stream with late, repeated and corrected readings."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterwise.sources.schemas import INTERVAL_SOURCE
from meterwise.sources.sinks import checkpoint_path
from meterwise.streaming.city_load import CITY_LOAD_SQL, city_load_stream, read_city_load, read_set_aside
from tests.conftest import duck_result, spark_rows, tables_dir

ROUNDED = f"SELECT * REPLACE (round(energy_kwh, 6) AS energy_kwh) FROM ({CITY_LOAD_SQL})"


def rounded(df):
    return spark_rows(df.withColumn("energy_kwh", F.round("energy_kwh", 6)))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_city_load(spark, folder):
    assert rounded(city_load_stream(spark, tables_dir(folder))) == duck_result(tables_dir(folder), ROUNDED)[1]


def test_micro_batches_and_restarts_change_nothing(spark):
    folder = tables_dir("sf0.001")
    lake, out = (tempfile.mkdtemp(prefix="city-load-") for _ in range(2))
    spark.read.parquet(f"{folder}/meter_sites.parquet").write.parquet(f"{lake}/meter_sites.parquet")
    rows = spark.read.parquet(f"{folder}/interval_usage.parquet")
    days = [None, "2023-06-09", "2023-06-20", "2023-07-21", "2023-08-02", None]
    for run in (range(3), range(3, 5)):  # the second run goes on after a restart
        for i in run:
            part = rows if days[i] is None else rows.where(F.col("loaded_at") >= F.lit(days[i]).cast("timestamp"))
            part = part if days[i + 1] is None else part.where(F.col("loaded_at") < F.lit(days[i + 1]).cast("timestamp"))
            part.coalesce(1).write.mode("append").parquet(f"{lake}/interval_usage.parquet")
        found = city_load_stream(spark, lake, out, files_per_trigger=1)
    assert rounded(found) == duck_result(folder, ROUNDED)[1]


def test_corrections_replace_and_odd_rows_are_set_aside(spark):
    t = dt.datetime(2023, 6, 1, 10, 0)
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    nan, inf = float("nan"), float("inf")
    batches = [
        [("a", t, t, 4.0), ("a", t, t, 4.0), ("b", t, t, 2.0), ("b", t + hour, t + hour, inf), ("c", t, t, None), ("a", t + 2 * hour, t + 2 * hour, 8.0),
         (None, t, t, 1.0), ("a", None, t, 1.0), ("a", t + hour, t, 1.0), ("d", t, t + hour, 1.0), ("d", t, t + hour, nan)],
        [("a", t, t + day, 12.0), ("b", t + hour, t + day, 1.0), ("a", t + 2 * hour, t + day, 0.0), ("c", t, t + 7 * day, 16.0),
         ("b", t, t + 7 * day + hour, 9.0)]]
    lake, out = (tempfile.mkdtemp(prefix="city-load-") for _ in range(2))
    spark.createDataFrame([("a", " OSLO", "x"), ("b", "Oslo ", "x"), ("c", None, "x")], "dataid string, city string, state string").write.parquet(f"{lake}/meter_sites.parquet")
    results = []
    for rows in batches:
        (spark.createDataFrame([(*r, None, None) for r in rows], INTERVAL_SOURCE).coalesce(1)
         .write.mode("append").parquet(f"{lake}/interval_usage.parquet"))
        results.append({(r.city, r.hour): (r.meters, r.readings, r.energy_kwh) for r in city_load_stream(spark, lake, out).collect()})
    assert results[0] == {("oslo", t): (2, 2, 1.5), ("oslo", t + hour): (1, 1, inf), ("oslo", t + 2 * hour): (1, 1, 2.0)}
    assert results[1] == {("oslo", t): (2, 2, 3.5), ("oslo", t + hour): (1, 1, 0.25), (None, t): (1, 1, 4.0)}
    assert read_city_load(spark, out).count() == 3
    assert sorted(r.reason for r in read_set_aside(spark, out).collect()) == ["ahead_of_load", "no_meter", "no_time", "too_late"]


def test_a_meters_week_is_one_state(spark):
    t = dt.datetime(2023, 6, 1)
    lake, out = (tempfile.mkdtemp(prefix="city-load-") for _ in range(2))
    spark.createDataFrame([("a", "Oslo", "x")], "dataid string, city string, state string").write.parquet(f"{lake}/meter_sites.parquet")
    rows = [("a", t + dt.timedelta(days=i), t + dt.timedelta(days=i), 1.0, None, None) for i in range(7)]
    spark.createDataFrame(rows, INTERVAL_SOURCE).coalesce(1).write.parquet(f"{lake}/interval_usage.parquet")
    assert city_load_stream(spark, lake, out).count() == 7
    assert spark.read.format("statestore").load(checkpoint_path(out)).count() == 1
