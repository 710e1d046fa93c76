"""Streaming windows: split invariance, restart, late rows."""

import datetime as dt
import tempfile
import time

import numpy as np
import pytest
from pyspark.sql import functions as F
from meterwise.operators import enrich
from meterwise.operators import windows as win
from meterwise.operators.readings import interval_readings, sensor_readings
from meterwise.operators.slots import slot_totals
from meterwise.operators.upsert import upsert
from meterwise.profiles import FEATURES
from meterwise.sources import sinks
from meterwise.sources.lake import read_stream_table, table_exists
from meterwise.sources.schemas import REPLICA, SENSOR_SAMPLE
from meterwise.streaming.featurize import (read_all_windows, sensor_reading_stream, start_featurize_stream,
                                           stream_interval_readings)

T0 = dt.datetime(2023, 6, 1)


def readings(spark, meter, start, n):
    rows = [(meter, T0 + dt.timedelta(minutes=15 * (start + i)), T0, float(i + 1), None, None, None)
            for i in range(n)]
    return spark.createDataFrame(rows, REPLICA)


def dims(spark):
    hol = spark.createDataFrame([(dt.date(2023, 6, 1),)], "day_id date")
    meta = spark.createDataFrame([("a", "c", "s")], "dataid string, city string, state string")
    return hol, meta


def run(spark, lake, out, late="append"):
    hol, meta = dims(spark)
    stream = interval_readings(read_stream_table(spark, lake, "usage_replica", REPLICA, max_files_per_trigger=1))
    q = start_featurize_stream(spark, stream, hol, meta, out, "interval", late)
    q.awaitTermination()
    assert q.exception() is None


def batch_windows(spark, df):
    hol, meta = dims(spark)
    rows = enrich.feature_columns(
        df.groupBy("dataid", "local_15min").agg(F.sum("grid").cast("float").alias("total")), hol)
    w = win.sliding_windows(rows.select("dataid", "local_15min", *FEATURES))
    return enrich.attach_location(w, enrich.metadata_dedup(meta)).select(*win.WINDOW_COLUMNS)


def test_split_and_restart_match_batch(spark):
    base = tempfile.mkdtemp(prefix="stream-")
    lake, out = f"{base}/lake", f"{base}/out"
    table = f"{lake}/usage_replica.parquet"
    first, second = readings(spark, "a", 0, 60), readings(spark, "a", 60, 40)
    other = readings(spark, "b", 0, 100)
    first.unionByName(other.limit(50)).coalesce(1).write.parquet(table)
    run(spark, lake, out)
    assert sinks.read_windows(spark, out).count() == 0
    second.coalesce(1).write.mode("append").parquet(table)
    other.subtract(other.limit(50)).coalesce(1).write.mode("append").parquet(table)
    run(spark, lake, out)
    got = sinks.read_windows(spark, out)
    assert got.filter(F.col("dataid") == "a").count() == 5
    assert got.groupBy("dataid", "local_15min").count().filter("count > 1").count() == 0
    want = batch_windows(spark, interval_readings(first.unionByName(second).unionByName(other)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    b = got.filter(F.col("dataid") == "b").first()
    assert (b.city, b.state) == ("UA", "UA")


def test_late_rows_append_or_set_aside(spark):
    for late, expect in [("append", 2), ("set_aside", 1)]:
        base = tempfile.mkdtemp(prefix="late-")
        lake, out = f"{base}/lake", f"{base}/out"
        table = f"{lake}/usage_replica.parquet"
        readings(spark, "a", 1, 96).coalesce(1).write.parquet(table)
        run(spark, lake, out, late)
        readings(spark, "a", 0, 1).coalesce(1).write.mode("append").parquet(table)
        run(spark, lake, out, late)
        assert sinks.read_windows(spark, out).count() == expect
    aside = sinks.read_late_readings(spark, out).first()
    assert (aside.dataid, aside.local_15min, aside.grid, aside.readings) == ("a", T0, 1.0, 1)


def test_sensor_slots_stay_whole_and_late_readings_are_kept(spark):
    """Files cut quarter hours anywhere; the result is that of one file."""
    # made-up samples: three a quarter hour, over 130 quarter hours
    samples = [("m", "t", (T0 + dt.timedelta(minutes=5 * i)).strftime("%Y-%m-%dT%H:%M:%SZ"), float(i % 7 + 1))
               for i in range(390)]
    base = tempfile.mkdtemp(prefix="sensor-")
    lake, out = f"{base}/lake", f"{base}/out"

    def deliver(rows):
        spark.createDataFrame(rows, SENSOR_SAMPLE).coalesce(1).write.mode("append").parquet(f"{lake}/sensor_samples.parquet")
        hol, meta = dims(spark)
        query = start_featurize_stream(spark, sensor_reading_stream(spark, lake), hol, meta, out, "sensor")
        query.awaitTermination()
        assert query.exception() is None
        return read_all_windows(spark, meta, out)

    first = [s for i, s in enumerate(samples[:301]) if i not in (10, 299)]
    deliver(first)
    got = deliver([samples[299], *samples[301:]])
    hol, meta = dims(spark)
    rows = sensor_readings(spark.createDataFrame([s for i, s in enumerate(samples) if i != 10], SENSOR_SAMPLE))
    slots = enrich.feature_columns(slot_totals(rows), hol, "sensor")
    want = enrich.attach_location(win.sliding_windows(slots.select("dataid", "local_15min", *FEATURES)), enrich.metadata_dedup(meta))
    want = want.select(*win.WINDOW_COLUMNS)
    assert got.count() == 130 - 95
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    assert sinks.read_late_readings(spark, out).count() == 0
    after = deliver([samples[10]])
    assert after.exceptAll(want).count() == 0 and want.exceptAll(after).count() == 0
    assert [(r.grid, r.readings) for r in sinks.read_late_readings(spark, out).collect()] == [(samples[10][3], 1)]


def test_table_of_new_keys_delivers_each_key_once(spark):
    base = tempfile.mkdtemp(prefix="tail-")
    replica, side = f"{base}/usage_replica.parquet", f"{base}/new_keys.parquet"
    upsert(spark, readings(spark, "a", 0, 5), replica, new_keys_path=side)
    assert stream_interval_readings(spark, base, "new_keys", f"{base}/out").count() == 5
    upsert(spark, readings(spark, "a", 3, 5), replica, new_keys_path=side)  # two corrections, three new keys
    got = stream_interval_readings(spark, base, "new_keys", f"{base}/out")
    assert (got.count(), got.select("local_15min").distinct().count()) == (8, 8)


def _sensor_stream(spark, lake, rows, out, **options):
    spark.createDataFrame(rows, SENSOR_SAMPLE).coalesce(1).write.mode("append").parquet(f"{lake}/sensor_samples.parquet")
    hol, meta = dims(spark)
    return start_featurize_stream(spark, sensor_reading_stream(spark, lake), hol, meta, out, "sensor", **options)


def _samples(first, n):
    """Made-up samples, one a quarter hour."""
    return [("m", "t", (T0 + dt.timedelta(minutes=15 * i)).strftime("%Y-%m-%dT%H:%M:%SZ"), 1.0) for i in range(first, first + n)]


def test_reading_from_the_future_stops_no_meter(spark):
    base = tempfile.mkdtemp(prefix="future-")
    lake, out = f"{base}/lake", f"{base}/out"
    for rows in (_samples(0, 100), [("m", "t", "2099-01-01T00:00:00Z", 5.0)], _samples(100, 100)):
        _sensor_stream(spark, lake, rows, out).awaitTermination()
    _, meta = dims(spark)
    assert read_all_windows(spark, meta, out).count() == 200 - 95
    aside = sinks.read_late_readings(spark, out).collect()
    assert [(r.local_15min.year, r.grid, r.reason) for r in aside] == [(2099, 5.0, "dated after it came")]


def test_quiet_meter_is_closed_once(spark):
    base = tempfile.mkdtemp(prefix="quiet-")
    lake, out = f"{base}/lake", f"{base}/out"

    def windows():
        return sinks.read_windows(spark, out) if table_exists(spark, f"{out}/raw/_spark_metadata") else spark.createDataFrame([], "x int")

    # the second delivery goes on where the timer closed the first
    for rows, expected in ((_samples(0, 120), 25), (_samples(120, 100), 125)):
        query = _sensor_stream(spark, lake, rows, out, trigger_once=False, quiet_minutes=0.02)
        until = time.time() + 40
        while time.time() < until and windows().count() < expected:
            time.sleep(0.5)
        time.sleep(2)
        query.stop()
        assert windows().count() == windows().distinct().count() == expected
    assert sinks.read_late_readings(spark, out).isEmpty()
