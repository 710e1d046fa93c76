"""Laws that the jobs' results obey on the regular and odd tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise.plans import featurize as fz
from meterwise.plans import score as sc
from meterwise.profiles import FEATURES

from .conftest import tables_dir

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_counts_follow_coverage(spark, folder):
    d = tables_dir(folder)
    cov = {r.dataid: r.windows for r in fz.interval_window_coverage(spark, d).collect()}
    got = {r.dataid: r["count"] for r in fz.interval_sliding_windows(spark, d).groupBy("dataid").count().collect()}
    assert got == {k: v for k, v in cov.items() if v > 0}


@pytest.mark.parametrize("folder", FOLDERS)
def test_latest_is_last_sliding_window(spark, folder):
    d = tables_dir(folder)
    sliding = fz.interval_sliding_windows(spark, d)
    last = sliding.groupBy("dataid").agg(F.max("local_15min").alias("local_15min"))
    want = sliding.join(last, ["dataid", "local_15min"], "left_semi")
    got = fz.interval_latest_windows(spark, d)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_window_rows_match_feature_rows(spark, folder):
    d = tables_dir(folder)
    rows = {(r.dataid, r.local_15min): r for r in fz.interval_feature_rows(spark, d).collect()}
    for w in fz.interval_latest_windows(spark, d).limit(3).collect():
        keys = sorted(k for k in rows if k[0] == w.dataid)[-96:]
        assert keys[0][1] == w.local_15min
        for k, vec in zip(keys, w.feature_vector):
            assert [float(getattr(rows[k], f)) for f in FEATURES] == [float(v) for v in vec]
        assert (w.city, w.state) == (rows[keys[0]].city, rows[keys[0]].state)


@pytest.mark.parametrize("folder", FOLDERS)
def test_predictions_follow_each_windows_features(spark, folder):
    a = np.arange(10)
    for r in sc.model_inference(spark, tables_dir(folder)).collect():
        x = np.asarray(r.feature_vector, dtype=np.float64)
        want = (x[:, 7:8] * (a + 1) / 64 + (x[:, 6:7] - 60) * (a - 4) / 128).astype(np.float32)
        assert np.array_equal(np.asarray(r.appliance_predictions, dtype=np.float32), want)


def _rows(df):
    return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                   for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_usage_csv_round_trip(spark, folder):
    d = tables_dir(folder)
    assert _rows(sc.usage_csv_roundtrip(spark, d)) == _rows(sc.appliance_usage(spark, d))


def test_window_table_round_trip(spark):
    d = tables_dir("sf0.01")
    back = fz.window_roundtrip(spark, d)
    direct = fz.featurize_interval_batch(spark, d)
    assert back.schema == direct.schema
    assert back.exceptAll(direct).count() == 0 and direct.exceptAll(back).count() == 0


def test_interval_quarantine_law(spark):
    from meterwise.streaming.featurize import stream_interval_readings
    from meterwise.sources.lake import read_table
    d = tables_dir("odd")
    total = read_table(spark, d, "usage_replica").count()
    assert fz.interval_quarantine(spark, d).count() + stream_interval_readings(spark, d).count() == total


@pytest.mark.parametrize("folder", FOLDERS)
def test_stream_windows_equal_batch_windows(spark, folder):
    from meterwise.streaming import featurize as sf
    d = tables_dir(folder)
    pairs = [(sf.featurize_sensor_stream(spark, d), fz.sensor_sliding_windows(spark, d)),
             (sf.featurize_interval_stream(spark, d),
              fz._windows_job(spark, d, "usage_replica", "interval", "interval", "all"))]
    for stream, batch in pairs:
        assert stream.exceptAll(batch).count() == 0 and batch.exceptAll(stream).count() == 0
