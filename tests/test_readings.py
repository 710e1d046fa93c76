"""Reading cleaning, time handling and slot totals on small built rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from meterwise.functions.timefmt import next_quarter_hour, offset_text, parse_sample_time
from meterwise.operators import readings as rd
from meterwise.operators.slots import slot_totals



def ts(s):
    return dt.datetime.fromisoformat(s)


def test_next_quarter_hour_known_answers(spark):
    df = spark.createDataFrame([(t,) for t in [
        "2021-07-05T23:05:12.000Z", "2021-07-05T23:48:00.000Z", "2016-01-21T17:15:00Z",
        "2023-12-31T23:59:59Z", "2023-06-01T10:00:00+02:00", "2023-06-01 10:00:00"]], "t string")
    got = [r[0] for r in df.select(next_quarter_hour(parse_sample_time("t"))).collect()]
    assert got == [ts("2021-07-05 23:15:00"), ts("2021-07-06 00:00:00"), ts("2016-01-21 17:30:00"),
                   ts("2024-01-01 00:00:00"), ts("2023-06-01 08:15:00"), ts("2023-06-01 10:15:00")]


def test_unusable_sample_times_are_null(spark):
    # Made-up malformed times for the test.
    bad = ["", "junk", "2023-02-30T10:00:00Z", "2023-06-01T25:00:00Z", "2023-06-01", "x" * 300,
           "2023-06-01T10:00:00", None]
    df = spark.createDataFrame([(t,) for t in bad], "t string")
    assert all(r[0] is None for r in df.select(parse_sample_time("t")).collect())


def test_offset_text_format(spark):
    df = spark.createDataFrame([(ts("2023-07-01 00:00:00"),), (ts("2023-07-01 00:00:00.250000"),)],
                               "t timestamp")
    assert [r[0] for r in df.select(offset_text("t")).collect()] == [
        "2023-07-01 00:00:00.0", "2023-07-01 00:00:00.25"]


@pytest.mark.parametrize("schema,expect", [
    ("dataid string, local_15min timestamp, grid double, grid_l1 double, grid_l2 double", 3.0),
    ("dataid string, local_15min timestamp, grid_l1 double, grid_l2 double", 1.5),
    ("dataid string, local_15min timestamp, grid_l1 double", 1.0),
    ("dataid string, local_15min timestamp, grid_l2 double", 2.0),
])
def test_grid_layouts(spark, schema, expect):
    cols = [c.split()[0] for c in schema.split(", ")]
    values = {"dataid": "1", "local_15min": ts("2023-06-01 00:00:00"), "grid": 3.0,
              "grid_l1": 1.0, "grid_l2": 2.0}
    df = spark.createDataFrame([tuple(values[c] for c in cols)], schema)
    assert rd.interval_readings(df).first()["grid"] == expect


def test_missing_grid_columns_fail(spark):
    df = spark.createDataFrame([("1", ts("2023-06-01 00:00:00"))], "dataid string, local_15min timestamp")
    with pytest.raises(ValueError):
        rd.interval_readings(df)


def test_one_null_leg_drops_row(spark):
    df = spark.createDataFrame([("1", ts("2023-06-01 00:00:00"), None, 2.0)],
                               "dataid string, local_15min timestamp, grid_l1 double, grid_l2 double")
    assert rd.interval_readings(df).count() == 0
    assert rd.interval_quarantine(df).first()["reason"] == "null_grid"


def test_cleaning_keeps_positive_and_nan(spark):
    t = ts("2023-06-01 00:00:00")
    rows = [("a", t, 1.0), ("b", t, None), ("c", t, 0.0), ("d", t, -1.0), ("e", t, float("nan")),
            (None, t, 1.0), ("g", None, 1.0), ("h", t, 1e-50)]
    df = spark.createDataFrame(rows, "dataid string, local_15min timestamp, grid double")
    kept = {r["dataid"] for r in rd.interval_readings(df).collect()}
    assert kept == {"a", "e"}
    reasons = {r["dataid"]: r["reason"] for r in rd.interval_quarantine(df).collect()}
    assert reasons == {"b": "null_grid", "c": "not_positive", "d": "not_positive", None: "null_key",
                       "g": "null_key", "h": "not_positive"}


def test_leg_text_parsing(spark):
    # Made-up export rows with padded, empty and non-numeric text.
    rows = [("1", "2023-06-01 00:00:00", " 1.000 ", "3.000"),
            ("2", "2023-06-01T00:15:00Z", "NaN", "1.0"),
            ("3", "2023-06-01 00:30:00", "n/a", "1.0"),
            ("4", "NULL", "1.0", "1.0"),
            ("5", "2023-06-01 00:45:00", "-1.0", "0.5"),
            ("6", "", "1.0", "1.0"),
            ("7", "2023-06-01 01:00:00", "", "1.0")]
    df = spark.createDataFrame(rows, "dataid string, local_15min string, grid_l1 string, grid_l2 string")
    got = {r["dataid"]: r["grid"] for r in rd.leg_readings(df).collect()}
    assert got["1"] == 2.0 and math.isnan(got["2"]) and set(got) == {"1", "2"}
    reasons = {r["dataid"]: r["reason"] for r in rd.leg_quarantine(df).collect()}
    assert reasons == {"3": "bad_leg", "4": "bad_time", "5": "not_positive", "6": "bad_time", "7": "bad_leg"}
    assert rd.leg_readings(df).count() + rd.leg_quarantine(df).count() == df.count()


def test_sensor_selection_is_exact(spark):
    rows = [("m1", "MAIN", "2023-06-01T00:00:01Z", 1.0), ("m1", "main", "2023-06-01T00:00:01Z", 1.0),
            ("m2", "MAIN", "2023-06-01T00:00:01Z", 1.0), ("m1", "MAIN", None, 1.0)]
    df = spark.createDataFrame(rows, "meter_id string, meter_type string, time string, usage double")
    assert rd.sensor_readings(df, ["m1"], ["MAIN"]).count() == 1
    assert rd.sensor_quarantine(df).first()["reason"] == "null_time"


def test_slot_totals_sum_in_double_and_drop_nan(spark):
    t = ts("2023-06-01 00:00:00")
    rows = [("a", t, 0.1), ("a", t, 0.2), ("a", t, 0.1), ("b", t, 1.0), ("b", t, float("nan")),
            ("c", t, 1.0), ("c", ts("2023-06-01 00:07:00"), 1.0)]
    readings = rd.interval_readings(spark.createDataFrame(rows, "dataid string, local_15min timestamp, grid double"))
    got = {(r["dataid"], r["local_15min"]): r["total"] for r in slot_totals(readings).collect()}
    import numpy as np
    expect = float(np.float32(float(np.float32(0.1)) * 2 + float(np.float32(0.2))))
    assert got[("a", t)] == expect
    assert ("b", t) not in got
    assert len([k for k in got if k[0] == "c"]) == 2


def test_quarantine_plus_readings_is_input(spark):
    rows = [("m", "MAIN", "2023-06-01T00:00:01Z", 1.0), ("m", "MAIN", "bad", 1.0),
            ("m", "MAIN", "2023-06-01T00:00:01Z", None), ("m", "SOLAR", "2023-06-01T00:00:01Z", -1.0),
            ("m", "MAIN", "2023-06-01T00:00:01Z", float("nan"))]
    df = spark.createDataFrame(rows, "meter_id string, meter_type string, time string, usage double")
    assert rd.sensor_readings(df).count() + rd.sensor_quarantine(df).count() == len(rows)
    assert rd.sensor_readings(df).filter(F.isnan("grid")).count() == 1


def test_text_interval_table_casts_leniently(spark):
    # Made-up CSV-like rows with unreadable values.
    rows = [("1", "2023-06-01 00:00:00", "1.5"), ("2", "not a time", "1.0"), ("3", "2023-06-01 00:15:00", "n/a")]
    df = spark.createDataFrame(rows, "dataid string, local_15min string, grid string")
    got = rd.interval_readings(df).collect()
    assert [(r.dataid, r.grid) for r in got] == [("1", 1.5)]
    assert {r.dataid: r.reason for r in rd.interval_quarantine(df).collect()} == {"2": "null_key", "3": "null_grid"}
