"""Enrichment and count-based windows on small built rows."""

import datetime as dt
import random

from pyspark.sql import functions as F

from meterwise.operators import enrich
from meterwise.operators import windows as win
from meterwise.operators.readings import interval_readings
from meterwise.plans import featurize as fz
from meterwise.profiles import FEATURES


def _slots(spark, meter, n, start="2023-06-01 00:00:00", step=15, shuffle=False):
    t0 = dt.datetime.fromisoformat(start)
    rows = [(meter, t0 + dt.timedelta(minutes=step * i), float(i + 1)) for i in range(n)]
    if shuffle:
        random.Random(7).shuffle(rows)
    return spark.createDataFrame(rows, "dataid string, local_15min timestamp, total float")


def _rows(spark, slots):
    dates = spark.createDataFrame([(dt.date(2023, 6, 2),)], "day_id date")
    return enrich.feature_columns(slots, dates, "interval").select("dataid", "local_15min", *FEATURES)


def test_window_counts_95_96_97(spark):
    for n, expect in [(95, 0), (96, 1), (97, 2)]:
        rows = _rows(spark, _slots(spark, "m", n))
        assert win.sliding_windows(rows).count() == expect
        assert win.latest_windows(rows).count() == min(expect, 1)


def test_windows_order_and_label_on_shuffled_input(spark):
    rows = _rows(spark, _slots(spark, "m", 97, shuffle=True))
    ws = win.sliding_windows(rows).orderBy("local_15min").collect()
    assert ws[0]["local_15min"] == dt.datetime(2023, 6, 1, 0, 0)
    totals = [r[FEATURES.index("total")] for r in ws[1]["feature_vector"]]
    assert totals == [float(i) for i in range(2, 98)]
    assert all(len(r) == 9 for r in ws[0]["feature_vector"])
    assert ws[0]["sliding_window"] == 15


def test_latest_equals_last_sliding_window(spark):
    rows = _rows(spark, _slots(spark, "m", 130))
    last = win.sliding_windows(rows).orderBy(F.col("local_15min").desc()).first()
    latest = win.latest_windows(rows).first()
    assert latest["local_15min"] == last["local_15min"]
    assert latest["feature_vector"] == last["feature_vector"]


def test_contiguity_and_coverage(spark):
    a = _slots(spark, "m", 100)
    gap = _slots(spark, "m", 1, start="2023-06-10 00:00:00")
    rows = _rows(spark, a.unionByName(gap))
    assert win.sliding_windows(rows).count() == 6
    assert win.sliding_windows(rows, require_contiguous=True).count() == 5
    cov = win.window_coverage(a.unionByName(gap)).first()
    assert (cov["slots"], cov["windows"], cov["gaps"]) == (101, 6, 1)


def test_calendar_and_holiday(spark):
    slots = spark.createDataFrame([("m", dt.datetime(2021, 1, 3, 12, 0), 1.0),
                                   ("m", dt.datetime(2021, 7, 5, 0, 0), 1.0)],
                                  "dataid string, local_15min timestamp, total float")
    cal = spark.createDataFrame([("2021-07-05", "x"), ("2021-07-05", "dup"), ("07/04/2021", "bad")],
                                "day_id string, name string")
    dates = enrich.holiday_dates(cal)
    assert dates.count() == 1
    rows = {r["local_15min"].day: r for r in enrich.feature_columns(slots, dates).collect()}
    assert (rows[3]["dayofweek"], rows[3]["weekofyear"], rows[3]["is_holiday"]) == (1.0, 53.0, 0.0)
    assert rows[5]["is_holiday"] == 1.0


def test_weather_is_stable_and_in_range(spark):
    slots = _slots(spark, "m", 3000)
    a = enrich.weather_features(slots, "interval")
    b = enrich.weather_features(slots.repartition(7), "interval")
    assert a.exceptAll(b).count() == 0
    r = a.agg(F.min("temperature"), F.max("temperature"), F.min("dewPoint"), F.max("dewPoint"),
              F.count_distinct("temperature")).first()
    assert (r[0], r[1], r[2], r[3], r[4]) == (32, 83, 28, 43, 52)
    s = enrich.weather_features(slots, "sensor").agg(F.min("temperature"), F.max("dewPoint")).first()
    assert s[0] >= 43 and s[1] <= 65


def test_location_rules(spark):
    meta = spark.createDataFrame([("1", None, "TX"), ("1", "Austin", "TX"), ("2", "b", "Z"),
                                  ("2", "B", "Z"), ("2", "B", "Z")], "dataid string, city string, state string")
    meters = spark.createDataFrame([("1",), ("2",), ("3",), (None,)], "dataid string")
    got = {r["dataid"]: (r["city"], r["state"]) for r in enrich.location_lookup(meters, meta).collect()}
    assert got == {"1": (None, "TX"), "2": ("B", "Z"), "3": ("UA", "UA")}


def test_feature_rows_order(spark):
    slots = _slots(spark, "m", 2)
    meta = spark.createDataFrame([("m", "c", "s")], "dataid string, city string, state string")
    dates = spark.createDataFrame([], "day_id date")
    df = enrich.feature_rows(slots, dates, meta)
    assert df.columns == ["dataid", "local_15min", "city", "state", *FEATURES]
    assert dict(df.dtypes)["total"] == "float"


def test_batch_plan_has_no_python(spark):
    import os
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    plan = fz.interval_latest_windows(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = fz.interval_readings(spark, d)._jdf.queryExecution().executedPlan().toString()
    assert "IsNotNull(local_15min)" in scan.split("PushedFilters:")[1]
    assert "ReadSchema: struct<dataid:string,local_15min:timestamp,grid:double>" in scan


def test_csv_dimensions(spark, tmp_path):
    from meterwise.sources.dimensions import read_holidays, read_metadata
    (tmp_path / "holidays.csv").mkdir()
    (tmp_path / "holidays.csv" / "part-0.csv").write_text(
        "holiday_date,label\n2021-07-05,observed\n2021-07-05,repeat\n07/04/2021,bad\n")
    (tmp_path / "sites.csv").mkdir()
    (tmp_path / "sites.csv" / "part-0.csv").write_text(
        "dataid,city,state,notes\n7,Austin,TX,\n7,austin,TX,x\n8,,CA,\n")
    days = [r.day_id for r in read_holidays(spark, str(tmp_path), "holidays", fmt="csv").collect()]
    assert days == [dt.date(2021, 7, 5)]
    meta = enrich.metadata_dedup(read_metadata(spark, str(tmp_path), "sites", fmt="csv"))
    assert {r.dataid: (r.city, r.state) for r in meta.collect()} == {"7": ("Austin", "TX"), "8": (None, "CA")}


def test_sliding_windows_collect_each_slot_once(spark):
    """Windows are slices of collected slots, not a list gathered anew for every row."""
    rows = spark.createDataFrame([("a", dt.datetime(2023, 6, 1), *[1.0] * len(FEATURES))],
                                 "dataid string, local_15min timestamp, " + ", ".join(f"{f} float" for f in FEATURES))
    plan = win.sliding_windows(rows)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if line.strip(" :+-").startswith("Window ")]
    assert windows and not any("collect_list" in line for line in windows)


def _odd_readings(spark):
    """Made-up readings: one meter over several chunks with gaps, repeats and a NaN, one too short, and null keys."""
    t0 = dt.datetime(2023, 6, 1)
    rows = [("long", t0 + dt.timedelta(minutes=15 * i), 1.0 + i % 7) for i in range(4300) if i % 500]
    rows += rows[:30] + [("long", t0 + dt.timedelta(minutes=15), float("nan")), ("short", t0, 1.0), (None, t0, 1.0), ("long", None, 1.0), ("long", t0, None)]
    return interval_readings(spark.createDataFrame(rows, "dataid string, local_15min timestamp, grid double"))


def test_windows_of_odd_readings(spark):
    """Slots dealt out before they get their features give the windows of one task per meter."""
    holidays = spark.createDataFrame([(dt.date(2023, 6, 2),)], "day_id date")
    sites = spark.createDataFrame([("long", None, "TX"), ("long", None, "TX")], "dataid string, city string, state string")
    readings = _odd_readings(spark)
    want = win.sliding_windows(fz.slot_features(readings, holidays, "interval"), chunk=None)
    for which, windows in (("all", 4195), ("contiguous", 3435)):
        got = fz.windows_from_readings(readings, holidays, sites, which=which)
        assert got.where("city IS NULL AND state = 'TX'").count() == got.count() == windows
        assert got.select(want.columns).exceptAll(want).isEmpty()


def test_sliding_windows_shuffle_totals_only(spark):
    """Features follow from a slot's meter, time and total, so they are added after all shuffles."""
    holidays = spark.createDataFrame([], "day_id date")
    sites = spark.createDataFrame([], "dataid string, city string, state string")
    windows = fz.windows_from_readings(_odd_readings(spark), holidays, sites, which="all")
    plan = windows._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("RepartitionByExpression")
    assert "weekofyear" in above and below and "weekofyear" not in below
