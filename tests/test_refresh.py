"""Stored windows follow a replica that gains, corrects and loses usable readings."""

import datetime as dt
import random
import tempfile

from meterwise.plans.featurize import windows_from_readings
from meterwise.operators.readings import interval_readings
from meterwise.plans.refresh import refresh_windows, stored_windows
from meterwise.sources.lake import matching_paths
from meterwise.sources.schemas import INTERVAL_SOURCE

START = dt.datetime(2023, 6, 1)


def at(slot):
    return START + dt.timedelta(minutes=15 * slot)


def test_refreshed_windows_equal_a_full_run(spark):
    rng = random.Random(3)
    holidays = spark.createDataFrame([(START.date(),)], "day_id date")
    sites = spark.createDataFrame([("a", "Oslo", "x"), ("b", None, None)], "dataid string, city string, state string")
    out = tempfile.mkdtemp(prefix="refresh-")
    # the latest version of each row: a, b and c have a window, d is one slot short
    rows = {(m, s): (at(s), float(s % 7 + 1)) for m, n in (("a", 120), ("b", 97), ("c", 96), ("d", 95)) for s in range(n)}

    def refresh():
        replica = spark.createDataFrame([(m, at(s), loaded, grid, None, None) for (m, s), (loaded, grid) in rows.items()], INTERVAL_SOURCE)
        found = refresh_windows(spark, replica, holidays, sites, out).collect()
        full = windows_from_readings(interval_readings(replica), holidays, sites)
        assert sorted(map(str, stored_windows(spark, out).collect())) == sorted(map(str, full.collect()))
        return {r.dataid: r.status for r in found}, {r.dataid: r for r in found}

    assert stored_windows(spark, out).count() == 0
    assert refresh()[0] == {"a": "new", "b": "new", "c": "new"}
    assert refresh()[0] == {}

    rows["a", 3] = at(500), 99.0  # older than a's latest window
    rows["b", 50] = at(500), 99.0
    rows["c", 50] = at(500), None  # c falls short of a window
    rows["d", 95] = at(500), 1.0
    status, found = refresh()
    assert status == {"b": "changed", "c": "withdrawn", "d": "new"}
    assert found["c"][2:] == (None,) * 5
    assert refresh()[0] == {}

    rows["c", 200] = at(600), 1.0
    rows["b", 60] = at(600), float("nan")  # the window reaches back one slot
    assert refresh()[0] == {"b": "changed", "c": "new"}

    for step in range(3):
        for _ in range(15):
            rows[rng.choice("abcde"), rng.randrange(150)] = at(700 + step), rng.choice([None, 0.0, 2.0, 3.0])
        refresh()


def test_incomplete_runs_are_passed_over(spark):
    out = tempfile.mkdtemp(prefix="refresh-")
    replica = spark.createDataFrame([("a", at(s), at(s), 1.0, None, None) for s in range(96)], INTERVAL_SOURCE)
    dims = spark.createDataFrame([], "day_id date"), spark.createDataFrame([], "dataid string, city string, state string")
    # what a run leaves that failed before its end
    spark.range(1).selectExpr("'a' AS dataid", "'changed' AS status").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{out}/raw/run=1")
    assert stored_windows(spark, out).count() == 0
    assert [r.status for r in refresh_windows(spark, replica, *dims, out).collect()] == ["new"]
    assert len(matching_paths(spark, f"{out}/raw/run=*")) == 2
    assert stored_windows(spark, out).count() == 1
