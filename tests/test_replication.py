"""Paging, upsert, ledger and drain semantics on small built tables."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from meterwise.operators import keys as kops
from meterwise.operators import ledger as led
from meterwise.operators import paging
from meterwise.operators.upsert import read_replica, upsert
from meterwise.plans import replicate as rp

SCHEMA = "dataid string, local_15min timestamp, loaded_at timestamp, grid double, grid_l1 double, grid_l2 double"
T0 = dt.datetime(2023, 6, 1)


def t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def fresh():
    return tempfile.mkdtemp(prefix="repl-")


def source(spark):
    # Made-up source rows: ties, repeats, corrections, null keys and NaN.
    rows = []
    for m in range(5):
        for k in range(40):
            rows.append((f"m{m}", t(15 * (k // 4)), t(15 * (k // 4) + 1), float(k), 0.5, 0.5))
    rows += [("m0", t(0), t(999), 7.0, None, None),          # correction, loaded later
             ("m1", t(0), t(1), float("nan"), 0.5, 0.5),    # NaN beats numbers on ties
             ("m2", t(15), t(16), 5.0, 0.5, 0.5),           # exact repeat below
             ("m2", t(15), t(16), 5.0, 0.5, 0.5),
             (None, t(30), t(31), 1.0, 0.5, 0.5),
             ("m3", None, t(31), 1.0, 0.5, 0.5)]
    return spark.createDataFrame(rows, SCHEMA)


def expected(df):
    return kops.latest_per_key(kops.non_null_keys(df, ["dataid", "local_15min"]),
                               ["dataid", "local_15min"], ["loaded_at", "grid", "grid_l1", "grid_l2"])


def same(a, b):
    cols = ["dataid", "local_15min", "loaded_at", "grid", "grid_l1", "grid_l2"]
    return a.select(*cols).exceptAll(b.select(*cols)).count() == 0 and \
        b.select(*cols).exceptAll(a.select(*cols)).count() == 0


def test_latest_per_key_ordering(spark):
    got = {(r.dataid, r.local_15min): r for r in expected(source(spark)).collect()}
    assert got[("m0", t(0))].grid == 7.0
    assert got[("m2", t(15))].grid == 7.0  # ties on loaded_at break by the greatest grid
    assert got[("m1", t(0))].grid != got[("m1", t(0))].grid  # NaN sorts above every number
    assert len([k for k in got if k[0] is None or k[1] is None]) == 0


@pytest.mark.parametrize("page_size,days", [(1, None), (7, None), (1, 1), (7, 1), (50, 2), (10_000, 32)])
def test_drain_equals_latest_per_key_for_any_page_size(spark, page_size, days):
    src = source(spark)
    # the same readings nearly a day later, so that pages cross midnight
    src = src.unionByName(src.withColumn("local_15min", F.expr("local_15min + INTERVAL 22 HOURS 45 MINUTES"))).coalesce(2)
    d = fresh()
    pages = rp.replicate(spark, src, f"{d}/r", f"{d}/l", page_size=page_size, days_per_commit=days)
    assert same(read_replica(spark, f"{d}/r"), expected(src))
    ledger = led.read_ledger(spark, f"{d}/l").orderBy("batchId").collect()
    assert [r.batchId for r in ledger] == list(range(1, pages + 1))
    assert ledger[0].startingOffset == "earliest"
    assert all(a.endingOffset == b.startingOffset for a, b in zip(ledger, ledger[1:]))
    if days:
        single = fresh()
        rp.replicate(spark, src, f"{single}/r", f"{single}/l", page_size=page_size)
        assert sorted(led.read_ledger(spark, f"{single}/l").collect()) == sorted(ledger)
    # An idle poll writes nothing.
    assert rp.replicate_step(spark, src, f"{d}/r", f"{d}/l", page_size) is None
    assert led.read_ledger(spark, f"{d}/l").count() == pages


def test_catching_up_writes_each_day_once(spark, monkeypatch):
    src = source(spark)
    for day in (1, 2, 3):
        src = src.unionByName(source(spark).withColumn("local_15min", F.expr(f"local_15min + INTERVAL {day} DAYS")))
    written = []

    def counting(*args, days, **kwargs):
        written.extend(days)
        return upsert(*args, days=days, **kwargs)
    monkeypatch.setattr(rp, "upsert", counting)
    d = fresh()
    assert rp.replicate(spark, src, f"{d}/r", f"{d}/l", page_size=7, days_per_commit=3) > 4
    assert sorted(written) == [dt.date(2023, 6, i) for i in (1, 2, 3, 4)]


def test_start_at_the_newest_page(spark):
    rows = [(f"m{i}", t(15 * i), t(15 * i), 1.0, 1.0, 1.0) for i in range(6)]
    # rows without a key are newer than all others
    rows += [(None, t(900 + i), t(900), 1.0, 1.0, 1.0) for i in range(5)]
    src = spark.createDataFrame(rows, SCHEMA)
    d = fresh()
    assert rp.replicate(spark, src, f"{d}/r", f"{d}/l", page_size=2, start="latest", days_per_commit=2) == 1
    grown = src.unionByName(spark.createDataFrame([("old", t(0), t(999), 1.0, 1.0, 1.0), ("new", t(90), t(999), 1.0, 1.0, 1.0)], SCHEMA))
    assert rp.replicate(spark, grown, f"{d}/r", f"{d}/l", page_size=2, start="latest", days_per_commit=2) == 1
    assert sorted(r.dataid for r in read_replica(spark, f"{d}/r").collect()) == ["m4", "m5", "new"]


def test_ties_larger_than_page_still_advance(spark):
    rows = [(f"m{i}", t(0), t(1), 1.0, 1.0, 1.0) for i in range(20)] + [("z", t(15), t(16), 1.0, 1.0, 1.0)]
    src = spark.createDataFrame(rows, SCHEMA)
    assert paging.page_end(src, None, 3) == "2023-06-01 00:00:00.0"
    assert paging.page_tie_safe(src, "2023-06-01 00:00:00", 3).count() == 21
    assert paging.page_end(src, "2023-06-01 00:15:00", 3) is None


def test_resume_from_ledger_and_empty_ledger(spark):
    empty = spark.createDataFrame([], led.LEDGER)
    assert tuple(led.resume_point(empty).first()) == (0, "earliest")
    ledger = spark.createDataFrame([(1, "earliest", "2023-06-01 01:00:00.0", 5),
                                    (2, "2023-06-01 01:00:00.0", "2023-06-01 02:00:00.0", 5),
                                    (2, "2023-06-01 01:00:00.0", "2023-06-01 02:00:00.0", 5)],
                                   led.LEDGER)
    assert tuple(led.resume_point(ledger).first()) == (2, "2023-06-01 02:00:00.0")
    audit = {r.batch_id: r for r in led.audit(ledger).collect()}
    assert audit[2].times_recorded == 2 and audit[1].starting_offset is None


def test_upsert_semantics(spark):
    d = fresh()
    target = spark.createDataFrame([("a", t(0), t(1), 1.0, 1.0, 1.0), ("b", t(0), t(1), 2.0, 2.0, 2.0),
                                    ("c", t(60 * 24), t(1), 3.0, 3.0, 3.0)], SCHEMA)
    upsert(spark, target, f"{d}/r")
    page = spark.createDataFrame([("a", t(0), t(5), None, 9.0, 9.0), ("new", t(0), t(5), 4.0, 4.0, 4.0),
                                  (None, t(0), t(5), 4.0, 4.0, 4.0)], SCHEMA)
    upsert(spark, page, f"{d}/r")
    once = sorted(read_replica(spark, f"{d}/r").collect())
    got = {r.dataid: r for r in once}
    assert set(got) == {"a", "b", "c", "new"}
    assert got["a"].grid is None and got["a"].grid_l1 == 9.0
    assert got["c"].grid == 3.0 and got["c"].day_id == dt.date(2023, 6, 2)
    upsert(spark, page, f"{d}/r")
    assert sorted(read_replica(spark, f"{d}/r").collect()) == once


def test_upsert_adds_columns_and_keeps_omitted_ones(spark):
    d = fresh()
    upsert(spark, spark.createDataFrame([("a", t(0), t(1), 1.0, 1.0, 1.0),
                                         ("b", t(0), t(1), 2.0, 2.0, 2.0)], SCHEMA), f"{d}/r")
    page = spark.createDataFrame([("a", t(0), t(9), 5.0, "checked"), ("n", t(0), t(9), 6.0, "checked")],
                                 "dataid string, local_15min timestamp, loaded_at timestamp, grid double, quality string")
    upsert(spark, page, f"{d}/r")
    got = {r.dataid: r for r in read_replica(spark, f"{d}/r").collect()}
    assert (got["a"].grid, got["a"].grid_l1, got["a"].quality) == (5.0, 1.0, "checked")
    assert (got["b"].quality, got["n"].grid_l1) == (None, None)


def test_new_keys_side_table_survives_replay(spark):
    d = fresh()
    upsert(spark, spark.createDataFrame([("a", t(0), t(1), 1.0, 1.0, 1.0)], SCHEMA), f"{d}/r")
    page = spark.createDataFrame([("a", t(0), t(2), 2.0, 1.0, 1.0), ("b", t(0), t(2), 2.0, 1.0, 1.0)], SCHEMA)
    upsert(spark, page, f"{d}/r", new_keys_path=f"{d}/side")
    upsert(spark, page, f"{d}/r", new_keys_path=f"{d}/side")
    side = spark.read.parquet(f"{d}/side").collect()
    assert [r.dataid for r in side] == ["b"]


def test_key_validation(spark):
    rows = kops.key_validation(source(spark)).collect()
    kinds = {(r.kind, r.dataid, r.local_15min): r.n_rows for r in rows}
    assert kinds[("repeated_key", "m2", t(15))] == 6
    assert kinds[("repeated_key", "m0", t(0))] == 5
    assert kinds[("null_key", None, t(30))] == 1 and kinds[("null_key", "m3", None)] == 1


def test_feed_lines(spark):
    from meterwise.operators.feed import feed_rejects, parse_feed
    # Made-up feed lines, good and bad.
    lines = [(0, "('100', '2023-07-01 10:15:00', 215)"), (1, "  ('100', '2023-07-01 10:30:00',-2.5)  "),
             (2, "('100', '2023-07-01 10:45:00', 1.5) # note"), (3, ""), (4, "('100', '2023-02-30 10:00:00', 1)"),
             (5, "('100', '2023-07-01 10:15:00', 1."), (6, "('', '2023-07-01 10:15:00', 1)")]
    df = spark.createDataFrame(lines, "line_no long, line string")
    good = {r.line_no: r.grid for r in parse_feed(df).collect()}
    assert good == {0: 215.0, 1: -2.5}
    assert feed_rejects(df).count() == 5


def test_continuous_stop_restart_gives_same_replica(spark):
    import threading

    from meterwise.streaming import replicate as sr
    src = source(spark)
    d = fresh()
    first = threading.Event()

    def stop_after_two(rows):
        if len(led.read_ledger(spark, f"{d}/l").collect()) >= 2:
            first.set()
    q = sr.start_continuous(spark, src, f"{d}/r", f"{d}/l", f"{d}/ck", page_size=30,
                            interval_ms=200, on_step=stop_after_two, days_per_commit=None)
    first.wait(120)
    q.stop()
    idle = threading.Event()
    q = sr.start_continuous(spark, src, f"{d}/r", f"{d}/l", f"{d}/ck", page_size=30,
                            interval_ms=200, on_step=lambda rows: rows or idle.set())
    idle.wait(300)
    q.stop()
    assert same(read_replica(spark, f"{d}/r"), expected(src))
    ids = sorted(r.batchId for r in led.read_ledger(spark, f"{d}/l").collect())
    assert ids == list(range(1, len(ids) + 1))


def test_page_bounds_reach_the_scan(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    page = rp.page_tie_safe(spark, d)
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    try:
        plan = page._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    assert "GreaterThanOrEqual(local_15min" in pushed and "LessThanOrEqual(local_15min" in pushed
    end = paging.page_end(rp.read_table(spark, d, "interval_usage"), "2023-07-15 12:00:00", 1000)
    assert end is not None and end > "2023-07-15 12:00:00"
    with pytest.raises(ValueError):
        paging.cursor_value("15/07/2023")
