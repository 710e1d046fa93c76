"""Model inference and reshaping into usage rows."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterwise import models
from meterwise.operators import scoring as sc
from meterwise.operators import windows as win
from meterwise.plans.score import score_windows
from meterwise.profiles import FEATURES, resolve_profile
from meterwise.sources.schemas import FEATURE_WINDOW


def windows(spark, n=3, matrix=None):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(n):
        m = matrix if matrix is not None else rng.uniform(0, 90, size=(96, 9)).astype(np.float32).tolist()
        rows.append((f"m{i}", dt.datetime(2023, 6, 1, 0, 0, 7), 15, "c", None, m))
    return spark.createDataFrame(rows, FEATURE_WINDOW)


def test_baseline_model_matches_formula(spark):
    w = windows(spark)
    scored = sc.add_predictions(w, models.baseline_model(), models.linear_loader).collect()
    a = np.arange(10)
    for r in scored:
        x = np.asarray(r.feature_vector, dtype=np.float64)
        want = (x[:, 7:8] * (a + 1) / 64 + (x[:, 6:7] - 60) * (a - 4) / 128).astype(np.float32)
        assert np.array_equal(np.asarray(r.appliance_predictions, dtype=np.float32), want)


def test_wrong_output_shape_fails(spark):
    def loader(_):
        return lambda x: np.zeros((x.shape[0], 96, 7), dtype=np.float32)
    with pytest.raises(Exception, match="predictions"):
        sc.add_predictions(windows(spark), b"x", loader).collect()


def test_model_loaded_once_per_task(spark, tmp_path):
    marker = tmp_path / "loads"

    def loader(artifact):
        with open(marker, "a") as f:
            f.write("x")
        return models.linear_loader(artifact)
    sc.add_predictions(windows(spark, 40).coalesce(1), models.baseline_model(), loader).collect()
    assert marker.read_text() == "x"


def test_scorable_filters_bad_shapes(spark):
    good = windows(spark, 1)
    bad = windows(spark, 1, matrix=[[1.0] * 9] * 95)
    assert sc.scorable(good.unionByName(bad)).count() == 1


def test_windows_are_cut_once_to_be_checked_and_scored(spark):
    slots = spark.range(100).select(F.lit("m").alias("dataid"), F.timestamp_seconds(F.col("id") * 900).alias("local_15min"),
                                    *[F.col("id").cast("float").alias(f) for f in FEATURES])
    ready = sc.scorable(win.sliding_windows(slots))
    assert ready._jdf.queryExecution().optimizedPlan().toString().count("slice(") == 1
    assert ready.count() == 5


def test_explode_times_names_clamp(spark):
    preds = [[float("nan"), -1.0, None] + [0.5] * 7] + [[1.0] * 10] * 95
    df = spark.createDataFrame(
        [("m", dt.datetime(2023, 6, 1, 0, 0, 7, 500), 15, "c", "s", preds), ("e", dt.datetime(2023, 6, 1), 15, "c", "s", []),
         ("n", dt.datetime(2023, 6, 1), 15, "c", "s", None)],
        "dataid string, local_15min timestamp, sliding_window int, city string, state string, "
        "appliance_predictions array<array<float>>")
    ex = sc.explode_predictions(df)
    assert ex.count() == 960
    rows = sc.usage_rows(df, "interval").collect()
    assert len(rows) == 864
    first = {r.appliance_name: r for r in rows if r.time == dt.datetime(2023, 6, 1, 0, 0, 7)}
    assert math.isnan(first["air_condition"].usage)
    assert first["dishwasher"].usage == 0.0 and first["dryer"].usage == 0.0
    assert "pool_pump" not in first
    last = max(r.time for r in rows)
    assert last == dt.datetime(2023, 6, 1, 0, 0, 7) + dt.timedelta(minutes=15 * 95)
    sensor = sc.usage_rows(df, "sensor").collect()
    assert {r.appliance_name for r in sensor} == {"refrigerator", "water_heater"} and len(sensor) == 192


def test_unknown_profile_fails_before_work():
    with pytest.raises(ValueError):
        resolve_profile("solar")


def test_scoring_plan_has_one_python_node(spark):
    usage = score_windows(windows(spark), models.baseline_model())
    plan = usage._jdf.queryExecution().executedPlan().toString()
    assert plan.count("MapInArrow") == 1 and "ArrowEvalPython" not in plan


def test_keep_window_start(spark):
    usage = score_windows(windows(spark, 2), models.baseline_model(), keep_window_start=True)
    assert usage.columns[:3] == ["dataid", "window_start", "time"]
    assert usage.groupBy("dataid", "window_start").count().filter(F.col("count") != 864).count() == 0


def test_city_shares_match_brute_force(spark):
    import os
    from collections import defaultdict

    from meterwise.plans import score as plans
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    usage = defaultdict(float)
    for r in plans.appliance_usage(spark, d).collect():
        usage[(r.city, r.appliance_name)] += r.usage
    totals = defaultdict(float)
    for (city, _), u in usage.items():
        totals[city] += u
    got = {(r.city, r.appliance_name): r for r in plans.appliance_share_by_city(spark, d).collect()}
    assert set(got) == set(usage)
    for k, r in got.items():
        assert math.isclose(r.energy_kwh, usage[k] * 0.25, rel_tol=1e-9)
        assert math.isclose(r.share, usage[k] / totals[k[0]], rel_tol=1e-9)
    for city in totals:
        assert math.isclose(sum(r.share for k, r in got.items() if k[0] == city), 1.0, rel_tol=1e-9)
