"""Operators against plain-Python brute force on random small inputs."""

import datetime as dt
import math
import tempfile

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from meterwise.operators import enrich
from meterwise.operators import windows as win
from meterwise.operators.readings import interval_readings
from meterwise.operators.slots import slot_totals
from meterwise.operators.upsert import read_replica, upsert
from meterwise.profiles import FEATURES

T0 = dt.datetime(2023, 6, 1)
SCHEMA = "dataid string, local_15min timestamp, loaded_at timestamp, grid double, grid_l1 double, grid_l2 double"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
WINDOW_SETTINGS = settings(max_examples=14, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.just(float("nan")), st.floats(-2, 5, allow_nan=False, width=32))
keyed = st.tuples(st.sampled_from(["a", "b", "c"]), st.integers(0, 200), values)


def _canon(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


@SETTINGS
@given(st.lists(keyed, max_size=30), st.lists(keyed, max_size=30))
def test_upsert_matches_dict_merge(spark, target, page):
    def rows(items, loaded):
        seen = {}
        for m, slot, g in items:
            seen[(m, slot)] = (m, T0 + dt.timedelta(minutes=15 * slot), T0 + dt.timedelta(hours=loaded), g, 1.0, None)
        return seen
    t_rows, p_rows = rows(target, 1), rows(page, 2)
    d = tempfile.mkdtemp(prefix="prop-")
    upsert(spark, spark.createDataFrame(list(t_rows.values()) or [("z", T0, T0, 0.0, 0.0, 0.0)], SCHEMA), f"{d}/r")
    upsert(spark, spark.createDataFrame(list(p_rows.values()), SCHEMA), f"{d}/r")
    want = dict(t_rows) if t_rows else {("z", -1): ("z", T0, T0, 0.0, 0.0, 0.0)}
    want.update(p_rows)
    got = sorted(tuple(_canon(v) for v in r[:6]) for r in read_replica(spark, f"{d}/r").collect())
    assert got == sorted(tuple(_canon(v) for v in r) for r in want.values())


@SETTINGS
@given(st.lists(keyed, max_size=60))
def test_slot_totals_match_brute_force(spark, items):
    rows = [(m, T0 + dt.timedelta(minutes=15 * (s % 7)), g) for m, s, g in items]
    df = spark.createDataFrame(rows, "dataid string, local_15min timestamp, grid double")
    got = {(r.dataid, r.local_15min): r.total for r in slot_totals(interval_readings(df)).collect()}
    sums = {}
    for m, t, g in rows:
        if g is None:
            continue
        f = float(np.float32(g))
        if f > 0 or math.isnan(f):
            sums[(m, t)] = sums.get((m, t), 0.0) + f
    want = {k: float(np.float32(v)) for k, v in sums.items()
            if not math.isnan(v) and float(np.float32(v)) > 0}
    assert got == want


@WINDOW_SETTINGS
@given(st.dictionaries(st.sampled_from(["a", "b"]),
                       st.lists(st.integers(0, 400), min_size=90, max_size=260, unique=True), min_size=1),
       st.sampled_from([None, 96, 97, 130, 4096]), st.booleans())
def test_sliding_windows_match_brute_force(spark, meters, chunk, contiguous):
    rows = [(m, T0 + dt.timedelta(minutes=15 * s), float(s + 1)) for m, slots in meters.items() for s in slots]
    slots = spark.createDataFrame(rows, "dataid string, local_15min timestamp, total float")
    feats = enrich.feature_columns(slots, spark.createDataFrame([], "day_id date")).select(
        "dataid", "local_15min", *FEATURES)
    got = {(r.dataid, r.local_15min): [v[FEATURES.index("total")] for v in r.feature_vector]
           for r in win.sliding_windows(feats, require_contiguous=contiguous, chunk=chunk).collect()}
    want = {}
    for m, ss in meters.items():
        ss = sorted(ss)
        for i in range(len(ss) - 95):
            if contiguous and ss[i + 95] - ss[i] != 95:
                continue
            want[(m, T0 + dt.timedelta(minutes=15 * ss[i]))] = [float(s + 1) for s in ss[i:i + 96]]
    assert got == want
