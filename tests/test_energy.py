"""Energy figures that count every slot once, and exact medians."""

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F
from meterwise.operators import quantiles
from meterwise.operators import windows as win
from meterwise.plans.featurize import interval_slot_totals
from meterwise.profiles import FEATURES

START = dt.datetime(2023, 6, 1)


@pytest.mark.parametrize("n", [95, 96, 97, 192, 200])
def test_covering_windows_count_each_slot_once(spark, n):
    rows = spark.range(n).select(F.lit("m").alias("dataid"), F.timestamp_seconds(F.col("id") * 1800).alias("local_15min"),
                                 *[F.col("id").cast("float").alias(f) for f in FEATURES])
    seen = []
    for w in win.covering_windows(rows).collect():
        assert len(w.slot_times) == len(w.feature_vector) == 96
        seen += [r[0] for r in w.feature_vector][-w.counted:]
    assert sorted(seen) == (list(range(n)) if n >= 96 else [])


def _slots(spark, rows):
    return spark.createDataFrame(rows, "dataid string, local_15min timestamp, total float")


@pytest.mark.parametrize("accuracy", [3, 10_000])
def test_medians_match_brute_force(spark, monkeypatch, accuracy):
    monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
    rng = random.Random(accuracy)
    groups = {"one": [4.0], "even": [1.0, 2.0, 2.0, 9.0], "ties": [1.0] * 50 + [2.0] * 51, "half": [1.0] * 50 + [2.0] * 50,
              **{f"g{n}": [rng.choice([rng.random(), round(rng.random(), 1)]) for _ in range(n)] for n in (999, 1000, 4001)}}
    df = spark.createDataFrame([(g, v) for g, own in groups.items() for v in [*own, None]], "g string, v double").repartition(7)
    out = {r.g: (r.n, r.result) for r in quantiles.median(df, ["g"], "v").collect()}
    assert out == {g: (len(own), statistics.median(own)) for g, own in groups.items()}
