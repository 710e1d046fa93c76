"""Observed weather by an as-of join."""

import datetime as dt
import math
import random

import pytest

from meterwise.operators.weather import observed_weather
from meterwise.plans import featurize
from tests.conftest import assert_same_rows, tables_dir

START = dt.datetime(2023, 6, 1)


def test_latest_usable_observation_matches_brute_force(spark):
    rng = random.Random(4)
    sites = [("a", "Oslo", "x"), ("b", " OSLO ", "x"), ("c", "Århus", "x"), ("d", "Arhus", "x"), ("e", None, None), ("g", "Nowhere", "x")]
    values = [None, float("nan"), *map(float, range(20))]
    seen = [(rng.choice(["Oslo", "Århus"]), START + dt.timedelta(minutes=15 * rng.randrange(300)), rng.choice(values), rng.choice(values))
            for _ in range(150)]
    seen += seen[:40]  # repeated rows
    slots = [(m, START + dt.timedelta(minutes=15 * rng.randrange(-5, 320), seconds=rng.choice([0, 0, 7])), 1.0) for m in "abcdefg" * 60]

    def latest(city, at, column):
        usable = [(o[1], o[column]) for o in seen if o[0].lower() == city and o[1] <= at and o[column] is not None and not math.isnan(o[column])]
        return max(usable)[1] if usable else None

    places = {m: (city or "").strip().lower() for m, city, _ in sites}
    wanted = [(m, at, 1.0, latest(places.get(m), at, 2), latest(places.get(m), at, 3)) for m, at, _ in slots]
    out = observed_weather(spark.createDataFrame(slots, "dataid string, local_15min timestamp, total double"),
                           spark.createDataFrame(sites, "dataid string, city string, state string"),
                           spark.createDataFrame(seen, "city string, observed_at timestamp, temperature double, dew_point double"))
    assert out.columns == ["dataid", "local_15min", "total", "temperature", "dewPoint"]
    assert sorted(map(str, map(tuple, out.collect()))) == sorted(map(str, wanted))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_windows_with_observed_weather(spark, folder):
    assert_same_rows(featurize.featurize_observed_weather(spark, tables_dir(folder)), tables_dir(folder), featurize.OBSERVED_WEATHER_SQL)
