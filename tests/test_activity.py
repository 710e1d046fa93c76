"""Active meters from daily summaries."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from meterwise.plans import activity
from tests.conftest import assert_same_rows, duck_result, spark_rows, tables_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_counts(spark, folder):
    assert_same_rows(activity.active_meters_rolling(spark, tables_dir(folder)), tables_dir(folder), activity.ACTIVE_METERS_SQL)


def test_loads_in_any_split_and_order_give_the_same(spark):
    folder = tables_dir("sf0.001")
    path = tempfile.mkdtemp(prefix="activity-") + "/summaries"
    rows = spark.read.parquet(f"{folder}/usage_replica.parquet")
    for part in (2, 0, 1, 2):  # one load comes twice
        activity.add_load(rows.where(F.pmod(F.xxhash64("dataid", "local_15min"), F.lit(3)) == part), path)
    summaries = activity.read_summaries(spark, path)
    assert spark_rows(activity.rolling_active_meters(summaries)) == duck_result(folder, activity.ACTIVE_METERS_SQL)[1]
    july = rows.where("local_15min >= '2023-07-01' AND local_15min < '2023-08-01'").select("dataid").distinct().count()
    assert activity.active_meters(summaries, "2023-07-01", dt.date(2023, 7, 31)) == july
    assert activity.active_meters(summaries, "1999-07-01", "1999-07-31") == 0


def test_many_meters_are_counted_within_five_percent(spark):
    path = tempfile.mkdtemp(prefix="activity-") + "/summaries"
    days = spark.range(400_000).selectExpr("CAST(id % 100000 AS STRING) AS dataid", "timestamp'2023-06-01' + make_interval(0, 0, 0, id DIV 40000) AS local_15min")
    activity.add_load(days, path)
    exact = [len({i % 100_000 for i in range(max(0, d - 6) * 40_000, (d + 1) * 40_000)}) for d in range(10)]
    found = [r.meters_7d for r in activity.rolling_active_meters(activity.read_summaries(spark, path)).orderBy("day_id").collect()]
    assert all(abs(f / e - 1) < 0.05 for f, e in zip(found, exact, strict=True))
