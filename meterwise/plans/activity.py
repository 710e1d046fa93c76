"""How many meters were active in any range of days, from small daily summaries.

Every load adds a summary for each day it touches: a theta sketch of the meters with
rows on that day.  Summaries merge, so repeated rows, repeated loads and their order
change nothing, and no range needs the readings again.  Up to 4,096 meters are counted
exactly, more with a standard error of 1.6 %; a summary has at most 32 KB.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date
from ..session import scratch_dir, use_utc
from ..sources.lake import read_table

#: Meters that a summary counts exactly, as a power of two.
LOG2_EXACT = 12
SUMMARY = "day_id date, meters binary"


def add_load(readings: DataFrame, path: str) -> None:
    """Add the summaries of a load of readings to those in ``path``."""
    meters = F.theta_sketch_agg("dataid", F.lit(LOG2_EXACT)).alias("meters")
    readings.groupBy(utc_date("local_15min").alias("day_id")).agg(meters).where("day_id IS NOT NULL").write.mode("append").parquet(path)


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY).parquet(path)


def _distinct(meters: Column) -> Column:
    return F.coalesce(F.theta_sketch_estimate(F.theta_union_agg(meters, F.lit(LOG2_EXACT))), F.lit(0)).cast("long")


def active_meters(summaries: DataFrame, first_day, last_day) -> int:
    """Distinct meters with rows from ``first_day`` to ``last_day``, both included."""
    days = summaries.where(F.col("day_id").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    return days.agg(_distinct(F.col("meters"))).first()[0]


def rolling_active_meters(summaries: DataFrame, spans=(7, 30)) -> DataFrame:
    """For every day with rows the distinct meters of the last ``spans`` days up to it."""
    merged = summaries.groupBy("day_id").agg(F.theta_union_agg("meters", F.lit(LOG2_EXACT)).alias("meters"))
    later = F.explode(F.sequence(F.lit(0), F.lit(max(spans) - 1))).alias("later")
    reached = merged.select("day_id", "meters", later).select(F.date_add("day_id", F.col("later")).alias("day_id"), "later", "meters")
    counts = [_distinct(F.when(F.col("later") < n, F.col("meters"))).alias(f"meters_{n}d") for n in spans]
    return reached.join(summaries.select("day_id").distinct(), "day_id", "left_semi").groupBy("day_id").agg(*counts)


def active_meters_rolling(spark: SparkSession, tables_dir: str, path: str | None = None, table: str = "usage_replica") -> DataFrame:
    """Summarize a table of readings and report the meters active in 7 and 30 days up to each day.

    With ``path`` the table is one more load of the summaries there."""
    use_utc(spark)
    path = path or scratch_dir(spark, "active-meters")
    add_load(read_table(spark, tables_dir, table), path)
    return rolling_active_meters(read_summaries(spark, path))


# DuckDB statement of the result while it is exact.
ACTIVE_METERS_SQL = """
WITH seen AS (SELECT DISTINCT dataid, CAST(local_15min AT TIME ZONE 'UTC' AS DATE) AS day_id FROM usage_replica)
SELECT d.day_id, COUNT(DISTINCT dataid) FILTER (WHERE s.day_id > d.day_id - 7) AS meters_7d, COUNT(DISTINCT dataid) AS meters_30d
FROM (SELECT DISTINCT day_id FROM seen) d JOIN seen s ON s.day_id BETWEEN d.day_id - 29 AND d.day_id GROUP BY d.day_id"""
