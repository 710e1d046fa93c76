"""Observed weather for meter readings, by an as-of join.

A slot takes the latest usable observation of its meter's city at or before its
time.  Meters of a city share their times, so the join is made once for each city and
time, and a city with most of the meters costs no more than others; the slots then
look up their city and time, which spreads them over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .enrich import metadata_dedup

#: The model's features and the observed columns that they come from.
OBSERVED = {"temperature": "temperature", "dewPoint": "dew_point"}


def _place(city: str) -> Column:
    """A city's name as weather stations and meter sites share it."""
    return F.lower(F.trim(F.col(city)))


def latest_observations(times: DataFrame, observations: DataFrame) -> DataFrame:
    """For each distinct (place, at) of ``times`` every feature's latest usable
    observation, however old.

    Null and NaN aren't usable, each column on its own.  Of several observations at
    one time the greatest counts.  Without any the feature is null.
    """
    seen = observations.select(
        _place("city").alias("place"), F.col("observed_at").alias("at"),
        *[F.when(~F.isnan(c), F.col(c)).cast("double").alias(f) for f, c in OBSERVED.items()])
    merged = (seen.unionByName(times.select("place", "at"), allowMissingColumns=True)
              .groupBy("place", "at").agg(*[F.max(f).alias(f) for f in OBSERVED]))
    before = Window.partitionBy("place").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    return merged.select("place", "at", *[F.last(f, ignorenulls=True).over(before).alias(f) for f in OBSERVED])


def observed_weather(slots: DataFrame, metadata: DataFrame, observations: DataFrame) -> DataFrame:
    """``slots`` with the observed ``temperature`` and ``dewPoint`` of their meter's city.

    They are null for meters without a known city and where nothing was observed yet.
    """
    placed = slots.join(metadata_dedup(metadata).select("dataid", _place("city").alias("place")), "dataid", "left")
    times = placed.where("place IS NOT NULL").select("place", F.col("local_15min").alias("at")).distinct()
    found = latest_observations(times, observations).withColumnRenamed("at", "local_15min")
    return placed.join(found, ["place", "local_15min"], "left").select(*slots.columns, *OBSERVED)
