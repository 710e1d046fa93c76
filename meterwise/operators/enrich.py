"""Dimensions and per-slot features.

Holidays and meter metadata are joined as dimension tables.  The holiday
calendar is a set of dates, bounded by the years it covers, and is broadcast
only after its size is checked.  Metadata has one row per meter and grows
with the fleet, so its join is left to the planner (adaptive execution
broadcasts it at run time when it is small).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns
from ..functions.weather import weather_columns
from ..profiles import FEATURES, resolve_profile

UNKNOWN_LOCATION = "UA"
# A calendar of distinct dates stays tiny (366 rows per year covered); above
# this many rows it is joined without a broadcast.
HOLIDAY_BROADCAST_LIMIT = 200_000


def holiday_dates(calendar: DataFrame) -> DataFrame:
    """Distinct valid ``yyyy-MM-dd`` dates of the calendar's first column."""
    first = F.col(calendar.columns[0]).cast("string")
    day = F.when(first.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                 F.try_to_date(first, "yyyy-MM-dd"))
    return (calendar.select(day.alias("day_id"))
            .filter(F.col("day_id").isNotNull()).distinct())


def _calendar_side(dates: DataFrame) -> DataFrame:
    if dates.count() <= HOLIDAY_BROADCAST_LIMIT:
        return F.broadcast(dates)
    return dates


def holiday_flag(slots: DataFrame, dates: DataFrame, ts: str = "local_15min") -> DataFrame:
    """Add ``is_holiday`` (1 or 0) for the UTC date of each slot label."""
    cal = _calendar_side(dates.select(F.col("day_id").alias("_hday")).distinct()
                         .withColumn("_hit", F.lit(1)))
    joined = slots.join(cal, F.to_date(F.col(ts)) == F.col("_hday"), "left")
    return (joined.withColumn("is_holiday", F.coalesce(F.col("_hit"), F.lit(0)))
            .drop("_hday", "_hit"))


def metadata_dedup(metadata: DataFrame) -> DataFrame:
    """One ``(city, state)`` per meter: the smallest distinct pair, comparing
    city then state, nulls first, by code point with nothing trimmed."""
    pair = F.min(F.struct(F.col("city"), F.col("state"))).alias("loc")
    return (metadata.select("dataid", "city", "state")
            .groupBy("dataid").agg(pair)
            .select("dataid", "loc.city", "loc.state"))


def attach_location(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add city and state from deduplicated metadata.

    Meters absent from the metadata get ``'UA'`` for both; a known meter's
    null city or state stays null.
    """
    loc = locations.select("dataid", F.col("city").alias("_city"),
                           F.col("state").alias("_state"), F.lit(True).alias("_known"))
    known = F.col("_known").isNotNull()
    return (df.join(loc, "dataid", "left")
            .withColumn("city", F.when(known, F.col("_city")).otherwise(F.lit(UNKNOWN_LOCATION)))
            .withColumn("state", F.when(known, F.col("_state")).otherwise(F.lit(UNKNOWN_LOCATION)))
            .drop("_city", "_state", "_known"))


def location_lookup(meters: DataFrame, metadata: DataFrame) -> DataFrame:
    """City and state for each distinct non-null meter id."""
    ids = meters.select("dataid").filter(F.col("dataid").isNotNull()).distinct()
    return attach_location(ids, metadata_dedup(metadata))


def calendar_features(slots: DataFrame) -> DataFrame:
    cols = calendar_columns()
    return slots.select("dataid", "local_15min", *[c.alias(n) for n, c in cols.items()])


def weather_features(slots: DataFrame, profile="interval") -> DataFrame:
    prof = resolve_profile(profile)
    cols = weather_columns(prof)
    return slots.select("dataid", "local_15min", *[c.alias(n) for n, c in cols.items()])


def feature_columns(df: DataFrame, dates: DataFrame, profile="interval") -> DataFrame:
    """Add the nine model features (as floats) to slot totals.

    Calendar features and the holiday flag use the slot label in UTC;
    temperature and dew point are those that ``df`` has, else the profile's
    placeholders; ``total`` is the slot total.  Values are not scaled.
    """
    prof = resolve_profile(profile)
    flagged = holiday_flag(df, dates)
    derived = {**calendar_columns(), **weather_columns(prof),
               **{f: F.col(f) for f in ("is_holiday", "total", "temperature", "dewPoint") if f in flagged.columns}}
    keep = [c for c in flagged.columns if c not in FEATURES]
    return flagged.select(*keep, *[derived[f].cast("float").alias(f) for f in FEATURES])


def feature_rows(slots: DataFrame, dates: DataFrame, metadata: DataFrame,
                 profile="interval") -> DataFrame:
    """The model's per-slot feature rows with the meter's city and state."""
    feats = feature_columns(slots, dates, profile)
    located = attach_location(feats, metadata_dedup(metadata))
    return located.select("dataid", "local_15min", "city", "state", *FEATURES)
