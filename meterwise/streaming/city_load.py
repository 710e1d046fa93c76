"""Each city's hourly electricity use, kept current while readings arrive.

The state of a meter's week holds the latest version of each reading, as long as
corrections may still come.  A state for every day would cost more calls than work.  What a micro-batch changes in an hour goes to an
append-only sink as a difference, summed over the meters of a task; the load of an hour
is the sum of its differences.  The sink's log and the checkpoint make every
difference count once, across restarts.  Readings that don't count go to the same sink
with a reason.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators import enrich
from ..session import scratch_dir, use_utc
from ..sources import sinks
from ..sources.dimensions import read_metadata
from ..sources.lake import read_stream_table
from ..sources.schemas import INTERVAL_SOURCE
from .featurize import _run_to_end

#: Days after its time in which a reading or its correction must be loaded.
DAYS_TO_LOAD = 7
#: How far files may be out of load order.
DISORDER = "1 day"

_DAY = 86_400_000_000
_HOUR = 3_600_000_000
_WEEK = 7 * _DAY
_HOURS = 7 * 24
_CHANGE = "city string, hour timestamp, meters long, readings long, kw double, infinite long"
_SINK = f"{_CHANGE}, dataid string, local_15min timestamp, loaded_at timestamp, grid double, reason string"


def _reason():
    """Why a row doesn't count; null if it does."""
    late = F.unix_micros("loaded_at") - F.unix_micros("local_15min")
    return (F.when(F.col("dataid").isNull(), "no_meter").when(F.col("local_15min").isNull(), "no_time")
            .when(F.col("loaded_at").isNull(), "no_load_time").when(late < 0, "ahead_of_load").when(late > DAYS_TO_LOAD * _DAY, "too_late"))


def _by_hour(at, grid):
    """For each hour of one week: whether there are used readings, their number, how many
    are infinite, and the sum of the others."""
    with np.errstate(over="ignore"):
        used = grid.astype(np.float32) > 0
    hour, grid = at[used] % _WEEK // _HOUR, grid[used]
    infinite = np.isinf(grid)
    readings = np.bincount(hour, minlength=_HOURS)
    return np.stack([readings > 0, readings, np.bincount(hour[infinite], minlength=_HOURS),
                     np.bincount(hour, np.where(infinite, 0.0, grid), minlength=_HOURS)]).astype(np.float64)


def _update_week(key, frames, state):
    """Take new versions of a meter's readings of one week; yield what changes in its hours.

    There is one call for every meter and week, so it works on plain arrays."""
    import pandas as pd

    if state.hasTimedOut:
        state.remove()
        return
    frames = list(frames)
    # a meter's week stays with the city that it started in
    city, *columns = state.get if state.exists else (frames[0]["city"].iloc[0], [], [], [])
    old = [np.asarray(c, t) for c, t in zip(columns, (np.int64, np.int64, np.float64))]
    at, loaded, grid = (np.concatenate([o, *(f[c].to_numpy(o.dtype) for f in frames)]) for o, c in zip(old, ("at", "loaded", "grid")))
    # of versions loaded at once the greatest counts, and NaN is greater than numbers
    order = np.lexsort((grid, loaded, at))
    latest = order[np.append(at[order][1:] != at[order][:-1], True)]
    change = _by_hour(at[latest], grid[latest]) - _by_hour(old[0], old[2])
    state.update((city, *(c[latest].tolist() for c in (at, loaded, grid))))
    # no row of this week can come after its last correction
    start = int(at[0]) // _WEEK * _WEEK
    state.setTimeoutTimestamp((start + _WEEK + DAYS_TO_LOAD * _DAY) // 1000)
    hours = np.flatnonzero((change != 0).any(axis=0))
    if len(hours):
        meters, readings, infinite, kw = change[:, hours]
        yield pd.DataFrame({"city": city, "hour": pd.to_datetime(start + hours * _HOUR, unit="us", utc=True),
                            "meters": meters.astype(np.int64), "readings": readings.astype(np.int64), "kw": kw,
                            "infinite": infinite.astype(np.int64)})


def _sum_changes(batches):
    """One row for each city and hour of a batch of changes."""
    import pyarrow as pa

    sums = ["meters", "readings", "kw", "infinite"]
    for batch in batches:
        table = pa.Table.from_batches([batch]).group_by(["city", "hour"]).aggregate([(c, "sum") for c in sums])
        yield from table.select(["city", "hour", *[f"{c}_sum" for c in sums]]).rename_columns(["city", "hour", *sums]).to_batches()


def start_city_load(rows: DataFrame, metadata: DataFrame, out: str, trigger_once: bool = True):
    """Follow a stream of interval readings, which come in the order they were loaded;
    returns the ``StreamingQuery``."""
    marked = rows.withColumn("reason", _reason())
    places = enrich.metadata_dedup(metadata).withColumn("city", F.lower(F.trim("city")))
    located = enrich.attach_location(marked.withWatermark("loaded_at", DISORDER).where("reason IS NULL"), places)
    readings = located.select(
        "dataid", F.floor(F.unix_micros("local_15min") / _WEEK).alias("week"), "city", "loaded_at", F.unix_micros("local_15min").alias("at"),
        F.unix_micros("loaded_at").alias("loaded"), F.coalesce("grid", F.lit(float("-inf"))).alias("grid"))
    changes = readings.groupBy("dataid", "week").applyInPandasWithState(
        _update_week, _CHANGE, "city string, at array<long>, loaded array<long>, grid array<double>",
        "append", GroupStateTimeout.EventTimeTimeout).mapInArrow(_sum_changes, _CHANGE)
    apart = marked.where("reason IS NOT NULL").select("dataid", "local_15min", "loaded_at", "grid", "reason")
    return sinks.windows_stream(changes.unionByName(apart, allowMissingColumns=True), out, trigger_once)


def read_city_load(spark: SparkSession, out: str) -> DataFrame:
    """Meters, readings and energy per city and UTC hour, of all that has arrived so far."""
    changes = spark.read.schema(_SINK).parquet(sinks.raw_path(out)).where("reason IS NULL")
    kw = F.when(F.sum("infinite") > 0, float("inf")).otherwise(F.sum("kw"))
    return (changes.groupBy("city", "hour").agg(F.sum("meters").alias("meters"), F.sum("readings").alias("readings"),
                                                (kw * 0.25).alias("energy_kwh")).where("readings > 0"))


def read_set_aside(spark: SparkSession, out: str) -> DataFrame:
    """Readings that don't count, with the reason."""
    return (spark.read.schema(_SINK).parquet(sinks.raw_path(out)).where("reason IS NOT NULL")
            .select("dataid", "local_15min", "loaded_at", "grid", "reason"))


def city_load_stream(spark: SparkSession, tables_dir: str, out: str | None = None, table: str = "interval_usage",
                     files_per_trigger: int | None = None) -> DataFrame:
    """Hourly load of each city from a table of readings, read as a stream.

    A run with the same ``out`` goes on where the last one ended."""
    use_utc(spark)
    out = out or scratch_dir(spark, "city-load")
    rows = read_stream_table(spark, tables_dir, table, INTERVAL_SOURCE, max_files_per_trigger=files_per_trigger)
    _run_to_end(start_city_load(rows, read_metadata(spark, tables_dir), out))
    return read_city_load(spark, out)


# DuckDB statement of the result, over views named like the tables.
CITY_LOAD_SQL = """
WITH places AS (SELECT dataid, lower(trim(city)) AS city FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY dataid
    ORDER BY city NULLS FIRST, state NULLS FIRST) AS rn FROM meter_sites) WHERE rn = 1),
latest AS (SELECT dataid, local_15min, grid FROM interval_usage
  WHERE dataid IS NOT NULL AND epoch_us(loaded_at) - epoch_us(local_15min) BETWEEN 0 AND 604800000000
  QUALIFY ROW_NUMBER() OVER (PARTITION BY dataid, local_15min ORDER BY loaded_at DESC, grid DESC NULLS LAST) = 1)
SELECT CASE WHEN p.dataid IS NULL THEN 'UA' ELSE city END AS city, date_trunc('hour', local_15min) AS hour,
       COUNT(DISTINCT l.dataid) AS meters, COUNT(*) AS readings, 0.25::DOUBLE * SUM(grid) AS energy_kwh
FROM latest l LEFT JOIN places p ON l.dataid = p.dataid
WHERE CAST(grid AS FLOAT) > 0 AND NOT isnan(grid) GROUP BY ALL"""
