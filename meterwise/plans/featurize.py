"""Featurize readings into 96-slot feature windows (batch).

Readings are cleaned, summed into quarter-hour slot totals, given nine
features (calendar, holiday flag, placeholder weather, total) and cut into
count-based windows per meter.  The batch job writes each meter's latest
window; ``sliding_windows`` gives every window.  City and state are constant
per meter, so they are attached once per window rather than once per slot.

Plan shape: one aggregation shuffle on (meter, slot) with map-side partial
sums, then one shuffle by meter for windowing; holidays are broadcast after
a size check and metadata is joined by meter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import enrich, readings as rd, windows as win
from ..operators.slots import slot_totals
from ..operators.weather import observed_weather
from ..profiles import FEATURES, resolve_profile
from ..session import scratch_dir, use_utc
from ..sources import sinks
from ..sources.dimensions import read_holidays, read_metadata
from ..sources.lake import read_table
from ..sources.schemas import SENSOR_SAMPLE

WINDOW_COLUMNS = win.WINDOW_COLUMNS

# --------------------------------------------------------------------------
# Composable steps


def readings_for(df: DataFrame, layout: str, meter_ids=None, meter_types=None) -> DataFrame:
    """Clean readings for an input layout: ``interval``, ``legs`` or ``sensor``."""
    if layout == "interval":
        return rd.interval_readings(df)
    if layout == "legs":
        return rd.leg_readings(df)
    if layout == "sensor":
        return rd.sensor_readings(df, meter_ids, meter_types)
    raise ValueError(f"unknown reading layout {layout!r}")


def slot_features(readings: DataFrame, holidays: DataFrame, profile, chunked: bool = False) -> DataFrame:
    """Slot totals with the nine features, without location.

    With ``chunked`` they are dealt out for ``windows.sliding_windows``, before they
    get their features: only meter, time and total are shuffled."""
    slots = slot_totals(readings)
    return enrich.feature_columns(win.chunk_slots(slots) if chunked else slots, holidays, profile)


def windows_from_readings(readings: DataFrame, holidays: DataFrame, metadata: DataFrame,
                          profile="interval", which: str = "latest") -> DataFrame:
    """Feature windows from clean readings.

    ``which`` is ``latest`` (one window per meter, the batch output), ``all``
    (every sliding window) or ``contiguous`` (sliding windows without gaps).
    """
    prof = resolve_profile(profile)
    rows = slot_features(readings, holidays, prof, chunked=which in ("all", "contiguous"))
    if which == "latest":
        w = win.latest_windows(rows)
    elif which == "all":
        w = win.sliding_windows(rows)
    elif which == "contiguous":
        w = win.sliding_windows(rows, require_contiguous=True)
    else:
        raise ValueError(f"unknown window selection {which!r}")
    located = enrich.attach_location(w, enrich.metadata_dedup(metadata))
    return located.select(*WINDOW_COLUMNS)


def featurize(spark: SparkSession, source: DataFrame, layout: str, holidays: DataFrame,
              metadata: DataFrame, out: str, profile="interval", which: str = "latest",
              meter_ids=None, meter_types=None) -> str:
    """The batch featurization job: append windows to ``<out>/raw``."""
    prof = resolve_profile(profile)
    use_utc(spark)
    readings = readings_for(source, layout, meter_ids, meter_types)
    windows = windows_from_readings(readings, holidays, metadata, prof, which)
    return sinks.write_windows(windows, out, mode="append")


# --------------------------------------------------------------------------
# Jobs over a lake folder


def read_sensor_samples(spark: SparkSession, tables_dir: str, table: str = "sensor_samples") -> DataFrame:
    """Sensor samples with the declared schema (``meter_id, meter_type, time,
    usage``); times stay text until parsed."""
    return read_table(spark, tables_dir, table, schema=SENSOR_SAMPLE)


def _dims(spark, tables_dir):
    return read_holidays(spark, tables_dir), read_metadata(spark, tables_dir)


def interval_readings(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    """Clean readings of an interval table (grid column resolved by schema)."""
    use_utc(spark)
    return rd.interval_readings(read_table(spark, tables_dir, table))


def leg_readings(spark: SparkSession, tables_dir: str, table: str = "leg_usage") -> DataFrame:
    use_utc(spark)
    return rd.leg_readings(read_table(spark, tables_dir, table))


def sensor_readings(spark: SparkSession, tables_dir: str, table: str = "sensor_samples",
                    meter_ids=None, meter_types=None) -> DataFrame:
    use_utc(spark)
    return rd.sensor_readings(read_sensor_samples(spark, tables_dir, table), meter_ids, meter_types)


def site_sensor_readings(spark: SparkSession, tables_dir: str,
                         meter_ids=("ZB:5c1e09d27a3f4b86",), meter_types=("MAIN",)) -> DataFrame:
    """Sensor readings of one site: the main feed of its whole-home meter."""
    return sensor_readings(spark, tables_dir, meter_ids=meter_ids, meter_types=meter_types)


def quarter_hours(spark: SparkSession, tables_dir: str, table: str = "sensor_samples") -> DataFrame:
    use_utc(spark)
    return rd.quarter_hours(read_sensor_samples(spark, tables_dir, table))


def interval_quarantine(spark: SparkSession, tables_dir: str, table: str = "usage_replica") -> DataFrame:
    use_utc(spark)
    return rd.interval_quarantine(read_table(spark, tables_dir, table))


def leg_quarantine(spark: SparkSession, tables_dir: str, table: str = "leg_usage") -> DataFrame:
    use_utc(spark)
    return rd.leg_quarantine(read_table(spark, tables_dir, table))


def sensor_quarantine(spark: SparkSession, tables_dir: str, table: str = "sensor_samples") -> DataFrame:
    use_utc(spark)
    return rd.sensor_quarantine(read_sensor_samples(spark, tables_dir, table))


def interval_slot_totals(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    return slot_totals(interval_readings(spark, tables_dir, table))


def sensor_slot_totals(spark: SparkSession, tables_dir: str, table: str = "sensor_samples") -> DataFrame:
    return slot_totals(sensor_readings(spark, tables_dir, table))


def holiday_calendar(spark: SparkSession, tables_dir: str, table: str = "holiday_days") -> DataFrame:
    return read_holidays(spark, tables_dir, table)


def sensor_holiday_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holiday flag of each sensor slot, decided by the slot label's UTC date."""
    slots = sensor_slot_totals(spark, tables_dir)
    return (enrich.holiday_flag(slots, read_holidays(spark, tables_dir))
            .select("dataid", "local_15min", F.col("is_holiday").cast("int")))


def metadata_dedup(spark: SparkSession, tables_dir: str, table: str = "meter_sites") -> DataFrame:
    return enrich.metadata_dedup(read_metadata(spark, tables_dir, table))


def interval_locations(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    """City and state of every interval meter, 'UA' where metadata lacks it."""
    meters = read_table(spark, tables_dir, table).select("dataid")
    return enrich.location_lookup(meters, read_metadata(spark, tables_dir))


def interval_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.calendar_features(interval_slot_totals(spark, tables_dir))


def interval_weather_features(spark: SparkSession, tables_dir: str, profile="interval") -> DataFrame:
    return enrich.weather_features(interval_slot_totals(spark, tables_dir), profile)


def interval_feature_rows(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    holidays, metadata = _dims(spark, tables_dir)
    slots = interval_slot_totals(spark, tables_dir, table)
    return enrich.feature_rows(slots, holidays, metadata, "interval")


def _windows_job(spark, tables_dir, table, layout, profile, which) -> DataFrame:
    use_utc(spark)
    holidays, metadata = _dims(spark, tables_dir)
    source = (read_sensor_samples(spark, tables_dir, table) if layout == "sensor"
              else read_table(spark, tables_dir, table))
    return windows_from_readings(readings_for(source, layout), holidays, metadata, profile, which)


def interval_sliding_windows(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    """Every 96-slot window of every interval meter."""
    return _windows_job(spark, tables_dir, table, "interval", "interval", "all")


def interval_latest_windows(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    return _windows_job(spark, tables_dir, table, "interval", "interval", "latest")


def interval_contiguous_windows(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    return _windows_job(spark, tables_dir, table, "interval", "interval", "contiguous")


def sensor_sliding_windows(spark: SparkSession, tables_dir: str, table: str = "sensor_samples") -> DataFrame:
    return _windows_job(spark, tables_dir, table, "sensor", "sensor", "all")


def interval_window_coverage(spark: SparkSession, tables_dir: str, table: str = "interval_usage") -> DataFrame:
    return win.window_coverage(interval_slot_totals(spark, tables_dir, table))


def _featurize_to_folder(spark, tables_dir, table, layout, profile, out=None) -> DataFrame:
    prof = resolve_profile(profile)
    use_utc(spark)
    holidays, metadata = _dims(spark, tables_dir)
    out = out or scratch_dir(spark, f"windows-{prof.name}")
    source = (read_sensor_samples(spark, tables_dir, table) if layout == "sensor"
              else read_table(spark, tables_dir, table))
    featurize(spark, source, layout, holidays, metadata, out, prof)
    return sinks.read_windows(spark, out)


def featurize_interval_batch(spark: SparkSession, tables_dir: str, out: str | None = None,
                             table: str = "usage_replica") -> DataFrame:
    """Latest window per meter of the interval replica, written to ``out``."""
    return _featurize_to_folder(spark, tables_dir, table, "interval", "interval", out)


def featurize_leg_batch(spark: SparkSession, tables_dir: str, out: str | None = None,
                        table: str = "leg_usage") -> DataFrame:
    return _featurize_to_folder(spark, tables_dir, table, "legs", "interval", out)


def featurize_sensor_batch(spark: SparkSession, tables_dir: str, out: str | None = None,
                           table: str = "sensor_samples") -> DataFrame:
    return _featurize_to_folder(spark, tables_dir, table, "sensor", "sensor", out)


def featurize_observed_weather(spark: SparkSession, tables_dir: str, out: str | None = None,
                               table: str = "usage_replica") -> DataFrame:
    """Latest window per meter of the interval replica with observed weather, written to ``out``.

    Temperature and dew point are the latest ones observed in the meter's city, or
    null; only the slots of latest windows are joined with the weather."""
    use_utc(spark)
    holidays, metadata = _dims(spark, tables_dir)
    slots = win.newest_slots(interval_slot_totals(spark, tables_dir, table))
    observed = observed_weather(slots, metadata, read_table(spark, tables_dir, "weather_obs"))
    windows = win.latest_windows(enrich.feature_columns(observed, holidays))
    out = out or scratch_dir(spark, "windows-observed-weather")
    sinks.write_windows(enrich.attach_location(windows, enrich.metadata_dedup(metadata)).select(*WINDOW_COLUMNS), out)
    return sinks.read_windows(spark, out)


def meter_quality_report(spark: SparkSession, tables_dir: str, table: str = "usage_replica") -> DataFrame:
    """Per meter: rows read, readings kept, rows set aside by reason, NaN
    readings, and the slots, windows and gaps featurization will see.

    One aggregation over the rows (reasons are column expressions, not a
    second scan) joined by meter with the slot coverage."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, table)
    grid = rd.grid_expression(raw.columns)
    rows = raw.filter(F.col("dataid").isNotNull() & F.col("local_15min").isNotNull())
    g32 = grid.cast("float")
    counts = rows.groupBy("dataid").agg(
        F.count("*").alias("rows"),
        F.count(F.when(g32 > 0, 1)).alias("kept"),
        F.count(F.when(grid.isNull(), 1)).alias("null_grid"),
        F.count(F.when(grid.isNotNull() & ~(g32 > 0), 1)).alias("not_positive"),
        F.count(F.when(F.isnan(g32), 1)).alias("nan_readings"))
    coverage = win.window_coverage(slot_totals(rd.interval_readings(raw)))
    out = counts.join(coverage, "dataid", "left")
    return out.select("dataid", "rows", "kept", "null_grid", "not_positive", "nan_readings",
                      F.coalesce("slots", F.lit(0)).cast("long").alias("slots"),
                      F.coalesce("windows", F.lit(0)).cast("long").alias("windows"),
                      F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"),
                      "first_slot", "last_slot")


def window_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the latest interval windows to a fresh window table, read them back."""
    use_utc(spark)
    holidays, metadata = _dims(spark, tables_dir)
    readings = rd.interval_readings(read_table(spark, tables_dir, "usage_replica"))
    windows = windows_from_readings(readings, holidays, metadata, "interval", "latest")
    out = scratch_dir(spark, "window-table")
    sinks.write_windows(windows, out, mode="append")
    return sinks.read_windows(spark, out)


# --------------------------------------------------------------------------
# DuckDB statements of the results above, over views named like the tables.
# Timestamps are UTC instants; DuckDB counts Sunday as 0, Spark as 1.

_POS = "({g} > 0 OR isnan({g}))"
_GRID = "CAST(grid AS FLOAT)"

INTERVAL_READINGS_SQL = f"""
SELECT dataid, local_15min, {_GRID} AS grid FROM interval_usage
WHERE dataid IS NOT NULL AND local_15min IS NOT NULL AND {_POS.format(g=_GRID)}"""

_SENSOR_PARSED = """CASE
  WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d+)?(Z|[+-]\\d{2}:\\d{2})')
    THEN TRY_CAST(time AS TIMESTAMPTZ)
  WHEN regexp_full_match(time, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    THEN TRY_CAST(time || '+00' AS TIMESTAMPTZ) END"""
_NEXT_SLOT = "to_timestamp((floor(epoch({t}) / 900) + 1) * 900)"

QUARTER_HOURS_SQL = f"""
SELECT time AS time_text, parsed, {_NEXT_SLOT.format(t='parsed')} AS slot_end
FROM (SELECT time, {_SENSOR_PARSED} AS parsed FROM sensor_samples)"""

SENSOR_READINGS_SQL = f"""
SELECT meter_id AS dataid, {_NEXT_SLOT.format(t='parsed')} AS local_15min, CAST(usage AS FLOAT) AS grid
FROM (SELECT meter_id, usage, {_SENSOR_PARSED} AS parsed FROM sensor_samples)
WHERE parsed IS NOT NULL AND {_POS.format(g='CAST(usage AS FLOAT)')}"""

SITE_SENSOR_READINGS_SQL = f"""
SELECT meter_id AS dataid, {_NEXT_SLOT.format(t='parsed')} AS local_15min, CAST(usage AS FLOAT) AS grid
FROM (SELECT meter_id, usage, {_SENSOR_PARSED} AS parsed FROM sensor_samples
      WHERE meter_id = 'ZB:5c1e09d27a3f4b86' AND meter_type = 'MAIN')
WHERE parsed IS NOT NULL AND {_POS.format(g='CAST(usage AS FLOAT)')}"""

_DECIMAL = """CASE WHEN regexp_replace({c}, '^\\s+|\\s+$', '', 'g') = 'NaN' THEN CAST('NaN' AS DOUBLE)
  WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
  THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"""
_EXPORT_TIME = """CASE
  WHEN regexp_full_match(local_15min, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
    THEN TRY_CAST(local_15min || '+00' AS TIMESTAMPTZ)
  WHEN regexp_full_match(local_15min, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z')
    THEN TRY_CAST(local_15min AS TIMESTAMPTZ) END"""

LEG_READINGS_SQL = f"""
SELECT dataid, ts AS local_15min, CAST((l1 + l2) / 2 AS FLOAT) AS grid FROM (
  SELECT dataid, {_EXPORT_TIME} AS ts, {_DECIMAL.format(c='grid_l1')} AS l1,
         {_DECIMAL.format(c='grid_l2')} AS l2 FROM leg_usage)
WHERE dataid IS NOT NULL AND ts IS NOT NULL AND {_POS.format(g='CAST((l1 + l2) / 2 AS FLOAT)')}"""

LEG_QUARANTINE_SQL = f"""
SELECT dataid, local_15min, grid_l1, grid_l2, reason FROM (
  SELECT *, CASE WHEN ts IS NULL THEN 'bad_time' WHEN l1 IS NULL OR l2 IS NULL THEN 'bad_leg'
            WHEN NOT {_POS.format(g='CAST((l1 + l2) / 2 AS FLOAT)')} THEN 'not_positive' END AS reason
  FROM (SELECT *, {_EXPORT_TIME} AS ts, {_DECIMAL.format(c='grid_l1')} AS l1,
               {_DECIMAL.format(c='grid_l2')} AS l2 FROM leg_usage))
WHERE reason IS NOT NULL"""

INTERVAL_QUARANTINE_SQL = f"""
SELECT dataid, local_15min, grid, reason FROM (
  SELECT *, CASE WHEN grid IS NULL THEN 'null_grid'
            WHEN NOT {_POS.format(g=_GRID)} THEN 'not_positive' END AS reason FROM usage_replica)
WHERE reason IS NOT NULL"""

SENSOR_QUARANTINE_SQL = f"""
SELECT meter_id, time, usage, reason FROM (
  SELECT *, CASE WHEN time IS NULL THEN 'null_time' WHEN parsed IS NULL THEN 'bad_time'
            WHEN usage IS NULL THEN 'null_usage'
            WHEN NOT {_POS.format(g='CAST(usage AS FLOAT)')} THEN 'not_positive' END AS reason
  FROM (SELECT *, {_SENSOR_PARSED} AS parsed FROM sensor_samples))
WHERE reason IS NOT NULL"""


def _slot_totals_sql(readings_sql: str) -> str:
    return (f"SELECT dataid, local_15min, total FROM (SELECT dataid, local_15min, "
            f"CAST(SUM(CAST(grid AS DOUBLE)) AS FLOAT) AS total FROM ({readings_sql}) "
            f"GROUP BY dataid, local_15min) WHERE total > 0 AND NOT isnan(total)")


INTERVAL_SLOT_TOTALS_SQL = _slot_totals_sql(INTERVAL_READINGS_SQL)
SENSOR_SLOT_TOTALS_SQL = _slot_totals_sql(SENSOR_READINGS_SQL)

REPLICA_SLOT_TOTALS_SQL = INTERVAL_SLOT_TOTALS_SQL.replace("interval_usage", "usage_replica")

_UTC = "(local_15min AT TIME ZONE 'UTC')"

CALENDAR_FEATURES_SQL = f"""
SELECT dataid, local_15min, CAST(dayofmonth({_UTC}) AS INTEGER) AS dayofmonth,
       CAST(dayofweek({_UTC}) + 1 AS INTEGER) AS dayofweek,
       CAST(dayofyear({_UTC}) AS INTEGER) AS dayofyear, CAST(month({_UTC}) AS INTEGER) AS month,
       CAST(weekofyear({_UTC}) AS INTEGER) AS weekofyear
FROM ({INTERVAL_SLOT_TOTALS_SQL})"""

HOLIDAY_CALENDAR_SQL = """
SELECT DISTINCT CAST(TRY_CAST(day_id AS DATE) AS DATE) AS day_id FROM holiday_days
WHERE regexp_full_match(day_id, '\\d{4}-\\d{2}-\\d{2}') AND TRY_CAST(day_id AS DATE) IS NOT NULL"""

HOLIDAY_FLAG_SQL = f"""
SELECT dataid, local_15min,
       CASE WHEN CAST({_UTC} AS DATE) IN (SELECT day_id FROM ({HOLIDAY_CALENDAR_SQL})) THEN 1 ELSE 0 END
         AS is_holiday
FROM ({SENSOR_SLOT_TOTALS_SQL})"""

METADATA_DEDUP_SQL = """
SELECT dataid, city, state FROM (
  SELECT dataid, city, state, ROW_NUMBER() OVER (PARTITION BY dataid
    ORDER BY city ASC NULLS FIRST, state ASC NULLS FIRST) AS rn FROM meter_sites) WHERE rn = 1"""

LOCATION_LOOKUP_SQL = f"""
SELECT m.dataid, CASE WHEN d.dataid IS NULL THEN 'UA' ELSE d.city END AS city,
       CASE WHEN d.dataid IS NULL THEN 'UA' ELSE d.state END AS state
FROM (SELECT DISTINCT dataid FROM interval_usage WHERE dataid IS NOT NULL) m
LEFT JOIN ({METADATA_DEDUP_SQL}) d ON m.dataid = d.dataid"""

WINDOW_COVERAGE_SQL = f"""
SELECT dataid, COUNT(*) AS slots, GREATEST(COUNT(*) - 95, 0) AS windows,
       MIN(local_15min) AS first_slot, MAX(local_15min) AS last_slot,
       CAST(COALESCE(SUM(gap), 0) AS BIGINT) AS gaps
FROM (SELECT dataid, local_15min,
        CASE WHEN epoch_us(local_15min) - LAG(epoch_us(local_15min)) OVER (PARTITION BY dataid
             ORDER BY local_15min) <> 900000000 THEN 1 ELSE 0 END AS gap
      FROM ({INTERVAL_SLOT_TOTALS_SQL}))
GROUP BY dataid"""

METER_QUALITY_SQL = f"""
WITH r AS (SELECT dataid, local_15min, grid, CAST(grid AS FLOAT) AS g FROM usage_replica
           WHERE dataid IS NOT NULL AND local_15min IS NOT NULL),
     c AS (SELECT dataid, COUNT(*) AS rows,
                  COUNT(CASE WHEN g > 0 OR isnan(g) THEN 1 END) AS kept,
                  COUNT(CASE WHEN grid IS NULL THEN 1 END) AS null_grid,
                  COUNT(CASE WHEN grid IS NOT NULL AND NOT (g > 0 OR isnan(g)) THEN 1 END) AS not_positive,
                  COUNT(CASE WHEN isnan(g) THEN 1 END) AS nan_readings
           FROM r GROUP BY dataid),
     s AS (SELECT dataid, local_15min FROM (
             SELECT dataid, local_15min, CAST(SUM(CAST(g AS DOUBLE)) AS FLOAT) AS total FROM r
             WHERE g > 0 OR isnan(g) GROUP BY dataid, local_15min) WHERE total > 0 AND NOT isnan(total)),
     v AS (SELECT dataid, COUNT(*) AS slots, GREATEST(COUNT(*) - 95, 0) AS windows,
                  CAST(COALESCE(SUM(gap), 0) AS BIGINT) AS gaps,
                  MIN(local_15min) AS first_slot, MAX(local_15min) AS last_slot
           FROM (SELECT dataid, local_15min,
                   CASE WHEN epoch_us(local_15min) - LAG(epoch_us(local_15min)) OVER (
                     PARTITION BY dataid ORDER BY local_15min) <> 900000000 THEN 1 ELSE 0 END AS gap
                 FROM s) GROUP BY dataid)
SELECT c.dataid, rows, kept, null_grid, not_positive, nan_readings,
       COALESCE(slots, 0) AS slots, COALESCE(windows, 0) AS windows, COALESCE(gaps, 0) AS gaps,
       first_slot, last_slot
FROM c LEFT JOIN v ON c.dataid = v.dataid"""

# The feature rows without the two placeholder weather columns, which are
# hashes Spark computes and SQL does not restate.
FEATURE_ROWS_FIXED_SQL = f"""
WITH s AS ({INTERVAL_SLOT_TOTALS_SQL}),
     h AS ({HOLIDAY_CALENDAR_SQL}),
     l AS ({LOCATION_LOOKUP_SQL})
SELECT s.dataid, s.local_15min, l.city, l.state,
       CAST(dayofmonth({_UTC}) AS FLOAT) AS dayofmonth, CAST(dayofweek({_UTC}) + 1 AS FLOAT) AS dayofweek,
       CAST(dayofyear({_UTC}) AS FLOAT) AS dayofyear,
       CAST(CASE WHEN CAST({_UTC} AS DATE) IN (SELECT day_id FROM h) THEN 1 ELSE 0 END AS FLOAT) AS is_holiday,
       CAST(month({_UTC}) AS FLOAT) AS month, total, CAST(weekofyear({_UTC}) AS FLOAT) AS weekofyear
FROM s JOIN l ON s.dataid = l.dataid"""

_USABLE_SQL = """SELECT lower(trim(city)) AS place, observed_at, MAX({c}) AS {c} FROM weather_obs
  WHERE {c} IS NOT NULL AND NOT isnan({c}) GROUP BY place, observed_at"""

OBSERVED_WEATHER_SQL = f"""
WITH h AS ({HOLIDAY_CALENDAR_SQL}),
     slots AS (SELECT * FROM ({REPLICA_SLOT_TOTALS_SQL})
               QUALIFY ROW_NUMBER() OVER (PARTITION BY dataid ORDER BY local_15min DESC) <= 96
                   AND COUNT(*) OVER (PARTITION BY dataid) >= 96),
     placed AS (SELECT s.*, m.dataid IS NOT NULL AS known, city, state, lower(trim(city)) AS place
                FROM slots s LEFT JOIN ({METADATA_DEDUP_SQL}) m USING (dataid)),
     observed AS (SELECT p.*, temperature, dew_point FROM placed p
                  ASOF LEFT JOIN ({_USABLE_SQL.format(c="temperature")}) t
                    ON p.place = t.place AND p.local_15min >= t.observed_at
                  ASOF LEFT JOIN ({_USABLE_SQL.format(c="dew_point")}) d
                    ON p.place = d.place AND p.local_15min >= d.observed_at)
SELECT dataid, MIN(local_15min) AS local_15min, 15 AS sliding_window,
       CASE WHEN ANY_VALUE(known) THEN ANY_VALUE(city) ELSE 'UA' END AS city,
       CASE WHEN ANY_VALUE(known) THEN ANY_VALUE(state) ELSE 'UA' END AS state,
       LIST(CAST([dayofmonth({_UTC}), dayofweek({_UTC}) + 1, dayofyear({_UTC}), dew_point,
                  CAST(CAST({_UTC} AS DATE) IN (SELECT day_id FROM h) AS INTEGER), month({_UTC}), temperature, total,
                  weekofyear({_UTC})] AS FLOAT[]) ORDER BY local_15min) AS feature_vector
FROM observed GROUP BY dataid"""
