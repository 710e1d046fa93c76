"""Streaming featurization: tail reading files and emit every full window.

Readings get their per-slot features (calendar, holiday flag by a
stream-static join, placeholder weather) as rows arrive; slot sums and the
window queue live in the per-meter state (``window_state``); city and state
are attached to each emitted run of windows by a stream-static join.  Windows go to
an append-mode file sink with its checkpoint under the output folder, so a
restarted query resumes with its state and emits nothing twice.  Late readings
that are set aside go to the same sink (``sinks.read_late_readings``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import DoubleType, FloatType, LongType, StringType, StructField, StructType, TimestampType

from ..functions.calendar import calendar_columns
from ..functions.weather import weather_columns
from ..operators import enrich
from ..operators import readings as rd
from ..operators.windows import WINDOW_COLUMNS
from ..profiles import FEATURES, resolve_profile
from ..session import scratch_dir, use_utc
from ..sources import sinks
from ..sources.dimensions import read_holidays, read_metadata
from ..sources.lake import read_stream_table, table_exists
from ..sources.schemas import REPLICA, SENSOR_SAMPLE
from .window_state import OUTPUT_SCHEMA, STATE_SCHEMA, open_windows, window_runs, window_state_function

SENSOR_OPEN_MINUTES = 24 * 60
#: How far a meter's clock may run ahead.
AHEAD = "INTERVAL 1 DAY"


def interval_reading_stream(spark: SparkSession, tables_dir: str, table: str = "usage_replica",
                            max_files_per_trigger: int = 2, schema=REPLICA) -> DataFrame:
    """Clean readings from an interval table folder read as a stream."""
    use_utc(spark)
    raw = read_stream_table(spark, tables_dir, table, schema, max_files_per_trigger=max_files_per_trigger)
    return rd.interval_readings(raw)


def sensor_reading_stream(spark: SparkSession, tables_dir: str, table: str = "sensor_samples",
                          max_files_per_trigger: int | None = None, meter_ids=None,
                          meter_types=None) -> DataFrame:
    """Readings from sensor files read as a stream with the declared schema."""
    use_utc(spark)
    raw = read_stream_table(spark, tables_dir, table, SENSOR_SAMPLE,
                            max_files_per_trigger=max_files_per_trigger)
    return rd.sensor_readings(raw, meter_ids, meter_types)


def partial_slot_sums(rows: DataFrame) -> DataFrame:
    """Sum readings per meter and slot within each Arrow batch (a stateless,
    map-side step): ``grid`` becomes the partial sum in double, NaN if any
    reading was NaN, and ``readings`` their number.  A meter that sends many
    samples per slot reaches the per-meter state as few rows."""
    others = [f for f in FEATURES if f != "total"]
    schema = StructType([StructField("dataid", StringType()),
                         StructField("local_15min", TimestampType()),
                         StructField("grid", DoubleType()),
                         StructField("readings", LongType()),
                         *[StructField(f, FloatType()) for f in others]])

    def combine(batches):
        import pyarrow as pa

        for batch in batches:
            sums = pa.Table.from_batches([batch]).group_by(["dataid", "local_15min"]).aggregate(
                [("grid", "sum"), ("readings", "sum")] + [(f, "min") for f in others])
            yield from sums.rename_columns(
                [c.removesuffix("_sum").removesuffix("_min") for c in sums.column_names]
            ).select(schema.names).to_batches()

    return rows.mapInArrow(combine, schema)


def slot_rows(readings: DataFrame, holidays: DataFrame, profile="interval", pre_aggregate: bool = False) -> DataFrame:
    """Readings with their slot's features and whether they are dated ``ahead`` of
    the micro-batch that brings them, as the per-meter state takes them."""
    prof = resolve_profile(profile)
    flagged = enrich.holiday_flag(readings, holidays)
    derived = {**calendar_columns(), **weather_columns(prof), "is_holiday": F.col("is_holiday")}
    rows = flagged.select("dataid", "local_15min", F.col("grid").cast("double"), F.lit(1).cast("long").alias("readings"),
                          *[derived[f].cast("float").alias(f) for f in FEATURES if f != "total"])
    rows = partial_slot_sums(rows) if pre_aggregate else rows
    return rows.withColumn("ahead", F.col("local_15min") > F.current_timestamp() + F.expr(AHEAD))


def stream_windows(readings: DataFrame, holidays: DataFrame, metadata: DataFrame,
                   profile="interval", late: str | None = None, open_minutes: int | None = None,
                   pre_aggregate: bool | None = None, quiet_minutes: float | None = None) -> DataFrame:
    """Every full 96-slot window per meter from a stream of clean readings, as runs
    of consecutive windows (``windows.cut_windows`` gives one row for each).

    Sensor meters send many readings per slot, which files may cut anywhere and
    deliver late: their slots stay open for a day of readings (``open_minutes``),
    what comes later is set aside (``late``), and readings are summed per slot
    before the per-meter state (``pre_aggregate``).  Interval meters send about
    one reading per slot, so a slot closes with its micro-batch.  The open slots of a
    meter that falls silent close after ``quiet_minutes``, if given.

    With ``late="set_aside"`` late slots come as rows without a feature vector,
    with the sum (``late_grid``) and the number (``late_readings``) of readings and
    the reason, and so do readings dated more than a day ahead."""
    prof = resolve_profile(profile)
    sensor = prof.name == "sensor"
    late = late or ("set_aside" if sensor else "append")
    if open_minutes is None:
        open_minutes = SENSOR_OPEN_MINUTES if sensor else 0
    rows = slot_rows(readings, holidays, prof, sensor if pre_aggregate is None else pre_aggregate)
    windows = rows.groupBy("dataid").applyInPandasWithState(
        window_state_function(late=late, open_minutes=open_minutes, quiet_minutes=quiet_minutes), OUTPUT_SCHEMA, STATE_SCHEMA,
        "append", GroupStateTimeout.NoTimeout if quiet_minutes is None else GroupStateTimeout.ProcessingTimeTimeout)
    located = enrich.attach_location(window_runs(windows), enrich.metadata_dedup(metadata))
    return located.select(*WINDOW_COLUMNS, "window_starts", *(["late_grid", "late_readings", "late_reason"] if late == "set_aside" else []))


def start_featurize_stream(spark: SparkSession, readings: DataFrame, holidays: DataFrame,
                           metadata: DataFrame, out: str, profile="interval",
                           late: str | None = None, open_minutes: int | None = None, trigger_once: bool = True,
                           quiet_minutes: float | None = None):
    """Start the streaming featurization into ``<out>/raw`` (checkpoint in
    ``<out>/_checkpoint``); returns the ``StreamingQuery``.

    ``quiet_minutes`` needs a stream that keeps running, as a timer gives it always
    one more batch to do; its checkpoint belongs to such streams only."""
    if quiet_minutes is not None and trigger_once:
        raise ValueError("quiet_minutes needs trigger_once=False")
    windows = stream_windows(readings, holidays, metadata, profile, late, open_minutes, quiet_minutes=quiet_minutes)
    return sinks.windows_stream(windows, out, trigger_once)


def read_all_windows(spark: SparkSession, metadata: DataFrame, out: str) -> DataFrame:
    """The windows that a stopped featurization has written to ``out``, and those
    that end in slots it still holds open.  The latter may change when the
    stream goes on, so they aren't written."""
    written = sinks.read_windows(spark, out)
    if not table_exists(spark, f"{sinks.checkpoint_path(out)}/state"):
        return written
    state = spark.read.format("statestore").load(sinks.checkpoint_path(out))
    unfinished = enrich.attach_location(open_windows(state), enrich.metadata_dedup(metadata))
    return written.unionByName(unfinished.select(*WINDOW_COLUMNS))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _drain_readings(spark, readings, out) -> DataFrame:
    q = (readings.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", sinks.checkpoint_path(out))
         .trigger(availableNow=True).start(sinks.raw_path(out)))
    _run_to_end(q)
    return spark.read.parquet(sinks.raw_path(out))


def stream_interval_readings(spark: SparkSession, tables_dir: str, table: str = "usage_replica",
                             out: str | None = None) -> DataFrame:
    """Tail an interval table as a stream of readings; read the sink back.

    A run with the same ``out`` goes on where the last one ended.  An upsert
    rewrites the days of a replica, so while upserts go on, ``table`` must be
    the table of new keys that they append to (``new_keys_path``): it gets every
    key once."""
    return _drain_readings(spark, interval_reading_stream(spark, tables_dir, table),
                           out or scratch_dir(spark, "interval-readings"))


def stream_sensor_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drain_readings(spark, sensor_reading_stream(spark, tables_dir), scratch_dir(spark, "sensor-readings"))


def featurize_stream_to(spark: SparkSession, tables_dir: str, readings: DataFrame, out: str,
                        profile="interval", late: str | None = None, open_minutes: int | None = None) -> DataFrame:
    holidays, metadata = read_holidays(spark, tables_dir), read_metadata(spark, tables_dir)
    _run_to_end(start_featurize_stream(spark, readings, holidays, metadata, out, profile, late, open_minutes))
    return read_all_windows(spark, metadata, out)


def featurize_interval_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Stream the interval replica into every full window per meter."""
    prof = resolve_profile("interval")
    out = out or scratch_dir(spark, "interval-window-stream")
    return featurize_stream_to(spark, tables_dir, interval_reading_stream(spark, tables_dir), out, prof)


def featurize_sensor_stream(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    prof = resolve_profile("sensor")
    out = out or scratch_dir(spark, "sensor-window-stream")
    return featurize_stream_to(spark, tables_dir, sensor_reading_stream(spark, tables_dir), out, prof)


# DuckDB statement of the tailed replica readings, over views named like the tables.
REPLICA_READINGS_SQL = """
SELECT dataid, local_15min, CAST(grid AS FLOAT) AS grid FROM usage_replica
WHERE dataid IS NOT NULL AND local_15min IS NOT NULL
  AND (CAST(grid AS FLOAT) > 0 OR isnan(CAST(grid AS FLOAT)))"""
