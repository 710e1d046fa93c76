"""Score feature windows into per-appliance usage (batch).

The scoring job reads windows, keeps those with the model's input shape,
adds the model's ``96 x 10`` prediction matrix and reshapes it into one row
per meter, time and reported appliance, written as CSV with a header.

The model is supplied as an artifact (bytes or a stored file) plus a loader;
jobs over a lake folder default to the library's linear baseline model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import models
from ..functions.appliances import appliance_name
from ..operators import readings as rd
from ..operators import scoring as sc
from ..profiles import resolve_profile
from ..session import scratch_dir, use_utc
from ..sources import sinks
from ..sources.dimensions import read_holidays, read_metadata
from ..sources.lake import read_table
from . import featurize as fz


def score_windows(windows: DataFrame, model: bytes, loader=models.linear_loader,
                  profile="interval", keep_window_start: bool = False,
                  partitions: int | None = None) -> DataFrame:
    """Windows -> usage rows: filter, infer, explode, time, name, clamp, filter."""
    prof = resolve_profile(profile)
    scored = sc.add_predictions(sc.scorable(windows), model, loader, partitions=partitions,
                                keep_features=False)
    return sc.usage_rows(scored, prof, keep_window_start)


def run_scoring(spark: SparkSession, windows_out: str, model_path: str, out: str,
                loader=models.linear_loader, profile="interval", mode: str = "append") -> str:
    """The batch scoring job: stored windows and a stored model to usage CSV."""
    prof = resolve_profile(profile)
    use_utc(spark)
    model = sc.read_model(spark, model_path)
    usage = score_windows(sinks.read_windows(spark, windows_out), model, loader, prof)
    return sinks.write_usage_csv(usage, out, mode)


def write_model(spark: SparkSession, model: bytes, folder: str, name: str = "model.bin") -> str:
    """Store a model artifact as a single file under ``folder``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{name}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(model))
    finally:
        stream.close()
    return str(path.toString())


# --------------------------------------------------------------------------
# Jobs over a lake folder (replica windows, baseline model)


def _replica_windows(spark, tables_dir, which="latest", table="usage_replica"):
    use_utc(spark)
    readings = rd.interval_readings(read_table(spark, tables_dir, table))
    return fz.windows_from_readings(readings, read_holidays(spark, tables_dir),
                                    read_metadata(spark, tables_dir), "interval", which)


def _sensor_windows(spark, tables_dir, which="latest", table="sensor_samples"):
    use_utc(spark)
    readings = rd.sensor_readings(fz.read_sensor_samples(spark, tables_dir, table))
    return fz.windows_from_readings(readings, read_holidays(spark, tables_dir),
                                    read_metadata(spark, tables_dir), "sensor", which)


def model_inference(spark: SparkSession, tables_dir: str, model: bytes | None = None,
                    loader=models.linear_loader) -> DataFrame:
    """Latest replica windows with the model's prediction matrix added."""
    windows = sc.scorable(_replica_windows(spark, tables_dir))
    return sc.add_predictions(windows, model or models.baseline_model(), loader)


def exploded_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sc.explode_predictions(model_inference(spark, tables_dir))


def prediction_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = exploded_predictions(spark, tables_dir)
    return ex.select("dataid", F.col("local_15min").alias("window_start"), "timestep",
                     "appliance_id", sc.prediction_time().alias("time"))


def appliance_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = exploded_predictions(spark, tables_dir)
    return ex.select("dataid", "timestep", "appliance_id",
                     appliance_name("appliance_id").alias("appliance_name"))


def clamped_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    ex = exploded_predictions(spark, tables_dir)
    return ex.select("dataid", "timestep", "appliance_id", "usage",
                     sc.clamp_usage().alias("usage_clamped"))


def reported_appliances(spark: SparkSession, tables_dir: str, profile="interval") -> DataFrame:
    """Exploded predictions of the appliances the profile reports."""
    prof = resolve_profile(profile)
    ex = exploded_predictions(spark, tables_dir)
    named = ex.select("dataid", "timestep", appliance_name("appliance_id").alias("appliance_name"))
    return named.filter(F.col("appliance_name").isin(list(prof.reported_appliances())))


def appliance_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final usage rows of the replica's latest windows (interval profile)."""
    return score_windows(_replica_windows(spark, tables_dir), models.baseline_model())


#: Hours of a quarter hour: mean kW times this are kWh.
QUARTER_HOUR = 0.25


def appliance_share_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and appliance, estimated energy in kWh over meters' latest windows
    and its share of the city's total, null where that is zero (meters without
    metadata report 'UA')."""
    from pyspark.sql import Window
    usage = appliance_usage(spark, tables_dir)
    per = usage.groupBy("city", "appliance_name").agg((F.sum("usage") * QUARTER_HOUR).alias("energy_kwh"))
    city_total = F.sum("energy_kwh").over(Window.partitionBy("city"))
    return per.withColumn("share", F.try_divide("energy_kwh", city_total))


def appliance_usage_by_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usage rows of every sliding window, each carrying its window start."""
    windows = _replica_windows(spark, tables_dir, which="all")
    return score_windows(windows, models.baseline_model(), keep_window_start=True)


def _score_stored(spark, windows_df_fn, tables_dir, profile, label) -> DataFrame:
    use_utc(spark)
    base = scratch_dir(spark, label)
    windows_out = f"{base}/windows"
    windows_df_fn(spark, tables_dir, out=windows_out)
    model_path = write_model(spark, models.baseline_model(), f"{base}/model")
    usage_out = f"{base}/usage"
    run_scoring(spark, windows_out, model_path, usage_out, profile=profile, mode="overwrite")
    return sinks.read_usage_csv(spark, usage_out)


def score_interval_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Featurize the replica, store windows and model, score to usage CSV."""
    return _score_stored(spark, fz.featurize_interval_batch, tables_dir, "interval", "score-interval")


def score_sensor_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _score_stored(spark, fz.featurize_sensor_batch, tables_dir, "sensor", "score-sensor")


def stored_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score latest replica windows with a model read back from storage."""
    use_utc(spark)
    model_path = write_model(spark, models.baseline_model(), scratch_dir(spark, "model"))
    model = sc.read_model(spark, model_path)
    return score_windows(_replica_windows(spark, tables_dir), model, models.linear_loader)


def usage_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "usage-csv")
    sinks.write_usage_csv(appliance_usage(spark, tables_dir), out, mode="overwrite")
    return sinks.read_usage_csv(spark, out)


def appliance_energy_estimation(spark: SparkSession, tables_dir: str, model: bytes | None = None,
                                loader=models.linear_loader) -> DataFrame:
    """Estimated energy per meter, quarter hour and appliance for both meter
    kinds: latest windows of the interval replica and of the sensor samples,
    scored and reported per profile.  ``usage`` is in kWh for both: interval
    readings are mean kW, sensor readings kWh already."""
    model = model or models.baseline_model()
    interval = score_windows(_replica_windows(spark, tables_dir), model, loader, "interval")
    interval = interval.withColumn("usage", F.col("usage") * QUARTER_HOUR)
    sensor = score_windows(_sensor_windows(spark, tables_dir), model, loader, "sensor")
    return (interval.withColumn("profile", F.lit("interval"))
            .unionByName(sensor.withColumn("profile", F.lit("sensor"))))


# --------------------------------------------------------------------------
# DuckDB statements of the window-independent parts of scoring, over views
# named like the tables.  Which meters have a latest window, and its start,
# depend only on slot totals; prediction values depend on the placeholder
# weather and are checked against the model instead.

_REPLICA_SLOTS_SQL = """
SELECT dataid, local_15min FROM (
  SELECT dataid, local_15min, CAST(SUM(CAST(CAST(grid AS FLOAT) AS DOUBLE)) AS FLOAT) AS total
  FROM usage_replica WHERE dataid IS NOT NULL AND local_15min IS NOT NULL
    AND (CAST(grid AS FLOAT) > 0 OR isnan(CAST(grid AS FLOAT)))
  GROUP BY dataid, local_15min) WHERE total > 0 AND NOT isnan(total)"""

LATEST_WINDOW_STARTS_SQL = f"""
SELECT dataid, local_15min AS window_start FROM (
  SELECT dataid, local_15min, ROW_NUMBER() OVER (PARTITION BY dataid ORDER BY local_15min DESC) AS rn
  FROM ({_REPLICA_SLOTS_SQL})) WHERE rn = 96"""

_NAMES = """(VALUES (0, 'air_condition'), (1, 'dishwasher'), (2, 'dryer'), (3, 'ev'), (4, 'furnace'),
  (5, 'oven'), (6, 'pool_pump'), (7, 'refrigerator'), (8, 'washer'), (9, 'water_heater')) AS a(appliance_id, appliance_name)"""

_CELLS = f"""
SELECT w.dataid, w.window_start, CAST(t.timestep AS INTEGER) AS timestep,
       CAST(a.appliance_id AS INTEGER) AS appliance_id, a.appliance_name
FROM ({LATEST_WINDOW_STARTS_SQL}) w, range(96) AS t(timestep), {_NAMES}"""

APPLIANCE_NAMES_SQL = f"SELECT dataid, timestep, appliance_id, appliance_name FROM ({_CELLS})"

REPORTED_APPLIANCES_SQL = (f"SELECT dataid, timestep, appliance_name FROM ({_CELLS}) "
                           f"WHERE appliance_name <> 'pool_pump'")

PREDICTION_TIMES_SQL = f"""
SELECT dataid, window_start, timestep, appliance_id,
       to_timestamp(floor(epoch(window_start)) + 900 * timestep) AS time FROM ({_CELLS})"""
