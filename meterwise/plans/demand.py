"""What appliances draw when a city's demand peaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import models
from ..operators import enrich
from ..operators import scoring as sc
from ..operators.weather import observed_weather
from ..profiles import APPLIANCES, WINDOW_SLOTS
from ..session import checkpointed, use_utc
from ..sources.dimensions import read_holidays, read_metadata
from ..sources.lake import read_table
from .energy import estimate, slot_windows
from .featurize import METADATA_DEDUP_SQL, REPLICA_SLOT_TOTALS_SQL, interval_slot_totals

#: Stands for an unknown temperature; the baseline model's weather term is 0 there.
MILD = 60.0


def city_peaks(slots: DataFrame) -> DataFrame:
    """Each city's quarter hour with the greatest load in every UTC month, the earliest
    if tied, from slot totals with their ``city``."""
    load = slots.groupBy("city", "local_15min").agg(F.sum("total").alias("load_kw"), F.count("*").alias("meters"))
    order = F.struct("load_kw", -F.unix_micros("local_15min"))
    peak = F.max_by(F.struct(F.col("local_15min").alias("peak_time"), "meters", "load_kw"), order)
    month = F.trunc(F.to_date("local_15min"), "month").alias("month")
    return load.groupBy("city", month).agg(peak.alias("peak")).select("city", "month", "peak.*")


def demand_at_peak(slots: DataFrame, holidays: DataFrame, metadata: DataFrame, observations: DataFrame, model: bytes,
                   loader=models.linear_loader, profile="interval") -> DataFrame:
    """Load and appliance demand in kW at each city's monthly peaks.

    Only meters with a known city and at least one full window take part, and only
    windows that hold a peak are scored, with observed weather.
    """
    places = enrich.metadata_dedup(metadata).select("dataid", F.lower(F.trim("city")).alias("city")).where("city IS NOT NULL")
    enough = slots.groupBy("dataid").agg(F.count("*").alias("n")).where(F.col("n") >= WINDOW_SLOTS)
    meters = checkpointed(enough.join(places, "dataid").select("dataid", "city"))
    peaks = checkpointed(city_peaks(slots.join(meters, "dataid")))

    weather = observed_weather(slots.join(meters, "dataid", "left_semi"), metadata, observations).fillna({"temperature": MILD})
    times = peaks.groupBy("city").agg(F.collect_list("peak_time").alias("peak_times"))
    windows = (slot_windows(weather, holidays, profile).join(meters.join(times, "city").select("dataid", "peak_times"), "dataid")
               .where(F.arrays_overlap("slot_times", "peak_times")).drop("peak_times"))
    names = [APPLIANCES[i] for i in sc.kept_appliance_ids(profile)]
    at_peak = (estimate(windows, model, loader).withColumnRenamed("local_15min", "peak_time").join(meters, "dataid")
               .join(peaks, ["city", "peak_time"]).groupBy("city", "month", "peak_time", "meters", "load_kw")
               .agg(*[F.sum(sc.clamp_usage(F.get("estimates", F.lit(APPLIANCES.index(a))))).alias(a) for a in names]))
    each = F.explode(F.array(*[F.struct(F.lit(a).alias("appliance_name"), F.col(a).alias("appliance_kw")) for a in names]))
    return (at_peak.select("city", "month", "peak_time", "meters", "load_kw", each.alias("of"))
            .select("city", "month", "of.appliance_name", "peak_time", "meters", "load_kw", "of.appliance_kw"))


def appliance_demand_at_peak(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appliance demand at each city's monthly peaks, from the interval replica."""
    use_utc(spark)
    return demand_at_peak(interval_slot_totals(spark, tables_dir, "usage_replica"), read_holidays(spark, tables_dir),
                          read_metadata(spark, tables_dir), read_table(spark, tables_dir, "weather_obs"), models.baseline_model())


# DuckDB statement of the result for the baseline model.
DEMAND_AT_PEAK_SQL = f"""
WITH slots AS (SELECT s.*, lower(trim(city)) AS city, date_trunc('month', local_15min AT TIME ZONE 'UTC')::DATE AS month
    FROM (SELECT * FROM ({REPLICA_SLOT_TOTALS_SQL}) QUALIFY COUNT(*) OVER (PARTITION BY dataid) >= 96) s
    JOIN ({METADATA_DEDUP_SQL}) USING (dataid) WHERE city IS NOT NULL),
peaks AS (SELECT city, month, local_15min, COUNT(*) AS meters, SUM(total::DOUBLE) AS load_kw FROM slots GROUP BY city, month, local_15min
    QUALIFY ROW_NUMBER() OVER (PARTITION BY city, month ORDER BY load_kw DESC, local_15min) = 1),
seen AS (SELECT lower(trim(city)) AS city, observed_at, MAX(temperature) AS temperature FROM weather_obs
    WHERE temperature IS NOT NULL AND NOT isnan(temperature) GROUP BY ALL),
weather AS (SELECT p.*, temperature::FLOAT AS t FROM peaks p ASOF LEFT JOIN seen w ON p.city = w.city AND p.local_15min >= w.observed_at)
SELECT city, month, appliance_name, local_15min AS peak_time, meters, load_kw,
       SUM(GREATEST(CAST(total::DOUBLE * (a + 1) / 64 + COALESCE((t::DOUBLE - 60) * (a - 4) / 128, 0) AS FLOAT), 0)::DOUBLE) AS appliance_kw
FROM weather JOIN slots USING (city, month, local_15min),
     (SELECT unnest(range({len(APPLIANCES)})) AS a, unnest({list(APPLIANCES)}) AS appliance_name)
WHERE appliance_name <> 'pool_pump' GROUP BY ALL"""
