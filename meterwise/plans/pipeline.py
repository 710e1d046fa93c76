"""End to end: source table -> replica -> feature windows -> usage CSV.

The three jobs share only tables, as they would in production: the replica
is written (day-partitioned), featurization reads it and writes the window
table, and scoring reads the windows and writes usage CSV with a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import models
from ..operators import readings as rd
from ..operators.upsert import read_replica, upsert
from ..session import scratch_dir, use_utc
from ..sources import sinks
from ..sources.dimensions import read_holidays, read_metadata
from ..sources.lake import read_table
from . import featurize as fz
from .replicate import dedup_page
from .score import run_scoring, write_model


def source_to_usage(spark: SparkSession, tables_dir: str, out: str | None = None,
                    model: bytes | None = None, loader=models.linear_loader) -> DataFrame:
    """Replicate, featurize (latest windows) and score; read the usage back."""
    use_utc(spark)
    base = out or scratch_dir(spark, "pipeline")
    replica = f"{base}/usage_replica"
    upsert(spark, dedup_page(read_table(spark, tables_dir, "interval_usage")), replica)
    windows_out = f"{base}/windows"
    fz.featurize(spark, read_replica(spark, replica).drop("day_id"), "interval",
                 read_holidays(spark, tables_dir), read_metadata(spark, tables_dir),
                 windows_out, "interval")
    model_path = write_model(spark, model or models.baseline_model(), f"{base}/model")
    usage_out = f"{base}/usage"
    run_scoring(spark, windows_out, model_path, usage_out, loader, "interval", mode="overwrite")
    return sinks.read_usage_csv(spark, usage_out)


def readings_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean readings of the replica (the featurization input), for inspection."""
    use_utc(spark)
    return rd.interval_readings(read_table(spark, tables_dir, "usage_replica"))
