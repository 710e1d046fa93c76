"""Declared schemas of the inputs and outputs the jobs exchange."""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DateType, DoubleType, FloatType, IntegerType,
                               LongType, StringType, StructField, StructType, TimestampType)

SENSOR_SAMPLE = StructType([
    StructField("meter_id", StringType()),
    StructField("meter_type", StringType()),
    StructField("time", StringType()),
    StructField("usage", DoubleType()),
])

INTERVAL_SOURCE = StructType([
    StructField("dataid", StringType()),
    StructField("local_15min", TimestampType()),
    StructField("loaded_at", TimestampType()),
    StructField("grid", DoubleType()),
    StructField("grid_l1", DoubleType()),
    StructField("grid_l2", DoubleType()),
])

REPLICA = StructType(INTERVAL_SOURCE.fields + [StructField("day_id", DateType())])

READING = StructType([
    StructField("dataid", StringType()),
    StructField("local_15min", TimestampType()),
    StructField("grid", FloatType()),
])

FEATURE_WINDOW = StructType([
    StructField("dataid", StringType()),
    StructField("local_15min", TimestampType()),
    StructField("sliding_window", IntegerType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("feature_vector", ArrayType(ArrayType(FloatType()))),
])

# Rows of the window table: a window, or a run of them (see ``windows.cut_windows``).
WINDOW_RUN = StructType([*FEATURE_WINDOW, StructField("window_starts", ArrayType(TimestampType()))])

APPLIANCE_USAGE = StructType([
    StructField("dataid", StringType()),
    StructField("time", TimestampType()),
    StructField("appliance_name", StringType()),
    StructField("usage", DoubleType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
])

LEDGER = StructType([
    StructField("batchId", LongType()),
    StructField("startingOffset", StringType()),
    StructField("endingOffset", StringType()),
    StructField("count", LongType()),
])
