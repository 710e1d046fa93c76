"""Holiday calendar and meter metadata readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import holiday_dates
from .lake import read_table


def read_holidays(spark: SparkSession, folder: str, name: str = "holiday_days",
                  fmt: str = "parquet") -> DataFrame:
    """Holiday dates from the calendar's first column (CSV needs a header)."""
    opts = {"header": "true"} if fmt == "csv" else {}
    return holiday_dates(read_table(spark, folder, name, fmt, **opts))


def read_metadata(spark: SparkSession, folder: str, name: str = "meter_sites",
                  fmt: str = "parquet") -> DataFrame:
    """Meter metadata; only ``dataid``, ``city`` and ``state`` are used."""
    opts = {"header": "true"} if fmt == "csv" else {}
    return read_table(spark, folder, name, fmt, **opts).select("dataid", "city", "state")
