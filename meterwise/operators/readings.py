"""Turn raw reading tables into clean readings ``(dataid, local_15min, grid)``.

Three input layouts are supported:

* interval tables with a ``grid`` column and/or the two legs ``grid_l1`` and
  ``grid_l2`` (the grid value is resolved from the schema, not per row);
* the two-leg text export, whose columns are all strings;
* high-frequency sensor samples, labelled by the quarter hour that follows.

A reading is kept when its meter and time are usable and its grid value, as
a 32-bit float, is above zero or NaN.  NaN is kept on purpose: it removes its
whole slot later, when slot totals are summed.  The quarantine operators
return exactly the rows the readers drop, each with the first reason that
applies, so ``kept + quarantined`` always equals the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import as_float, parse_decimal_text, positive_or_nan
from ..functions.timefmt import next_quarter_hour, parse_export_time, parse_sample_time

READING_COLUMNS = ("dataid", "local_15min", "grid")


def grid_expression(columns) -> Column:
    """The grid value for a schema: ``grid``, else the mean of both legs, else
    the single leg present.  A schema without any of them is an error.

    The choice is made once per schema, so with both legs present a null leg
    leaves the row without a value rather than falling back to the other leg.
    """
    cols = set(columns)
    if "grid" in cols:
        return F.col("grid").try_cast("double")
    if {"grid_l1", "grid_l2"} <= cols:
        return (F.col("grid_l1").try_cast("double") + F.col("grid_l2").try_cast("double")) / 2
    for leg in ("grid_l1", "grid_l2"):
        if leg in cols:
            return F.col(leg).try_cast("double")
    raise ValueError(
        "reading table has no grid column: expected grid, grid_l1 or grid_l2, "
        f"got {sorted(cols)}")


def interval_readings(df: DataFrame) -> DataFrame:
    """Clean readings from an interval table (any of the four grid layouts).

    Times are kept as they are, not moved to a slot boundary.  Text columns
    (a CSV export) are cast leniently: unreadable values become null and
    the row is dropped instead of failing the job.
    """
    grid = as_float(grid_expression(df.columns))
    ts = F.col("local_15min").try_cast("timestamp")
    return (df.select(F.col("dataid").cast("string").alias("dataid"),
                      ts.alias("local_15min"), grid.alias("grid"))
            .filter(F.col("dataid").isNotNull() & F.col("local_15min").isNotNull()
                    & positive_or_nan(F.col("grid"))))


def interval_quarantine(df: DataFrame) -> DataFrame:
    """Interval rows the reader drops, with ``null_key``, ``null_grid`` or
    ``not_positive`` as the reason."""
    grid = grid_expression(df.columns)
    ts = F.col("local_15min").try_cast("timestamp")
    reason = (F.when(F.col("dataid").isNull() | ts.isNull(), "null_key")
              .when(grid.isNull(), "null_grid")
              .when(~positive_or_nan(as_float(grid)), "not_positive"))
    out = df.select("dataid", ts.alias("local_15min"), grid.alias("grid"), reason.alias("reason"))
    return out.filter(F.col("reason").isNotNull())


def _leg_parts(df: DataFrame):
    ts = parse_export_time(F.col("local_15min"))
    l1 = parse_decimal_text(F.col("grid_l1"))
    l2 = parse_decimal_text(F.col("grid_l2"))
    return ts, l1, l2


def leg_readings(df: DataFrame) -> DataFrame:
    """Clean readings from the two-leg text export: grid is the mean of the
    legs, computed in double and rounded once to float."""
    ts, l1, l2 = _leg_parts(df)
    grid = as_float((l1 + l2) / 2)
    return (df.select("dataid", ts.alias("local_15min"), grid.alias("grid"))
            .filter(F.col("dataid").isNotNull() & F.col("local_15min").isNotNull()
                    & positive_or_nan(F.col("grid"))))


def leg_quarantine(df: DataFrame) -> DataFrame:
    """Export rows the reader drops, with ``bad_time``, ``bad_leg`` or
    ``not_positive`` as the reason."""
    ts, l1, l2 = _leg_parts(df)
    reason = (F.when(F.col("dataid").isNull(), "null_key")
              .when(ts.isNull(), "bad_time")
              .when(l1.isNull() | l2.isNull(), "bad_leg")
              .when(~positive_or_nan(as_float((l1 + l2) / 2)), "not_positive"))
    return (df.select("dataid", "local_15min", "grid_l1", "grid_l2", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def select_sensors(df: DataFrame, meter_ids=None, meter_types=None) -> DataFrame:
    """Keep samples of the listed meters and meter types (exact text match).

    ``None`` keeps everything; the filters are plain ``IN`` predicates, so
    they reach the Parquet scan.
    """
    if meter_ids is not None:
        df = df.filter(F.col("meter_id").isin(list(meter_ids)))
    if meter_types is not None:
        df = df.filter(F.col("meter_type").isin(list(meter_types)))
    return df


def sensor_readings(df: DataFrame, meter_ids=None, meter_types=None) -> DataFrame:
    """Readings from sensor samples, labelled by the next quarter hour."""
    df = select_sensors(df, meter_ids, meter_types)
    parsed = parse_sample_time(F.col("time"))
    return (df.select(F.col("meter_id").alias("dataid"),
                      next_quarter_hour(parsed).alias("local_15min"),
                      as_float(F.col("usage")).alias("grid"))
            .filter(F.col("local_15min").isNotNull() & F.col("dataid").isNotNull()
                    & positive_or_nan(F.col("grid"))))


def sensor_quarantine(df: DataFrame, meter_ids=None, meter_types=None) -> DataFrame:
    """Samples the reader drops, with ``null_time``, ``bad_time``,
    ``null_usage`` or ``not_positive`` as the reason."""
    df = select_sensors(df, meter_ids, meter_types)
    parsed = parse_sample_time(F.col("time"))
    reason = (F.when(F.col("time").isNull(), "null_time")
              .when(parsed.isNull(), "bad_time")
              .when(F.col("usage").isNull(), "null_usage")
              .when(~positive_or_nan(as_float(F.col("usage"))), "not_positive"))
    return (df.select("meter_id", "time", "usage", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def quarter_hours(df: DataFrame, col: str = "time") -> DataFrame:
    """Each sample time with its parsed UTC instant and following slot end."""
    parsed = parse_sample_time(F.col(col))
    return df.select(F.col(col).alias("time_text"), parsed.alias("parsed"),
                     next_quarter_hour(parsed).alias("slot_end"))
