"""Slot totals: one value per meter and quarter hour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def slot_totals(readings: DataFrame) -> DataFrame:
    """Sum readings sharing a meter and timestamp into one slot total.

    Float readings are added in double and rounded once to float.  Repeats
    and corrections are all summed.  A slot containing NaN, or whose total
    is not above zero, is dropped.  The aggregate is partial (map-side), so a
    meter that holds a large share of the raw rows is reduced to at most one
    row per slot before the shuffle.
    """
    total = F.sum(F.col("grid").cast("double")).cast("float")
    return (readings.groupBy("dataid", "local_15min").agg(total.alias("total"))
            .filter((F.col("total") > 0) & ~F.isnan("total")))
