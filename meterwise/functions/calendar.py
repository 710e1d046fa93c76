"""Calendar features of a slot timestamp, evaluated in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(ts: str = "local_15min") -> dict[str, Column]:
    """Day of month, day of week (Sunday = 1), day of year, month, ISO week."""
    t = F.col(ts)
    return {
        "dayofmonth": F.dayofmonth(t),
        "dayofweek": F.dayofweek(t),
        "dayofyear": F.dayofyear(t),
        "month": F.month(t),
        "weekofyear": F.weekofyear(t),
    }
