"""Placeholder weather columns.

The feature rows carry temperature and dew point, but the jobs have no
weather source.  Until one is joined in, each slot gets an integer drawn
uniformly from the profile's range by hashing the meter and the slot time,
so reruns, retries and repartitioning always give the same value.  The two
columns use different salts and so are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEMPERATURE_SALT = "temperature"
DEW_POINT_SALT = "dewPoint"


def placeholder(salt: str, lo: int, hi: int, meter: str = "dataid",
                ts: str = "local_15min") -> Column:
    """Integer in ``[lo, hi]`` that is a pure function of (meter, ts)."""
    h = F.xxhash64(F.lit(salt), F.col(meter), F.unix_micros(F.col(ts)))
    return (F.lit(lo) + F.pmod(h, F.lit(hi - lo + 1))).cast("int")


def weather_columns(profile, meter: str = "dataid", ts: str = "local_15min") -> dict[str, Column]:
    t_lo, t_hi = profile.temperature_range
    d_lo, d_hi = profile.dew_point_range
    return {
        "temperature": placeholder(TEMPERATURE_SALT, t_lo, t_hi, meter, ts),
        "dewPoint": placeholder(DEW_POINT_SALT, d_lo, d_hi, meter, ts),
    }
