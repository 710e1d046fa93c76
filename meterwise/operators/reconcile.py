"""Compare a source reading table with its lake replica.

Profiles count rows as stored and exact distinct meters per UTC day within
an inclusive time range.  The comparisons work on the small daily profiles
(one row per day and side) or, for key-level checks, on a join of the two
tables by key, which Spark shuffles by key on both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import utc_date
from .keys import latest_per_key

KEY = ("dataid", "local_15min")
VALUES = ("loaded_at", "grid", "grid_l1", "grid_l2")


def in_range(df: DataFrame, start, end, ts: str = "local_15min") -> DataFrame:
    """Rows with ``start <= ts <= end`` (inclusive both ends; null is outside)."""
    c = F.col(ts)
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(start).cast("timestamp"))
    if end is not None:
        cond = cond & (c <= F.lit(end).cast("timestamp"))
    return df.filter(cond)


def daily_profile(df: DataFrame, start=None, end=None, rows: str = "row_count",
                  meters: str = "meter_count") -> DataFrame:
    """Rows and exact distinct non-null meters per UTC day in range."""
    return (in_range(df.select("dataid", "local_15min"), start, end)
            .groupBy(utc_date("local_15min").alias("day_id"))
            .agg(F.count("*").alias(rows), F.count_distinct("dataid").alias(meters)))


def daily_profile_approx(df: DataFrame, start=None, end=None, log2_buckets: int = 14) -> DataFrame:
    """Exact rows and approximate distinct meters per day, in one scan.

    Meters are counted with a HyperLogLog sketch, which is exact for small
    numbers and has a relative standard error of about 0.6 % for large ones."""
    return (in_range(df.select("dataid", "local_15min"), start, end)
            .groupBy(utc_date("local_15min").alias("day_id"))
            .agg(F.count("*").alias("row_count"),
                 F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("dataid", F.lit(log2_buckets))), F.lit(0))
                 .cast("long").alias("approx_meter_count")))


def _sides(source: DataFrame, replica: DataFrame, start, end):
    src = daily_profile(source, start, end, "source_rows", "source_meters")
    dst = daily_profile(replica, start, end, "replica_rows", "replica_meters")
    return src, dst


def matched_days(source: DataFrame, replica: DataFrame, start=None, end=None) -> DataFrame:
    src, dst = _sides(source, replica, start, end)
    return src.join(dst, "day_id", "inner").select(
        "day_id", "source_rows", "source_meters", "replica_rows", "replica_meters")


def missing_days(source: DataFrame, replica: DataFrame, start=None, end=None) -> DataFrame:
    src, dst = _sides(source, replica, start, end)
    return src.join(dst, "day_id", "left_anti")


def replica_only_days(source: DataFrame, replica: DataFrame, start=None, end=None) -> DataFrame:
    src, dst = _sides(source, replica, start, end)
    return dst.join(src, "day_id", "left_anti")


def totals(source: DataFrame, replica: DataFrame, start=None, end=None) -> DataFrame:
    """One row: rows in range on each side and their difference."""
    s = in_range(source.select("local_15min"), start, end).select(F.lit(1).alias("_s"), F.lit(0).alias("_r"))
    r = in_range(replica.select("local_15min"), start, end).select(F.lit(0).alias("_s"), F.lit(1).alias("_r"))
    agg = s.unionByName(r).agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("long").alias("source_rows"),
                               F.coalesce(F.sum("_r"), F.lit(0)).cast("long").alias("replica_rows"))
    return agg.withColumn("difference", F.col("replica_rows") - F.col("source_rows"))


def daily_comparison(source: DataFrame, replica: DataFrame, start=None, end=None) -> DataFrame:
    """Every day with rows on either side, counts side by side and differences."""
    src, dst = _sides(source, replica, start, end)
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")
    out = src.join(dst, "day_id", "full_outer").select(
        "day_id", z("source_rows").alias("source_rows"), z("source_meters").alias("source_meters"),
        z("replica_rows").alias("replica_rows"), z("replica_meters").alias("replica_meters"))
    return (out.withColumn("row_diff", F.col("replica_rows") - F.col("source_rows"))
            .withColumn("meter_diff", F.col("replica_meters") - F.col("source_meters")))


def key_differences(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Keys missing from the replica, extra in it, or holding other values.

    The source side is reduced to one row per key first (the latest
    occurrence).  Values compare null-safely, and NaN equals NaN.
    """
    src = latest_per_key(source.select(*KEY, *VALUES).filter(
        F.col("dataid").isNotNull() & F.col("local_15min").isNotNull()), KEY, VALUES)
    s = src.select(*KEY, *[F.col(v).alias(f"s_{v}") for v in VALUES], F.lit(True).alias("_in_s"))
    r = replica.select(*KEY, *[F.col(v).alias(f"r_{v}") for v in VALUES], F.lit(True).alias("_in_r"))
    j = s.join(r, list(KEY), "full_outer")
    same = F.lit(True)
    for v in VALUES:
        same = same & F.col(f"s_{v}").eqNullSafe(F.col(f"r_{v}"))
    status = (F.when(F.col("_in_r").isNull(), "missing")
              .when(F.col("_in_s").isNull(), "extra")
              .when(~same, "changed"))
    return j.select(*KEY, status.alias("status")).filter(F.col("status").isNotNull())


def meter_day_differences(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Meter-days whose count of distinct reading times differs by side."""
    def per_side(df, name):
        return (df.select(*KEY).filter(F.col("dataid").isNotNull() & F.col("local_15min").isNotNull())
                .groupBy("dataid", utc_date("local_15min").alias("day_id"))
                .agg(F.count_distinct("local_15min").alias(name)))
    j = per_side(source, "source_keys").join(per_side(replica, "replica_keys"),
                                             ["dataid", "day_id"], "full_outer")
    out = j.select("dataid", "day_id",
                   F.coalesce("source_keys", F.lit(0)).cast("long").alias("source_keys"),
                   F.coalesce("replica_keys", F.lit(0)).cast("long").alias("replica_keys"))
    return out.filter(F.col("source_keys") != F.col("replica_keys"))


def repair_plan(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Per UTC day, the keys a repair would insert (missing from the
    replica), update (changed) and leave alone although the source lacks
    them (extra), so repairs can be scheduled day by day."""
    diff = key_differences(source, replica)
    return (diff.groupBy(utc_date("local_15min").alias("day_id"))
            .agg(F.count(F.when(F.col("status") == "missing", 1)).alias("keys_to_insert"),
                 F.count(F.when(F.col("status") == "changed", 1)).alias("keys_to_update"),
                 F.count(F.when(F.col("status") == "extra", 1)).alias("extra_keys")))


def freshness(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Per meter, the newest reading time in the source and in the replica
    and how many hours the replica lags (null where a side has no rows)."""
    def newest(df, name):
        return (df.select(*KEY).filter(F.col("dataid").isNotNull())
                .groupBy("dataid").agg(F.max("local_15min").alias(name)))
    j = newest(source, "source_latest").join(newest(replica, "replica_latest"), "dataid", "full_outer")
    lag = (F.unix_micros("source_latest") - F.unix_micros("replica_latest")) / F.lit(3_600_000_000.0)
    return j.select("dataid", "source_latest", "replica_latest", lag.alias("lag_hours"))
