"""Key handling for keyed tables: latest occurrence per key and key checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the occurrence greatest by ``order`` (compared in
    that order; null lowest, NaN highest), other columns carried along.

    Implemented as ``max(struct(order..., rest...))`` so the reduction is a
    partial, map-side aggregate: a key repeated many times is collapsed
    before the shuffle, and exact repeats collapse to one row.
    """
    keys, order = list(keys), list(order)
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col("_best")[c].alias(c) for c in order + rest])
            .select(*df.columns))


def non_null_keys(df: DataFrame, keys) -> DataFrame:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def null_key_rows(df: DataFrame, keys) -> DataFrame:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return df.filter(cond)


def key_validation(df: DataFrame, keys=("dataid", "local_15min")) -> DataFrame:
    """Rows without a usable key (one per row) and keys held by several rows."""
    keys = list(keys)
    nulls = null_key_rows(df.select(*keys), keys).select(
        F.lit("null_key").alias("kind"), *keys, F.lit(1).cast("long").alias("n_rows"))
    repeated = (non_null_keys(df.select(*keys), keys).groupBy(*keys)
                .agg(F.count("*").alias("n_rows")).filter(F.col("n_rows") >= 2)
                .select(F.lit("repeated_key").alias("kind"), *keys, "n_rows"))
    return nulls.unionByName(repeated)
