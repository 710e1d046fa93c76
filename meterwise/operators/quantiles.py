"""Exact order statistics of groups of any size.

A mergeable sketch first tells between which two values the wanted one lies.  Only
values between them are then counted, about one in 2,000 of a large group, so no
task ever holds a whole group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpointed

#: The sketch's rank error is at most one in this many values.
ACCURACY = 10_000


def value_at_rank(rows: DataFrame, group: Sequence[str], value: str, fraction: float,
                  ranks: Callable[[Column], Sequence[Column]]) -> DataFrame:
    """For each group the mean of the values at some ranks near ``fraction`` of it.

    ``ranks`` turns a group's size into ranks from 1, such as two for the middle of an
    even number.  NaN is the greatest value; null values don't count.  Returns the
    columns of ``group``, ``n`` (values in the group) and ``result``.
    """
    rows = rows.select(*group, F.col(value).cast("double").alias("value")).where("value IS NOT NULL")
    margin = 2 / ACCURACY
    near = F.percentile_approx("value", [max(0.0, fraction - margin), min(1.0, fraction + margin)], ACCURACY)
    bounds = checkpointed(rows.groupBy(*group).agg(F.count("*").alias("n"), near.alias("near"))
                          .select(*group, "n", F.col("near")[0].alias("low"), F.col("near")[1].alias("high")))
    found = _between(rows, bounds, group, ranks)
    # a sketch that missed is made up for by counting all values of its group
    missed = checkpointed(bounds.join(found, list(group), "left_anti"))
    if missed.isEmpty():
        return found
    everything = missed.withColumns({"low": F.lit(float("-inf")), "high": F.lit(float("nan"))})
    return found.unionByName(_between(rows, everything, group, ranks))


def _between(rows: DataFrame, bounds: DataFrame, group: Sequence[str], ranks: Callable[[Column], Sequence[Column]]) -> DataFrame:
    inside = F.when(F.col("value") >= F.col("low"), F.col("value"))  # null stands for all below
    counts = rows.join(bounds, list(group)).where("value <= high").groupBy(*group, "n", inside.alias("value")).agg(F.count("*").alias("times"))
    upto = F.sum("times").over(Window.partitionBy(*group).orderBy(F.col("value").asc_nulls_first()))
    wanted = F.filter(F.array(*[r.cast("long") for r in ranks(F.col("n"))]),
                      lambda r: (r <= F.col("upto")) & (r > F.col("upto") - F.col("times")))
    return (counts.withColumn("upto", upto).where("value IS NOT NULL").withColumn("hits", F.size(wanted)).where("hits > 0")
            .groupBy(*group, "n").agg(F.sum("hits").alias("hits"), (F.sum(F.col("value") * F.col("hits")) / F.sum("hits")).alias("result"))
            .where(F.col("hits") == F.size(F.array(*ranks(F.col("n"))))).drop("hits"))


def median(rows: DataFrame, group: Sequence[str], value: str) -> DataFrame:
    """Each group's exact median; of an even number the mean of the middle two."""
    return value_at_rank(rows, group, value, 0.5, lambda n: (F.floor((n + 1) / 2), F.floor(n / 2) + 1))
