"""Deterministic training samples and held-out folds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a classifier learns from, for each class at most (on average).
ROWS_PER_CLASS = 6000


def fold(key: Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, of a row by the CRC-32 of its key as text."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def _draw(key: Column) -> Column:
    """A number from 0 to 1 that follows from the key alone."""
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) / float(1 << 30)


def row_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """About ``size`` of the rows, or all if there are no more, the same ones on
    every run."""
    return rows.where(_draw(F.col(key)) < size / max(rows.count(), 1))


def class_sample(rows: DataFrame, label: str, key: str, per_class: int = ROWS_PER_CLASS) -> DataFrame:
    """Rows of each class with about ``per_class`` rows at most, the same ones on
    every run; smaller classes stay whole.  Rows without a label are left out.

    The share kept follows from counts over all rows, and a hash of the key
    decides row by row, so nothing is sorted or shuffled by size.
    """
    known = rows.where(F.col(label).isNotNull())
    shares = known.groupBy(F.col(label).alias("class of share")).agg((per_class / F.count("*")).alias("share of class"))
    return (known.join(F.broadcast(shares), F.col(label) == F.col("class of share"))
            .where(_draw(F.col(key)) < F.col("share of class")).select(*known.columns))
