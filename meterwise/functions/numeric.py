"""Numeric text parsing and reading predicates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space of any kind (not only blanks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def parse_decimal_text(c: Column) -> Column:
    """Decimal text to double after trimming; ``NaN`` is NaN, other text null."""
    t = strip_ws(c)
    return (F.when(t == "NaN", F.lit(float("nan")))
            .when(t.rlike(DECIMAL), t.try_cast("double")))


def positive_or_nan(c: Column) -> Column:
    """True for values above zero and for NaN (NaN sorts above every number)."""
    return c > F.lit(0.0)


def as_float(c: Column) -> Column:
    """Round to the nearest 32-bit float, as the model's inputs are floats."""
    return c.cast("float")
