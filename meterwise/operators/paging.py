"""Pages of a source table ordered by an offset column.

A page is read with a filter on the offset column (pushed to the source: a
Parquet scan or a database query) and a top-n, which Spark plans as
``TakeOrderedAndProject`` (a per-partition top-n, then a merge of at most
n rows per partition), so no full sort of the source is needed.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timefmt import offset_text
from .keys import non_null_keys

OFFSET = "local_15min"
KEYS = ("dataid", "local_15min")


_CURSOR = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")


def cursor_value(cursor):
    """A cursor as a timestamp literal: offset text ``yyyy-MM-dd HH:mm:ss[.S]``
    in UTC.  Text that does not parse fails at once rather than reading
    everything.  The literal folds to a constant, so comparisons with the
    offset column are pushed into the Parquet or database scan."""
    text = str(cursor)
    if not _CURSOR.match(text):
        raise ValueError(f"unusable cursor {text!r}; expected yyyy-MM-dd HH:mm:ss[.S]")
    return F.lit(text + "Z").cast("timestamp")


def _tiebreak(df: DataFrame, offset: str):
    return [F.col(c).asc_nulls_first() for c in df.columns if c != offset]


def page_earliest(df: DataFrame, n: int, offset: str = OFFSET) -> DataFrame:
    """The n oldest rows by offset (null offsets excluded), ties broken by
    every other column ascending, nulls first and NaN last."""
    rows = df.filter(F.col(offset).isNotNull())
    return rows.orderBy(F.col(offset).asc(), *_tiebreak(df, offset)).limit(n)


def page_latest(df: DataFrame, n: int, offset: str = OFFSET) -> DataFrame:
    """The n newest existing rows by offset."""
    rows = df.filter(F.col(offset).isNotNull())
    return rows.orderBy(F.col(offset).desc(), *_tiebreak(df, offset)).limit(n)


def page_from_cursor(df: DataFrame, cursor, n: int, offset: str = OFFSET) -> DataFrame:
    """The first n rows with offset at or after the cursor."""
    rows = df.filter(F.col(offset) >= cursor_value(cursor))
    return rows.orderBy(F.col(offset).asc(), *_tiebreak(df, offset)).limit(n)


def page_end(df: DataFrame, cursor, n: int, keys=KEYS, offset: str = OFFSET):
    """H as offset text: the greatest offset among the first n rows strictly
    after the cursor (ordered by offset, then key), or None when nothing
    follows the cursor.  ``cursor=None`` means no lower bound."""
    rows = non_null_keys(df.select(*keys), keys)
    if cursor is not None:
        rows = rows.filter(F.col(offset) > cursor_value(cursor))
    order = [F.col(offset).asc()] + [F.col(k).asc() for k in keys if k != offset]
    top = rows.orderBy(*order).limit(n)
    row = top.agg(offset_text(F.max(offset)).alias("h")).first()
    return None if row is None else row["h"]


def page_between(df: DataFrame, cursor, end, keys=KEYS, offset: str = OFFSET) -> DataFrame:
    """Rows with usable keys and ``cursor <= offset <= end``; ``cursor=None``
    means no lower bound."""
    rows = non_null_keys(df, keys).filter(F.col(offset) <= cursor_value(end))
    if cursor is not None:
        rows = rows.filter(F.col(offset) >= cursor_value(cursor))
    return rows


def page_tie_safe(df: DataFrame, cursor, n: int, keys=KEYS, offset: str = OFFSET) -> DataFrame:
    """A page that always advances: every row from the cursor through H,
    so rows tied at H all enter and the page may exceed n.  Empty when no
    row follows the cursor."""
    end = page_end(df, cursor, n, keys, offset)
    if end is None:
        return df.limit(0)
    return page_between(df, cursor, end, keys, offset)
