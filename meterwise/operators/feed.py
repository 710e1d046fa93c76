"""Parse a raw text feed of readings for a bulk load.

A good line, once surrounding white space is trimmed, is exactly
``('ID', 'yyyy-MM-dd HH:mm:ss', VALUE)``: a non-empty id without quotes, a
valid UTC time, and a decimal value with an optional minus sign and optional
fraction; blanks may follow each comma and nothing may follow the closing
parenthesis.  Parsing is one regular expression per line, evaluated in the
JVM; bad lines are set aside with their line number instead of failing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import strip_ws
from ..functions.timefmt import PLAIN

LINE = r"""^\('([^'"]+)', *'([^']*)', *(-?\d+(?:\.\d+)?)\)$"""


def _parts(df: DataFrame, line: str):
    t = strip_ws(F.col(line))
    ok = t.rlike(LINE)
    ident = F.when(ok, F.regexp_extract(t, LINE, 1))
    text = F.regexp_extract(t, LINE, 2)
    ts = F.when(ok & text.rlike(PLAIN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
    value = F.when(ok, F.regexp_extract(t, LINE, 3).try_cast("double"))
    return ok, ident, ts, value


def parse_feed(df: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Typed rows ``(line_no, data_id, local_15min, grid)`` of the good lines."""
    ok, ident, ts, value = _parts(df, line)
    out = df.select(F.col(line_no).alias("line_no"), ident.alias("data_id"),
                    ts.alias("local_15min"), value.alias("grid"))
    return out.filter(F.col("data_id").isNotNull() & F.col("local_15min").isNotNull()
                      & F.col("grid").isNotNull())


def feed_rejects(df: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Bad lines with their number and the reason they were set aside."""
    ok, ident, ts, value = _parts(df, line)
    reason = (F.when(~ok, "malformed").when(ts.isNull(), "bad_time")
              .when(value.isNull(), "bad_value"))
    return (df.select(F.col(line_no).alias("line_no"), F.col(line).alias("line"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))
