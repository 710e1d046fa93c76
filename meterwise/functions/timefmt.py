"""Time parsing and quarter-hour bucketing as column expressions.

All parsing is independent of the session zone: text without a zone is read
as UTC by appending an explicit ``Z`` before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..profiles import SLOT_SECONDS

# ISO-8601 with a 'T', optional fraction and a 'Z' or +hh:mm / -hh:mm zone.
ISO_ZONED = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$"
# Zone-less 'yyyy-MM-dd HH:mm:ss', read as UTC.
PLAIN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
# Zone-less 'yyyy-MM-ddTHH:mm:ssZ' as written by some exports.
ISO_Z_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def _as_col(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sample_time(text: "str | Column") -> Column:
    """UTC instant of an ISO sample time, or null when the text is unusable.

    Accepts ``yyyy-MM-ddTHH:mm:ss[.fraction]`` with ``Z`` or a ``+hh:mm`` /
    ``-hh:mm`` offset, and zone-less ``yyyy-MM-dd HH:mm:ss`` read as UTC.
    Impossible dates, junk and empty text give null.
    """
    t = _as_col(text)
    zoned = F.when(t.rlike(ISO_ZONED), t)
    plain = F.when(t.rlike(PLAIN), F.concat(t, F.lit("Z")))
    return F.coalesce(zoned, plain).try_cast("timestamp")


def parse_export_time(text: "str | Column") -> Column:
    """UTC instant of an exported reading time.

    Accepts ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ssZ``; anything
    else, including null and empty text, gives null.
    """
    t = _as_col(text)
    plain = F.when(t.rlike(PLAIN), F.concat(t, F.lit("Z")))
    iso = F.when(t.rlike(ISO_Z_SECONDS), t)
    return F.coalesce(plain, iso).try_cast("timestamp")


def next_quarter_hour(ts: "str | Column") -> Column:
    """The quarter-hour boundary strictly after ``ts``, on whole seconds.

    ``23:05:12`` gives ``23:15:00``; an exact boundary such as ``17:15:00``
    moves on to ``17:30:00``.
    """
    secs = F.unix_seconds(_as_col(ts))
    return F.timestamp_seconds((F.floor(secs / SLOT_SECONDS) + 1) * SLOT_SECONDS)


def offset_text(ts: "str | Column") -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss.S`` offset text.

    The fraction keeps its significant digits, at least one, so whole seconds
    end in ``.0``.  This is the ledger's offset format.
    """
    t = _as_col(ts)
    base = F.date_format(t, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(t, "SSSSSS"), "0+$", "")
    return F.concat(base, F.lit("."), F.when(frac == "", F.lit("0")).otherwise(frac))


def parse_offset_text(text: "str | Column") -> Column:
    """Inverse of :func:`offset_text`; ``earliest``, ``latest`` and junk give null."""
    t = _as_col(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$")
    return F.when(ok, F.concat(t, F.lit("Z"))).try_cast("timestamp")


def utc_date(ts: "str | Column") -> Column:
    """UTC calendar date of a timestamp (the session runs in UTC)."""
    return F.to_date(_as_col(ts))
