"""Time formats used on the wire.

All functions assume the session time zone is UTC (see
:func:`tideway.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_FORMAT = "yyyyMMddHHmmss"
HOUR_KEY_FORMAT = "yyyy-MM-dd_HH"


def parse_compact_ts(text: Column) -> Column:
    """``yyyyMMddHHmmss`` text to a timestamp; NULL unless a real date-time."""
    return F.when(text.rlike("^[0-9]{14}\\z"), F.try_to_timestamp(text, F.lit(COMPACT_FORMAT)))


def format_compact_ts(ts: Column) -> Column:
    """Timestamp as ``yyyyMMddHHmmss``; the fraction is dropped, not rounded."""
    return F.date_format(ts, COMPACT_FORMAT)


def hour_key(ts: Column) -> Column:
    """Hourly partition key ``yyyy-MM-dd_HH`` of a timestamp."""
    return F.date_format(ts, HOUR_KEY_FORMAT)


def seconds_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus the fraction without trailing zeros.

    No fraction (and no dot) is written when it is zero.
    """
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(frac == "", base).otherwise(F.concat(base, F.lit("."), frac))


def floor_seconds(ts: Column, seconds: int) -> Column:
    """Floor ``ts`` to a multiple of ``seconds`` counted from midnight UTC."""
    micros = F.unix_micros(ts)
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
