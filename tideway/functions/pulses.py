"""The pulse message format sent back to the source system.

A pulse is a message keyed by the stream name whose value holds five
pipe-separated fields::

    STREAM|METRIC|CLOCK|NUMBER|TEXT

``C01`` pulses carry a row count and an empty text. A NULL field is
written empty and never drops its separator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tideway.functions.times import seconds_text

_PLAIN_DECIMAL = "^-?[0-9]+(\\.[0-9]+)?\\z"
_CLOCK_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?$"


def plain_number(number: Column) -> Column:
    """A number as plain text with no exponent and no trailing fraction zeros."""
    text = number.try_cast("decimal(38,10)").try_cast("string")
    text = F.regexp_replace(text, "(\\.[0-9]*?)0+$", "$1")
    return F.regexp_replace(text, "\\.$", "")


def pulse_value(stream: Column, metric: Column, clock: Column, number: Column, text: Column) -> Column:
    parts = [stream, metric, clock, number, text]
    return F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])


def count_pulse_value(stream: str, clock: Column, count: Column) -> Column:
    """``STREAM|C01|clock|count|`` with the clock as seconds text."""
    return pulse_value(F.lit(stream), F.lit("C01"), seconds_text(clock), count.cast("string"), F.lit(None))


def pulse_fields(value: Column) -> Column:
    """Split a pulse value at its first four pipes; missing fields are NULL."""
    return F.split(value, "\\|", 5)


def pulse_clock(text: Column) -> Column:
    """Pulse clock text ``yyyy-MM-dd HH:mm:ss[.fraction]`` as a UTC timestamp."""
    return F.when(text.rlike(_CLOCK_TEXT), F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]")))


def pulse_number(text: Column) -> Column:
    """Pulse number as ``decimal(38,10)``; NULL if empty or not a plain decimal."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("decimal(38,10)"))
