"""Text clean-up and analysis."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters removed from payload text: code points 0-8 and 10-26
# (newline and carriage return included). Tab (9), 27-31 and 127 stay.
CONTROL_CHARS = "[\\x{00}-\\x{08}\\x{0A}-\\x{1A}]"

# A term is a maximal run of Unicode letters and digits.
TERM = "[\\p{L}\\p{N}]+"


def strip_control_chars(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL_CHARS, "")


def analyze(text: Column) -> Column:
    """Lower-cased word terms of ``text`` in order, repeats kept.

    NULL gives NULL; text with no letter or digit gives an empty array. Runs are
    found first and lower-cased then, because a lower-case letter may come with a
    mark that would end a run.
    """
    return F.transform(F.regexp_extract_all(text, F.lit(TERM), 0), F.lower)
