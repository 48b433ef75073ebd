"""Ordered scans within topic partitions that stay parallel under skew.

Offsets are ordered within a ``(topic, partition)``, and one partition can
hold a large share of a topic. A window over the whole partition would put
all of it into one task, so these operators cut each partition into blocks
of ``block`` consecutive offsets: the work inside a block is a window over
at most ``block`` rows, and the carry between blocks comes from a window
over the per-block summaries, which are ``block`` times fewer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 20


def _with_block(df: DataFrame, block: int) -> DataFrame:
    return df.withColumn("_block", F.floor(F.col("offset") / F.lit(block)).cast("bigint"))


def offset_gaps(offsets: DataFrame, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Gaps between consecutive present offsets of each ``(topic, partition)``.

    ``offsets`` has distinct ``(topic, partition, offset)`` rows. Returns
    ``topic, partition, after_offset, before_offset, missing`` for every pair
    of consecutive offsets ``a < b`` with ``b > a + 1``.
    """
    part = ["topic", "partition"]
    rows = _with_block(offsets.select(*part, "offset"), block)
    inside = Window.partitionBy(*part, "_block").orderBy("offset")
    within = rows.withColumn("after_offset", F.lag("offset").over(inside)).where(F.col("after_offset").isNotNull())
    summary = rows.groupBy(*part, "_block").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    across = summary.withColumn(
        "after_offset", F.lag("last").over(Window.partitionBy(*part).orderBy("_block"))
    ).where(F.col("after_offset").isNotNull())
    pairs = within.select(*part, "after_offset", F.col("offset").alias("before_offset")).unionByName(
        across.select(*part, "after_offset", F.col("first").alias("before_offset"))
    )
    return pairs.where(F.col("before_offset") > F.col("after_offset") + 1).withColumn(
        "missing", F.col("before_offset") - F.col("after_offset") - 1
    )


def running_max_before(records: DataFrame, value: str, out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the greatest ``value`` among records with a smaller offset
    in the same ``(topic, partition)`` (NULL for the first record).

    ``records`` has distinct ``(topic, partition, offset)`` rows.
    """
    part = ["topic", "partition"]
    rows = _with_block(records, block)
    inside = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_in_block", F.max(value).over(inside))
    summary = rows.groupBy(*part, "_block").agg(F.max(value).alias("_block_max"))
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(*part, "_block", F.max("_block_max").over(earlier).alias("_carry"))
    joined = rows.join(carry, [*part, "_block"], "left")
    return joined.withColumn(out, F.greatest("_in_block", "_carry")).drop("_block", "_in_block", "_carry")


def renumbered(records: DataFrame, block: int = DEFAULT_BLOCK, blocks: str | None = None) -> DataFrame:
    """Replace ``offset`` by numbers from 0, without gaps and in the same order, within each ``(topic, partition)``.

    ``records`` has distinct ``(topic, partition, offset)`` rows. Where a column
    ``blocks`` is named, records are in order of that column first, and their old
    offsets count within each of its values only.
    """
    part = ["topic", "partition"]
    rows = records.withColumn("_block", F.col(blocks)) if blocks else _with_block(records, block)
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy(*part, "_block").agg(F.count(F.lit(1)).alias("_n"))
    starts = sizes.select(*part, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    inside = Window.partitionBy(*part, "_block").orderBy("offset")
    numbered = rows.withColumn("offset", F.row_number().over(inside) - 1).join(starts, [*part, "_block"])
    return numbered.withColumn("offset", F.col("_start") + F.col("offset")).select(records.columns)


def running_sum(records: DataFrame, value: str, out: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the sum of ``value`` up to and with each record, in offset order of its ``(topic, partition)``."""
    part = ["topic", "partition"]
    rows = _with_block(records, block)
    inside = Window.partitionBy(*part, "_block").orderBy("offset").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*part).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*part, "_block").agg(F.sum(value).alias("_sum"))
    carry = sums.select(*part, "_block", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_carry"))
    joined = rows.withColumn("_in_block", F.sum(value).over(inside)).join(carry, [*part, "_block"])
    return joined.withColumn(out, F.col("_carry") + F.col("_in_block")).drop("_block", "_carry", "_in_block")


def retention_waits(records: DataFrame, block: int = DEFAULT_BLOCK, span: int = 1 << 28) -> DataFrame:
    """For each record that retention deletes, ``waited``: how long it was there.

    ``records`` has ``topic, partition, offset, clock, size, most``, with a clock that
    never goes back. A record is deleted when the sizes from it on exceed ``most``.
    In terms of all bytes written to the partition so far, that is when these pass
    the record's own start plus ``most``. So records and such marks are put in order
    of bytes, in stretches of ``span`` bytes, and each mark takes the next record of
    its stretch or the first of a later one. Both are read from the end backwards: a
    running minimum takes one pass, while one over all rows that follow starts anew at each row.
    """
    part = ["topic", "partition"]
    summed = running_sum(records, "size", "_end", block)
    arrivals = summed.select(*part, F.col("_end").alias("at"), F.lit(False).alias("mark"), "clock")
    marks = summed.where("most IS NOT NULL").select(*part, (F.col("_end") - F.col("size") + F.col("most")).alias("at"), F.lit(True).alias("mark"), "clock")
    points = arrivals.unionByName(marks).withColumn("_stretch", F.floor(F.col("at") / F.lit(span)))
    # At equal bytes the record comes before the mark, so last from the end: it doesn't pass the mark.
    after = Window.partitionBy(*part, "_stretch").orderBy(F.desc("at"), F.desc("mark")).rowsBetween(Window.unboundedPreceding, -1)
    arrived = F.when(~F.col("mark"), F.col("clock"))
    later = Window.partitionBy(*part).orderBy(F.desc("_stretch")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = points.groupBy(*part, "_stretch").agg(F.min(arrived).alias("_first"))
    carry = firsts.select(*part, "_stretch", F.min("_first").over(later).alias("_later"))
    found = points.withColumn("_next", F.min(arrived).over(after)).where("mark").join(carry, [*part, "_stretch"])
    waited = F.coalesce("_next", "_later") - F.col("clock")
    return found.select(*part, waited.alias("waited")).where("waited IS NOT NULL")


def longest_gaps(events: DataFrame, group: list[str], span: int) -> DataFrame:
    """Each group's events, last time and longest time between two events: ``events, last, gap, gap_start``.

    ``events`` has whole-number times ``at``. Times are cut into stretches of
    ``span``, so that many tasks share a group with very many events: gaps inside a
    stretch and gaps between stretches are found apart. Of equal gaps the earliest counts.
    """
    rows = events.withColumn("_stretch", F.floor(F.col("at") / F.lit(span)))
    inside = Window.partitionBy(*group, "_stretch").orderBy("at")
    within = rows.withColumn("_before", F.lag("at").over(inside)).groupBy(*group, "_stretch").agg(
        F.count("*").alias("events"), F.min("at").alias("first"), F.max("at").alias("last"), _longest("at"))
    across = within.withColumn("_before", F.lag("last").over(Window.partitionBy(*group).orderBy("_stretch")))
    best = across.groupBy(*group).agg(
        F.sum("events").alias("events"), F.max("last").alias("last"), F.max("_gap").alias("_inside"), _longest("first").alias("_between"))
    gap = F.greatest("_inside", "_between")
    return best.select(*group, "events", "last", gap["gap"].alias("gap"), (-gap["start"]).alias("gap_start"))


def _longest(at: str) -> Column:
    """The longest time since ``_before``, with its start negated so that the earliest is greatest."""
    gap = F.struct((F.col(at) - F.col("_before")).alias("gap"), (-F.col("_before")).alias("start"))
    return F.max(F.when(F.col("_before").isNotNull(), gap)).alias("_gap")
