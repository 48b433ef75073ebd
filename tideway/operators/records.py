"""Row transforms over topic records: unpack, decode, encode, stamp, filter, merge.

All transforms are DataFrame-to-DataFrame and serve batch and streaming
input alike. They are map-only: no shuffle, no Python on the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideway.functions.fields import (
    NULL_MARKER,
    field,
    join_fields,
    quote_field,
    resolve_nulls,
    split_plain,
    split_quoted,
)
from tideway.functions.times import format_compact_ts, hour_key, seconds_text
from tideway.functions.values import legacy_int, typed_value
from tideway.sources.catalog import CatalogColumn
from tideway.sources.topics import stream_of_topic

GEN_TS_INDEX = 18


def envelope_unpack(records: DataFrame) -> DataFrame:
    """Payload as UTF-8 text and record time as ``yyyy-MM-dd HH:mm:ss[.f]`` text."""
    return records.select(
        "topic",
        "partition",
        "offset",
        F.col("value").cast("string").alias("value"),
        seconds_text(F.col("timestamp")).alias("ts_text"),
    )


def evaluated_once(df: DataFrame, columns: list[Column]) -> DataFrame:
    """Add ``columns`` through a one-row ``inline`` generator.

    The optimizer pushes a filter through projections by inlining their
    expressions, so a filter on a derived column would re-run its whole
    derivation (the regular-expression split, the typed parsing) once per
    reference. A filter cannot pass a generator's output, so columns made
    here are computed exactly once per row, and filters on them stay above.
    """
    return df.select("*", F.inline(F.array(F.struct(*columns))))


def with_fields(records: DataFrame, line: Column | None = None, sep: str = ",") -> DataFrame:
    """Add ``_line`` (payload text), ``_fields`` (quote-aware, ``\\N`` as NULL)
    and ``_well_quoted``. The split runs once per row."""
    line = F.col("value").cast("string") if line is None else line
    parsed = records.withColumn("_line", line)
    split = split_quoted(F.col("_line"), sep)
    return evaluated_once(
        parsed,
        [resolve_nulls(split.getField("fields")).alias("_fields"), split.getField("well_quoted").alias("_well_quoted")],
    )


def typed_columns(cols: list[CatalogColumn]) -> tuple[list[Column], Column, Column]:
    """Typed catalog columns, the first failing column name, and the reason.

    Reads ``_fields`` and ``_well_quoted`` (see :func:`with_fields`). The
    reason is the first that applies of ``quoting`` (an unterminated quoted
    field), ``field_count`` (count differs from the catalog's) and ``type``
    (a non-empty field fails its column type). With malformed quoting every
    column is NULL.
    """
    values = [_typed_field(c)[0].cast(c.spark_type).alias(c.name) for c in cols]
    first_fail = first_failing(cols)
    reason = _reason(F.lit(len(cols)), first_fail)
    return values, F.when(reason == "type", first_fail), reason


def _typed_field(c: CatalogColumn) -> tuple[Column, Column]:
    return typed_value(F.when(F.col("_well_quoted"), field(F.col("_fields"), c.position)), c.type_name)


def first_failing(cols: list[CatalogColumn]) -> Column:
    """The name of the first column whose field fails its type, or NULL."""
    # Any text is a right value of a character column.
    fails = [F.when(~_typed_field(c)[1], F.lit(c.name)) for c in cols if not c.is_character]
    return F.coalesce(*fails) if fails else F.lit(None).cast("string")


def _reason(width: Column, failing: Column) -> Column:
    return (
        F.when(~F.col("_well_quoted"), F.lit("quoting"))
        .when(F.size("_fields") != width, F.lit("field_count"))
        .when(failing.isNotNull(), F.lit("type"))
    )


def decode_typed(records: DataFrame, cols: list[CatalogColumn], keep: list[str] | None = None,
                 gen_index: int = GEN_TS_INDEX) -> DataFrame:
    """Decode payloads into catalog-typed columns.

    Output: ``keep`` columns, the catalog columns, ``gen_ts`` (field
    ``gen_index``, zero-based, as text) and ``_bad`` (the raw line when it
    does not fit: malformed quoting, wrong field count or a failing field).
    """
    keep = list(keep or [])
    parsed = with_fields(records)
    values, _, reason = typed_columns(cols)
    gen_ts = F.when(F.col("_well_quoted"), F.get(F.col("_fields"), gen_index))
    typed = evaluated_once(
        parsed.select(*[F.col(k) for k in keep], "_fields", "_well_quoted", "_line"),
        [*values, gen_ts.alias("gen_ts"), F.when(reason.isNotNull(), F.col("_line")).alias("_bad")],
    )
    return typed.drop("_fields", "_well_quoted", "_line")


def decode_failures(records: DataFrame, stream_cols: dict[str, list[CatalogColumn]],
                    keep: list[str] | None = None) -> DataFrame:
    """Check every record against its own stream's catalog in one pass.

    ``stream_cols`` maps stream names (as derived from topics) to columns.
    Adds ``stream``, ``_line``, ``_fields``, ``reason`` and ``column_name`` (the first
    failing column for ``type``); ``reason`` is NULL for clean records.
    """
    keep = list(keep or records.columns)
    parsed = with_fields(records).withColumn("stream", stream_of_topic(F.col("topic")))
    width, failing = F.lit(None).cast("int"), F.lit(None).cast("string")
    for stream, cols in stream_cols.items():
        here = F.col("stream") == stream
        width = F.when(here, F.lit(len(cols))).otherwise(width)
        failing = F.when(here, first_failing(cols)).otherwise(failing)
    # The failing column is found once per row; reason and name both follow from it.
    checked = evaluated_once(
        parsed.select(*[F.col(k) for k in keep if k != "stream"], "stream", "_line", "_fields", "_well_quoted"),
        [width.alias("_width"), failing.alias("_failing")],
    )
    reason = F.when(F.col("_width").isNotNull(), _reason(F.col("_width"), F.col("_failing")))
    named = checked.withColumn("reason", reason).withColumn("column_name", F.when(F.col("reason") == "type", F.col("_failing")))
    return named.drop("_well_quoted", "_width", "_failing")


def decode_compat(records: DataFrame, cols: list[CatalogColumn], keep: list[str] | None = None) -> DataFrame:
    """The legacy lossy decoding: naive comma split, no quote handling;
    character columns keep the field as is, all others become 32-bit ints."""
    keep = list(keep or [])
    parsed = records.withColumn("_fields", split_plain(F.col("value").cast("string")))
    out = []
    for c in cols:
        text = field(F.col("_fields"), c.position)
        out.append((text if c.is_character else legacy_int(text)).alias(c.name))
    return parsed.select(*[F.col(k) for k in keep], *out)


def int_coerce(df: DataFrame, cols: list[CatalogColumn]) -> DataFrame:
    """Cast every non-character catalog column of ``df`` to a 32-bit int."""
    return df.select(
        *[legacy_int(F.col(c.name)).alias(c.name) if not c.is_character else F.col(c.name) for c in cols
          if c.name in df.columns],
        *[F.col(x) for x in df.columns if x not in {c.name for c in cols}],
    )


def _typed_text(c: CatalogColumn) -> Column:
    col = F.col(c.name)
    kind = c.type_name
    if c.is_character:
        return quote_field(col, ",", also_line_breaks=True)
    if kind == "TIMESTAMP":
        return format_compact_ts(col)
    # Decimals print plainly with all ten fraction digits.
    return col.cast("string")


def encode_typed(df: DataFrame, cols: list[CatalogColumn]) -> Column:
    """One delimited line per typed row such that typed decoding gives it back.

    NULL is ``\\N``; strings holding a comma, quote, CR or LF are quoted;
    decimals are plain with ten fraction digits; timestamps are
    ``yyyyMMddHHmmss``.
    """
    return join_fields([_typed_text(c) for c in cols], ",", null_as=NULL_MARKER)


def encode_compat(cols: list[str]) -> Column:
    """Fields joined by commas, NULL as empty, nothing quoted."""
    return join_fields([F.col(c) for c in cols], ",", null_as="")


def generation_stamp(fields: Column, index: int = GEN_TS_INDEX) -> Column:
    """Field ``index`` (zero-based) as text; NULL when absent or ``\\N``."""
    return F.get(fields, index)


def processing_stamp(df: DataFrame) -> DataFrame:
    """``sps_ts``: the time Spark processed the row, one value per micro-batch."""
    return df.withColumn("sps_ts", F.current_timestamp())


def hour_partition_key(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    return df.withColumn("partition_key", hour_key(F.col(ts)))


def stream_filter(df: DataFrame, predicate: Column | str | None = None) -> DataFrame:
    """Rows where ``predicate`` is true; NULL drops the row. Default keeps all."""
    if predicate is None:
        return df
    return df.where(F.expr(predicate) if isinstance(predicate, str) else predicate)


def merge_streams(*sources: DataFrame) -> DataFrame:
    """Union several sources by column name, keeping every duplicate."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sources)
