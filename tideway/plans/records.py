"""Record-level jobs over the forward topics: read, unpack, decode, encode,
stamp, clean, filter and merge.

Each job reads the whole topic dump (or one stream's topics), keeps one row
per record and runs map-only transforms; the only shuffle is the one that
removes dump copies. It carries only the narrowed columns, or, for jobs
that output every field, the raw line ahead of decoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.fields import field
from tideway.functions.text import analyze
from tideway.functions.text import strip_control_chars as _strip
from tideway.functions.times import format_compact_ts, hour_key, parse_compact_ts
from tideway.functions.tokens import token
from tideway.operators import records as R
from tideway.plans import inputs as I
from tideway.plans import reports
from tideway.plans.vault import enabled_rules
from tideway.sources.catalog import catalog_projection as _catalog_projection
from tideway.sources.tables import written
from tideway.sources.topics import RECORD_KEY, distinct_records, stream_of_topic

DEFAULT_TOKEN_KEY = "vault-test-key-01"


def forward_topic_read(spark: SparkSession, tables_dir: str, stream: str = "GEO_EVENT") -> DataFrame:
    """A forward topic from its earliest offset as envelopes; gaps are not errors."""
    return distinct_records(I.forward(spark, tables_dir, stream))


def envelope_unpack(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload and record time of every record, both as text."""
    return distinct_records(R.envelope_unpack(I.forward(spark, tables_dir)))


def _keyed(stream: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.live(I.forward(spark, tables_dir, stream)).select(*RECORD_KEY, "timestamp", "value")


def _distinct_payloads(stream: str, spark: SparkSession, tables_dir: str) -> DataFrame:
    """One ``(topic, partition, offset, value)`` row per record.

    Jobs whose output carries every field of the payload remove copies
    before decoding: the shuffle moves the raw line, which is no wider than
    the decoded row, and the split and typing then run once per record
    instead of once per copy (a replayed dump can hold many copies).
    """
    return distinct_records(_keyed(stream, spark, tables_dir).select(*RECORD_KEY, "value"))


def positional_decode_typed(spark: SparkSession, tables_dir: str, stream: str = "PAY_TXN") -> DataFrame:
    """Catalog-typed columns of every record, with unfit lines kept in ``_bad``."""
    cols = I.columns(spark, tables_dir, stream)
    decoded = R.decode_typed(_distinct_payloads(stream, spark, tables_dir), cols, keep=RECORD_KEY)
    return decoded.drop("gen_ts")


def positional_decode_compat(spark: SparkSession, tables_dir: str, stream: str = "PAY_TXN") -> DataFrame:
    """The legacy lossy decoding: naive comma split, non-character columns as ints."""
    cols = I.columns(spark, tables_dir, stream)
    return R.decode_compat(_distinct_payloads(stream, spark, tables_dir), cols, keep=RECORD_KEY)


def quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record of every stream that typed decoding cannot take cleanly.

    They are written to a quarantine table of this run and read back from it.
    """
    stream_cols = I.columns_of(spark, tables_dir, I.published_streams(spark, tables_dir))
    records = I.live(I.forward(spark, tables_dir)).select(*RECORD_KEY, "value")
    checked = R.decode_failures(records, stream_cols, keep=RECORD_KEY)
    failed = checked.where(F.col("reason").isNotNull())
    failures = distinct_records(
        failed.select(*RECORD_KEY, F.col("_line").alias("raw_line"), "reason", "column_name")
    )
    return written(failures, "quarantine")


def record_encode_typed(spark: SparkSession, tables_dir: str, stream: str = "PAY_TXN") -> DataFrame:
    """Clean typed rows encoded back into one delimited line each."""
    cols = I.columns(spark, tables_dir, stream)
    decoded = positional_decode_typed(spark, tables_dir, stream).where(F.col("_bad").isNull())
    return decoded.select(*RECORD_KEY, R.encode_typed(decoded, cols).alias("value"))


def int_coerce_columns(spark: SparkSession, tables_dir: str, stream: str = "GEO_EVENT") -> DataFrame:
    """Every non-character column of a stream as a 32-bit int, the legacy way."""
    cols = I.columns(spark, tables_dir, stream)
    numeric = [c for c in cols if not c.is_character]
    decoded = R.decode_compat(_keyed(stream, spark, tables_dir), numeric, keep=RECORD_KEY)
    return distinct_records(decoded)


def catalog_projection(spark: SparkSession, tables_dir: str, streams: list[str] | None = None) -> DataFrame:
    """Each stream's row schema: lower-cased names in position order with Spark types."""
    return _catalog_projection(I.catalog(spark, tables_dir), streams or I.defined_streams(spark, tables_dir))


def _fields_of(stream: str, spark: SparkSession, tables_dir: str, extra: list[str] | None = None) -> DataFrame:
    records = _keyed(stream, spark, tables_dir)
    return R.with_fields(records).select(*RECORD_KEY, *(extra or []), "_fields", "_well_quoted")


def generation_stamp(spark: SparkSession, tables_dir: str, stream: str = "GEO_EVENT",
                     index: int = R.GEN_TS_INDEX) -> DataFrame:
    """The generation time of each event (field ``index``), unparsed and parsed."""
    parsed = _fields_of(stream, spark, tables_dir)
    gen_ts = R.generation_stamp(F.col("_fields"), index)
    return distinct_records(
        parsed.select(*RECORD_KEY, gen_ts.alias("gen_ts"), parse_compact_ts(gen_ts).alias("gen_time"))
    )


def hour_partition_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly partition key of every record, from its record time."""
    records = I.forward(spark, tables_dir)
    return distinct_records(records.select(*RECORD_KEY, hour_key(F.col("timestamp")).alias("partition_key")))


def timestamp_field_parse(spark: SparkSession, tables_dir: str, stream: str = "METER_READ",
                          column: str = "read_ts") -> DataFrame:
    """A ``yyyyMMddHHmmss`` field as text and as a timestamp (NULL when invalid)."""
    pos = I.position_of(I.columns(spark, tables_dir, stream), column)
    parsed = _fields_of(stream, spark, tables_dir)
    text = field(F.col("_fields"), pos)
    return distinct_records(
        parsed.select(*RECORD_KEY, text.alias(f"{column}_text"), parse_compact_ts(text).alias(column))
    )


def timestamp_field_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record times in the edge adapters' ``yyyyMMddHHmmss`` form."""
    records = I.forward(spark, tables_dir)
    return distinct_records(records.select(*RECORD_KEY, format_compact_ts(F.col("timestamp")).alias("ts_text")))


def stream_filter(spark: SparkSession, tables_dir: str, stream: str = "METER_READ",
                  predicate: Column | str | None = None) -> DataFrame:
    """An output stream derived by a predicate; the default keeps every row."""
    records = _keyed(stream, spark, tables_dir).select(*RECORD_KEY, F.col("value").cast("string").alias("value"))
    return distinct_records(R.stream_filter(records, predicate))


def strip_control_chars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload text without control characters (tab, 27-31 and 127 kept)."""
    records = I.live(I.forward(spark, tables_dir))
    return distinct_records(
        records.select(*RECORD_KEY, _strip(F.col("value").cast("string")).alias("clean"))
    )


def merge_streams(spark: SparkSession, tables_dir: str, streams: list[str] | None = None) -> DataFrame:
    """All forward topics as one dataset by column name, duplicates kept."""
    sources = [
        distinct_records(
            I.forward(spark, tables_dir, s).select(
                *RECORD_KEY,
                stream_of_topic(F.col("topic")).alias("stream_name"),
                F.col("value").cast("string").alias("value"),
            )
        )
        for s in streams or I.published_streams(spark, tables_dir)
    ]
    return R.merge_streams(*sources)


def text_analyze(spark: SparkSession, tables_dir: str, stream: str = "GEO_EVENT",
                 column: str = "actor1_name") -> DataFrame:
    """Lower-case word terms of a text field."""
    pos = I.position_of(I.columns(spark, tables_dir, stream), column)
    parsed = _fields_of(stream, spark, tables_dir)
    return distinct_records(parsed.select("partition", "offset", analyze(field(F.col("_fields"), pos)).alias("terms")))


def tokenize_columns(spark: SparkSession, tables_dir: str, stream: str = "METER_READ",
                     key: str = DEFAULT_TOKEN_KEY) -> DataFrame:
    """Enabled token rules applied to a stream: one ``<domain>_token`` column per rule."""
    cols = I.columns(spark, tables_dir, stream)
    rules = enabled_rules(spark, tables_dir, stream, cols)
    parsed = _fields_of(stream, spark, tables_dir)
    tokens = [
        token(field(F.col("_fields"), I.position_of(cols, column)), domain, key).alias(f"{domain}_token")
        for column, domain in rules
    ]
    return distinct_records(parsed.select(*RECORD_KEY, *tokens))


# Reference SQL (DuckDB, tables registered as views by name) for jobs whose
# result plain SQL can state; tests compare each job with its statement.

FORWARD_TOPIC_READ_SQL = """
SELECT DISTINCT * FROM forward_messages WHERE topic = 'GEO_EVENT_20250302231500'
"""

ENVELOPE_UNPACK_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value,
       strftime(ts, '%Y-%m-%d %H:%M:%S')
       || CASE WHEN microsecond(ts) % 1000000 = 0 THEN ''
               ELSE '.' || rtrim(lpad(CAST(microsecond(ts) % 1000000 AS VARCHAR), 6, '0'), '0') END AS ts_text
FROM (SELECT *, "timestamp" AT TIME ZONE 'UTC' AS ts FROM forward_messages)
"""

HOUR_PARTITION_KEY_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y-%m-%d_%H') AS partition_key
FROM forward_messages
"""

TIMESTAMP_FIELD_FORMAT_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       strftime("timestamp" AT TIME ZONE 'UTC', '%Y%m%d%H%M%S') AS ts_text
FROM forward_messages
"""

STREAM_FILTER_SQL = """
SELECT DISTINCT topic, "partition", "offset", decode(value) AS value
FROM forward_messages WHERE topic = 'METER_READ' AND value IS NOT NULL
"""

STRIP_CONTROL_CHARS_SQL = """
SELECT DISTINCT topic, "partition", "offset",
       regexp_replace(decode(value), '[\\x00-\\x08\\x0A-\\x1A]', '', 'g') AS clean
FROM forward_messages WHERE value IS NOT NULL
"""

MERGE_STREAMS_SQL = """
SELECT DISTINCT topic, "partition", "offset", regexp_replace(topic, '_[0-9]{14}$', '') AS stream_name,
       decode(value) AS value
FROM forward_messages
"""

CATALOG_PROJECTION_SQL = """
SELECT DISTINCT upper(table_name) AS stream, CAST(position AS INTEGER) AS position,
       lower(column_name) AS column_name, data_type_name,
       CASE upper(data_type_name) WHEN 'VARCHAR' THEN 'string' WHEN 'NVARCHAR' THEN 'string'
            WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'DECIMAL' THEN 'decimal(38,10)'
            WHEN 'TIMESTAMP' THEN 'timestamp' END AS spark_type
FROM catalog_columns
WHERE schema_name = 'BDS_STREAMS' AND upper(table_name) IN ('GEO_EVENT', 'METER_READ', 'PAY_TXN')
"""

GENERATION_STAMP_SQL = reports._with_fields("GEO_EVENT", r"""
SELECT topic, "partition", "offset", fields[19] AS gen_ts,
       CASE WHEN regexp_full_match(fields[19], '[0-9]{14}') THEN try_strptime(fields[19], '%Y%m%d%H%M%S') END AS gen_time
FROM f
""")

TIMESTAMP_FIELD_PARSE_SQL = reports._with_fields("METER_READ", r"""
SELECT topic, "partition", "offset", fields[7] AS read_ts_text,
       CASE WHEN regexp_full_match(fields[7], '[0-9]{14}') THEN try_strptime(fields[7], '%Y%m%d%H%M%S') END AS read_ts
FROM f
""")

_LEGACY_INT = r"CASE WHEN regexp_full_match(trim(@F@), '[+-]?[0-9]+(\.[0-9]*)?') " \
    r"THEN TRY_CAST(trunc(TRY_CAST(trim(@F@) AS DECIMAL(38, 18))) AS INTEGER) END"


def _legacy(position: int) -> str:
    return _LEGACY_INT.replace("@F@", f"p[{position}]")


POSITIONAL_DECODE_COMPAT_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", string_split(decode(value), ',') AS p
           FROM forward_messages WHERE topic = 'PAY_TXN_20250301120000' AND value IS NOT NULL)
SELECT topic, "partition", "offset", {_legacy(1)} AS txn_id, p[2] AS source_code, p[3] AS card_number,
       p[4] AS holder_name, p[5] AS email, {_legacy(6)} AS amount, p[7] AS currency, p[8] AS country,
       p[9] AS channel, {_legacy(10)} AS txn_ts, p[11] AS auth_code, {_legacy(12)} AS mcc,
       {_legacy(13)} AS installments, p[14] AS memo
FROM r
"""

INT_COERCE_COLUMNS_SQL = f"""
WITH r AS (SELECT DISTINCT topic, "partition", "offset", string_split(decode(value), ',') AS p
           FROM forward_messages WHERE topic = 'GEO_EVENT_20250302231500' AND value IS NOT NULL)
SELECT topic, "partition", "offset", {_legacy(1)} AS event_id, {_legacy(3)} AS event_day, {_legacy(10)} AS is_root,
       {_legacy(13)} AS quad_class, {_legacy(14)} AS scale_score, {_legacy(15)} AS num_mentions,
       {_legacy(16)} AS num_sources, {_legacy(17)} AS num_articles, {_legacy(18)} AS avg_tone,
       {_legacy(22)} AS geo_lat, {_legacy(23)} AS geo_lon
FROM r
"""
