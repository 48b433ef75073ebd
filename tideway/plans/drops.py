"""Edge-side jobs over the drop directory: scan, intake report, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tideway.functions.fields import field, join_fields, quote_field, resolve_nulls, split_plain, split_quoted
from tideway.operators import records as R
from tideway.operators.scan import renumbered
from tideway.plans import inputs as I
from tideway.plans.reports import STREAM_SETTINGS_SQL
from tideway.session import fresh_folder
from tideway.sources.catalog import stream_spec
from tideway.sources.drop_files import file_lines, has_suffix, header_line
from tideway.sources.tables import table, table_so_far
from tideway.sources.topics import ENVELOPE, FileTopic

DEFAULT_GENERATION = "20250302231500"


def _spec(spark: SparkSession, tables_dir: str, stream: str):
    return stream_spec(table(spark, tables_dir, "stream_configs"), I.catalog(spark, tables_dir), stream)


def _taken_lines(spark: SparkSession, tables_dir: str, stream: str) -> tuple[DataFrame, object, list]:
    I.start(spark)
    spec = _spec(spark, tables_dir, stream)
    cols = I.columns(spark, tables_dir, stream)
    files = table(spark, tables_dir, "drop_files").where(F.col("stream_name") == stream)
    taken = files.where(has_suffix(F.col("file_name"), spec.extension))
    return file_lines(taken, header_line(cols, spec.input_sep)), spec, cols


def _split(line, sep: str):
    # A comma-separated producer may quote; other separators never do.
    return split_quoted(line, sep).getField("fields") if sep == "," else split_plain(line, sep)


def drop_file_scan(spark: SparkSession, tables_dir: str, stream: str = "METER_READ") -> DataFrame:
    """A stream's drop files as rows of string columns in catalog order."""
    lines, spec, cols = _taken_lines(spark, tables_dir, stream)
    fields = resolve_nulls(_split(F.col("line"), spec.input_sep))
    return lines.select("file_id", "line_no", *[field(fields, c.position).alias(c.name) for c in cols])


def record_encode_compat(spark: SparkSession, tables_dir: str, stream: str = "METER_READ") -> DataFrame:
    """Drop-file rows encoded the legacy way: commas, NULL as empty, no quoting."""
    cols = I.columns(spark, tables_dir, stream)
    rows = drop_file_scan(spark, tables_dir, stream)
    return rows.select("file_id", "line_no", R.encode_compat([c.name for c in cols]).alias("value"))


def edge_drop_to_topic(spark: SparkSession, tables_dir: str, stream: str = "GEO_EVENT", keep: list[str] | None = None) -> DataFrame:
    """Each data line of a stream's drop files as one comma-separated message, with the file's columns ``keep``."""
    I.start(spark)
    spec = _spec(spark, tables_dir, stream)
    cols = I.columns(spark, tables_dir, stream)
    files = table(spark, tables_dir, "drop_files").where(F.col("stream_name") == stream)
    taken = files.where(has_suffix(F.col("file_name"), spec.extension))
    return edge_lines(taken, cols, spec.input_sep, keep)


def edge_messages(spark: SparkSession, tables_dir: str, stream: str, generation: str) -> DataFrame:
    """Edge lines as whole topic records with no key; ``file_id`` and ``line_no`` are kept as headers.

    A file's lines share a partition, and its time is their record time. Offsets
    follow file and line, so a rerun gives each line the same one again.
    """
    spec = _spec(spark, tables_dir, stream)
    lines = edge_drop_to_topic(spark, tables_dir, stream, ["modified_at"])
    return renumbered(lines.select(
        "file_id", "line_no", F.lit(spec.topic(generation)).alias("topic"),
        F.pmod(F.xxhash64("file_id"), F.lit(spec.partitions)).cast("int").alias("partition"),
        F.col("line_no").cast("long").alias("offset"),
        F.col("modified_at").alias("timestamp"), F.lit(0).alias("timestamp_type"), F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"),
    ), blocks="file_id")


def topic_publish(spark: SparkSession, tables_dir: str, stream: str = "GEO_EVENT",
                  generation: str = DEFAULT_GENERATION) -> DataFrame:
    """Publish edge lines to the forward topic, and return the messages that it holds then."""
    topics, headers = FileTopic(fresh_folder(spark, "topics")), ("file_id", "line_no")
    topics.publish(edge_messages(spark, tables_dir, stream, generation), headers=headers)
    name = _spec(spark, tables_dir, stream).topic(generation)
    schema = StructType([StructField("file_id", LongType()), StructField("line_no", IntegerType()), *ENVELOPE.fields])
    return table_so_far(spark, topics.path(name), schema).select(*headers, "topic", "key", "value")


def drop_intake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files taken and skipped for their suffix, data lines and bytes, per stream and hour."""
    I.start(spark)
    configs = table(spark, tables_dir, "stream_configs")
    files = table(spark, tables_dir, "drop_files")
    catalog = I.catalog(spark, tables_dir)
    headers = []
    for row in configs.select("stream_name").collect():
        try:
            spec = stream_spec(configs, catalog, row.stream_name)
        except ValueError:
            continue
        headers.append((row.stream_name, header_line(I.columns(spark, tables_dir, row.stream_name), spec.input_sep)))
    head_map = F.create_map(*[F.lit(x) for pair in headers for x in pair]) if headers else F.create_map()
    with_ext = files.join(
        configs.select("stream_name", F.col("input_extension").alias("ext")), "stream_name", "left"
    ).withColumn("taken", F.coalesce(has_suffix(F.col("file_name"), F.col("ext")), F.lit(False)))
    per_file = with_ext.withColumn("hour", F.date_trunc("hour", "modified_at"))
    taken_lines = file_lines(
        per_file.where("taken"), F.element_at(head_map, F.col("stream_name")), keep=["stream_name", "hour"]
    ).groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    rows = per_file.join(taken_lines, "file_id", "left")
    return rows.groupBy("stream_name", "hour").agg(
        F.sum(F.col("taken").cast("bigint")).alias("taken"),
        F.sum((~F.col("taken")).cast("bigint")).alias("skipped"),
        F.coalesce(F.sum(F.when(F.col("taken"), F.coalesce("lines", F.lit(0)))), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("taken"), F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
    )


def edge_lines(files: DataFrame, cols, sep: str, keep: list[str] | None = None) -> DataFrame:
    """Data lines of drop files re-encoded as comma-separated messages.

    ``files`` has ``body`` (batch or streaming); fields are split on ``sep``
    and rejoined with commas, quoting a field only if it holds a comma or
    a quote.
    """
    lines = file_lines(files, header_line(cols, sep), keep=keep)
    fields = _split(F.col("line"), sep)
    value = join_fields(F.transform(fields, lambda f: quote_field(f, ",")), ",")
    return lines.select(*(keep or []), "file_id", "line_no", value.alias("value"))


# Reference SQL (DuckDB, tables registered as views by name).

DROP_INTAKE_REPORT_SQL = """
WITH settings AS ({settings}),
     head AS (SELECT s.stream_name,
                     list_reduce(list(upper(lower(c.column_name)) ORDER BY c.position),
                                 lambda a, b: a || s.input_sep || b) AS header
              FROM settings s
              JOIN (SELECT DISTINCT * FROM catalog_columns WHERE schema_name = 'BDS_STREAMS') c
                ON upper(c.table_name) = upper(s.stream_name)
              WHERE s.reject_reason IS NULL GROUP BY s.stream_name, s.input_sep),
     f AS (SELECT d.file_id, d.stream_name, d.size_bytes, d.body,
                  coalesce(ends_with(d.file_name, '.' || c.input_extension), false) AS taken,
                  date_trunc('hour', d.modified_at AT TIME ZONE 'UTC') AS hour
           FROM drop_files d LEFT JOIN stream_configs c ON d.stream_name = c.stream_name),
     parts AS (SELECT f.file_id, h.header, string_split(f.body, chr(10)) AS p
               FROM f LEFT JOIN head h ON f.stream_name = h.stream_name WHERE f.taken),
     raw AS (SELECT file_id, header, len(p) AS n, unnest(range(1, len(p) + 1)) AS line_no, unnest(p) AS raw
             FROM parts),
     lined AS (SELECT file_id, header, n, line_no,
                      CASE WHEN ends_with(raw, chr(13)) THEN raw[:-2] ELSE raw END AS line
               FROM raw),
     counted AS (SELECT file_id, count(*) AS lines FROM lined
                 WHERE NOT (line_no = n AND line = '') AND NOT coalesce(line_no = 1 AND line = header, false)
                 GROUP BY file_id)
SELECT f.stream_name, f.hour,
       sum(CAST(f.taken AS BIGINT)) AS taken, sum(CAST(NOT f.taken AS BIGINT)) AS skipped,
       CAST(coalesce(sum(CASE WHEN f.taken THEN coalesce(counted.lines, 0) END), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(CASE WHEN f.taken THEN f.size_bytes END), 0) AS BIGINT) AS bytes
FROM f LEFT JOIN counted USING (file_id)
GROUP BY ALL
""".format(settings=STREAM_SETTINGS_SQL)

# Data lines of the GEO_EVENT drop files (tab-separated, never quoted) as
# comma-separated messages, a field quoted only when it holds a comma or a quote.
EDGE_DROP_TO_TOPIC_SQL = """
WITH settings AS ({settings}),
     s AS (SELECT * FROM settings WHERE stream_name = 'GEO_EVENT' AND reject_reason IS NULL),
     head AS (SELECT list_reduce(list(upper(lower(c.column_name)) ORDER BY c.position),
                                 lambda a, b: a || s.input_sep || b) AS header
              FROM s JOIN (SELECT DISTINCT * FROM catalog_columns WHERE schema_name = 'BDS_STREAMS') c
                ON upper(c.table_name) = upper(s.stream_name)
              GROUP BY s.stream_name, s.input_sep),
     parts AS (SELECT d.file_id, string_split(d.body, chr(10)) AS p
               FROM drop_files d, s
               WHERE d.stream_name = 'GEO_EVENT' AND ends_with(d.file_name, '.' || s.extension)),
     raw AS (SELECT file_id, len(p) AS n, unnest(range(1, len(p) + 1)) AS line_no, unnest(p) AS raw FROM parts),
     lined AS (SELECT file_id, n, line_no, CASE WHEN ends_with(raw, chr(13)) THEN raw[:-2] ELSE raw END AS line
               FROM raw)
SELECT file_id, line_no,
       array_to_string(list_transform(string_split(line, chr(9)),
                                      lambda f: CASE WHEN regexp_matches(f, '[,"]')
                                                     THEN '"' || replace(f, '"', '""') || '"' ELSE f END), ',')
           AS value
FROM lined, head
WHERE NOT (line_no = n AND line = '') AND NOT coalesce(line_no = 1 AND line = header, false)
""".format(settings=STREAM_SETTINGS_SQL)

TOPIC_PUBLISH_SQL = f"""
SELECT file_id, line_no, 'GEO_EVENT_{DEFAULT_GENERATION}' AS topic, CAST(NULL AS BLOB) AS key, encode(value) AS value
FROM ({EDGE_DROP_TO_TOPIC_SQL})
"""
