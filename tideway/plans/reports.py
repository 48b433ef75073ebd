"""Monitoring and analysis jobs over the topics and the decoded streams.

Pattern used throughout: derive the few columns a report needs (map-only),
remove dump copies on that narrow projection, then aggregate with map-side
partial aggregation, which also absorbs hot keys such as a source sending
a tenth of all messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.functions.fields import field
from tideway.functions.times import parse_compact_ts
from tideway.operators import records as R
from tideway.operators.influence import network_influence
from tideway.operators.scan import DEFAULT_BLOCK, offset_gaps, running_max_before
from tideway.operators.topk import top_k
from tideway.plans import inputs as I
from tideway.sources.catalog import stream_settings
from tideway.sources.tables import table
from tideway.sources.topics import (
    RECORD_KEY, distinct_records, kafka_sink_options, kafka_subscribe_options, return_topic, stream_of_topic, topic_name,
)

LATE_DELAY_SECONDS = 20


def _hour(ts: str = "timestamp"):
    return F.date_trunc("hour", F.col(ts))


def _bytes(col: str = "value"):
    return F.coalesce(F.octet_length(F.col(col)), F.lit(0)).cast("bigint")


def throughput_monitor_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """GB per hour forward and messages per hour back, per stream and hour."""
    fwd = distinct_records(
        I.forward(spark, tables_dir).select(*RECORD_KEY, _hour().alias("hour"), _bytes().alias("bytes"))
    ).withColumn("direction", F.lit("forward"))
    ret = distinct_records(
        I.returns(spark, tables_dir).select(*RECORD_KEY, _hour().alias("hour"), _bytes().alias("bytes"))
    ).withColumn("direction", F.lit("return"))
    both = fwd.unionByName(ret).withColumn("stream", stream_of_topic(F.col("topic")))
    agg = both.groupBy("stream", "direction", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("bigint").alias("bytes")
    )
    return agg.withColumn("gb", F.col("bytes") / F.lit(1e9))


def partition_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records and bytes per topic partition and hour, with each partition's share."""
    rows = distinct_records(
        I.forward(spark, tables_dir).select(*RECORD_KEY, _hour().alias("hour"), _bytes().alias("bytes"))
    )
    agg = rows.groupBy("topic", "partition", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("bytes").cast("bigint").alias("bytes")
    )
    # The window runs over the aggregated rows: a handful per topic and hour.
    total = F.sum("messages").over(Window.partitionBy("topic", "hour"))
    return agg.withColumn("share", F.col("messages") / total)


def _source_rows(spark: SparkSession, tables_dir: str, stream: str | None = None) -> DataFrame:
    records = I.live(I.forward(spark, tables_dir, stream)).select(*RECORD_KEY, "timestamp", "value")
    parsed = R.with_fields(records)
    return parsed.withColumn("stream", stream_of_topic(F.col("topic"))).withColumn(
        "source_code", field(F.col("_fields"), 2)
    )


def source_hourly_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per reporting source and hour across all streams."""
    rows = distinct_records(_source_rows(spark, tables_dir).select(*RECORD_KEY, "stream", "source_code",
                                                                    _hour().alias("hour")))
    return rows.groupBy("stream", "source_code", "hour").agg(F.count(F.lit(1)).alias("messages"))


def decode_error_rate_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of records failing typed decoding, per stream, source and day."""
    stream_cols = I.columns_of(spark, tables_dir, I.published_streams(spark, tables_dir))
    records = I.live(I.forward(spark, tables_dir)).select(*RECORD_KEY, "timestamp", "value")
    checked = R.decode_failures(records, stream_cols, keep=[*RECORD_KEY, "timestamp"])
    rows = distinct_records(
        checked.select(
            *RECORD_KEY,
            "stream",
            field(F.col("_fields"), 2).alias("source_code"),
            F.to_date("timestamp").alias("day"),
            F.col("reason").isNotNull().alias("failed"),
        )
    )
    agg = rows.groupBy("stream", "source_code", "day").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("failed").cast("bigint")).alias("failed")
    )
    return agg.withColumn("rate", F.col("failed") / F.col("records"))


def generation_lag_by_hour(spark: SparkSession, tables_dir: str, stream: str = "GEO_EVENT",
                           index: int = R.GEN_TS_INDEX) -> DataFrame:
    """Delay from generation stamp to record time, per record hour."""
    records = I.live(I.forward(spark, tables_dir, stream)).select(*RECORD_KEY, "timestamp", "value")
    parsed = R.with_fields(records)
    gen_time = parse_compact_ts(R.generation_stamp(F.col("_fields"), index))
    lag = (F.unix_micros(F.col("timestamp")) - F.unix_micros(gen_time)) / F.lit(1e6)
    rows = distinct_records(parsed.select(*RECORD_KEY, _hour().alias("hour"), lag.alias("lag")))
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("lag").isNull().cast("bigint")).alias("unparsed"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").alias("avg_lag"),
    )


def offset_gap_report(spark: SparkSession, tables_dir: str, block: int = DEFAULT_BLOCK) -> DataFrame:
    """Offset gaps in every topic partition of both topic tables."""
    offsets = I.forward(spark, tables_dir).select(*RECORD_KEY).unionByName(
        I.returns(spark, tables_dir).select(*RECORD_KEY)
    )
    return offset_gaps(distinct_records(offsets), block)


def late_record_report(spark: SparkSession, tables_dir: str, delay_seconds: int = LATE_DELAY_SECONDS,
                       block: int = DEFAULT_BLOCK) -> DataFrame:
    """Records more than ``delay_seconds`` behind what their partition had shown."""
    rows = distinct_records(
        I.forward(spark, tables_dir).select(*RECORD_KEY, "timestamp_type", F.unix_micros("timestamp").alias("us"))
    )
    seen = running_max_before(rows, "us", "seen_us", block)
    late = seen.where(F.col("seen_us") - F.col("us") > F.lit(delay_seconds * 1_000_000))
    return late.select(*RECORD_KEY, "timestamp_type", (F.col("seen_us") - F.col("us")).alias("lag_us"))


def replayed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload lines delivered under more than one offset of a topic.

    First pass groups 64-bit payload hashes (narrow rows); only records
    whose hash occurs twice are then grouped by the payload itself, so a
    hash collision never merges different lines and only a small share of
    payloads is shuffled.
    """
    records = I.forward(spark, tables_dir).where(F.col("value").isNotNull() & (F.length("value") > 0))
    hashed = records.select(*RECORD_KEY, F.xxhash64("value").alias("h"))
    repeated = distinct_records(hashed).groupBy("topic", "h").count().where(F.col("count") > 1).select("topic", "h")
    candidates = records.select(*RECORD_KEY, "timestamp", "value", F.xxhash64("value").alias("h")).join(
        repeated, ["topic", "h"], "left_semi"
    )
    grouped = distinct_records(candidates.drop("h")).groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")
    )
    return grouped.where(F.col("copies") > 1)


def approx_distinct_sources_per_hour(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct non-NULL source codes per stream and hour.

    A distinct count does not change when a record is counted twice, so
    dump copies need no removal here and the job is a single aggregation
    with HyperLogLog++ sketches merged map-side.
    """
    rows = _source_rows(spark, tables_dir).select("stream", _hour().alias("hour"), "source_code")
    return rows.groupBy("stream", "hour").agg(F.approx_count_distinct("source_code", rsd).alias("sources"))


def approx_message_size_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 2000) -> DataFrame:
    """Approximate median and 99th percentile of message size per stream and day."""
    rows = distinct_records(
        I.live(I.forward(spark, tables_dir)).select(
            *RECORD_KEY,
            stream_of_topic(F.col("topic")).alias("stream"),
            F.to_date("timestamp").alias("day"),
            F.octet_length("value").cast("bigint").alias("size"),
        )
    )
    agg = rows.groupBy("stream", "day").agg(
        F.percentile_approx("size", [0.5, 0.99], accuracy).alias("q"), F.max("size").alias("max_size")
    )
    return agg.select("stream", "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"), "max_size")


def decoded(spark: SparkSession, tables_dir: str, stream: str, extra: list[str] | None = None) -> DataFrame:
    """Distinct live records of a stream, typed-decoded by its catalog."""
    cols = I.columns(spark, tables_dir, stream)
    records = I.live(I.forward(spark, tables_dir, stream)).select(*RECORD_KEY, "timestamp", "value")
    return R.decode_typed(records, cols, keep=[*RECORD_KEY, "timestamp", *(extra or [])])


def meter_energy_by_site_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Energy per site and reading hour, exact in decimals."""
    rows = distinct_records(
        decoded(spark, tables_dir, "METER_READ").select(
            *RECORD_KEY, "site_name", F.date_trunc("hour", "read_ts").alias("hour"), "kwh", "status"
        )
    )
    return rows.groupBy("site_name", "hour").agg(
        F.count(F.lit(1)).alias("readings"),
        F.sum("kwh").cast("decimal(38,10)").alias("kwh"),
        F.sum((F.col("status") == "FAULT").cast("bigint")).alias("faults"),
    ).select("site_name", "hour", "readings", "kwh", F.coalesce("faults", F.lit(0)).alias("faults"))


def event_counts_by_country_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily event counts and average tone per actor country and root event code."""
    day_text = F.col("event_day").cast("string")
    day = F.when(day_text.rlike("^[0-9]{8}$"), F.to_date(F.try_to_timestamp(day_text, F.lit("yyyyMMdd"))))
    rows = distinct_records(
        decoded(spark, tables_dir, "GEO_EVENT").select(
            *RECORD_KEY, day.alias("day"), "actor1_country", "event_base", "num_mentions", "avg_tone"
        )
    )
    return rows.groupBy("day", "actor1_country", "event_base").agg(
        F.count(F.lit(1)).alias("events"),
        F.sum("num_mentions").cast("bigint").alias("mentions"),
        # Exact decimal mean rounded half up once, at ten places.
        (F.sum("avg_tone") / F.count("avg_tone")).cast("decimal(38,10)").alias("avg_tone"),
    )


def top_actors_by_mentions_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` actors with most mentions per record day."""
    rows = distinct_records(
        decoded(spark, tables_dir, "GEO_EVENT").select(
            *RECORD_KEY, F.to_date("timestamp").alias("day"), "actor1_code", "num_mentions"
        )
    ).where(F.col("actor1_code").isNotNull() & (F.col("actor1_code") != ""))
    per_actor = rows.groupBy("day", "actor1_code").agg(
        F.coalesce(F.sum("num_mentions"), F.lit(0)).cast("bigint").alias("mentions")
    )
    ranked = top_k(per_actor, ["day"], [F.col("mentions").desc(), F.col("actor1_code").asc()], k,
                   spread_by="actor1_code")
    return ranked.select("day", F.col("rank").cast("int").alias("rank"), "actor1_code", "mentions")


def actor_influence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How influential each actor of the news events is, from the whole network of who acts on whom."""
    events = distinct_records(decoded(spark, tables_dir, "GEO_EVENT").select(*RECORD_KEY, "actor1_code", "actor2_code"))
    links = events.where("actor1_code != '' AND actor2_code != ''")
    ranked = network_influence(links.select(F.col("actor1_code").alias("source"), F.col("actor2_code").alias("target")))
    return ranked.select(
        F.col("node").alias("actor_code"), "influence", F.col("links_out").alias("events_out"), F.col("links_in").alias("events_in"))


def payment_totals_by_channel_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily payment counts and amounts per channel and currency."""
    rows = distinct_records(
        decoded(spark, tables_dir, "PAY_TXN").select(
            *RECORD_KEY, F.to_date("txn_ts").alias("day"), "channel", F.upper("currency").alias("currency"), "amount"
        )
    )
    return rows.groupBy("day", "channel", "currency").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").cast("decimal(38,10)").alias("amount"),
        F.max("amount").alias("max_amount"),
    )


def stream_definition_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Effective settings of every stream whose definition can run."""
    settings = stream_settings(table(spark, tables_dir, "stream_configs"), I.catalog(spark, tables_dir))
    return settings.where(F.col("reject_reason").isNull()).drop("reject_reason")


def topic_connection_settings(spark: SparkSession, tables_dir: str, servers: str = "broker.example.test:9092",
                              generation: str = "20250302231500") -> DataFrame:
    """What each stream's landing and pulse queries will connect to, option by option; nothing is opened.

    The landing reads on where retention has deleted records, so data loss does not stop it.
    """
    rows = []
    for s in stream_definition_build(spark, tables_dir).select("stream_name", "unique_topic").collect():
        topic = topic_name(s.stream_name, s.unique_topic, generation)
        connections = {
            "forward_read": kafka_subscribe_options(servers, topic, fail_on_data_loss=False),
            "pulse_write": kafka_sink_options(servers, return_topic(topic)),
        }
        rows += [(s.stream_name, c, name, value) for c, options in connections.items() for name, value in options.items()]
    return spark.createDataFrame(rows, "stream_name string, connection string, option string, value string")


def rejected_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streams whose definition cannot run, with the reason naming each."""
    settings = stream_settings(table(spark, tables_dir, "stream_configs"), I.catalog(spark, tables_dir))
    return settings.where(F.col("reject_reason").isNotNull()).select("stream_name", "reject_reason")


# Reference SQL (DuckDB, tables registered as views by name).

# Effective settings and reject reason of every configured stream.
STREAM_SETTINGS_SQL = """
WITH c AS (SELECT DISTINCT * FROM catalog_columns WHERE schema_name = 'BDS_STREAMS'),
     t AS (SELECT upper(table_name) AS table_key, count(*) AS n_columns,
                  sum(CASE WHEN NOT (upper(data_type_name) IN ('VARCHAR', 'NVARCHAR', 'INTEGER', 'BIGINT',
                                                                'DECIMAL', 'TIMESTAMP')) THEN 1 ELSE 0 END)
                      AS n_unsupported,
                  sum(CASE WHEN lower(column_name) IN ('gen_ts', 'sps_ts', 'partition_key', '_bad') THEN 1 ELSE 0 END)
                      AS n_clash
           FROM c GROUP BY 1),
     q AS (SELECT *, regexp_replace(coalesce(input_delimiter, ''), '^''(.*)''$', '\\1') AS in_bare,
                     regexp_replace(coalesce(output_delimiter, ''), '^''(.*)''$', '\\1') AS out_bare
           FROM stream_configs),
     s AS (SELECT stream_name,
                  TRY_CAST(streams AS INTEGER) AS partitions,
                  TRY_CAST(kafka_retention_bytes AS BIGINT) AS retention_bytes,
                  upper(trim(topic_is_unique)) = 'YES' AS unique_topic,
                  CASE WHEN in_bare = '' THEN ',' WHEN in_bare IN ('\\\\t', '\\t') THEN chr(9) ELSE in_bare END
                      AS input_sep,
                  CASE WHEN out_bare = '' THEN ',' WHEN out_bare IN ('\\\\t', '\\t') THEN chr(9) ELSE out_bare END
                      AS output_sep,
                  input_extension AS extension,
                  CASE WHEN coalesce(trim(hdfs_dir_override), '') <> '' THEN hdfs_dir_override ELSE stream_name END
                      AS landing_dir,
                  CASE WHEN coalesce(trim(hdfs_cck_dir_override), '') <> '' THEN hdfs_cck_dir_override
                       ELSE stream_name || '_cck' END AS checkpoint_dir,
                  CASE WHEN coalesce(trim(hdfs_return_cck_dir_override), '') <> '' THEN hdfs_return_cck_dir_override
                       ELSE stream_name || '_return_cck' END AS return_checkpoint_dir,
                  coalesce(t.n_columns, 0) AS n_columns, n_unsupported, n_clash
           FROM q LEFT JOIN t ON upper(q.stream_name) = t.table_key)
SELECT *,
       CASE WHEN n_columns = 0 THEN 'stream ' || stream_name || ': no catalog table with columns'
            WHEN n_unsupported > 0 THEN 'stream ' || stream_name || ': unsupported column types'
            WHEN n_clash > 0 THEN 'stream ' || stream_name || ': column names collide with stamp columns'
            WHEN checkpoint_dir = return_checkpoint_dir
                THEN 'stream ' || stream_name || ': landing and pulse checkpoints are the same path'
       END AS reject_reason
FROM s
"""

STREAM_DEFINITION_BUILD_SQL = f"SELECT * FROM ({STREAM_SETTINGS_SQL}) WHERE reject_reason IS NULL"

REJECTED_STREAMS_SQL = (
    f"SELECT stream_name, reject_reason FROM ({STREAM_SETTINGS_SQL}) WHERE reject_reason IS NOT NULL"
)

THROUGHPUT_MONITOR_JOB_SQL = """
WITH f AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM forward_messages),
     r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM return_messages),
     b AS (SELECT 'forward' AS direction, * FROM f UNION ALL SELECT 'return' AS direction, * FROM r)
SELECT regexp_replace(regexp_replace(topic, '_RETURN$', ''), '_[0-9]{14}$', '') AS stream, direction,
       date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS messages,
       CAST(sum(coalesce(octet_length(value), 0)) AS BIGINT) AS bytes,
       sum(coalesce(octet_length(value), 0)) / 1e9 AS gb
FROM b GROUP BY ALL
"""

PARTITION_SKEW_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset",
                  date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour,
                  coalesce(octet_length(value), 0) AS b
           FROM forward_messages),
     a AS (SELECT topic, "partition", hour, count(*) AS messages, CAST(sum(b) AS BIGINT) AS bytes
           FROM r GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, hour) AS share FROM a
"""

OFFSET_GAP_REPORT_SQL = """
WITH o AS (SELECT topic, "partition", "offset" FROM forward_messages
           UNION SELECT topic, "partition", "offset" FROM return_messages),
     l AS (SELECT topic, "partition", lag("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS a,
                  "offset" AS b FROM o)
SELECT topic, "partition", a AS after_offset, b AS before_offset, b - a - 1 AS missing FROM l WHERE b > a + 1
"""

LATE_RECORD_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", timestamp_type, epoch_us("timestamp") AS us
           FROM forward_messages),
     m AS (SELECT *, max(us) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM r)
SELECT topic, "partition", "offset", timestamp_type, seen - us AS lag_us FROM m WHERE seen - us > 20000000
"""

REPLAYED_LINE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM forward_messages
           WHERE value IS NOT NULL AND octet_length(value) > 0)
SELECT topic, value, count(*) AS copies, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM r GROUP BY topic, value HAVING count(*) > 1
"""


# Distinct live forward records with their quote-aware fields (1-based list,
# \N as NULL) and whether the quoting is well formed, for the statements below.
FORWARD_FIELDS_CTE = r"""
r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS line
      FROM forward_messages WHERE value IS NOT NULL AND topic LIKE '@STREAM@%'),
k AS (SELECT *, CASE WHEN strpos(line, '"') = 0 THEN NULL
                     ELSE regexp_extract_all(',' || line, ',("[^"]*(?:""[^"]*)*"[^,]*|[^,"][^,]*|"[\s\S]*|)', 1)
                END AS toks FROM r),
f AS (SELECT *,
             list_transform(
               CASE WHEN toks IS NULL THEN string_split(line, ',')
                    ELSE list_transform(toks, lambda t: CASE
                         WHEN NOT starts_with(t, '"') THEN t
                         WHEN regexp_matches(t, '^"[^"]*(?:""[^"]*)*"')
                           THEN replace(regexp_extract(t, '^"((?:[^"]|"")*)"', 1), '""', '"')
                                || regexp_extract(t, '^"(?:[^"]|"")*"([\s\S]*)$', 1)
                         ELSE replace(substr(t, 2), '""', '"') END) END,
               lambda x: CASE WHEN x = '\N' THEN NULL ELSE x END) AS fields,
             toks IS NULL OR NOT list_bool_or(list_transform(toks,
               lambda t: starts_with(t, '"') AND NOT regexp_matches(t, '^"[^"]*(?:""[^"]*)*"'))) AS ok
      FROM k)
"""


def _with_fields(stream: str, body: str) -> str:
    return "WITH " + FORWARD_FIELDS_CTE.replace("@STREAM@", stream).strip() + "\n" + body


SOURCE_HOURLY_ACTIVITY_SQL = _with_fields("", """
SELECT regexp_replace(topic, '_[0-9]{14}$', '') AS stream, fields[2] AS source_code,
       date_trunc('hour', "timestamp" AT TIME ZONE 'UTC') AS hour, count(*) AS messages
FROM f GROUP BY ALL
""")

GENERATION_LAG_BY_HOUR_SQL = _with_fields("GEO_EVENT", r"""
, g AS (SELECT "timestamp" AT TIME ZONE 'UTC' AS ts,
               CASE WHEN regexp_full_match(fields[19], '[0-9]{14}')
                    THEN try_strptime(fields[19], '%Y%m%d%H%M%S') END AS gen_time FROM f),
  l AS (SELECT date_trunc('hour', ts) AS hour, (epoch_us(ts) - epoch_us(gen_time)) / 1e6 AS lag FROM g)
SELECT hour, count(*) AS records, count(*) - count(lag) AS unparsed, min(lag) AS min_lag, max(lag) AS max_lag,
       avg(lag) AS avg_lag
FROM l GROUP BY hour
""")

METER_ENERGY_BY_SITE_HOUR_SQL = _with_fields("METER_READ", r"""
, d AS (SELECT CASE WHEN ok THEN fields[3] END AS site_name,
               CASE WHEN ok AND regexp_full_match(fields[4], '-?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(fields[4] AS DECIMAL(38, 10)) END AS kwh,
               CASE WHEN ok THEN fields[6] END AS status,
               CASE WHEN ok AND regexp_full_match(fields[7], '[0-9]{14}')
                    THEN try_strptime(fields[7], '%Y%m%d%H%M%S') END AS read_ts
        FROM f)
SELECT site_name, date_trunc('hour', read_ts) AS hour, count(*) AS readings, sum(kwh) AS kwh,
       count(*) FILTER (WHERE status = 'FAULT') AS faults
FROM d GROUP BY ALL
""")

PAYMENT_TOTALS_BY_CHANNEL_DAY_SQL = _with_fields("PAY_TXN", r"""
, d AS (SELECT CASE WHEN ok AND regexp_full_match(fields[6], '-?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(fields[6] AS DECIMAL(38, 10)) END AS amount,
               upper(CASE WHEN ok THEN fields[7] END) AS currency,
               CASE WHEN ok THEN fields[9] END AS channel,
               CASE WHEN ok AND regexp_full_match(fields[10], '[0-9]{14}')
                    THEN try_strptime(fields[10], '%Y%m%d%H%M%S') END AS txn_ts
        FROM f)
SELECT CAST(txn_ts AS DATE) AS day, channel, currency, count(*) AS txns, sum(amount) AS amount,
       max(amount) AS max_amount
FROM d GROUP BY ALL
""")

EVENT_COUNTS_BY_COUNTRY_DAY_SQL = _with_fields("GEO_EVENT", r"""
, d AS (SELECT CASE WHEN ok AND regexp_full_match(fields[3], '-?[0-9]+') THEN TRY_CAST(fields[3] AS INTEGER) END AS event_day,
               CASE WHEN ok THEN fields[6] END AS actor1_country,
               CASE WHEN ok THEN fields[12] END AS event_base,
               CASE WHEN ok AND regexp_full_match(fields[15], '-?[0-9]+') THEN TRY_CAST(fields[15] AS INTEGER) END AS num_mentions,
               CASE WHEN ok AND regexp_full_match(fields[18], '-?[0-9]+(\.[0-9]+)?')
                    THEN TRY_CAST(fields[18] AS DECIMAL(38, 10)) END AS avg_tone
        FROM f),
  a AS (SELECT CASE WHEN regexp_full_match(CAST(event_day AS VARCHAR), '[0-9]{8}')
                    THEN CAST(try_strptime(CAST(event_day AS VARCHAR), '%Y%m%d') AS DATE) END AS day,
               actor1_country, event_base, count(*) AS events, CAST(sum(num_mentions) AS BIGINT) AS mentions,
               CAST(sum(avg_tone) * 10000000000 AS HUGEINT) AS s, count(avg_tone) AS n
        FROM d GROUP BY ALL)
SELECT day, actor1_country, event_base, events, mentions,
       CASE WHEN n > 0 THEN CAST(CASE WHEN s >= 0 THEN (2 * s + n) // (2 * n) ELSE -((-2 * s + n) // (2 * n)) END
                                 AS DECIMAL(38, 0)) * CAST(0.0000000001 AS DECIMAL(38, 10)) END AS avg_tone
FROM a
""")

TOP_ACTORS_BY_MENTIONS_DAY_SQL = _with_fields("GEO_EVENT", r"""
, d AS (SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN ok THEN fields[4] END AS actor1_code,
               CASE WHEN ok AND regexp_full_match(fields[15], '-?[0-9]+') THEN TRY_CAST(fields[15] AS INTEGER) END AS n
        FROM f),
  a AS (SELECT day, actor1_code, CAST(coalesce(sum(n), 0) AS BIGINT) AS mentions FROM d
        WHERE actor1_code IS NOT NULL AND actor1_code <> '' GROUP BY ALL),
  ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY mentions DESC, encode(actor1_code)) AS INTEGER) AS rank
        FROM a)
SELECT day, rank, actor1_code, mentions FROM ranked WHERE rank <= 10
""")
