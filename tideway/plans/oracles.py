"""Reference SQL (DuckDB dialect) by job name, gathered from the job modules."""

from tideway.plans import drops, pulses, records, reports

ORACLE_SQL: dict[str, str] = {
    "forward_topic_read": records.FORWARD_TOPIC_READ_SQL,
    "envelope_unpack": records.ENVELOPE_UNPACK_SQL,
    "hour_partition_key": records.HOUR_PARTITION_KEY_SQL,
    "timestamp_field_format": records.TIMESTAMP_FIELD_FORMAT_SQL,
    "stream_filter": records.STREAM_FILTER_SQL,
    "strip_control_chars": records.STRIP_CONTROL_CHARS_SQL,
    "merge_streams": records.MERGE_STREAMS_SQL,
    "catalog_projection": records.CATALOG_PROJECTION_SQL,
    "throughput_monitor_job": reports.THROUGHPUT_MONITOR_JOB_SQL,
    "partition_skew_report": reports.PARTITION_SKEW_REPORT_SQL,
    "offset_gap_report": reports.OFFSET_GAP_REPORT_SQL,
    "late_record_report": reports.LATE_RECORD_REPORT_SQL,
    "replayed_line_report": reports.REPLAYED_LINE_REPORT_SQL,
    "pulse_count_per_batch": pulses.PULSE_COUNT_PER_BATCH_SQL,
    "pulse_encode": pulses.PULSE_ENCODE_SQL,
    "pulse_window_counts": pulses.PULSE_WINDOW_COUNTS_SQL,
    "return_table_load": pulses.RETURN_TABLE_LOAD_SQL,
    "pulse_decode": pulses.PULSE_DECODE_SQL,
    "generation_stamp": records.GENERATION_STAMP_SQL,
    "timestamp_field_parse": records.TIMESTAMP_FIELD_PARSE_SQL,
    "source_hourly_activity": reports.SOURCE_HOURLY_ACTIVITY_SQL,
    "generation_lag_by_hour": reports.GENERATION_LAG_BY_HOUR_SQL,
    "meter_energy_by_site_hour": reports.METER_ENERGY_BY_SITE_HOUR_SQL,
    "payment_totals_by_channel_day": reports.PAYMENT_TOTALS_BY_CHANNEL_DAY_SQL,
    "event_counts_by_country_day": reports.EVENT_COUNTS_BY_COUNTRY_DAY_SQL,
    "top_actors_by_mentions_day": reports.TOP_ACTORS_BY_MENTIONS_DAY_SQL,
    "positional_decode_compat": records.POSITIONAL_DECODE_COMPAT_SQL,
    "int_coerce_columns": records.INT_COERCE_COLUMNS_SQL,
    "stream_definition_build": reports.STREAM_DEFINITION_BUILD_SQL,
    "rejected_streams": reports.REJECTED_STREAMS_SQL,
    "pulse_publish": pulses.PULSE_PUBLISH_SQL,
    "pulse_reconciliation": pulses.PULSE_RECONCILIATION_SQL,
    "drop_intake_report": drops.DROP_INTAKE_REPORT_SQL,
    "edge_drop_to_topic": drops.EDGE_DROP_TO_TOPIC_SQL,
    "topic_publish": drops.TOPIC_PUBLISH_SQL,
}
