"""Job-level laws over the test tables: round trips, idempotence, lookups,
definitions, and every batch job over the odd tables with and without copies."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tideway.operators import records as R
from tideway.plans import drops, index, pulses, records, reports
from tideway.plans import inputs as I
from tideway.sources.catalog import StreamDefinitionError, stream_columns, stream_settings, stream_spec
from tideway.sources.tables import table


@pytest.fixture(scope="module")
def doubled(spark, odd, tmp_path_factory):
    """The odd tables with every topic record in the dump twice, in another order."""
    folder = str(tmp_path_factory.mktemp("doubled"))
    for name in ("catalog_columns", "stream_configs", "token_rules", "token_vault", "drop_files"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    for name in ("forward_messages", "return_messages"):
        rows = spark.read.parquet(f"{odd}/{name}.parquet")
        rows.unionByName(rows).repartition(5, "timestamp").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_edge_lines_of_files_with_large_ids_are_published_in_order(spark, odd, tmp_path):
    ids = {1: -(1 << 62), 2: 7, 3: 1 << 31, 4: (1 << 63) - 1}
    # Made-up drop files.
    rows = [(i, "GEO_EVENT", f"{k}.CSV", f"{k}\ta\n{k}\tb\n{k}\tc\n") for k, i in ids.items()]
    files = spark.createDataFrame(rows, "file_id long, stream_name string, file_name string, body string")
    files.withColumn("modified_at", F.current_timestamp()).write.parquet(str(tmp_path / "drop_files.parquet"))
    for name in ("catalog_columns", "stream_configs"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    want = [(i, n, f"{k},{c}".encode()) for k, i in ids.items() for n, c in enumerate("abc", 1)]
    published = drops.topic_publish(spark, str(tmp_path)).orderBy("file_id", "line_no").collect()
    assert [(r.file_id, r.line_no, bytes(r.value)) for r in published] == want
    offsets = {}
    for r in drops.edge_messages(spark, str(tmp_path), "GEO_EVENT", "20250303000000").orderBy("file_id", "line_no").collect():
        offsets.setdefault(r.partition, []).append(r.offset)
    assert all(own == list(range(len(own))) for own in offsets.values())


def test_typed_encoding_decodes_back(spark, sf):
    cols = I.columns(spark, sf, "PAY_TXN")
    encoded = records.record_encode_typed(spark, sf)
    back = R.decode_typed(encoded.withColumn("value", F.encode("value", "UTF-8")), cols, keep=["partition", "offset"])
    original = records.positional_decode_typed(spark, sf).where(F.col("_bad").isNull())
    names = ["partition", "offset", *[c.name for c in cols]]
    assert back.where(F.col("_bad").isNotNull()).count() == 0
    assert spark_rows(back.select(names)) == spark_rows(original.select(names))


def test_quarantine_reasons_cover_bad_lines(spark, sf):
    q = records.quarantine(spark, sf)
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"quoting", "field_count", "type"}
    assert q.where((F.col("reason") == "type") & F.col("column_name").isNull()).count() == 0
    bad = records.positional_decode_typed(spark, sf).where(F.col("_bad").isNotNull()).count()
    assert q.where(F.col("topic").startswith("PAY_TXN")).count() == bad


def test_lookup_equals_full_scan(spark, sf):
    docs = index.index_documents(spark, sf).where(~F.col("rejected"))
    decoded = R.decode_typed(I.live(I.forward(spark, sf, "GEO_EVENT")),
                             I.columns(spark, sf, "GEO_EVENT"), keep=["partition", "offset"])
    scan = docs.join(decoded, ["event_id", "partition", "offset"]).where(F.col("source_code") == "SRC-00017")
    got = {r.id for r in index.index_lookup(spark, sf).collect()}
    assert got == {r.event_id for r in scan.select("event_id").collect()}
    assert got


def test_index_documents_small_case(spark):
    rows = [(1, 1, "old", 1), (1, 2, "Café café, don't", 2), (2, 1, None, 3)]
    df = spark.createDataFrame(rows, "event_id int, version int, body string, offset int").select(
        "event_id", F.col("version").cast("timestamp").alias("timestamp"), F.lit(0).alias("partition"), "offset",
        F.col("body").alias("actor1_name"))
    winners, rejects = index.documents_and_rejects(index.indexed_columns(df, ["event_id", "actor1_name"], fields=("actor1_name",)))
    assert [r.offset for r in winners.collect()] == [2]
    assert [r.event_id for r in rejects.collect()] == [2]
    post = index.postings(winners, exact=(), text=("actor1_name",))
    assert {(r.term, r.tf) for r in post.collect()} == {("café", 2), ("don", 1), ("t", 1)}


def test_stream_definitions(spark, sf):
    configs, catalog = table(spark, sf, "stream_configs"), I.catalog(spark, sf)
    got = {r.stream_name: r for r in reports.stream_definition_build(spark, sf).collect()}
    assert set(got) == {"GEO_EVENT", "METER_READ", "PAY_TXN"}
    assert got["GEO_EVENT"].input_sep == "\t" and got["PAY_TXN"].input_sep == ","
    assert got["METER_READ"].landing_dir == "GRID_LANDING"
    assert got["METER_READ"].return_checkpoint_dir == "METER_READ_return_cck"
    with pytest.raises(StreamDefinitionError, match="Old_Feed"):
        stream_spec(configs, catalog, "Old_Feed")
    with pytest.raises(StreamDefinitionError, match="NOPE"):
        stream_columns(catalog, "NOPE")
    assert stream_spec(configs, catalog, "PAY_TXN").topic("20250301120000") == "PAY_TXN_20250301120000"


def test_rejected_streams_name_each_reason(spark, sf):
    got = {r.stream_name: r.reject_reason for r in reports.rejected_streams(spark, sf).collect()}
    assert set(got) == {"Old_Feed"} and "Old_Feed" in got["Old_Feed"]
    # Made-up definitions, one per way a stream can fail, plus one that runs.
    catalog = spark.createDataFrame(
        [("BDS_STREAMS", "ok", "a", 1, "VARCHAR", 10), ("BDS_STREAMS", "ok", "a", 1, "VARCHAR", 10),
         ("BDS_STREAMS", "typed", "a", 1, "BLOB", 0), ("BDS_STREAMS", "clash", "GEN_TS", 1, "VARCHAR", 10),
         ("BDS_STREAMS", "same_cck", "a", 1, "INTEGER", 0), ("OTHER", "elsewhere", "a", 1, "VARCHAR", 1)],
        "schema_name string, table_name string, column_name string, position int, data_type_name string, length int",
    )
    names = ["OK", "Typed", "clash", "same_cck", "elsewhere", "absent"]
    configs = spark.createDataFrame(
        [(n, "1", "1000", "NO", "','", "','", "csv", None, "x" if n == "same_cck" else None,
          "x" if n == "same_cck" else "") for n in names],
        "stream_name string, streams string, kafka_retention_bytes string, topic_is_unique string, "
        "input_delimiter string, output_delimiter string, input_extension string, hdfs_dir_override string, "
        "hdfs_cck_dir_override string, hdfs_return_cck_dir_override string",
    )
    rows = {r.stream_name: r.reject_reason for r in stream_settings(configs, catalog).collect()}
    assert rows["OK"] is None
    assert "unsupported" in rows["Typed"]
    assert "stamp" in rows["clash"]
    assert "same path" in rows["same_cck"]
    assert "no catalog table" in rows["elsewhere"] and "no catalog table" in rows["absent"]


def test_pulse_counts_sum_to_records(spark, sf):
    total = pulses.pulse_count_per_batch(spark, sf).agg(F.sum("count")).first()[0]
    live = I.live(I.forward(spark, sf, "METER_READ")).select("partition", "offset").distinct().count()
    assert total == live
    assert pulses.pulse_window_counts(spark, sf).agg(F.sum("count")).first()[0] == live


def test_approximations_within_bounds(spark, sf):
    approx = reports.approx_distinct_sources_per_hour(spark, sf)
    exact = reports._source_rows(spark, sf).groupBy("stream", F.date_trunc("hour", "timestamp").alias("hour")).agg(
        F.countDistinct("source_code").alias("exact"))
    j = approx.join(exact, ["stream", "hour"])
    n = j.count()
    ok = j.where(F.abs(F.col("sources") - F.col("exact")) <= 0.05 * F.col("exact")).count()
    assert ok >= 0.95 * n


def test_pulse_without_a_number_is_bad(spark, sf, tmp_path):
    for name in ("forward_messages", "return_messages"):
        rows = spark.read.parquet(f"{sf}/{name}.parquet").limit(1).withColumn("value", F.lit(b"S|C01|2025-03-03 00:00:00.000"))
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    found = pulses.pulse_reconciliation(spark, str(tmp_path)).where("stream = 'S'").first()
    assert (found["pulsed"], found["bad_pulses"]) == (0, 1)


def test_a_failed_pulse_query_stops_the_landing(spark, tmp_path):
    from tideway.streaming.pipeline import RunningStream

    rate = spark.readStream.format("rate").load()
    landing = rate.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "a")).start()
    broken = rate.select(F.raise_error(F.lit("made up for the test")).alias("x"))
    pulse = broken.writeStream.format("noop").option("checkpointLocation", str(tmp_path / "b")).start()
    with pytest.raises(RuntimeError):
        RunningStream(landing, pulse).await_termination()
    assert not landing.isActive
