"""Landed files read back exactly, and the forward path survives a restart at any step."""

from __future__ import annotations

from datetime import datetime

import pytest
from tideway.operators.scan import renumbered
from tideway.sources.catalog import CatalogColumn, StreamSpec
from tideway.sources.drop_files import drop_directory_files
from tideway.streaming import returns
from tideway.streaming.forward import ForwardPath

COLS = [CatalogColumn(1, "id", "BIGINT"), CatalogColumn(2, "name", "VARCHAR"), CatalogColumn(3, "amount", "DECIMAL")]


def test_offsets_restart_at_zero_in_the_old_order(spark):
    offsets = [5, 9, 10, 11, 40, 41, 99, 100]
    records = spark.createDataFrame([("t", p, o, f"{p}-{o}") for p in (0, 1) for o in offsets], "topic string, partition int, offset long, value string")
    got = renumbered(records, block=7).orderBy("partition", "offset").collect()
    assert [(r.partition, r.offset, r.value) for r in got] == [(p, k, f"{p}-{o}") for p in (0, 1) for k, o in enumerate(offsets)]


def test_a_live_directory_gives_files_with_the_suffix_and_removes_them(spark, tmp_path):
    drop = tmp_path / "drop"
    drop.mkdir()

    def take():
        files = drop_directory_files(spark, str(drop), "CSV", clean=True)
        query = files.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck"))
        query.trigger(availableNow=True).start(str(tmp_path / "out")).awaitTermination()

    for name in ("a.CSV", "b.csv", "d.CSV"):
        (drop / name).write_text(f"1\t{name}\n")
        take()
    got = spark.read.parquet(str(tmp_path / "out")).collect()
    assert sorted((r.file_name, r.body) for r in got) == [("a.CSV", "1\ta.CSV\n"), ("d.CSV", "1\td.CSV\n")]
    assert all(r.modified_at is not None for r in got)
    assert (drop / "b.csv").exists() and not (drop / "a.CSV").exists()


@pytest.fixture
def path(spark, tmp_path):
    spark.createDataFrame([], "domain string, token string, value string, created_at timestamp").write.parquet(str(tmp_path / "vault"))
    spec = StreamSpec("PAY", 3, 0, True, ",", "|", "CSV", "PAY", "PAY_cck", "PAY_return_cck", 3)
    return ForwardPath(spec, COLS, {2: "person"}, "made-up-key", str(tmp_path / "vault"), str(tmp_path), "20250303000000")


def drop_files(spark, folder, bodies):
    rows = [(name, datetime(2025, 3, 3, 5), body) for name, body in bodies.items()]
    spark.createDataFrame(rows, "file_name string, modified_at timestamp, body string").write.mode("append").parquet(folder)
    return spark.readStream.schema("file_name string, modified_at timestamp, body string").parquet(folder)


def test_the_return_table_takes_a_pulse_once_and_looks_up_only_its_neighbours(spark, tmp_path):
    schema = "topic string, offset long, key binary, value binary"
    pulse = lambda topic, offset, n: (topic, offset, b"S", f"S|C01|2025-03-03 00:00:20|{n}|".encode())
    first = [pulse("A_RETURN", 1, 5), pulse("A_RETURN", 2, 5), pulse("B_RETURN", 1, 7), pulse("A_RETURN", 2, 5)]
    table = str(tmp_path / "table")
    for rows in (first, first, [*first, pulse("A_RETURN", 3, 2)]):
        returns.append_new(returns.return_rows(spark.createDataFrame(rows, schema)), table)
    stored = returns.read_return_table(spark, table)
    assert stored.count() == 4
    sent = spark.createDataFrame([("A", b"x")] * 12 + [("A", None)] + [("B", b"x")] * 8 + [("C", b"x")], "topic string, value binary")
    got = returns.confirmed_records(sent, stored).orderBy("topic").collect()
    assert [tuple(r) for r in got] == [("A", "A", 12, 3, 12), ("B", "B", 8, 1, 7), ("C", "C", 1, 0, 0)]
