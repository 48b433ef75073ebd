"""Token files: Parquet lists of ids in document order, read back in part or whole.

A file holds documents in ascending ``doc_id`` order, one row each, numbered by
``row``: a ``doc_id`` may be missing or stand for several documents. Ids are
dictionary-encoded while a dictionary pays, and delta-encoded beyond that. Row
groups and pages are small, and their page indexes let a reader fetch some
documents, or only the lengths, without touching the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideway.llm.tokens import encoder, tokenizer_file
from tideway.session import fresh_folder
from tideway.sources.tables import table

ROW = "doc_id long, file int, row long, n_tokens long, ids array<int>"
#: Parquet's own settings for the files.
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary": "true",
    "parquet.dictionary.page.size": str(1 << 20),
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "compression": "zstd",
}


def encoded(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """``doc_id, file, row, n_tokens, ids`` of whole texts, each ended with ``end_id``; NULL is empty."""
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of, row = encoder(tokenizer).ids, 0
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                ids = [ids_of(text.as_py()) + end for text in part.column("text")]
                lengths = np.array([len(x) // 4 for x in ids], np.int64)
                starts = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
                lists = pa.ListArray.from_arrays(pa.array(starts), values)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("file"),
                        pa.array(np.arange(row, row + part.num_rows)),
                        pa.array(lengths),
                        lists,
                    ],
                    names=["doc_id", "file", "row", "n_tokens", "ids"],
                )
                row += part.num_rows

    return docs.select("doc_id", "file", "text").mapInArrow(encode, ROW)


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of all documents below ``path``, which must not exist yet.

    ``docs`` has ``doc_id`` and ``text``. Files follow each other in ``doc_id``
    order by their number ``file``. An empty table writes no documents.
    """
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("file", F.spark_partition_id())
    )
    encoded(ordered, tokenizer, end_id).write.options(**LAYOUT).parquet(path)


def _with_start(rows: DataFrame, lengths: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids in all rows before, to ``rows`` with ``file, row, n_tokens``.

    ``lengths`` has ``file`` and ``n_tokens`` of the same rows. Sums run within each file
    and then over one row for each file, so no task holds all documents.
    """
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = lengths.groupBy("file").agg(F.sum("n_tokens").alias("_sum"))
    files = files.select("file", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("_before") + F.coalesce(F.col("_inside"), F.lit(0))
    summed = rows.withColumn("_inside", F.sum("n_tokens").over(inside))
    return summed.join(files, "file").withColumn("start", start)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens`` from the files, without reading any ids.

    ``start`` counts the ids of all documents before.
    """
    rows = spark.read.schema(ROW).parquet(path).select("doc_id", "file", "row", "n_tokens")
    return _with_start(rows, rows).select("doc_id", "start", "n_tokens")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, ids`` from the files. Filters on ``doc_id`` skip row groups and pages."""
    return spark.read.schema(ROW).parquet(path).select("doc_id", "ids")


def checksums(tokens: DataFrame) -> DataFrame:
    """Put ``ids_crc32`` in the place of ``ids``: the CRC-32 of each list as little-endian unsigned 32-bit integers."""
    others = [name for name in tokens.columns if name != "ids"]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            data = pc.list_flatten(lists).to_numpy(zero_copy_only=False).astype("<i4").tobytes()
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False)) * 4
            crcs = [zlib.crc32(data[a:b]) for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in others), pa.array(crcs, pa.int64())], names=[*others, "ids_crc32"]
            )

    return tokens.mapInArrow(sums, tokens.select(*others, F.lit(0).cast("long").alias("ids_crc32")).schema)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in the files."""
    rows = spark.read.schema(ROW).parquet(path)
    return _with_start(checksums(rows), rows).select("doc_id", "start", "n_tokens", "ids_crc32")


def token_file_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids as token files, read them back, and list what they hold.

    Returns ``doc_id, start, n_tokens, ids_crc32``, all taken from the files.
    """
    path = fresh_folder(spark, "token-files")
    write_token_files(table(spark, sf_dir, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return read_manifest(spark, path)
