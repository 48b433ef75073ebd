"""The edge's drop directory: delimited files of one stream each.

Two forms are supported:

* a **file table** ``(file_id, stream_name, file_name, modified_at,
  size_bytes, body)`` of captured files, read whole or streamed
  (:func:`captured_files`);
* a **live directory** of the files themselves, streamed
  (:func:`drop_directory_files`).

Both give whole files, which :func:`file_lines` cuts into lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tideway.sources.catalog import CatalogColumn


def has_suffix(name: Column, extension: Column | str) -> Column:
    """File name ends in ``'.' + extension``, letter case counting."""
    ext = F.lit(extension) if isinstance(extension, str) else extension
    return name.endswith(F.concat(F.lit("."), ext))


def file_lines(files: DataFrame, header: Column | str | None = None, keep: list[str] | None = None) -> DataFrame:
    """One row per data line: ``file_id``, 1-based ``line_no``, ``line``.

    Bodies split at LF with a CR before it dropped; a final empty line is no
    record; a first line equal to ``header`` is skipped (still counted in
    ``line_no``). Equal lines stay.
    """
    keep = list(keep or [])
    head = F.lit(header) if isinstance(header, str) else header
    raw = F.split(F.col("body"), "\n", -1)
    # Counted for each file before it is cut, so that its lines don't carry the whole body along.
    counted = files.select("file_id", *keep, "body", F.size(raw).alias("_n"))
    parts = counted.select("file_id", *keep, "_n", F.posexplode(raw).alias("pos", "raw"))
    lines = parts.select(
        "file_id", *keep,
        (F.col("pos") + 1).cast("int").alias("line_no"),
        F.regexp_replace("raw", "\r\\z", "").alias("line"),
        "_n",
    )
    lines = lines.where(~((F.col("line_no") == F.col("_n")) & (F.col("line") == "")))
    if head is not None:
        # With no known header (NULL) no line is taken for one.
        is_header = (F.col("line_no") == 1) & F.coalesce(F.col("line") == head, F.lit(False))
        lines = lines.where(~is_header)
    return lines.drop("_n")


def header_line(cols: list[CatalogColumn], sep: str) -> str:
    """The header a producer may write: upper-case column names joined by ``sep``."""
    return sep.join(c.name.upper() for c in cols)


def drop_directory_files(spark: SparkSession, directory: str, extension: str, clean: bool = False,
                         archive_dir: str | None = None) -> DataFrame:
    """Stream a live drop directory as whole files: ``file_name, modified_at, body``.

    Only names ending in ``'.' + extension`` are read (case counts). Each file
    becomes one row, so :func:`file_lines` applies the same line rules as
    for captured files (CR before LF dropped, final empty line and header
    skipped, line numbers kept). With ``clean`` consumed files are deleted
    or archived; removal lags one batch behind the read.
    """
    reader = _cleaning(spark.readStream.option("pathGlobFilter", f"*.{extension}"), clean, archive_dir)
    files = reader.text(directory, wholetext=True)
    return files.select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("value").alias("body"),
    )


def captured_files(spark: SparkSession, directory: str, schema: StructType, stream: str, extension: str, clean: bool = False,
                   archive_dir: str | None = None) -> DataFrame:
    """Stream the files of one stream from a directory of captured files.

    Captures are Parquet files of ``schema``: a row for each dropped file, with
    its name, modification time and body. ``clean`` works as for a live directory.
    """
    reader = _cleaning(spark.readStream.schema(schema), clean, archive_dir)
    return reader.parquet(directory).where((F.col("stream_name") == stream) & has_suffix(F.col("file_name"), extension))


def _cleaning(reader: DataStreamReader, clean: bool, archive_dir: str | None) -> DataStreamReader:
    if clean and archive_dir:
        return reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return reader.option("cleanSource", "delete") if clean else reader
