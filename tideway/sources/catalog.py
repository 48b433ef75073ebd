"""Stream definitions: the column catalog and the per-stream parameter rows.

The catalog table ``(schema_name, table_name, column_name, position,
data_type_name, length)`` defines each stream's columns; streams live in
schema ``BDS_STREAMS``. Names are matched ignoring case and bound by
position; the row schema uses lower-cased names.

The catalog is metadata of a few rows per stream: building a plan needs the
column list, so :func:`stream_columns` brings one stream's rows to the
driver, just as reading a table's schema would.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tideway.functions.values import SPARK_TYPES, is_character, spark_type

STREAM_SCHEMA = "BDS_STREAMS"

# Columns every decoded row gains after the catalog columns.
STAMP_COLUMNS = ("gen_ts", "sps_ts", "partition_key", "_bad")


@dataclass(frozen=True)
class CatalogColumn:
    position: int
    name: str
    type_name: str

    @property
    def spark_type(self) -> str:
        return spark_type(self.type_name)

    @property
    def is_character(self) -> bool:
        return is_character(self.type_name)


class StreamDefinitionError(ValueError):
    """A stream whose definition cannot run."""


def catalog_rows(catalog: DataFrame, schema: str = STREAM_SCHEMA) -> DataFrame:
    """Catalog rows of ``schema`` (exact name), copies removed."""
    return catalog.where(F.col("schema_name") == schema).dropDuplicates(["schema_name", "table_name", "position"])


def streams_columns(catalog: DataFrame, streams: list[str],
                    schema: str = STREAM_SCHEMA) -> dict[str, list[CatalogColumn]]:
    """Columns of several streams, read from the catalog in one job; each is
    checked as by :func:`stream_columns`."""
    keys = {s.upper() for s in streams}
    rows = (
        catalog_rows(catalog, schema)
        .where(F.upper(F.col("table_name")).isin(sorted(keys)))
        .select(F.upper("table_name").alias("table_key"), "position", "column_name", "data_type_name")
        .collect()
    )
    by_key: dict[str, list] = {k: [] for k in keys}
    for r in rows:
        by_key[r.table_key].append(r)
    return {s: _checked_columns(s, by_key[s.upper()], schema) for s in streams}


def stream_columns(catalog: DataFrame, stream: str, schema: str = STREAM_SCHEMA) -> list[CatalogColumn]:
    """The columns of ``stream`` in position order; raises naming the stream
    when its table is missing, has no columns or uses an unsupported type."""
    return streams_columns(catalog, [stream], schema)[stream]


def _checked_columns(stream: str, rows: list, schema: str) -> list[CatalogColumn]:
    if not rows:
        raise StreamDefinitionError(f"stream {stream}: no catalog table {schema}.{stream} with columns")
    cols = sorted(
        (CatalogColumn(int(r.position), r.column_name.lower(), r.data_type_name.upper()) for r in rows),
        key=lambda c: c.position,
    )
    bad = [c for c in cols if c.type_name not in SPARK_TYPES]
    if bad:
        names = ", ".join(f"{c.name} {c.type_name}" for c in bad)
        raise StreamDefinitionError(f"stream {stream}: unsupported column types ({names})")
    taken = set(STAMP_COLUMNS)
    clash = [c.name for c in cols if c.name in taken]
    if clash:
        raise StreamDefinitionError(f"stream {stream}: column names {clash} collide with stamp columns")
    return cols


def row_schema(cols: list[CatalogColumn]) -> T.StructType:
    return T.StructType([T.StructField(c.name, T._parse_datatype_string(c.spark_type)) for c in cols])


def spark_type_of(type_name: Column) -> Column:
    """Spark type name for a column of catalog type names (NULL if unsupported)."""
    expr = F.lit(None).cast("string")
    for name, typ in SPARK_TYPES.items():
        expr = F.when(F.upper(type_name) == name, F.lit(typ)).otherwise(expr)
    return expr


def catalog_projection(catalog: DataFrame, streams: list[str], schema: str = STREAM_SCHEMA) -> DataFrame:
    """One row per catalog column of each stream: position, lower-cased name,
    stored type name and Spark type. Raises for a stream with no columns."""
    streams_columns(catalog, streams, schema)
    rows = catalog_rows(catalog, schema).where(F.upper("table_name").isin([s.upper() for s in streams]))
    return rows.select(
        F.upper("table_name").alias("stream"),
        F.col("position").cast("int").alias("position"),
        F.lower("column_name").alias("column_name"),
        F.col("data_type_name"),
        spark_type_of(F.col("data_type_name")).alias("spark_type"),
    )


def _unquote_sep(text: Column) -> Column:
    bare = F.regexp_replace(F.coalesce(text, F.lit("")), "^'(.*)'$", "$1")
    return (
        F.when(bare == "", F.lit(","))
        .when(bare.isin("\\\\t", "\\t"), F.lit("\t"))
        .otherwise(bare)
    )


def _override(text: Column, default: Column) -> Column:
    return F.when(F.coalesce(F.trim(text), F.lit("")) != "", text).otherwise(default)


def stream_settings(configs: DataFrame, catalog: DataFrame, schema: str = STREAM_SCHEMA) -> DataFrame:
    """Resolve parameter rows against the catalog.

    Returns every configured stream with its effective settings and a
    ``reject_reason`` (NULL when the stream can run): a missing or empty
    catalog table, an unsupported column type, a column named like a stamp
    column, or landing and pulse checkpoints resolving to the same path.
    """
    supported = list(SPARK_TYPES)
    tables = (
        catalog_rows(catalog, schema)
        .groupBy(F.upper("table_name").alias("table_key"))
        .agg(
            F.count(F.lit(1)).cast("int").alias("n_columns"),
            F.sum(F.when(~F.upper("data_type_name").isin(supported), 1).otherwise(0)).alias("n_unsupported"),
            F.sum(F.when(F.lower("column_name").isin(list(STAMP_COLUMNS)), 1).otherwise(0)).alias("n_clash"),
        )
    )
    name = F.col("stream_name")
    resolved = configs.join(tables, F.upper(name) == F.col("table_key"), "left").select(
        name,
        F.col("streams").try_cast("int").alias("partitions"),
        F.col("kafka_retention_bytes").try_cast("bigint").alias("retention_bytes"),
        (F.upper(F.trim("topic_is_unique")) == "YES").alias("unique_topic"),
        _unquote_sep(F.col("input_delimiter")).alias("input_sep"),
        _unquote_sep(F.col("output_delimiter")).alias("output_sep"),
        F.col("input_extension").alias("extension"),
        _override(F.col("hdfs_dir_override"), name).alias("landing_dir"),
        _override(F.col("hdfs_cck_dir_override"), F.concat(name, F.lit("_cck"))).alias("checkpoint_dir"),
        _override(F.col("hdfs_return_cck_dir_override"), F.concat(name, F.lit("_return_cck"))).alias(
            "return_checkpoint_dir"
        ),
        F.coalesce(F.col("n_columns"), F.lit(0)).alias("n_columns"),
        F.col("n_unsupported"),
        F.col("n_clash"),
    )
    reason = (
        F.when(F.col("n_columns") == 0, F.concat(F.lit("stream "), name, F.lit(": no catalog table with columns")))
        .when(F.col("n_unsupported") > 0, F.concat(F.lit("stream "), name, F.lit(": unsupported column types")))
        .when(F.col("n_clash") > 0, F.concat(F.lit("stream "), name, F.lit(": column names collide with stamp columns")))
        .when(
            F.col("checkpoint_dir") == F.col("return_checkpoint_dir"),
            F.concat(F.lit("stream "), name, F.lit(": landing and pulse checkpoints are the same path")),
        )
    )
    return resolved.withColumn("reject_reason", reason).drop("n_unsupported", "n_clash")


@dataclass(frozen=True)
class StreamSpec:
    """Effective settings of one stream, as resolved by :func:`stream_settings`."""

    name: str
    partitions: int
    retention_bytes: int
    unique_topic: bool
    input_sep: str
    output_sep: str
    extension: str
    landing_dir: str
    checkpoint_dir: str
    return_checkpoint_dir: str
    n_columns: int

    def topic(self, generation: str | None = None) -> str:
        from tideway.sources.topics import topic_name

        return topic_name(self.name, self.unique_topic, generation)


def stream_spec(configs: DataFrame, catalog: DataFrame, stream: str) -> StreamSpec:
    """Settings of one stream; raises :class:`StreamDefinitionError` naming it
    when its definition is rejected or absent."""
    rows = stream_settings(configs, catalog).where(F.upper("stream_name") == stream.upper()).collect()
    if not rows:
        raise StreamDefinitionError(f"stream {stream}: no parameter row")
    row = rows[0]
    if row.reject_reason:
        raise StreamDefinitionError(row.reject_reason)
    fields = {k: row[k] for k in StreamSpec.__dataclass_fields__ if k != "name"}
    return StreamSpec(name=row.stream_name, **fields)
