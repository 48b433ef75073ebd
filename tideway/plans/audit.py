"""Audits of what the topics really hold: column profiles and clear text that should be tokens."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.functions.fields import NULL_MARKER, split_quoted
from tideway.functions.text import TERM
from tideway.functions.values import CHARACTER_TYPES, SPARK_TYPES, typed_value
from tideway.operators.records import evaluated_once
from tideway.plans import inputs as I
from tideway.sources.catalog import catalog_rows
from tideway.sources.tables import table, written
from tideway.sources.topics import RECORD_KEY, distinct_records, stream_of_topic


def _split_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record with a payload: ``topic, line, fields, well_quoted``."""
    lines = distinct_records(I.live(I.forward(spark, tables_dir)).select(*RECORD_KEY, F.col("value").cast("string").alias("line")))
    return evaluated_once(lines, [split_quoted(F.col("line")).alias("split")]).select("topic", "line", "split.*")


def column_profile_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, empty, bad, distinct and overlong values of every column of every stream that has records.

    Equal values are counted together first, so each is checked against its
    column's type once, however often it occurs.
    """
    key = ["stream", "position"]
    lines = written(_split_lines(spark, tables_dir).withColumn("stream", stream_of_topic(F.col("topic"))).drop("line", "topic"), "split")
    records = lines.groupBy(F.upper("stream").alias("table"), "stream").agg(F.count("*").alias("records"))
    fields = lines.where("well_quoted").select("stream", F.posexplode("fields").alias("at", "text")).where(F.col("text") != NULL_MARKER)
    counted = fields.groupBy("stream", (F.col("at") + 1).alias("position"), "text").agg(F.count("*").alias("n"))

    columns = catalog_rows(I.catalog(spark, tables_dir)).select(
        F.upper("table_name").alias("table"), "position", F.lower("column_name").alias("column_name"), F.upper("data_type_name").alias("kind"), "length")
    defined = columns.join(records, "table")
    fits = F.lit(True)
    for kind in SPARK_TYPES:
        fits = F.when(F.col("kind") == kind, typed_value(F.col("text"), kind)[1]).otherwise(fits)
    size, filled = F.char_length("text"), F.col("text") != ""
    long = F.col("kind").isin(*CHARACTER_TYPES) & (size > F.col("length"))

    def total(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0).cast("long"))

    values = counted.join(defined.select(*key, "kind", "length"), key).groupBy(*key).agg(
        F.sum("n").alias("present"), total(~filled).alias("empty"), total(filled & ~fits).alias("bad"), total(filled & long).alias("overlong"),
        F.count(F.when(filled, 1)).alias("distinct_values"), F.max(F.when(filled, size)).alias("longest"))
    none = F.lit(0).cast("long")
    return defined.join(values, key, "left").select(
        "stream", "column_name", "records", (F.col("records") - F.coalesce("present", none)).alias("missing"),
        *[F.coalesce(c, none).alias(c) for c in ("empty", "bad", "distinct_values")], "longest", F.coalesce("overlong", none).alias("overlong"))


def clear_value_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where values that the vault protects stand in clear text, counted by topic, field position and domain.

    A value stands in a field where no letter or digit touches it, so each of its
    runs of letters and digits is a whole run of the field. The two are joined by
    the value's longest run and compared exactly then. Equal fields are looked at
    once. No value is in the result.
    """
    lines = _split_lines(spark, tables_dir)
    whole = F.array(F.struct(F.lit(0).alias("position"), F.col("line").alias("text")))
    each = F.transform("fields", lambda f, at: F.struct((at + 1).alias("position"), f.alias("text")))
    fields = lines.select("topic", F.inline(F.when(F.col("well_quoted"), each).otherwise(whole)))
    texts = written(fields.groupBy("topic", "position", "text").agg(F.count("*").alias("records")), "fields")

    runs = F.regexp_extract_all("value", F.lit(TERM), 0)
    longest = F.array_max(F.transform(runs, lambda r: F.struct(F.char_length(r).alias("size"), r.alias("run"))))["run"]
    values = written(table(spark, tables_dir, "token_vault").select("domain", "value", longest.alias("run")).where("run IS NOT NULL").distinct(), "values")
    held = texts.select("*", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(TERM), 0))).alias("run"))
    quoted = F.concat(F.lit(r"\Q"), F.replace("value", F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
    alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])"), quoted, F.lit(r"(?![\p{L}\p{N}])"))
    found = held.join(values, "run").where(F.contains("text", "value") & F.regexp_like("text", alone))

    place = ["topic", "position", "domain"]
    hits = written(found.select(*place, "text", "records", "value"), "hits")
    records = hits.select(*place, "text", "records").distinct().groupBy(*place).agg(F.sum("records").alias("records"))
    return records.join(hits.groupBy(*place).agg(F.countDistinct("value").alias("values")), place)
