"""Find texts that are identical, by ever stricter comparisons.

Rows are grouped by the length of their text, then by a hash of its start, then
by a hash of all of it. A row alone in its group leaves, so whole texts are
hashed only where length and start are shared. Texts never move: every test runs
where a row is read, and only lengths and hashes are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.membership import key_set, with_membership
from tideway.llm.samples import spare_name
from tideway.llm.storage import saved
from tideway.sources.tables import table

#: Characters at the start of a text that are compared before all of it is.
START = 256
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z lower-cased and all else as it is.

    Where a text has other letters, ``lower`` would change those too; where it
    has none, ``lower`` is several times faster.
    """
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, CAPITALS, CAPITALS.lower()))


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Each row's group of equal texts: ``keep_id, group_size, kept`` instead of ``text``.

    ``docs`` has ``doc_id`` and ``text``; its other columns stay, but for those
    with one of the three names. Texts are equal when identical after A to Z are
    lower-cased; a NULL text is empty. The row with the largest ``doc_id`` stays,
    one of them if several have it; a NULL ``doc_id`` is smaller than any other.
    So exactly one row of each group has ``kept``.
    """
    text = F.coalesce("text", F.lit(""))
    size, start = F.octet_length(text), F.xxhash64(lower_ascii(F.substring(text, 1, START)))
    starts = saved(docs.select(size.alias("size"), start.alias("start")), "starts")

    sizes = starts.groupBy("size").count().where("count > 1")
    by_size = with_membership(starts, [F.col("size")], key_set(sizes, [F.col("size")]), "shared").where("shared")
    shared = by_size.groupBy("size", "start").count().where("count > 1")

    own = [c for c in docs.columns if c.lower() not in ("text", "keep_id", "group_size", "kept")]
    row, whole, near = (spare_name(docs, c) for c in ("row", "whole", "near"))
    tested = with_membership(docs, [size, start], key_set(shared, [F.col("size"), F.col("start")]), near)
    rows = saved(
        tested.select(
            *own,
            F.monotonically_increasing_id().alias(row),
            F.when(F.col(near), F.unhex(F.sha2(lower_ascii(text), 256))).alias(whole),
        ),
        "hashed",
    )
    whole_read = rows.where(F.col(whole).isNotNull())
    last = F.max(F.struct(F.col("doc_id").alias("id"), F.col(row).alias("at"))).alias("last")
    # Written first, so that the join below can split a text that very many rows share.
    groups = saved(whole_read.groupBy(whole).agg(last, F.count("*").alias("n")).where("n > 1"), "groups")
    compared = whole_read.join(groups, whole, "left").select(
        *own,
        F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col(row) == F.col("last.at"), F.lit(True)).alias("kept"),
    )
    alone = rows.where(F.col(whole).isNull()).select(
        *own, F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept")
    )
    return compared.unionByName(alone)


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The row that stays of each group of equal texts, with all its columns."""
    return duplicate_groups(docs.select("doc_id", "text", F.struct("*").alias("all"))).where("kept").select("all.*")


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of equal texts, and the digest of its lower-cased text."""
    digest = F.sha2(lower_ascii(F.coalesce("text", F.lit(""))), 256)
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", digest.alias("text_sha256"))
    return duplicate_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
