"""The text index over landed events: documents, postings and lookups.

Documents are the latest accepted record per event id; the postings table
``(field, term, id, tf)`` makes them findable by exact field value or by
analyzed terms. A lookup is a filter on the postings, so it touches only
the matching terms instead of scanning every document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tideway.functions.fields import field
from tideway.functions.text import analyze
from tideway.operators.records import with_fields
from tideway.operators.topk import top_k
from tideway.plans import inputs as I
from tideway.plans.reports import decoded
from tideway.sources.tables import table_so_far, written
from tideway.sources.topics import distinct_records

EXACT_FIELDS = ("source_code", "actor1_country", "event_code")
TEXT_FIELDS = ("actor1_name", "geo_name")


ORDER = ("timestamp", "partition", "offset")


def indexed_columns(rows: DataFrame, columns: list[str], id_col: str = "event_id",
                    fields: tuple[str, ...] = EXACT_FIELDS + TEXT_FIELDS) -> DataFrame:
    """Decoded rows cut down to what the index needs: id, order, indexed fields and ``missing``.

    ``missing`` is the first of ``columns`` that is NULL, or NULL itself for a
    complete record. The other columns aren't carried any further.
    """
    missing = F.coalesce(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return rows.select(id_col, *ORDER, *fields, missing.alias("missing"))


def documents_and_rejects(rows: DataFrame, id_col: str = "event_id") -> tuple[DataFrame, DataFrame]:
    """Split rows of :func:`indexed_columns` into winning documents and rejected records.

    A record with a missing column is rejected. Among accepted records of one id
    the greatest ``(timestamp, partition, offset)`` wins; the winner travels
    through a partial ``max_by`` aggregate, so a hot id costs one row per map
    task, not a join or a gathered group.
    """
    kept = [c for c in rows.columns if c not in (id_col, "missing")]
    winners = (
        rows.where("missing IS NULL")
        .groupBy(id_col)
        .agg(F.max_by(F.struct(*kept), F.struct(*ORDER)).alias("w"))
        .select(id_col, "w.*")
    )
    return winners, rows.where("missing IS NOT NULL")


def _geo_documents(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    cols = [c.name for c in I.columns(spark, tables_dir, "GEO_EVENT")]
    return documents_and_rejects(distinct_records(indexed_columns(decoded(spark, tables_dir, "GEO_EVENT"), cols)))


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per winning document and one per rejected record."""
    winners, rejects = _geo_documents(spark, tables_dir)
    keep = ["event_id", "partition", "offset", "timestamp"]
    return winners.select(*keep, F.lit(False).alias("rejected")).unionByName(
        rejects.select(*keep, F.lit(True).alias("rejected"))
    )


def postings(documents: DataFrame, id_col: str = "event_id", exact: tuple[str, ...] = EXACT_FIELDS,
             text: tuple[str, ...] = TEXT_FIELDS, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(field, term, id, tf)``: exact fields give their value as one term;
    text fields give analyzed terms counted per document."""
    entries = [F.struct(F.lit(f).alias("field"), F.array(F.col(f)).alias("terms")) for f in exact]
    entries += [F.struct(F.lit(f).alias("field"), analyze(F.col(f)).alias("terms")) for f in text]
    per_field = documents.select(*keep, F.col(id_col).alias("id"), F.explode(F.array(*entries)).alias("e"))
    terms = per_field.select(*keep, "id", "e.field", F.explode("e.terms").alias("term"))
    return terms.groupBy(*keep, "field", "term", "id").agg(F.count(F.lit(1)).alias("tf"))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings over the winning documents of the event stream."""
    winners, _ = _geo_documents(spark, tables_dir)
    return postings(winners).select("field", "term", "id", "tf")


def lookup(postings_df: DataFrame, field: str, value: str) -> DataFrame:
    """Document ids with a posting for exact ``value`` in ``field``."""
    return postings_df.where((F.col("field") == field) & (F.col("term") == value)).select("id").distinct()


def index_lookup(spark: SparkSession, tables_dir: str, field: str = "source_code", value: str = "SRC-00017") -> DataFrame:
    """Indexed events whose exact field equals ``value``, found through the postings."""
    return lookup(inverted_index(spark, tables_dir), field, value)


def best_matches(searches: DataFrame, documents: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match each search best: ``search, rank, id, score``.

    ``searches`` has ``search``, ``documents`` has ``id`` and ``text``, with one row per id.
    Terms that few documents have weigh more, repeats count less and less, and so do terms
    of long documents. A term repeated in a search counts once. Scores have six decimals;
    equal ones go by id.

    Documents with the same terms have the same score, so a text is scored once, however
    many documents have it. It goes by the first id of these. The best ``k`` documents are
    among the first ``k`` of the best ``k`` texts.
    """
    docs = written(documents.select("id", analyze(F.col("text")).alias("terms")), "terms")
    total = docs.agg(F.count("*").alias("docs"), F.avg(F.size("terms")).alias("length")).first()
    filled = docs.where(F.size("terms") > 0)
    # NULL is the first id where there is one.
    first = F.when(F.count("*") == F.count("id"), F.min("id"))
    texts = filled.groupBy("terms").agg(first.alias("first"), F.count("*").alias("docs"))
    each = texts.select("first", "docs", F.size("terms").alias("size"), F.explode("terms").alias("term"))
    counted = each.groupBy("first", "docs", "size", "term").agg(F.count("*").alias("f"))
    held = counted.groupBy("term").agg(F.sum("docs").alias("n"))
    weight = F.log(1 + (total.docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    repeats = 2.2 * F.col("f") / (F.col("f") + 0.3 + 0.9 * F.col("size") / F.lit(total.length))
    asked = searches.select("search").distinct().select("search", F.explode(F.array_distinct(analyze(F.col("search")))).alias("term"))
    scores = asked.join(held, "term").join(counted, "term").groupBy("search", "first").agg(F.round(F.sum(weight * repeats), 6).alias("score"))
    best = top_k(scores, ["search"], [F.desc("score"), F.col("first")], k, spread_by="first").drop("rank")

    members = top_k(filled, ["terms"], [F.col("id")], k)
    members = members.select("id", F.first("id").over(Window.partitionBy("terms").orderBy("id")).alias("text"))
    found = best.join(members, F.col("first").eqNullSafe(F.col("text")))
    return top_k(found, ["search"], [F.desc("score"), F.col("id")], k).select("search", "rank", "id", "score")


def site_news_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each meter site, the ten news events whose place name matches the site's name best."""
    winners, _ = _geo_documents(spark, tables_dir)
    at = I.position_of(I.columns(spark, tables_dir, "METER_READ"), "site_name")
    sites = with_fields(I.live(I.forward(spark, tables_dir, "METER_READ")).select("value")).select(field(F.col("_fields"), at).alias("search"))
    found = best_matches(sites.where("search IS NOT NULL"), winners.select(F.col("event_id").alias("id"), F.col("geo_name").alias("text")))
    return found.withColumnRenamed("search", "site_name")


@dataclass(frozen=True)
class TextIndex:
    """The index as tables that follow a stream: documents, postings and rejected records.

    Documents and postings are dealt into ``buckets`` by their id. A batch
    rewrites the buckets of its own documents and leaves the files of all others
    as they are. All state is in the tables, and taking a batch in again changes
    nothing, so a stopped stream goes on from its checkpoint.
    """

    root: str
    buckets: int = 64

    def _documents(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return table_so_far(spark, f"{self.root}/documents", schema)

    def _replace(self, rows: DataFrame, name: str) -> None:
        """Write the buckets that ``rows`` has, each whole."""
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("bucket").parquet(f"{self.root}/{name}")

    def take_in(self, rows: DataFrame, batch_id: int) -> None:
        """Fold a batch of :func:`indexed_columns` rows into the index.

        A document whose id gets a later record is replaced, and its old postings
        disappear. Rejected records are kept with the first missing column.
        """
        spark = rows.sparkSession
        bucket = F.pmod(F.xxhash64("event_id"), F.lit(self.buckets)).cast("int")
        # Decoding costs more than all that follows, so it is done once. On disk, a large batch takes no memory from the tasks.
        batch = rows.withColumn("bucket", bucket).persist(StorageLevel.DISK_ONLY)
        try:
            _, rejects = documents_and_rejects(batch)
            rejects.select("event_id", *ORDER, "missing").write.mode("overwrite").parquet(f"{self.root}/rejects/batch={batch_id}")
            touched = [r.bucket for r in batch.where("missing IS NULL").select("bucket").distinct().collect()]
            if not touched:
                return
            schema = batch.drop("missing").schema
            before = self._documents(spark, schema).where(F.col("bucket").isin(touched))
            current, _ = documents_and_rejects(batch.unionByName(before.withColumn("missing", F.lit(None).cast("string"))))
            self._replace(current.select(schema.names), "documents")
            changed = self._documents(spark, schema).where(F.col("bucket").isin(touched))
            self._replace(postings(changed, keep=("bucket",)), "postings")
        finally:
            batch.unpersist()

    def postings(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(f"{self.root}/postings").select("field", "term", "id", "tf")
