"""Prepare a document corpus for training: filter, deduplicate, decontaminate and pack it.

Each stage takes the documents that the one before kept. All stages but the last
return whole documents with their columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tideway.llm import decontaminate, langid, packing, simhash, toxicity
from tideway.llm.storage import saved
from tideway.llm.tokens import tokenizer_file
from tideway.sources.tables import table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with letters; any of them has a nearest language among those that the corpus names."""
    return langid.in_known_language(docs)


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that a model fitted on the labelled ones doesn't find toxic."""
    return toxicity.without_toxic(docs, table(spark, sf_dir, "labels"))


def first_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.without_near_duplicates(docs)


def not_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that hold little or no benchmark text."""
    return decontaminate.without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place all tokens of the documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language ID", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", first_of_near_duplicates),
    ("decontamination", not_contaminated),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages, with a written table after each."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
