"""Deal rows into shards by jump consistent hashing.

A key's shard follows from the key and the number of shards alone, with no
table of ring positions. Going from n to n + 1 shards moves about 1 / (n + 1)
of the keys, all of them into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.numbering import numbered
from tideway.sources.tables import table

#: The multiplier of the linear congruential generator in the published algorithm.
STEP = np.uint64(2862933555777941757)


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key: its last jump that stays below ``shards``."""
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")
    state = keys.astype(np.int64).view(np.uint64).copy()
    shard = np.zeros(len(state), np.int64)
    moving, at = np.arange(len(state)), np.zeros(len(state), np.int64)
    while len(moving):
        shard[moving] = at
        state[moving] = state[moving] * STEP + np.uint64(1)
        draw = (state[moving] >> np.uint64(33)).astype(np.float64) + 1
        at = ((at + 1) * (2.0**31 / draw)).astype(np.int64)
        stays = at < shards
        moving, at = moving[stays], at[stays]
    return shard.astype(np.int32)


def shard_of(keys: list[str], shards: int) -> Column:
    """The shard, from 0, of a row by the columns ``keys``; NULL is a key like any other."""
    if shards < 1:
        raise ValueError(f"there must be at least one shard, not {shards}")

    @F.pandas_udf("int")
    def dealt(key: pd.Series) -> pd.Series:
        return pd.Series(jump(key.to_numpy(), shards))

    return dealt(F.xxhash64(*keys))


def shard(df: DataFrame, keys: list[str], shards: int, order: list[str]) -> DataFrame:
    """Add ``shard`` and ``slot``, a row's gapless place from 0 in its shard.

    ``order`` names columns that tell rows apart. Equal rows get different
    slots. An empty table stays empty.
    """
    return numbered(df.withColumn("shard", shard_of(keys, shards)), ["shard"], order, "slot")


def shard_documents(spark: SparkSession, sf_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot, with its size and checksum for the shard's manifest.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``. The
    size is the text's UTF-8 bytes plus 16 for the record's header; a NULL text
    has no bytes. ``grown_shard`` is the shard after one more shard is added.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    dealt = shard(docs, ["doc_id"], shards, ["doc_id"])
    return dealt.withColumn("grown_shard", shard_of(["doc_id"], shards + 1))
