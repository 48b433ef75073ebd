"""Drop most rows that can't matter before anything costly is done with them.

A set of keys becomes a table of 64-bit words with one bit for each key's hash.
Its size has a fixed bound, whatever the number of keys, so every task can hold
it, and rows are tested where they are read. A bit may stand for several keys:
no key of the set is missed, and a few others pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words in a set: 16.8 million bits, so at most 262,144 short rows are broadcast.
WORDS = 1 << 18


def _place(key: list[Column], words: int) -> tuple[Column, Column]:
    """The word of a key and the mask of its bit there."""
    hashed = F.xxhash64(*key)
    bit = F.pmod(F.shiftright(hashed, 40), F.lit(64)).cast("int")
    return F.pmod(hashed, F.lit(words)).cast("int"), F.call_function("shiftleft", F.lit(1).cast("long"), bit)


def key_set(df: DataFrame, key: list[Column], words: int = WORDS) -> DataFrame:
    """The keys of all rows of ``df`` as a set of bits; NULL is a key like any other."""
    word, mask = _place(key, words)
    return df.select(word.alias("_word"), mask.alias("_mask")).groupBy("_word").agg(F.bit_or("_mask").alias("_bits"))


def with_membership(df: DataFrame, key: list[Column], keys: DataFrame, out: str, words: int = WORDS) -> DataFrame:
    """Add ``out``: false only where the row's key isn't in ``keys``, which :func:`key_set` made."""
    word, mask = _place(key, words)
    joined = df.join(F.broadcast(keys), word == F.col("_word"), "left")
    return joined.withColumn(out, F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))).drop("_word", "_bits")
