"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones. Three letters in a row
are bound into one vector: each letter's vector is rotated by its place, and the
three are multiplied. A text is the sum of its letter triples, a language the
sum of its texts, and the cosine between the two says how well they agree.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.samples import document_fold, labelled_sample, spare_name
from tideway.sources.tables import table

#: Components of a vector.
SIZE = 1024
#: Letters with vectors of their own. Letters further apart in Unicode may share one.
LETTERS = 255
#: Texts of each language that a profile is made from, at most.
MOST_TEXTS = 2_000
#: The language of texts without letters.
UNKNOWN = "und"
#: Texts turned into vectors together.
TOGETHER = 64


@functools.cache
def letter_vectors() -> np.ndarray:
    """The vectors of the symbols by place: ``[place, symbol, component]``. Symbol 0 is a gap between words."""
    plain = np.random.default_rng(20_11).choice(np.array([-1, 1], np.int8), (LETTERS + 1, SIZE))
    return np.stack([np.roll(plain, 2 - place, axis=1) for place in range(3)])


@functools.cache
def symbols() -> np.ndarray:
    """The symbol of each code point; everything but letters is a gap."""
    points = np.arange(0x110000)
    letter = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letter, points % LETTERS + 1, 0).astype(np.int32)


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct letter triples of a text, numbered, and how often each occurs."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    own = symbols()[points]
    own = own[np.r_[True, (own[1:] != 0) | (own[:-1] != 0)]]
    if len(own) < 3:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.unique(own[:-2] << 16 | own[1:-1] << 8 | own[2:], return_counts=True)


def text_vectors(texts: list[str | None]) -> np.ndarray:
    """A unit vector for each text, or zeros for one without letters."""
    found = [triples(t) for t in texts]
    all_ids = np.unique(np.concatenate([ids for ids, _ in found]))
    counts = np.zeros((len(texts), len(all_ids)), np.float32)
    for row, (ids, many) in zip(counts, found):
        row[np.searchsorted(all_ids, ids)] = many
    first, second, third = letter_vectors()
    bound = first[all_ids >> 16] * second[all_ids >> 8 & 255] * third[all_ids & 255]
    vectors = counts @ bound.astype(np.float32)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def profiles(rows: DataFrame, most: int = MOST_TEXTS) -> dict[str, np.ndarray]:
    """A unit vector for each ``lang``, from whole texts of ``rows``.

    ``rows`` has ``doc_id``, ``text`` and ``lang``. Components are summed as
    whole numbers, so the order of the rows doesn't matter.
    """

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, TOGETHER):
                part = batch.slice(at, TOGETHER)
                own = np.rint(text_vectors(part.column("text").to_pylist()) * 1e6).astype(np.int64)
                langs = np.array(part.column("lang").to_pylist())
                for lang in np.unique(langs):
                    sums = pa.array(own[langs == lang].sum(axis=0))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([str(lang)] * SIZE), pa.array(range(SIZE), pa.int32()), sums],
                        names=["lang", "place", "value"],
                    )

    sample = labelled_sample(rows, "lang", most).select("text", "lang")
    sums = sample.mapInArrow(vectors, "lang string, place int, value long")
    found: dict[str, np.ndarray] = {}
    for lang, place, value in sums.groupBy("lang", "place").agg(F.sum("value")).collect():
        found.setdefault(lang, np.zeros(SIZE))[place] = value
    return {lang: v / max(np.linalg.norm(v), 1e-9) for lang, v in sorted(found.items())}


def language(known: dict[str, np.ndarray]) -> Column:
    """``lang_pred`` and ``score``, the cosine with that language, at least 0.

    Only ``text`` is looked at, all of it. A text that is NULL or has no letter
    is ``und`` with a score of 0, and so is every text if no language is known.
    """
    names = np.array([*known, UNKNOWN], dtype=object)
    matrix = np.stack([*known.values(), np.zeros(SIZE)]).astype(np.float32).T

    @F.pandas_udf("lang_pred string, score double")
    def guess(texts: pd.Series) -> pd.DataFrame:
        langs, scores = [], []
        for at in range(0, len(texts), TOGETHER):
            part = texts.iloc[at : at + TOGETHER].tolist()
            vectors = text_vectors(part)
            near = vectors @ matrix
            near[:, -1] = -2
            best = near.argmax(axis=1)
            best[~vectors.any(axis=1)] = len(known)
            langs.extend(names[best])
            scores.extend(np.clip(near[np.arange(len(part)), best], 0, 1).astype(float))
        return pd.DataFrame({"lang_pred": pd.Series(langs, dtype=object), "score": pd.Series(scores, dtype=float)})

    return guess("text")


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents with letters, unchanged.

    Text in a language that ``lang`` doesn't name counts as the nearest one that it names, and stays.
    """
    guess = spare_name(docs, "guess")
    found = docs.withColumn(guess, language(profiles(docs)))
    return found.where(F.col(guess)["lang_pred"] != UNKNOWN).drop(guess)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    ``held_out`` marks the last third, which the profiles haven't seen.
    """
    docs = table(spark, sf_dir, "documents")
    held_out = document_fold(3) == 1
    known = profiles(docs.where(~held_out).select("doc_id", "text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language(known).alias("guess"))
    return found.select("doc_id", "held_out", "guess.*")
