"""Toxicity scores from how well two dictionaries compress a text.

One zstandard dictionary holds what recurs in ordinary text, the other what
recurs in toxic text, the ordinary part included. Toxic passages shrink more
with the second. A text is compressed window by window, and the differences in
length are turned into a score by thresholds fitted on labelled documents.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideway.llm.samples import document_fold, labelled_sample, spare_name
from tideway.llm.storage import saved
from tideway.sources.tables import table

WORDS = re.compile(r"[^\W\d_]+")
#: Words compressed together.
WINDOW = 16
#: Labelled documents of each class that the model is fitted on, at most.
MOST_TEXTS = 6_000
#: Words in each dictionary's own part.
MOST_WORDS = 2_000
#: A word is toxic if it is so many times as frequent in toxic documents, in different surroundings.
ENRICHED = 12
#: Scores from here on count as toxic.
CUT = 0.3


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        window_log=16,
        hash_log=12,
        chain_log=12,
        search_log=4,
        min_match=4,
        target_length=16,
        strategy=zstandard.STRATEGY_LAZY2,
        write_content_size=False,
        write_checksum=False,
        write_dict_id=False,
    )
    words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    words.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=words, compression_params=settings)


@functools.lru_cache(maxsize=2)
def _compressors(ordinary: bytes, toxic: bytes) -> tuple:
    return _compressor(ordinary).compress, _compressor(toxic + ordinary).compress


def features(text: str | None, ordinary: bytes, toxic: bytes) -> list[float]:
    """How much shorter the toxic dictionary makes a text's windows: their mean, top, share and number."""
    plain, marked = _compressors(ordinary, toxic)
    words = WORDS.findall((text or "").lower())
    saved_bytes = [0]
    for at in range(0, len(words), WINDOW):
        window = f" {' '.join(words[at : at + WINDOW])} ".encode("utf-8", "replace")
        saved_bytes.append(max(0, len(plain(window)) - len(marked(window))))
    gains = np.array(saved_bytes, float)
    windows = max(len(gains) - 1, 1)
    shrunk = (gains >= 1).sum()
    return [gains.sum() / windows, np.sort(gains)[-3:].sum() / 3, shrunk / windows, np.log1p(shrunk)]


def recurring_words(rows: DataFrame) -> tuple[bytes, bytes]:
    """The contents of the ordinary and the toxic dictionary, the most frequent words last.

    A word counts once for each pair of neighbours it has, so copies of a
    document don't make its words frequent. ``rows`` has ``text`` and ``toxic``.
    """
    words = F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")
    near = F.expr("transform(words, (w, i) -> struct(w AS word, xxhash64(get(words, i - 1), get(words, i + 1)) AS near))")
    each = rows.select("toxic", words.alias("words")).select("toxic", F.explode(near).alias("x")).select("toxic", "x.*")
    each = saved(each.distinct().groupBy("word").pivot("toxic", [0, 1]).count().na.fill(0), "words")
    total = each.agg(F.sum("0"), F.sum("1")).first()
    if not total[0] or not total[1]:
        return b" ", b" "
    often = F.col("1") * total[0] > ENRICHED * (F.col("0") + 1) * total[1]
    least = max(4, total[1] // 40_000)
    toxic = each.where(often & (F.col("1") >= least)).orderBy(F.desc("1"), "word").limit(MOST_WORDS)
    ordinary = each.where(~often & (F.length("word") > 1)).orderBy(F.desc("0"), "word").limit(MOST_WORDS)
    return tuple(f" {' '.join([r['word'] for r in x.collect()][::-1])} ".encode() for x in (ordinary, toxic))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights, the constant last, of a lightly damped logistic regression."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1])
    damp = np.diag([1e-2] * (x.shape[1] - 1) + [1e-6])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + damp, x.T @ (y - p) - damp @ weights)
        weights += np.clip(step, -5, 5)
    return weights


class Model:
    """Two dictionaries and the weights of what they save."""

    def __init__(self, ordinary: bytes, toxic: bytes, weights: np.ndarray):
        self.ordinary, self.toxic, self.weights = ordinary, toxic, weights

    def score(self, texts: pd.Series) -> pd.Series:
        x = np.array([[*features(t, self.ordinary, self.toxic), 1.0] for t in texts]).reshape(-1, len(self.weights))
        return pd.Series(1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30))), dtype=float)


def fit(docs: DataFrame, labels: DataFrame, most: int = MOST_TEXTS) -> Model:
    """Fit on the documents that ``labels`` marks as ``toxic``, 0 or 1; other labels are left out.

    The weights are fitted on one half of the sample, with dictionaries from the
    other half. The final dictionaries come from the whole sample. The constant
    is set so that the best cut between the classes lies at 0.3.
    Without documents of both classes every text scores 0.
    """
    picked = labelled_sample(labels.select("doc_id", "toxic").where("toxic IN (0, 1)"), "toxic", most)
    # The sample's size is bounded, so it goes to the texts and not they to it.
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id"), "labelled")
    half = F.pmod(F.xxhash64(F.lit("half"), "doc_id"), F.lit(2))
    ordinary, toxic = recurring_words(sample.where(half == 0))

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t, ordinary, toxic) for t in texts])

    final = recurring_words(sample)
    seen = sample.where(half == 1).repartition(64, "doc_id").select(measured("text"), "toxic").collect()
    y = np.array([r[1] for r in seen], float)
    if len(set(y)) < 2:
        return Model(*final, np.array([0, 0, 0, 0, -30.0]))
    x = np.array([r[0] for r in seen])
    weights = _logistic(x, y)
    level = x @ weights[:-1] + weights[-1]
    order = np.argsort(-level)
    hits = np.cumsum(y[order])
    f1 = 2 * hits / (np.arange(1, len(y) + 1) + y.sum())
    best = int(f1.argmax())
    cut = (level[order][best] + level[order][min(best + 1, len(y) - 1)]) / 2
    # A text that the toxic dictionary never shortens is not toxic.
    cut = max(cut, weights[-1] + 0.01)
    weights[-1] += np.log(CUT / (1 - CUT)) - cut
    return Model(*final, weights)


def toxicity(model: Model) -> Column:
    """The score from 0 to 1 of each whole ``text``. NULL and empty texts score like one without toxic windows."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.score(texts)

    return score("text")


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below 0.3, unchanged. The model learns from those with labels."""
    score = spare_name(docs, "score")
    found = docs.withColumn(score, toxicity(fit(docs, labels)))
    return found.where(F.col(score) < CUT).drop(score)


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labelled ones.

    ``held_out`` marks the last quarter, which the model hasn't seen.
    """
    docs = table(spark, sf_dir, "documents")
    held_out = document_fold(4) == 2
    model = fit(docs, table(spark, sf_dir, "labels").where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity(model).alias("score"))
    return found.select(
        "doc_id", "held_out", "score", (F.col("score") >= CUT).cast("int").alias("predicted")
    )
