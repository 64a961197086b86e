"""Language identification by naive Bayes over hashed character n-grams.

A text is reduced to lower-case letters and single spaces. Its runs of one
to three characters are hashed into a fixed number of features, and a
multinomial naive Bayes model gives each language the sum of its features'
log-probabilities. The matrix of log-probabilities has one row per language
and is broadcast; texts are scored in sparse batches with numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored

UNDETERMINED = "und"
SIZES = (1, 2, 3)
BITS = 15
#: Characters scored at a time, which bounds the memory that long texts take.
BATCH_CHARS = 1 << 20
SPACE = 32


@cache
def _letters() -> np.ndarray:
    """The lower-case form of every letter's code point; a space for all others."""
    table = np.full(0x110000, SPACE, np.uint32)
    for code in range(0x110000):
        if chr(code).isalpha():
            low = chr(code).lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def features(text: str | None) -> np.ndarray:
    """Hashed n-grams of a text; none if it has no letter."""
    codes = _letters()[np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")]
    codes = codes[(codes != SPACE) | np.r_[True, codes[:-1] != SPACE][:len(codes)]]
    if not (codes != SPACE).any():
        return np.empty(0, np.uint32)
    found, hashed = [], np.zeros(len(codes), np.uint32)
    for size in range(1, max(SIZES) + 1):
        hashed = (hashed[:len(codes) - size + 1] ^ codes[size - 1:]) * np.uint32(0x9E3779B1) + np.uint32(size)
        if size in SIZES:
            found.append(hashed >> np.uint32(32 - BITS))
    return np.concatenate(found)


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` has a row of log-probabilities per language, ``prior`` its log-share of texts."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its probability for each text."""
        names, scores = [], []
        start = chars = 0
        for end, text in enumerate(texts, 1):
            chars += len(text or "")
            if chars > BATCH_CHARS or end == len(texts):
                some_names, some_scores = self._predict(texts[start:end])
                names += some_names
                scores.append(some_scores)
                start, chars = end, 0
        return names, np.concatenate(scores) if scores else np.empty(0)

    def _predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        grams = [features(t) for t in texts]
        sizes = np.array([len(g) for g in grams])
        names, scores = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        known = np.flatnonzero(sizes)
        if len(known) and self.languages:
            index = np.concatenate([grams[i] for i in known])
            starts = np.r_[0, np.cumsum(sizes[known])[:-1]]
            sums = np.stack([np.add.reduceat(row[index], starts) for row in self.weights])
            sums += self.prior[:, None]
            best = sums.argmax(axis=0)
            names[known] = np.array(self.languages, object)[best]
            scores[known] = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
        return list(names), scores


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  max_docs: int = 4000) -> LanguageModel:
    """Learn from the labelled texts, about ``max_docs`` of each language at most.

    Those are chosen by a hash of the text, so a rerun learns the same. Rows
    without a label or a text are left out. The counts that reach the driver
    are at most one number per language and feature.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    # Stored, so that Spark knows how small it is and moves no text to join it.
    share = stored(rows.groupBy("lang").agg(F.count(F.lit(1)).alias("docs")), "language-counts")
    chosen = rows.join(share, "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 30)) * F.col("docs") < F.lit(max_docs * (1 << 30)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts[lang] = counts.get(lang, 0) + np.bincount(features(text), minlength=1 << BITS)
        for lang, row in counts.items():
            index = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(index), pa.string()), pa.array(index), pa.array(row[index])],
                names=["lang", "feature", "n"])

    counts = (chosen.select("lang", "text").mapInArrow(count, "lang string, feature bigint, n bigint")
              .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    docs = {r.lang: r.docs for r in share.collect()}
    languages = sorted(docs)
    weights = np.ones((len(languages), 1 << BITS))
    np.add.at(weights, (np.searchsorted(languages, counts["lang"].to_numpy(str)), counts["feature"]), counts["n"])
    weights = np.log(weights / weights.sum(axis=1, keepdims=True))
    return LanguageModel(languages, weights, np.log([docs[x] / sum(docs.values()) for x in languages]))


def language_of(model: LanguageModel, text: Column, docs: DataFrame) -> Column:
    """``struct<lang_pred, score>`` for a text column of ``docs``.

    ``lang_pred`` is a learned language, or ``und`` with score 0 where the
    text is null or has no letter, or where nothing was learned. ``score``
    is the model's probability of the language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            names, scores = shared.value.predict(texts.tolist())
            yield pd.DataFrame({"lang_pred": names, "score": scores})

    return predict(text)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text",
                    min_score: float = 0.5) -> DataFrame:
    """``docs`` whose language is known with a probability of at least ``min_score``."""
    found = "_language_of_text"
    return (docs.withColumn(found, language_of(model, F.col(text_col), docs))
            .where((F.col(found)["lang_pred"] != UNDETERMINED) & (F.col(found)["score"] >= min_score))
            .drop(found))
