"""Draws the documents that resemble a target set, by importance resampling.

A document's features are its runs of words, hashed into buckets. Each bucket
has a gain: the logarithm of how much more often the target set holds it
than the corpus. The gains form an array that scores every document, its
weight being the mean gain of its features. Random noise of the Gumbel
distribution is added to the weights. The highest scores are then a sample
without replacement in which a document's chance grows with its weight.

The lowest score that is still drawn is found exactly, without sorting the
corpus. Each partition names the median of its remaining keys, and the median
of these, weighted by how many keys remain, splits the corpus: a quarter of
the remaining keys or more lies on either side of it and one side is
discarded. Only the drawn documents are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope.llm.decontamination import words_of
from jobscope.session import stored

#: The noise and the gains are whole thousandths.
UNIT = 1000


def features_of(text: bytes | None, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each run of 1 to ``longest`` words."""
    words = words_of(text)
    runs = chain(words, *(map(b" ".join, zip(*(words[i:] for i in range(n)))) for n in range(2, longest + 1)))
    return len(words), np.fromiter(map(crc32, runs), np.int64) % buckets


def bucket_counts(texts: Column, docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of a text column of ``docs`` each bucket holds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(features_of(text.as_py(), longest, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    found = docs.select(texts.cast("binary")).mapInArrow(count, "bucket bigint, n bigint")
    # One row per bucket at most.
    for row in found.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths, rounded down; one more feature in every bucket avoids zeros."""
    more_corpus, more_target = (int(c.sum()) + len(c) for c in (corpus, target))
    return np.array([math.floor(UNIT * math.log(((t + 1) * more_corpus) / ((s + 1) * more_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def with_weights(docs: DataFrame, text: Column, gain: np.ndarray, longest: int, out: str) -> DataFrame:
    """``docs`` with a column ``out``: ``struct<n_words, n_features, weight>``; a text without features weighs 0."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words, found = features_of(text, longest, len(gain_of := shared.value))
                rows.append((words, len(found), int(gain_of[found].sum()) // max(1, len(found))))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return docs.withColumn(out, weigh(text.cast("binary")))


def noise(id_col: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, rounded down, drawn by a hash of the id."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_col.cast("string"), F.lit(""))), 256),
                               1, 8), 16, 10).cast("bigint")
    return F.floor(-UNIT * F.log(-F.log((drawn + F.lit(0.5)) / F.lit(float(1 << 32)))))


def cutoff(keys: DataFrame, count: int) -> tuple[int, int] | None:
    """The ``count``-th key of ``(score, id)``, from the highest score and then the smallest id.

    ``keys`` has no nulls and is read once per round, so it should be stored.
    Returns None if there are fewer keys. At most two rows per partition reach the driver.
    """
    # Keys after ``low`` and before ``high`` remain; ``pivot`` splits them.
    low = high = pivot = None
    wanted = count
    while True:
        def halves(batches: Iterator[pa.RecordBatch], low=low, high=high, pivot=pivot) -> Iterator[pa.RecordBatch]:
            parts = [np.stack([-b.column(0).to_numpy(), b.column(1).to_numpy()]) for b in batches if b.num_rows]
            keys = np.concatenate(parts, axis=1) if parts else np.empty((2, 0), np.int64)

            def order(to) -> np.ndarray:
                """-1, 0 or 1 for keys before, at and after ``to``."""
                return np.where(keys[0] != to[0], np.sign(keys[0] - to[0]), np.sign(keys[1] - to[1]))

            if low:
                keys = keys[:, order(low) > 0]
            if high:
                keys = keys[:, order(high) < 0]
            sides = order(pivot) if pivot else np.full(keys.shape[1], 1)
            for side in (-1, 0, 1):
                some = keys[:, sides == side]
                if some.shape[1]:
                    middle = (some.shape[1] - 1) // 2
                    first = np.partition(some[0], middle)[middle]
                    ties = some[1, some[0] == first]
                    second = np.partition(ties, at := middle - np.count_nonzero(some[0] < first))[at]
                    yield pa.RecordBatch.from_pylist([{"side": side, "n": some.shape[1], "a": int(first), "b": int(second)}])

        rows = keys.mapInArrow(halves, "side bigint, n bigint, a bigint, b bigint").collect()
        before, at = (sum(r.n for r in rows if r.side == side) for side in (-1, 0))
        if pivot and before < wanted <= before + at:
            return -pivot[0], pivot[1]
        if pivot and wanted <= before:
            high, side = pivot, -1
        else:
            low, side, wanted = pivot, 1, wanted - before - at
        medians = sorted((r.a, r.b, r.n) for r in rows if r.side == side)
        total = sum(n for *_, n in medians)
        if not 0 < wanted <= total:
            return None
        so_far = np.cumsum([n for *_, n in medians])
        pivot = medians[int(np.searchsorted(so_far, (total + 1) // 2))][:2]


def ranked(rows: DataFrame, order: list[Column], out: str) -> DataFrame:
    """``rows`` with their place from 1 in ``order``, in ranges that are sorted side by side."""
    place = F.monotonically_increasing_id()
    parts = max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Spark numbers the rows of a partition in the lower 33 bits.
    numbered = stored(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select(
        "*", F.shiftright(place, 33).alias("_range"), place.bitwiseAND((1 << 33) - 1).alias("_place")), "ranked")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (numbered.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"))
              .select("_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    return (numbered.join(F.broadcast(starts), "_range")
            .select(*rows.columns, (F.col("_start") + F.col("_place") + 1).alias(out)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = 10_000, seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
             target_text_col: str = "text") -> DataFrame:
    """``(id, n_features, weight, score, rank)`` of every document; ``rank`` is null if it isn't drawn.

    Of the documents with at least ``least_words`` words, ``percent`` in a
    hundred are drawn, rounded down. The ids are whole numbers. Ties go to the smaller id, and null
    ids come last; rows that repeat an id are drawn one by one. A null text has no words.
    An empty target set weighs all documents by how rare their features are.
    """
    gain = gains(bucket_counts(F.col(text_col), docs, longest, buckets),
                 bucket_counts(F.col(target_text_col), target, longest, buckets))
    weighed = with_weights(docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")),
                           F.col("text"), gain, longest, "found")
    rows = stored(weighed.select("id", "found").select(
        "id", "found.*", (F.col("found.weight") + noise(F.col("id"), seed)).alias("score")), "weighed")
    able = rows.where(F.col("n_words") >= least_words)
    last = F.coalesce("id", F.lit((1 << 63) - 1))
    count = able.count() * percent // 100
    found = cutoff(able.select("score", last.alias("id")), count)
    wins = F.lit(False)
    if found:
        score, doc = found
        wins = (F.col("n_words") >= least_words) & ((F.col("score") > score) | ((F.col("score") == score) & (last <= doc)))
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("weight"), F.col("n_features")]
    drawn = ranked(rows.where(wins), order, "rank")
    # Rows that repeat the last key may be one too many.
    rank = F.when(F.col("rank") <= count, F.col("rank"))
    return (drawn.withColumn("rank", rank).unionByName(rows.where(~wins).withColumn("rank", F.lit(None).cast("bigint")))
            .select(F.col("id").alias(id_col), "n_features", "weight", "score", "rank"))
