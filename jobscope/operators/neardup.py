"""Near-duplicate posting pages: exact Jaccard similarity of word shingles.

Each page text becomes its set of word shingles. Pages with equal sets are
one item from then on, so many exact copies cost as much as one page. Two
items are near copies when the Jaccard similarity of their sets is at least
``threshold``.

MinHash signatures, computed with built-in expressions (``xxhash64`` and
grouped ``min``), only say which items to compare. They are cut into bands,
and items that share a band meet in a bucket. There the sets decide, unless
the signatures agree on so few positions that the sets can't be similar. The
links form a graph whose connected components are the duplicate groups. No
bucket's pairs are listed, and crowded buckets are dealt out over tasks (see
``jobscope.operators.buckets``).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.functions.text import normalize_text
from jobscope.operators.buckets import bucket_links
from jobscope.operators.components import pair_components
from jobscope.operators.skew import join_totals
from jobscope.session import checkpoint_root, stored

#: Signatures of similar sets agree on a share of positions that is lower than their similarity by less than this.
SLACK = 0.3


def words_of(text: Column) -> Column:
    """Words of normalised text, in order."""
    return F.array_remove(F.split(F.trim(normalize_text(text)), " "), "")


def _rolling(words: np.ndarray, k: int) -> np.ndarray:
    """A hash of every ``k`` neighbours among hashed ``words``."""
    n = len(words) - k + 1
    hashes = np.zeros(n, np.uint64)
    for j in range(k):
        hashes = (hashes ^ words[j:j + n]) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return hashes.view(np.int64)


def shingle_hashes(words: Column, k: int) -> Column:
    """Sorted distinct hashes of the word ``k``-shingles of a word array; none if it has no word.

    Each word is hashed once; NumPy then joins neighbouring hashes for a whole
    batch of texts at a time. A text shorter than ``k`` words is one shingle.
    """

    @F.arrow_udf("array<bigint>")
    def shingles(hashed: pa.Array) -> pa.Array:
        flat = hashed.flatten().to_numpy().view(np.uint64)
        ends = np.append(0, np.cumsum(hashed.value_lengths().fill_null(0).to_numpy()))
        whole = _rolling(flat, k) if len(flat) >= k else None
        found = [np.unique(whole[start:end - k + 1]) if end - start >= k
                 else _rolling(np.pad(flat[start:end], (0, k - end + start)), k) if end > start
                 else np.empty(0, np.int64) for start, end in zip(ends[:-1], ends[1:])]
        sizes = np.append(0, np.cumsum([len(one) for one in found]))
        return pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(np.concatenate([np.empty(0, np.int64), *found])))

    return shingles(F.transform(words, lambda word: F.xxhash64(word)))


def shingle_sets(texts: DataFrame, key: str, k: int) -> DataFrame:
    """``(key, shingles)``: the sorted distinct shingle hashes of each text; none for a text without a word."""
    return texts.select(key, shingle_hashes(words_of(F.col("text")), k).alias("shingles"))


def signatures_of(sets: DataFrame, key: str, num_hashes: int) -> DataFrame:
    """``(key, sig)``: ``num_hashes`` seeded minimum hashes over each set of shingles.

    Shingle hashes are exploded to rows and reduced with ``min`` aggregates,
    which run in generated code and combine within each task before the
    shuffle; a text never has to fit in one array operation per hash.
    """
    mins = [F.min(F.xxhash64(F.col("h"), F.lit(j))) for j in range(num_hashes)]
    return sets.select(key, F.explode("shingles").alias("h")).groupBy(key).agg(F.array(*mins).alias("sig"))


def minhash_signatures(texts: DataFrame, key: str, k: int, num_hashes: int) -> DataFrame:
    """``(key, sig)``: the MinHash signature of each text's word ``k``-shingles."""
    return signatures_of(shingle_sets(texts, key, k), key, num_hashes)


def jaccard(one: np.ndarray, other: np.ndarray) -> float:
    """Jaccard similarity of two sorted arrays of distinct values, neither of them empty."""
    shared = np.count_nonzero(other.take(np.searchsorted(other, one), mode="clip") == one)
    return shared / (len(one) + len(other) - shared)


def band_buckets(bands: int, rows_per_band: int) -> Column:
    """Buckets of a signature ``sig``: one for each band of neighbouring positions, one for each of spread positions.

    With 16 bands of 4 rows, about one in 240,000 pairs of similarity 0.8
    shares no bucket; either kind of band alone would miss one in 4,500.
    """
    near = [range(b * rows_per_band, (b + 1) * rows_per_band) for b in range(bands)]
    spread = [range(b, bands * rows_per_band, bands) for b in range(bands)]
    return F.array(*[F.xxhash64(F.lit(n), *[F.get("sig", F.lit(i)) for i in places])
                     for n, places in enumerate(near + spread)])


def near_duplicate_groups(texts: DataFrame, key: str = "url", k: int = 5, bands: int = 16,
                          rows_per_band: int = 4, threshold: float = 0.8, block: int = 4096) -> DataFrame:
    """Groups of near-copy texts: ``(key, group_id, group_size)`` for groups of 2+.

    ``texts`` has ``key``, each once, and ``text``; texts without a word are
    never grouped.
    """
    checkpoint_root(texts.sparkSession)
    # Texts without a word are left out only after storing: Spark would hash all texts a second time for the condition.
    sets = (stored(shingle_sets(texts, key, k), "shingles").where(F.size("shingles") > 0)
            .select(key, F.xxhash64("shingles").alias("item"), "shingles"))
    items = sets.groupBy("item").agg(F.first("shingles").alias("members"))
    sigs = stored(signatures_of(items.withColumnRenamed("members", "shingles"), "item", bands * rows_per_band), "signatures")
    banded = sigs.select("item", F.explode(band_buckets(bands, rows_per_band)).alias("bucket"))
    sizes = stored(banded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1), "shared-buckets")
    # The sets are wide, so they go only to buckets where they meet another one.
    met = (join_totals(banded, sizes, "bucket", "n", 2 * bands * sigs.count())
           .groupBy("item").agg(F.collect_list("bucket").alias("buckets")))
    rows = (met.join(sigs, "item").join(items, "item")
            .select(F.explode("buckets").alias("bucket"), "item", F.col("sig").alias("data"), "members"))

    def near(some, others):
        return (some == others).mean(axis=1) >= threshold - SLACK

    def exact(one, other):
        return min(len(one), len(other)) >= threshold * max(len(one), len(other)) - 1 and jaccard(one, other) >= threshold

    labels = pair_components(bucket_links(rows, near, block, sizes.where(F.col("n") > block), exact))
    group = F.coalesce("component", "item")
    grouped = sets.join(labels, sets["item"] == labels["node"], "left").select(key, group.alias("group"))
    named = grouped.groupBy("group").agg(F.min(key).alias("group_id"), F.count(F.lit(1)).alias("group_size"))
    return (grouped.join(named.where(F.col("group_size") > 1), "group")
            .select(key, "group_id", "group_size"))
