"""Similarity digests of documents from their most improbable passages.

Every window of 64 bytes is ranked by the entropy of its bytes: in prose,
the more evenly a window uses many characters, the rarer it is. Among each 64
neighbouring windows the rarest one gets a vote, and windows with enough votes
are the document's features. Features fill Bloom filters, one after the
other. Two documents are alike as far as the bits of their filters overlap
beyond what chance gives.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

WINDOW = 64
NEIGHBOURS = 64
MIN_VOTES = 16
FILTER_BITS = 2048
FILTER_FEATURES = 160
HASHES = 5
#: Bytes looked at together, which bounds the memory that a very long text takes.
PIECE = 1 << 17

_counts = np.arange(WINDOW + 1)
_weight = np.round(_counts * np.log2(np.maximum(_counts, 1)) * 1024).astype(np.int64)
#: What one more equal byte adds to the sum of count * log2(count) over a window.
STEP = np.diff(_weight)


def evenness(data: np.ndarray) -> np.ndarray:
    """Sum of count * log2(count) over the bytes of each window: the lower, the higher its entropy."""
    before, after = np.zeros(len(data), np.uint8), np.zeros(len(data), np.uint8)
    for gap in range(1, WINDOW):
        equal = data[gap:] == data[:-gap]
        before[gap:] += equal
        after[:-gap] += equal
    sums = np.cumsum(STEP[before])
    sums[WINDOW:] -= np.cumsum(STEP[after])[:-WINDOW]
    return sums[WINDOW - 1:]


def features(data: np.ndarray) -> np.ndarray:
    """Start positions of the selected windows, in order."""
    ranks = (evenness(data) << 21) + np.arange(len(data) - WINDOW + 1)
    count = len(ranks) - NEIGHBOURS + 1
    if count < 1:
        return np.array([ranks.min() & ((1 << 21) - 1)])
    # The smallest of each NEIGHBOURS ranks, from the running minima of blocks in both directions.
    blocks = np.pad(ranks, (0, -len(ranks) % NEIGHBOURS), constant_values=np.iinfo(np.int64).max).reshape(-1, NEIGHBOURS)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    rarest = np.minimum(back[:count], ahead[NEIGHBOURS - 1:NEIGHBOURS - 1 + count]) & ((1 << 21) - 1)
    return np.flatnonzero(np.bincount(rarest) >= min(MIN_VOTES, count))


@lru_cache(8)
def fingerprint(text: bytes) -> str:
    """The filters of a text, each as ``features:bits`` in base64, joined with commas; empty for an empty text.

    A text of fewer than 64 bytes, or without any window that stands out, is one feature.
    """
    if not text:
        return ""
    hashes = []
    data = np.frombuffer(text, np.uint8)
    for start in range(0, max(1, len(text) - WINDOW + 1), PIECE):
        piece = data[start:start + PIECE + WINDOW - 1]
        if len(piece) >= WINDOW:
            hashes += [xxhash.xxh64_intdigest(text[i:i + WINDOW]) for i in (features(piece) + start).tolist()]
    hashes = np.array(hashes or [xxhash.xxh64_intdigest(text)], np.uint64)
    filters = []
    for i in range(0, len(hashes), FILTER_FEATURES):
        some = hashes[i:i + FILTER_FEATURES]
        bits = np.zeros(FILTER_BITS, bool)
        for k in range(HASHES):
            bits[(some >> np.uint64(11 * k)) % np.uint64(FILTER_BITS)] = True
        filters.append(f"{len(some)}:{base64.b64encode(np.packbits(bits).tobytes()).decode()}")
    return ",".join(filters)


def _filters(digest: str) -> tuple[np.ndarray, np.ndarray]:
    parts = [f.split(":") for f in digest.split(",")]
    bits = np.frombuffer(b"".join(base64.b64decode(b) for _, b in parts), np.uint64).reshape(len(parts), -1)
    return np.array([int(n) for n, _ in parts]), bits


def likeness(one: str, other: str) -> float:
    """Overlap of two fingerprints from 0 to 1.

    Each filter of the shorter fingerprint counts with its best partner,
    weighted by its features. Two empty fingerprints are alike.
    """
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    (count, bits), (more_count, more) = sorted((_filters(one), _filters(other)), key=lambda f: (len(f[0]), f[0].sum()))
    sizes, more_sizes = np.bitwise_count(bits).sum(axis=1), np.bitwise_count(more).sum(axis=1)
    best = []
    for row, size in zip(bits, sizes.tolist()):
        chance = size * more_sizes / FILTER_BITS
        common = np.bitwise_count(row & more).sum(axis=1)
        best.append(((common - chance) / (np.minimum(size, more_sizes) - chance).clip(1e-9)).max())
    return float((np.clip(best, 0, 1) * count).sum() / count.sum())


def fingerprints_of(*texts: Column) -> Column:
    """Array with the fingerprint of each text column of a row; null counts as empty.

    A text that comes again within a few rows, as another column's, is
    looked at once.
    """

    # Reading Arrow values one by one keeps a second copy of all the batch's texts out of memory.
    @F.arrow_udf("array<string>")
    def prints(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            yield pa.array([[fingerprint(t.as_py() or b"") for t in row] for row in zip(*columns)], pa.list_(pa.string()))

    return prints(*[t.cast("binary") for t in texts])


@F.pandas_udf(DoubleType())
def likeness_of(one: pd.Series, other: pd.Series) -> pd.Series:
    """Likeness of two fingerprint columns."""
    return pd.Series([likeness(a, b) for a, b in zip(one, other)], dtype=float)
