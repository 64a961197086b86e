"""Finds passages of benchmark items in training documents.

Words are runs of ASCII letters and digits and of all characters beyond
ASCII, with A-Z lower-cased. Every ``size`` consecutive words of an item
form a window; an item of fewer words is one window. The windows are
broadcast as a hash set, in blocks of a limited number of words: a larger
benchmark takes one pass over the documents per block, and only one block is
held at a time. A document's word windows are first looked up by a rolling
hash, and hits are verified word by word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from jobscope.session import work_dir

#: Lower-cases A-Z and turns every other ASCII character but digits and a-z into a space.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
TABLE_BITS = 22
HITS_SCHEMA = "n_words bigint, hits binary, items array<string>"


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(WORD_BYTES).split()


class Windows:
    """The word windows of some benchmark items, for look-up."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], size: int):
        self.vocabulary: dict[bytes, int] = {}
        self.by_length: dict[int, dict[bytes, set]] = {}
        for item, text in items:
            words = words_of(text)
            ids = np.array([self.vocabulary.setdefault(w, len(self.vocabulary) + 1) for w in words], np.int32)
            length = min(size, len(words))
            for i in range(len(words) - length + 1 if words else 0):
                self.by_length.setdefault(length, {}).setdefault(ids[i:i + length].tobytes(), set()).add(item)
        self.tables = {}
        for length, windows in self.by_length.items():
            rows = np.frombuffer(b"".join(windows), np.int32).reshape(-1, length)
            table = np.zeros(1 << TABLE_BITS, bool)
            table[self._hash(rows.T)] = True
            self.tables[length] = table

    @staticmethod
    def _hash(columns) -> np.ndarray:
        value = np.uint64(0)
        for column in columns:
            value = (value ^ column.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        return value >> np.uint64(64 - TABLE_BITS)

    def find(self, words: list[bytes]) -> tuple[np.ndarray, set]:
        """Which words lie inside an occurrence of a window, and the items of those windows."""
        get = self.vocabulary.get
        ids = np.array([get(w, 0) for w in words], np.int32)
        hit, items = np.zeros(len(ids), bool), set()
        unknown = np.r_[0, np.cumsum(ids == 0)]
        for length, windows in self.by_length.items():
            at = np.flatnonzero(unknown[length:] == unknown[:-length]) if len(ids) >= length else []
            if len(at):
                at = at[self.tables[length][self._hash(ids[at + j] for j in range(length))]]
            for i in at:
                found = windows.get(ids[i:i + length].tobytes())
                if found:
                    hit[i:i + length] = True
                    items |= found
        return hit, items


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, size: int, block_words: int) -> tuple[int, Iterator[Windows]]:
    """Number of blocks of about ``block_words`` words, and the benchmark's windows in each."""
    items = benchmark.select(F.col(id_col).cast("string").alias("item"), F.col(text_col).cast("binary").alias("text"))
    # A word takes at least one byte and its gap another.
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, -(-total // (2 * block_words)))

    def block(k: int) -> Windows:
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k).collect()
        return Windows([(r.item, r.text and bytes(r.text)) for r in rows], size)

    return blocks, map(block, range(blocks))


def with_hits(docs: DataFrame, benchmark: DataFrame, out: str, text_col: str = "text", size: int = 10,
              item_col: str = "item_id", item_text_col: str = "text", block_words: int = 250_000) -> DataFrame:
    """``docs`` with a column ``out``: ``struct<n_words, hits, items>``.

    ``hits`` has one bit per word, set if the word lies inside a window of the
    benchmark. ``items`` are the sorted ids, as strings, of the items with
    such windows; an item without an id marks words but isn't listed. A null
    text has no words. An empty benchmark hits nothing.
    """
    context, text = docs.sparkSession.sparkContext, F.col(text_col).cast("binary")
    blocks, windows = _blocks(benchmark, item_col, item_text_col, size, block_words)
    if blocks == 1:
        return docs.withColumn(out, _scan(context.broadcast(next(windows)))(text))
    # Marks depend on the text alone, so they are stored per distinct text that has any.
    folder, key = work_dir(docs.sparkSession, "benchmark-hits"), F.struct(F.xxhash64(text), F.xxhash64(F.lit(1), text))
    for number, block in enumerate(windows):
        shared = context.broadcast(block)
        found = docs.select(key.alias("_text_key"), _scan(shared)(text).alias("found"))
        (found.where(~_clean(F.col("found"))).groupBy("_text_key").agg(F.first("found").alias("found"))
         .write.parquet(f"{folder}/block={number}"))
        shared.destroy()
    marks = docs.sparkSession.read.parquet(folder).groupBy("_text_key").agg(F.collect_list("found").alias("_marks"))
    return (docs.withColumn("_text_key", key).join(marks, "_text_key", "left")
            .withColumn(out, _merged(text, F.col("_marks"))).select(*docs.columns, out))


def _clean(found) -> F.Column:
    return F.rtrim(F.hex(found["hits"]), F.lit("0")) == ""


def _scan(shared):
    @F.pandas_udf(HITS_SCHEMA)
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = words_of(text)
                hit, items = shared.value.find(words)
                rows.append((len(words), np.packbits(hit).tobytes(), sorted(x for x in items if x is not None)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return scan


def _merged(text, marks) -> F.Column:
    """A text's marks of all blocks together; no marks mean no hits."""

    @F.pandas_udf(HITS_SCHEMA)
    def merge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, found in batches:
            rows = []
            for text, blocks in zip(texts, found):
                words, items = len(words_of(text)), set()
                bits = np.zeros(-(-words // 8), np.uint8)
                for block in blocks if blocks is not None else []:
                    bits |= np.frombuffer(block["hits"], np.uint8)
                    items.update(block["items"])
                rows.append((words, bits.tobytes(), sorted(items)))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items"])

    return merge(text, marks)


@F.pandas_udf(StructType([StructField("n_hit", LongType()), StructField("items_sha256", StringType())]))
def summary(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    """Number of hit words, and a digest of the comma-joined items."""
    for hits, items in batches:
        yield pd.DataFrame({
            "n_hit": [int(np.bitwise_count(np.frombuffer(h, np.uint8)).sum()) for h in hits],
            "items_sha256": [hashlib.sha256(",".join(x).encode()).hexdigest() for x in items]})


def _without_hits(text: bytes, hits: bytes) -> bytes:
    """``text`` without the stretches from the first to the last word of each run of hit words."""
    plain = np.frombuffer(text.translate(WORD_BYTES), np.uint8) != 32
    starts = np.flatnonzero(plain & ~np.r_[False, plain[:-1]])
    ends = np.flatnonzero(plain & ~np.r_[plain[1:], False]) + 1
    hit = np.unpackbits(np.frombuffer(hits, np.uint8))[:len(starts)].astype(bool)
    first, last = hit & ~np.r_[False, hit[:-1]], hit & ~np.r_[hit[1:], False]
    kept, at = [], 0
    for start, end in zip(starts[first], ends[last]):
        kept.append(text[at:start])
        at = end
    return b"".join([*kept, text[at:]])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, what: str = "documents",
                         text_col: str = "text", **options) -> DataFrame:
    """``docs`` without benchmark passages.

    ``what`` is ``documents`` to drop every document with a hit, or ``spans``
    to cut only the hit words out of its text. Other columns stay as they are.
    """
    if what not in ("documents", "spans"):
        raise ValueError(f"unknown kind of removal {what!r}")
    found = "_benchmark_hits"
    marked = with_hits(docs, benchmark, found, text_col, **options)
    if what == "documents":
        return marked.where(_clean(F.col(found))).select(docs.columns)

    @F.pandas_udf("string")
    def cut(texts: pd.Series, hits: pd.Series) -> pd.Series:
        return pd.Series([t if t is None else (_without_hits(t, h) if any(h) else t).decode("utf-8", "replace")
                          for t, h in zip(texts, hits)], dtype=object)

    return marked.withColumn(text_col, cut(F.col(text_col).cast("binary"), F.col(found)["hits"])).select(docs.columns)
