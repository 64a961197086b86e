"""Near-duplicate documents by SimHash fingerprints of 64 bits.

Two fingerprints are linked when at most ``max_bits`` bits differ. To find
the links without comparing all fingerprints, each fingerprint is embedded
as 32 small numbers: how many bits are set in each segment of two bits.
Every differing bit changes one of these counts by one, so the Manhattan
distance of two embeddings is a lower bound of the number of differing bits.

The embedding is cut into two halves. When at most 4 bits differ, one half
has a distance of at most 2, and then some grid cell lies at most one step
from both. So each fingerprint enters the cells within one step of its own,
for each half, and meets every possible partner. The exact number of
differing bits decides (see ``jobscope.operators.buckets`` for how crowded
cells are dealt out and why no pairs are listed).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.operators.buckets import bucket_links
from jobscope.operators.components import pair_components
from jobscope.operators.skew import hot_aware_join, hot_keys
from jobscope.session import checkpoint_root

SEED = 42
LOW_BITS = np.uint64(0x5555555555555555)
HALF = np.uint64(0xFFFFFFFF)
#: Shingles hashed at a time, which bounds the memory that a very long text takes.
CHUNK = 1 << 17


def fingerprint(text: bytes | None, words: int) -> int:
    """SimHash of the word shingles of a UTF-8 text, as an unsigned number.

    Letters A-Z are lower-cased, words are parted by ASCII white space, and a
    repeated shingle counts each time. A text of fewer words is one shingle.
    Without any word the fingerprint is zero.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    lengths = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    count = max(1, len(parts) - words + 1)
    ends = ends[min(words, len(parts)) - 1:]
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    for i in range(0, count, CHUNK):
        spans = zip(starts[i:i + CHUNK].tolist(), ends[i:i + CHUNK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                 row_key: Column | None = None) -> DataFrame:
    """``(doc_id, fingerprint)`` with the fingerprint as a signed bigint, one row per document.

    With ``row_key``, a bigint expression over ``docs``, the rows also have its value as ``row_key``.
    """
    carried = [] if row_key is None else [row_key.alias("row_key")]

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), words) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.array(values, np.uint64).view(np.int64)), *batch.columns[2:]],
                names=["doc_id", "fingerprint", "row_key"][:batch.num_columns])

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("binary").alias("text"), *carried)
    return rows.mapInArrow(hashed, "doc_id bigint, fingerprint bigint" + ", row_key bigint" * len(carried))


def embed(values: np.ndarray) -> np.ndarray:
    """Set bits per segment of two bits, packed as 32 fields of two bits."""
    return (values & LOW_BITS) + ((values >> np.uint64(1)) & LOW_BITS)


def cells_within(cells: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and cells (16 packed counts of 0 to 2) at most ``steps`` away."""
    rows, found = np.arange(len(cells)), cells
    for _ in range(steps):
        grown = [(rows, found)]
        for shift in np.arange(0, 32, 2, dtype=np.uint64):
            count = (found >> shift) & np.uint64(3)
            up, down = count < 2, count > 0
            grown += [(rows[up], found[up] + (np.uint64(1) << shift)),
                      (rows[down], found[down] - (np.uint64(1) << shift))]
        rows, found = (np.concatenate(side) for side in zip(*grown))
        if steps > 1:
            rows, found = np.unique(np.stack([rows.astype(np.uint64), found]), axis=1)
            rows = rows.astype(np.int64)
    return rows, found


def _grid(prints: DataFrame, steps: int, out: str = "bucket bigint, item bigint") -> DataFrame:
    """Cells of both halves at most ``steps`` from each fingerprint's own cell."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            embedded = embed(values.view(np.uint64))
            for half in (0, 1):
                rows, found = cells_within((embedded >> np.uint64(32 * half)) & HALF, steps)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.astype(np.int64) + (half << 32)), pa.array(values[rows])], names=["bucket", "item"])

    return prints.select("fingerprint").mapInArrow(cells, out)


def _around(cells: DataFrame, steps: int) -> DataFrame:
    """``(bucket, n)``: the rows ``n`` of all given cells at most ``steps`` away, summed."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            rows, found = cells_within(keys.view(np.uint64) & HALF, steps)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.astype(np.int64) + (keys[rows] >> 32 << 32)), pa.array(n[rows])], names=["bucket", "n"])

    return cells.mapInArrow(spread, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))


def fingerprint_links(prints: DataFrame, max_bits: int = 4, block: int = 4096) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints with up to ``max_bits`` differing bits."""
    steps = (max_bits // 2 + 1) // 2
    # A cell holds at most the rows of the cells around it. So only cells near a dense one can be crowded.
    reach = 33 ** steps
    dense = (_grid(prints, 0).groupBy("bucket").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") * reach > block))
    crowded = _around(dense, steps).select("bucket", (F.col("n") + block).alias("n"))

    def near(values, others):
        return np.bitwise_count((values ^ others).view(np.uint64)) <= max_bits

    return bucket_links(_grid(prints, steps), near, block, crowded)


def _groups(lowest: DataFrame, max_bits: int) -> DataFrame:
    """``(fingerprint, low, group)``: distinct fingerprints with the group that links tie them to."""
    return (lowest.join(pair_components(fingerprint_links(lowest, max_bits)),
                        F.col("fingerprint") == F.col("node"), "left")
            .select("fingerprint", "low", F.coalesce("component", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """``(doc_id, fingerprint, component_id)``, one row per document.

    ``component_id`` is the smallest id that can be reached over links,
    the document's own included. Null, empty and blank texts share the
    fingerprint zero. Ids may repeat; a null id never names a component, and
    a component without any id has a null one. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    prints = fingerprints(docs, id_col, text_col, words).checkpoint()
    lowest = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low")).checkpoint()
    groups = _groups(lowest, max_bits)
    named = groups.groupBy("group").agg(F.min("low").alias("component_id"))
    # A group may hold a third of all fingerprints, and a fingerprint a third of all documents.
    labels = (hot_aware_join(groups, named, "group", hot_keys(groups, "group"))
              .select("fingerprint", "component_id").checkpoint())
    return (hot_aware_join(prints, labels, "fingerprint", hot_keys(prints, "fingerprint"))
            .select("doc_id", "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest id.

    Different texts under one id count as different documents; among those
    of one group a hash of the text decides. A document without an id stays
    only if none of its group has one. All columns are kept as they are.
    """
    checkpoint_root(docs.sparkSession)
    # A null adds nothing to a hash, so it is told apart by a flag.
    key = F.xxhash64(F.col(id_col).isNull(), F.col(id_col), F.col(text_col).isNull(), F.col(text_col))
    prints = fingerprints(docs, id_col, text_col, words, key)
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")
    lowest = prints.groupBy("fingerprint").agg(F.min(order).alias("low")).checkpoint()
    row = "_row_key"
    firsts = _groups(lowest, max_bits).groupBy("group").agg(F.min("low").alias("low")).select(F.col("low.row_key").alias(row))
    # Copies that share id and text share the key too.
    return docs.withColumn(row, key).join(firsts, row, "left_semi").dropDuplicates([row]).select(docs.columns)
