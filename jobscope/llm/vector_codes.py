"""Compresses vectors into short codes by product quantisation.

Vectors are cut into equal parts. Each part position has a codebook, and a
part's code is the number of the nearest codebook entry. The codebooks are
learned by Lloyd's algorithm: assign every part to its nearest entry, replace
each entry by the mean of its parts, repeat. Everything is computed in whole
numbers, so the result is exact and doesn't depend on how rows are
distributed.

The nearest entries are found with two trees, one over the parts of a block
of vectors and one over the entries. Both are descended together. Distances
between the boxes around two nodes bound the distances between all they hold:
an entry node that is farther from a part node than another one surely is
gets dropped. Where one entry is left, the whole part node goes to it with
its stored sum and count, and only parts in undecided leaves are compared one
by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored

#: Vectors whose parts share a tree, and parts in a leaf of it.
BLOCK = 1 << 14
LEAF = 32
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Sums of squares of larger scaled components might not fit in 64 bits.
LIMIT = 1 << 22


@dataclass
class Level:
    """The nodes of one level of a tree per part position: boxes, counts and sums of what they hold."""

    low: np.ndarray
    high: np.ndarray
    count: np.ndarray
    total: np.ndarray


def build_tree(points: np.ndarray, leaf: int) -> tuple[list[Level], np.ndarray, np.ndarray]:
    """Tree over ``points`` (positions, points, components), split at the median of the widest component.

    Returns the levels from the root down, the order of the points in the
    leaves, and which places of that order are filled: the last point is
    repeated until all leaves are full, and repetitions count as nothing.
    """
    positions, count, width = points.shape
    depth = max(0, int(np.ceil(np.log2(max(1, count / leaf)))))
    size = -(-count // (1 << depth)) << depth
    order = np.tile(np.minimum(np.arange(size), count - 1), (positions, 1))
    real = np.tile(np.arange(size) < count, (positions, 1))
    nodes, levels = np.take_along_axis(points, order[..., None], axis=1), []
    for level in range(depth + 1):
        nodes = nodes.reshape(positions, 1 << level, -1, width)
        there = real.reshape(positions, 1 << level, -1)
        low, high = nodes.min(axis=2), nodes.max(axis=2)
        levels.append(Level(low, high, there.sum(axis=2), np.einsum("pnkw,pnk->pnw", nodes, there)))
        if level < depth:
            widest = (high - low).argmax(axis=2)[:, :, None, None]
            # Sorting values that carry their place in the lower bits is quicker than sorting places by value.
            bits = nodes.shape[2].bit_length()
            by = np.sort(np.take_along_axis(nodes, widest, axis=3)[..., 0] << bits | np.arange(nodes.shape[2]))
            by &= (1 << bits) - 1
            by += np.arange(1 << level)[:, None] * nodes.shape[2]
            by = by.reshape(positions, size)
            order, real = np.take_along_axis(order, by, axis=1), np.take_along_axis(real, by, axis=1)
            by += np.arange(positions)[:, None] * size
            nodes = nodes.reshape(-1, width)[by]
    return levels, order, real


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length says, one range after the other."""
    return np.repeat(starts - np.r_[0, np.cumsum(lengths)[:-1]], lengths) + np.arange(lengths.sum())


def _add(counts: np.ndarray, sums: np.ndarray, where: tuple, count: np.ndarray | int, total: np.ndarray) -> None:
    """Add counts and sums of points to their entries; a block's sums are exact in doubles."""
    at = np.ravel_multi_index(where, counts.shape)
    weights = np.broadcast_to(count, at.shape)
    counts += np.bincount(at, weights, counts.size).astype(np.int64).reshape(counts.shape)
    for i in range(sums.shape[2]):
        sums[..., i] += np.bincount(at, total[:, i], counts.size).astype(np.int64).reshape(counts.shape)


def nearest_entries(points: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of ``points`` (positions, points, components), and each entry's count and sum of its points.

    ``codebooks`` has the shape (positions, entries, components). Ties go to the lower entry.
    """
    positions, count, width = points.shape
    parts, order, real = build_tree(points, LEAF)
    entries, entry_order, _ = build_tree(codebooks, 1)
    codes = np.zeros(order.shape, np.int64)
    counts, sums = np.zeros(codebooks.shape[:2], np.int64), np.zeros(codebooks.shape, np.int64)
    position = np.arange(positions)
    part = entry = np.zeros(positions, np.int64)
    for level in range(max(len(parts), len(entries))):
        at, to = min(level, len(parts) - 1), min(level, len(entries) - 1)
        if level:
            # Go down a level in both trees, where there is one; pairs of one part node stay together.
            split_part, split_entry = at == level, to == level
            lengths = np.diff(np.r_[np.flatnonzero(first), len(part)])
            if split_part:
                again = _ranges(np.repeat(np.flatnonzero(first), 2), np.repeat(lengths, 2))
                side = np.repeat(np.tile([0, 1], len(lengths)), np.repeat(lengths, 2))
                position, part, entry = position[again], 2 * part[again] + side, entry[again]
            if split_entry:
                position, part = np.repeat(position, 2), np.repeat(part, 2)
                entry = np.repeat(2 * entry, 2) + np.tile([0, 1], len(entry))
        own, other = parts[at], entries[to]
        low, high = own.low[position, part], own.high[position, part]
        entry_low, entry_high = other.low[position, entry], other.high[position, entry]
        gap = np.maximum(np.maximum(entry_low - high, low - entry_high), 0)
        reach = np.maximum(entry_high - low, high - entry_low)
        least, most = np.einsum("ij,ij->i", gap, gap), np.einsum("ij,ij->i", reach, reach)
        node = (position << 40) | part
        first = np.r_[True, node[1:] != node[:-1]]
        group = np.cumsum(first) - 1
        near = least <= np.minimum.reduceat(most, np.flatnonzero(first))[group]
        alone = np.bincount(group[near], minlength=group[-1] + 1)[group] == 1
        if to == len(entries) - 1:
            # One entry is left: the whole node goes to it.
            p, n, code = (x[near & alone] for x in (position, part, entry))
            code = entry_order[p, code]
            _add(counts, sums, (p, code), own.count[p, n], own.total[p, n])
            size = order.shape[1] >> at
            codes.reshape(positions, -1, size)[p, n] = code[:, None]
            near &= ~alone
        position, part, entry, node = (x[near] for x in (position, part, entry, node))
        first = np.r_[True, node[1:] != node[:-1]][:len(node)]
        if not len(part):
            break
    if len(part):
        # Undecided leaves: compare each point with the entries that are left. The code in the
        # lower bits lets the lower entry win a tie.
        code = entry_order[position, entry]
        size = order.shape[1] >> (len(parts) - 1)
        leaves = np.take_along_axis(points, order[..., None], axis=1).reshape(positions, -1, size, width)
        apart = np.zeros((len(part), size), np.int64)
        for i in range(width):
            apart += (leaves[..., i][position, part] - codebooks[position, code, i][:, None]) ** 2
        starts = np.flatnonzero(first)
        chosen = np.minimum.reduceat(apart << 8 | code[:, None], starts) & 255
        p, n = position[starts], part[starts]
        codes.reshape(positions, -1, size)[p, n] = chosen
        there = real.reshape(positions, -1, size)[p, n]
        where = (np.broadcast_to(p[:, None], chosen.shape)[there], chosen[there])
        _add(counts, sums, where, 1, leaves[p, n][there])
    out = np.empty((positions, count), np.int64)
    rows = np.broadcast_to(np.arange(positions)[:, None], order.shape)
    out[rows[real], order[real]] = codes[real]
    return out, counts, sums


def _blocks(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Record batches of up to ``BLOCK`` vectors with their scaled parts (positions, vectors, components)."""
    def block(some: list[pa.RecordBatch]) -> tuple[pa.RecordBatch, np.ndarray]:
        table = pa.Table.from_batches(some).combine_chunks().to_batches()[0]
        scaled = np.floor(table.column("vector").flatten().to_numpy().astype(np.float64) * SCALE)
        if np.abs(scaled).max() > LIMIT:
            raise ValueError(f"vector components beyond {LIMIT // SCALE} can't be compressed exactly")
        return table, np.ascontiguousarray(
            scaled.astype(np.int64).reshape(table.num_rows, parts, -1).transpose(1, 0, 2))

    waiting, count = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            some = batch.slice(start, BLOCK)
            if count + some.num_rows > BLOCK:
                yield block(waiting)
                waiting, count = [], 0
            waiting.append(some)
            count += some.num_rows
    if count:
        yield block(waiting)


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, parts: int) -> DataFrame:
    """``(id, vector, rest)`` of rows whose vector is finite throughout; ``rest`` holds the other columns.

    Vectors that can't be cut into ``parts`` are dropped too, and of the rest those
    that differ in length from the one with the smallest id.
    """
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0)
                         & (F.size(vector_col) % parts == 0) & sound)
    width = kept.agg(F.min_by(F.size(vector_col), F.struct(F.col(id_col).isNull(), id_col, F.size(vector_col)))).first()[0]
    rest = F.struct(*[F.col(f"`{c}`") for c in vectors.columns if c not in (id_col, vector_col)], F.lit(0).alias("_none"))
    return (kept.where(F.size(vector_col) == (width or 0))
            .select(F.col(id_col).alias("id"), vector.alias("vector"), rest.alias("rest")))


def fit_codebooks(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> np.ndarray | None:
    """Codebooks (positions, entries, components) of the rows of ``usable_vectors``; None if there are none.

    They start as the parts of the ``entries`` vectors with the smallest ids,
    or of all if there are fewer. Means are rounded down, and an entry without
    parts stays as it is.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()
    if not first:
        return None
    scaled = np.floor(np.array([r.vector for r in first]) * SCALE).astype(np.int64)
    books = scaled.reshape(len(first), parts, -1).transpose(1, 0, 2).copy()
    spark, width = vectors.sparkSession, books.shape[2]
    for _ in range(rounds):
        shared = spark.sparkContext.broadcast(books)

        def tally(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            books = shared.value
            counts, sums = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
            for _, points in _blocks(batches, parts):
                _, some, total = nearest_entries(points, books)
                counts += some
                sums += total
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(at), pa.array(counts.ravel()[at]), *map(pa.array, sums.reshape(-1, width)[at].T)],
                names=["at", "n", *[f"s{i}" for i in range(width)]])

        columns = ["n", *[f"s{i}" for i in range(width)]]
        found = (vectors.select("vector").mapInArrow(tally, ", ".join(f"{c} bigint" for c in ["at", *columns]))
                 .groupBy("at").agg(*[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in columns]))
        # One row per entry at most.
        for at, n, *total in found.collect():
            books[divmod(at, books.shape[1])] = [int(t) // int(n) for t in total]
    return books


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", parts: int = 16,
             entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of all vectors, and the codebooks that decode them.

    The codes come as ``(id, code, error)`` with all other columns of
    ``vectors`` in a struct ``rest``. ``code`` has one byte per part, and ``error`` is the squared distance
    between the scaled vector and what its code stands for. Rows without a
    vector, or with a null or infinite component, are dropped; rows that
    repeat an id are compressed one by one.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte per part, so a codebook has 1 to 256 entries")
    kept = usable_vectors(vectors, id_col, vector_col, parts)
    books = fit_codebooks(kept, parts, entries, rounds)
    spark = vectors.sparkSession
    shared = spark.sparkContext.broadcast(books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, points in _blocks(batches, parts):
            books = shared.value
            codes, _, _ = nearest_entries(points, books)
            apart = points - books[np.arange(len(books))[:, None], codes]
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("rest"),
                 pa.array([c.tobytes() for c in np.ascontiguousarray(codes.T.astype(np.uint8))], pa.binary()),
                 pa.array((apart * apart).sum(axis=(0, 2)))], names=["id", "rest", "code", "error"])

    schema = kept.select("id", "rest", F.lit(b"").alias("code"), F.lit(0).cast("bigint").alias("error")).schema
    return kept.mapInArrow(encode, schema), books


def decode(code: bytes, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for."""
    return (books[np.arange(len(books)), np.frombuffer(code, np.uint8)] / SCALE).ravel()


def with_label_errors(codes: DataFrame, label: Column) -> DataFrame:
    """``codes`` with ``label_error``, the sum of ``error`` over all rows of the same label; nulls go together."""
    codes = stored(codes.withColumn("_label", F.struct(label.alias("label"))), "vector-codes")
    sums = stored(codes.groupBy("_label").agg(F.sum("error").alias("label_error")), "label-errors")
    return codes.join(sums, codes["_label"].eqNullSafe(sums["_label"])).drop("_label")
