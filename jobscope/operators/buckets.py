"""Links between similar items that share a bucket, without listing all pairs.

Items that may be alike meet in buckets (cells of a grid, bands of a
signature). Within a bucket every item is compared, but only the links of a
spanning forest leave the task: an item that is already tied to the group is
not compared again. Components over these links equal the components over
all similar pairs.

A bucket with more than ``block`` items is dealt out: its items get a block
number, and every two blocks meet in a group of their own. So no task holds
more than two blocks of a bucket, however many items share it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.session import stored

LINK_SCHEMA = "a bigint, b bigint"
#: Runs of up to this many items are compared together, across buckets.
SHORT_RUN = 12


def _forest(items: np.ndarray, left: np.ndarray, alike: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of a spanning forest over the similar items of one run, whose row numbers are ``left``."""
    frontier = []
    while len(left):
        if not frontier:
            frontier, left = [left[0]], left[1:]
        one = frontier.pop()
        tied = alike(left, one)
        found = left[tied]
        if len(found):
            yield np.full(len(found), items[one]), items[found]
            frontier.extend(found)
            left = left[~tied]


def _run_links(keys: np.ndarray, items: np.ndarray, alike: Callable) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within the runs of equal ``keys`` (rows sorted by key)."""
    starts = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]).any(axis=1)])
    lengths = np.diff(np.r_[starts, len(keys)])
    run_length = np.repeat(lengths, lengths)
    run_start = np.repeat(starts, lengths)
    at = np.flatnonzero((run_length > 1) & (run_length <= SHORT_RUN))
    for step in range(1, SHORT_RUN):
        at = at[at + step < run_start[at] + run_length[at]]
        if not len(at):
            break
        tied = at[alike(at, at + step)]
        yield items[tied], items[tied + step]
    for start, length in zip(starts, lengths):
        if length > SHORT_RUN:
            yield from _forest(items, np.arange(start, start + length), alike)


def _lists(column: pa.ListArray) -> np.ndarray:
    """The lists of a column as an array of arrays."""
    ends, values = column.offsets.to_numpy(), column.values.to_numpy()
    out = np.empty(len(column), object)
    for i in range(len(column)):
        out[i] = values[ends[i]:ends[i + 1]]
    return out


def bucket_links(rows: DataFrame, near: Callable[[np.ndarray, np.ndarray], np.ndarray],
                 block: int = 4096, crowded: DataFrame | None = None,
                 exact: Callable[[np.ndarray, np.ndarray], bool] | None = None) -> DataFrame:
    """Links ``(a, b)`` that connect similar items of a bucket.

    ``rows`` has ``bucket`` and ``item`` (bigint) and may have ``data`` (an
    array of one length); an item occurs once in a bucket. ``near`` compares
    rows of the data, or of the items if there is no data, with one such row
    or with as many rows, and returns a boolean for each. ``crowded`` gives
    ``(bucket, n)`` for every bucket of more than ``block`` items, where ``n``
    may be too high but not too low; by default it is counted. With ``exact``
    the rows also have ``members`` (an array of any length), and of the pairs
    that are ``near`` only those count whose members ``exact`` accepts.
    """
    if crowded is None:
        crowded = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block)
    # Stored first: usually few buckets are crowded, and the rows need no shuffle to find them.
    parts = stored(crowded.select("bucket", F.ceil(F.col("n") / block).cast("int").alias("parts")), "crowded-buckets")
    own = F.pmod(F.xxhash64("item"), F.col("parts")).cast("int")
    meets = F.when(F.col("parts").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                    lambda other: F.least(own, other) * F.col("parts") + F.greatest(own, other)))
    has_data = "data" in rows.columns
    carried = [c for c in ("data", "members") if c in rows.columns]
    dealt = (rows.join(parts, "bucket", "left")
             .select("bucket", F.explode(meets).alias("part"), "item", *carried)
             .repartition("bucket", "part").sortWithinPartitions("bucket", "part"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, items, data = np.empty((0, 2), np.int64), np.empty(0, np.int64), None
        members = np.empty(0, object)
        for batch in batches:
            if not batch.num_rows:
                continue
            new_items = batch.column("item").to_numpy()
            new = (batch.column("data").flatten().to_numpy().reshape(batch.num_rows, -1)
                   if has_data else new_items)
            keys = np.concatenate([keys, np.stack([batch.column("bucket").to_numpy(),
                                                   batch.column("part").to_numpy().astype(np.int64)], axis=1)])
            items = np.concatenate([items, new_items])
            data = new if data is None else np.concatenate([data, new])
            if exact:
                members = np.concatenate([members, _lists(batch.column("members"))])
            # The last run may go on in the next batch.
            done = len(keys) - int(np.argmax((keys[::-1] != keys[-1]).any(axis=1))) if (
                keys[0] != keys[-1]).any() else 0
            if done:
                yield from out(keys[:done], items[:done], data[:done], members[:done])
                keys, items, data, members = keys[done:], items[done:], data[done:], members[done:]
        if len(keys):
            yield from out(keys, items, data, members)

    def out(keys, items, data, members) -> Iterator[pa.RecordBatch]:
        def alike(some, others):
            tied = near(data[some], data[others])
            if exact:
                pairs = zip(members[some[tied]], members[np.broadcast_to(others, some.shape)[tied]])
                tied[tied] = [exact(one, other) for one, other in pairs]
            return tied

        found = list(_run_links(keys, items, alike))
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(side), pa.int64()) for side in zip(*found)], names=["a", "b"])

    return dealt.mapInArrow(links, LINK_SCHEMA)
