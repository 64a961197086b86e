"""Joins that stay balanced when one key holds a large share of the rows.

A shuffle join sends every row of a key to one task, so a key holding a
third of all rows puts a third of the work into one task. The joins here
look up rows of such hot keys in a broadcast of the small side's matching
rows, and all other keys in an ordinary shuffle join.

A key is hot when it holds more than ``1 / max_keys`` of all rows. No more
than ``max_keys`` keys can do so, whatever the data and its size, which
bounds the broadcast. The result is exact; no row is dropped or sampled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_HOT_KEYS = 1000


def hot_keys(big: DataFrame, key: str, max_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """Keys that hold more than ``1 / max_keys`` of the rows of ``big``."""
    total = big.agg(F.count(F.lit(1))).scalar()
    return (big.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_rows"))
            .where(F.col("_rows") * max_keys > total).select(key))


def hot_aware_join(big: DataFrame, small: DataFrame, key: str, hot: DataFrame,
                   how: str = "inner") -> DataFrame:
    """``big`` joined with ``small`` on ``key``, with the keys of ``hot`` looked up
    in a broadcast.

    ``small`` must have at most one row per key for the bounded broadcast;
    ``hot`` comes from ``hot_keys``. Rows of ``big`` with a null key match
    nothing and never enter the shuffle of an inner join.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unsupported join type {how!r}")
    hot_list = F.broadcast(hot.select(key))
    cold = big.join(hot_list, key, "left_anti")
    joined = (cold.where(F.col(key).isNotNull()).join(small, key, how)
              .unionByName(big.join(hot_list, key, "left_semi")
                           .join(F.broadcast(small.join(hot_list, key, "left_semi")), key, how)))
    if how == "inner":
        return joined
    return joined.unionByName(big.where(F.col(key).isNull()), allowMissingColumns=True)


def join_totals(big: DataFrame, totals: DataFrame, key: str, rows: str, total: int,
                max_keys: int = DEFAULT_MAX_HOT_KEYS) -> DataFrame:
    """``big`` joined with its own per-key ``totals``, whose ``rows`` column counts
    each key's rows of ``big``; ``total`` is the number of rows of ``big``.

    The counts are at hand, so hot keys cost no further pass.
    """
    hot = F.col(rows) * max_keys > F.lit(total)
    few = F.broadcast(totals.where(hot))
    cold = big.join(F.broadcast(totals.where(hot).select(key)), key, "left_anti")
    return cold.join(totals.where(~hot), key).unionByName(big.join(few, key))
