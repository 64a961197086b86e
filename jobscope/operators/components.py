"""Connected components by repeated star contraction.

Every round hangs the larger neighbours of each node under its smallest
neighbour, first for all neighbours and then for the smaller ones only
(the large-star and small-star steps of Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014). Each component ends as a star
around its smallest node. The number of rounds grows with the logarithm of
the longest chain, and no pair of nodes is emitted beyond the given links.

Each round is written to the session's shared folder, which cuts the
lineage and lets a lost executor resume from the last round. A node with a
third of all links is joined through a bounded broadcast (see
``jobscope.operators.skew``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.skew import join_totals
from jobscope.session import stored


def _smallest(links: DataFrame, total: int) -> DataFrame:
    """``(a, b, low)``: each link with the smallest ``b`` of its ``a``."""
    lows = links.groupBy("a").agg(F.min("b").alias("low"), F.count(F.lit(1)).alias("n"))
    return join_totals(links, lows, "a", "n", total).select("a", "b", "low")


def _state(links: DataFrame) -> tuple:
    """Number of links and a hash of the whole set, to tell when a round changed nothing."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
    return row[0], row[1]


def pair_components(pairs: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``pairs`` (two columns of one type).

    ``component`` is the smallest node that can be reached. Pairs with a null
    side or with two equal sides link nothing and add no node.
    """
    first, second = (F.col(f"`{c}`") for c in pairs.columns)
    links = (pairs.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
             .where(first.isNotNull() & second.isNotNull() & (F.col("a") != F.col("b")))
             .distinct())
    links = stored(links, "components")
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = stored(_smallest(both, 2 * state[0]).where(F.col("b") > F.col("a"))
                       .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct(), "components")
        low = _smallest(large, large.count())
        links = stored(low.select("a", F.col("low").alias("b"))
                       .unionByName(low.where(F.col("b") != F.col("low"))
                                    .select(F.col("b").alias("a"), F.col("low").alias("b"))).distinct(), "components")
        before, state = state, _state(links)
        if state == before:
            break
    return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``node`` and ``key``, and
    nodes that share a key are linked. Returns ``(node, component)``; a node
    without edges is its own component. A key links its nodes to their
    smallest one, so a key shared by a third of all rows adds one link per
    node.
    """
    edges = stored(edges.where(F.col("node").isNotNull() & F.col("key").isNotNull())
                   .select("node", "key").distinct(), "component-edges")
    lows = edges.groupBy("key").agg(F.min("node").alias("low"), F.count(F.lit(1)).alias("n"))
    pairs = join_totals(edges, lows, "key", "n", edges.count()).select("node", "low")
    return (nodes.where(F.col("node").isNotNull()).select("node").distinct()
            .join(pair_components(pairs), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))


def with_group_sizes(labelled: DataFrame, node: str, group: str) -> DataFrame:
    """Add ``group_size``, the number of nodes sharing the group label."""
    sizes = labelled.groupBy(group).agg(F.count(F.lit(1)).alias("group_size"))
    return labelled.join(sizes, group).select(node, group, "group_size")
