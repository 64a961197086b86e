"""Relisted postings: pool links that are the same job under another link.

Two links are connected when they share a real chiffre code or a real
external URL; groups are the connected components of that relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.operators.components import connected_components, with_group_sizes


def relisting_components(pool: DataFrame) -> DataFrame:
    """One row per link: ``group_id`` (smallest link of its group) and ``group_size``."""
    links = pool.select(F.col("link").alias("node")).where(F.col("node").isNotNull()).distinct()
    by_code = pool.where(F.col("chiffrenummer").isNotNull() & (F.col("chiffrenummer") != vocab.NOT_SPECIFIED)) \
        .select(F.col("link").alias("node"), F.concat(F.lit("code:"), F.col("chiffrenummer")).alias("key"))
    by_url = pool.where(F.col("external_url").isNotNull() & (F.col("external_url") != vocab.NO_EXTERNAL_URL)) \
        .select(F.col("link").alias("node"), F.concat(F.lit("url:"), F.col("external_url")).alias("key"))
    labels = connected_components(links, by_code.unionByName(by_url))
    named = labels.select(F.col("node").alias("link"), F.col("component").alias("group_id"))
    return with_group_sizes(named, "link", "group_id")
