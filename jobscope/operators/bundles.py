"""Sets of technologies that employers often ask for together."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.selection import real_tech

BUNDLE_SCHEMA = "bundle string, size int, postings bigint, support double, lift double"


def skill_bundles(fact: DataFrame, tech: DataFrame, min_share: float = 0.01, min_postings: int = 10) -> DataFrame:
    """Every set of two or more technologies that enough postings name together.

    Enough is ``min_share`` of all postings of ``fact``, and ``min_postings``
    at least. ``support`` is the bundle's share of all postings, and ``lift``
    says how much larger it is than if its technologies were independent.

    The sets are found by parallel FP-growth. Only the frequent single labels
    reach Spark's driver; a posting names a few of them, so there are at most
    a few per ``min_share``.
    """
    named = (real_tech(tech).where(F.col("tech_name").isNotNull())
             .join(fact.select("job_id"), "job_id", "left_semi")
             .groupBy("job_id").agg(F.collect_set("tech_name").alias("items")))
    total, rows = fact.count(), named.count()
    least = max(min_postings, ceil(round(total * min_share, 6)))
    if rows < least:
        return fact.sparkSession.createDataFrame([], BUNDLE_SCHEMA)
    # Half a posting less, as the model rounds the share up to whole postings again.
    found = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / rows).fit(named).freqItemsets
    shares = {r["items"][0]: r["freq"] / total for r in found.where(F.size("items") == 1).collect()}
    if not shares:
        return fact.sparkSession.createDataFrame([], BUNDLE_SCHEMA)
    share = F.create_map(*[F.lit(x) for pair in shares.items() for x in pair])
    items = F.array_sort("items")
    expected = F.aggregate(items, F.lit(1.0), lambda product, item: product * share[item])
    return found.where(F.size("items") > 1).select(
        F.array_join(items, " + ").alias("bundle"), F.size("items").alias("size"), F.col("freq").alias("postings"),
        (F.col("freq") / total).alias("support"), (F.col("freq") / total / expected).alias("lift"))
