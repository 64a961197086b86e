"""Skills that are close to a given one, also without a posting that names both.

A random walk alternates between technologies and postings: from a technology
to any posting that names it, and on to any technology named there. It starts
at one technology, may stop after every step, and so mostly ends near its
start (personalised PageRank with a bounded number of steps). Where it ends is
compared with how often a technology is named at all, so that the most common
ones aren't close to everything.

Postings are counted per set of technologies before sets are expanded into
pairs. All later tables have at most one row per pair of technologies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.operators.selection import real_tech
from jobscope.session import stored


def related_skills(fact: DataFrame, tech: DataFrame, k: int = 10, steps: int = 6, stop: float = 0.5,
                   min_postings: int = 10) -> DataFrame:
    """The ``k`` closest technologies of each one that ``min_postings`` postings name.

    The walk stops after each step with probability ``stop``, and after
    ``steps`` steps at the latest. ``affinity`` is how much likelier it ends at
    ``related_skill`` than a mention drawn from all postings names it; it is
    the same in both directions. ``together`` counts the postings naming both,
    which may be none. Ties go to the name that sorts first.
    """
    named = (real_tech(tech).where(F.col("tech_name").isNotNull())
             .join(fact.select("job_id"), "job_id", "left_semi").select("job_id", "tech_name").distinct())
    skills = stored(named.groupBy(F.col("tech_name").alias("skill")).agg(F.count(F.lit(1)).alias("postings"))
                    .where(F.col("postings") >= min_postings), "skills")
    sets = (named.join(skills.select(F.col("skill").alias("tech_name")), "tech_name")
            .groupBy("job_id").agg(F.array_sort(F.collect_set("tech_name")).alias("named"))
            .groupBy("named").agg(F.count(F.lit(1)).alias("n")))
    pairs = (sets.select(F.explode("named").alias("skill"), "named", "n")
             .select("skill", F.explode("named").alias("other"), "n", (F.col("n") / F.size("named")).alias("weight"))
             .groupBy("skill", "other").agg(F.sum("n").alias("together"), F.sum("weight").alias("weight")))
    moves = stored(pairs.join(skills, "skill")
                   .select("skill", "other", "together", (F.col("weight") / F.col("postings")).alias("share")), "skill-moves")
    one = moves.select("skill", "other", "share")
    ends = one
    for _ in range(steps - 1):
        # One step, after which the walk stops or goes on as the shorter walks do from there.
        on = (one.withColumnRenamed("other", "via").join(ends.toDF("via", "other", "rest"), "via")
              .select("skill", "other", (F.col("share") * F.col("rest") * (1 - stop)).alias("share")))
        ends = stored(one.withColumn("share", F.col("share") * stop).unionByName(on)
                      .groupBy("skill", "other").agg(F.sum("share").alias("share")), "skill-walks")
    mentions = skills.agg(F.sum("postings")).scalar()
    expected = F.col("postings") / mentions
    close = (ends.where(F.col("skill") != F.col("other"))
             .join(skills.withColumnRenamed("skill", "other"), "other")
             .join(moves.select("skill", "other", "together"), ["skill", "other"], "left")
             .select("skill", F.col("other").alias("related_skill"), F.round(F.col("share") / expected, 6).alias("affinity"),
                     F.coalesce("together", F.lit(0)).cast("bigint").alias("together")))
    place = F.row_number().over(Window.partitionBy("skill").orderBy(F.desc("affinity"), "related_skill"))
    return close.withColumn("place", place).where(F.col("place") <= k)
