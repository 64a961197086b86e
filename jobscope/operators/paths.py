"""Technologies that employers take up one after another.

Each employer's postings give the day on which it first named a technology.
Paths grow one technology at a time, as in PrefixSpan (Pei et al., 2001): only
employers that have followed a path so far are looked at for its next step,
and only paths that enough employers followed are extended.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.selection import real_tech
from jobscope.session import stored


def career_paths(selected: DataFrame, tech: DataFrame, max_steps: int = 3, min_share: float = 0.01,
                 min_employers: int = 5) -> DataFrame:
    """Orders of two to ``max_steps`` technologies in which enough employers first named them.

    Enough is ``min_share`` of the employers that name any technology, and
    ``min_employers`` at least. Each step is on a later day than the one
    before. ``went_on`` is the share of employers that took the last step
    among those that followed the path up to it, and ``median_days`` is the
    time from the first to the last step. ``selected`` has ``start_date``;
    postings without an employer or a start date don't count.

    An employer has one row per technology, however many postings it has.
    """
    adopted = stored(
        selected.where(F.col("company").isNotNull() & F.col("start_date").isNotNull())
        .select("job_id", "company", "start_date")
        .join(real_tech(tech).where(F.col("tech_name").isNotNull()).select("job_id", "tech_name"), "job_id")
        .groupBy("company", "tech_name").agg(F.min("start_date").alias("day")), "adopted-technologies")
    least = max(min_employers, ceil(round(adopted.select("company").distinct().count() * min_share, 6)))

    followed = adopted.select("company", F.array("tech_name").alias("path"), F.col("day").alias("first"), F.col("day").alias("last"))
    levels, pairs = [_counted(followed, least)], None
    for steps in range(2, max_steps + 1):
        tail = F.element_at("path", -1)
        begun = followed.join(levels[-1].select("path"), "path", "left_semi")
        longer = begun.join(adopted, "company").where(F.col("day") > F.col("last"))
        if pairs is not None:
            # A path can't be more frequent than its last two steps.
            longer = longer.join(pairs, (tail == pairs["before"]) & (F.col("tech_name") == pairs["after"]), "left_semi")
        followed = stored(longer.select("company", F.concat("path", F.array("tech_name")).alias("path"), "first",
                                        F.col("day").alias("last")), "career-paths")
        levels.append(_counted(followed, least))
        if pairs is None:
            pairs = levels[-1].select(F.col("path")[0].alias("before"), F.col("path")[1].alias("after"))
    found = levels[1]
    for level in levels[2:]:
        found = found.unionByName(level)
    begun = levels[0]
    for level in levels[1:-1]:
        begun = begun.unionByName(level)
    return (found.withColumn("begun", F.slice("path", 1, F.size("path") - 1))
            .join(begun.select(F.col("path").alias("begun"), F.col("employers").alias("before")), "begun")
            .select(F.array_join("path", " > ").alias("path"), F.size("path").alias("steps"), "employers",
                    (F.col("employers") / F.col("before")).alias("went_on"), "median_days"))


def _counted(followed: DataFrame, least: int) -> DataFrame:
    """The paths that at least ``least`` employers followed."""
    return stored(followed.groupBy("path").agg(F.count(F.lit(1)).alias("employers"),
                                               F.median(F.datediff("last", "first")).alias("median_days"))
                  .where(F.col("employers") >= least), "frequent-paths")
