"""Deep-dive analytics: co-occurrence, seniority, work mode, the daily pool.

Two patterns keep these linear in the number of postings:

* Co-occurrence never self-joins the bridge. Each posting is reduced to the
  sorted set of top labels it names; postings are then counted per set (at
  most 2^k sets for k top labels), and only those few set rows are expanded
  into label pairs.
* The daily pool is an event sweep: +1 on the day a posting starts and -1
  the day after it was last seen, summed per day and accumulated over a
  calendar spine. The spine has one row per day, never one per posting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.functions.text import title_tier, work_mode
from jobscope.operators.selection import real_tech


def _top_labels(counts: DataFrame, key: str, value: str, k: int) -> DataFrame:
    return counts.orderBy(F.col(value).desc(), F.col(key).asc()).limit(k)


def tech_cooccurrence(tech_sel: DataFrame, k: int = 10) -> DataFrame:
    """``100 * joint(a, b) / postings(a)`` for the ``k`` most named real labels.

    Repeated bridge rows count once. The diagonal is 100, pairs never seen
    together are absent, and the result is empty with fewer than two labels.
    """
    pairs = (real_tech(tech_sel).where(F.col("tech_name").isNotNull())
             .select("job_id", "tech_name").distinct())
    top = _top_labels(pairs.groupBy("tech_name").agg(F.count(F.lit(1)).alias("postings")),
                      "tech_name", "postings", k).select("tech_name")
    n_top = top.agg(F.count(F.lit(1))).scalar()
    # The top list has at most k rows, so broadcasting it is bounded by k.
    per_job = (pairs.join(F.broadcast(top), "tech_name")
               .groupBy("job_id").agg(F.array_sort(F.collect_set("tech_name")).alias("techs")))
    per_set = per_job.groupBy("techs").agg(F.count(F.lit(1)).alias("n"))
    expanded = (per_set.select(F.explode("techs").alias("tech_a"), "techs", "n")
                .select("tech_a", F.explode("techs").alias("tech_b"), "n"))
    joint = expanded.groupBy("tech_a", "tech_b").agg(F.sum("n").alias("joint"))
    own = joint.where(F.col("tech_a") == F.col("tech_b")).select(
        "tech_a", F.col("joint").alias("own"))
    return (joint.join(own, "tech_a")
            .where(F.lit(n_top) >= 2)
            .select("tech_a", "tech_b", F.col("joint").cast("bigint"),
                    (F.col("joint") * 100.0 / F.col("own")).alias("pct")))


def seniority_penetration(selected: DataFrame, tech_sel: DataFrame, k: int = 5) -> DataFrame:
    """Share of postings per title tier naming each of the top ``k`` real labels."""
    tiers = selected.select("job_id", title_tier(F.col("job_title")).alias("tier"))
    tier_totals = tiers.groupBy("tier").agg(F.count(F.lit(1)).alias("tier_postings"))
    real = real_tech(tech_sel).where(F.col("tech_name").isNotNull())
    top = _top_labels(real.groupBy("tech_name").agg(F.count(F.lit(1)).alias("rows")),
                      "tech_name", "rows", k).select("tech_name")
    mentions = (real.join(F.broadcast(top), "tech_name").join(tiers, "job_id")
                .groupBy("tier", "tech_name").agg(F.count(F.lit(1)).alias("mentions")))
    return (mentions.join(tier_totals, "tier")
            .select("tier", "tech_name", "mentions",
                    (F.col("mentions") * 100.0 / F.col("tier_postings")).alias("pct")))


def workplace_share(selected: DataFrame, k: int = 8) -> DataFrame:
    """Remote, hybrid and on-site split of postings in the ``k`` top cities."""
    located = selected.where(F.col("location").isNotNull()).select(
        "location", work_mode(F.col("job_title")).alias("mode"))
    top = _top_labels(located.groupBy("location").agg(F.count(F.lit(1)).alias("n")),
                      "location", "n", k)
    counts = (located.join(F.broadcast(top.select("location")), "location")
              .groupBy("location", "mode").agg(F.count(F.lit(1)).alias("postings")))
    return (counts.join(F.broadcast(top), "location")
            .select("location", "mode", "postings",
                    (F.col("postings") * 100.0 / F.col("n")).alias("share_pct")))


def daily_active_pool(selected: DataFrame, all_jobs: DataFrame) -> DataFrame:
    """Postings online on each day from the first crawl day to the latest start.

    A posting counts on day ``d`` when ``max(start_date, first_day) <= d <=
    last_seen``. No rows when the latest start is before the first crawl day.
    """
    first_day = all_jobs.agg(F.min("first_seen")).scalar()
    last_day = selected.agg(F.max("start_date")).scalar()
    start = F.greatest(F.col("start_date"), first_day)
    spans = (selected.where(F.col("start_date").isNotNull() & F.col("last_seen").isNotNull())
             .select(start.alias("s"), F.col("last_seen").alias("l"))
             .where(F.col("s") <= F.col("l")))
    events = (spans.select(F.col("s").alias("day"), F.lit(1).alias("delta"))
              .unionByName(spans.select(F.date_add("l", 1).alias("day"), F.lit(-1).alias("delta")))
              .groupBy("day").agg(F.sum("delta").alias("delta")))
    spine = selected.sparkSession.range(1).select(F.explode(
        F.when(first_day <= last_day, F.sequence(first_day, last_day))
         .otherwise(F.array().cast("array<date>"))).alias("day"))
    # One row per calendar day: the running sum is over the spine, not postings.
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (spine.join(events, "day", "left")
            .select("day", F.sum(F.coalesce(F.col("delta"), F.lit(0))).over(running)
                    .cast("bigint").alias("active")))


def daily_net_change(pool: DataFrame) -> DataFrame:
    """Day-over-day change of the active pool; the first day is the baseline only."""
    w = Window.orderBy("day")
    return (pool.select("day", "active", (F.col("active") - F.lag("active").over(w)).alias("net_change"))
            .where(F.col("net_change").isNotNull()))
