"""Market overview metrics over a selection.

Every metric is a grouped aggregation whose partial (map-side) phase shrinks
posting rows to one row per key before the shuffle, so a skewed key such as
one staffing firm with a tenth of all postings costs nothing extra. Top-k
outputs become ``TakeOrderedAndProject`` and never sort the full input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.functions.dates import weekday_order
from jobscope.operators.selection import real_tech, top_counts


def overview_kpis(selected: DataFrame, tech_sel: DataFrame) -> DataFrame:
    """One row: posting count, most mentioned real technology, mean days online.

    ``top_tech`` ties go to the smallest name; it is 'N/A' when the selection
    names no real technology. The mean is floored to whole days and NULL for an
    empty selection.
    """
    top = (real_tech(tech_sel).where(F.col("tech_name").isNotNull())
           .groupBy("tech_name").count()
           .orderBy(F.col("count").desc(), F.col("tech_name").asc())
           .limit(1).select("tech_name").scalar())
    return selected.agg(
        F.count(F.lit(1)).alias("total_postings"),
        F.coalesce(top, F.lit("N/A")).alias("top_tech"),
        F.floor(F.avg("days_online")).cast("bigint").alias("avg_days_online"),
    )


def weekday_average(selected: DataFrame, all_jobs: DataFrame) -> DataFrame:
    """Mean postings per start date for each weekday, Monday to Sunday.

    Postings first seen on the first crawl day (the minimum ``first_seen`` of
    all postings) are left out, since that day holds the backlog. Weekdays
    with no dates give NULL.
    """
    first_day = all_jobs.agg(F.min("first_seen")).scalar()
    per_day = (selected
               .where(F.col("start_date").isNotNull()
                      & ~F.coalesce(F.col("first_seen") == first_day, F.lit(False)))
               .groupBy("start_date").agg(F.count(F.lit(1)).alias("n")))
    per_weekday = (per_day.groupBy(weekday_order(F.col("start_date")).alias("day_order"))
                   .agg(F.avg("n").alias("avg_postings")))
    spine = selected.sparkSession.createDataFrame(
        [(name, i + 1) for i, name in enumerate(vocab.WEEKDAYS)], "weekday string, day_order int")
    return (spine.join(per_weekday, "day_order", "left")
                 .select("weekday", "day_order", "avg_postings").orderBy("day_order"))


def lifespan_histogram(selected: DataFrame, buckets=vocab.LIFESPAN_BUCKETS) -> DataFrame:
    """Postings per days-online bucket; all buckets present, empty ones 0."""
    bucket = None
    for label, _, lo, hi in buckets:
        cond = F.col("days_online").between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    counts = (selected.select(bucket.alias("bucket")).where(F.col("bucket").isNotNull())
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("postings")))
    spine = selected.sparkSession.createDataFrame(
        [(label, order) for label, order, _, _ in buckets], "bucket string, bucket_order int")
    return (spine.join(counts, "bucket", "left")
                 .select("bucket", "bucket_order",
                         F.coalesce(F.col("postings"), F.lit(0)).cast("bigint").alias("postings"))
                 .orderBy("bucket_order"))


def tech_mentions(tech_sel: DataFrame) -> DataFrame:
    """Bridge rows per technology label, flagged when it is a fallback label."""
    return (tech_sel.where(F.col("tech_name").isNotNull()).groupBy("tech_name")
            .agg(F.count(F.lit(1)).alias("mentions"))
            .withColumn("is_fallback", F.col("tech_name").isin(*vocab.FALLBACK_LABELS)))


def tech_penetration(selected: DataFrame, tech_sel: DataFrame, k: int = 15) -> DataFrame:
    """Share of selected postings naming each top tool, concept or BI tool.

    Groups: ``concept`` (fixed list), ``bi`` (fixed list, all kept) and
    ``tool`` (every other real label, BI tools included). Each group keeps its
    top ``k`` labels by mentions, then name. ``pct`` is over all selected
    postings, untagged ones included, and NULL for an empty selection.
    """
    n = selected.agg(F.count(F.lit(1))).scalar()
    mentions = (real_tech(tech_sel).where(F.col("tech_name").isNotNull())
                .groupBy("tech_name").agg(F.count(F.lit(1)).alias("mentions")))
    concept = F.col("tech_name").isin(*vocab.CONCEPT_TECHS)
    bi = F.col("tech_name").isin(*vocab.BI_TECHS)
    grouped = (mentions.where(concept).withColumn("group_name", F.lit("concept"))
               .unionByName(mentions.where(~concept).withColumn("group_name", F.lit("tool")))
               .unionByName(mentions.where(bi).withColumn("group_name", F.lit("bi"))))
    rank = F.row_number().over(Window.partitionBy("group_name")
                               .orderBy(F.col("mentions").desc(), F.col("tech_name").asc()))
    return (grouped.withColumn("rank", rank)
            .where((F.col("group_name") == "bi") | (F.col("rank") <= k))
            .select("group_name", "tech_name", "mentions",
                    F.try_divide(F.col("mentions") * 100.0, n).alias("pct")))


def cloud_share(tech_sel: DataFrame, clouds=tuple(vocab.CLOUD_TECHS)) -> DataFrame:
    """Mentions of each cloud and its share of all cloud mentions."""
    counts = (tech_sel.where(F.col("tech_name").isin(*clouds)).groupBy("tech_name")
              .agg(F.count(F.lit(1)).alias("mentions")))
    total = counts.agg(F.sum("mentions")).scalar()
    return counts.select("tech_name", "mentions", (F.col("mentions") * 100.0 / total).alias("share_pct"))


def top_employers(selected: DataFrame, k: int = 10) -> DataFrame:
    return top_counts(selected, "company", k, "postings")


def top_cities(selected: DataFrame, k: int = 10) -> DataFrame:
    return top_counts(selected, "location", k, "postings")


def language_requirements(req_sel: DataFrame) -> DataFrame:
    """Requirement rows per name where the category mentions a language."""
    return (req_sel.where(F.upper(F.col("requirement_category")).contains("LANG"))
            .groupBy("requirement_name").agg(F.count(F.lit(1)).alias("postings")))


def education_requirements(req_sel: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most requested education, degree or qualification requirements."""
    edu = req_sel.where(F.upper(F.col("requirement_category"))
                        .isin("EDUCATION", "DEGREE", "QUALIFICATION"))
    return top_counts(edu, "requirement_name", k, "postings")


def company_posting_lifecycle(selected: DataFrame, all_jobs: DataFrame) -> DataFrame:
    """Per employer: postings, postings open at the latest run, time online."""
    latest = all_jobs.agg(F.max("last_seen")).scalar()
    return (selected.where(F.col("company").isNotNull()).groupBy("company").agg(
        F.count(F.lit(1)).alias("postings"),
        F.count_if(F.col("last_seen") == latest).alias("active"),
        F.avg("days_online").alias("avg_days_online"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    ))


def requirement_share_by_role(jobs: DataFrame, req: DataFrame) -> DataFrame:
    """Share of each role's postings that ask for each requirement."""
    per_role = jobs.groupBy("job_role").agg(F.count(F.lit(1)).alias("role_postings"))
    pairs = req.select("job_id", "requirement_name").distinct()
    counted = (pairs.join(jobs.select("job_id", "job_role"), "job_id")
               .groupBy("job_role", "requirement_name")
               .agg(F.count_distinct("job_id").alias("postings")))
    return (counted.join(per_role, "job_role", "left")
            .select("job_role", "requirement_name", "postings",
                    (F.col("postings") * 100.0 / F.col("role_postings")).alias("pct")))


def approx_lifespan_quantiles(selected: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles and 90th percentile of days online per role.

    ``percentile_approx`` keeps a bounded quantile summary per role, merged
    across partitions, so a large role never gathers its rows in one place.
    Rank error is at most ``n / accuracy``; every value is an observed one.
    """
    q = F.percentile_approx("days_online", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (selected.groupBy("job_role").agg(q.alias("q"))
            .select("job_role", *[F.col("q")[i].cast("int").alias(name)
                                  for i, name in enumerate(["p25", "p50", "p75", "p90"])]))


def weekly_tech_demand(jobs_with_start: DataFrame, tech: DataFrame) -> DataFrame:
    """Per week of start and technology: postings naming it and their share.

    Weeks start on Monday. The share is over all postings starting that week,
    untagged ones included.
    """
    starts = (jobs_with_start.where(F.col("start_date").isNotNull())
              .select("job_id", F.date_trunc("week", F.col("start_date")).cast("date").alias("week_start")))
    per_week = starts.groupBy("week_start").agg(F.count_distinct("job_id").alias("week_postings"))
    tagged = (real_tech(tech).where(F.col("tech_name").isNotNull()).select("job_id", "tech_name")
              .join(starts, "job_id")
              .groupBy("week_start", "tech_name").agg(F.count_distinct("job_id").alias("postings")))
    return (tagged.join(per_week, "week_start")
            .select("week_start", "tech_name", "postings",
                    (F.col("postings") * 100.0 / F.col("week_postings")).alias("share_pct")))


def approx_distinct_links_per_day(snapshots: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct links and companies per daily run (HyperLogLog++).

    Each task keeps one fixed-size sketch per run, so the shuffle carries
    sketches rather than (run, link) pairs. A relative standard deviation of
    2% puts a 5% error at 2.5 standard deviations and 10% at 5.
    """
    return snapshots.groupBy("snapshot_ts").agg(
        F.approx_count_distinct("link", rsd).alias("links"),
        F.approx_count_distinct("company", rsd).alias("companies"),
    )


def skill_demand_by_city(selected: DataFrame, tech_sel: DataFrame, cities: int = 10, techs: int = 10) -> DataFrame:
    """Share of each top city's postings that name each top real technology.

    Cities are the ``cities`` locations with most postings and technologies
    the ``techs`` labels with most postings (ties by name). Both top lists
    have at most k rows, so broadcasting them is bounded.
    """
    located = selected.where(F.col("location").isNotNull()).select("job_id", "location")
    top_cities = (located.groupBy("location").agg(F.count(F.lit(1)).alias("city_postings"))
                  .orderBy(F.col("city_postings").desc(), F.col("location").asc()).limit(cities))
    pairs = real_tech(tech_sel).where(F.col("tech_name").isNotNull()).select("job_id", "tech_name").distinct()
    top_techs = (pairs.groupBy("tech_name").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), F.col("tech_name").asc()).limit(techs).select("tech_name"))
    counts = (pairs.join(F.broadcast(top_techs), "tech_name")
              .join(located.join(F.broadcast(top_cities.select("location")), "location"), "job_id")
              .groupBy("location", "tech_name").agg(F.count(F.lit(1)).alias("postings")))
    return (counts.join(F.broadcast(top_cities), "location")
            .select("location", "tech_name", "postings",
                    (F.col("postings") * 100.0 / F.col("city_postings")).alias("pct")))


def posting_survival(jobs: DataFrame) -> DataFrame:
    """Share of each role's postings still online after a number of days (Kaplan-Meier estimate).

    ``jobs`` has ``days_online``. Postings seen in the latest run are open:
    they count as long as they have lasted, but not as ended.
    """
    latest = jobs.agg(F.max("last_seen")).scalar()
    days = (jobs.where(F.col("last_seen").isNotNull()).groupBy("job_role", F.col("days_online").cast("int").alias("day"))
            .agg(F.count(F.lit(1)).alias("postings"), F.count_if(F.col("last_seen") < latest).alias("ended")))
    longer = Window.partitionBy("job_role").orderBy(F.desc("day"))
    so_far = Window.partitionBy("job_role").orderBy("day")
    counted = days.withColumn("at_risk", F.sum("postings").over(longer)).where(F.col("ended") > 0)
    # A day on which all remaining postings end leaves none, then and afterwards.
    left = 1 - F.col("ended") / F.col("at_risk")
    product = F.exp(F.sum(F.when(left > 0, F.log(left)).otherwise(F.lit(0.0))).over(so_far))
    return counted.select("job_role", "day", "at_risk", "ended",
                          F.when(F.min(left).over(so_far) <= 0, F.lit(0.0)).otherwise(product).alias("survival"))


def market_cube(selected: DataFrame, tech_sel: DataFrame, latest) -> DataFrame:
    """Headline numbers for every combination of role, city and level, where NULL stands for all values together.

    ``latest`` is the day of the latest run. Postings are first counted per
    cell of all three, per company and per technology, so that the eight-fold
    cube is built from counts and not from postings.
    """
    cell = ["job_role", "location", "experience_level"]
    all_of = F.struct(F.grouping_id().alias("all"), *cell).alias("cell")

    counts = (selected.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("last_seen") == latest).alias("open"),
                                          F.sum("days_online").alias("days"))
              .cube(*cell).agg(all_of, F.sum("n").alias("postings"), F.sum("open").alias("active"), F.sum("days").alias("days")))
    companies = (selected.select(*cell, "company").distinct().cube(*cell)
                 .agg(all_of, F.count_distinct("company").alias("companies")).select("cell", "companies"))
    named = (real_tech(tech_sel).where(F.col("tech_name").isNotNull()).join(selected.select("job_id", *cell), "job_id")
             .groupBy(*cell, "tech_name").agg(F.count(F.lit(1)).alias("n")))
    # The technology is part of the grouping in every cell of the cube.
    combined = [[c for i, c in enumerate(cell) if not mask >> i & 1] for mask in range(8)]
    top = (named.groupingSets([[*some, "tech_name"] for some in combined], *cell, "tech_name")
           .agg(F.struct((F.grouping("job_role") * 4 + F.grouping("location") * 2 + F.grouping("experience_level"))
                         .cast("bigint").alias("all"), *cell).alias("cell"), F.sum("n").alias("n"))
           .groupBy("cell").agg(F.min(F.struct((-F.col("n")).alias("n"), "tech_name"))["tech_name"].alias("top_tech")))
    return (counts.select("cell", "postings", "active", "days").join(companies, "cell").join(top, "cell", "left")
            .select("cell.job_role", "cell.location", "cell.experience_level", "postings", "active", "companies",
                    F.coalesce("top_tech", F.lit("N/A")).alias("top_tech"),
                    F.floor(F.col("days") / F.col("postings")).cast("bigint").alias("avg_days_online")))
