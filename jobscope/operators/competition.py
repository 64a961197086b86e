"""Postings that look for the same role in the same city at the same time.

Listing the pairs would take a popular role in a large city with itself.
All that is asked for are counts, and these follow from running totals per day:
the periods that share a day with [start, end] are those that began by its
end, less those that ended before its start. The companies behind them are
counted by their stays, the merged periods in which a company had a posting
online. A company with several stays in the period would count once for
each, so the breaks between two stays that lie wholly within it are
taken off. These are the points (stay's end, next one's start) in a
corner of the plane, which time bins of doubling length add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope.session import stored

MARKET = ["job_role", "location"]
#: Bins of up to 2 to this power days; longer than any span of dates between two centuries.
LEVELS = 17


def company_stays(online: DataFrame) -> DataFrame:
    """``(*market, company, start, end, next_start)``: merged periods of each company's postings in a market.

    Periods are first reduced to one per start day, which bounds the window.
    """
    per_day = online.groupBy(*MARKET, "company", "start").agg(F.max("end").alias("end"))
    order = Window.partitionBy(*MARKET, "company").orderBy("start")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    first = F.coalesce(F.col("start") > before, F.lit(True)).cast("int")
    stay = F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0))
    return (per_day.withColumn("first", first).withColumn("stay", stay)
            .groupBy(*MARKET, "company", "stay").agg(F.min("start").alias("start"), F.max("end").alias("end"))
            .select(*MARKET, "company", "start", "end", F.lead("start").over(order).alias("next_start")))


def overlapping(periods: DataFrame, queries: DataFrame, by: list[str], out: str) -> DataFrame:
    """``queries`` with the number of ``periods`` of the same ``by`` that share a day with their own period."""
    def change(rows: DataFrame, day: str, began: int, ended: int) -> DataFrame:
        return rows.groupBy(*by, F.col(day).alias("day")).agg((F.count(F.lit(1)) * began).alias("began"),
                                                               (F.count(F.lit(1)) * ended).alias("ended"))

    days = (change(periods, "start", 1, 0).unionByName(change(periods, "end", 0, 1))
            .unionByName(change(queries, "start", 0, 0)).unionByName(change(queries, "end", 0, 0))
            .groupBy(*by, "day").agg(F.sum("began").alias("began"), F.sum("ended").alias("ended")))
    order = Window.partitionBy(*by).orderBy("day")
    totals = days.select(*by, "day", F.sum("began").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("began"),
                         F.coalesce(F.sum("ended").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("ended"))
    return (queries.join(totals.select(*by, F.col("day").alias("end"), "began"), [*by, "end"])
            .join(totals.select(*by, F.col("day").alias("start"), "ended"), [*by, "start"])
            .withColumn(out, F.col("began") - F.col("ended")).drop("began", "ended"))


def breaks_within(breaks: DataFrame, queries: DataFrame, out: str) -> DataFrame:
    """``queries`` with the number of ``breaks`` (``start``, ``end``) of their market that lie within their period.

    Of the breaks that end in time, those that start too early are taken off.
    Their starts form a range from day 0 on, which is cut into one bin per
    binary digit of its length.
    """
    levels = F.sequence(F.lit(0), F.lit(LEVELS))
    number = lambda day: F.datediff(F.col(day), F.lit("1900-01-01").cast("date"))
    points = breaks.groupBy(*MARKET, "start", "end").agg(F.count(F.lit(1)).alias("n")).select(
        *MARKET, F.col("end").alias("day"), "n", F.explode(F.concat(F.array(F.struct(F.lit(-1).alias("level"), F.lit(0).alias("bin"))),
        F.transform(levels, lambda k: F.struct(k.alias("level"), F.floor(number("start") / F.pow(F.lit(2), k)).cast("int").alias("bin")))))
        .alias("b")).groupBy(*MARKET, "b", "day").agg(F.sum("n").alias("n"))
    bins = F.transform(F.filter(levels, lambda k: F.floor(number("start") / F.pow(F.lit(2), k)) % 2 == 1), lambda k: F.struct(
        k.alias("level"), (F.floor(number("start") / F.pow(F.lit(2), k)) - 1).cast("int").alias("bin")))
    asked = queries.select(*MARKET, "start", F.col("end").alias("day"), F.explode(F.concat(
        F.array(F.struct(F.lit(-1).alias("level"), F.lit(0).alias("bin"))), bins)).alias("b"))
    so_far = F.coalesce(F.sum("n").over(Window.partitionBy(*MARKET, "b").orderBy("day")
                                        .rangeBetween(Window.unboundedPreceding, 0)), F.lit(0))
    found = (points.select(*MARKET, "b", "day", "n", F.lit(None).cast("date").alias("start"))
             .unionByName(asked.withColumn("n", F.lit(0).cast("bigint"))).withColumn("found", so_far)
             .where(F.col("start").isNotNull()).groupBy(*MARKET, "start", F.col("day").alias("end"))
             .agg(F.sum(F.when(F.col("b.level") < 0, F.col("found")).otherwise(-F.col("found"))).alias(out)))
    return queries.join(found, [*MARKET, "start", "end"])


def competing_openings(selected: DataFrame) -> DataFrame:
    """Per posting, how many postings and companies compete with it: same role and city, other company, a day in common.

    Postings without a last day, or with one before their first, are left out.
    """
    online = stored(selected.where(F.col("last_seen") >= F.col("start_date")).select(
        "job_id", *MARKET, "company", F.col("start_date").alias("start"), F.col("last_seen").alias("end")), "online-postings")
    stays = stored(company_stays(online), "company-stays")
    periods = online.select(*MARKET, "start", "end").distinct()
    periods = overlapping(online, periods, MARKET, "all_postings")
    periods = overlapping(stays, periods, MARKET, "all_stays")
    breaks = stays.where(F.col("next_start").isNotNull()).select(*MARKET, F.col("end").alias("start"), F.col("next_start").alias("end"))
    periods = breaks_within(breaks, periods, "breaks")
    own = overlapping(online, online.select(*MARKET, "company", "start", "end").distinct(), [*MARKET, "company"], "own_postings")
    return (online.join(own, [*MARKET, "company", "start", "end"]).join(periods, [*MARKET, "start", "end"])
            .select("job_id", *MARKET, (F.col("all_postings") - F.col("own_postings")).alias("competing_postings"),
                    (F.col("all_stays") - F.col("breaks") - 1).alias("competing_companies")))
