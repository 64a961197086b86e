"""This week against last week.

The week anchor is the latest start date of the selection, a scalar
subquery. Week membership is a plain column, so both weeks are counted in one
pass with conditional aggregates instead of a full outer join of two counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.selection import real_tech


def assign_weeks(selected: DataFrame) -> DataFrame:
    """Label each posting 'current', 'previous' or NULL, with the week bounds.

    With ``m`` the latest start date: the current week is ``m-6 .. m`` and the
    previous week ``m-13 .. m-7``. Bounds are formatted ``dd.MM.yyyy``.
    """
    m = selected.agg(F.max("start_date")).scalar()
    s = F.col("start_date")
    week = (F.when(s.between(F.date_sub(m, 6), m), F.lit("current"))
             .when(s.between(F.date_sub(m, 13), F.date_sub(m, 7)), F.lit("previous")))
    fmt = "dd.MM.yyyy"
    return selected.select(
        "*",
        week.alias("week"),
        F.date_format(F.date_sub(m, 6), fmt).alias("cur_from"),
        F.date_format(m, fmt).alias("cur_to"),
        F.date_format(F.date_sub(m, 13), fmt).alias("prev_from"),
        F.date_format(F.date_sub(m, 7), fmt).alias("prev_to"),
    )


def weekly_kpis(assigned: DataFrame) -> DataFrame:
    """Volume, mean days online and distinct companies for both weeks, with deltas.

    One row, or none for an empty selection. An empty week has volume 0, mean 0
    and no companies.
    """
    cur = F.col("week") == "current"
    prev = F.col("week") == "previous"
    agg = assigned.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(cur).alias("cur_n"),
        F.count_if(prev).alias("prev_n"),
        F.coalesce(F.avg(F.when(cur, F.col("days_online"))), F.lit(0.0)).alias("cur_avg_days"),
        F.coalesce(F.avg(F.when(prev, F.col("days_online"))), F.lit(0.0)).alias("prev_avg_days"),
        F.count_distinct(F.when(cur, F.col("company"))).alias("cur_companies"),
        F.count_distinct(F.when(prev, F.col("company"))).alias("prev_companies"),
    )
    return agg.where(F.col("_rows") > 0).select(
        "cur_n", "prev_n", (F.col("cur_n") - F.col("prev_n")).alias("delta_n"),
        F.col("cur_avg_days").cast("double"), F.col("prev_avg_days").cast("double"),
        (F.col("cur_avg_days") - F.col("prev_avg_days")).cast("double").alias("delta_avg_days"),
        "cur_companies", "prev_companies",
        (F.col("cur_companies") - F.col("prev_companies")).alias("delta_companies"),
    )


def weekly_shift(rows: DataFrame, key: str, k: int, value_name: str) -> DataFrame:
    """Rows per ``key`` in each week, top ``k`` by their sum, in long form.

    ``rows`` carries ``week`` and ``key``. A missing week counts 0; keys with
    no row in either week are left out. Ties go to the smaller key.
    """
    counts = (rows.where(F.col("week").isNotNull() & F.col(key).isNotNull())
              .groupBy(key).agg(F.count_if(F.col("week") == "current").alias("current"),
                                F.count_if(F.col("week") == "previous").alias("previous")))
    top = (counts.where(F.col("current") + F.col("previous") > 0)
           .orderBy((F.col("current") + F.col("previous")).desc(), F.col(key).asc()).limit(k))
    return (top.unpivot([key], ["current", "previous"], "week", value_name)
               .select(key, "week", F.col(value_name).cast("bigint")))


def weekly_tech_shift(assigned: DataFrame, tech_sel: DataFrame, k: int = 12) -> DataFrame:
    """Mentions of the top ``k`` real technologies this week and last week."""
    rows = real_tech(tech_sel).join(assigned.select("job_id", "week"), "job_id")
    return weekly_shift(rows, "tech_name", k, "mentions")


def weekly_city_shift(assigned: DataFrame, k: int = 8) -> DataFrame:
    """Postings in the top ``k`` cities this week and last week."""
    return weekly_shift(assigned, "location", k, "postings")
