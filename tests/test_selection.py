"""Non-default selections against SQL, and hand-worked metric cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope.operators import deepdive, metrics, weekly
from jobscope.operators.selection import Selection, read_marts, select_postings
from tests.helpers import assert_same_rows, duck

SELECTIONS = [
    (Selection(role="Data Engineer", status="inactive", baseline="first_seen"),
     "job_role = 'Data Engineer' AND last_seen < (SELECT MAX(last_seen) FROM jobs)", "first_seen", ""),
    (Selection(require_publication=True, specific_tech=True, cities=("Berlin", "München", "Germany")),
     "publication_date IS NOT NULL AND location IN ('Berlin', 'München', 'Germany') AND job_id IN "
     "(SELECT job_id FROM posting_technologies WHERE tech_name NOT IN ('Classic Tools / Open Research', "
     "'Klassische Tools / Open Research', 'Klassische Tools / Offene Recherche'))",
     "COALESCE(publication_date, first_seen)", ""),
    (Selection(status="active", exclude_today=True, as_of=dt.date(2024, 3, 10)),
     "last_seen = (SELECT MAX(last_seen) FROM jobs)", "COALESCE(publication_date, first_seen)",
     "WHERE start_date < DATE '2024-03-10'"),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("sel,where,start,after", SELECTIONS)
def test_selection_matches_sql(spark, data_dir, root_name, sel, where, start, after):
    root = f"{data_dir}/{root_name}"
    m = read_marts(spark, root)
    got = select_postings(m.jobs, m.tech, sel).select("job_id", "start_date", "weekday", "days_online")
    sql = f"""
    WITH jobs AS (
      SELECT job_id, job_title, location, first_seen, last_seen, job_role,
             CASE WHEN regexp_full_match(publication_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                  THEN TRY_CAST(publication_date AS DATE) END AS publication_date
      FROM fact_postings
    ), s AS (
      SELECT job_id, {start} AS start_date, dayname({start}) AS weekday,
             CAST(GREATEST(COALESCE(date_diff('day', {start}, last_seen), 0), 0) AS INTEGER) AS days_online
      FROM jobs WHERE {where}
    )
    SELECT * FROM s {after}
    """
    assert_same_rows(got, duck(root), sql)


def _jobs(spark, rows):
    return spark.createDataFrame(rows, "job_id string, job_title string, company string, location string, "
                                       "first_seen date, publication_date date, last_seen date, job_role string")


D = dt.date


def test_lifespan_buckets(spark):
    rows = [(f"j{i}", "t", "c", "x", D(2024, 1, 10), None, D(2024, 1, 10) + dt.timedelta(days=d), "r")
            for i, d in enumerate([-2, 3, 4, 999, 1000])]
    rows.append(("jn", "t", "c", "x", D(2024, 1, 10), None, None, "r"))   # no last_seen: 0 days
    sel = select_postings(_jobs(spark, rows), spark.createDataFrame([], "job_id string, tech_name string"))
    got = {r.bucket: r.postings for r in metrics.lifespan_histogram(sel).collect()}
    assert got == {"0-3 Days": 3, "4-7 Days": 1, "8-14 Days": 0, "15-30 Days": 0, "31-60 Days": 0,
                   "2+ Months": 1}


def test_week_bounds(spark):
    rows = [("a", "t", "c", "x", D(2024, 1, 20), None, D(2024, 1, 25), "r"),
            ("b", "t", "c", "x", D(2024, 1, 14), None, D(2024, 1, 25), "r"),
            ("c", "t", "c", "x", D(2024, 1, 13), None, D(2024, 1, 25), "r"),
            ("d", "t", "c", "x", D(2024, 1, 7), None, D(2024, 1, 25), "r"),
            ("e", "t", "c", "x", D(2024, 1, 6), None, D(2024, 1, 25), "r"),
            ("f", "t", "c", "x", None, None, D(2024, 1, 25), "r")]
    sel = select_postings(_jobs(spark, rows), spark.createDataFrame([], "job_id string, tech_name string"),
                          Selection(baseline="first_seen"))
    got = {r.job_id: r for r in weekly.assign_weeks(sel).collect()}
    assert {k: v.week for k, v in got.items()} == {"a": "current", "b": "current", "c": "previous",
                                                     "d": "previous", "e": None, "f": None}
    assert (got["a"].cur_from, got["a"].cur_to, got["a"].prev_from, got["a"].prev_to) == \
        ("14.01.2024", "20.01.2024", "07.01.2024", "13.01.2024")
    kpis = weekly.weekly_kpis(weekly.assign_weeks(sel)).first()
    assert (kpis.cur_n, kpis.prev_n, kpis.delta_n) == (2, 2, 0)
    empty = sel.where(F.lit(False))
    assert weekly.weekly_kpis(weekly.assign_weeks(empty)).count() == 0


def test_cooccurrence_case(spark):
    tech = spark.createDataFrame([("1", "Python"), ("1", "SQL"), ("2", "Python"), ("2", "Python"),
                                  ("3", "Classic Tools / Open Research")], "job_id string, tech_name string")
    got = {(r.tech_a, r.tech_b): (r.joint, r.pct) for r in deepdive.tech_cooccurrence(tech).collect()}
    assert got == {("Python", "Python"): (2, 100.0), ("Python", "SQL"): (1, 50.0),
                   ("SQL", "Python"): (1, 100.0), ("SQL", "SQL"): (1, 100.0)}
    single = tech.where(F.col("tech_name") == "Python")
    assert deepdive.tech_cooccurrence(single).count() == 0


def test_active_pool_case(spark):
    rows = [("a", "t", "c", "x", D(2024, 1, 1), None, D(2024, 1, 3), "r"),
            ("b", "t", "c", "x", D(2024, 1, 2), None, D(2024, 1, 2), "r"),
            ("c", "t", "c", "x", D(2024, 1, 4), None, D(2024, 1, 5), "r"),
            ("d", "t", "c", "x", D(2024, 1, 3), None, None, "r")]   # still open, no last_seen: never counts
    jobs = _jobs(spark, rows)
    sel = select_postings(jobs, spark.createDataFrame([], "job_id string, tech_name string"))
    pool = deepdive.daily_active_pool(sel, jobs)
    assert [(r.day.day, r.active) for r in pool.orderBy("day").collect()] == [(1, 1), (2, 2), (3, 1), (4, 1)]
    change = deepdive.daily_net_change(pool)
    assert [(r.day.day, r.active, r.net_change) for r in change.orderBy("day").collect()] == \
        [(2, 2, 1), (3, 1, -1), (4, 1, 0)]
    early = jobs.withColumn("first_seen", F.lit(D(2024, 2, 1)))
    assert deepdive.daily_active_pool(select_postings(early, spark.createDataFrame([], "job_id string, tech_name string")),
                                      jobs.withColumn("first_seen", F.lit(D(2024, 3, 1)))).count() == 0
