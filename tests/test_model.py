"""Staging, star schema and checks: reference SQL and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope.operators import model as m
from jobscope.operators import quality
from jobscope.plans import model as pm
from jobscope.sources import versioned
from tests.helpers import assert_same_rows, duck, rows_of_spark

CASES = [
    (pm.geo_from_location, pm.GEO_FROM_LOCATION_SQL),
    (pm.stage_postings, pm.STAGE_POSTINGS_SQL),
    (pm.latest_per_job_id, pm.LATEST_PER_JOB_ID_SQL),
    (pm.classify_roles, pm.CLASSIFY_ROLES_SQL),
    (pm.build_fact_postings, pm.BUILD_FACT_POSTINGS_SQL),
    (pm.build_technology_bridge, pm.BUILD_TECHNOLOGY_BRIDGE_SQL),
    (pm.build_requirement_bridge, pm.BUILD_REQUIREMENT_BRIDGE_SQL),
    (pm.run_quality_checks, pm.RUN_QUALITY_CHECKS_SQL),
    (pm.check_unique_job_id, pm.CHECK_UNIQUE_JOB_ID_SQL),
    (pm.check_accepted_countries, pm.CHECK_ACCEPTED_COUNTRIES_SQL),
    (pm.salary_by_role, pm.SALARY_BY_ROLE_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, root_name, query, sql):
    root = f"{data_dir}/{root_name}"
    assert_same_rows(query(spark, root), duck(root), sql)


def test_geo_cases(spark):
    df = spark.createDataFrame(
        [("01067 Dresden",), ("1010 Wien",), ("3011 Bern",), ("8001 Zürich",), ("8010 Graz",),
         ("Germany",), ("12345 67890 Berlin",), ("Halle 123456",)], "location string")
    got = {r[0]: tuple(r[1:]) for r in m.geo_from_location(df).collect()}
    assert got["01067 Dresden"] == ("01067", "Dresden", "Deutschland")
    assert got["1010 Wien"][2] == "Österreich"
    assert got["3011 Bern"][2] == "Österreich"
    assert got["8001 Zürich"][2] == "Schweiz"
    assert got["8010 Graz"][2] == "Schweiz"
    assert got["Germany"] == (None, "Germany", "Deutschland")
    assert got["12345 67890 Berlin"] == ("12345", "Berlin", "Deutschland")
    assert got["Halle 123456"] == (None, "Halle 123456", "Deutschland")


def _pool_row(link, chiffre, last_seen, title="Data Engineer", techs=("SQL",), location="10115 Berlin"):
    flags = [True, False, None, True, False, False, True, False, True, False]
    return (link, title, "Firma", "No external URL", link, location, "Not specified / On-site", chiffre,
            "2024-01-02", "Not specified", "Senior", "Not specified", list(techs) if techs is not None else None,
            *flags, dt.datetime(2024, 1, 1, 6), dt.date(2024, 1, 1), last_seen)


def test_staging_keeps_newest_row_per_job_id(spark):
    from jobscope import schemas
    rows = [
        _pool_row("https://a/1", "C1", dt.date(2024, 1, 5)),
        _pool_row("https://a/2", "C1", dt.date(2024, 1, 9)),
        _pool_row("https://a/0", "C1", dt.date(2024, 1, 9)),   # tie on last_seen: smallest link wins
        _pool_row("https://a/3", "C2", None),
        _pool_row("https://a/4", "C2", dt.date(2023, 1, 1)),   # a NULL date counts as oldest
        _pool_row("https://a/5", "Not specified", None),       # sentinel code: keyed by link
        _pool_row("https://a/6", "", dt.date(2024, 1, 1), techs=None),
    ]
    pool = spark.createDataFrame(rows, schemas.MASTER_POOL)
    stg = {r.job_id: r for r in m.stage_postings(pool).collect()}
    assert stg["C1"].job_link == "https://a/0"
    assert stg["C2"].job_link == "https://a/4"
    assert stg["https://a/5"].job_link == "https://a/5"
    assert stg["https://a/6"].publication_date == dt.date(2024, 1, 2)
    latest = {r.job_id: (r.job_link, r.n_links) for r in m.latest_per_job_id(pool).collect()}
    assert latest["C1"] == ("https://a/0", 3)
    req = rows_of_spark(m.build_requirement_bridge(m.stage_postings(pool)).where(F.col("job_id") == "C1"))
    names = sorted(r[1] for r in req)
    # requires_bachelor never reaches the bridge; NULL and False flags give no row.
    assert names == sorted(["Wirtschaftsinformatik", "Abgeschlossenes Studium", "Promotion/PhD",
                            "Data Governance & Privacy"])
    tech = m.build_technology_bridge(m.stage_postings(pool))
    assert tech.where(F.col("job_id") == "https://a/6").count() == 0
    assert quality.run_quality_checks(m.stage_postings(pool)).count() == 0


def test_technology_bridge_parses_json_text(spark):
    df = spark.createDataFrame([("j1", '["Python", " SQL ", null, "Python"]'), ("j2", "[]"), ("j3", None)],
                               "job_id string, technologies string")
    got = sorted(tuple(r) for r in m.build_technology_bridge(df).collect())
    assert got == [("j1", "Python"), ("j1", "Python"), ("j1", "SQL")]


def test_checks_catch_planted_faults(spark):
    df = spark.createDataFrame(
        [("a", "Berlin", "Deutschland"), ("a", "Köln", "Deutschland"), (None, "Wien", "Austria"),
         ("b", None, None)], "job_id string, clean_city string, country string")
    got = sorted((r.check, r.value, r.n) for r in quality.run_quality_checks(df).collect())
    assert got == [("accepted_country", "Austria", 1), ("not_null_clean_city", None, 1),
                   ("not_null_job_id", None, 1), ("unique_job_id", "a", 2)]


def test_materialize_marts_publishes_versions(spark, sf001, tmp_path):
    from jobscope.sources import tables
    pool = tables.master_pool(spark, sf001)
    out = str(tmp_path / "marts")
    first = pm.materialize_marts(pool, out)
    second = pm.materialize_marts(pool, out)
    assert first.fact_path != second.fact_path
    assert versioned.versions(spark, f"{out}/fact_postings") == [1, 2]
    a = versioned.read_latest(spark, f"{out}/fact_postings")
    b = spark.read.parquet(first.fact_path)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert first.failures.count() == 0
