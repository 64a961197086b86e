"""Jobs that write: a second run resumes, builds on the first or replaces it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope.operators.selection import prepare_jobs
from jobscope.plans import history, ingest, model, streams
from jobscope.sources import snapshots as snap
from jobscope.sources import tables, versioned


def _rows(df, skip=()):
    return sorted(map(str, df.drop(*skip).collect()))


@pytest.mark.parametrize("job", [streams.streaming_listing_ingest, streams.streaming_seen_history, history.history_replay,
                                 ingest.ingest_search_snapshot_job, model.materialize_marts_job,
                                 history.enrich_incremental_merge])
def test_second_run_gives_the_same(spark, sf0001, job):
    first = _rows(job(spark, sf0001))
    assert first and _rows(job(spark, sf0001)) == first


def test_streams_read_files_and_folders_alike(spark, sf0001, tmp_path):
    for name in ("search_pages", "job_snapshots"):
        tables.read_table(spark, sf0001, name).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streams.streaming_listing_ingest, streams.streaming_seen_history):
        assert _rows(job(spark, str(tmp_path))) == _rows(job(spark, sf0001))


def test_a_run_that_ends_empty_replaces_its_landing(spark, sf0001, tmp_path):
    pages = tables.search_pages(spark, sf0001)
    run = pages.agg(F.max("snapshot_ts")).first()[0]
    paths = (f"{tmp_path}/snapshots", f"{tmp_path}/manifest")
    other = run - dt.timedelta(days=1)
    both = pages.where(F.col("snapshot_ts") == run).withColumn("snapshot_ts", F.explode(F.array(F.lit(run), F.lit(other))))
    for each in (run, other):
        assert ingest.ingest_search_snapshot(both, *paths, run=each).count() > 0
    empty = both.withColumn("ergebnisliste", F.slice("ergebnisliste", 1, 0))
    assert ingest.ingest_search_snapshot(empty, *paths, run=run).count() == 0
    assert [r.snapshot_ts for r in snap.read_manifest(spark, paths[1]).collect()] == [other]
    assert versioned.exists(spark, paths[0])


def test_column_aliases_of_the_fact_table(spark, sf0001):
    fact = tables.fact_postings(spark, sf0001)
    for seen, title in (("LAST_SEEN_AT", "TITLE"), ("SCRAPED_AT", "Job_Title")):
        renamed = fact.withColumnRenamed("last_seen", seen).withColumnRenamed("job_title", title)
        assert _rows(prepare_jobs(renamed).select(fact.columns)) == _rows(prepare_jobs(fact).select(fact.columns))


def test_salary_premium_against_each_role_mean(spark, sf001):
    from jobscope import vocab
    from jobscope.functions.text import classify_role
    from jobscope.operators import model as m
    staged = m.stage_postings(tables.master_pool(spark, sf001))
    paid = []
    for r in staged.select(classify_role(F.col("job_title")).alias("role"), "salary", "technologies").collect():
        amounts = [int(p.replace(".", "")) for p in r.salary.replace("€", "").replace("/ Year", "").split(" - ")] \
            if r.salary and "€" in r.salary else []
        if amounts and r.technologies is not None:
            paid.append((r.role, sum(amounts) / 2, set(r.technologies)))
    want = {}
    for tech in {t for p in paid for t in p[2]} - set(vocab.FALLBACK_LABELS):
        surplus = []
        for role, salary, named in paid:
            others = [s for o, s, t in paid if o == role and tech not in t]
            if tech in named and others:
                surplus.append((salary, salary - sum(others) / len(others)))
        if surplus:
            want[tech] = (len(surplus), *(sum(c) / len(surplus) for c in zip(*surplus)))
    got = {r.tech_name: tuple(r)[1:] for r in m.technology_salary_premium(staged).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[t] == pytest.approx(want[t]) for t in want)
