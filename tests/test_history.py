"""History: reference SQL, the three-day replay, idempotence and resume."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope import schemas
from jobscope.operators import history as h
from jobscope.plans import history as ph
from jobscope.sources import tables
from tests.helpers import assert_same_rows, duck

CASES = [
    (ph.detect_new_links, ph.DETECT_NEW_LINKS_SQL),
    (ph.refresh_seen, ph.REFRESH_SEEN_SQL),
    (ph.pool_metadata, ph.POOL_METADATA_SQL),
    (ph.daily_link_flow, ph.DAILY_LINK_FLOW_SQL),
    (ph.snapshot_changes, ph.SNAPSHOT_CHANGES_SQL),
    (ph.history_replay, ph.HISTORY_REPLAY_SQL),
    (ph.posting_reappearance, ph.POSTING_REAPPEARANCE_SQL),
    (ph.posting_versions, ph.POSTING_VERSIONS_SQL),
    (ph.listing_at_fetch, ph.LISTING_AT_FETCH_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, root_name, query, sql):
    root = f"{data_dir}/{root_name}"
    assert_same_rows(query(spark, root), duck(root), sql)


def _snap(link, day, status="Not specified / On-site"):
    ts = dt.datetime(2024, 1, day, 6, 0)
    return (ts, "Data Engineer", "Firma", link, "Berlin", status, "Not specified", "2024-01-01T00:00:00.000",
            "No external URL", "2024-01-01", ts, "Data", 1)


def test_three_day_replay(spark, tmp_path):
    rows = [_snap("A", 1), _snap("B", 1), _snap("B", 2), _snap("C", 2), _snap("A", 3), _snap("A", 3)]
    snapshots = spark.createDataFrame(list(reversed(rows)), schemas.JOB_SNAPSHOTS)
    empty_pool = spark.createDataFrame([], schemas.MASTER_POOL)
    out = {r.link: (r.first_seen.day, r.last_seen.day, r.times_seen)
           for r in ph.replay_history(snapshots, empty_pool, str(tmp_path), runs_per_version=1).collect()}
    assert out == {"A": (1, 3, 2), "B": (1, 2, 2), "C": (2, 2, 1)}
    again = {r.link: (r.first_seen.day, r.last_seen.day, r.times_seen)
             for r in ph.replay_history(snapshots, empty_pool, str(tmp_path)).collect()}
    assert again == out


def test_replay_resumes_after_a_stop(spark, tmp_path):
    base = str(tmp_path)
    day1 = spark.createDataFrame([_snap("A", 1), _snap("B", 1)], schemas.JOB_SNAPSHOTS)
    both = spark.createDataFrame([_snap("A", 1), _snap("B", 1), _snap("B", 2, "Fully Remote / Home office possible")],
                                 schemas.JOB_SNAPSHOTS)
    empty_pool = spark.createDataFrame([], schemas.MASTER_POOL)
    ph.replay_history(day1, empty_pool, base)
    # A stop half-way through the next version leaves a state folder without its run list.
    spark.createDataFrame([("junk",)], "x string").write.parquet(f"{base}/state/v00000002")
    out = {r.link: (r.times_seen, r.remote_status) for r in ph.replay_history(both, empty_pool, base).collect()}
    assert out == {"A": (1, "Not specified / On-site"), "B": (2, "Fully Remote / Home office possible")}


def test_incremental_merge_never_reenriches(spark, sf001, tmp_path):
    snapshots = tables.job_snapshots(spark, sf001)
    run = snapshots.agg(F.max("snapshot_ts")).first()[0]
    latest = snapshots.where(F.col("snapshot_ts") == run)
    pool = tables.master_pool(spark, sf001)
    pages = tables.page_html(spark, sf001)
    first = ph.merge_snapshot_into_pool(pool, latest, pages, run, str(tmp_path))
    n_new = h.detect_new_links(latest, pool).count()
    assert first.count() == pool.count() + n_new
    assert first.select("link").distinct().count() == first.count()
    second = ph.merge_snapshot_into_pool(first, latest, pages, run, str(tmp_path))
    assert second.exceptAll(first).count() == 0 and first.exceptAll(second).count() == 0
    kept = pool.join(first.select("link", F.col("first_seen").alias("f2")), "link")
    assert kept.where(F.col("first_seen") != F.col("f2")).count() == 0
    meta = spark.read.parquet(f"{tmp_path}/metadata/v00000002").first()
    assert meta.total_jobs == second.count()


def test_pool_as_of_any_date(spark, sf001):
    """At any time each link has the values of its latest sighting before it."""
    versions = ph.posting_versions(spark, sf001).persist()
    at = dt.datetime(2024, 2, 1, 12, 0)
    got = {r.link: (r.title, r.modification_date) for r in h.pool_as_of(versions, at).collect()}
    latest = {}
    for r in tables.master_pool(spark, sf001).collect():
        if r.link and r.first_seen <= at.date():
            latest[r.link] = dt.datetime.combine(r.first_seen, dt.time()), r.title, r.modification_date
    for r in tables.job_snapshots(spark, sf001).collect():
        if r.link and r.snapshot_ts <= at and (r.link not in latest or r.snapshot_ts >= latest[r.link][0]):
            latest[r.link] = r.snapshot_ts, r.title, r.modification_date
    assert got == {link: v[1:] for link, v in latest.items()}
