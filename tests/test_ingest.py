"""Ingest steps: reference SQL over landed pages and hand-worked cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobscope import schemas
from jobscope.operators import ingest as ing
from jobscope.plans import ingest as pi
from jobscope.sources import snapshots as snap
from tests.helpers import assert_same_rows, duck

CASES = [
    (pi.explode_listing_pages, pi.EXPLODE_LISTING_PAGES_SQL),
    (pi.cap_pages_per_term, pi.CAP_PAGES_PER_TERM_SQL),
    (pi.filter_relevant_titles, pi.FILTER_RELEVANT_TITLES_SQL),
    (pi.normalize_listings, pi.NORMALIZE_LISTINGS_SQL),
    (pi.dedup_listings, pi.DEDUP_LISTINGS_SQL),
    (pi.ingest_page_stats, pi.INGEST_PAGE_STATS_SQL),
    (pi.cumulative_links_per_term, pi.CUMULATIVE_LINKS_PER_TERM_SQL),
    (pi.term_overlap, pi.TERM_OVERLAP_SQL),
    (pi.snapshot_manifest, pi.SNAPSHOT_MANIFEST_SQL),
    (pi.read_latest_snapshot, pi.READ_LATEST_SNAPSHOT_SQL),
    (pi.ingest_search_snapshot_job, pi.INGEST_SEARCH_SNAPSHOT_SQL),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, root_name, query, sql):
    root = f"{data_dir}/{root_name}"
    assert_same_rows(query(spark, root), duck(root), sql)


def _listing(title, ref="R1", ext=None, plz="10115", ort="Berlin", home=None, locs="one"):
    if locs == "one":
        places = [{"adresse": {"plz": plz, "ort": ort}}]
    elif locs == "none":
        places = None
    else:
        places = []
    return {"stellenangebotsTitel": title, "firma": None, "referenznummer": ref, "externeURL": ext,
            "homeofficemoeglich": home, "chiffrenummer": "", "aenderungsdatum": None,
            "veroeffentlichungszeitraum": None, "stellenlokationen": places}


RUN = dt.datetime(2024, 3, 18, 6, 0)


def _pages(spark, rows):
    return spark.createDataFrame(rows, schemas.SEARCH_PAGES)


def test_title_filter_cases(spark):
    listings = [_listing("Data Engineer"), _listing("Trainer"), _listing(None), _listing(""),
                _listing("Data Support Engineer"), _listing("Koch"), _listing("BI Analyst (Ausbildung)")]
    pages = _pages(spark, [(1, RUN, "SA0000", "Data", 1, 1, listings)])
    kept = ing.filter_relevant_titles(ing.explode_listing_pages(pages))
    got = sorted((r.position, r.title) for r in kept.collect())
    assert got == [(1, "Data Engineer"), (2, "Trainer"), (3, "Data Professional"), (4, "Data Professional")]


def test_normalize_defaults_and_links(spark):
    listings = [
        _listing("Data Engineer", ref="A1", home=True),
        _listing("Data Engineer", ref="", ext="https://ext/1", plz=None, ort="Wien"),
        _listing("Data Engineer", ref=None, ext=None, locs="none"),
        _listing("Data Engineer", ref=None, ext="", plz="8001", ort=None, locs="one"),
        _listing("Data Engineer", ref=None, ext=None, locs="empty"),
    ]
    pages = _pages(spark, [(1, RUN, "SA0000", "Data", 1, 1, listings)])
    rows = {r.position: r for r in ing.normalized_listings(pages, prefix="https://p/").collect()}
    assert rows[1].link == "https://p/A1" and rows[1].remote_status == "Fully Remote / Home office possible"
    assert rows[1].company == "Exciting Company" and rows[1].chiffrenummer == "Not specified"
    assert rows[2].link == "https://ext/1" and rows[2].location == "Wien"
    assert rows[3].link == "No Link" and rows[3].location == "Germany"
    assert rows[4].location == "8001 Germany" and rows[4].external_url == "No external URL"
    assert rows[5].location == "Germany" and rows[5].remote_status == "Not specified / On-site"


def test_cap_and_empty_page_stop(spark):
    full = [_listing("Data Engineer", ref=f"X{i}") for i in range(3)]
    rows = [
        (1, RUN, "SA0000", "Data", 1, 1, full),
        (2, RUN, "SA0000", "Data", 1, 2, full),   # 3 before it: kept under cap 5
        (3, RUN, "SA0000", "Data", 1, 3, full),   # 6 before it: over the cap
        (4, RUN, "SA0000", "BI", 6, 1, []),       # empty page is kept ...
        (5, RUN, "SA0000", "BI", 6, 2, full),     # ... but stops the term
        (6, RUN, "SA0001", "BI", 6, 1, None),
    ]
    kept = ing.cap_pages_per_term(_pages(spark, rows), cap=5)
    assert sorted((r.page_id, r.n_listings) for r in kept.collect()) == [(1, 3), (2, 3), (4, 0), (6, 0)]


def test_dedup_last_crawled_wins_and_no_link_collapses(spark):
    a = _listing("Data Engineer A", ref="SAME")
    b = _listing("Data Engineer B", ref="SAME")
    n1 = _listing("Data Analyst 1", ref=None)
    n2 = _listing("Data Analyst 2", ref=None)
    rows = [
        (1, RUN, "SA0000", "Data Engineer", 2, 1, [a, n1]),
        (2, RUN, "SA0000", "Data", 1, 1, [b, n2]),
    ]
    out = {r.link: r for r in ing.dedup_listings(ing.normalized_listings(_pages(spark, rows), "https://p/")).collect()}
    assert len(out) == 2
    assert out["https://p/SAME"].title == "Data Engineer A"       # term_rank 2 is crawled after rank 1
    assert out["No Link"].title == "Data Analyst 1"


def test_ingest_rerun_replaces_and_empty_run_writes_nothing(spark, sf001, tmp_path):
    from jobscope.sources import tables
    pages = tables.search_pages(spark, sf001)
    base = str(tmp_path)
    first = pi.ingest_search_snapshot(pages, f"{base}/snap", f"{base}/manifest").count()
    again = pi.ingest_search_snapshot(pages, f"{base}/snap", f"{base}/manifest")
    assert again.count() == first
    assert snap.read_snapshots(spark, f"{base}/snap").count() == first
    manifest = snap.read_manifest(spark, f"{base}/manifest").collect()
    assert len(manifest) == 1 and manifest[0].total_jobs == first
    empty_run = dt.datetime(2030, 1, 1)
    noise = _pages(spark, [(99, empty_run, "SA0000", "Data", 1, 1, [_listing("Koch")])])
    assert pi.ingest_search_snapshot(noise, f"{base}/snap", f"{base}/manifest").count() == 0
    assert snap.read_snapshots(spark, f"{base}/snap").where(F.col("snapshot_ts") == empty_run).count() == 0


def test_read_latest_snapshot_fails_without_data(spark):
    empty = spark.createDataFrame([], schemas.JOB_SNAPSHOTS)
    with pytest.raises(snap.NoSnapshotError):
        snap.read_latest_snapshot(empty)
    with pytest.raises(snap.NoSnapshotError):
        snap.read_latest_snapshot(empty, dt.datetime(2024, 1, 1))
