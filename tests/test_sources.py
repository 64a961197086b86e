"""Sources and sinks: round trips through the landing formats and version rules."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from jobscope.sources import landing, tables, versioned


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_listing_pages_json_round_trip(spark, sf001, tmp_path):
    pages = tables.search_pages(spark, sf001)
    landing.write_listing_pages(pages, str(tmp_path / "pages"))
    back = landing.read_listing_pages(spark, str(tmp_path / "pages"))
    assert back.schema == pages.schema
    assert _same(back, pages)


def test_snapshot_envelopes(spark, tmp_path):
    # Two made-up envelope files, one run each, including a job with missing fields.
    for i, (ts, jobs) in enumerate([
        ("2024-03-18T06:10:00", [{"title": "Data Engineer", "company": "A", "link": "https://x/1",
                                  "location": "10115 Berlin", "remote_status": "Not specified / On-site",
                                  "chiffrenummer": "Not specified", "modification_date": "Not specified",
                                  "external_url": "No external URL", "published_at": "2024-03-01",
                                  "scraped_at": "2024-03-18T06:10:01", "source_term_match": "Data",
                                  "source_page": 1}]),
        ("2024-03-19T06:10:00", [{"title": "BI Analyst", "link": "https://x/2", "source_page": 3}, ]),
    ]):
        doc = {"metadata": {"source": "job portal search", "extracted_at": ts, "total_jobs": len(jobs)},
               "jobs": jobs}
        (tmp_path / "env").mkdir(exist_ok=True)
        (tmp_path / "env" / f"run_{i}.json").write_text(json.dumps(doc, indent=2), encoding="utf-8")
    rows = landing.read_snapshot_envelopes(spark, str(tmp_path / "env")).orderBy("snapshot_ts").collect()
    assert [r.link for r in rows] == ["https://x/1", "https://x/2"]
    assert rows[0].snapshot_ts.day == 18 and rows[0].scraped_at.second == 1
    assert rows[1].company is None and rows[1].source_page == 3


def test_versions_skip_incomplete_and_never_overwrite(spark, tmp_path):
    base = str(tmp_path / "t")
    df = spark.range(3).withColumn("v", F.lit(1))
    first = versioned.write_version(df, base)
    # A writer that stopped half-way leaves a folder without its success marker.
    spark.range(1).write.parquet(versioned.version_path(base, 2))
    (tmp_path / "t" / "v00000002" / "_SUCCESS").unlink()
    assert versioned.versions(spark, base) == [1]
    assert versioned.read_latest(spark, base).count() == 3
    third = versioned.write_version(df.withColumn("v", F.lit(3)), base)
    assert third.endswith("v00000003") and first.endswith("v00000001")
    assert versioned.read_latest(spark, base).first().v == 3
    with pytest.raises(Exception):
        df.write.mode("errorifexists").parquet(first)
