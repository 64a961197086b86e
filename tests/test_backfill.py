"""The backfill of missed runs, page changes and skill bundles against plain restatements of their rules."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.operators import bundles, changes
from jobscope.operators import history as h
from jobscope.operators.ingest import snapshot_from_pages
from jobscope.plans import backfill, mining, text
from jobscope.sources import tables, versioned
from tests import text_reference as ref


def test_backfill_knows_every_run_and_repeats_itself(spark, sf0001):
    pool = {r.link: r.asDict() for r in tables.master_pool(spark, sf0001).collect()}
    landed = tables.job_snapshots(spark, sf0001)
    seen = defaultdict(dict)
    columns = ["snapshot_ts", *h.SNAPSHOT_RECORD]
    for rows in (snapshot_from_pages(tables.search_pages(spark, sf0001)), landed):
        for r in rows.select(columns).collect():
            if r.link:
                seen[r.link][r.snapshot_ts] = r
    got = {r.link: r.asDict() for r in backfill.backfill_missed_runs(spark, sf0001).collect()}
    assert got.keys() == pool.keys() | seen.keys()
    assert len({t for rows in seen.values() for t in rows}) > landed.select("snapshot_ts").distinct().count()
    for link, row in got.items():
        runs, old = seen.get(link, {}), pool.get(link, {})
        status = [runs[t].remote_status for t in sorted(runs) if runs[t].remote_status]
        changed = [runs[t].modification_date for t in sorted(runs) if runs[t].modification_date]
        want = {"first_seen": old.get("first_seen") or min(runs).date(),
                "last_seen": max(runs).date() if runs else old["last_seen"],
                "remote_status": status[-1] if status else old["remote_status"],
                "modification_date": changed[-1] if changed else old["modification_date"]}
        if old:
            want = old | want
        else:
            first = runs[min(runs)]
            want |= {c: first[c] for c in ("title", "company", "location", "external_url", "chiffrenummer", "published_at")}
        assert {c: row[c] for c in want} == want
    again = {r.link: r.asDict() for r in backfill.backfill_missed_runs(spark, sf0001).collect()}
    assert again == got
    out = backfill.job_dir(spark, "backfill", sf0001)
    assert versioned.read_latest(spark, f"{out}/marts/fact_postings").count() > 0
    assert versioned.read_latest(spark, f"{out}/metadata").first().total_jobs == len(got)


def test_backfill_searches_no_text_word_by_word(spark, sf0001):
    runs = backfill.all_runs(tables.job_snapshots(spark, sf0001), tables.search_pages(spark, sf0001))
    found = backfill.backfilled_pool(tables.master_pool(spark, sf0001), runs, tables.page_html(spark, sf0001))
    plan = found._jdf.queryExecution().analyzed().toString()
    assert "found(norm" in plan and "Contains(cast(norm" not in plan


def _changes(pages, refetches):
    """The rule in plain Python, over all rows."""
    versions = defaultdict(dict)
    for r in pages:
        if r.frame_index == 0:
            versions[r.url].setdefault(r.fetched_at, r.html)
    for r in refetches:
        if r.status == 200 and r.html is not None:
            versions[r.url][r.fetched_at] = r.html
    out = set()
    for url, fetches in versions.items():
        before = None
        for at in sorted(fetches):
            words = ref.visible_text(fetches[at])
            now = (at, set(ref.tags(words)) - set(vocab.FALLBACK_LABELS), ref.salary(words), ref.flags(words))
            if before and before[1:] != now[1:]:
                flags = tuple(sorted(n for n in now[3] if now[3][n] != before[3][n]))
                out.add((url, before[0], at, tuple(sorted(now[1] - before[1])), tuple(sorted(before[1] - now[1])),
                         before[2], now[2], flags))
            before = now
    return out


def test_page_changes(spark, sf0001):
    want = _changes(tables.page_html(spark, sf0001).collect(), tables.page_refetches(spark, sf0001).collect())
    got = text.posting_page_changes(spark, sf0001).collect()
    assert want and len(got) == len(want)
    assert {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got} == want


def test_page_changes_shuffle_no_markup(spark, sf0001):
    found = changes.posting_page_changes(tables.page_html(spark, sf0001), tables.page_refetches(spark, sf0001))
    plan = found._jdf.queryExecution().executedPlan().toString()
    below = [line for line in plan.splitlines() if "Exchange" in line]
    assert below and not any("html" in line or "text#" in line for line in below)


def _bundles(named, total, least):
    counts = Counter(c for items in named.values() for n in range(1, len(items) + 1)
                     for c in combinations(sorted(items), n))
    shares = {c[0]: n / total for c, n in counts.items() if len(c) == 1}
    out = {}
    for items, n in counts.items():
        if len(items) > 1 and n >= least:
            expected = 1.0
            for item in items:
                expected *= shares[item]
            out[" + ".join(items)] = (len(items), n, n / total, n / total / expected)
    return out


def test_skill_bundles(spark, sf001):
    named = defaultdict(set)
    for r in tables.posting_technologies(spark, sf001).collect():
        if r.tech_name not in vocab.FALLBACK_LABELS:
            named[r.job_id].add(r.tech_name)
    total = tables.fact_postings(spark, sf001).count()
    want = _bundles(named, total, max(10, -(-total // 100)))
    got = {r.bundle: tuple(r)[1:] for r in mining.skill_bundles(spark, sf001).collect()}
    assert want and got.keys() == want.keys()
    for bundle, values in want.items():
        assert got[bundle] == pytest.approx(values)


def test_skill_bundles_at_the_limit_and_without_rows(spark):
    fact = spark.range(700).select(F.col("id").cast("string").alias("job_id"))
    tech = fact.where("int(job_id) < 10").select("job_id", F.explode(F.array(*map(F.lit, "ab"))).alias("tech_name"))
    tech = tech.union(spark.createDataFrame([("0", "c"), ("gone", "a"), ("gone", "b"), ("1", None), ("0", "a")], "job_id string, tech_name string"))
    assert [(r.bundle, r.postings) for r in bundles.skill_bundles(fact, tech).collect()] == [("a + b", 10)]
    assert bundles.skill_bundles(fact, tech.where("job_id != '0'")).count() == 0
    assert bundles.skill_bundles(fact.limit(0), tech.limit(0)).count() == 0


def test_remined_pool_follows_the_newest_pages(spark, sf0001):
    old = {r.link: r.asDict() for r in tables.master_pool(spark, sf0001).collect()}
    pages, refetches = (t(spark, sf0001).collect() for t in (tables.page_html, tables.page_refetches))
    newest = {}
    for r in sorted([r for r in pages if r.frame_index == 0], key=lambda r: r.fetched_at) + sorted(
            [r for r in refetches if r.status == 200 and r.html is not None], key=lambda r: r.fetched_at):
        if r.url not in newest or r.fetched_at >= newest[r.url][0]:
            newest[r.url] = r.fetched_at, r.html
    got = {r.link: r.asDict() for r in backfill.remine_pool(spark, sf0001).collect()}
    assert got.keys() == old.keys()
    mined = ["resolved_url", "technologies", "salary_extracted", "experience_level", "processed_at", *vocab.REQUIREMENT_KEYWORDS]
    fresh = 0
    for link, row in got.items():
        assert all(row[c] == old[link][c] for c in row if c not in mined)
        text = ref.visible_text(newest[link][1]) if link in newest else ""
        if row["resolved_url"] == link and text and "kooperationspartner" not in text.lower():
            fresh += 1
            assert row["technologies"] == ref.tags(text), link
        elif not text and not row["external_url"].startswith("http"):
            assert row == old[link]
    assert fresh > len(got) / 2
    assert {r.link: r.asDict() for r in backfill.remine_pool(spark, sf0001).collect()} == got
    out = backfill.job_dir(spark, "remine", sf0001)
    assert versioned.read_latest(spark, f"{out}/marts/fact_postings").count() > 0
