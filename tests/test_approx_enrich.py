"""Approximate queries against exact values, and new-posting enrichment
against the cascade and the plain-Python rules."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from jobscope.plans import dashboard, history, text
from jobscope.operators import enrich, pages
from jobscope.sources import tables
from tests import text_reference as ref


@pytest.mark.parametrize("root_name", ["sf0.1", "odd"])
def test_approx_distinct_within_error(spark, data_dir, root_name):
    root = f"{data_dir}/{root_name}"
    snaps = tables.job_snapshots(spark, root)
    exact = {r.snapshot_ts: (r.l, r.c) for r in snaps.groupBy("snapshot_ts").agg(
        F.count_distinct("link").alias("l"), F.count_distinct("company").alias("c")).collect()}
    got = {r.snapshot_ts: (r.links, r.companies) for r in history.approx_distinct_links_per_day(spark, root).collect()}
    assert got.keys() == exact.keys()
    errors = [abs(g - e) / e for k in exact for g, e in zip(got[k], exact[k]) if e]
    assert max(errors) <= 0.10
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)


def test_approx_quantiles_within_rank_error(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    sel = dashboard.select_postings_default(spark, root)
    values = {}
    for r in sel.select("job_role", "days_online").collect():
        values.setdefault(r.job_role, []).append(r.days_online)
    got = {r.job_role: r for r in dashboard.approx_lifespan_quantiles(spark, root).collect()}
    assert got.keys() == values.keys()
    for role, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, name in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")]:
            v = getattr(got[role], name)
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)   # rank range of the value
            assert lo - 0.01 * n <= q * n <= hi + 1 + 0.01 * n, (role, name, v)


def test_enrich_new_postings_is_consistent(spark, sf001):
    new = text.enrich_new_postings(spark, sf001)
    rows = new.collect()
    assert rows and len(new.columns) == 26
    run = tables.job_snapshots(spark, sf001).agg(F.max("snapshot_ts")).first()[0]
    pool_links = {r.link for r in tables.master_pool(spark, sf001).select("link").collect()}
    assert all(r.first_seen == r.last_seen == run.date() and r.processed_at == run for r in rows)
    assert not pool_links & {r.link for r in rows}
    assert len({r.link for r in rows}) == len(rows)
    page_html = tables.page_html(spark, sf001)
    cascade = {r.link: r for r in enrich.resolve_texts(new.select("link", "external_url"), page_html).collect()}
    texts = {r.url: r.text for r in pages.main_page_text(page_html).collect()}
    frames = {r.url: r.text for r in pages.concat_frame_text(page_html).collect()}
    for r in rows:
        c = cascade[r.link]
        assert r.technologies == c.technologies and r.resolved_url == c.resolved_url
        chosen = frames[r.external_url] if c.source == "fallback" else (
            texts.get(r.link, "") if r.link.startswith("http") else "")
        assert r.experience_level == ref.experience(r.title, chosen)
        assert r.technologies == ref.tags(chosen)
