"""Plan checks: no Python UDFs, no products of two inputs, windows without a
partition key only over bounded calendars or run lists, pruned scans."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from jobscope.plans import dashboard, history, ingest, mining, model, text

READ_ONLY = [
    *(getattr(dashboard, n) for n in [
        "read_marts_jobs", "role_options", "city_options", "with_lifespan", "filter_status_active",
        "filter_specific_tech_jobs", "select_postings_default", "sync_bridges", "sample_postings",
        "overview_kpis", "weekday_average", "lifespan_histogram", "tech_mentions", "tech_penetration",
        "cloud_share", "top_employers", "top_cities", "language_requirements", "education_requirements",
        "company_posting_lifecycle", "requirement_share_by_role", "approx_lifespan_quantiles",
        "weekly_tech_demand", "assign_weeks", "weekly_kpis", "weekly_tech_shift", "weekly_city_shift",
        "tech_cooccurrence", "seniority_penetration", "workplace_share", "daily_active_pool",
        "daily_net_change", "skill_demand_by_city"]),
    *(getattr(ingest, n) for n in [
        "explode_listing_pages", "cap_pages_per_term", "filter_relevant_titles", "normalize_listings",
        "dedup_listings", "ingest_page_stats", "cumulative_links_per_term", "term_overlap",
        "snapshot_manifest", "read_latest_snapshot"]),
    *(getattr(model, n) for n in [
        "geo_from_location", "stage_postings", "latest_per_job_id", "classify_roles", "build_fact_postings",
        "build_technology_bridge", "build_requirement_bridge", "run_quality_checks", "check_unique_job_id",
        "check_accepted_countries", "salary_by_role"]),
    *(getattr(history, n) for n in [
        "detect_new_links", "refresh_seen", "pool_metadata", "daily_link_flow", "snapshot_changes",
        "approx_distinct_links_per_day", "posting_reappearance"]),
    *(getattr(text, n) for n in [
        "html_visible_text", "concat_frame_text", "tag_page_technologies", "flag_page_requirements",
        "extract_page_salary", "extract_page_years", "classify_posting_experience",
        "needs_fallback_postings", "resolve_text_cascade", "enrich_new_postings"]),
    mining.relisting_components,
]

# Windows without a partition key run over one row per day or per run.
BOUNDED_GLOBAL_WINDOWS = {"daily_active_pool", "daily_net_change", "daily_link_flow", "posting_reappearance"}


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="extended")
    return buf.getvalue()


@pytest.mark.parametrize("query", READ_ONLY, ids=[q.__name__ for q in READ_ONLY])
def test_plan_shape(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    physical = plan.split("== Physical Plan ==")[1]
    for banned in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                   "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in physical, banned
    unpartitioned = re.findall(r"Window \[[^\n]*\n\s*\+- Sort [^\n]*\n\s*\+- Exchange SinglePartition", physical)
    if query.__name__ in BOUNDED_GLOBAL_WINDOWS:
        assert unpartitioned
    else:
        assert not unpartitioned


def test_scans_are_pruned_and_filters_pushed(spark, sf0001):
    physical = _plan(dashboard.top_employers(spark, sf0001)).split("== Physical Plan ==")[1]
    scan = [line for line in physical.splitlines() if "ReadSchema" in line and "fact_postings" in line]
    assert scan and "job_title" not in scan[0] and "company" in scan[0]
    physical = _plan(ingest.read_latest_snapshot(spark, sf0001)).split("== Physical Plan ==")[1]
    assert "PushedFilters: [IsNotNull(snapshot_ts), EqualTo(snapshot_ts" in physical
