"""Dashboard queries against their DuckDB reference SQL at sf0.01."""

from __future__ import annotations

import pytest

from jobscope.plans import dashboard as d
from tests.helpers import assert_same_rows, duck

CASES = [
    (d.read_marts_jobs, d.READ_MARTS_SQL, False),
    (d.posting_survival, d.POSTING_SURVIVAL_SQL, False),
    (d.role_options, d.ROLE_OPTIONS_SQL, False),
    (d.city_options, d.CITY_OPTIONS_SQL, True),
    (d.with_lifespan, d.WITH_LIFESPAN_SQL, False),
    (d.filter_status_active, d.FILTER_STATUS_ACTIVE_SQL, False),
    (d.filter_specific_tech_jobs, d.FILTER_SPECIFIC_TECH_SQL, False),
    (d.select_postings_default, d.SELECT_POSTINGS_SQL, False),
    (d.sync_bridges, d.SYNC_BRIDGES_SQL, False),
    (d.sample_postings, d.SAMPLE_POSTINGS_SQL, True),
    (d.overview_kpis, d.OVERVIEW_KPIS_SQL, False),
    (d.weekday_average, d.WEEKDAY_AVERAGE_SQL, False),
    (d.lifespan_histogram, d.LIFESPAN_HISTOGRAM_SQL, False),
    (d.tech_mentions, d.TECH_MENTIONS_SQL, False),
    (d.tech_penetration, d.TECH_PENETRATION_SQL, False),
    (d.cloud_share, d.CLOUD_SHARE_SQL, False),
    (d.top_employers, d.TOP_EMPLOYERS_SQL, True),
    (d.top_cities, d.TOP_CITIES_SQL, True),
    (d.language_requirements, d.LANGUAGE_REQUIREMENTS_SQL, False),
    (d.education_requirements, d.EDUCATION_REQUIREMENTS_SQL, True),
    (d.company_posting_lifecycle, d.COMPANY_POSTING_LIFECYCLE_SQL, False),
    (d.requirement_share_by_role, d.REQUIREMENT_SHARE_BY_ROLE_SQL, False),
    (d.weekly_tech_demand, d.WEEKLY_TECH_DEMAND_SQL, False),
    (d.assign_weeks, d.ASSIGN_WEEKS_SQL, False),
    (d.weekly_kpis, d.WEEKLY_KPIS_SQL, False),
    (d.weekly_tech_shift, d.WEEKLY_TECH_SHIFT_SQL, False),
    (d.weekly_city_shift, d.WEEKLY_CITY_SHIFT_SQL, False),
    (d.tech_cooccurrence, d.TECH_COOCCURRENCE_SQL, False),
    (d.seniority_penetration, d.SENIORITY_PENETRATION_SQL, False),
    (d.workplace_share, d.WORKPLACE_SHARE_SQL, False),
    (d.daily_active_pool, d.DAILY_ACTIVE_POOL_SQL, False),
    (d.daily_net_change, d.DAILY_NET_CHANGE_SQL, False),
    (d.skill_demand_by_city, d.SKILL_DEMAND_BY_CITY_SQL, False),
    (d.market_cube, d.MARKET_CUBE_SQL, False),
    (d.competing_openings, d.COMPETING_OPENINGS_SQL, False),
]


@pytest.mark.parametrize("root_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_dir, root_name, query, sql, ordered):
    root = f"{data_dir}/{root_name}"
    assert_same_rows(query(spark, root), duck(root), sql, ordered)
