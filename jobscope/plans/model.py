"""The model build: staging, the three gold tables and their checks.

``materialize_marts`` rebuilds the fact table and both bridges in full from
the pool, publishing each as a new complete version so that readers never
see a half-written table, then runs the four staging checks. The other
functions expose each step as a query over the pool under ``root``.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import model as m
from jobscope.operators import quality
from jobscope.session import job_dir, stored
from jobscope.sources import tables, versioned

log = logging.getLogger(__name__)

# Staging in SQL: job id, renames, lenient dates, geo fields, newest row per job id.
STAGING_CTE = r"""
WITH keyed AS (
  SELECT CASE WHEN chiffrenummer IS NULL OR chiffrenummer IN ('Not specified', '') THEN link
              ELSE chiffrenummer END AS job_id,
         title AS job_title, company, location AS original_location, experience_level,
         salary_extracted AS salary, first_seen,
         CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(published_at AS DATE) END AS publication_date,
         last_seen, link AS job_link, technologies,
         matches_wirtschaftsinformatik, matches_informatik, matches_mathematik_statistik,
         verlangt_studium, requires_phd, eu_ai_act_relevant, data_governance_required,
         focuses_on_data_quality,
         NULLIF(regexp_extract(location, '\b([0-9]{4,5})\b', 1), '') AS postal_code,
         trim(regexp_replace(location, '\b[0-9]{4,5}\b', '', 'g')) AS clean_city
  FROM master_pool
), stg AS (
  SELECT *, CASE WHEN length(postal_code) = 5 THEN 'Deutschland'
                 WHEN length(postal_code) = 4 AND left(postal_code, 1) IN ('1','2','3','4','5','6','7') THEN 'Österreich'
                 WHEN length(postal_code) = 4 THEN 'Schweiz'
                 ELSE 'Deutschland' END AS country
  FROM keyed
  QUALIFY ROW_NUMBER() OVER (PARTITION BY job_id ORDER BY last_seen DESC NULLS LAST, job_link ASC) = 1
)
"""

ROLE_CASE = """CASE
    WHEN contains(lower(job_title), 'analytics engineer') THEN 'Analytics Engineer'
    WHEN contains(lower(job_title), 'data engineer') OR contains(lower(job_title), 'dateningenieur')
      OR contains(lower(job_title), 'cloud engineer') THEN 'Data Engineer'
    WHEN contains(lower(job_title), 'data scientist') OR contains(lower(job_title), 'data science')
      OR contains(lower(job_title), 'machine learning') OR contains(lower(job_title), 'ml') THEN 'Data Scientist'
    WHEN contains(lower(job_title), 'analyst') OR contains(lower(job_title), 'analytics')
      OR contains(lower(job_title), 'bi') OR contains(lower(job_title), 'business intelligence')
      THEN 'Data Analyst / BI Specialist'
    ELSE 'Other Data Professional' END"""


def geo_from_location(spark: SparkSession, root: str) -> DataFrame:
    """Postal code, cleaned city and country per distinct pool location."""
    return m.geo_from_location(tables.master_pool(spark, root))


GEO_FROM_LOCATION_SQL = r"""
SELECT location, NULLIF(regexp_extract(location, '\b([0-9]{4,5})\b', 1), '') AS postal_code,
       trim(regexp_replace(location, '\b[0-9]{4,5}\b', '', 'g')) AS clean_city,
       CASE WHEN length(NULLIF(regexp_extract(location, '\b([0-9]{4,5})\b', 1), '')) = 5 THEN 'Deutschland'
            WHEN length(NULLIF(regexp_extract(location, '\b([0-9]{4,5})\b', 1), '')) = 4
             AND left(regexp_extract(location, '\b([0-9]{4,5})\b', 1), 1) IN ('1','2','3','4','5','6','7') THEN 'Österreich'
            WHEN length(NULLIF(regexp_extract(location, '\b([0-9]{4,5})\b', 1), '')) = 4 THEN 'Schweiz'
            ELSE 'Deutschland' END AS country
FROM (SELECT DISTINCT location FROM master_pool)
"""


def stage_postings(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned staging rows of the pool, one per job id, with geo fields."""
    return m.stage_postings(tables.master_pool(spark, root))


STAGE_POSTINGS_SQL = STAGING_CTE + "SELECT * FROM stg"


def latest_per_job_id(spark: SparkSession, root: str) -> DataFrame:
    """The winning link and the number of pool rows per job id."""
    return m.latest_per_job_id(tables.master_pool(spark, root))


LATEST_PER_JOB_ID_SQL = STAGING_CTE + """
SELECT job_id, (SELECT job_link FROM keyed k WHERE k.job_id = s.job_id
                ORDER BY last_seen DESC NULLS LAST, job_link LIMIT 1) AS job_link,
       (SELECT COUNT(*) FROM keyed k WHERE k.job_id = s.job_id) AS n_links
FROM (SELECT DISTINCT job_id FROM keyed) s
"""


def classify_roles(spark: SparkSession, root: str) -> DataFrame:
    """Role family of each staged posting from its title."""
    return m.classify_roles(m.stage_postings(tables.master_pool(spark, root)))


CLASSIFY_ROLES_SQL = STAGING_CTE + f"SELECT job_id, {ROLE_CASE} AS job_role FROM stg"


def build_fact_postings(spark: SparkSession, root: str) -> DataFrame:
    """The gold fact table built from staging."""
    return m.build_fact_postings(m.stage_postings(tables.master_pool(spark, root)))


BUILD_FACT_POSTINGS_SQL = STAGING_CTE + f"""
SELECT job_id, job_title, company, clean_city AS location, country, first_seen, publication_date,
       last_seen, experience_level, {ROLE_CASE} AS job_role, 1 AS posting_count
FROM stg
"""


def build_technology_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The gold technology bridge built from staging."""
    return m.build_technology_bridge(m.stage_postings(tables.master_pool(spark, root)))


BUILD_TECHNOLOGY_BRIDGE_SQL = STAGING_CTE + """
SELECT job_id, trim(t) AS tech_name FROM stg, unnest(technologies) AS u(t) WHERE t IS NOT NULL
"""


def build_requirement_bridge(spark: SparkSession, root: str) -> DataFrame:
    """The gold requirement bridge built from staging."""
    return m.build_requirement_bridge(m.stage_postings(tables.master_pool(spark, root)))


BUILD_REQUIREMENT_BRIDGE_SQL = STAGING_CTE + """
SELECT job_id, 'Wirtschaftsinformatik' AS requirement_name, 'Education' AS requirement_category FROM stg WHERE matches_wirtschaftsinformatik
UNION ALL SELECT job_id, 'Informatik', 'Education' FROM stg WHERE matches_informatik
UNION ALL SELECT job_id, 'Mathematik/Statistik', 'Education' FROM stg WHERE matches_mathematik_statistik
UNION ALL SELECT job_id, 'Abgeschlossenes Studium', 'Education' FROM stg WHERE verlangt_studium
UNION ALL SELECT job_id, 'Promotion/PhD', 'Education' FROM stg WHERE requires_phd
UNION ALL SELECT job_id, 'EU AI Act Compliance', 'Governance & Quality' FROM stg WHERE eu_ai_act_relevant
UNION ALL SELECT job_id, 'Data Governance & Privacy', 'Governance & Quality' FROM stg WHERE data_governance_required
UNION ALL SELECT job_id, 'Data Quality & QA', 'Governance & Quality' FROM stg WHERE focuses_on_data_quality
"""


def run_quality_checks(spark: SparkSession, root: str) -> DataFrame:
    """Failing rows of the four staging data tests; empty means all pass."""
    return quality.run_quality_checks(m.stage_postings(tables.master_pool(spark, root)))


RUN_QUALITY_CHECKS_SQL = STAGING_CTE + """
SELECT 'unique_job_id' AS "check", job_id AS value, COUNT(*) AS n FROM stg
WHERE job_id IS NOT NULL GROUP BY job_id HAVING COUNT(*) > 1
UNION ALL SELECT 'not_null_job_id', NULL, 1 FROM stg WHERE job_id IS NULL
UNION ALL SELECT 'not_null_clean_city', NULL, 1 FROM stg WHERE clean_city IS NULL
UNION ALL SELECT 'accepted_country', country, COUNT(*) FROM stg
WHERE country IS NOT NULL AND country NOT IN ('Deutschland', 'Österreich', 'Schweiz') GROUP BY country
"""


def check_unique_job_id(spark: SparkSession, root: str) -> DataFrame:
    """Job ids that occur more than once in the fact table."""
    return quality.check_unique(tables.fact_postings(spark, root), "job_id")


CHECK_UNIQUE_JOB_ID_SQL = """
SELECT job_id, COUNT(*) AS n FROM fact_postings WHERE job_id IS NOT NULL
GROUP BY job_id HAVING COUNT(*) > 1
"""


def check_accepted_countries(spark: SparkSession, root: str) -> DataFrame:
    """Countries in the fact table outside the three accepted ones."""
    return quality.check_accepted_values(tables.fact_postings(spark, root), "country",
                                         ["Deutschland", "Österreich", "Schweiz"])


CHECK_ACCEPTED_COUNTRIES_SQL = """
SELECT country, COUNT(*) AS n FROM fact_postings
WHERE country IS NOT NULL AND country NOT IN ('Deutschland', 'Österreich', 'Schweiz') GROUP BY country
"""


def salary_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Salary band statistics per role from the pool's salary text."""
    return m.salary_by_role(m.stage_postings(tables.master_pool(spark, root)))


def technology_salary_premium(spark: SparkSession, root: str) -> DataFrame:
    """What naming a technology adds to the advertised salary within a role."""
    return m.technology_salary_premium(m.stage_postings(tables.master_pool(spark, root)))


SALARY_BY_ROLE_SQL = STAGING_CTE + f"""
, parsed AS (
  SELECT {ROLE_CASE} AS job_role,
         TRY_CAST(replace(regexp_extract(salary, '^([0-9.]+) € - ([0-9.]+) € / Year$', 1), '.', '') AS BIGINT) AS a,
         TRY_CAST(replace(regexp_extract(salary, '^([0-9.]+) € - ([0-9.]+) € / Year$', 2), '.', '') AS BIGINT) AS b
  FROM stg
)
SELECT job_role, COUNT(*) AS n, AVG(LEAST(a, b)) AS avg_low, AVG(GREATEST(a, b)) AS avg_high,
       MIN(LEAST(a, b)) AS min_low, MAX(GREATEST(a, b)) AS max_high
FROM parsed WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY job_role
"""


@dataclass(frozen=True)
class MartBuild:
    fact_path: str
    tech_path: str
    req_path: str
    failures: DataFrame


def materialize_marts(pool: DataFrame, marts_root: str, fail_on_error: bool = False) -> MartBuild:
    """Rebuild the three gold tables in full, then run the staging checks.

    Each table is written as a new complete version under ``marts_root``;
    readers of the previous version are never disturbed. Check failures are
    logged, and raised when ``fail_on_error`` is set.
    """
    staging = stored(m.stage_postings(pool), "staging")
    fact = versioned.write_version(m.build_fact_postings(staging), f"{marts_root}/fact_postings")
    tech = versioned.write_version(m.build_technology_bridge(staging), f"{marts_root}/posting_technologies")
    req = versioned.write_version(m.build_requirement_bridge(staging), f"{marts_root}/posting_requirements")
    failures = quality.run_quality_checks(staging)
    n_failed = failures.count()
    if n_failed:
        summary = [tuple(r) for r in failures.groupBy("check").count().collect()]
        log.warning("staging checks failed: %s", summary)
        if fail_on_error:
            raise ValueError(f"staging checks failed: {summary}")
    return MartBuild(fact, tech, req, failures)


def materialize_marts_job(spark: SparkSession, root: str) -> DataFrame:
    """Build the marts from the pool under ``root`` into the job's shared folder;
    returns the published fact table."""
    out = job_dir(spark, "marts", root)
    materialize_marts(tables.master_pool(spark, root), out)
    return versioned.read_latest(spark, f"{out}/fact_postings")


MATERIALIZE_MARTS_SQL = BUILD_FACT_POSTINGS_SQL
