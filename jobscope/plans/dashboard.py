"""Dashboard queries over the gold tables under ``root``.

Each function takes ``(spark, root)``, loads the fact table and the bridges,
applies the default selection and returns one metric as a DataFrame. The
``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope.operators import competition, deepdive, metrics, trends, weekly
from jobscope.operators.selection import (
    Selection, filter_specific_tech, filter_status, read_marts, role_options as _role_options,
    city_options as _city_options, sample_postings as _sample_postings, select_postings,
    sync_bridges as _sync_bridges, with_lifespan as _with_lifespan,
)
from jobscope.session import job_dir
from jobscope.sources import versioned

# Shared SQL prefix: jobs with lenient publication dates, and the default
# selection with its lifespan columns.
SELECTED_POSTINGS_CTE = """
WITH jobs AS (
  SELECT job_id, job_title, company, location, country, first_seen,
         CASE WHEN regexp_full_match(publication_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(publication_date AS DATE) END AS publication_date,
         last_seen, experience_level, job_role
  FROM fact_postings
),
sel AS (
  SELECT *, COALESCE(publication_date, first_seen) AS start_date,
         dayname(COALESCE(publication_date, first_seen)) AS weekday,
         CAST(GREATEST(COALESCE(date_diff('day', COALESCE(publication_date, first_seen), last_seen), 0), 0) AS INTEGER) AS days_online
  FROM jobs
),
tech_sel AS (SELECT t.* FROM posting_technologies t WHERE t.job_id IN (SELECT job_id FROM sel)),
req_sel AS (SELECT r.* FROM posting_requirements r WHERE r.job_id IN (SELECT job_id FROM sel)),
real_tech_sel AS (
  SELECT * FROM tech_sel
  WHERE tech_name NOT IN ('Classic Tools / Open Research', 'Klassische Tools / Open Research',
                          'Klassische Tools / Offene Recherche')
)
"""


def _selected(spark: SparkSession, root: str, sel: Selection = Selection()):
    m = read_marts(spark, root)
    chosen = select_postings(m.jobs, m.tech, sel)
    tech_sel, req_sel = _sync_bridges(chosen, m.tech, m.req)
    return m, chosen, tech_sel, req_sel


def read_marts_jobs(spark: SparkSession, root: str) -> DataFrame:
    """The fact table as analysed: lower-case names, lenient publication dates."""
    jobs = read_marts(spark, root).jobs
    return jobs


READ_MARTS_SQL = SELECTED_POSTINGS_CTE.split(",\nsel AS")[0] + """
SELECT j.*, f.posting_count FROM jobs j JOIN fact_postings f USING (job_id)
"""


def role_options(spark: SparkSession, root: str) -> DataFrame:
    """Distinct roles of all postings, offered as a filter."""
    return _role_options(read_marts(spark, root).jobs)


ROLE_OPTIONS_SQL = "SELECT DISTINCT job_role FROM fact_postings WHERE job_role IS NOT NULL"


def city_options(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent locations of all postings, offered as a filter."""
    return _city_options(read_marts(spark, root).jobs, 20)


CITY_OPTIONS_SQL = """
SELECT location, COUNT(*) AS n FROM fact_postings WHERE location IS NOT NULL
GROUP BY location ORDER BY n DESC, location ASC LIMIT 20
"""


def with_lifespan(spark: SparkSession, root: str) -> DataFrame:
    """Each posting's start date, start weekday and days online (publication baseline)."""
    jobs = read_marts(spark, root).jobs
    return _with_lifespan(jobs, "publication").select("job_id", "start_date", "weekday", "days_online")


WITH_LIFESPAN_SQL = SELECTED_POSTINGS_CTE + "SELECT job_id, start_date, weekday, days_online FROM sel"


def filter_status_active(spark: SparkSession, root: str) -> DataFrame:
    """Postings last seen at the latest run, with that date."""
    jobs = read_marts(spark, root).jobs
    return filter_status(jobs, "active").select("job_id", "last_seen")


FILTER_STATUS_ACTIVE_SQL = """
SELECT job_id, last_seen FROM fact_postings
WHERE last_seen = (SELECT MAX(last_seen) FROM fact_postings)
"""


def filter_specific_tech_jobs(spark: SparkSession, root: str) -> DataFrame:
    """Postings that name at least one real technology, not only a fallback label."""
    m = read_marts(spark, root)
    return filter_specific_tech(m.jobs, m.tech).select("job_id", "job_title")


FILTER_SPECIFIC_TECH_SQL = """
SELECT job_id, job_title FROM fact_postings
WHERE job_id IN (SELECT job_id FROM posting_technologies
                 WHERE tech_name NOT IN ('Classic Tools / Open Research', 'Klassische Tools / Open Research',
                                         'Klassische Tools / Offene Recherche'))
"""


def select_postings_default(spark: SparkSession, root: str) -> DataFrame:
    """The default selection: every posting with its lifespan columns."""
    m = read_marts(spark, root)
    return select_postings(m.jobs, m.tech, Selection())


SELECT_POSTINGS_SQL = SELECTED_POSTINGS_CTE + """
SELECT job_id, job_title, company, location, country, first_seen, publication_date, last_seen,
       experience_level, job_role, start_date, weekday, days_online FROM sel
"""


def sync_bridges(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows of active Data Engineer postings, tech and requirement rows together."""
    m = read_marts(spark, root)
    chosen = select_postings(m.jobs, m.tech, Selection(role="Data Engineer", status="active"))
    tech_sel, req_sel = _sync_bridges(chosen, m.tech, m.req)
    return (tech_sel.select(F.lit("tech").alias("kind"), "job_id", F.col("tech_name").alias("name"),
                            F.lit(None).cast("string").alias("category"))
            .unionByName(req_sel.select(F.lit("req").alias("kind"), "job_id",
                                        F.col("requirement_name").alias("name"),
                                        F.col("requirement_category").alias("category"))))


SYNC_BRIDGES_SQL = """
WITH chosen AS (
  SELECT job_id FROM fact_postings
  WHERE job_role = 'Data Engineer' AND last_seen = (SELECT MAX(last_seen) FROM fact_postings)
)
SELECT 'tech' AS kind, job_id, tech_name AS name, CAST(NULL AS VARCHAR) AS category
FROM posting_technologies WHERE job_id IN (SELECT job_id FROM chosen)
UNION ALL
SELECT 'req' AS kind, job_id, requirement_name AS name, requirement_category AS category
FROM posting_requirements WHERE job_id IN (SELECT job_id FROM chosen)
"""


def sample_postings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 selected postings with the smallest job ids, for a preview."""
    _, chosen, _, _ = _selected(spark, root)
    return _sample_postings(chosen, 20)


SAMPLE_POSTINGS_SQL = SELECTED_POSTINGS_CTE + """
SELECT job_id, job_title, company, location, job_role, experience_level, first_seen, last_seen
FROM sel ORDER BY job_id LIMIT 20
"""


def overview_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Postings, most named real technology and floored mean days online."""
    _, chosen, tech_sel, _ = _selected(spark, root)
    return metrics.overview_kpis(chosen, tech_sel)


OVERVIEW_KPIS_SQL = SELECTED_POSTINGS_CTE + """
SELECT (SELECT COUNT(*) FROM sel) AS total_postings,
       COALESCE((SELECT tech_name FROM real_tech_sel WHERE tech_name IS NOT NULL GROUP BY tech_name
                 ORDER BY COUNT(*) DESC, tech_name ASC LIMIT 1), 'N/A') AS top_tech,
       (SELECT CAST(FLOOR(AVG(days_online)) AS BIGINT) FROM sel) AS avg_days_online
"""


def weekday_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean postings per start date for each weekday, Monday to Sunday."""
    m, chosen, _, _ = _selected(spark, root)
    return metrics.weekday_average(chosen, m.jobs)


WEEKDAY_AVERAGE_SQL = SELECTED_POSTINGS_CTE + """
, per_day AS (
  SELECT start_date, COUNT(*) AS n FROM sel
  WHERE start_date IS NOT NULL AND first_seen IS DISTINCT FROM (SELECT MIN(first_seen) FROM jobs)
  GROUP BY start_date
), per_wd AS (SELECT isodow(start_date) AS day_order, AVG(n) AS avg_postings FROM per_day GROUP BY 1),
spine AS (
  SELECT * FROM (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                        ('Friday', 5), ('Saturday', 6), ('Sunday', 7)) AS t(weekday, day_order)
)
SELECT weekday, day_order, avg_postings FROM spine LEFT JOIN per_wd USING (day_order)
"""


def lifespan_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Postings per days-online bucket; all six buckets present."""
    _, chosen, _, _ = _selected(spark, root)
    return metrics.lifespan_histogram(chosen)


LIFESPAN_HISTOGRAM_SQL = SELECTED_POSTINGS_CTE + """
, spine AS (
  SELECT * FROM (VALUES ('0-3 Days', 1, 0, 3), ('4-7 Days', 2, 4, 7), ('8-14 Days', 3, 8, 14),
                        ('15-30 Days', 4, 15, 30), ('31-60 Days', 5, 31, 60),
                        ('2+ Months', 6, 61, 999)) AS t(bucket, bucket_order, lo, hi)
)
SELECT bucket, bucket_order,
       (SELECT COUNT(*) FROM sel WHERE days_online BETWEEN lo AND hi) AS postings
FROM spine
"""


def tech_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Bridge rows per technology label, flagged when it is a fallback label."""
    _, _, tech_sel, _ = _selected(spark, root)
    return metrics.tech_mentions(tech_sel)


TECH_MENTIONS_SQL = SELECTED_POSTINGS_CTE + """
SELECT tech_name, COUNT(*) AS mentions,
       tech_name IN ('Classic Tools / Open Research', 'Klassische Tools / Open Research',
                     'Klassische Tools / Offene Recherche') AS is_fallback
FROM tech_sel WHERE tech_name IS NOT NULL GROUP BY tech_name
"""


def tech_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Share of selected postings naming each top tool, concept or BI tool."""
    _, chosen, tech_sel, _ = _selected(spark, root)
    return metrics.tech_penetration(chosen, tech_sel, 15)


TECH_PENETRATION_SQL = SELECTED_POSTINGS_CTE + """
, m AS (SELECT tech_name, COUNT(*) AS mentions FROM real_tech_sel WHERE tech_name IS NOT NULL GROUP BY 1),
g AS (
  SELECT 'concept' AS group_name, * FROM m
  WHERE tech_name IN ('ETL/ELT', 'Machine Learning', 'Deep Learning', 'NLP', 'Time Series',
                      'LLM & Prompting', 'AI Agents', 'RAG & Vector DBs')
  UNION ALL
  SELECT 'tool', * FROM m
  WHERE tech_name NOT IN ('ETL/ELT', 'Machine Learning', 'Deep Learning', 'NLP', 'Time Series',
                          'LLM & Prompting', 'AI Agents', 'RAG & Vector DBs')
  UNION ALL
  SELECT 'bi', * FROM m WHERE tech_name IN ('Power BI', 'Tableau', 'Looker', 'Metabase', 'Qlik', 'Excel')
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY group_name ORDER BY mentions DESC, tech_name ASC) AS rk FROM g
)
SELECT group_name, tech_name, mentions,
       CASE WHEN (SELECT COUNT(*) FROM sel) = 0 THEN NULL
            ELSE 100.0 * mentions / (SELECT COUNT(*) FROM sel) END AS pct
FROM r WHERE group_name = 'bi' OR rk <= 15
"""


def cloud_share(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of AWS, Azure and GCP and each one's share of the three."""
    _, _, tech_sel, _ = _selected(spark, root)
    return metrics.cloud_share(tech_sel)


CLOUD_SHARE_SQL = SELECTED_POSTINGS_CTE + """
, c AS (SELECT tech_name, COUNT(*) AS mentions FROM tech_sel WHERE tech_name IN ('AWS', 'Azure', 'GCP') GROUP BY 1)
SELECT tech_name, mentions, 100.0 * mentions / SUM(mentions) OVER () AS share_pct FROM c
"""


def top_employers(spark: SparkSession, root: str) -> DataFrame:
    """The ten companies with the most selected postings."""
    _, chosen, _, _ = _selected(spark, root)
    return metrics.top_employers(chosen, 10)


TOP_EMPLOYERS_SQL = SELECTED_POSTINGS_CTE + """
SELECT company, COUNT(*) AS postings FROM sel WHERE company IS NOT NULL
GROUP BY company ORDER BY postings DESC, company ASC LIMIT 10
"""


def top_cities(spark: SparkSession, root: str) -> DataFrame:
    """The ten locations with the most selected postings."""
    _, chosen, _, _ = _selected(spark, root)
    return metrics.top_cities(chosen, 10)


TOP_CITIES_SQL = SELECTED_POSTINGS_CTE + """
SELECT location, COUNT(*) AS postings FROM sel WHERE location IS NOT NULL
GROUP BY location ORDER BY postings DESC, location ASC LIMIT 10
"""


def language_requirements(spark: SparkSession, root: str) -> DataFrame:
    """Requirement rows per name in language categories."""
    _, _, _, req_sel = _selected(spark, root)
    return metrics.language_requirements(req_sel)


LANGUAGE_REQUIREMENTS_SQL = SELECTED_POSTINGS_CTE + """
SELECT requirement_name, COUNT(*) AS postings FROM req_sel
WHERE contains(upper(requirement_category), 'LANG') GROUP BY requirement_name
"""


def education_requirements(spark: SparkSession, root: str) -> DataFrame:
    """The five most requested education, degree or qualification requirements."""
    _, _, _, req_sel = _selected(spark, root)
    return metrics.education_requirements(req_sel, 5)


EDUCATION_REQUIREMENTS_SQL = SELECTED_POSTINGS_CTE + """
SELECT requirement_name, COUNT(*) AS postings FROM req_sel
WHERE upper(requirement_category) IN ('EDUCATION', 'DEGREE', 'QUALIFICATION') AND requirement_name IS NOT NULL
GROUP BY requirement_name ORDER BY postings DESC, requirement_name ASC LIMIT 5
"""


def company_posting_lifecycle(spark: SparkSession, root: str) -> DataFrame:
    """Per employer: postings, postings still open, mean days online, first and last start."""
    m, chosen, _, _ = _selected(spark, root)
    return metrics.company_posting_lifecycle(chosen, m.jobs)


COMPANY_POSTING_LIFECYCLE_SQL = SELECTED_POSTINGS_CTE + """
SELECT company, COUNT(*) AS postings,
       COUNT(*) FILTER (WHERE last_seen = (SELECT MAX(last_seen) FROM jobs)) AS active,
       AVG(days_online) AS avg_days_online, MIN(start_date) AS first_start, MAX(start_date) AS last_start
FROM sel WHERE company IS NOT NULL GROUP BY company
"""


def requirement_share_by_role(spark: SparkSession, root: str) -> DataFrame:
    """Share of each role's postings asking for each requirement."""
    m = read_marts(spark, root)
    return metrics.requirement_share_by_role(m.jobs, m.req)


REQUIREMENT_SHARE_BY_ROLE_SQL = """
WITH roles AS (SELECT job_role, COUNT(*) AS n FROM fact_postings GROUP BY job_role),
pairs AS (SELECT DISTINCT job_id, requirement_name FROM posting_requirements)
SELECT f.job_role, p.requirement_name, COUNT(DISTINCT p.job_id) AS postings,
       100.0 * COUNT(DISTINCT p.job_id) / ANY_VALUE(r.n) AS pct
FROM pairs p JOIN fact_postings f USING (job_id) JOIN roles r ON r.job_role IS NOT DISTINCT FROM f.job_role
GROUP BY f.job_role, p.requirement_name
"""


def approx_lifespan_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 90th percentile of days online per role."""
    _, chosen, _, _ = _selected(spark, root)
    return metrics.approx_lifespan_quantiles(chosen)


def weekly_tech_demand(spark: SparkSession, root: str) -> DataFrame:
    """Per Monday-started week and technology: postings naming it and their share of the week."""
    m = read_marts(spark, root)
    return metrics.weekly_tech_demand(_with_lifespan(m.jobs, "publication"), m.tech)


WEEKLY_TECH_DEMAND_SQL = SELECTED_POSTINGS_CTE + """
, starts AS (SELECT job_id, CAST(date_trunc('week', start_date) AS DATE) AS week_start FROM sel
             WHERE start_date IS NOT NULL),
per_week AS (SELECT week_start, COUNT(DISTINCT job_id) AS n FROM starts GROUP BY 1),
tagged AS (
  SELECT s.week_start, t.tech_name, COUNT(DISTINCT t.job_id) AS postings
  FROM posting_technologies t JOIN starts s USING (job_id)
  WHERE t.tech_name NOT IN ('Classic Tools / Open Research', 'Klassische Tools / Open Research',
                            'Klassische Tools / Offene Recherche')
  GROUP BY 1, 2
)
SELECT week_start, tech_name, postings, 100.0 * postings / n AS share_pct FROM tagged JOIN per_week USING (week_start)
"""


def assign_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Each selected posting's week label ('current', 'previous' or NULL) with the week bounds."""
    _, chosen, _, _ = _selected(spark, root)
    return weekly.assign_weeks(chosen).select(
        "job_id", "start_date", "week", "cur_from", "cur_to", "prev_from", "prev_to")


ASSIGN_WEEKS_SQL = SELECTED_POSTINGS_CTE + """
, m AS (SELECT MAX(start_date) AS m FROM sel)
SELECT job_id, start_date,
       CASE WHEN start_date BETWEEN m - 6 AND m THEN 'current'
            WHEN start_date BETWEEN m - 13 AND m - 7 THEN 'previous' END AS week,
       strftime(m - 6, '%d.%m.%Y') AS cur_from, strftime(m, '%d.%m.%Y') AS cur_to,
       strftime(m - 13, '%d.%m.%Y') AS prev_from, strftime(m - 7, '%d.%m.%Y') AS prev_to
FROM sel, m
"""

_WEEKS_CTE = SELECTED_POSTINGS_CTE + """
, m AS (SELECT MAX(start_date) AS m FROM sel),
wk AS (
  SELECT sel.*, CASE WHEN start_date BETWEEN m - 6 AND m THEN 'current'
                     WHEN start_date BETWEEN m - 13 AND m - 7 THEN 'previous' END AS week
  FROM sel, m
)
"""


def weekly_kpis(spark: SparkSession, root: str) -> DataFrame:
    """This week against last week: volume, mean days online and distinct companies."""
    _, chosen, _, _ = _selected(spark, root)
    return weekly.weekly_kpis(weekly.assign_weeks(chosen))


WEEKLY_KPIS_SQL = _WEEKS_CTE + """
, k AS (
  SELECT COUNT(*) AS rows_,
         COUNT(*) FILTER (WHERE week = 'current') AS cur_n,
         COUNT(*) FILTER (WHERE week = 'previous') AS prev_n,
         COALESCE(AVG(days_online) FILTER (WHERE week = 'current'), 0) AS cur_avg_days,
         COALESCE(AVG(days_online) FILTER (WHERE week = 'previous'), 0) AS prev_avg_days,
         COUNT(DISTINCT company) FILTER (WHERE week = 'current') AS cur_companies,
         COUNT(DISTINCT company) FILTER (WHERE week = 'previous') AS prev_companies
  FROM wk
)
SELECT cur_n, prev_n, cur_n - prev_n AS delta_n, cur_avg_days, prev_avg_days,
       cur_avg_days - prev_avg_days AS delta_avg_days, cur_companies, prev_companies,
       cur_companies - prev_companies AS delta_companies
FROM k WHERE rows_ > 0
"""


def weekly_tech_shift(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of the 12 top real technologies this week and last week."""
    _, chosen, tech_sel, _ = _selected(spark, root)
    return weekly.weekly_tech_shift(weekly.assign_weeks(chosen), tech_sel, 12)


WEEKLY_TECH_SHIFT_SQL = _WEEKS_CTE + """
, c AS (
  SELECT t.tech_name, COUNT(*) FILTER (WHERE w.week = 'current') AS cur,
         COUNT(*) FILTER (WHERE w.week = 'previous') AS prev
  FROM real_tech_sel t JOIN wk w USING (job_id)
  WHERE w.week IS NOT NULL AND t.tech_name IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c WHERE cur + prev > 0 ORDER BY cur + prev DESC, tech_name ASC LIMIT 12)
SELECT tech_name, 'current' AS week, cur AS mentions FROM top
UNION ALL SELECT tech_name, 'previous', prev FROM top
"""


def weekly_city_shift(spark: SparkSession, root: str) -> DataFrame:
    """Postings in the 8 top cities this week and last week."""
    _, chosen, _, _ = _selected(spark, root)
    return weekly.weekly_city_shift(weekly.assign_weeks(chosen), 8)


WEEKLY_CITY_SHIFT_SQL = _WEEKS_CTE + """
, c AS (
  SELECT location, COUNT(*) FILTER (WHERE week = 'current') AS cur,
         COUNT(*) FILTER (WHERE week = 'previous') AS prev
  FROM wk WHERE week IS NOT NULL AND location IS NOT NULL GROUP BY 1
), top AS (SELECT * FROM c WHERE cur + prev > 0 ORDER BY cur + prev DESC, location ASC LIMIT 8)
SELECT location, 'current' AS week, cur AS postings FROM top
UNION ALL SELECT location, 'previous', prev FROM top
"""


def tech_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often each of the 10 top technologies appears with each other one."""
    _, _, tech_sel, _ = _selected(spark, root)
    return deepdive.tech_cooccurrence(tech_sel, 10)


TECH_COOCCURRENCE_SQL = SELECTED_POSTINGS_CTE + """
, p AS (SELECT DISTINCT job_id, tech_name FROM real_tech_sel WHERE tech_name IS NOT NULL),
top AS (SELECT tech_name, COUNT(*) AS n FROM p GROUP BY 1 ORDER BY n DESC, tech_name ASC LIMIT 10),
pt AS (SELECT p.* FROM p JOIN top USING (tech_name))
SELECT a.tech_name AS tech_a, b.tech_name AS tech_b, COUNT(*) AS joint,
       100.0 * COUNT(*) / ANY_VALUE(top.n) AS pct
FROM pt a JOIN pt b USING (job_id) JOIN top ON top.tech_name = a.tech_name
WHERE (SELECT COUNT(*) FROM top) >= 2
GROUP BY 1, 2
"""


def seniority_penetration(spark: SparkSession, root: str) -> DataFrame:
    """Share of postings per title tier naming each of the 5 top technologies."""
    _, chosen, tech_sel, _ = _selected(spark, root)
    return deepdive.seniority_penetration(chosen, tech_sel, 5)


SENIORITY_PENETRATION_SQL = SELECTED_POSTINGS_CTE + """
, tiers AS (
  SELECT job_id, CASE
    WHEN contains(lower(job_title), 'senior') OR contains(lower(job_title), 'lead')
      OR contains(lower(job_title), 'principal') OR contains(lower(job_title), 'head')
      OR contains(lower(job_title), 'erfahren') THEN 'Senior / Lead'
    WHEN contains(lower(job_title), 'junior') OR contains(lower(job_title), 'trainee')
      OR contains(lower(job_title), 'einsteiger') OR contains(lower(job_title), 'entry') THEN 'Junior'
    ELSE 'Regular / Mid-Level' END AS tier
  FROM sel
), tt AS (SELECT tier, COUNT(*) AS n FROM tiers GROUP BY 1),
r AS (SELECT * FROM real_tech_sel WHERE tech_name IS NOT NULL),
top AS (SELECT tech_name FROM r GROUP BY 1 ORDER BY COUNT(*) DESC, tech_name ASC LIMIT 5)
SELECT tiers.tier, r.tech_name, COUNT(*) AS mentions, 100.0 * COUNT(*) / ANY_VALUE(tt.n) AS pct
FROM r JOIN top USING (tech_name) JOIN tiers USING (job_id) JOIN tt ON tt.tier = tiers.tier
GROUP BY 1, 2
"""


def workplace_share(spark: SparkSession, root: str) -> DataFrame:
    """Remote, hybrid and on-site split of postings in the 8 top cities."""
    _, chosen, _, _ = _selected(spark, root)
    return deepdive.workplace_share(chosen, 8)


WORKPLACE_SHARE_SQL = SELECTED_POSTINGS_CTE + """
, modes AS (
  SELECT location, CASE
    WHEN contains(lower(job_title), 'remote') OR contains(lower(job_title), 'homeoffice')
      OR contains(lower(job_title), 'home office') OR contains(lower(job_title), 'telearbeit')
      OR contains(lower(job_title), 'vollremote') THEN 'Full Remote'
    WHEN contains(lower(job_title), 'hybrid') OR contains(lower(job_title), 'teilzeit ho')
      OR contains(lower(job_title), 'flexibel') OR contains(lower(job_title), 'vor ort/ho') THEN 'Hybrid'
    ELSE 'On-Site / Unspecified' END AS mode
  FROM sel WHERE location IS NOT NULL
), top AS (SELECT location, COUNT(*) AS n FROM modes GROUP BY 1 ORDER BY n DESC, location ASC LIMIT 8)
SELECT location, mode, COUNT(*) AS postings, 100.0 * COUNT(*) / ANY_VALUE(top.n) AS share_pct
FROM modes JOIN top USING (location) GROUP BY 1, 2
"""


def daily_active_pool(spark: SparkSession, root: str) -> DataFrame:
    """Postings online on each day from the first crawl day to the latest start."""
    m, chosen, _, _ = _selected(spark, root)
    return deepdive.daily_active_pool(chosen, m.jobs)


DAILY_ACTIVE_POOL_SQL = SELECTED_POSTINGS_CTE + """
, b AS (SELECT (SELECT MIN(first_seen) FROM jobs) AS f, (SELECT MAX(start_date) FROM sel) AS e),
days AS (SELECT CAST(d AS DATE) AS day FROM b, range(b.f, b.e + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d) WHERE b.f <= b.e)
SELECT day, (SELECT COUNT(*) FROM sel, b
             WHERE start_date IS NOT NULL AND last_seen IS NOT NULL
               AND GREATEST(start_date, b.f) <= day AND day <= last_seen) AS active
FROM days
"""


def daily_net_change(spark: SparkSession, root: str) -> DataFrame:
    """Day-over-day change of the postings online."""
    m, chosen, _, _ = _selected(spark, root)
    return deepdive.daily_net_change(deepdive.daily_active_pool(chosen, m.jobs))


DAILY_NET_CHANGE_SQL = SELECTED_POSTINGS_CTE + """
, b AS (SELECT (SELECT MIN(first_seen) FROM jobs) AS f, (SELECT MAX(start_date) FROM sel) AS e),
days AS (SELECT CAST(d AS DATE) AS day FROM b, range(b.f, b.e + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d) WHERE b.f <= b.e),
pool AS (
  SELECT day, (SELECT COUNT(*) FROM sel, b
               WHERE start_date IS NOT NULL AND last_seen IS NOT NULL
                 AND GREATEST(start_date, b.f) <= day AND day <= last_seen) AS active
  FROM days
), diffs AS (SELECT day, active, active - LAG(active) OVER (ORDER BY day) AS net_change FROM pool)
SELECT * FROM diffs WHERE net_change IS NOT NULL
"""


def skill_demand_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Share of each top city's postings naming each top technology."""
    _, chosen, tech_sel, _ = _selected(spark, root)
    return metrics.skill_demand_by_city(chosen, tech_sel, 10, 10)


SKILL_DEMAND_BY_CITY_SQL = SELECTED_POSTINGS_CTE + """
, loc AS (SELECT job_id, location FROM sel WHERE location IS NOT NULL),
tc AS (SELECT location, COUNT(*) AS n FROM loc GROUP BY 1 ORDER BY n DESC, location ASC LIMIT 10),
p AS (SELECT DISTINCT job_id, tech_name FROM real_tech_sel WHERE tech_name IS NOT NULL),
tt AS (SELECT tech_name FROM p GROUP BY 1 ORDER BY COUNT(*) DESC, tech_name ASC LIMIT 10)
SELECT loc.location, p.tech_name, COUNT(*) AS postings, 100.0 * COUNT(*) / ANY_VALUE(tc.n) AS pct
FROM p JOIN tt USING (tech_name) JOIN loc USING (job_id) JOIN tc ON tc.location = loc.location
GROUP BY 1, 2
"""


def posting_survival(spark: SparkSession, root: str) -> DataFrame:
    """Share of each role's postings still online after a number of days."""
    return metrics.posting_survival(_with_lifespan(read_marts(spark, root).jobs))


POSTING_SURVIVAL_SQL = SELECTED_POSTINGS_CTE + """
, seen AS (SELECT f.job_role, s.days_online AS day, f.last_seen = (SELECT MAX(last_seen) FROM fact_postings) AS still_open
           FROM sel s JOIN fact_postings f USING (job_id) WHERE f.last_seen IS NOT NULL),
ends AS (SELECT job_role, day, COUNT(*) AS ended FROM seen WHERE NOT still_open GROUP BY ALL),
risk AS (SELECT e.*, (SELECT COUNT(*) FROM seen s WHERE s.job_role = e.job_role AND s.day >= e.day) AS at_risk FROM ends e)
SELECT job_role, CAST(day AS INTEGER) AS day, at_risk, ended,
       (SELECT PRODUCT(1 - q.ended / q.at_risk) FROM risk q WHERE q.job_role = r.job_role AND q.day <= r.day) AS survival
FROM risk r
"""


def market_cube(spark: SparkSession, root: str) -> DataFrame:
    """Headline numbers for every combination of role, city and level, stored as a table for the dashboard."""
    m, chosen, tech_sel, _ = _selected(spark, root)
    cube = metrics.market_cube(chosen, tech_sel, m.jobs.agg(F.max("last_seen")).scalar())
    out = job_dir(spark, "market-cube", root)
    versioned.write_version(cube, out)
    return versioned.read_latest(spark, out)


MARKET_CUBE_SQL = SELECTED_POSTINGS_CTE + """
, cells AS (
  SELECT job_role, location, experience_level, COUNT(*) AS postings,
         COUNT(*) FILTER (WHERE last_seen = (SELECT MAX(last_seen) FROM fact_postings)) AS active,
         COUNT(DISTINCT company) AS companies, CAST(FLOOR(AVG(days_online)) AS BIGINT) AS avg_days_online
  FROM sel GROUP BY CUBE (job_role, location, experience_level)
), named AS (
  SELECT c.job_role, c.location, c.experience_level, t.tech_name, COUNT(*) AS n
  FROM cells c
  JOIN sel s ON (c.job_role IS NULL OR c.job_role = s.job_role) AND (c.location IS NULL OR c.location = s.location)
            AND (c.experience_level IS NULL OR c.experience_level = s.experience_level)
  JOIN real_tech_sel t ON t.job_id = s.job_id
  GROUP BY ALL
), top AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY job_role, location, experience_level ORDER BY n DESC, tech_name) AS place FROM named
)
SELECT c.job_role, c.location, c.experience_level, c.postings, c.active, c.companies,
       COALESCE(t.tech_name, 'N/A') AS top_tech, c.avg_days_online
FROM cells c LEFT JOIN top t ON t.place = 1 AND t.job_role IS NOT DISTINCT FROM c.job_role
  AND t.location IS NOT DISTINCT FROM c.location AND t.experience_level IS NOT DISTINCT FROM c.experience_level
"""


def competing_openings(spark: SparkSession, root: str) -> DataFrame:
    """Per posting, other employers' postings for the same role and city that were online with it."""
    return competition.competing_openings(_selected(spark, root)[1])


COMPETING_OPENINGS_SQL = SELECTED_POSTINGS_CTE + """
, online AS (SELECT * FROM sel WHERE last_seen >= start_date)
SELECT a.job_id, a.job_role, a.location, COUNT(b.job_id) AS competing_postings, COUNT(DISTINCT b.company) AS competing_companies
FROM online a LEFT JOIN online b ON a.job_role = b.job_role AND a.location = b.location AND a.company <> b.company
  AND a.start_date <= b.last_seen AND b.start_date <= a.last_seen
GROUP BY a.job_id, a.job_role, a.location
"""


def hiring_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Weeks in which an employer advertised far more jobs than usual for it."""
    return trends.hiring_bursts(_selected(spark, root)[1])


def demand_shifts(spark: SparkSession, root: str) -> DataFrame:
    """Periods between which the demand for a technology rose or fell to a new level."""
    m, chosen, _, _ = _selected(spark, root)
    return trends.demand_shifts(chosen, m.tech)
