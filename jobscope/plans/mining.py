"""Graph, similarity and learning jobs over the pool and its pages under ``root``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobscope.operators import bundles, employers, neardup, paths, related, relisting, textmodel
from jobscope.operators.pages import main_page_text
from jobscope.operators.selection import read_marts, select_postings
from jobscope.plans.dashboard import SELECTED_POSTINGS_CTE
from jobscope.sources import tables


def relisting_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of pool links that share a chiffre code or an external URL."""
    return relisting.relisting_components(tables.master_pool(spark, root))


def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    """Groups of main pages whose texts are near copies (Jaccard similarity of word 5-shingles >= 0.8)."""
    return neardup.near_duplicate_groups(main_page_text(tables.page_html(spark, root)))


def experience_text_model(spark: SparkSession, root: str) -> DataFrame:
    """A text classifier's experience level for postings the rules leave Regular."""
    return textmodel.experience_text_model(tables.master_pool(spark, root), tables.page_html(spark, root))


def skill_bundles(spark: SparkSession, root: str) -> DataFrame:
    """Sets of technologies that many postings name together, with support and lift."""
    return bundles.skill_bundles(tables.fact_postings(spark, root), tables.posting_technologies(spark, root))


def merge_employer_names(spark: SparkSession, root: str) -> DataFrame:
    """Spellings of company names that mean the same employer."""
    return employers.merge_employer_names(tables.fact_postings(spark, root))


def related_skills(spark: SparkSession, root: str) -> DataFrame:
    """The ten technologies closest to each one, by random walks over postings."""
    return related.related_skills(tables.fact_postings(spark, root), tables.posting_technologies(spark, root))


RELATED_SKILLS_SQL = SELECTED_POSTINGS_CTE.replace("WITH", "WITH RECURSIVE", 1) + """
, named AS (
  SELECT DISTINCT job_id, tech_name AS skill FROM real_tech_sel
  WHERE tech_name IN (SELECT tech_name FROM real_tech_sel GROUP BY tech_name HAVING COUNT(DISTINCT job_id) >= 10)
), skills AS (SELECT skill, COUNT(*) AS postings FROM named GROUP BY skill),
sizes AS (SELECT job_id, COUNT(*) AS size FROM named GROUP BY job_id),
moves AS (
  SELECT a.skill, b.skill AS other, COUNT(*) AS together, SUM(CAST(1 AS DOUBLE) / size) / ANY_VALUE(postings) AS share
  FROM named a JOIN named b USING (job_id) JOIN sizes USING (job_id) JOIN skills s ON s.skill = a.skill
  GROUP BY a.skill, b.skill
), walks AS (
  SELECT 1 AS steps, skill, other, share FROM moves
  UNION ALL
  SELECT w.steps + 1, w.skill, m.other, SUM(w.share * m.share)
  FROM walks w JOIN moves m ON m.skill = w.other WHERE w.steps < 6
  GROUP BY w.steps + 1, w.skill, m.other
), ends AS (
  SELECT skill, other, SUM(share * POWER(CAST(0.5 AS DOUBLE), LEAST(steps, 5))) AS share
  FROM walks WHERE skill <> other GROUP BY skill, other
), close AS (
  SELECT e.skill, e.other AS related_skill,
         ROUND(e.share * (SELECT SUM(postings) FROM skills) / s.postings, 6) AS affinity, COALESCE(m.together, 0) AS together
  FROM ends e JOIN skills s ON s.skill = e.other LEFT JOIN moves m ON m.skill = e.skill AND m.other = e.other
), placed AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY skill ORDER BY affinity DESC, related_skill) AS place FROM close
)
SELECT * FROM placed WHERE place <= 10
"""


def career_paths(spark: SparkSession, root: str) -> DataFrame:
    """Orders in which employers first name two or three technologies."""
    m = read_marts(spark, root)
    return paths.career_paths(select_postings(m.jobs, m.tech), m.tech)


CAREER_PATHS_SQL = SELECTED_POSTINGS_CTE + """
, adopted AS (
  SELECT s.company, t.tech_name AS tech, MIN(s.start_date) AS day
  FROM sel s JOIN real_tech_sel t ON t.job_id = s.job_id
  WHERE s.company IS NOT NULL AND s.start_date IS NOT NULL AND t.tech_name IS NOT NULL
  GROUP BY s.company, t.tech_name
), enough AS (SELECT GREATEST(5, CEIL(COUNT(DISTINCT company) / 100)) AS least FROM adopted),
one AS (SELECT tech, COUNT(*) AS employers FROM adopted GROUP BY tech),
two AS (
  SELECT a.tech AS a, b.tech AS b, COUNT(*) AS employers, MEDIAN(date_diff('day', a.day, b.day)) AS median_days
  FROM adopted a JOIN adopted b ON a.company = b.company AND a.day < b.day
  GROUP BY a.tech, b.tech
), three AS (
  SELECT a.tech AS a, b.tech AS b, c.tech AS c, COUNT(*) AS employers, MEDIAN(date_diff('day', a.day, c.day)) AS median_days
  FROM adopted a JOIN adopted b ON a.company = b.company AND a.day < b.day
  JOIN adopted c ON b.company = c.company AND b.day < c.day
  GROUP BY a.tech, b.tech, c.tech
)
SELECT a || ' > ' || b AS path, 2 AS steps, two.employers, two.employers / one.employers AS went_on, median_days
FROM two JOIN one ON one.tech = a WHERE two.employers >= (SELECT least FROM enough)
UNION ALL
SELECT a || ' > ' || b || ' > ' || c, 3, three.employers, three.employers / two.employers, three.median_days
FROM three JOIN two USING (a, b) WHERE three.employers >= (SELECT least FROM enough)
"""
