"""Loading the gold tables and the dashboard's cascading selection.

``read_marts`` gives the three analysis inputs: ``jobs`` (the fact table with
publication dates parsed), ``tech`` and ``req`` (the two bridges).
``select_postings`` applies the filters in their fixed order and adds the
lifespan columns every metric uses. Global anchors such as the latest run
date are scalar subqueries: Spark computes them once as a one-row partial
aggregate and never joins them against posting rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.functions.dates import days_between, parse_iso_date, weekday_name
from jobscope.sources import tables

JOB_COLUMNS = [
    "job_id", "job_title", "company", "location", "country", "first_seen",
    "publication_date", "last_seen", "experience_level", "job_role", "posting_count",
]


@dataclass(frozen=True)
class Marts:
    jobs: DataFrame
    tech: DataFrame
    req: DataFrame


#: Names under which a fact table may hold a column; the first that it has counts.
ALIASES = {"last_seen": ["last_seen", "last_seen_at", "scraped_at"], "job_title": ["title", "job_title"]}


def prepare_jobs(fact: DataFrame) -> DataFrame:
    """Lower-case and unify column names, and parse publication dates leniently."""
    jobs = fact.toDF(*[c.lower() for c in fact.columns])
    for column, names in ALIASES.items():
        found = next((n for n in names if n in jobs.columns), None)
        if found and found != column:
            jobs = jobs.drop(column).withColumnRenamed(found, column)
    if "last_seen" in jobs.columns:
        jobs = jobs.withColumn("last_seen", F.col("last_seen").cast("date"))
    pub = F.col("publication_date")
    if dict(jobs.dtypes).get("publication_date") == "string":
        pub = parse_iso_date(pub)
    return jobs.withColumn("publication_date", pub.cast("date"))


def read_marts(spark: SparkSession, root: str) -> Marts:
    """The fact table and both bridges under ``root``, ready for analysis."""
    jobs = prepare_jobs(tables.fact_postings(spark, root))
    tech = tables.posting_technologies(spark, root)
    req = tables.posting_requirements(spark, root)
    return Marts(jobs, tech.toDF(*[c.lower() for c in tech.columns]),
                 req.toDF(*[c.lower() for c in req.columns]))


def with_lifespan(jobs: DataFrame, baseline: str = "publication") -> DataFrame:
    """Add ``start_date``, ``weekday`` and ``days_online``.

    With the ``publication`` baseline a posting starts at its publication
    date, else when it was first seen; with ``first_seen`` it always starts
    when first seen. Days online run to ``last_seen``; negative or missing
    spans count as 0.
    """
    if baseline == "publication":
        start = F.coalesce(F.col("publication_date"), F.col("first_seen"))
    elif baseline == "first_seen":
        start = F.col("first_seen")
    else:
        raise ValueError(f"unknown lifespan baseline {baseline!r}")
    return (jobs.withColumn("start_date", start)
                .withColumn("weekday", weekday_name(F.col("start_date")))
                .withColumn("days_online", days_between(F.col("last_seen"), F.col("start_date"))))


def filter_has_publication_date(jobs: DataFrame) -> DataFrame:
    return jobs.filter(F.col("publication_date").isNotNull())


def filter_role(jobs: DataFrame, role: str | None) -> DataFrame:
    return jobs if role in (None, "all") else jobs.filter(F.col("job_role") == role)


def real_tech(tech: DataFrame, fallback_labels=tuple(vocab.FALLBACK_LABELS)) -> DataFrame:
    """Bridge rows naming a real technology, not a fallback label."""
    return tech.filter(~F.col("tech_name").isin(*fallback_labels))


def filter_specific_tech(jobs: DataFrame, tech: DataFrame) -> DataFrame:
    """Postings with at least one real technology; each kept once (semi-join)."""
    return jobs.join(real_tech(tech).select("job_id"), "job_id", "left_semi")


def filter_cities(jobs: DataFrame, cities) -> DataFrame:
    return jobs.filter(F.col("location").isin(*cities)) if cities else jobs


def filter_status(jobs: DataFrame, status: str, all_jobs: DataFrame | None = None) -> DataFrame:
    """``active``: last seen at the latest run of all postings; ``inactive``: earlier.

    The latest run is the maximum ``last_seen`` of ``all_jobs`` (default:
    ``jobs``). A NULL ``last_seen`` is in neither group.
    """
    if status in (None, "all"):
        return jobs
    anchor = (all_jobs if all_jobs is not None else jobs).agg(F.max("last_seen")).scalar()
    if status == "active":
        return jobs.filter(F.col("last_seen") == anchor)
    if status == "inactive":
        return jobs.filter(F.col("last_seen") < anchor)
    raise ValueError(f"unknown status {status!r}")


def exclude_partial_day(jobs: DataFrame, as_of: dt.date) -> DataFrame:
    """Keep postings that started before ``as_of``; NULL starts are dropped."""
    return jobs.filter(F.col("start_date") < F.lit(as_of))


@dataclass(frozen=True)
class Selection:
    """The dashboard's filter settings; the defaults keep every posting."""

    require_publication: bool = False
    role: str = "all"
    specific_tech: bool = False
    cities: tuple = field(default_factory=tuple)
    status: str = "all"
    baseline: str = "publication"
    exclude_today: bool = False
    as_of: dt.date = dt.date(2024, 3, 31)


def select_postings(jobs: DataFrame, tech: DataFrame, sel: Selection = Selection()) -> DataFrame:
    """Apply the selection filters in order and add the lifespan columns."""
    out = jobs
    if sel.require_publication:
        out = filter_has_publication_date(out)
    out = filter_role(out, sel.role)
    if sel.specific_tech:
        out = filter_specific_tech(out, tech)
    out = filter_cities(out, list(sel.cities))
    out = filter_status(out, sel.status, all_jobs=jobs)
    out = with_lifespan(out, sel.baseline)
    if sel.exclude_today:
        out = exclude_partial_day(out, sel.as_of)
    return out.drop("posting_count")


def sync_bridges(selected: DataFrame, tech: DataFrame, req: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Restrict both bridges to the selected postings (semi-joins on job_id)."""
    keys = selected.select("job_id")
    return (tech.join(keys, "job_id", "left_semi"), req.join(keys, "job_id", "left_semi"))


def role_options(jobs: DataFrame) -> DataFrame:
    """Distinct non-NULL roles of all postings."""
    return jobs.select("job_role").where(F.col("job_role").isNotNull()).distinct()


def top_counts(df: DataFrame, key: str, k: int | None, count_name: str = "n") -> DataFrame:
    """Rows per non-NULL ``key``, the ``k`` largest by count then key (binary)."""
    counted = (df.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.count(F.lit(1)).alias(count_name)))
    ordered = counted.orderBy(F.col(count_name).desc(), F.col(key).asc())
    return ordered.limit(k) if k is not None else ordered


def city_options(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent locations of all postings."""
    return top_counts(jobs, "location", k, "n")


def sample_postings(selected: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` postings with the smallest job ids, for a preview table."""
    cols = ["job_id", "job_title", "company", "location", "job_role", "experience_level",
            "first_seen", "last_seen"]
    return selected.select(*[c for c in cols if c in selected.columns]).orderBy("job_id").limit(n)
