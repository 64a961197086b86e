"""Staging and the star schema built from the enriched pool.

Staging renames pool columns, adds geo fields and keeps one row per
``job_id``. The newest row per key is picked with ``min_by`` over an
ordering struct, an aggregate with a map-side partial phase: a relisted code
shared by a third of all rows is reduced in every task before the shuffle,
where a window would sort all of those rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.functions.dates import parse_iso_date
from jobscope.functions.geo import clean_city, extract_postal_code, infer_country
from jobscope.functions.text import classify_role

STAGING_COLUMNS = [
    "job_id", "job_title", "company", "original_location", "experience_level", "salary",
    "first_seen", "publication_date", "last_seen", "job_link", "technologies",
    "matches_wirtschaftsinformatik", "matches_informatik", "matches_mathematik_statistik",
    "verlangt_studium", "requires_phd", "eu_ai_act_relevant", "data_governance_required",
    "focuses_on_data_quality", "postal_code", "clean_city", "country",
]

FACT_COLUMNS = [
    "job_id", "job_title", "company", "location", "country", "first_seen", "publication_date",
    "last_seen", "experience_level", "job_role", "posting_count",
]


def job_id(chiffre: Column, link: Column) -> Column:
    """The chiffre code when it is a real value, else the link."""
    real = chiffre.isNotNull() & ~chiffre.isin(vocab.NOT_SPECIFIED, "")
    return F.when(real, chiffre).otherwise(link)


def newest_first(last_seen: Column, link: Column) -> Column:
    """Ordering key whose minimum is the newest row: latest ``last_seen``
    first (NULL counts as oldest), then the smallest link."""
    return F.struct(last_seen.isNull().alias("no_date"), (-F.unix_date(last_seen)).alias("age"),
                    link.alias("link"))


def latest_per_key(df: DataFrame, key: str, order: str, tie: str) -> DataFrame:
    """The row with the newest ``order`` per ``key`` (NULL oldest; ties to the
    smallest ``tie``), as an aggregate that combines rows before the shuffle."""
    rest = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min_by(F.struct(*rest), newest_first(F.col(order), F.col(tie))).alias("r"))
    return picked.select(key, *[F.col("r")[c].alias(c) for c in rest])


def geo_fields(location: Column) -> dict[str, Column]:
    code = extract_postal_code(location)
    return {"postal_code": code, "clean_city": clean_city(location), "country": infer_country(code)}


def geo_from_location(pool: DataFrame) -> DataFrame:
    """Postal code, city and country for each distinct pool location."""
    locations = pool.select("location").distinct()
    return locations.select("location", *[c.alias(n) for n, c in geo_fields(F.col("location")).items()])


def latest_per_job_id(pool: DataFrame) -> DataFrame:
    """Winning link and pool row count for each job id."""
    keyed = pool.select(job_id(F.col("chiffrenummer"), F.col("link")).alias("job_id"), "link", "last_seen")
    return keyed.groupBy("job_id").agg(
        F.min_by("link", newest_first(F.col("last_seen"), F.col("link"))).alias("job_link"),
        F.count(F.lit(1)).alias("n_links"))


def stage_postings(pool: DataFrame) -> DataFrame:
    """Clean staging view of the pool, one row per job id."""
    geo = geo_fields(F.col("location"))
    renamed = pool.select(
        job_id(F.col("chiffrenummer"), F.col("link")).alias("job_id"),
        F.col("title").alias("job_title"),
        "company",
        F.col("location").alias("original_location"),
        "experience_level",
        F.col("salary_extracted").alias("salary"),
        "first_seen",
        parse_iso_date(F.col("published_at")).alias("publication_date"),
        "last_seen",
        F.col("link").alias("job_link"),
        "technologies",
        "matches_wirtschaftsinformatik", "matches_informatik", "matches_mathematik_statistik",
        "verlangt_studium", "requires_phd", "eu_ai_act_relevant", "data_governance_required",
        "focuses_on_data_quality",
        *[c.alias(n) for n, c in geo.items()],
    )
    return latest_per_key(renamed, "job_id", "last_seen", "job_link").select(*STAGING_COLUMNS)


def classify_roles(staging: DataFrame) -> DataFrame:
    return staging.select("job_id", classify_role(F.col("job_title")).alias("job_role"))


def build_fact_postings(staging: DataFrame) -> DataFrame:
    """Fact table: one row per staged posting with its role and a unit count."""
    return staging.select(
        "job_id", "job_title", "company", F.col("clean_city").alias("location"), "country",
        "first_seen", "publication_date", "last_seen", "experience_level",
        classify_role(F.col("job_title")).alias("job_role"),
        F.lit(1).cast("int").alias("posting_count"),
    )


def build_technology_bridge(staging: DataFrame) -> DataFrame:
    """One row per technology element, trimmed; JSON text arrays are parsed.

    NULL or empty arrays and NULL elements give no rows; repeated elements
    give repeated rows.
    """
    techs = F.col("technologies")
    if dict(staging.dtypes).get("technologies") == "string":
        techs = F.from_json(techs, "array<string>")
    return (staging.select("job_id", F.explode(techs).alias("t"))
            .where(F.col("t").isNotNull())
            .select("job_id", F.trim(F.col("t")).alias("tech_name")))


def build_requirement_bridge(staging: DataFrame, spec=vocab.REQUIREMENT_BRIDGE) -> DataFrame:
    """One row per posting and true requirement flag, named and categorised."""
    names = {flag: name for flag, name, _ in spec}
    long = staging.select("job_id", *[F.col(flag).alias(names[flag]) for flag in names]).unpivot(
        ["job_id"], list(names.values()), "requirement_name", "flag")
    category = None
    for _, name, cat in spec:
        cond = F.col("requirement_name") == name
        category = F.when(cond, F.lit(cat)) if category is None else category.when(cond, F.lit(cat))
    return (long.where(F.col("flag") == F.lit(True))
            .select("job_id", "requirement_name", category.alias("requirement_category")))


def _salary_bounds() -> tuple[Column, Column]:
    """Lower and upper amount of the salary text, null where it names none."""
    pattern = r"^([0-9.]+) € - ([0-9.]+) € / Year$"
    a, b = (F.regexp_replace(F.regexp_extract("salary", pattern, i), r"\.", "").try_cast("bigint") for i in (1, 2))
    whole = a.isNotNull() & b.isNotNull()
    return F.when(whole, F.least(a, b)), F.when(whole, F.greatest(a, b))


def salary_by_role(staging: DataFrame) -> DataFrame:
    """Advertised yearly salary bands per role from the pool's salary text."""
    low, high = _salary_bounds()
    parsed = (staging.select(classify_role(F.col("job_title")).alias("job_role"), low.alias("low"), high.alias("high"))
              .where(F.col("low").isNotNull()))
    return parsed.groupBy("job_role").agg(
        F.count(F.lit(1)).alias("n"), F.avg("low").alias("avg_low"), F.avg("high").alias("avg_high"),
        F.min("low").alias("min_low"), F.max("high").alias("max_high"))


def technology_salary_premium(staging: DataFrame) -> DataFrame:
    """What naming a technology adds to the salary, against postings of the same role that don't name it.

    The mean of those other postings follows from the role's sums minus the
    technology's, so no posting is compared with another.
    """
    low, high = _salary_bounds()
    paid = (staging.select(classify_role(F.col("job_title")).alias("job_role"), ((low + high) / 2).alias("salary"),
                           "technologies").where(F.col("salary").isNotNull() & F.col("technologies").isNotNull()))
    roles = paid.groupBy("job_role").agg(F.count(F.lit(1)).alias("all_n"), F.sum("salary").alias("all_sum"))
    named = (paid.select("job_role", "salary", F.explode(F.array_distinct("technologies")).alias("tech_name"))
             .where(~F.col("tech_name").isin(*vocab.FALLBACK_LABELS))
             .groupBy("tech_name", "job_role").agg(F.count(F.lit(1)).alias("n"), F.sum("salary").alias("sum")))
    others = (F.col("all_sum") - F.col("sum")) / (F.col("all_n") - F.col("n"))
    return (named.join(roles, "job_role").where(F.col("all_n") > F.col("n")).groupBy("tech_name").agg(
        F.sum("n").alias("postings"), (F.sum("sum") / F.sum("n")).alias("avg_salary"),
        (F.sum(F.col("sum") - F.col("n") * others) / F.sum("n")).alias("premium")))
