"""Enrichment of new postings from their pages, with the external fallback.

For each posting the primary text is its portal page. When that page is
missing, empty, untagged or a partner placeholder, and the posting has an
external URL, the external page's frames are read instead, provided they
hold more than 200 characters. The chosen text then yields technologies,
requirement flags, salary (a salary found on the primary page is kept) and
the experience level.

Only pages of the postings being enriched are read: pages are semi-joined to
the needed URLs before any text is extracted, so a daily run costs in
proportion to its new links, not to the page store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.functions.text import with_experience
from jobscope.operators.ingest import default_title
from jobscope.operators.pages import concat_frame_text, is_untagged, main_page_text, mine_many_texts, mine_text
from jobscope.session import checkpoint_root

FALLBACK_MIN_CHARS = 200

POOL_COLUMNS = [
    "title", "company", "link", "external_url", "resolved_url", "location", "remote_status",
    "chiffrenummer", "published_at", "modification_date", "experience_level", "salary_extracted",
    "technologies", "matches_wirtschaftsinformatik", "matches_informatik",
    "matches_mathematik_statistik", "verlangt_studium", "requires_bachelor", "requires_master",
    "requires_phd", "eu_ai_act_relevant", "data_governance_required", "focuses_on_data_quality",
    "processed_at", "first_seen", "last_seen",
]


def pages_for(pages: DataFrame, urls: DataFrame) -> DataFrame:
    """Page rows whose url is in ``urls`` (one column ``url``)."""
    return pages.join(urls.where(F.col("url").isNotNull()).distinct(), "url", "left_semi")


def primary_texts(postings: DataFrame, pages: DataFrame) -> DataFrame:
    """``(link, text)``: the main page text, '' when the link is not HTTP or
    the page is missing."""
    links = postings.select("link").distinct()
    texts = main_page_text(pages_for(pages, links.select(F.col("link").alias("url"))))
    return (links.join(texts.withColumnRenamed("url", "link"), "link", "left")
            .select("link", F.when(F.col("link").startswith("http"), F.coalesce(F.col("text"), F.lit("")))
                    .otherwise(F.lit("")).alias("text")))


def fallback_reason(text: Column, tags: Column, external_url: Column) -> Column:
    """Why the external page is tried, or NULL when it is not."""
    eligible = F.coalesce(external_url.startswith("http"), F.lit(False))
    reason = (F.when(text == "", F.lit("empty"))
               .when(is_untagged(tags), F.lit("untagged"))
               .when(F.lower(text).contains("kooperationspartner"), F.lit("placeholder"))
               .when(external_url.contains("ams.at"), F.lit("ams")))
    return F.when(eligible, reason)


def needs_fallback(text: Column, tags: Column, external_url: Column) -> Column:
    """True when the external page of a posting should be read."""
    return fallback_reason(text, tags, external_url).isNotNull()


def needs_fallback_postings(pool: DataFrame, pages: DataFrame) -> DataFrame:
    """Postings whose external page should be read, with the first reason."""
    mined = mine_text(primary_texts(pool, pages), key="link").select("link", "text", "technologies")
    reason = fallback_reason(F.col("text"), F.col("technologies"), F.col("external_url"))
    return (pool.select("link", "external_url").join(mined, "link", "left")
            .select("link", "external_url", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def resolve_texts(postings: DataFrame, pages: DataFrame, bulk: bool = False) -> DataFrame:
    """Per posting: source, resolved URL, chosen text and mined fields.

    ``postings`` needs ``link`` and ``external_url``. The result has ``link``,
    ``source``, ``resolved_url``, ``text``, ``technologies``, the ten flags and
    ``salary``.

    The mined primary texts feed several branches (the fallback decision,
    the external-page lookup and the final choice), so they are checkpointed
    once to the session's checkpoint folder instead of being recomputed per
    branch; only the postings being resolved are stored.

    ``bulk`` mines texts with ``mine_many_texts``, to the same result.
    """
    mine = mine_many_texts if bulk else mine_text
    checkpoint_root(postings.sparkSession)
    primary = mine(primary_texts(postings, pages), key="link").checkpoint()
    reason = fallback_reason(F.col("p.text"), F.col("p.technologies"), F.col("external_url"))
    tried = (postings.select("link", "external_url").distinct().alias("j")
             .join(primary.alias("p"), "link", "left")
             .select("link", "external_url", F.col("p.text").alias("p_text"),
                     F.col("p.technologies").alias("p_tags"), F.col("p.salary").alias("p_salary"),
                     *[F.col(f"p.{n}").alias(f"p_{n}") for n in vocab.REQUIREMENT_KEYWORDS],
                     reason.alias("reason")))
    wanted = tried.where(F.col("reason").isNotNull()).select(F.col("external_url").alias("url"))
    external = concat_frame_text(pages_for(pages, wanted))
    ext_mined = mine(external.where(F.col("text_length") > FALLBACK_MIN_CHARS).select("url", "text"))
    # Many postings share the external URL that stands for none. Those without a reason to look are
    # spread by their own link instead, which matches no page.
    sought = F.when(F.col("reason").isNotNull(), F.col("external_url")).otherwise(F.concat(F.lit("link:"), F.col("link")))
    joined = tried.withColumn("sought", sought).join(ext_mined.alias("e"), F.col("sought") == F.col("e.url"), "left")
    use_ext = F.col("e.url").isNotNull()

    def pick(ext, prim):
        return F.when(use_ext, ext).otherwise(prim)

    salary = F.when(F.col("p_salary") != vocab.NOT_SPECIFIED, F.col("p_salary")).otherwise(
        F.coalesce(F.when(use_ext, F.col("e.salary")), F.col("p_salary")))
    return joined.select(
        "link",
        pick(F.lit("fallback"), F.lit("primary")).alias("source"),
        pick(F.col("external_url"), F.col("link")).alias("resolved_url"),
        pick(F.col("e.text"), F.col("p_text")).alias("text"),
        pick(F.col("e.technologies"), F.col("p_tags")).alias("technologies"),
        *[pick(F.col(f"e.{n}"), F.col(f"p_{n}")).alias(n) for n in vocab.REQUIREMENT_KEYWORDS],
        F.coalesce(salary, F.lit(vocab.NOT_SPECIFIED)).alias("salary"),
    )


def resolve_text_cascade(pool: DataFrame, pages: DataFrame) -> DataFrame:
    """Source, resolved URL and technologies chosen for each pool posting."""
    return resolve_texts(pool, pages).select("link", "source", "resolved_url", "technologies")


def enrich_new_postings(new: DataFrame, pages: DataFrame, as_of: dt.datetime, bulk: bool = False) -> DataFrame:
    """Build the 26-field pool record of each new snapshot row.

    Both seen dates are the run date of ``as_of``; ``processed_at`` is
    ``as_of``. ``new`` has one row per link. ``bulk`` is for very many of them.
    """
    resolved = resolve_texts(new, pages, bulk)
    day = F.to_date(F.lit(as_of))
    base = new.select(
        default_title(F.col("title")).alias("title"),
        F.coalesce(F.nullif(F.col("company"), F.lit("")), F.lit(vocab.DEFAULT_COMPANY)).alias("company"),
        "link", "external_url", "location", "remote_status", "chiffrenummer", "published_at",
        "modification_date")
    out = with_experience(base.join(resolved, "link", "left"), bulk=bulk)
    return out.select(
        "title", "company", "link", "external_url", "resolved_url", "location", "remote_status",
        "chiffrenummer", "published_at", "modification_date", "experience_level",
        F.col("salary").alias("salary_extracted"),
        "technologies",
        *[F.coalesce(F.col(n), F.lit(False)).alias(n) for n in vocab.REQUIREMENT_KEYWORDS],
        F.lit(as_of).cast("timestamp_ntz").alias("processed_at"),
        day.alias("first_seen"), day.alias("last_seen"),
    ).select(*POOL_COLUMNS)


def remine_pool(pool: DataFrame, pages: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``pool`` with all mined fields taken afresh from ``pages``, by the rules for new postings.

    A posting whose text is now empty or a partner placeholder keeps what was known.
    """
    old = pool.select("link", default_title(F.col("title")).alias("title"),
                      F.struct(*[c for c in POOL_COLUMNS if c != "link"]).alias("old"))
    found = with_experience(old.join(resolve_texts(pool, pages, bulk=True), "link", "left"), bulk=True)
    lost = F.coalesce((F.col("text") == "") | F.lower("text").contains("kooperationspartner"), F.lit(True))
    fresh = {"resolved_url": F.col("resolved_url"), "technologies": F.col("technologies"), "salary_extracted": F.col("salary"),
             "experience_level": F.col("experience_level"), "processed_at": F.lit(as_of).cast("timestamp_ntz"),
             **{n: F.coalesce(F.col(n), F.lit(False)) for n in vocab.REQUIREMENT_KEYWORDS}}
    return found.select("link", *[F.when(lost, F.col("old")[c]).otherwise(fresh[c]).alias(c) if c in fresh
                                  else F.col("old")[c].alias(c) for c in POOL_COLUMNS if c != "link"])


def classify_posting_experience(pool: DataFrame, pages: DataFrame) -> DataFrame:
    """Experience level of each pool posting from its title and main page text."""
    texts = main_page_text(pages_for(pages, pool.select(F.col("link").alias("url"))))
    joined = pool.select("link", "title").join(texts.withColumnRenamed("url", "link"), "link", "left")
    return with_experience(joined).select("link", "experience_level")
