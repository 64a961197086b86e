"""Declared schemas of every layer; nothing is inferred."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampNTZType,
)


def _s(name, dtype, nullable=True):
    return StructField(name, dtype, nullable)


ADDRESS = StructType([_s("plz", StringType()), _s("ort", StringType())])
LOCATION = StructType([_s("adresse", ADDRESS)])
LISTING = StructType([
    _s("stellenangebotsTitel", StringType()),
    _s("firma", StringType()),
    _s("referenznummer", StringType()),
    _s("externeURL", StringType()),
    _s("homeofficemoeglich", BooleanType()),
    _s("chiffrenummer", StringType()),
    _s("aenderungsdatum", StringType()),
    _s("veroeffentlichungszeitraum", StructType([_s("von", StringType())])),
    _s("stellenlokationen", ArrayType(LOCATION)),
])

# One landed search-result page of one crawl run, area and term.
SEARCH_PAGES = StructType([
    _s("page_id", LongType()),
    _s("snapshot_ts", TimestampNTZType()),
    _s("search_area", StringType()),
    _s("term", StringType()),
    _s("term_rank", IntegerType()),
    _s("page", IntegerType()),
    _s("ergebnisliste", ArrayType(LISTING)),
])

# The twelve flat fields of a raw snapshot record.
SNAPSHOT_FIELDS = [
    "title", "company", "link", "location", "remote_status", "chiffrenummer",
    "modification_date", "external_url", "published_at", "scraped_at",
    "source_term_match", "source_page",
]

JOB_SNAPSHOTS = StructType([
    _s("snapshot_ts", TimestampNTZType()),
    _s("title", StringType()),
    _s("company", StringType()),
    _s("link", StringType()),
    _s("location", StringType()),
    _s("remote_status", StringType()),
    _s("chiffrenummer", StringType()),
    _s("modification_date", StringType()),
    _s("external_url", StringType()),
    _s("published_at", StringType()),
    _s("scraped_at", TimestampNTZType()),
    _s("source_term_match", StringType()),
    _s("source_page", IntegerType()),
])

PAGE_HTML = StructType([
    _s("url", StringType()),
    _s("frame_index", IntegerType()),
    _s("fetched_at", TimestampNTZType()),
    _s("html", StringType()),
])

PAGE_REFETCHES = StructType([
    _s("url", StringType()),
    _s("fetched_at", TimestampNTZType()),
    _s("status", IntegerType()),
    _s("html", StringType()),
])

REQUIREMENT_FLAGS = [
    "matches_wirtschaftsinformatik", "matches_informatik", "matches_mathematik_statistik",
    "verlangt_studium", "requires_bachelor", "requires_master", "requires_phd",
    "eu_ai_act_relevant", "data_governance_required", "focuses_on_data_quality",
]

MASTER_POOL = StructType(
    [_s(n, StringType()) for n in [
        "link", "title", "company", "external_url", "resolved_url", "location",
        "remote_status", "chiffrenummer", "published_at", "modification_date",
        "experience_level", "salary_extracted"]]
    + [_s("technologies", ArrayType(StringType()))]
    + [_s(n, BooleanType()) for n in REQUIREMENT_FLAGS]
    + [_s("processed_at", TimestampNTZType()), _s("first_seen", DateType()),
       _s("last_seen", DateType())]
)

# Warehouse fact table as landed: publication_date is still raw text.
FACT_POSTINGS_RAW = StructType([
    _s("job_id", StringType()),
    _s("job_title", StringType()),
    _s("company", StringType()),
    _s("location", StringType()),
    _s("country", StringType()),
    _s("first_seen", DateType()),
    _s("publication_date", StringType()),
    _s("last_seen", DateType()),
    _s("experience_level", StringType()),
    _s("job_role", StringType()),
    _s("posting_count", IntegerType()),
])

POSTING_TECHNOLOGIES = StructType([_s("job_id", StringType()), _s("tech_name", StringType())])

POSTING_REQUIREMENTS = StructType([
    _s("job_id", StringType()),
    _s("requirement_name", StringType()),
    _s("requirement_category", StringType()),
])

TABLES = {
    "search_pages": SEARCH_PAGES,
    "job_snapshots": JOB_SNAPSHOTS,
    "page_html": PAGE_HTML,
    "page_refetches": PAGE_REFETCHES,
    "master_pool": MASTER_POOL,
    "fact_postings": FACT_POSTINGS_RAW,
    "posting_technologies": POSTING_TECHNOLOGIES,
    "posting_requirements": POSTING_REQUIREMENTS,
}
