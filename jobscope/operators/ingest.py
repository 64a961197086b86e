"""From landed search-result pages to the deduplicated raw snapshot.

The crawler's per-term loop becomes table operations:

* ``explode_listing_pages`` flattens each page's listing array with its
  1-based position, so crawl order is explicit data and not file order.
* ``cap_pages_per_term`` replays the crawler's stopping rule with running
  window aggregates over the pages of one run, area and term (a group that
  the cap itself keeps small).
* ``dedup_listings`` keeps the last listing per run and link with
  ``max_by`` over the crawl-order key. Being an aggregate, it combines rows
  in every task before the shuffle, so the 'No Link' key, which collects all
  listings without a link, cannot pile up in one task.
* Page statistics use higher-order functions on the listing array itself and
  need no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.functions.text import is_relevant_title

LISTING_COLUMNS = [
    "stellenangebotsTitel", "firma", "referenznummer", "externeURL", "homeofficemoeglich",
    "chiffrenummer", "aenderungsdatum",
]

NORMALIZED_COLUMNS = [
    "page_id", "position", "snapshot_ts", "term_rank", "title", "company", "link", "location",
    "remote_status", "chiffrenummer", "modification_date", "external_url", "published_at",
    "source_term_match", "source_page",
]

DEDUP_COLUMNS = [
    "snapshot_ts", "link", "title", "company", "location", "remote_status", "chiffrenummer",
    "modification_date", "external_url", "published_at", "source_term_match", "source_page",
]


def listing_count(listings: Column) -> Column:
    """Number of listings on a page; 0 for an empty or NULL list."""
    return F.coalesce(F.size(listings), F.lit(0)).cast("int")


def explode_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per listing with its page, 1-based position and flat fields."""
    exploded = pages.select(
        "page_id", "snapshot_ts", "search_area", "term", "term_rank", "page",
        F.posexplode("ergebnisliste").alias("pos", "l"))
    first_address = F.try_element_at(F.col("l.stellenlokationen"), F.lit(1))["adresse"]
    return exploded.select(
        "page_id", "snapshot_ts", "search_area", "term", "term_rank", "page",
        (F.col("pos") + 1).cast("int").alias("position"),
        *[F.col(f"l.{c}").alias(c) for c in LISTING_COLUMNS],
        F.col("l.veroeffentlichungszeitraum.von").alias("published_from"),
        first_address["plz"].alias("loc_plz"),
        first_address["ort"].alias("loc_ort"),
    )


def cap_pages_per_term(pages: DataFrame, cap: int = vocab.LISTING_CAP_PER_TERM) -> DataFrame:
    """Pages the crawler reads under its per-term cap and empty-page stop.

    A page is kept while fewer than ``cap`` listings (counted before any
    filtering) are on earlier pages of its run, area and term, and no earlier
    page was empty. The first empty page is kept but holds no listings.
    """
    n = listing_count(F.col("ergebnisliste"))
    before = (Window.partitionBy("snapshot_ts", "search_area", "term").orderBy("page")
              .rowsBetween(Window.unboundedPreceding, -1))
    with_n = pages.withColumn("n_listings", n)
    return (with_n
            .withColumn("_prior", F.coalesce(F.sum("n_listings").over(before), F.lit(0)))
            .withColumn("_prior_empty", F.coalesce(F.max((F.col("n_listings") == 0).cast("int")).over(before),
                                                   F.lit(0)))
            .where((F.col("_prior") < cap) & (F.col("_prior_empty") == 0))
            .drop("_prior", "_prior_empty"))


def default_title(title: Column) -> Column:
    """NULL or empty titles become the portal's default title."""
    return F.coalesce(F.nullif(title, F.lit("")), F.lit(vocab.DEFAULT_TITLE))


def filter_relevant_titles(listings: DataFrame, allow=vocab.TITLE_ALLOW, deny=vocab.TITLE_DENY) -> DataFrame:
    """Listings whose (defaulted) title marks a data job; adds ``title``."""
    titled = listings.withColumn("title", default_title(F.col("stellenangebotsTitel")))
    return titled.where(is_relevant_title(F.col("title"), allow, deny))


def _or_default(c: Column, default: str) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))


def derive_link(ref: Column, external: Column, prefix: str = vocab.DETAIL_URL_PREFIX) -> Column:
    """Detail URL from the reference number, else the external URL, else 'No Link'."""
    return F.coalesce(F.concat(F.lit(prefix), F.nullif(ref, F.lit(""))), F.nullif(external, F.lit("")),
                      F.lit(vocab.NO_LINK))


def format_location(plz: Column, ort: Column) -> Column:
    """'<plz> <ort>' of the first location, trimmed.

    A missing town reads 'Germany', so a listing without any address is
    located in 'Germany' as well.
    """
    return F.trim(F.concat(F.coalesce(plz, F.lit("")), F.lit(" "),
                           F.coalesce(ort, F.lit(vocab.DEFAULT_LOCATION))))


def normalize_listings(kept: DataFrame, prefix: str = vocab.DETAIL_URL_PREFIX) -> DataFrame:
    """Project kept listings to the flat snapshot fields with portal defaults."""
    return kept.select(
        "page_id", "position", "snapshot_ts", "term_rank",
        F.col("title"),
        _or_default(F.col("firma"), vocab.DEFAULT_COMPANY).alias("company"),
        derive_link(F.col("referenznummer"), F.col("externeURL"), prefix).alias("link"),
        format_location(F.col("loc_plz"), F.col("loc_ort")).alias("location"),
        F.when(F.col("homeofficemoeglich") == F.lit(True), F.lit(vocab.REMOTE_YES))
         .otherwise(F.lit(vocab.REMOTE_NO)).alias("remote_status"),
        _or_default(F.col("chiffrenummer"), vocab.NOT_SPECIFIED).alias("chiffrenummer"),
        _or_default(F.col("aenderungsdatum"), vocab.NOT_SPECIFIED).alias("modification_date"),
        _or_default(F.col("externeURL"), vocab.NO_EXTERNAL_URL).alias("external_url"),
        _or_default(F.col("published_from"), vocab.NOT_SPECIFIED).alias("published_at"),
        F.col("term").alias("source_term_match"),
        F.col("page").alias("source_page"),
        "search_area",
    )


def normalized_listings(pages: DataFrame, prefix: str = vocab.DETAIL_URL_PREFIX) -> DataFrame:
    """Explode, filter and normalise landed pages (no cap), keeping crawl order."""
    return normalize_listings(filter_relevant_titles(explode_listing_pages(pages)), prefix)


def dedup_listings(normalized: DataFrame) -> DataFrame:
    """One row per run and link: the listing crawled last wins.

    Crawl order is (term_rank, search_area, page, position).
    """
    order = F.struct("term_rank", "search_area", "source_page", "position")
    row = F.struct(*[F.col(c) for c in DEDUP_COLUMNS[2:]])
    picked = normalized.groupBy("snapshot_ts", "link").agg(F.max_by(row, order).alias("r"))
    return picked.select("snapshot_ts", "link", *[F.col("r")[c].alias(c) for c in DEDUP_COLUMNS[2:]])


def ingest_page_stats(pages: DataFrame, prefix: str = vocab.DETAIL_URL_PREFIX) -> DataFrame:
    """Per landed page: listings, listings passing the title filter, and how
    many of those have no link. Computed on the array, without a shuffle."""
    valid = F.filter("ergebnisliste", lambda x: F.coalesce(
        is_relevant_title(default_title(x["stellenangebotsTitel"])), F.lit(False)))
    no_link = F.filter(valid, lambda x: derive_link(x["referenznummer"], x["externeURL"], prefix) == vocab.NO_LINK)
    return pages.select(
        "page_id", "snapshot_ts", "search_area", "term", "page",
        listing_count(F.col("ergebnisliste")).alias("n_listings"),
        listing_count(valid).alias("n_valid"),
        listing_count(no_link).alias("n_no_link"),
    )


def cumulative_links_per_term(normalized: DataFrame) -> DataFrame:
    """Distinct links pooled after each search term in crawl order, per run."""
    firsts = (normalized.groupBy("snapshot_ts", "link").agg(F.min("term_rank").alias("term_rank"))
              .groupBy("snapshot_ts", "term_rank").agg(F.count(F.lit(1)).alias("new_links")))
    ranks = normalized.groupBy("snapshot_ts", "term_rank").agg(F.min("source_term_match").alias("term"))
    running = Window.partitionBy("snapshot_ts").orderBy("term_rank").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    new_links = F.coalesce(F.col("new_links"), F.lit(0)).cast("bigint")
    return (ranks.join(firsts, ["snapshot_ts", "term_rank"], "left")
            .select("snapshot_ts", "term_rank", "term", new_links.alias("new_links"),
                    F.sum(new_links).over(running).cast("bigint").alias("total_links")))


def term_overlap(normalized: DataFrame) -> DataFrame:
    """Links that each pair of terms both return in a run (term_a < term_b).

    Each (run, link) is reduced to its sorted set of terms, then links are
    counted per set; only the distinct sets are expanded into pairs, so no
    pair is ever emitted per link.
    """
    per_link = (normalized.where(F.col("link") != vocab.NO_LINK)
                .groupBy("snapshot_ts", "link")
                .agg(F.array_sort(F.collect_set("source_term_match")).alias("terms")))
    per_set = (per_link.where(F.size("terms") >= 2).groupBy("snapshot_ts", "terms")
               .agg(F.count(F.lit(1)).alias("n")))
    pairs = (per_set.select("snapshot_ts", "n", F.posexplode("terms").alias("i", "term_a"), "terms")
             .select("snapshot_ts", "n", "term_a",
                     F.explode(F.slice("terms", F.col("i") + 2, F.size("terms"))).alias("term_b")))
    return pairs.groupBy("snapshot_ts", "term_a", "term_b").agg(F.sum("n").cast("bigint").alias("shared_links"))


def snapshot_manifest(snapshots: DataFrame, source: str = vocab.SNAPSHOT_SOURCE) -> DataFrame:
    """Per landed run: source, extraction time and distinct job count."""
    return (snapshots.groupBy("snapshot_ts").agg(F.count_distinct("link").alias("total_jobs"))
            .select("snapshot_ts", F.lit(source).alias("source"),
                    F.col("snapshot_ts").alias("extracted_at"), "total_jobs"))


def snapshot_from_pages(pages: DataFrame, cap: int = vocab.LISTING_CAP_PER_TERM,
                        prefix: str = vocab.DETAIL_URL_PREFIX) -> DataFrame:
    """The raw snapshot rows of the given pages: cap, filter, normalise, dedup.

    Output has the twelve snapshot fields plus ``snapshot_ts``; ``scraped_at``
    is the run time.
    """
    kept = cap_pages_per_term(pages, cap)
    deduped = dedup_listings(normalized_listings(kept, prefix))
    return deduped.select(
        "snapshot_ts", "title", "company", "link", "location", "remote_status", "chiffrenummer",
        "modification_date", "external_url", "published_at",
        F.col("snapshot_ts").alias("scraped_at"), "source_term_match", "source_page")
