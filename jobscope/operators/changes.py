"""What employers change in a posting while it is online.

A posting's page is fetched several times. Each fetch is one version; what is
mined from it is compared with the version before. Pages are mined where they
are read, so only labels, flags and salaries are shuffled, never page text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.functions.html import with_visible_text
from jobscope.functions.text import extract_salary, labels_found, normalize_text


def newest_pages(pages: DataFrame, refetches: DataFrame) -> DataFrame:
    """``(url, frame_index, html)`` with each url's main document as last fetched with success.

    Other frames are only known from ``pages``. Which fetch is the newest is found without reading any html.
    """
    main = (pages.where(F.col("frame_index") == 0).select("url", "fetched_at", F.lit(False).alias("again"), "html")
            .unionByName(refetches.where((F.col("status") == 200) & F.col("html").isNotNull())
                         .select("url", "fetched_at", F.lit(True).alias("again"), "html")))
    newest = (main.groupBy("url").agg(F.max(F.struct("fetched_at", "again")).alias("n"))
              .select("url", "n.fetched_at", "n.again"))
    return (main.join(newest, ["url", "fetched_at", "again"], "left_semi").select("url", F.lit(0).alias("frame_index"), "html")
            .unionByName(pages.where(F.col("frame_index") > 0).select("url", "frame_index", "html")))


def page_versions(pages: DataFrame, refetches: DataFrame) -> DataFrame:
    """``(url, fetched_at, found)``: what each successful fetch of a main document says.

    ``found`` has the real technologies, the salary and the requirement flags.
    Repeated rows count once; of two fetches at one time the refetch counts.
    """
    first = pages.where(F.col("frame_index") == 0).select("url", "fetched_at", F.lit(False).alias("again"), "html")
    later = (refetches.where((F.col("status") == 200) & F.col("html").isNotNull())
             .select("url", "fetched_at", F.lit(True).alias("again"), "html"))
    texts = with_visible_text(first.unionByName(later)).select(
        F.struct("url", "fetched_at", "again").alias("version"), "text")
    norm = texts.select("version", "text", normalize_text(F.col("text")).alias("norm"))
    flags = labels_found(F.col("norm"), vocab.REQUIREMENT_KEYWORDS)
    found = F.struct(labels_found(F.col("norm"), vocab.TECH_KEYWORDS, vocab.WHOLE_WORD_SYNONYMS).alias("technologies"),
                     extract_salary(F.col("text")).alias("salary"),
                     *[F.array_contains(flags, n).alias(n) for n in vocab.REQUIREMENT_KEYWORDS])
    return (norm.select("version.*", found.alias("found"))
            .groupBy("url", "fetched_at").agg(F.max(F.struct("again", "found")).alias("latest"))
            .select("url", "fetched_at", "latest.found"))


def posting_page_changes(pages: DataFrame, refetches: DataFrame) -> DataFrame:
    """One row per pair of consecutive versions of a url that differ in what is mined from them."""
    order = Window.partitionBy("url").orderBy("fetched_at")
    pairs = page_versions(pages, refetches).select(
        "url", F.lag("fetched_at").over(order).alias("previous_at"), F.col("fetched_at").alias("changed_at"),
        F.lag("found").over(order).alias("old"), F.col("found").alias("new"))
    old, new = F.col("old"), F.col("new")
    flags = F.array_compact(F.array(*[F.when(old[n] != new[n], F.lit(n)) for n in sorted(vocab.REQUIREMENT_KEYWORDS)]))
    return pairs.where(old.isNotNull() & (old != new)).select(
        "url", "previous_at", "changed_at",
        F.array_sort(F.array_except(new["technologies"], old["technologies"])).alias("technologies_added"),
        F.array_sort(F.array_except(old["technologies"], new["technologies"])).alias("technologies_removed"),
        old["salary"].alias("salary_before"), new["salary"].alias("salary_after"), flags.alias("flags_changed"))
