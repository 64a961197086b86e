"""Stored posting pages: visible text and what is mined from it.

Pages are keyed by URL. The main document is frame 0; external pages may
add frames 1 to 3, which the fallback reader joins into one text. Exact
repeat rows are collapsed with an aggregate keyed on (url, frame), whose
partial phase drops copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobscope import vocab
from jobscope.functions.html import with_visible_text
from jobscope.functions.text import (
    default_tag, extract_salary, extract_years, flag_requirements, labels_found, normalize_text, tag_technologies,
    whole_words_found,
)


def distinct_frames(pages: DataFrame) -> DataFrame:
    """Visible text of each (url, frame_index); repeated rows are copies.

    Markup is stripped where the page is read, so only the far smaller texts
    are shuffled to find the copies.
    """
    return with_visible_text(pages.select("url", "frame_index", "html")).select("url", "frame_index", "text").distinct()


def main_page_text(pages: DataFrame) -> DataFrame:
    """Visible text of each main document: ``(url, text)``."""
    return distinct_frames(pages.where(F.col("frame_index") == 0)).select("url", "text")


def concat_frame_text(pages: DataFrame) -> DataFrame:
    """Each url's frames as the fallback reader sees them.

    Frame texts in ascending frame order, each non-empty one prefixed by a
    newline; ``text_length`` counts the newlines too. A url whose frames are
    all empty gives ''. A url has at most a handful of frames, so gathering
    them per url is bounded.
    """
    per_url = distinct_frames(pages).groupBy("url").agg(
        F.array_sort(F.collect_list(F.struct("frame_index", "text"))).alias("frames"))
    kept = F.filter("frames", lambda f: F.trim(f["text"]) != "")
    text = F.array_join(F.transform(kept, lambda f: F.concat(F.lit("\n"), f["text"])), "")
    return per_url.select("url", text.alias("text")).select(
        "url", "text", F.length("text").cast("int").alias("text_length"))


def normalized(texts: DataFrame, key: str, keep_text: bool = False) -> DataFrame:
    """Normalised text and its whole-word hits, each computed once per text."""
    norm = texts.select(key, *(["text"] if keep_text else []), normalize_text(F.col("text")).alias("norm"))
    return norm.select("*", whole_words_found(F.col("norm")).alias("found_words"))


def tag_page_technologies(texts: DataFrame) -> DataFrame:
    """Sorted technology labels of each text, or the fallback label."""
    norm = normalized(texts, "url")
    return norm.select("url", tag_technologies(F.col("norm"), found_words=F.col("found_words"))
                       .alias("technologies"))


def flag_page_requirements(texts: DataFrame) -> DataFrame:
    """The ten requirement flags of each text."""
    norm = texts.select("url", normalize_text(F.col("text")).alias("norm"))
    flags = flag_requirements(F.col("norm"))
    return norm.select("url", *[c.alias(n) for n, c in flags.items()])


def extract_page_salary(texts: DataFrame) -> DataFrame:
    return texts.select("url", extract_salary(F.col("text")).alias("salary"))


def extract_page_years(texts: DataFrame) -> DataFrame:
    return texts.select("url", extract_years(F.col("text")).alias("years"))


def mine_text(texts: DataFrame, key: str = "url") -> DataFrame:
    """Tags, flags, salary and years of each text, normalising it once."""
    norm = normalized(texts, key, keep_text=True)
    flags = flag_requirements(F.col("norm"))
    return norm.select(
        key, "text",
        tag_technologies(F.col("norm"), found_words=F.col("found_words")).alias("technologies"),
        *[c.alias(n) for n, c in flags.items()],
        extract_salary(F.col("text")).alias("salary"),
    )


def mine_many_texts(texts: DataFrame, key: str = "url") -> DataFrame:
    """``mine_text`` for jobs that mine very many pages.

    Vocabularies are looked up through Arrow. That needs Python workers, but
    takes a fraction of the time of a search per word.
    """
    norm = texts.select(key, "text", normalize_text(F.col("text")).alias("norm"))
    found = norm.select(
        key, "text",
        labels_found(F.col("norm"), vocab.TECH_KEYWORDS, vocab.WHOLE_WORD_SYNONYMS).alias("tags"),
        labels_found(F.col("norm"), vocab.REQUIREMENT_KEYWORDS).alias("flags"))
    return found.select(
        key, "text", default_tag(F.col("tags")).alias("technologies"),
        *[F.array_contains("flags", n).alias(n) for n in vocab.REQUIREMENT_KEYWORDS],
        extract_salary(F.col("text")).alias("salary"),
    )


def is_untagged(tags: Column) -> Column:
    """True when a tag array holds nothing but fallback labels."""
    return F.size(F.filter(tags, lambda t: ~t.isin(*vocab.FALLBACK_LABELS))) == 0
