"""Text-mining rules as Spark Column expressions.

All rules but ``labels_found`` run inside the JVM as built-in expressions
(``contains``, ``rlike``, ``regexp_extract_all``), so they stay in whole-stage
code generation and need no Python worker.

Word boundaries follow Unicode: a word character is a letter, a digit or an
underscore of any script. White space is Unicode white space as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from jobscope import vocab

# Any Unicode white space, including the information separators 0x1C-0x1F.
WHITESPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_WORD_CHAR = r"[\p{L}\p{N}_]"


def word_pattern(words: Iterable[str]) -> str:
    """Regex that finds any of ``words`` as a whole word.

    The engine looks behind first: most places in a text lie within a word,
    and none of the words has to be tried there.
    """
    escaped = [re.escape(w).replace("\\ ", " ") for w in words]
    return f"(?<!{_WORD_CHAR})(?:{'|'.join(escaped)})(?!{_WORD_CHAR})"


def _any_contains(text: Column, needles: Iterable[str] | Iterable[bytes]) -> Column:
    cond = None
    for needle in needles:
        c = text.contains(needle)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def _any_mentioned(text: Column, words: Iterable[str]) -> Column:
    """``_any_contains`` for long texts.

    A word that holds another one of ``words`` tells nothing more and isn't
    looked for. Bytes are compared, which finds the same and is faster.
    """
    words = list(words)
    needed = [w for w in words if not any(other in w for other in words if other != w)]
    return _any_contains(text.cast("binary"), [w.encode() for w in needed])


def normalize_text(text: Column) -> Column:
    """Lowercase and collapse every white-space run to one space (no trim)."""
    return F.regexp_replace(F.lower(text), f"{WHITESPACE}+", " ")


def whole_words_found(norm_text: Column, words: Iterable[str] = vocab.WHOLE_WORD_SYNONYMS) -> Column:
    """The guarded short synonyms that occur as whole words, in one regex pass."""
    return F.regexp_extract_all(F.coalesce(norm_text, F.lit("")), F.lit(word_pattern(words)), 0)


def _occurrence_pattern(words: Iterable[str], whole_words: Iterable[str]) -> str:
    """Arrow regex that is found in a text if any of ``words`` is, those in ``whole_words`` as whole words."""
    guarded = set(whole_words)
    plain = [re.escape(w) for w in words if w not in guarded]
    whole = [re.escape(w) for w in words if w in guarded]
    edge = r"[^\pL\pN_]"
    return "|".join(plain + ([f"(?:^|{edge})(?:{'|'.join(whole)})(?:{edge}|$)"] if whole else []))


def labels_found(text: Column, keywords: Mapping[str, Iterable[str]], whole_words: Iterable[str] = ()) -> Column:
    """Sorted labels of ``keywords`` with a word that occurs in ``text``; none for a NULL text.

    A word fires when it is a substring, except that those in ``whole_words``
    must stand as whole words. Arrow reads a text once per label, not once per
    word, which pays where very many pages are mined.
    """
    labels = sorted(label for label, words in keywords.items() if words)
    patterns = [_occurrence_pattern(keywords[label], whole_words) for label in labels]

    @F.arrow_udf("array<string>")
    def found(texts: pa.Array) -> pa.Array:
        hits = np.zeros((len(texts), len(labels)), dtype=bool)
        for n, pattern in enumerate(patterns):
            hits[:, n] = pc.match_substring_regex(texts, pattern).fill_null(False)
        ends = np.append(0, np.cumsum(hits.sum(axis=1)))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(labels, pa.string()).take(pa.array(np.nonzero(hits)[1])))

    return found(text)


def tag_technologies(norm_text: Column,
                     keywords: Mapping[str, list[str]] = vocab.TECH_KEYWORDS,
                     whole_words: Iterable[str] = vocab.WHOLE_WORD_SYNONYMS,
                     fallback: str | None = vocab.FALLBACK_TECH,
                     found_words: Column | None = None) -> Column:
    """Sorted technology labels whose synonyms occur in normalised text.

    A synonym fires when it is a substring, except that the short synonyms in
    ``whole_words`` must stand as whole words. ``found_words`` may carry
    ``whole_words_found(norm_text)`` computed once in an earlier projection.
    With ``fallback`` set, an empty result becomes ``[fallback]``; a NULL
    text gives the fallback as well.
    """
    guarded = set(whole_words)
    found = whole_words_found(norm_text, whole_words) if found_words is None else found_words
    hits = []
    for label, synonyms in sorted(keywords.items()):
        cond = _any_mentioned(norm_text, [syn for syn in synonyms if syn not in guarded])
        for syn in guarded.intersection(synonyms):
            cond = F.array_contains(found, syn) | cond
        hits.append(F.when(F.coalesce(cond, F.lit(False)), F.lit(label)))
    tags = F.array_compact(F.array(*hits))
    return tags if fallback is None else default_tag(tags, fallback)


def default_tag(tags: Column, fallback: str = vocab.FALLBACK_TECH) -> Column:
    """An empty (or NULL) tag set becomes the fallback label."""
    # As the argument of a function, tags are found once, not once for their number and once for themselves.
    return F.transform(F.array(tags), lambda found: F.when(
        F.coalesce(F.size(found), F.lit(0)) <= 0, F.array(F.lit(fallback))).otherwise(found))[0]


def flag_requirements(norm_text: Column,
                      keywords: Mapping[str, list[str]] = vocab.REQUIREMENT_KEYWORDS
                      ) -> dict[str, Column]:
    """One never-NULL boolean per requirement flag (plain substring test)."""
    safe = F.coalesce(norm_text, F.lit(""))
    return {name: _any_mentioned(safe, words) for name, words in keywords.items()}


# An amount is 2 or 3 digits, a dot and 3 digits, with no digit on either side.
# What stands before a place is only looked at where a digit stands.
_AMOUNT = r"(?=[0-9])(?<![0-9])([0-9]{2,3}\.[0-9]{3})(?![0-9])"
# White space is never given back, so a long run of it after a number is read once.
_WS = f"{WHITESPACE}*+"
SALARY_RANGE_PATTERN = f"{_AMOUNT}{_WS}€?{_WS}(?:-|bis)?{_WS}{_AMOUNT}"
SALARY_EURO_PATTERN = f"{_AMOUNT}{_WS}€"


def extract_salary(text: Column) -> Column:
    """Yearly salary band ``'<a> € - <b> € / Year'`` or ``'Not specified'``.

    First the first pair of adjacent amounts (optionally joined by ``€``,
    ``-`` or ``bis``); else the first two amounts each followed by ``€``.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    first = F.regexp_extract(low, SALARY_RANGE_PATTERN, 1)
    second = F.regexp_extract(low, SALARY_RANGE_PATTERN, 2)
    euros = F.regexp_extract_all(low, F.lit(SALARY_EURO_PATTERN), 1)
    return (F.when(first != "", F.format_string("%s € - %s € / Year", first, second))
             .when(F.size(euros) >= 2,
                   F.format_string("%s € - %s € / Year", F.element_at(euros, 1), F.element_at(euros, 2)))
             .otherwise(F.lit(vocab.NOT_SPECIFIED)))


# Years of experience: a number, an optional range, an optional plus, then
# 'jahr' or 'year'.
YEARS_PATTERN = f"([0-9]+){_WS}(?:-{_WS}[0-9]+)?{_WS}(?:\\+|plus)?{_WS}(?:jahr|year)"


def extract_years(text: Column) -> Column:
    """Largest number of years mentioned, as a double; 0 when none."""
    low = F.lower(F.coalesce(text, F.lit("")))
    values = F.transform(F.regexp_extract_all(low, F.lit(YEARS_PATTERN), 1), lambda s: s.cast("double"))
    return F.coalesce(F.array_max(values), F.lit(0.0))


# Phrases of a text that tell the level; they count as whole words.
EXPERIENCE_PHRASES = {"Lead": vocab.EXPERIENCE_TEXT_LEAD, "Senior": vocab.EXPERIENCE_TEXT_SENIOR,
                      "Junior": vocab.EXPERIENCE_TEXT_JUNIOR}


def classify_experience(title: Column, text: Column, years: Column | None = None,
                        lowered: bool = False, told: Column | None = None) -> Column:
    """Lead, Senior, Junior or Regular from title words, text phrases and years.

    Title rules outrank text rules; the first rule that holds wins. For long
    texts pass ``years`` and an already lowercased ``text`` (``lowered``)
    computed in an earlier projection, as ``with_experience`` does: inside
    this expression they would otherwise be recomputed per rule. ``told`` may
    carry the labels of ``EXPERIENCE_PHRASES`` found in the text.
    """
    t = F.lower(F.coalesce(title, F.lit("")))
    x = F.coalesce(text, F.lit("")) if lowered else F.lower(F.coalesce(text, F.lit("")))
    y = extract_years(text) if years is None else years
    expr = None
    for level, words in vocab.EXPERIENCE_TITLE_RULES:
        cond = t.rlike(word_pattern(words))
        expr = F.when(cond, F.lit(level)) if expr is None else expr.when(cond, F.lit(level))
    says = {level: x.rlike(word_pattern(words)) if told is None else F.array_contains(told, level)
            for level, words in EXPERIENCE_PHRASES.items()}
    expr = expr.when(says["Lead"] | (y >= 7), F.lit("Lead"))
    expr = expr.when(says["Senior"] | ((y >= 4) & (y < 7)), F.lit("Senior"))
    expr = expr.when(says["Junior"] | ((y > 0) & (y <= 2) & x.contains("junior")), F.lit("Junior"))
    return expr.otherwise(F.lit("Regular"))


def with_experience(df, title: str = "title", text: str = "text",
                    out: str = "experience_level", bulk: bool = False):
    """Add the experience level, lowering the text and mining years once.

    ``bulk`` finds phrases through ``labels_found``, for very many texts.
    """
    staged = df.select("*", F.lower(F.coalesce(F.col(text), F.lit(""))).alias("_lower_text"))
    staged = staged.select("*", extract_years(F.col("_lower_text")).alias("_years"))
    told = labels_found(F.col("_lower_text"), EXPERIENCE_PHRASES, sum(EXPERIENCE_PHRASES.values(), [])) if bulk else None
    return staged.select("*", classify_experience(F.col(title), F.col("_lower_text"), F.col("_years"), lowered=True,
                                                  told=told).alias(out)).drop("_lower_text", "_years")


def first_match_label(text: Column, rules: list[tuple[str, list[str]]], other: str) -> Column:
    """Label of the first rule with a substring of ``lower(text)``, else ``other``."""
    low = F.lower(text)
    expr = None
    for label, needles in rules:
        cond = F.coalesce(_any_contains(low, needles), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(other))


def classify_role(title: Column) -> Column:
    """Role family from title substrings; NULL titles are the other role."""
    return first_match_label(title, vocab.ROLE_RULES, vocab.ROLE_OTHER)


def title_tier(title: Column) -> Column:
    """Senior / Lead, Junior or Regular / Mid-Level from title substrings."""
    return first_match_label(title, vocab.TIER_RULES, vocab.TIER_OTHER)


def work_mode(title: Column) -> Column:
    """Full Remote, Hybrid or On-Site / Unspecified from title substrings."""
    return first_match_label(title, vocab.WORK_MODE_RULES, vocab.WORK_MODE_OTHER)


def is_relevant_title(title: Column,
                      allow: Iterable[str] = vocab.TITLE_ALLOW,
                      deny: Iterable[str] = vocab.TITLE_DENY) -> Column:
    """Lowercased title has an allowed substring and no denied one."""
    low = F.lower(title)
    return _any_contains(low, allow) & ~_any_contains(low, deny)
