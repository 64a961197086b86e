"""Finds licence statements by a positional index of rare words.

Every template has a mandatory key phrase. Of its words, the few that the
fewest documents contain go into the index, each with its template and
position. A document's occurrences of index words each say where a template
would begin. These postings are intersected: only where all index words of a
template agree on the place is it looked at closer. There the key phrase must stand
word for word, and the share of the template's words found at their
positions is the score.

Everything is built-in expressions on the array of a document's words, so no
rows are exploded or shuffled except to count the words of the index. The
templates are data to these expressions: more of them don't lengthen the plan.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words of a key phrase that go into the index.
INDEX_WORDS = 3
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``text`` as lower-case words; ``key`` is the part that must stand in the document."""

    label: str
    text: str
    key: str
    #: Least share of the words of ``text`` at their positions.
    least: float = 0.6

    @property
    def words(self) -> list[str]:
        return self.text.split()

    @property
    def key_words(self) -> list[str]:
        return self.key.split()

    @property
    def key_start(self) -> int:
        n = len(self.key_words)
        return next(i for i in range(len(self.words)) if self.words[i:i + n] == self.key_words)


#: Short phrases that name a licence by themselves.
PHRASES = [
    Template("mit", "under the mit license", "under the mit license"),
    Template("apache-2", "apache license version 2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc", "cc by nc"),
]
#: Openings of licence texts, which may differ in some words.
OPENINGS = [
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
             "permission to use copy modify and or distribute this software"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial "
                    "portions of the software", "this permission notice shall be included in all copies"),
    Template("bsd", "neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                    "promote products derived from this software without specific prior written permission",
             "may be used to endorse or promote products derived from this software"),
    Template("apache-2", "unless required by applicable law or agreed to in writing software distributed under the license is "
                         "distributed on an as is basis without warranties or conditions of any kind",
             "agreed to in writing software distributed under the license"),
]
PUBLISHED = "as published by the free software foundation"
#: Wordings of file headers, short notices, titles, links and identifiers; each names its licence by itself.
WORDINGS = {
    "agpl-3": ["gnu affero general public license version 3", f"gnu affero general public license {PUBLISHED}",
               "gnu affero general public license v3", "under the gnu affero general public license",
               "under the terms of the gnu affero general public license", "agpl version 3", "agpl v3", "agplv3", "agpl 3"],
    "apache-2": ["apache license 2 0", "apache license v2", "apache license v 2", "apache software license version 2",
                 "apache 2 0 license", "license apache 2 0", "licensed under apache 2 0", "identifier apache 2 0",
                 "apache org licenses license 2 0"],
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd", "bsd style license"],
    "cc-by": [*(f"creative commons attribution {v}" for v in ("4 0", "3 0", "2 5", "2 0", "license", "international")),
              *(f"cc by {v}" for v in ("4 0", "3 0", "2 5", "2 0", "license")),
              *(f"creativecommons org licenses by {v}" for v in ("4 0", "3 0", "2 5", "2 0"))],
    "cc-by-nc": ["creative commons attribution noncommercial", "creative commons attribution non commercial",
                 "creativecommons org licenses by nc"],
    "cc-by-sa": ["creative commons attribution sharealike", "creative commons attribution share alike", "cc by sa",
                 "creativecommons org licenses by sa"],
    "cc0": ["cc0 1 0", "cc0 license", "under cc0", "creativecommons org publicdomain zero"],
    **{f"gpl-{v}": [f"gnu general public license version {v}", f"gnu general public license v{v}",
                    f"gnu general public license v {v}", f"gnu general public license {PUBLISHED} either version {v}",
                    f"gnu general public license {PUBLISHED} version {v}",
                    f"under version {v} of the gnu general public license",
                    f"terms of version {v} of the gnu general public license",
                    f"gpl version {v}", f"gpl v{v}", f"gplv{v}", f"gpl {v}"] for v in (2, 3)},
    "isc": ["isc license",
            "permission to use copy modify and distribute this software for any purpose with or without fee"],
    "lgpl": ["gnu lesser general public license", "gnu library general public license", "lgpl", "lgplv2", "lgplv3"],
    "mit": ["mit license", "licensed under mit", "spdx license identifier mit"],
    "mpl-2": ["mozilla public license version 2", "mozilla public license v 2", "mozilla public license v2",
              "mozilla public license 2", "mozilla org mpl 2 0", "mpl version 2", "mpl v2", "mpl 2"],
}
STATEMENTS = OPENINGS + [Template(label, text, text) for label, texts in WORDINGS.items() for text in texts]


def words_of(text: Column) -> Column:
    """Runs of ASCII letters and digits and of characters beyond ASCII, in lower case; none for null."""
    return F.coalesce(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def document_counts(docs: DataFrame, text_col: str, templates: list[Template]) -> dict[str, int]:
    """How many documents contain each word of the templates' key phrases."""
    vocabulary = sorted({w for t in templates for w in t.key_words})
    present = F.array_distinct(F.filter(words_of(F.col(text_col)), lambda w: w.isin(vocabulary)))
    counts = docs.select(F.explode(present).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    return {r.word: r.docs for r in counts.collect()}


def postings(templates: list[Template], docs_with: dict[str, int]) -> dict[str, list[tuple[int, int, int]]]:
    """The index: each word with the number of its templates, its position in them and how many words they have here."""
    index = {}
    for number, template in enumerate(templates):
        places = sorted(range(len(template.key_words)), key=lambda i: (
            docs_with.get(template.key_words[i], 0), -len(template.key_words[i]), i))[:INDEX_WORDS]
        for i in places:
            index.setdefault(template.key_words[i], []).append((number, template.key_start + i, len(places)))
    return index


def _constant(value: list | dict, kind: str) -> Column:
    """A nested value as one constant, which Spark reads once when it plans."""
    return F.from_json(F.lit(json.dumps(value)), kind)


def _places(words: Column, starts: Column, templates: list[Template], index: dict) -> Column:
    """``struct<at, score, template>`` wherever a template stands: its key phrase whole, and enough of its other words."""
    entry = lambda t, at, n: F.struct(t.alias("template"), at.alias("at"), n.alias("votes"))
    table = _constant({word: [{"template": t, "at": at, "votes": n} for t, at, n in found] for word, found in index.items()},
                      "map<string, array<struct<template: int, at: int, votes: int>>>")
    known = _constant([{"start": t.key_start, "key": t.key_words, "words": t.words, "least": t.least} for t in templates],
                      "array<struct<start: int, key: array<string>, words: array<string>, least: double>>")
    votes = F.array_sort(F.flatten(F.transform(starts, lambda s: F.transform(
        table[s["word"]], lambda p: entry(p["template"], s["at"] - p["at"], p["votes"])))))
    # Equal votes follow each other, so a place is agreed on if the last vote it needs is the same.
    agreed = F.transform(F.array(votes), lambda all_votes: F.filter(
        all_votes, lambda v, i: F.get(all_votes, i + v["votes"] - 1) == v))[0]
    def standing(v: Column) -> Column:
        template = F.get(known, v["template"])
        start = v["at"] + template["start"]
        return (start >= 0) & (F.slice(words, F.greatest(start, F.lit(0)) + 1, F.size(template["key"])) == template["key"])

    def scored(v: Column) -> Column:
        text = F.get(known, v["template"])["words"]
        same = F.filter(text, lambda w, i: F.coalesce(F.get(words, v["at"] + i) == w, F.lit(False)))
        return F.struct(v["at"].alias("at"), (F.size(same) / F.size(text)).alias("score"), v["template"].alias("template"))

    return F.filter(F.transform(F.filter(agreed, standing), scored), lambda p: p["score"] >= F.get(known, p["template"])["least"])


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: list[Template] | None = None, statements: list[Template] | None = None) -> DataFrame:
    """One row per document with its licence phrases and labels.

    Returns ``id_col``, ``n_words``, ``n_base`` (places of phrases),
    ``first_word`` and ``last_word`` (start of the first and last such place,
    else null), ``base_labels`` and ``labels`` (of phrases; of phrases and
    statements; sorted and comma-joined) and ``score``, the best share of a
    template's words, 0 without any. Null and empty texts have no words.
    Other columns are ignored.
    """
    phrases = PHRASES if phrases is None else phrases
    statements = STATEMENTS if statements is None else statements
    templates = phrases + statements
    index = postings(templates, document_counts(docs, text_col, templates))
    rows = docs.select(F.col(id_col), words_of(F.col(text_col)).alias("words"))
    starts = F.array_compact(F.transform("words", lambda w, i: F.when(
        w.isin(list(index)), F.struct(i.alias("at"), w.alias("word")))))
    rows = rows.select(id_col, "words", starts.alias("starts"))
    # Most documents hold no word of the index.
    none = F.array().cast("array<struct<at: int, score: double, template: int>>")
    places = F.when(F.size("starts") > 0, _places(F.col("words"), F.col("starts"), templates, index)).otherwise(none)
    label = _constant([t.label for t in templates], "array<string>")
    named = F.transform("places", lambda p: F.struct(p["at"].alias("at"), p["score"].alias("score"), F.get(
        label, p["template"]).alias("label"), (p["template"] < len(phrases)).alias("phrase")))
    rows = rows.select(id_col, F.size("words").cast("bigint").alias("n_words"), places.alias("places"))
    rows = rows.select(id_col, "n_words", named.alias("places"))
    rows = rows.select(id_col, "n_words", F.filter("places", lambda p: p["phrase"]).alias("base"),
                       F.filter("places", lambda p: ~p["phrase"]).alias("more"))
    labels = F.array_sort(F.array_distinct(F.concat("base.label", "more.label")))
    return rows.select(
        id_col, "n_words", F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.at").cast("bigint").alias("first_word"), F.array_max("base.at").cast("bigint").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base.label")), ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.coalesce(F.array_max(F.concat("base.score", "more.score")), F.lit(0.0)).alias("score"))
