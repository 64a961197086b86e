"""Importance resampling against a plain statement of its rules."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import pytest

from jobscope.llm import resampling


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _expected(docs, target, percent, least, longest, buckets):
    def features(text):
        words = _words(text)
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]

    corpus = Counter(b for _, text in docs for b in features(text)[1])
    wanted = Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows = []
    for doc, text in docs:
        n_words, found = features(text)
        gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets))))
                for b in found]
        weight = math.floor(sum(gain) / len(gain)) if gain else 0
        h = int(hashlib.sha256(f"2024:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        rows.append((n_words, doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[0] >= least), key=lambda r: (-r[4], r[1] is None, r[1] or 0))
    return rows, able[:len(able) * percent // 100]


@pytest.mark.parametrize("longest", [1, 2])
def test_sample_tables(spark, data_dir, longest):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "odd", f"{name}.parquet"))
    docs, target = read("documents"), read("benchmark")
    rows, drawn = _expected([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()],
                            10, 20, longest, 10_000)
    got = resampling.resample(docs, target, longest=longest).collect()
    assert Counter(tuple(r[:4]) for r in got) == Counter(r[1:] for r in rows)
    ranks = {r.rank: (r.doc_id, r.score) for r in got if r.rank}
    assert ranks == {i + 1: (r[1], r[4]) for i, r in enumerate(drawn)}


def test_odd_rows(spark):
    # Made up for the test: null and repeated ids, null and empty texts, a clashing column.
    texts = [None, "", "one two", "one two three"] * 6
    ids = [None, 1, 1, 2, 3, 4] * 4
    docs = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts)], "doc_id bigint, text string, score int")
    target = spark.createDataFrame([("three",), (None,)], "text string")
    got = resampling.resample(docs, target, percent=50, least_words=2).collect()
    assert len(got) == 24 and sorted(r.rank for r in got if r.rank) == list(range(1, 7))
    assert resampling.resample(docs.limit(0), target).count() == 0
    assert resampling.resample(docs, target.limit(0), percent=0).where("rank is not null").count() == 0


def test_cutoff_is_the_exact_key(spark):
    draw = random.Random(5)
    keys = [(draw.randint(-5, 5), draw.randint(0, 300)) for _ in range(2000)]
    table = spark.createDataFrame(keys, "score bigint, id bigint").repartition(7).persist()
    order = sorted(keys, key=lambda k: (-k[0], k[1]))
    for count in (1, 2, 999, 1500, 2000):
        assert resampling.cutoff(table, count) == order[count - 1]
    assert resampling.cutoff(table, 0) is None and resampling.cutoff(table, 2001) is None
