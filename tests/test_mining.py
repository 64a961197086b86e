"""Relisting groups, near-duplicate pages and the experience model,
checked against brute force and held-out accuracy."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from jobscope.operators import buckets, components, neardup, relisting, textmodel
from jobscope.operators.pages import main_page_text
from jobscope.sources import tables


def _union_find(links, pairs):
    parent = {l: l for l in links}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for l in links:
        groups.setdefault(find(l), []).append(l)
    return {l: (min(g), len(g)) for g in groups.values() for l in g}


def test_components_chain_and_star(spark):
    nodes = spark.createDataFrame([(f"n{i:02d}",) for i in range(12)], "node string")
    # A chain n00-n01-...-n05 through distinct keys, a star on one hot key, and isolated nodes.
    edges = [(f"n{i:02d}", f"k{i}") for i in range(5)] + [(f"n{i + 1:02d}", f"k{i}") for i in range(5)]
    edges += [(f"n{i:02d}", "hot") for i in range(6, 10)]
    got = {r.node: r.component for r in components.connected_components(
        nodes, spark.createDataFrame(edges, "node string, key string")).collect()}
    assert all(got[f"n{i:02d}"] == "n00" for i in range(6))
    assert all(got[f"n{i:02d}"] == "n06" for i in range(6, 10))
    assert got["n10"] == "n10" and got["n11"] == "n11"


def test_relisting_matches_union_find(spark, sf001):
    pool = tables.master_pool(spark, sf001)
    rows = pool.select("link", "chiffrenummer", "external_url").collect()
    pairs = []
    by_key = {}
    for r in rows:
        if r.chiffrenummer != "Not specified":
            by_key.setdefault(("c", r.chiffrenummer), []).append(r.link)
        if r.external_url != "No external URL":
            by_key.setdefault(("u", r.external_url), []).append(r.link)
    for members in by_key.values():
        pairs += [(members[0], m) for m in members[1:]]
    want = _union_find([r.link for r in rows], pairs)
    got = {r.link: (r.group_id, r.group_size) for r in relisting.relisting_components(pool).collect()}
    assert got == want
    assert any(size > 1 for _, size in got.values())


def _doc(rng, n):
    return " ".join(rng.choice(["daten", "analyse", "python", "team", "bericht", "modell", "kunde",
                                "prozess", "system", "cloud", "projekt", "qualität"]) + str(rng.randint(0, 400))
                    for _ in range(n))


def test_near_duplicates_against_exact_jaccard(spark):
    # Made-up page texts: a base text, an exact copy, near copies with a few words
    # changed, and unrelated texts.
    rng = random.Random(7)
    base = _doc(rng, 300).split()
    near = list(base)
    for i in (10, 150, 290):
        near[i] = "geändert"
    texts = {"u0": " ".join(base), "u1": " ".join(base), "u2": " ".join(near),
             "u3": _doc(rng, 300), "u4": _doc(rng, 300), "u5": "", "u6": "kurz"}
    df = spark.createDataFrame(list(texts.items()), "url string, text string")
    got = {r.url: r.group_id for r in neardup.near_duplicate_groups(df).collect()}

    def shingle_set(t):
        w = t.lower().split()
        return {tuple(w[i:i + 3]) for i in range(max(len(w) - 2, 1))} if w else set()

    def jaccard(a, b):
        sa, sb = shingle_set(texts[a]), shingle_set(texts[b])
        return len(sa & sb) / len(sa | sb) if sa | sb else 0.0

    assert jaccard("u0", "u2") > 0.9 and jaccard("u0", "u3") < 0.1
    assert got.get("u0") == got.get("u1") == got.get("u2") == "u0"
    assert "u3" not in got and "u4" not in got and "u5" not in got


def test_near_duplicates_are_told_at_the_exact_threshold(spark):
    # Made-up page texts of 300 words, each with a copy. Every changed word changes five
    # shingles of 296: six words leave a similarity of 0.816, seven one of 0.789.
    rng = random.Random(11)
    texts = []
    for i in range(200):
        words = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
        copy = list(words)
        for at in range(20, 20 + 40 * (6 + i % 2), 40):
            copy[at] = "anders"
        texts += [(f"{i:03d}a", " ".join(words)), (f"{i:03d}b", " ".join(copy))]
    df = spark.createDataFrame(texts, "url string, text string")
    got = {r.url: (r.group_id, r.group_size) for r in neardup.near_duplicate_groups(df).collect()}
    assert got == {f"{i:03d}{side}": (f"{i:03d}a", 2) for i in range(0, 200, 2) for side in "ab"}
    # Blocks of a crowded bucket decide alike: one text under many small changes, each similar to all others.
    base = texts[0][1].split()
    many = [(f"{i:03d}", " ".join(base[:i] + ["neu"] + base[i + 1:])) for i in range(100)]
    df = spark.createDataFrame(many, "url string, text string")
    got = neardup.near_duplicate_groups(df, block=16).collect()
    assert len(got) == 100 and {(r.group_id, r.group_size) for r in got} == {("000", 100)}


def test_experience_model_beats_majority_class(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    docs = textmodel.labelled_texts(tables.master_pool(spark, root), tables.page_html(spark, root)).cache()
    train, test = docs.randomSplit([0.8, 0.2], seed=11)
    model = textmodel.fit_experience_model(train)
    scored = textmodel.score(model, test.select("link", "doc")).join(test.select("link", "experience_level"), "link")
    accuracy = scored.agg(F.avg((F.col("predicted_level") == F.col("experience_level")).cast("double"))).first()[0]
    majority = test.groupBy("experience_level").count().agg(F.max("count")).first()[0] / test.count()
    assert accuracy > majority + 0.05, (accuracy, majority)


def test_experience_model_scores_only_regular(spark, sf001):
    pool = tables.master_pool(spark, sf001)
    out = textmodel.experience_text_model(pool, tables.page_html(spark, sf001))
    regular = pool.where(F.col("experience_level") == "Regular").count()
    assert out.count() == regular
    assert out.where(~F.col("predicted_level").isin("Lead", "Senior", "Junior", "Regular")).count() == 0


def test_a_long_chain_takes_few_rounds(spark, monkeypatch):
    rounds = []
    state = components._state
    monkeypatch.setattr(components, "_state", lambda links: rounds.append(1) or state(links))
    pairs = spark.range(1000).select("id", (F.col("id") + 1).alias("next"))
    got = components.pair_components(pairs)
    assert got.count() == 1001 and got.where("component != 0").count() == 0
    assert len(rounds) <= 14


def test_crowded_buckets_give_the_links_of_all_pairs(spark):
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 4000, 900))
    rows = spark.createDataFrame([(int(v) % 2, int(v)) for v in values], "bucket bigint, item bigint")
    pairs = [(int(a), int(b)) for a in values for b in values if a < b <= a + 6 and a % 2 == b % 2]
    want = {k: v[0] for k, v in _union_find([int(v) for v in values], pairs).items()}
    for block in (64, 4096):
        links = buckets.bucket_links(rows, lambda a, b: abs(a - b) <= 6, block=block)
        got = {r.node: r.component for r in components.pair_components(links).collect()}
        assert {int(v): got.get(int(v), int(v)) for v in values} == want


def test_each_text_is_cut_into_shingles_once(spark):
    texts = spark.createDataFrame([], "url string, text string")
    plan = neardup.shingle_sets(texts, "url", 5)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1


def test_near_duplicates_are_the_groups_of_all_similar_pairs(spark, data_dir):
    texts = main_page_text(tables.page_html(spark, f"{data_dir}/sf0.1")).cache()
    groups = {r.url: (r.group_id, r.group_size) for r in neardup.near_duplicate_groups(texts).collect()}
    words = {r.url: r.w for r in texts.select("url", neardup.words_of(F.col("text")).alias("w")).collect()}
    shingles = {u: {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} for u, w in words.items() if w}
    rows = neardup.minhash_signatures(texts, "url", 5, 64).collect()
    sigs, pairs = np.array([r.sig for r in rows]), []
    for i, row in enumerate(rows):
        # Signatures of similar pages agree on more than 0.45 of their positions, but for one pair in a billion.
        for j in np.flatnonzero((sigs[i + 1:] == sigs[i]).mean(axis=1) >= 0.45) + i + 1:
            one, other = shingles[row.url], shingles[rows[j].url]
            if len(one & other) >= 0.8 * len(one | other):
                pairs.append((row.url, rows[j].url))
    assert len(pairs) > 1000
    assert groups == {url: g for url, g in _union_find(list(words), pairs).items() if g[1] > 1}


def test_hot_aware_join_is_exact(spark):
    from jobscope.operators import skew
    big = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), (None, 2), ("c", 3)],
                                "k string, v int")
    small = spark.createDataFrame([("a", "x"), ("b", "y")], "k string, w string")
    hot = skew.hot_keys(big, "k", max_keys=5)
    assert [r.k for r in hot.collect()] == ["a"]
    for how in ("inner", "left"):
        want = big.join(small, "k", how)
        got = skew.hot_aware_join(big, small, "k", hot, how)
        assert got.exceptAll(want.select(*got.columns)).count() == 0
        assert want.select(*got.columns).exceptAll(got).count() == 0
