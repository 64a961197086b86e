"""SimHash near-duplicates against a brute-force comparison of all fingerprints."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from jobscope.llm import simhash


def _plain_fingerprint(text: str | None, k: int = 4) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ") \
        .replace("\n", " ").split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(ids, prints, max_bits=4):
    label = {i: min((j for j, q in zip(ids, prints) if q == p), default=i) for i, p in zip(ids, prints)}
    changed = True
    while changed:
        changed = False
        for i, p in zip(ids, prints):
            low = min(label[j] for j, q in zip(ids, prints) if bin(p ^ q).count("1") <= max_bits)
            if low < label[i]:
                label[i], changed = low, True
    return label


def test_fingerprints_and_components(spark):
    # Made-up texts: random words, exact and near copies, short, blank and null ones.
    rng = random.Random(3)
    text = lambda n: " ".join(f"W{rng.randrange(500)}ö" for _ in range(n))
    texts = [None, "", " \n\t", "one", "ONE", "a b c", "a b c d", "x " * 50, None]
    for _ in range(12):
        base = text(300).split()
        for _ in range(4):
            base[rng.randrange(300)] = "changed"
            texts.append("  ".join(base))
    rows = [(i * 3 + 1, t, "extra", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string, n int")
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    want = {r[0]: _plain_fingerprint(r[1]) for r in rows}
    assert {i: r.fingerprint % 2 ** 64 for i, r in got.items()} == want
    labels = _components(list(want), list(want.values()))
    assert {i: r.component_id for i, r in got.items()} == labels
    assert len(set(labels.values())) < len(labels) - 10
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(labels.values()))


def test_links_connect_what_brute_force_connects(spark):
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2 ** 63, 40, dtype=np.uint64)
    values = set(seeds.tolist())
    for seed in seeds[:20]:
        one = int(seed)
        for _ in range(15):
            for bit in rng.choice(64, rng.integers(1, 6), replace=False):
                one ^= 1 << int(bit)
            values.add(one)
    near = int(seeds[0])
    values |= {near ^ (1 << a) ^ (1 << b) for a in range(0, 64) for b in range(a)}
    values = sorted(values)
    signed = [v - 2 ** 64 if v >= 2 ** 63 else v for v in values]
    prints = spark.createDataFrame([(v,) for v in signed], "fingerprint bigint")
    array = np.array(values, np.uint64)
    label = np.arange(len(array))
    near_by = [np.flatnonzero(np.bitwise_count(array ^ v) <= 4) for v in array]
    while True:
        low = np.array([label[n].min() for n in near_by])
        if (low == label).all():
            break
        label = low
    groups = {}
    for v, g in zip(signed, label):
        groups.setdefault(g, set()).add(v)
    from jobscope.operators.components import pair_components
    for block in (256, 4096):
        links = pair_components(simhash.fingerprint_links(prints, 4, block)).collect()
        found = {}
        for r in links:
            found.setdefault(r.component, set()).add(r.node)
        assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (5, "a b"), (5, "a b"), (7, "x " * 200_000)],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicates(docs).collect())
    assert got == [(0, 5), (0, 5), (5, 5), (5, 5), (7, 7)]
    assert sorted(r.doc_id or 0 for r in simhash.drop_near_duplicates(docs).collect()) == [5, 7]
    empty = docs.limit(0)
    assert simhash.near_duplicates(empty).count() == 0 and simhash.drop_near_duplicates(empty).count() == 0


def test_one_document_of_each_group_stays_whatever_its_id(spark):
    # Made-up texts: unrelated ones under one id, and copies without an id.
    one, other, third = (" ".join(f"{w}{i}" for i in range(80)) for w in ("red", "green", "blue"))
    docs = spark.createDataFrame([(5, one), (5, other), (3, other), (5, one), (None, third), (None, third), (None, one)],
                                 "doc_id bigint, text string")
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(5, one), (3, other), (None, third)], key=str)
