"""Company names against a comparison of every name with every other one."""

from __future__ import annotations

import random
import re
from collections import Counter

from jobscope.operators import employers
from jobscope.plans import mining
from jobscope.sources import tables

LEGAL = r"(?:gmbh|mbh|ag|se|kg|kgaa|ohg|ug|co|e\.v\.)"


def _core(name):
    low = name.lower()
    bare = re.sub(rf"(?:(?:^|[\W_]+){LEGAL})+[\W_]*$", "", low)
    return re.sub(r"[\W_]", "", bare) or low


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _expected(companies):
    counts = Counter(companies)
    cores = sorted({_core(c) for c in counts if c is not None})
    group = {c: c for c in cores}

    def top(c):
        while group[c] != c:
            c = group[c]
        return c

    for i, a in enumerate(cores):
        for b in cores[:i]:
            allowed = max(len(a), len(b)) // 10
            if allowed and abs(len(a) - len(b)) <= allowed and _distance(a, b) <= allowed:
                group[top(a)] = top(b)
    members = {}
    for name in counts:
        members.setdefault(name if name is None else top(_core(name)), []).append(name)
    return {name: (min(names, key=lambda n: (-counts[n], n or "")), counts[name], sum(counts[n] for n in names))
            for names in members.values() for name in names}


def _check(spark, companies, got):
    assert {r.company: (r.employer, r.postings, r.employer_postings) for r in got} == _expected(companies)
    assert len(got) == len(set(companies))


def test_made_up_spellings(spark):
    draw = random.Random(4)
    companies = [None, "", "AG", "GmbH & Co. KG", "ag", "Data Works e.V.", "DATA-WORKS", "Dataworks GmbH & Co. KGaA", "Co Data",
                 "Müller Datentechnik", "Mueller Datentechnik SE", "Muller Datentechnik"]
    for _ in range(250):
        name = "".join(draw.choice("abcdeä -") for _ in range(draw.randint(3, 45)))
        companies.append(name)
        for _ in range(draw.randint(0, 3)):
            at = draw.randrange(len(name) + 1)
            name = draw.choice([name[:at] + draw.choice("abx") + name[at:], name[:at] + name[at + 1:], name.title() + " GmbH"])
            companies += [name] * draw.randint(1, 2)
    rows = spark.createDataFrame([(c,) for c in companies], "company string")
    _check(spark, companies, employers.merge_employer_names(rows).collect())


def test_sample_companies(spark, sf001):
    companies = [r.company for r in tables.fact_postings(spark, sf001).select("company").collect()]
    _check(spark, companies, mining.merge_employer_names(spark, sf001).collect())
