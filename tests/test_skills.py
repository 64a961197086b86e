"""Related skills and career paths against matrix powers, brute force and SQL."""

from __future__ import annotations

import datetime as dt
from itertools import permutations
from statistics import median

import numpy as np
import pytest

from helpers import assert_same_rows, duck
from jobscope.operators import paths, related
from jobscope.plans import mining


def _tables(spark, postings):
    """``postings`` lists (company, day, technologies); null values are allowed."""
    fact = spark.createDataFrame([(f"j{i}", c, d and dt.date(2024, 1, d)) for i, (c, d, _) in enumerate(postings)],
                                 "job_id string, company string, start_date date")
    tech = spark.createDataFrame([(f"j{i}", t) for i, (_, _, names) in enumerate(postings) for t in names],
                                 "job_id string, tech_name string")
    return fact, tech


def test_walks_reach_skills_without_a_common_posting(spark):
    # Made-up postings: a chain a-b-c-d, one repeated label, one missing label, and a rare skill.
    named = [["a", "b"]] * 3 + [["b", "c", "c"]] * 2 + [["c", "d", None]] * 2 + [["d"], ["e", "a"], []]
    fact, tech = _tables(spark, [("x", 1, names) for names in named])
    got = {(r.skill, r.related_skill): (r.affinity, r.together)
           for r in related.related_skills(fact, tech, steps=4, stop=0.3, min_postings=2).collect()}
    skills = "abcd"
    rows = np.array([[s in names for s in skills] for names in named if set(names) & set(skills)], float)
    count = rows.sum(0)
    move = (rows.T / count[:, None]) @ (rows / rows.sum(1, keepdims=True))
    ends = sum(p * np.linalg.matrix_power(move, n) for n, p in [(1, 0.3), (2, 0.21), (3, 0.147), (4, 0.343)])
    affinity = ends / (count / count.sum())
    assert np.allclose(affinity, affinity.T)
    assert {pair: a for pair, (a, _) in got.items()} == {
        (s, t): pytest.approx(affinity[i, j], abs=1e-6) for i, s in enumerate(skills) for j, t in enumerate(skills) if s != t}
    assert got["a", "b"][1] == 3 and got["a", "d"][1] == 0
    closest = related.related_skills(fact, tech, k=1, steps=4, min_postings=2)
    assert {r.skill: r.related_skill for r in closest.collect()}["a"] == "b"
    assert related.related_skills(fact, tech.limit(0)).count() == 0


def test_paths_equal_all_orders_counted(spark):
    draw = np.random.default_rng(5)
    # Made-up postings: one employer has a third of them, and some lack an employer or a day.
    postings = [(["hot", f"c{draw.integers(9)}", f"c{draw.integers(9)}"][i % 3], int(draw.integers(1, 28)),
                 [str(t) for t in draw.choice(list("abcdef"), 1 + i % 2)]) for i in range(60)]
    fact, tech = _tables(spark, postings + [(None, 1, ["a"]), ("c1", None, ["b"]), ("c2", 3, [None]), ("c3", 2, [])])
    days = {}
    for company, day, names in postings:
        for name in names:
            days.setdefault(company, {}).setdefault(name, []).append(day)
    days = {c: {t: min(d) for t, d in first.items()} for c, first in days.items()}

    def followers(path):
        spans = [first[path[-1]] - first[path[0]] for first in days.values()
                 if set(path) <= first.keys() and all(first[a] < first[b] for a, b in zip(path, path[1:]))]
        return len(spans), median(spans) if spans else None

    want = {}
    for steps in (2, 3, 4):
        for path in permutations("abcdef", steps):
            n, time = followers(path)
            if n >= 2:
                want[" > ".join(path)] = (steps, n, pytest.approx(n / followers(path[:-1])[0]), time)
    got = {r.path: tuple(r)[1:] for r in paths.career_paths(fact, tech, 4, 0.01, 2).collect()}
    assert got == want and any(steps == 4 for steps, *_ in want.values())
    assert paths.career_paths(fact.limit(0), tech).count() == 0


@pytest.mark.parametrize("query, sql", [(mining.related_skills, mining.RELATED_SKILLS_SQL),
                                        (mining.career_paths, mining.CAREER_PATHS_SQL)], ids=["related_skills", "career_paths"])
def test_same_rows_as_sql(spark, sf001, query, sql):
    found = query(spark, sf001)
    assert found.count()
    assert_same_rows(found, duck(sf001), sql)
