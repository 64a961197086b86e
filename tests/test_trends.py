"""Bursts and demand levels against every possible explanation of short series, and against the rules on the sample tables."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations, product

import numpy as np
import pytest

from jobscope.operators import trends
from jobscope.plans import dashboard


def _cost(k, n, p):
    return -((k * math.log(p) if k else 0) + ((n - k) * math.log(1 - p) if n > k else 0))


def _burst_cost(counts, totals, states):
    p, before, cost = sum(counts) / sum(totals), False, 0.0
    for k, n, busy in zip(counts, totals, states):
        cost += _cost(k, n, 2 * p if busy else p) + (math.log(len(totals)) if busy and not before else 0)
        before = busy
    return cost


def test_busy_weeks_are_the_cheapest():
    draw = np.random.default_rng(2)
    totals = draw.integers(20, 60, 9)
    counts = np.minimum(draw.poisson(draw.choice([0.5, 2, 9], (40, 9))), totals // 3)
    counts[0], counts[1] = 0, 1
    for series, states in zip(counts, trends.busy_weeks(counts, totals)):
        best = min(_burst_cost(series, totals, s) for s in product([False, True], repeat=9)) if series.sum() else 0
        assert series.sum() == 0 or _burst_cost(series, totals, states) == pytest.approx(best)


def test_levels_are_the_cheapest():
    draw = np.random.default_rng(3)
    totals = draw.integers(20, 60, 9)

    def cost(series, starts):
        ends = [*starts[1:], 9]
        parts = [(series[a:b].sum(), totals[a:b].sum()) for a, b in zip(starts, ends)]
        return sum(_cost(k, n, k / n) if k else 0 for k, n in parts) + (len(starts) - 1) * math.log(totals.sum())

    found = set()
    for _ in range(40):
        series = np.minimum(draw.poisson(np.repeat(draw.choice([1, 6, 20], 3), 3)), totals)
        starts = trends.level_starts(series, totals)
        best = min(cost(series, [0, *c]) for r in range(9) for c in combinations(range(1, 9), r))
        assert cost(series, starts) == pytest.approx(best)
        found.add(len(starts))
    assert len(found) > 1


def test_periods_of_the_sample_tables(spark, sf001):
    shifts = dashboard.demand_shifts(spark, sf001).collect()
    demand = dashboard.weekly_tech_demand(spark, sf001).collect()
    for name in {r.tech_name for r in demand}:
        periods = sorted((r.from_week, r.to_week, r.postings) for r in shifts if r.tech_name == name)
        assert all(a[1] < b[0] for a, b in zip(periods, periods[1:]))
        for first, last, postings in periods:
            assert postings == sum(r.postings for r in demand if r.tech_name == name and first <= r.week_start <= last)
        assert sum(p[2] for p in periods) == sum(r.postings for r in demand if r.tech_name == name)


def test_a_burst_stands_out(spark):
    """A made-up market of 40 postings a week in which one firm triples its own for two weeks."""
    monday = dt.date(2024, 1, 1)
    rows = [(firm, monday + dt.timedelta(weeks=week, days=i % 7)) for week in range(20) for firm, n in
            [("steady", 6), ("sudden", 12 if week in (7, 8) else 3), ("rest", 30), ("rare", week == 3)] for i in range(n)]
    got = trends.hiring_bursts(spark.createDataFrame([*rows, ("sudden", None)], "company string, start_date date")).collect()
    share = (12 * 2 + 3 * 18) / len(rows)
    busy = sum(1 for _, day in rows if 7 <= (day - monday).days // 7 <= 8)
    assert [tuple(r) for r in got] == [("sudden", monday + dt.timedelta(weeks=7), monday + dt.timedelta(weeks=8), 24,
                                        pytest.approx(share * busy))]
