"""Periods of unusual demand in weekly counts: bursts of an employer, new levels of a technology.

Each series is one row with its weekly counts, and a search for the cheapest
explanation of the counts runs over many series at once. A series has one
number per week, so it always fits in memory; the market's own weekly totals
are shared by all.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobscope.operators.selection import real_tech

PERIODS = "array<struct<first: int, last: int, k: bigint, n: bigint>>"


def _cost(k: np.ndarray, n: np.ndarray, p: np.ndarray) -> np.ndarray:
    """How unlikely k of n postings are at a share of p; 0 ln 0 is 0."""
    with np.errstate(divide="ignore", invalid="ignore"):
        return -(np.where(k > 0, k * np.log(p), 0) + np.where(n > k, (n - k) * np.log1p(-p), 0))


def busy_weeks(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Which weeks of each series (rows) are busy, by the cheapest run of normal and busy weeks.

    A busy week expects twice the series' usual share of the totals, and
    turning busy costs the logarithm of the number of weeks.
    """
    share = counts.sum(axis=1, keepdims=True) / totals.sum()
    normal, busy = _cost(counts, totals, share), _cost(counts, totals, 2 * share)
    start = np.log(len(totals))
    so_far = normal[:, 0], busy[:, 0] + start
    stayed = np.zeros((2, *counts.shape), bool)
    for week in range(1, len(totals)):
        stayed[0, :, week] = so_far[0] <= so_far[1]
        stayed[1, :, week] = so_far[1] <= so_far[0] + start
        so_far = (np.minimum(*so_far) + normal[:, week], np.minimum(so_far[1], so_far[0] + start) + busy[:, week])
    state = so_far[1] < so_far[0]
    out = np.empty(counts.shape, bool)
    for week in range(len(totals) - 1, -1, -1):
        out[:, week] = state
        state = state == stayed[state.astype(int), np.arange(len(counts)), week]
    return out


def level_starts(counts: np.ndarray, totals: np.ndarray) -> list[int]:
    """First weeks of the periods with a steady share that explain one series most cheaply.

    Each period after the first costs the logarithm of the number of all postings.
    """
    k, n = np.r_[0, np.cumsum(counts)], np.r_[0, np.cumsum(totals)]
    best, came_from = np.zeros(len(totals) + 1), np.zeros(len(totals) + 1, int)
    for end in range(1, len(totals) + 1):
        some, of = k[end] - k[:end], n[end] - n[:end]
        cost = best[:end] + _cost(some, of, some / of) + np.where(np.arange(end) > 0, np.log(n[-1]), 0)
        came_from[end] = cost.argmin()
        best[end] = cost[came_from[end]]
    starts, end = [], len(totals)
    while end:
        end = int(came_from[end])
        starts.append(end)
    return starts[::-1]


def _busy_periods(counts: np.ndarray, totals: np.ndarray) -> list[list[tuple[int, int]]]:
    edges = np.diff(np.pad(busy_weeks(counts, totals), ((0, 0), (1, 1))).astype(int), axis=1)
    return [list(zip(np.flatnonzero(e > 0).tolist(), (np.flatnonzero(e < 0) - 1).tolist())) for e in edges]


def _level_periods(counts: np.ndarray, totals: np.ndarray) -> list[list[tuple[int, int]]]:
    starts = [level_starts(c, totals) for c in counts]
    return [list(zip(s, [x - 1 for x in s[1:]] + [len(totals) - 1])) for s in starts]


def periods_of(starts: DataFrame, named: DataFrame, name: str, search: Callable) -> DataFrame:
    """``(name, from_week, to_week, k, n)`` for the periods that ``search`` finds in each name's weekly counts.

    ``starts`` has the ``week`` of every posting and ``named`` the ``week`` and name of those to count.
    """
    # One row per week.
    weeks = starts.groupBy("week").agg(F.count(F.lit(1)).alias("n")).orderBy("week").collect()
    days, totals = [r.week for r in weeks], np.array([r.n for r in weeks])
    place = {day: i for i, day in enumerate(days)}

    @F.pandas_udf(PERIODS)
    def find(series: pd.Series) -> pd.Series:
        counts = np.zeros((len(series), len(totals)), np.int64)
        for row, weeks in enumerate(series):
            for w in weeks:
                counts[row, place[w["week"]]] = w["k"]
        return pd.Series([[{"first": a, "last": b, "k": int(c[a:b + 1].sum()), "n": int(totals[a:b + 1].sum())}
                           for a, b in found] for c, found in zip(counts, search(counts, totals))])

    counts = (named.groupBy(name, "week").agg(F.count(F.lit(1)).alias("k"))
              .groupBy(name).agg(F.collect_list(F.struct("week", "k")).alias("weeks")))
    day = F.array(*[F.lit(d) for d in days]) if days else F.array().cast("array<date>")
    return (counts.select(name, F.explode(find("weeks")).alias("p"))
            .select(name, F.get(day, F.col("p.first")).alias("from_week"), F.get(day, F.col("p.last")).alias("to_week"), "p.k", "p.n"))


def _weekly(selected: DataFrame) -> DataFrame:
    return (selected.where(F.col("start_date").isNotNull())
            .withColumn("week", F.date_trunc("week", "start_date").cast("date")))


def hiring_bursts(selected: DataFrame) -> DataFrame:
    """Runs of weeks in which a company advertised far more than its usual share of all postings.

    Companies with half of all postings or more have no share to double and are left out.
    """
    weekly = _weekly(selected)
    total = weekly.agg(F.count(F.lit(1))).scalar()
    shares = weekly.groupBy("company").agg((F.count(F.lit(1)) / total).alias("share")).where(F.col("share") < 0.5)
    named = weekly.join(shares.select("company"), "company", "left_semi")
    return (periods_of(weekly, named, "company", _busy_periods).join(shares, "company")
            .select("company", "from_week", "to_week", F.col("k").alias("postings"), (F.col("share") * F.col("n")).alias("expected")))


def demand_shifts(jobs: DataFrame, tech: DataFrame) -> DataFrame:
    """Periods in which the share of postings that name a technology held one level."""
    weekly = _weekly(jobs).select("job_id", "week").distinct()
    named = (real_tech(tech).where(F.col("tech_name").isNotNull()).select("job_id", "tech_name").distinct().join(weekly, "job_id"))
    return periods_of(weekly, named, "tech_name", _level_periods).select(
        "tech_name", "from_week", "to_week", F.col("k").alias("postings"), (100 * F.col("k") / F.col("n")).alias("share_pct"))
