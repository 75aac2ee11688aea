"""Level periods are the cheapest of all cuts, and shifts that were planted are found."""

from __future__ import annotations

import math
from datetime import date
from itertools import combinations

import numpy as np
import pytest

from pedalwork.plans.demand_shifts import demand_shifts, level_periods, run_station_demand_shifts


def cheapest(counts, totals, price):
    """All cuts, tried one by one."""
    n, found = len(counts), []
    for k in range(n):
        for inner in combinations(range(1, n), k):
            cuts, cost = [0, *inner, n], 0.0
            for a, b in zip(cuts, cuts[1:]):
                own, all_ = sum(counts[a:b]), sum(totals[a:b])
                cost += price - (own * math.log(own / all_) if own else 0)
            found.append((round(cost, 7), k, cuts))
    return min(found)[2]


@pytest.mark.parametrize("seed", range(30))
def test_periods_are_the_cheapest_cut(seed):
    rng = np.random.default_rng(seed)
    totals = rng.integers(50, 400, 9)
    counts = rng.binomial(totals, rng.choice([0, 0.1, 0.4], 9))
    price = float(rng.choice([0.5, 3, 6]))
    assert level_periods(counts, totals, price) == cheapest(counts.tolist(), totals.tolist(), price)


def test_equal_costs_give_the_earlier_shift():
    # The middle month fits the first level as well as the last.
    assert level_periods(np.array([10, 50, 90]), np.array([100, 100, 100])) == cheapest([10, 50, 90], [100, 100, 100], 6.0)


def test_growth_and_season_are_no_shifts(spark):
    rows = []
    for month in range(1, 13):
        busy = 20 * month
        rows += [(1, f"2020-{month:02d}-03 08:00:00")] * busy
        rows += [(2, f"2020-{month:02d}-04 08:00:00")] * busy
        rows += [(3, f"{month}/5/2020 8:00")] * (busy if month > 6 else 0)
    rows += [(None, "2020-01-01 00:00:00"), (4, None), (4, "2021-13-01 00:00:00")]
    got = demand_shifts(spark.createDataFrame(rows, "start_station_id long, starttime string")).collect()
    third = sorted((r.first_month, r.last_month, r.n_trips) for r in got if r.station_id == 3)
    assert third == [(date(2020, 1, 1), date(2020, 6, 1), 0), (date(2020, 7, 1), date(2020, 12, 1), 1140)]
    assert {r.station_id for r in got} == {1, 2, 3}


def test_no_trip_is_lost(spark, small_dir):
    got = run_station_demand_shifts(spark, small_dir)
    trips = spark.read.parquet(f"{small_dir}/trip_curated.parquet").filter("start_station_id is not null and starttime is not null")
    assert got.agg({"n_trips": "sum"}).first()[0] == trips.count()
    assert demand_shifts(trips.limit(0)).collect() == []
