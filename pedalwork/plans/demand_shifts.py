"""When a station's share of all trips moved to a new level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.functions.time import month_start, parse_wall_clock
from pedalwork.plans.trips import CURATED_SCHEMA
from pedalwork.session import new_work_dir, read_table, stored

PERIOD_PRICE = 6.0


def level_periods(counts: np.ndarray, totals: np.ndarray, price: float = PERIOD_PRICE) -> list[int]:
    """Where the periods of steady share begin, and the end of the last one.

    A period with ``C`` of ``T`` trips costs ``price - C*ln(C/T)``; the cheapest cut is found
    from the last month backwards. Equal costs: fewer periods, then earlier beginnings.
    """
    n = len(counts)
    count, total = (np.append(0, np.cumsum(x, dtype=np.float64)) for x in (counts, totals))
    usual = max(count[-1], 1) / total[-1]  # measured against it, all costs stay small
    slack = 1e-9 + 1e-13 * count[-1]  # for rounding
    cost, periods, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for first in range(n - 1, -1, -1):
        own, all_ = count[first + 1 :] - count[first], total[first + 1 :] - total[first]
        costs = price - own * np.log(np.maximum(own, 1) / (all_ * usual)) + cost[first + 1 :]
        best = np.flatnonzero(costs <= costs.min() + slack)
        best = best[np.argmin(periods[first + 1 + best])]
        cost[first], following[first] = costs[best], first + 1 + best
        periods[first] = periods[following[first]] + 1
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def demand_shifts(trips: DataFrame, price: float = PERIOD_PRICE) -> DataFrame:
    """Per station, the periods in which its share of all departures stayed level.

    A share is free of season and overall growth, which all stations have in common. Months
    without any trip anywhere are left out; a station's own empty months count. Returns
    ``station_id, first_month, last_month, n_trips, share``. A higher ``price`` gives fewer periods.
    """
    month = month_start(parse_wall_clock("starttime")).alias("month")
    counts = trips.select(F.col("start_station_id").alias("station_id"), month).dropna().groupBy("station_id", "month")
    counts = stored(counts.agg(F.count(F.lit(1)).alias("n")), new_work_dir(trips.sparkSession, "station-months"))
    # One row per calendar month.
    by_month = counts.groupBy("month").agg(F.sum("n").alias("n")).orderBy("month").collect()
    months, totals = [row["month"] for row in by_month], np.array([row["n"] for row in by_month])

    def periods(station: pd.DataFrame) -> pd.DataFrame:
        own = station.set_index("month")["n"].reindex(months, fill_value=0).to_numpy()
        cuts = level_periods(own, totals, price)
        n_trips = np.add.reduceat(own, cuts[:-1])
        return pd.DataFrame(
            {
                "station_id": station["station_id"].iloc[0],
                "first_month": [months[i] for i in cuts[:-1]],
                "last_month": [months[i - 1] for i in cuts[1:]],
                "n_trips": n_trips,
                "share": n_trips / np.add.reduceat(totals, cuts[:-1]),
            }
        )

    schema = "station_id long, first_month date, last_month date, n_trips long, share double"
    return counts.groupBy("station_id").applyInPandas(periods, schema)


def run_station_demand_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return demand_shifts(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))
