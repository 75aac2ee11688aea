"""Station, route, bike and demand reports against independent SQL statements."""

from __future__ import annotations

import pytest

from pedalwork.plans import station_reports as sr
from tests.oracle import assert_matches

CASES = [
    (sr.run_station_id_year_stats, sr.STATION_ID_YEAR_STATS_SQL),
    (sr.run_monthly_station_activity, sr.MONTHLY_STATION_ACTIVITY_SQL),
    (sr.run_station_flow_matrix, sr.STATION_FLOW_MATRIX_SQL),
    (sr.run_top_routes_per_year, sr.TOP_ROUTES_PER_YEAR_SQL),
    (sr.run_hourly_demand_profile, sr.HOURLY_DEMAND_PROFILE_SQL),
    (sr.run_usertype_year_mix, sr.USERTYPE_YEAR_MIX_SQL),
    (sr.run_rider_age_profile, sr.RIDER_AGE_PROFILE_SQL),
    (sr.run_station_net_flow_daily, sr.STATION_NET_FLOW_DAILY_SQL),
    (sr.run_round_trip_share, sr.ROUND_TRIP_SHARE_SQL),
    (sr.run_station_year_stats_latest_name, sr.STATION_YEAR_STATS_LATEST_NAME_SQL),
    (sr.run_duration_consistency, sr.DURATION_CONSISTENCY_SQL),
    (sr.run_station_yoy_growth, sr.STATION_YOY_GROWTH_SQL),
    (sr.run_station_busiest_hour, sr.STATION_BUSIEST_HOUR_SQL),
    (sr.run_trip_duration_histogram, sr.TRIP_DURATION_HISTOGRAM_SQL),
    (sr.run_usage_rollup, sr.USAGE_ROLLUP_SQL),
    (sr.run_station_name_conflicts, sr.STATION_NAME_CONFLICTS_SQL),
    (sr.run_implausible_trips, sr.IMPLAUSIBLE_TRIPS_SQL),
    (sr.run_great_circle_distance, sr.GREAT_CIRCLE_DISTANCE_SQL),
    (sr.run_bike_year_usage, sr.BIKE_YEAR_USAGE_SQL),
    (sr.run_bike_last_seen, sr.BIKE_LAST_SEEN_SQL),
    (sr.run_approx_duration_percentiles, sr.APPROX_DURATION_PERCENTILES_SQL),
    (sr.run_station_hourly_net_flow, sr.STATION_HOURLY_NET_FLOW_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_root, run, sql):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        assert_matches(run(spark, path), sql, path)


def test_percentiles_are_nearest_rank_values(spark, mid_dir):
    import math

    from tests.oracle import duckdb_result

    got = {(r.start_station_id, r.year): r for r in sr.run_approx_duration_percentiles(spark, mid_dir).collect()}
    _, rows = duckdb_result(
        f"SELECT start_station_id, {sr._YEAR} AS year, list(tripduration) FROM trip_curated "
        "WHERE tripduration IS NOT NULL GROUP BY 1, 2",
        mid_dir,
    )
    assert len(got) == len(rows)
    for sid, year, values in rows:
        r = got[(sid, year)]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50_duration), (0.9, r.p90_duration), (0.99, r.p99_duration)):
            ordered = sorted(values)
            assert v == ordered[math.ceil(q * n) - 1]


def test_approx_distinct_bikes_within_tolerance(spark, mid_dir):
    from tests.oracle import duckdb_result

    got = {(r.start_station_id, r.month): r for r in sr.run_approx_distinct_bikes(spark, mid_dir).collect()}
    _, rows = duckdb_result(
        f"SELECT start_station_id, CAST(date_trunc('month', {sr._TS}) AS DATE), count(*), count(DISTINCT bikeid) "
        f"FROM trip_curated WHERE start_station_id IS NOT NULL AND bikeid IS NOT NULL AND {sr._TS} IS NOT NULL "
        "GROUP BY 1, 2",
        mid_dir,
    )
    assert len(got) == len(rows)
    for sid, month, n, exact in rows:
        r = got[(sid, month)]
        assert r.n_trips == n
        assert abs(r.approx_bikes - exact) <= max(1, 0.05 * exact)
