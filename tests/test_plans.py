"""Physical plans: no Python evaluation in the reports, top-k limited before the
shuffle, and scans that read only the columns a report uses."""

from __future__ import annotations

import pytest

from pedalwork.plans import bike_sequences, landing_reports, station_reports

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

REPORTS = [
    station_reports.run_station_id_year_stats,
    station_reports.run_monthly_station_activity,
    station_reports.run_top_routes_per_year,
    station_reports.run_bike_year_usage,
    station_reports.run_approx_duration_percentiles,
    landing_reports.run_dedupe_landing,
    landing_reports.run_column_profile,
    bike_sequences.run_bike_overlaps,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("run", REPORTS, ids=[r.__name__ for r in REPORTS])
def test_reports_stay_in_the_jvm(spark, small_dir, run):
    plan = _plan(run(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_routes_limit_runs_before_the_shuffle(spark, small_dir):
    plan = station_reports.run_top_routes_per_year(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_reports_prune_scanned_columns(spark, small_dir):
    plan = station_reports.run_round_trip_share(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    read = plan.split("ReadSchema:")[-1].split("\n")[0] if "ReadSchema:" in plan else plan
    for unused in ("usertype", "gender", "bikeid", "birth_year", "end_station_name"):
        assert unused not in read
