"""Taxi curation, landing listing checks, snapshots, warehouse loads and the daily run."""

from __future__ import annotations

import pytest

from pedalwork.plans import landing_files as lf
from pedalwork.plans import publishing as pub
from pedalwork.plans import stats_table
from pedalwork.plans import taxi
from tests.oracle import assert_matches

CASES = [
    (taxi.run_curate_taxi, taxi.CURATE_TAXI_SQL),
    (taxi.run_drop_null_fields, taxi.DROP_NULL_FIELDS_SQL),
    (taxi.run_taxi_zone_year_stats, taxi.TAXI_ZONE_YEAR_STATS_SQL),
    (taxi.run_taxi_amount_check, taxi.TAXI_AMOUNT_CHECK_SQL),
    (taxi.run_taxi_zone_flows, taxi.TAXI_ZONE_FLOWS_SQL),
    (lf.run_landing_manifest, lf.LANDING_MANIFEST_SQL),
    (lf.run_header_check, lf.HEADER_CHECK_SQL),
    (lf.run_header_drift_by_month, lf.HEADER_DRIFT_BY_MONTH_SQL),
    (pub.run_snapshot_write, pub.SNAPSHOT_WRITE_SQL),
    (pub.run_snapshot_query, pub.SNAPSHOT_QUERY_SQL),
    (pub.run_warehouse_load, pub.WAREHOUSE_LOAD_SQL),
    (pub.run_raw_to_snapshot, pub.RAW_TO_SNAPSHOT_SQL),
    (pub.run_snapshot_diff, pub.SNAPSHOT_DIFF_SQL),
    (pub.run_summarize, pub.SUMMARIZE_SQL),
    (pub.run_preview, pub.PREVIEW_SQL),
    (pub.run_describe_schema, pub.DESCRIBE_SCHEMA_SQL),
    (stats_table.run_station_year_stats_upsert, stats_table.STATION_YEAR_STATS_UPSERT_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, run, sql):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        assert_matches(run(spark, path), sql, path)


def test_upsert_skips_merged_deliveries(spark, small_dir, tmp_dir):
    rows = stats_table.typed_deliveries(
        spark.read.parquet(f"{small_dir}/trip_landing.parquet"), spark.read.parquet(f"{small_dir}/field_mappings.parquet")
    )
    table = stats_table.StationYearStatsTable(spark, f"{tmp_dir}/table")
    assert table.current_version() is None
    v0 = table.merge(rows)
    before = sorted(map(tuple, table.read().collect()), key=str)
    assert table.merge(rows) == v0
    assert sorted(map(tuple, table.read().collect()), key=str) == before


def test_upsert_waits_for_the_end_of_a_day(spark, small_dir, tmp_dir):
    from datetime import date

    from pyspark.sql import functions as F

    rows = stats_table.typed_deliveries(
        spark.read.parquet(f"{small_dir}/trip_landing.parquet"), spark.read.parquet(f"{small_dir}/field_mappings.parquet")
    ).withColumn("delivery", F.lit("2021-05-04"))
    table = stats_table.StationYearStatsTable(spark, f"{tmp_dir}/table")
    assert table.merge(rows.limit(10), today=date(2021, 5, 4)) is None
    table.merge(rows, today=date(2021, 5, 5))  # with the files that landed later that day
    assert table.read().groupBy().sum("n_trips").first()[0] == rows.count()


def test_daily_run_writes_nothing_without_data_files(spark, small_dir, tmp_dir):
    listing = spark.createDataFrame(
        [("landing/trips/201901/_SUCCESS", 0, None), ("landing/trips/201901/", 0, None)],
        "file_path string, size_bytes long, modified_at timestamp",
    )
    result = pub.daily_run(
        spark, listing, f"{small_dir}/trip_landing.parquet", spark.read.parquet(f"{small_dir}/field_mappings.parquet"),
        f"{tmp_dir}/curated", f"{tmp_dir}/snapshots",
    )
    assert not result.proceeded
    assert not __import__("os").path.exists(f"{tmp_dir}/curated")


def test_daily_run_twice_gives_equal_snapshots(spark, small_dir, tmp_dir):
    from datetime import datetime, timezone

    listing = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    mappings = spark.read.parquet(f"{small_dir}/field_mappings.parquet")
    runs = []
    for minute in (0, 1):
        r = pub.daily_run(
            spark, listing, f"{small_dir}/trip_landing.parquet", mappings, f"{tmp_dir}/curated", f"{tmp_dir}/snapshots",
            run_time=datetime(2020, 1, 1, 3, minute, tzinfo=timezone.utc), schema_report_path=f"{tmp_dir}/report",
        )
        runs.append(sorted(map(tuple, spark.read.parquet(r.snapshot_path).collect()), key=str))
    assert runs[0] == runs[1]
    assert spark.read.parquet(f"{tmp_dir}/curated").count() == spark.read.parquet(f"{small_dir}/trip_landing.parquet").count()
    assert spark.read.parquet(f"{tmp_dir}/report").count() == 15


def test_header_statuses(spark):
    from pedalwork.operators.mapping import FieldRule

    rules = [FieldRule(n, "string", n.replace(" ", "_"), "string") for n in ("tripduration", "start time", "bike id")]
    bom = "\ufeff"
    listing = spark.createDataFrame(
        [
            ("landing/trips/201901/a.csv", 10, "tripduration,start time,bike id"),
            ("landing/trips/201901/b.csv", 10, f'{bom}"Trip Duration","Start Time","Bike ID"'),
            ("landing/trips/201902/c.csv", 10, "Start Time,Trip Duration,Bike ID"),
            ("landing/trips/201902/d.csv", 10, "tripduration,start time"),
            ("landing/trips/201902/e.csv", 10, None),
            ("landing/trips/201902/_SUCCESS", 0, None),
            ("landing/taxi/201902/f.csv", 10, "x"),
        ],
        "file_path string, size_bytes long, header_line string",
    )
    got = {r.file_path.rsplit("/", 1)[-1]: (r.header_status, r.n_columns) for r in lf.header_check(listing, rules).collect()}
    assert got == {
        "a.csv": ("exact", 3), "b.csv": ("renamed", 3), "c.csv": ("reordered", 3),
        "d.csv": ("invalid", 2), "e.csv": ("invalid", None),
    }
    readable = {r.file_path.rsplit("/", 1)[-1] for r in lf.files_to_read(lf.header_check(listing, rules)).collect()}
    assert readable == {"a.csv", "b.csv"}
    drift = {(r.folder_month, r.header_status): (r.n_files, r.bytes) for r in lf.header_drift_by_month(listing, rules).collect()}
    assert drift[("201902", "invalid")] == (2, 20)
