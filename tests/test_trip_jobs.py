"""The curation and station/year statistics jobs against independent SQL statements."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from pedalwork.plans import trips
from tests.oracle import assert_matches


def test_station_year_stats_matches_sql(spark, mid_dir):
    assert_matches(trips.run_station_year_stats(spark, mid_dir), trips.STATION_YEAR_STATS_SQL, mid_dir)


def test_trip_features_matches_sql(spark, small_dir):
    assert_matches(trips.run_trip_features(spark, small_dir), trips.TRIP_FEATURES_SQL, small_dir)


def test_curate_trips_matches_sql(spark, small_dir):
    assert_matches(trips.run_curate_trips(spark, small_dir), trips.CURATED_TRIPS_SQL, small_dir)


def test_parquet_roundtrip_matches_input(spark, small_dir):
    assert_matches(trips.run_parquet_roundtrip(spark, small_dir), trips.PARQUET_ROUNDTRIP_SQL, small_dir)


def test_flagship_plan_is_one_shuffle_without_python(spark, small_dir):
    stats = trips.station_year_statistics(trips.read_curated(spark, f"{small_dir}/trip_curated.parquet"))
    plan = stats._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Python" not in plan and "ArrowEval" not in plan
    scan = stats._jdf.queryExecution().sparkPlan().toString()
    for unused in ("stoptime", "bikeid", "usertype", "gender", "end_station_name"):
        assert unused not in scan.split("ReadSchema")[-1]


def test_snapshot_same_minute_fails_and_keeps_first(spark, small_dir, tmp_dir):
    curated = f"{small_dir}/trip_curated.parquet"
    t1 = datetime(2020, 1, 1, 3, 0, 42, tzinfo=timezone.utc)
    first = trips.station_year_stats_job(spark, curated, tmp_dir, t1)
    assert first.endswith("/2020-01-01-03-00")
    n = spark.read.parquet(first).count()
    with pytest.raises(Exception):
        trips.station_year_stats_job(spark, curated, tmp_dir, t1.replace(second=59))
    assert spark.read.parquet(first).count() == n
    second = trips.station_year_stats_job(spark, curated, tmp_dir, t1.replace(minute=1))
    assert second.endswith("/2020-01-01-03-01")


def test_statistics_edge_cases(spark):
    rows = [
        ("A", "2019-12-31 23:59:59", 100, 0.0, 0.0, 0.0, 1.0),
        ("A", "2019-01-01 00:00:00.1230", 301, 40.685, -73.99, 40.685, -73.99),
        ("A", "2019-06-01", None, 0.0, 0.0, None, None),
        ("A", "2020-01-01 00:00:00", 60, 0.0, 179.5, 0.0, -179.5),
        ("B", "1/2/2015 0:01", 50, 0.0, 0.0, 90.0, 0.0),
        (None, "2019-12-31 23:30:00-05:00", -5, 0.0, 0.0, 0.0, 180.0),
        ("C", "2019-03-04T05:06:07", None, None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows,
        "start_station_name string, starttime string, tripduration bigint, start_station_latitude double,"
        " start_station_longitude double, end_station_latitude double, end_station_longitude double",
    )
    got = {(r[0], r[1]): r for r in trips.station_year_statistics(df).collect()}
    assert len(got) == 5
    a = got[("A", 2019)]
    assert (a.min_trip_duration, a.max_trip_duration) == (100, 301)
    assert a.avg_trip_duration == pytest.approx(200.5)
    assert a.min_trip_distance == 0.0
    assert a.max_trip_distance == pytest.approx(111.194927, abs=1e-6)
    assert a.avg_trip_distance == pytest.approx(55.597463, abs=1e-6)
    assert got[("A", 2020)].max_trip_distance == pytest.approx(111.194927, abs=1e-6)
    assert got[("B", None)].max_trip_distance == pytest.approx(10007.543398, abs=1e-6)
    assert got[(None, 2019)].max_trip_distance == pytest.approx(20015.086796, abs=1e-6)
    c = got[("C", 2019)]
    assert all(v is None for v in c[2:])


def test_curation_keeps_rows_and_prunes_only_empty_columns(spark, small_dir, tmp_dir):
    raw = spark.read.parquet(f"{small_dir}/trip_landing.parquet").withColumn("gender", F.lit(None).cast("string"))
    mappings = spark.read.parquet(f"{small_dir}/field_mappings.parquet")
    curated = trips.curate(raw, mappings)
    assert "gender" not in curated.columns
    assert curated.count() == raw.count()
    assert curated.columns == [c for c in trips.CURATED_COLUMNS if c != "gender"]


def test_curation_reads_csv_with_raw_header_names(spark, small_dir, tmp_dir):
    import os

    header = ("tripduration,starttime,stoptime,start station id,start station name,start station latitude,"
              "start station longitude,end station id,end station name,end station latitude,end station longitude,"
              "bikeid,usertype,birth year,gender")
    # Made-up export lines, including padded, decimal and missing values.
    lines = [
        "612,2019-01-01 00:00:00,2019-01-01 00:10:12,72,W 52 St,40.76,-73.99,79,Franklin St,40.71,-74.00,33,Subscriber,1985,1",
        " 300 ,1/2/2015 0:01,1/2/2015 0:06,519.0,Pier 40,40.72,-74.01,,,,,44,customer,\\N,0",
    ]
    raw = os.path.join(tmp_dir, "raw")
    os.makedirs(raw)
    with open(os.path.join(raw, "part-00000.csv"), "w", encoding="utf-8") as f:
        f.write(header + "\n" + "\n".join(lines) + "\n")
    mappings = spark.read.parquet(f"{small_dir}/field_mappings.parquet")
    target = trips.curate_trips_job(spark, raw, mappings, os.path.join(tmp_dir, "curated"), raw_format="csv")
    rows = sorted(spark.read.parquet(target).collect(), key=lambda r: r.tripduration)
    assert [r.tripduration for r in rows] == [300, 612]
    assert rows[0].start_station_id is None and rows[1].start_station_id == 72
    assert rows[0].birth_year is None and rows[1].birth_year == 1985
    assert "end_station_id" in spark.read.parquet(target).columns
