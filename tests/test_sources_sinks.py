"""File behaviour of sources and sinks, each case in a new temporary folder."""

from __future__ import annotations

import os
from datetime import datetime, timezone

import pytest

from pedalwork.sinks import load_table, write_parquet, write_snapshot
from pedalwork.sources.catalog import register_table, scan_table
from pedalwork.sources.files import read_parquet, read_snapshots
from pedalwork.sources.landing import landing_manifest, list_landing, may_proceed


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_missing_or_marker_only_landing_gives_empty_manifest(spark, tmp_dir):
    assert list_landing(spark, os.path.join(tmp_dir, "nothing-here")).count() == 0
    _write(os.path.join(tmp_dir, "landing/trips/201901/_SUCCESS"), "")
    _write(os.path.join(tmp_dir, "landing/trips/201901/empty.csv"), "")
    listing = list_landing(spark, os.path.join(tmp_dir, "landing"))
    manifest = landing_manifest(listing.selectExpr("regexp_extract(file_path, 'landing/.*', 0) AS file_path",
                                                   "size_bytes", "modified_at"))
    assert not may_proceed(manifest)
    _write(os.path.join(tmp_dir, "landing/trips/201902/batch-000/part-00000.csv"), "tripduration\n1\n")
    listing = list_landing(spark, os.path.join(tmp_dir, "landing"))
    manifest = landing_manifest(listing.selectExpr("regexp_extract(file_path, 'landing/.*', 0) AS file_path",
                                                   "size_bytes", "modified_at"))
    assert [r.file_path for r in manifest.collect()] == ["landing/trips/201902/batch-000/part-00000.csv"]


def test_csv_headers_are_matched_by_name(spark, tmp_dir):
    root = os.path.join(tmp_dir, "raw")
    _write(os.path.join(root, "a.csv"), "tripduration,starttime\n10,2019-01-01 00:00:00\n")
    name = register_table(spark, "bike-trip-raw", "data", root, "csv", schema="tripduration string, starttime string")
    assert name == "bike_trip_raw.data"
    assert scan_table(spark, name).count() == 1
    # A file landing after registration is visible after the refresh done by the scan.
    _write(os.path.join(root, "b.csv"), "tripduration,starttime\n20,2019-01-02 00:00:00\n")
    assert scan_table(spark, name).count() == 2
    # Swapped header names must fail rather than be read by position.
    _write(os.path.join(root, "c.csv"), "starttime,tripduration\n2019-01-03 00:00:00,30\n")
    with pytest.raises(Exception):
        scan_table(spark, name).collect()


def test_declared_schema_reads_missing_column_as_null(spark, tmp_dir):
    path = write_parquet(spark.createDataFrame([(1,)], "a long"), os.path.join(tmp_dir, "p"), "errorifexists")
    rows = read_parquet(spark, path, "a long, b string").collect()
    assert [tuple(r) for r in rows] == [(1, None)]


def test_partitioned_overwrite_replaces_only_written_years(spark, tmp_dir):
    path = os.path.join(tmp_dir, "by_year")
    write_parquet(spark.createDataFrame([(1, 2018), (2, 2019), (3, None)], "v long, year int"), path, "overwrite", ("year",))
    write_parquet(spark.createDataFrame([(4, 2019)], "v long, year int"), path, "overwrite", ("year",))
    got = sorted((r.v, r.year if r.year is not None else -1) for r in spark.read.parquet(path).collect())
    assert got == [(1, 2018), (3, -1), (4, 2019)]


def test_snapshots_are_read_in_place_with_their_stamp(spark, tmp_dir):
    df = spark.createDataFrame([("A", 1)], "k string, v long")
    write_snapshot(df, tmp_dir, datetime(2020, 1, 1, 3, 0, 42, tzinfo=timezone.utc))
    write_snapshot(df, tmp_dir, datetime(2020, 1, 2, 3, 0, tzinfo=timezone.utc))
    write_parquet(df, os.path.join(tmp_dir, "not-a-stamp"), "errorifexists")
    got = sorted((r.run_stamp, r.k) for r in read_snapshots(spark, tmp_dir, view="snapshots_case").collect())
    assert got == [("2020-01-01-03-00", "A"), ("2020-01-02-03-00", "A")]
    assert spark.sql("SELECT count(*) FROM snapshots_case").first()[0] == 2


def test_table_load_matches_columns_by_name(spark, tmp_dir):
    first = write_parquet(spark.createDataFrame([("A", 1)], "k string, v long"), os.path.join(tmp_dir, "s1"), "errorifexists")
    second = write_parquet(spark.createDataFrame([(2, "B")], "v long, k string"), os.path.join(tmp_dir, "s2"), "errorifexists")
    load_table(spark, first, "loaded_by_name")
    got = load_table(spark, second, "loaded_by_name")
    assert sorted((r.k, r.v) for r in got.collect()) == [("A", 1), ("B", 2)]
    spark.sql("DROP TABLE loaded_by_name")


def test_pruned_write_learns_empty_columns_while_writing(spark, tmp_dir):
    from pedalwork.sinks import write_parquet_pruned

    df = spark.createDataFrame([(1, None, ""), (2, None, "")], "a long, b string, c string")
    assert write_parquet_pruned(df, os.path.join(tmp_dir, "one"), "overwrite") == ["a", "c"]
    assert spark.read.parquet(os.path.join(tmp_dir, "one")).columns == ["a", "c"]
    assert spark.read.parquet(os.path.join(tmp_dir, "one")).count() == 2
    assert not os.path.exists(os.path.join(tmp_dir, "one.pruning"))
    full = spark.createDataFrame([(1, "x")], "a long, b string")
    assert write_parquet_pruned(full, os.path.join(tmp_dir, "two"), "overwrite") == ["a", "b"]
    empty = spark.createDataFrame([], "a long, b string")
    assert write_parquet_pruned(empty, os.path.join(tmp_dir, "three"), "overwrite") == ["a", "b"]
