"""CSV landings read by each file's own header, and loads reconciled with landed lines."""

import os
import threading
from datetime import datetime

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pedalwork import sinks
from pedalwork.plans import landed_csv, publishing, trips
from pedalwork.sinks import write_parquet_pruned, write_snapshot
from pedalwork.sources.catalog import register_table
from tests.oracle import assert_matches

NAMES = [
    "tripduration", "starttime", "stoptime", "start station id", "start station name", "start station latitude",
    "start station longitude", "end station id", "end station name", "end station latitude", "end station longitude",
    "bikeid", "usertype", "birth year", "gender",
]
# A made-up export line; the station name holds a comma and quotes.
VALUES = ["612", "2019-01-01 00:00:00", "2019-01-01 00:10:12", "72", 'Pier 4, "North"', "40.7", "-73.9", "79", "Franklin St",
          "40.7", "-74.0", "33", "Subscriber", "1985", "1"]


def _line(values):
    return ",".join('"' + v.replace('"', '""') + '"' if set(v) & set(',"') else v for v in values)


def test_files_are_read_by_their_own_headers(spark, small_dir, tmp_dir):
    raw = os.path.join(tmp_dir, "raw")
    os.makedirs(raw)
    titled = [n.title() for n in NAMES]
    swapped = [NAMES[1], NAMES[0], *NAMES[2:]]
    for name, header in {"exact": NAMES, "titled": titled, "marked": ["﻿" + NAMES[0], *NAMES[1:]], "swapped": swapped}.items():
        with open(os.path.join(raw, f"{name}.csv"), "w", encoding="utf-8") as f:
            f.write(",".join(header) + "\n" + _line(VALUES) + "\n\n" + '12,"cut off\n')
    mappings = spark.read.parquet(f"{small_dir}/field_mappings.parquet")
    target = trips.curate_trips_job(spark, raw, mappings, os.path.join(tmp_dir, "curated"), raw_format="csv")
    rows = spark.read.parquet(target).collect()
    assert len(rows) == 3  # the swapped file stays out, and so do lines that were cut off
    assert {r.start_station_name for r in rows} == {'Pier 4, "North"'} and {r.usertype for r in rows} == {"Subscriber"}
    assert len(rows[0]) == 15
    listing = spark.read.parquet(f"{small_dir}/landed_files.parquet")
    day = publishing.daily_run(
        spark, listing, raw, mappings, f"{tmp_dir}/daily", f"{tmp_dir}/snapshots", datetime(2020, 1, 1), raw_format="csv"
    )
    assert spark.read.parquet(day.snapshot_path).first().max_trip_duration == 612 and day.schema_report.count() == 15
    for path in (target, day.curated_path):  # what stayed out is listed beside the curated rows
        kept_out = spark.read.parquet(f"{path}_files_kept_out").collect()
        assert [os.path.basename(r.file_name) for r in kept_out] == ["swapped.csv"]
        rejected = spark.read.parquet(f"{path}_rejected_lines").collect()
        assert sorted((os.path.basename(r.file_name), r.line_number, r.line_text) for r in rejected) == [
            (f"{name}.csv", 4, '12,"cut off') for name in ("exact", "marked", "titled")
        ]


def test_landed_lines_are_curated_rejected_or_kept_out(spark, mid_dir, tmp_dir):
    lines = spark.read.parquet(f"{mid_dir}/landing_lines.parquet")
    rows = landed_csv.curate_landed_csv(lines, spark.read.parquet(f"{mid_dir}/field_mappings.parquet"), tmp_dir)
    out = spark.read.parquet(f"{tmp_dir}/files_kept_out")
    rejected = spark.read.parquet(f"{tmp_dir}/rejected_lines")
    readable = lines.join(out, "file_name", "left_anti").filter(r"line_number > 1 and line_text rlike '\\S'")
    assert rows.count() + rejected.count() == readable.count()
    assert out.count() > 0 and rejected.count() > 0
    assert rows.filter("tripduration is not null").count() > 0.9 * rows.count()


def test_reconciliation_matches_sql(spark, mid_dir):
    assert_matches(landed_csv.run_curated_load_reconciliation(spark, mid_dir), landed_csv.CURATED_LOAD_RECONCILIATION_SQL, mid_dir)


def test_reconciliation_reports_lost_and_doubled_files(spark):
    at = datetime(2020, 1, 1)
    landed = spark.createDataFrame([(f, i, at) for f in ("lost", "twice") for i in (2, 3)], "file_name string, line_number long, landed_at timestamp")
    loads = spark.createDataFrame([("twice", i, at) for i in (2, 2, 3, 3)], "file_name string, line_number long, loaded_at timestamp")
    found = {r.file_name: (r.n_lines, r.n_loaded, r.n_lost, r.n_extra) for r in landed_csv.load_reconciliation(landed, loads).collect()}
    assert found == {"lost": (2, 0, 2, 0), "twice": (2, 4, 0, 2)}


def test_an_empty_input_leaves_the_earlier_output(spark, tmp_dir):
    path = os.path.join(tmp_dir, "out")
    write_parquet_pruned(spark.createDataFrame([(1, None)], "a int, b int"), path)
    assert spark.read.parquet(path).columns == ["a"]
    with pytest.raises(ValueError, match="every column is NULL"):
        write_parquet_pruned(spark.createDataFrame([(None, None)], "a int, b int"), path)
    assert spark.read.parquet(path).count() == 1
    assert os.listdir(tmp_dir) == ["out"]


def test_two_writers_in_one_minute_publish_once(spark, tmp_dir):
    when, results = datetime(2020, 1, 1), []

    def publish(n):
        try:
            results.append(write_snapshot(spark.range(n), tmp_dir, when))
        except FileExistsError:
            results.append(None)

    writers = [threading.Thread(target=publish, args=(n,)) for n in (3, 5)]
    for w in writers:
        w.start()
    for w in writers:
        w.join()
    assert sorted(r is None for r in results) == [False, True]
    assert [name for name in os.listdir(tmp_dir) if not name.endswith(".crc")] == ["2020-01-01-00-00"]


def test_a_managed_table_is_not_replaced(spark, tmp_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS held")
    spark.range(3).write.mode("overwrite").saveAsTable("held.rows")
    with pytest.raises(ValueError, match="managed"):
        register_table(spark, "held", "rows", tmp_dir)
    assert spark.table("held.rows").count() == 3


@pytest.mark.parametrize("failing", ["write", "rename"])
def test_a_failed_replacement_leaves_the_earlier_output(spark, tmp_dir, monkeypatch, failing):
    path = os.path.join(tmp_dir, "out")
    write_parquet_pruned(spark.range(3), path)
    open_fs = sinks._fs

    class Failing:
        def __init__(self, fs):
            self.exists = fs.exists
            self.rename = lambda source, target: not source.getName().startswith(".ready-") and fs.rename(source, target)

    monkeypatch.setattr(sinks, "_fs", lambda spark, path: (Failing(open_fs(spark, path)[0]), open_fs(spark, path)[1]))
    rows = spark.range(5)
    if failing == "write":
        rows = rows.select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises((OSError, SparkRuntimeException)):
        write_parquet_pruned(rows, path)
    assert spark.read.parquet(path).count() == 3
    assert os.listdir(tmp_dir) == ["out"]
    monkeypatch.undo()
    write_parquet_pruned(spark.range(5), path)
    assert spark.read.parquet(path).count() == 5
    assert spark.read.parquet(os.path.join(tmp_dir, next(name for name in os.listdir(tmp_dir) if name != "out"))).count() == 3


def test_a_large_csv_file_is_read_by_several_tasks(spark, tmp_dir):
    written = {
        "large.csv": ["a,b", *(f"{i},{'x' * (i % 50)}" for i in range(2000))],
        "windows.csv": ['"A","B"', "1,2", "", "3,4"],
        "one.csv": ["a,b"],
    }
    for name, lines in written.items():
        with open(os.path.join(tmp_dir, name), "w", newline="\r\n" if name == "windows.csv" else "\n", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n" * (name != "one.csv"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7000")
    try:
        found = landed_csv.read_csv_files(spark, tmp_dir)
        blocks = spark.read.text(tmp_dir).select("_metadata.file_path", "_metadata.file_block_start").distinct().count()
        rows = sorted((os.path.basename(r.file_name), r.line_number, r.line_text) for r in found.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert blocks > 5
    assert rows == sorted((name, i, line) for name, lines in written.items() for i, line in enumerate(lines, 1))


def test_kept_out_files_are_recovered_by_their_own_headers(spark, small_dir, tmp_dir):
    def column(name):
        return NAMES.index(name)

    backwards, partial = list(range(15))[::-1], [column("bikeid"), column("start station name")]
    headers = {
        "backwards": [NAMES[i] for i in backwards], "partial": ["BikeID", '"start station name"'], "readable": NAMES,
        "twice": ["bikeid", "bikeid"], "unknown": ["bikeid", "colour"],
    }
    order = {"backwards": backwards, "partial": partial, "readable": range(15), "twice": [11, 11], "unknown": [11, 12]}
    # Made-up files: a header, a whole line, a blank one, one with a field too many and one cut off.
    rows = [("headless", 2, _line(VALUES)), ("null", 1, None)]
    for name, places in order.items():
        line = _line([VALUES[i] for i in places])
        rows += [(name, i, text) for i, text in enumerate([",".join(headers[name]), line, " ", line + ",x", '"cut'], 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_number long, line_text string")
    mappings = spark.read.parquet(f"{small_dir}/field_mappings.parquet")
    got = {r.file_name: r for r in landed_csv.recover_kept_out_files(lines, mappings, f"{tmp_dir}/recovered").collect()}
    plain = landed_csv.curate_landed_csv(lines, mappings, f"{tmp_dir}/plain").first()
    assert got.keys() == {"backwards", "partial"}
    assert got["backwards"][1:] == plain[1:]
    assert {k: v for k, v in got["partial"].asDict().items() if v is not None} == {
        "file_name": "partial", "line_number": 2, "bikeid": 33, "start_station_name": 'Pier 4, "North"',
    }
    assert {r.file_name for r in spark.read.parquet(f"{tmp_dir}/recovered/files_kept_out").collect()} == {"headless", "null", "twice", "unknown"}
    rejected = spark.read.parquet(f"{tmp_dir}/recovered/rejected_lines").collect()
    assert sorted((r.file_name, r.line_number) for r in rejected) == [(n, i) for n in ("backwards", "partial") for i in (4, 5)]
