"""Streaming jobs on small deliveries built here: exactly-once ingest across restarts,
idle reruns, first-occurrence de-duplication across batches and session gaps."""

from __future__ import annotations

import datetime as dt
import os

from pedalwork.operators.mapping import FieldRule
from pedalwork.streaming import jobs
from pedalwork.streaming.files import PROVIDER, ROCKSDB_PROVIDER, STEP_BYTES, landing_stream, rocksdb_state

RAW_SCHEMA = (
    "file_name string, line_number bigint, landed_at timestamp, tripduration string, starttime string, "
    "bikeid string, start_station_name string"
)
RULES = [
    FieldRule("tripduration", "bigint", "tripduration", "bigint"),
    FieldRule("starttime", "string", "starttime", "string"),
    FieldRule("bikeid", "bigint", "bikeid", "bigint"),
]


def _landed(day: int):
    return dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)


def _deliver(spark, landing: str, name: str, rows) -> None:
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, name))


def test_ingest_is_exactly_once_across_runs(spark, tmp_dir):
    landing, target = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "curated")
    glob = os.path.join(landing, "*")
    first = [("a.csv", 2, _landed(1), " 12 ", "2019-01-01 00:00:00", "7", "X"),
             ("a.csv", 3, _landed(1), "612.0", "2019-01-01 00:10:00", "7", "X")]
    _deliver(spark, landing, "d1", first)
    jobs.ingest_typed(landing_stream(spark, glob, RAW_SCHEMA), RULES, target)
    # A second run finds nothing new and adds nothing.
    jobs.ingest_typed(landing_stream(spark, glob, RAW_SCHEMA), RULES, target)
    assert spark.read.parquet(target).count() == 2
    # A redelivery under a new name is a new file: its rows are ingested again.
    _deliver(spark, landing, "d2", [("a-r1.csv", r[1], _landed(9), *r[3:]) for r in first])
    jobs.ingest_typed(landing_stream(spark, glob, RAW_SCHEMA, max_files_per_trigger=1), RULES, target)
    got = sorted((r.file_name, r.tripduration or -1) for r in spark.read.parquet(target).collect())
    assert got == [("a-r1.csv", -1), ("a-r1.csv", 12), ("a.csv", -1), ("a.csv", 12)]


def test_first_occurrence_across_batches(spark, tmp_dir):
    landing, target = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "passed")
    glob = os.path.join(landing, "*")
    cols = ["tripduration", "starttime", "bikeid", "start_station_name"]
    trip = ("60", "2019-01-01 00:00:00", "1", None)
    _deliver(spark, landing, "d1", [("a", 5, _landed(1), *trip), ("a", 2, _landed(1), *trip)])
    jobs.first_occurrences(landing_stream(spark, glob, RAW_SCHEMA), cols, target)
    _deliver(spark, landing, "d2", [("b", 1, _landed(2), *trip), ("b", 2, _landed(2), "61", *trip[1:])])
    jobs.first_occurrences(landing_stream(spark, glob, RAW_SCHEMA), cols, target)
    jobs.first_occurrences(landing_stream(spark, glob, RAW_SCHEMA), cols, target)
    got = sorted((r.file_name, r.line_number) for r in jobs.read_batches(spark, target).collect())
    assert got == [("a", 2), ("b", 2)]


def test_sessions_continue_at_exactly_thirty_minutes(spark, tmp_dir):
    landing, target = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "sessions")
    glob = os.path.join(landing, "*")
    rows = [
        ("f", 1, _landed(1), "1", "2019-01-01 08:00:00", "5", "X"),
        ("f", 2, _landed(1), "1", "2019-01-01 08:30:00", "5", "X"),
        ("f", 3, _landed(1), "1", "2019-01-01 09:00:00.000001", "5", "X"),
        ("f", 4, _landed(1), "1", "not a time", "5", "X"),
    ]
    _deliver(spark, landing, "d1", rows)
    jobs.bike_sessions(landing_stream(spark, glob, RAW_SCHEMA), target)
    got = sorted((r.session_start, r.session_end, r.n_trips) for r in jobs.read_bike_sessions(spark, target).collect())
    assert got == [
        (dt.datetime(2019, 1, 1, 8, 0), dt.datetime(2019, 1, 1, 9, 0), 2),
        (dt.datetime(2019, 1, 1, 9, 0, 0, 1), dt.datetime(2019, 1, 1, 9, 30, 0, 1), 1),
    ]


def test_a_later_trip_joins_sessions_and_rewrites_no_other_bike(spark, tmp_dir):
    landing, target = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "sessions")
    glob = os.path.join(landing, "*")
    starts = [("5", "08:00:00"), ("5", "08:50:00"), ("6", "08:00:00")]
    _deliver(spark, landing, "d1", [("f", i, _landed(1), "1", f"2019-01-01 {t}", bike, "X") for i, (bike, t) in enumerate(starts)])
    jobs.bike_sessions(landing_stream(spark, glob, RAW_SCHEMA), target)
    assert jobs.read_bike_sessions(spark, target).count() == 3
    _deliver(spark, landing, "d2", [("g", 1, _landed(2), "1", "2019-01-01 08:25:00", "5", "X")])
    jobs.bike_sessions(landing_stream(spark, glob, RAW_SCHEMA), target)
    got = {(r.bikeid, r.session_start.hour, r.session_end.minute, r.n_trips) for r in jobs.read_bike_sessions(spark, target).collect()}
    assert got == {(5, 8, 20, 3), (6, 8, 30, 1)}
    assert {r.bikeid for r in spark.read.parquet(target).filter("batch_id = 1").collect()} == {5}


def test_dead_letters_and_good_rows_partition_the_input(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    good, dead = os.path.join(tmp_dir, "good"), os.path.join(tmp_dir, "dead")
    glob = os.path.join(landing, "*")
    rows = [
        ("f", 1, _landed(1), "60", "x", "5", "X"),
        ("f", 2, _landed(1), "6O", "x", "5", "X"),
        ("f", 3, _landed(1), None, "x", "five", "X"),
    ]
    _deliver(spark, landing, "d1", rows)
    jobs.route_dead_letters(landing_stream(spark, glob, RAW_SCHEMA), RULES, good, dead)
    jobs.route_dead_letters(landing_stream(spark, glob, RAW_SCHEMA), RULES, good, dead)
    bad = sorted((r.line_number, r.failed_column, r.failed_value) for r in jobs.read_batches(spark, dead).collect())
    assert bad == [(2, "tripduration", "6O"), (3, "bikeid", "five")]
    ok = jobs.read_batches(spark, good).select("file_name", "tripduration", "bikeid").collect()
    assert [tuple(r) for r in ok] == [("f", 60, 5)]


def test_dead_letters_are_routed_in_one_pass_over_the_files(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    rows = [("f", n, _landed(1), "60" if n % 4 else "6O", "x", "5", "X") for n in range(20)]
    _deliver(spark, landing, "d1", rows)
    stream = landing_stream(spark, os.path.join(landing, "*"), RAW_SCHEMA)
    progress = jobs.route_dead_letters(stream, RULES, os.path.join(tmp_dir, "good"), os.path.join(tmp_dir, "dead"))
    assert progress["numInputRows"] == 20
    dead = jobs.read_batches(spark, os.path.join(tmp_dir, "dead"))
    assert dead.columns == [*stream.columns, "failed_column", "failed_value", "n_failed"]
    assert dead.count() == 5


def test_growing_state_leaves_the_session_setting_alone(spark):
    before = spark.conf.get(PROVIDER, None)
    with rocksdb_state(spark):
        assert spark.conf.get(PROVIDER) == ROCKSDB_PROVIDER
    assert spark.conf.get(PROVIDER, None) == before


def test_ingest_replay_after_lost_commit_adds_nothing_twice(spark, tmp_dir):
    landing, target = os.path.join(tmp_dir, "landing"), os.path.join(tmp_dir, "curated")
    glob = os.path.join(landing, "*")
    _deliver(spark, landing, "d1", [("a.csv", 2, _landed(1), "10", "2019-01-01 00:00:00", "1", "X")])
    _deliver(spark, landing, "d2", [("b.csv", 2, _landed(2), "20", "2019-01-02 00:00:00", "2", "Y")])
    jobs.ingest_typed(landing_stream(spark, glob, RAW_SCHEMA, max_files_per_trigger=1), RULES, target)
    commits = os.path.join(jobs.checkpoint_of(target), "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    # Simulate a stop after the last batch's output was written but before it was
    # committed: the test takes that batch's commit entry (and its checksum) away.
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    jobs.ingest_typed(landing_stream(spark, glob, RAW_SCHEMA, max_files_per_trigger=1), RULES, target)
    got = sorted((r.file_name, r.tripduration) for r in spark.read.parquet(target).collect())
    assert got == [("a.csv", 10), ("b.csv", 20)]


def test_backlog_of_small_files_is_one_step(spark, tmp_dir):
    landing = os.path.join(tmp_dir, "landing")
    for day in range(1, 6):
        _deliver(spark, landing, f"d{day}", [(f"{day}.csv", 2, _landed(day), "60", f"2019-01-0{day} 00:00:00", "7", "X")])
    for cap, last_step in ((STEP_BYTES, 0), (1, 4)):
        target = os.path.join(tmp_dir, f"curated-{cap}")
        progress = jobs.ingest_typed(
            landing_stream(spark, os.path.join(landing, "*"), RAW_SCHEMA, max_bytes_per_trigger=cap), RULES, target
        )
        assert progress["batchId"] == last_step
        assert spark.read.parquet(target).count() == 5
