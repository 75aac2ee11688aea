"""Bikes in use from stored summaries, and lookups that open only the files they need."""

from __future__ import annotations

from collections import Counter

import duckdb
import pytest

from pedalwork.plans import bike_usage
from pedalwork.plans import reference_sql as _r
from pedalwork.plans.trips import CURATED_SCHEMA
from pedalwork.session import new_work_dir, read_table, unique_name
from pedalwork.sinks.compaction import compact_table
from pedalwork.sinks.file_index import index_files, rows_with

EXACT_SQL = """
WITH t AS (SELECT DISTINCT CAST({start} AS DATE) AS d, bikeid FROM '{path}' WHERE bikeid IS NOT NULL AND {start} IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM t)
SELECT day, count(DISTINCT bikeid) FROM days LEFT JOIN t ON d BETWEEN day - 27 AND day GROUP BY day
"""


def test_active_bikes_are_close_to_exact_counts(spark, mid_dir):
    path = f"{mid_dir}/trip_curated.parquet"
    exact = dict(duckdb.sql(EXACT_SQL.format(start=_r.wall_clock("starttime"), path=path)).fetchall())
    table = unique_name("daily_bikes")
    got = {r.day: r.active_bikes for r in bike_usage.run_active_bikes(spark, mid_dir, table).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[day] - n) <= max(1, 0.05 * n) for day, n in exact.items())
    trips = read_table(spark, mid_dir, "trip_curated", CURATED_SCHEMA)
    bike_usage.add_bike_summaries(trips.limit(500), table)  # a repeated load
    assert {r.day: r.active_bikes for r in bike_usage.active_bikes(spark.table(table)).collect()} == got


def test_days_without_trips_and_odd_rows(spark):
    rows = [(7, "2020-01-01 10:00:00"), (8, "1/1/2020 9:00"), (7, "2020-01-31 00:00:00"), (None, "2020-03-01 00:00:00"), (9, "soon")]
    summaries = bike_usage.daily_bike_summaries(spark.createDataFrame(rows, "bikeid long, starttime string"))
    got = [r.active_bikes for r in bike_usage.active_bikes(summaries).orderBy("day").collect()]
    assert got == [2] * 28 + [0, 0, 1]
    assert bike_usage.active_bikes(summaries.limit(0)).collect() == []


@pytest.fixture()
def loads(spark):
    """A table of 40 files, in which each bike stands in few."""
    folder, table = new_work_dir(spark, "lookup-test"), unique_name("trips")
    rows = spark.range(0, 4000, 1, 40).selectExpr("if(id % 11 = 0, null, id div 150) AS bikeid", "id AS trip")
    rows.write.parquet(folder)
    spark.catalog.createTable(table, path=folder, source="parquet", schema=rows.schema)
    return table


def _trips(rows):
    return sorted(r.trip for r in rows.collect())


def test_lookup_opens_only_files_with_the_bike(spark, loads):
    want = [i for i in range(600, 750) if i % 11]
    assert _trips(rows_with(spark, loads, "bikeid", 4)) == want  # without an index, from all files
    assert (index_files(spark, loads, "bikeid"), index_files(spark, loads, "bikeid")) == (40, 0)
    found = rows_with(spark, loads, "bikeid", 4)
    assert _trips(found) == want and len(found.inputFiles()) == 2
    for unknown in (10_000, None):
        assert _trips(rows_with(spark, loads, "bikeid", unknown)) == []


def test_lookup_finds_later_loads_and_compacted_files(spark, loads):
    index_files(spark, loads, "bikeid")
    spark.createDataFrame([(4, -1), (5, -2)], "bikeid long, trip long").coalesce(1).write.mode("append").insertInto(loads)
    assert _trips(rows_with(spark, loads, "bikeid", 4))[0] == -1
    assert index_files(spark, loads, "bikeid") == 1
    want = _trips(rows_with(spark, loads, "bikeid", 4))
    compact_table(spark, loads)
    assert want[0] == -1 and _trips(rows_with(spark, loads, "bikeid", 4)) == want
    assert index_files(spark, loads, "bikeid") >= 1 and _trips(rows_with(spark, loads, "bikeid", 4)) == want


def test_busiest_bike_is_the_default(spark, loads):
    trips = Counter(i // 150 for i in range(4000) if i % 11)
    busiest = min(bike for bike, n in trips.items() if n == max(trips.values()))
    assert bike_usage.busiest_bike(spark.table(loads)) == busiest
    assert len(_trips(bike_usage.trips_of_bike(spark, loads))) == trips[busiest]
