"""Raw landing-zone jobs: typing, quarantine, profiles, repeats, audits and samples."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pedalwork.plans import landing_reports as lr
from tests.oracle import assert_matches, duckdb_result

CASES = [
    (lr.run_event_year, lr.EVENT_YEAR_SQL),
    (lr.run_apply_mapping, lr.APPLY_MAPPING_SQL),
    (lr.run_catalog_scan, lr.CATALOG_SCAN_SQL),
    (lr.run_trip_quarantine, lr.TRIP_QUARANTINE_SQL),
    (lr.run_column_profile, lr.COLUMN_PROFILE_SQL),
    (lr.run_dedupe_landing, lr.DEDUPE_LANDING_SQL),
    (lr.run_file_ingest_audit, lr.FILE_INGEST_AUDIT_SQL),
    (lr.run_late_arrival_report, lr.LATE_ARRIVAL_REPORT_SQL),
    (lr.run_curate_partitioned, lr.CURATE_PARTITIONED_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_landing_job_matches_sql(spark, data_root, run, sql):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        assert_matches(run(spark, path), sql, path)


def test_infer_schema_types_and_counts(spark, mid_dir):
    got = {r.column_name: r for r in lr.run_infer_schema(spark, mid_dir).collect()}
    assert [got[c].ordinal for c in ("tripduration", "gender")] == [1, 15]
    # Durations are written '612.0' at times, so the column is double; ids stay bigint.
    assert got["tripduration"].inferred_type == "double"
    assert got["starttime"].inferred_type == "string"
    assert got["birth_year"].inferred_type == "string"
    _, rows = duckdb_result("SELECT count(*), count(start_station_name) FROM trip_landing", mid_dir)
    n, named = rows[0]
    assert got["start_station_name"].n_values == named
    assert got["start_station_name"].n_null == n - named


def test_infer_schema_rules(spark):
    df = spark.createDataFrame(
        [(" 12 ", "1", None, "NULL"), ("-3", "2.5", None, "1"), ("99999999999999999999", "1e3", None, None)],
        "a string, b string, c string, d string",
    )
    got = {r.column_name: r.inferred_type for r in lr.infer_schema(df).collect()}
    assert got == {"a": "double", "b": "double", "c": "string", "d": "string"}


def test_resolve_choice_birth_year_struct(spark, mid_dir):
    df = lr.run_resolve_choice(spark, mid_dir)
    assert df.schema["birth_year_resolved"].dataType.simpleString() == "struct<double:double,string:string>"
    rows = df.collect()
    raw = {(r.file_name, r.line_number): r.birth_year for r in spark.read.parquet(f"{mid_dir}/trip_landing.parquet").collect()}
    for r in rows:
        text = raw[(r.file_name, r.line_number)]
        v = r.birth_year_resolved
        if text is None:
            assert v is None
        elif v.double is not None:
            assert v.string is None and v.double == float(text)
        else:
            assert v.string == text


def test_resolve_choice_kinds(spark):
    from pedalwork.operators.schema import resolve_choice

    df = spark.createDataFrame([("1985", "1"), ("unknown", "2.5"), (None, None)], "a string, b string")
    out = resolve_choice(df, ["a", "b"])
    assert out.schema["a"].dataType.simpleString() == "struct<long:bigint,string:string>"
    assert out.schema["b"].dataType.simpleString() == "double"
    rows = out.collect()
    assert (rows[0].a.long, rows[0].a.string) == (1985, None)
    assert (rows[1].a.long, rows[1].a.string) == (None, "unknown")
    assert rows[2].a is None
    assert [r.b for r in rows] == [1.0, 2.5, None]


def test_heavy_hitters_bounds(spark, mid_dir):
    got = {r.start_station_name: r.est_count for r in lr.run_heavy_hitter_stations(spark, mid_dir).collect()}
    _, rows = duckdb_result(
        "SELECT start_station_name, count(*) FROM trip_landing WHERE start_station_name IS NOT NULL GROUP BY 1", mid_dir
    )
    n = sum(c for _, c in rows)
    truth = dict(rows)
    for name, c in truth.items():
        if c >= 0.02 * n:
            assert name in got
    for name, est in got.items():
        assert truth[name] >= 0.01 * n
        assert abs(est - truth[name]) <= 0.005 * n
    assert "Harbor Ferry Terminal" in got


def test_stratified_sample_sizes_and_repeatability(spark, mid_dir):
    sample = lr.run_trip_sample(spark, mid_dir)
    again = lr.run_trip_sample(spark, mid_dir)
    kept = sample.groupBy("year").count().collect()
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    sizes = {r.year: r["count"] for r in spark.read.parquet(f"{mid_dir}/trip_landing.parquet")
             .select(F.year(lr.parse_wall_clock(F.col("starttime"))).alias("year")).groupBy("year").count().collect()}
    for r in kept:
        n = sizes[r.year]
        p = min(1.0, 1000 / n)
        assert abs(r["count"] - p * n) <= 4 * math.sqrt(p * (1 - p) * n) + 2
    assert sample.count() == sample.dropDuplicates(["file_name", "line_number"]).count()


def test_observed_schema_census_equals_infer_schema(spark, small_dir):
    from pyspark.sql import Observation

    from pedalwork.operators.schema import infer_schema, observe_schema, schema_report

    raw = spark.read.parquet(f"{small_dir}/trip_landing.parquet")
    cols = lr.raw_trip_columns(raw)
    census = Observation("census_case")
    observed = observe_schema(raw, cols, census)
    assert observed.columns == raw.columns
    observed.write.format("noop").mode("overwrite").save()
    got = sorted(map(tuple, schema_report(spark, cols, census.get).collect()))
    assert got == sorted(map(tuple, infer_schema(raw, cols).collect()))
