"""Publishing the station/year statistics: snapshots, in-place queries, warehouse loads,
the daily end-to-end run and snapshot comparison."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pedalwork.operators.aggregate import preview, summarize
from pedalwork.operators.schema import describe_schema, observe_schema, schema_report
from pedalwork.plans import reference_sql as _r
from pedalwork.plans.trips import (
    CURATED_SCHEMA,
    STATS_COLUMNS,
    STATS_KEYS,
    STATS_SCHEMA,
    read_curated,
    read_trip_csv,
    station_year_statistics,
    write_curated,
)
from pedalwork.session import new_work_dir, read_table, table_path, unique_name
from pedalwork.sinks import load_table, write_parquet, write_snapshot
from pedalwork.sources.catalog import register_table, scan_table
from pedalwork.sources.files import read_snapshots
from pedalwork.sources.landing import landing_manifest, may_proceed

# Fixed run times used when a query publishes and reads back snapshots.
FIRST_RUN = datetime(2020, 1, 1, 3, 0, 42, tzinfo=timezone.utc)
SECOND_RUN = datetime(2020, 1, 2, 3, 0, 0, tzinfo=timezone.utc)


@dataclass
class DailyRunResult:
    """What one end-to-end run did: whether it ran, its schema report and outputs."""

    proceeded: bool
    schema_report: DataFrame | None = None
    curated_path: str | None = None
    snapshot_path: str | None = None


def daily_run(
    spark: SparkSession,
    listing: DataFrame,
    raw_path: str,
    mappings: DataFrame,
    curated_path: str,
    snapshot_root: str,
    run_time: datetime | None = None,
    raw_format: str = "parquet",
    database: str = "bike-trip-raw",
    table: str = "data",
    prefix: str = "landing/trips/",
    schema_report_path: str | None = None,
    suffix: str = ".csv",
) -> DailyRunResult:
    """The daily run: manifest, schema report, registration, curation, statistics.

    Nothing is written when the manifest lists no data file. The schema report (one row
    per raw column with its discovered type and counts) is written to
    ``schema_report_path`` when given. The curated target is overwritten, so a rerun on
    the same input gives an equal snapshot without repeating curated rows. CSV files are
    read by their own headers, other formats through the catalog table; CSV files and lines
    that can't be read are written beside the curated target (see ``read_trip_csv``).
    """
    if not may_proceed(landing_manifest(listing, prefix, suffix)):
        return DailyRunResult(proceeded=False)
    if raw_format == "csv":
        raw = read_trip_csv(spark, raw_path, mappings, curated_path)
    else:
        raw = scan_table(spark, register_table(spark, database, table, raw_path, raw_format))
    columns = [c for c in raw.columns if c not in ("file_name", "line_number", "landed_at")]
    # Schema discovery is observed during the curation write: one pass over the raw rows.
    census = Observation("raw_schema")
    write_curated(observe_schema(raw, columns, census), mappings, curated_path, "trips")
    report = schema_report(spark, columns, census.get)
    if schema_report_path:
        write_parquet(report, schema_report_path, mode="overwrite")
    stats = station_year_statistics(read_curated(spark, curated_path))
    snapshot = write_snapshot(stats, snapshot_root, run_time)
    return DailyRunResult(True, report, curated_path, snapshot)


def snapshot_diff(a: DataFrame, b: DataFrame, rel_tol: float = 1e-12) -> DataFrame:
    """Station/year groups added, removed, changed or unchanged from snapshot a to b.

    Rows are matched on the keys with NULL matching NULL (a null-safe full outer join).
    Minima and maxima compare exactly; averages compare within ``rel_tol``, because a
    mean's last bits depend on the order in which tasks summed it.
    """
    left = a.select(F.lit(True).alias("in_a"), *[F.col(c).alias(f"a_{c}") for c in STATS_COLUMNS])
    right = b.select(F.lit(True).alias("in_b"), *[F.col(c).alias(f"b_{c}") for c in STATS_COLUMNS])
    cond = left["a_start_station_name"].eqNullSafe(right["b_start_station_name"]) & left[
        "a_measurement_year"
    ].eqNullSafe(right["b_measurement_year"])
    j = left.join(right, cond, "full_outer")
    stats = [c for c in STATS_COLUMNS if c not in STATS_KEYS]
    changed = F.lit(False)
    for c in stats:
        x, y = F.col(f"a_{c}"), F.col(f"b_{c}")
        same = x.eqNullSafe(y)
        if c.startswith("avg_"):
            same = same | (F.abs(x - y) <= F.lit(rel_tol) * F.greatest(F.abs(x), F.abs(y)))
        changed = changed | ~F.coalesce(same, F.lit(False))
    status = (
        F.when(F.col("in_a").isNull(), F.lit("added"))
        .when(F.col("in_b").isNull(), F.lit("removed"))
        .when(changed, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    return j.select(
        F.coalesce("a_start_station_name", "b_start_station_name").alias("start_station_name"),
        F.when(F.col("in_a").isNull(), F.col("b_measurement_year"))
        .otherwise(F.col("a_measurement_year"))
        .alias("measurement_year"),
        status.alias("status"),
        F.col("a_avg_trip_duration").alias("avg_duration_a"),
        F.col("b_avg_trip_duration").alias("avg_duration_b"),
    )


# ---------------------------------------------------------------------------------------
# Entry points over a table folder


def _curated_path(data_dir: str) -> str:
    return table_path(data_dir, "trip_curated")


def run_snapshot_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the statistics under a fixed run minute and read the snapshot back."""
    root = new_work_dir(spark, "snapshot_write")
    stats = station_year_statistics(read_curated(spark, _curated_path(data_dir)))
    write_snapshot(stats, root, FIRST_RUN)
    return read_snapshots(spark, root, STATS_SCHEMA)


def run_snapshot_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two snapshots and query every snapshot under the root in place."""
    root = new_work_dir(spark, "snapshot_query")
    stats = station_year_statistics(read_curated(spark, _curated_path(data_dir)))
    first = write_snapshot(stats, root, FIRST_RUN)
    # The second run publishes the same statistics, copied from the first snapshot.
    write_snapshot(spark.read.schema(STATS_SCHEMA).parquet(first), root, SECOND_RUN)
    view = unique_name("station_year_snapshots")
    read_snapshots(spark, root, STATS_SCHEMA, view=view)
    return spark.sql(f"SELECT * FROM {view}")


def run_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one published snapshot into a new managed table by column name."""
    root = new_work_dir(spark, "warehouse_load")
    stats = station_year_statistics(read_curated(spark, _curated_path(data_dir)))
    path = write_snapshot(stats, root, FIRST_RUN)
    return load_table(spark, path, unique_name("station_year_stats"), mode="append").select(*STATS_COLUMNS)


def run_raw_to_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run over the landed files; the published snapshot (or nothing)."""
    work = new_work_dir(spark, "raw_to_snapshot")
    result = daily_run(
        spark,
        read_table(spark, data_dir, "landed_files"),
        table_path(data_dir, "trip_landing"),
        read_table(spark, data_dir, "field_mappings"),
        f"{work}/curated",
        f"{work}/snapshots",
        schema_report_path=f"{work}/schema_report",
    )
    if not result.proceeded:
        return spark.createDataFrame([], STATS_SCHEMA)
    return spark.read.schema(STATS_SCHEMA).parquet(result.snapshot_path)


def run_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the statistics of rows landed before 2018 with those of all rows."""
    raw = read_table(spark, data_dir, "trip_landing")
    mappings = read_table(spark, data_dir, "field_mappings")
    work = new_work_dir(spark, "snapshot_diff")
    cutoff = datetime(2018, 1, 1, tzinfo=timezone.utc)
    snapshots = []
    for name, rows, run_time in (
        ("a", raw.filter(F.col("landed_at") < F.lit(cutoff)), FIRST_RUN),
        ("b", raw, SECOND_RUN),
    ):
        curated_path = write_curated(rows, mappings, f"{work}/{name}/curated", "trips")
        stats = station_year_statistics(read_curated(spark, curated_path))
        snapshots.append(spark.read.schema(STATS_SCHEMA).parquet(write_snapshot(stats, f"{work}/{name}/snapshots", run_time)))
    return snapshot_diff(*snapshots)


def run_summarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generic grouped statistics shown on curated trips by user type and gender."""
    curated = read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA)
    return summarize(curated, ["usertype", "gender"], ["tripduration", "birth_year"])


def run_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten station/year statistics rows in a repeatable order."""
    stats = station_year_statistics(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))
    return preview(stats, 10, STATS_KEYS)


def run_describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return describe_schema(read_table(spark, data_dir, "trip_curated"))


# ---------------------------------------------------------------------------------------
# Reference statements, for checking against DuckDB.

SNAPSHOT_WRITE_SQL = f"SELECT '2020-01-01-03-00' AS run_stamp, * FROM ({_r.station_year_stats_over('trip_curated')})"

SNAPSHOT_QUERY_SQL = f"""
SELECT s.run_stamp, t.* FROM ({_r.station_year_stats_over('trip_curated')}) t,
       (VALUES ('2020-01-01-03-00'), ('2020-01-02-03-00')) AS s(run_stamp)
"""

WAREHOUSE_LOAD_SQL = _r.station_year_stats_over("trip_curated")

RAW_TO_SNAPSHOT_SQL = _r.station_year_stats_over(_r.typed_raw_trips())

SUMMARIZE_SQL = """
SELECT usertype, gender, min(tripduration) AS min_tripduration, avg(tripduration) AS avg_tripduration,
       max(tripduration) AS max_tripduration, min(birth_year) AS min_birth_year, avg(birth_year) AS avg_birth_year,
       max(birth_year) AS max_birth_year
FROM trip_curated GROUP BY 1, 2
"""

PREVIEW_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY start_station_name NULLS FIRST, measurement_year NULLS FIRST) AS INTEGER) AS position, *
FROM ({_r.station_year_stats_over('trip_curated')})
ORDER BY start_station_name NULLS FIRST, measurement_year NULLS FIRST LIMIT 10
"""

DESCRIBE_SCHEMA_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS ordinal, column_name,
       CASE data_type WHEN 'BIGINT' THEN 'bigint' WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double'
            ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'trip_curated'
"""

_A = _r.station_year_stats_over(_r.typed_raw_trips("trip_landing WHERE landed_at < TIMESTAMPTZ '2018-01-01 00:00:00+00'"))
_B = _r.station_year_stats_over(_r.typed_raw_trips())

SNAPSHOT_DIFF_SQL = f"""
WITH a AS ({_A}), b AS ({_B})
SELECT coalesce(a.start_station_name, b.start_station_name) AS start_station_name,
       CASE WHEN a.present THEN a.measurement_year ELSE b.measurement_year END AS measurement_year,
       CASE WHEN a.present IS NULL THEN 'added' WHEN b.present IS NULL THEN 'removed'
            WHEN a.min_trip_duration IS DISTINCT FROM b.min_trip_duration
              OR abs(a.avg_trip_duration - b.avg_trip_duration) > 1e-9 * greatest(abs(a.avg_trip_duration), abs(b.avg_trip_duration))
              OR a.max_trip_duration IS DISTINCT FROM b.max_trip_duration
              OR a.min_trip_distance IS DISTINCT FROM b.min_trip_distance
              OR abs(a.avg_trip_distance - b.avg_trip_distance) > 1e-9 * greatest(abs(a.avg_trip_distance), abs(b.avg_trip_distance))
              OR (a.avg_trip_duration IS NULL) <> (b.avg_trip_duration IS NULL)
              OR (a.avg_trip_distance IS NULL) <> (b.avg_trip_distance IS NULL)
              OR a.max_trip_distance IS DISTINCT FROM b.max_trip_distance THEN 'changed'
            ELSE 'unchanged' END AS status,
       a.avg_trip_duration AS avg_duration_a, b.avg_trip_duration AS avg_duration_b
FROM (SELECT *, true AS present FROM a) a
FULL OUTER JOIN (SELECT *, true AS present FROM b) b
  ON a.start_station_name IS NOT DISTINCT FROM b.start_station_name
 AND a.measurement_year IS NOT DISTINCT FROM b.measurement_year
"""
