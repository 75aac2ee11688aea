"""The trip jobs: curation of raw rows and the station/year statistics.

Curation reads raw landed rows through the catalog, types them by the declarative
``trips`` mapping, prunes all-NULL columns and writes curated Parquet. The statistics job
reads curated Parquet with the declared schema, derives duration, great-circle distance
and calendar year per trip, groups by start station name and year and publishes a
timestamped snapshot.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwork.functions.geo import great_circle_km
from pedalwork.functions.time import date_prefix_year
from pedalwork.operators.aggregate import summarize
from pedalwork.plans import reference_sql as rsql
from pedalwork.plans.landed_csv import file_headers, read_csv_files, split_lines, write_left_out
from pedalwork.operators.mapping import apply_mapping, load_mapping
from pedalwork.operators.schema import drop_null_fields, resolve_choice
from pedalwork.session import new_work_dir, read_table
from pedalwork.sinks import write_parquet, write_parquet_pruned, write_snapshot
from pedalwork.sources.catalog import register_table, scan_table
from pedalwork.sources.files import read_parquet

# The curated trip table: fifteen columns, every one nullable.
CURATED_SCHEMA = T.StructType(
    [
        T.StructField("tripduration", T.LongType()),
        T.StructField("starttime", T.StringType()),
        T.StructField("stoptime", T.StringType()),
        T.StructField("start_station_id", T.LongType()),
        T.StructField("start_station_name", T.StringType()),
        T.StructField("start_station_latitude", T.DoubleType()),
        T.StructField("start_station_longitude", T.DoubleType()),
        T.StructField("end_station_id", T.LongType()),
        T.StructField("end_station_name", T.StringType()),
        T.StructField("end_station_latitude", T.DoubleType()),
        T.StructField("end_station_longitude", T.DoubleType()),
        T.StructField("bikeid", T.LongType()),
        T.StructField("usertype", T.StringType()),
        T.StructField("birth_year", T.LongType()),
        T.StructField("gender", T.LongType()),
    ]
)
CURATED_COLUMNS = [f.name for f in CURATED_SCHEMA.fields]

# The station/year statistics published by the flagship job.
STATS_SCHEMA = T.StructType(
    [
        T.StructField("start_station_name", T.StringType()),
        T.StructField("measurement_year", T.IntegerType()),
        T.StructField("min_trip_duration", T.LongType()),
        T.StructField("avg_trip_duration", T.DoubleType()),
        T.StructField("max_trip_duration", T.LongType()),
        T.StructField("min_trip_distance", T.DoubleType()),
        T.StructField("avg_trip_distance", T.DoubleType()),
        T.StructField("max_trip_distance", T.DoubleType()),
    ]
)
STATS_COLUMNS = [f.name for f in STATS_SCHEMA.fields]
STATS_KEYS = ["start_station_name", "measurement_year"]

# The catalog names under which raw trip files are registered.
RAW_DATABASE = "bike-trip-raw"
RAW_TABLE = "data"

# Raw landing columns that describe delivery rather than the trip.
DELIVERY_COLUMNS = ("file_name", "line_number", "landed_at")


def trip_distance(df: DataFrame):
    """Great-circle km between a trip's start and end station coordinates."""
    return great_circle_km(
        df["start_station_latitude"],
        df["start_station_longitude"],
        df["end_station_latitude"],
        df["end_station_longitude"],
    )


def trip_features(curated: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-trip features of the statistics: station name, year, duration, distance.

    ``carry`` names input columns passed through after the features.
    """
    return curated.select(
        F.col("start_station_name"),
        date_prefix_year(F.col("starttime")).cast("int").alias("measurement_year"),
        F.col("tripduration").alias("trip_duration"),
        trip_distance(curated).alias("trip_distance"),
        *carry,
    )


def station_year_statistics(curated: DataFrame) -> DataFrame:
    """Min, average and max trip duration and distance per start station name and year."""
    return summarize(
        trip_features(curated),
        STATS_KEYS,
        ["trip_duration", "trip_distance"],
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Curated trips with the declared 15-column schema; missing columns read as NULL."""
    return read_parquet(spark, path, CURATED_SCHEMA)


def station_year_stats_job(
    spark: SparkSession, curated_path: str, snapshot_root: str, run_time: datetime | None = None
) -> str:
    """Compute the statistics from curated Parquet and publish them as a snapshot."""
    stats = station_year_statistics(read_curated(spark, curated_path))
    return write_snapshot(stats, snapshot_root, run_time)


def curate_typed(raw: DataFrame, mappings: DataFrame, mapping_name: str = "trips") -> DataFrame:
    """Type raw rows by a named mapping and resolve mixed-type columns."""
    return resolve_choice(apply_mapping(raw, load_mapping(mappings, mapping_name)))


def curate(raw: DataFrame, mappings: DataFrame, mapping_name: str = "trips") -> DataFrame:
    """Type raw rows by a named mapping, resolve mixed columns and prune all-NULL ones.

    Pruning needs a census of the data first; jobs that write the result use
    ``write_curated`` instead, which learns the empty columns during the write.
    """
    return drop_null_fields(curate_typed(raw, mappings, mapping_name))


def write_curated(raw: DataFrame, mappings: DataFrame, target_path: str, mapping_name: str = "trips") -> str:
    """Curate raw rows and overwrite the Parquet target, leaving out all-NULL columns."""
    write_parquet_pruned(curate_typed(raw, mappings, mapping_name), target_path, mode="overwrite")
    return target_path


def read_trip_csv(spark: SparkSession, raw_path: str, mappings: DataFrame, target_path: str) -> DataFrame:
    """Raw trip rows of CSV files, each read by its own header.

    Files with renamed headers are read like exact ones; files with reordered or other
    headers and lines that can't be split are kept out, and written beside the curated target
    to ``<target_path>_files_kept_out`` and ``<target_path>_rejected_lines``.
    """
    rules = load_mapping(mappings, "trips")
    lines = read_csv_files(spark, raw_path)
    headers = file_headers(lines, rules)
    split = split_lines(lines, headers, rules)
    write_left_out(headers, split, f"{target_path.rstrip('/')}_")
    rows = split.filter("not rejected").drop("rejected", "line_text")
    return rows.toDF(*[name.replace(" ", "_") for name in rows.columns])


def curate_trips_job(
    spark: SparkSession,
    raw_path: str,
    mappings: DataFrame,
    target_path: str,
    raw_format: str = "parquet",
    database: str = RAW_DATABASE,
    table: str = RAW_TABLE,
    **read_options,
) -> str:
    """Register raw files as a catalog table, scan it by name, curate and overwrite
    the curated Parquet target. Returns the target path.

    CSV files are read by their own headers instead, and what can't be read is written beside
    the target (see ``read_trip_csv``)."""
    if raw_format == "csv":
        return write_curated(read_trip_csv(spark, raw_path, mappings, target_path), mappings, target_path, "trips")
    name = register_table(spark, database, table, raw_path, raw_format, **read_options)
    return write_curated(scan_table(spark, name), mappings, target_path, "trips")


def run_station_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: statistics over the curated trip table, published and read back."""
    root = new_work_dir(spark, "station_year_stats")
    path = station_year_stats_job(spark, f"{data_dir.rstrip('/')}/trip_curated.parquet", root)
    return spark.read.schema(STATS_SCHEMA).parquet(path)


def run_curate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the landed trip rows into Parquet and read the curated result back."""
    work = new_work_dir(spark, "curate_trips")
    mappings = read_table(spark, data_dir, "field_mappings")
    target = curate_trips_job(
        spark, f"{data_dir.rstrip('/')}/trip_landing.parquet", mappings, f"{work}/curated"
    )
    return spark.read.parquet(target)


def run_trip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-trip features over the whole curated trip table."""
    return trip_features(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_parquet_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write curated trips to a new Parquet folder and read them back with the schema."""
    work = new_work_dir(spark, "parquet_roundtrip")
    curated = read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA)
    path = write_parquet(curated, f"{work}/curated", mode="errorifexists")
    return read_curated(spark, path)


# Reference statements of the trip jobs, for checking them against DuckDB.
STATION_YEAR_STATS_SQL = rsql.station_year_stats_over("trip_curated")

TRIP_FEATURES_SQL = f"""
SELECT start_station_name,
       {rsql.date_prefix_year('starttime')} AS measurement_year,
       tripduration AS trip_duration,
       {rsql.curated_trip_distance()} AS trip_distance
FROM trip_curated
"""

CURATED_TRIPS_SQL = f"SELECT * FROM {rsql.typed_raw_trips()}"

PARQUET_ROUNDTRIP_SQL = "SELECT * FROM trip_curated"
