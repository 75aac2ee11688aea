"""The taxi feed: curation by the taxi identity mapping and its reports.

The same generic operators that curate bike trips type the nineteen taxi columns
(``long`` is ``bigint``), prune columns the feed never fills and answer the flagship
question for pick-up zones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.functions.text import text_to_bigint, text_to_double
from pedalwork.functions.time import date_prefix_year
from pedalwork.operators.mapping import apply_mapping, load_mapping
from pedalwork.operators.schema import drop_null_fields
from pedalwork.plans import reference_sql as _r
from pedalwork.session import new_work_dir, read_table
from pedalwork.sinks import write_parquet_pruned

# Fare components that add up to the billed total (the e-hail fee is left out).
FARE_PARTS = ("fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge")


def curate_taxi(raw: DataFrame, mappings: DataFrame) -> DataFrame:
    """Type raw taxi rows by the taxi mapping and drop columns that are always NULL."""
    return drop_null_fields(apply_mapping(raw, load_mapping(mappings, "taxi")))


def taxi_zone_year_stats(typed: DataFrame) -> DataFrame:
    """Per pick-up zone and year: trips and min/avg/max distance and billed total."""
    year = date_prefix_year(F.col("lpep_pickup_datetime")).cast("int")
    return typed.groupBy("pulocationid", year.alias("pickup_year")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.min("trip_distance").alias("min_trip_distance"),
        F.avg("trip_distance").alias("avg_trip_distance"),
        F.max("trip_distance").alias("max_trip_distance"),
        F.min("total_amount").alias("min_total_amount"),
        F.avg("total_amount").alias("avg_total_amount"),
        F.max("total_amount").alias("max_total_amount"),
    )


def taxi_amount_check(raw: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Per year and payment type: rows, totals that disagree with their parts, refunds
    and the sum of billed totals."""
    parts = sum((F.coalesce(text_to_double(F.col(c)), F.lit(0.0)) for c in FARE_PARTS), F.lit(0.0))
    total = text_to_double(F.col("total_amount"))
    mismatch = total.isNotNull() & (F.abs(total - parts) > tolerance)
    negative = text_to_double(F.col("fare_amount")) < 0
    return raw.groupBy(
        date_prefix_year(F.col("lpep_pickup_datetime")).cast("int").alias("year"),
        text_to_bigint(F.col("payment_type")).alias("payment_type"),
    ).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(mismatch).alias("n_mismatch"),
        F.count_if(negative).alias("n_negative"),
        F.sum(total).alias("sum_total"),
    )


def taxi_zone_flows(typed: DataFrame) -> DataFrame:
    """Pick-up to drop-off zone flows per pick-up year: trips, mean distance and mean
    billed total (the taxi counterpart of the station flow matrix)."""
    year = date_prefix_year(F.col("lpep_pickup_datetime")).cast("int")
    return (
        typed.filter(F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull())
        .groupBy("pulocationid", "dolocationid", year.alias("pickup_year"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.avg("trip_distance").alias("avg_trip_distance"),
            F.avg("total_amount").alias("avg_total_amount"),
        )
    )


def curate_taxi_job(raw: DataFrame, mappings: DataFrame, target_path: str) -> str:
    """Type raw taxi rows and overwrite the Parquet target without all-NULL columns; the
    empty columns are learned while writing, so the input is read once."""
    write_parquet_pruned(apply_mapping(raw, load_mapping(mappings, "taxi")), target_path, mode="overwrite")
    return target_path


def run_curate_taxi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the landed taxi rows into Parquet (overwrite) and read the result back."""
    raw = read_table(spark, data_dir, "taxi_landing")
    path = curate_taxi_job(raw, read_table(spark, data_dir, "field_mappings"), f"{new_work_dir(spark, 'curate_taxi')}/curated")
    return spark.read.parquet(path)


def run_drop_null_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw taxi feed without the columns that hold no value in any row."""
    return drop_null_fields(read_table(spark, data_dir, "taxi_landing"))


def run_taxi_zone_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "taxi_landing")
    typed = apply_mapping(raw, load_mapping(read_table(spark, data_dir, "field_mappings"), "taxi"))
    return taxi_zone_year_stats(typed)


def run_taxi_zone_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "taxi_landing")
    typed = apply_mapping(raw, load_mapping(read_table(spark, data_dir, "field_mappings"), "taxi"))
    return taxi_zone_flows(typed)


def run_taxi_amount_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return taxi_amount_check(read_table(spark, data_dir, "taxi_landing"))


# ---------------------------------------------------------------------------------------
# Reference statements, for checking against DuckDB.

_LONG = ("vendorid", "ratecodeid", "pulocationid", "dolocationid", "passenger_count", "payment_type", "trip_type")
_DOUBLE = ("trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
           "improvement_surcharge", "total_amount")
_ORDER = ("vendorid", "lpep_pickup_datetime", "lpep_dropoff_datetime", "store_and_fwd_flag", "ratecodeid",
          "pulocationid", "dolocationid", "passenger_count", "trip_distance", "fare_amount", "extra", "mta_tax",
          "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
          "trip_type")


def _typed_taxi_sql(c: str) -> str:
    if c in _LONG:
        return _r.bigint_of_text(c)
    if c in _DOUBLE:
        return _r.double_of_text(c)
    return c


TYPED_TAXI_SQL = "(SELECT " + ", ".join(f"{_typed_taxi_sql(c)} AS {c}" for c in _ORDER) + " FROM taxi_landing)"

# All-NULL columns are left out of the curated table; in the feed only ehail_fee is.
CURATE_TAXI_SQL = f"SELECT * EXCLUDE (ehail_fee) FROM {TYPED_TAXI_SQL}"

DROP_NULL_FIELDS_SQL = "SELECT * EXCLUDE (ehail_fee) FROM taxi_landing"

TAXI_ZONE_YEAR_STATS_SQL = f"""
SELECT pulocationid, {_r.date_prefix_year('lpep_pickup_datetime')} AS pickup_year, count(*) AS n_trips,
       min(trip_distance) AS min_trip_distance, avg(trip_distance) AS avg_trip_distance,
       max(trip_distance) AS max_trip_distance, min(total_amount) AS min_total_amount,
       avg(total_amount) AS avg_total_amount, max(total_amount) AS max_total_amount
FROM {TYPED_TAXI_SQL} GROUP BY 1, 2
"""

TAXI_AMOUNT_CHECK_SQL = f"""
WITH t AS (
  SELECT {_r.date_prefix_year('lpep_pickup_datetime')} AS year, {_r.bigint_of_text('payment_type')} AS payment_type,
         {_r.double_of_text('total_amount')} AS total,
         {' + '.join(f"coalesce({_r.double_of_text(c)}, 0.0)" for c in FARE_PARTS)} AS parts,
         {_r.double_of_text('fare_amount')} AS fare
  FROM taxi_landing)
SELECT year, payment_type, count(*) AS n_rows,
       count(*) FILTER (WHERE total IS NOT NULL AND abs(total - parts) > 0.005) AS n_mismatch,
       count(*) FILTER (WHERE fare < 0) AS n_negative, sum(total) AS sum_total
FROM t GROUP BY 1, 2
"""

TAXI_ZONE_FLOWS_SQL = f"""
SELECT pulocationid, dolocationid, {_r.date_prefix_year('lpep_pickup_datetime')} AS pickup_year, count(*) AS n_trips,
       avg(trip_distance) AS avg_trip_distance, avg(total_amount) AS avg_total_amount
FROM {TYPED_TAXI_SQL} WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL GROUP BY 1, 2, 3
"""
