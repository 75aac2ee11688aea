"""Station geography: nearest stations, service-area clusters and position drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.operators.geometry import (
    kmeans_fixed_point,
    most_frequent_position,
    nearest_neighbours,
    position_spread,
)
from pedalwork.plans import reference_sql as _r
from pedalwork.plans.trips import CURATED_SCHEMA
from pedalwork.session import read_table


def station_positions(curated: DataFrame) -> DataFrame:
    """``(id, lat, lon)``: each station's most frequent start position."""
    return most_frequent_position(
        curated.select(
            F.col("start_station_id").alias("id"),
            F.col("start_station_latitude").alias("lat"),
            F.col("start_station_longitude").alias("lon"),
        ),
        "id", "lat", "lon",
    )


def nearest_stations(curated: DataFrame, k: int = 3) -> DataFrame:
    """For each station, the ``k`` nearest other stations by great-circle distance."""
    return nearest_neighbours(station_positions(curated), k).select(
        F.col("id").alias("station_id"), "neighbor_rank", "neighbor_id", "distance_km"
    )


def station_clusters(curated: DataFrame, k: int = 8) -> DataFrame:
    """Stations grouped into ``k`` geographic clusters (k-means to a fixed point)."""
    out = kmeans_fixed_point(station_positions(curated), k)
    return out.select(
        F.col("id").alias("station_id"), "cluster", "centroid_lat", "centroid_lon",
        F.col("lat").alias("station_lat"), F.col("lon").alias("station_lon"),
    )


def station_coordinate_drift(curated: DataFrame) -> DataFrame:
    """How far each station's reported positions wander, over start and end positions."""
    positions = curated.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("start_station_latitude").alias("lat"),
                         F.col("start_station_longitude").alias("lon")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("end_station_latitude").alias("lat"),
                         F.col("end_station_longitude").alias("lon")),
            )
        ).alias("p")
    ).select("p.*").filter(
        F.col("station_id").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()
        & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0))
    )
    return position_spread(positions, "station_id")


def run_nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return nearest_stations(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_station_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_clusters(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_station_coordinate_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_coordinate_drift(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


# ---------------------------------------------------------------------------------------
# Reference statements (brute force over all pairs), for checking against DuckDB.

_POSITIONS = """
WITH c AS (SELECT start_station_id AS id, start_station_latitude AS lat, start_station_longitude AS lon, count(*) AS n
           FROM trip_curated
           WHERE start_station_id IS NOT NULL AND start_station_latitude IS NOT NULL AND NOT isnan(start_station_latitude)
             AND start_station_longitude IS NOT NULL AND NOT isnan(start_station_longitude)
             AND NOT (start_station_latitude = 0.0 AND start_station_longitude = 0.0)
           GROUP BY 1, 2, 3),
pos AS (SELECT id, arg_max(lat, (n, -lat, -lon)) AS lat, arg_max(lon, (n, -lat, -lon)) AS lon FROM c GROUP BY 1)
"""

NEAREST_STATIONS_SQL = _POSITIONS + f""",
pairs AS (SELECT a.id AS station_id, b.id AS neighbor_id, {_r.haversine_km('a.lat', 'a.lon', 'b.lat', 'b.lon')} AS d
          FROM pos a JOIN pos b ON a.id <> b.id),
r AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY d, neighbor_id) AS rk FROM pairs)
SELECT station_id, CAST(rk AS INTEGER) AS neighbor_rank, neighbor_id, d AS distance_km FROM r WHERE rk <= 3
"""

STATION_COORDINATE_DRIFT_SQL = f"""
WITH p AS (
  SELECT DISTINCT * FROM (
    SELECT start_station_id AS station_id, start_station_latitude AS lat, start_station_longitude AS lon FROM trip_curated
    UNION ALL SELECT end_station_id, end_station_latitude, end_station_longitude FROM trip_curated)
  WHERE station_id IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0.0 AND lon = 0.0))
SELECT a.station_id, count(DISTINCT (b.lat, b.lon)) AS n_positions,
       coalesce(max({_r.haversine_km('a.lat', 'a.lon', 'b.lat', 'b.lon')}), 0.0) AS max_spread_km
FROM p a JOIN p b USING (station_id) GROUP BY 1
"""
