"""Station names that resemble each other: typing errors and renamed stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.operators.similarity import similar_sets
from pedalwork.plans.bike_sequences import name_key
from pedalwork.plans.trips import CURATED_SCHEMA
from pedalwork.session import new_work_dir, read_table, stored

LEAST_SIMILARITY = 0.6


def similar_station_names(curated: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Pairs of station names that share most of their three-letter pieces, whatever their beginnings.

    Names are compared without regard to case and extra blanks. ``known_name`` is the one seen more
    often at either end of trips (of equals the smaller). ``shared_ids`` counts the station ids seen
    with both names: with some, a renamed station is likely; with none, a typing error or two stations.
    """
    ends = F.array(*(F.struct(F.col(f"{end}_station_id").alias("id"), F.col(f"{end}_station_name").alias("name")) for end in ("start", "end")))
    seen = curated.select(F.inline(ends)).select("id", name_key(F.col("name")).alias("name")).where("name <> ''")
    # One row per name and station id from here on.
    seen = stored(seen.groupBy("name", "id").agg(F.count(F.lit(1)).alias("n")), new_work_dir(curated.sparkSession, "station-names"))
    names = seen.groupBy("name").agg(F.sum("n").alias("n"))
    places = F.sequence(F.lit(1), F.greatest(F.length("name") - 2, F.lit(1)))
    pieces = F.array_distinct(F.transform(places, lambda i: F.substring("name", i, F.lit(3))))
    pairs = similar_sets(names.withColumn("pieces", pieces), "name", "pieces", least)
    stations = seen.where("id IS NOT NULL")
    shared = (
        pairs.join(stations.select(F.col("name").alias("first"), "id"), "first")
        .join(stations.select(F.col("name").alias("second"), "id"), ["second", "id"])
        .groupBy("first", "second")
        .agg(F.count(F.lit(1)).alias("shared_ids"))
    )
    counted = (
        pairs.join(names.select(F.col("name").alias("first"), F.col("n").alias("n_first")), "first")
        .join(names.select(F.col("name").alias("second"), F.col("n").alias("n_second")), "second")
        .join(shared, ["first", "second"], "left")
    )
    known = F.col("n_first") >= F.col("n_second")  # "first" is the smaller name

    def ordered(one: str, two: str, swapped: bool = False):
        return F.when(known != F.lit(swapped), F.col(one)).otherwise(F.col(two))

    return counted.select(
        ordered("first", "second").alias("known_name"),
        ordered("first", "second", swapped=True).alias("other_name"),
        "similarity",
        F.greatest("n_first", "n_second").alias("n_known"),
        F.least("n_first", "n_second").alias("n_other"),
        F.coalesce("shared_ids", F.lit(0)).cast("bigint").alias("shared_ids"),
    )


def run_similar_station_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_station_names(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


# Reference statement: compares all pairs of names.
_WHITE = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"

SIMILAR_STATION_NAMES_SQL = f"""
WITH ends AS (SELECT start_station_id AS id, start_station_name AS name FROM trip_curated
              UNION ALL SELECT end_station_id, end_station_name FROM trip_curated),
seen AS (SELECT id, lower(trim(regexp_replace(name, '{_WHITE}', ' ', 'g'))) AS name FROM ends),
names AS (SELECT name, count(*) AS n, list_distinct(list(id)) AS ids,
                 list_distinct([name[i:i + 2] FOR i IN range(1, greatest(length(name) - 1, 2))]) AS pieces
          FROM seen WHERE name <> '' GROUP BY name),
pairs AS (SELECT a.name AS known_name, b.name AS other_name,
                 len(list_intersect(a.pieces, b.pieces)) / len(list_distinct(a.pieces || b.pieces)) AS similarity,
                 a.n AS n_known, b.n AS n_other, len(list_intersect(a.ids, b.ids)) AS shared_ids
          FROM names a JOIN names b ON a.n > b.n OR a.n = b.n AND a.name < b.name)
SELECT * FROM pairs WHERE similarity >= {LEAST_SIMILARITY}
"""
