"""The station network: trips as weighted directed edges between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.operators.graph import connected_components, modularity_communities, shortest_paths, weighted_pagerank
from pedalwork.plans.trips import CURATED_SCHEMA
from pedalwork.session import read_table


def trip_edges(curated: DataFrame) -> DataFrame:
    """``(src, dst, weight)``: trips from one station to another (round trips included)."""
    return (
        curated.filter(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )


def station_pagerank(curated: DataFrame) -> DataFrame:
    """Weighted PageRank of stations, with incoming and outgoing trip counts."""
    ranks = weighted_pagerank(trip_edges(curated))
    return ranks.select(
        F.col("node").alias("station_id"), "rank",
        F.col("in_weight").alias("in_trips"), F.col("out_weight").alias("out_trips"),
    )


def station_components(curated: DataFrame) -> DataFrame:
    """Groups of stations connected by trips in either direction, labelled by their
    smallest station id. A station only seen without a partner is its own group."""
    nodes = (
        curated.select(F.col("start_station_id").alias("node"))
        .union(curated.select(F.col("end_station_id").alias("node")))
        .filter(F.col("node").isNotNull())
        .distinct()
    )
    comps = connected_components(nodes, trip_edges(curated))
    return comps.select(
        F.col("node").alias("station_id"), F.col("component").alias("component_id"),
        F.col("component_size").cast("bigint"),
    )


def station_communities(curated: DataFrame) -> DataFrame:
    """Communities of stations that exchange more trips than their sizes suggest, a starting
    point for service zones."""
    comms = modularity_communities(trip_edges(curated))
    return comms.select(
        F.col("node").alias("station_id"), F.col("community").alias("community_id"),
        F.col("community_size").cast("bigint"),
    )


def station_travel_times(curated: DataFrame) -> DataFrame:
    """Shortest usual travel time between any two stations, by one ride or a chain of rides.

    A ride between two stations takes the lower median of all trips of at most a day between them;
    changing bikes takes no time. ``n_rides`` is the fewest rides that reach the time.
    """
    rides = (
        curated.where("start_station_id <> end_station_id AND tripduration BETWEEN 1 AND 86400")
        .groupBy(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst"))
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY tripduration)").cast("bigint").alias("cost"))
    )
    return shortest_paths(rides).select(
        F.col("src").alias("from_station_id"), F.col("dst").alias("to_station_id"),
        F.col("cost").alias("travel_seconds"), F.col("n_edges").alias("n_rides"),
    )


def run_station_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_travel_times(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_station_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_pagerank(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_station_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_components(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_station_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_communities(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))
