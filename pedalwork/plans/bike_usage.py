"""How many bikes are in use, and all trips of one bike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.functions.time import parse_wall_clock
from pedalwork.plans.trips import CURATED_SCHEMA
from pedalwork.session import read_table, unique_name
from pedalwork.sinks.file_index import rows_with

SKETCH_SIZE = 14  # log2 of a sketch's registers: a standard error of 0.8 percent in 16 KB


def daily_bike_summaries(trips: DataFrame) -> DataFrame:
    """Per day with trips, ``bikes``: a sketch of the different bikes that started on it.

    Sketches of any days combine to one of all their bikes, and combining a day twice changes
    nothing. Trips without a bike or a readable start time are left out.
    """
    day = F.to_date(parse_wall_clock("starttime")).alias("day")
    return (
        trips.select(day, "bikeid")
        .dropna()
        .groupBy("day")
        .agg(F.hll_sketch_agg("bikeid", SKETCH_SIZE).alias("bikes"))
    )


def add_bike_summaries(trips: DataFrame, table: str) -> None:
    """Add the daily summaries of newly loaded ``trips`` to ``table``, which is made if missing.

    A load adds a summary for each of its own days and touches no other; readers combine a
    day's summaries. A load that is added twice, say after a failure, changes no result.
    """
    daily_bike_summaries(trips).write.mode("append").saveAsTable(table)


def active_bikes(summaries: DataFrame, days: int = 28) -> DataFrame:
    """For each calendar day, about how many bikes were in use on it or the ``days`` - 1 before.

    The days run from the first to the last with a summary; old trips aren't read again.
    """
    counted_on = F.explode(F.sequence("day", F.date_add("day", days - 1)))
    recent = (
        summaries.select(counted_on.alias("day"), "bikes")
        .groupBy("day")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("bikes")).alias("n"))
    )
    span = summaries.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    return calendar.join(recent, "day", "left").select("day", F.coalesce("n", F.lit(0)).cast("long").alias("active_bikes"))


def busiest_bike(trips: DataFrame) -> int | None:
    """The bike with most trips; of several the smallest id."""
    counts = trips.filter("bikeid is not null").groupBy("bikeid").count()
    first = counts.orderBy(F.desc("count"), "bikeid").first()
    return first and first["bikeid"]


def trips_of_bike(spark: SparkSession, table: str, bikeid: int | None = None) -> DataFrame:
    """All rows of one bike in a trip table, by default of the busiest, from only the files that hold it.

    Index the table's files by ``bikeid`` after each load (``sinks.file_index.index_files``).
    """
    return rows_with(spark, table, "bikeid", busiest_bike(spark.table(table)) if bikeid is None else bikeid)


def run_active_bikes(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Add all trips to a table of daily summaries and count from there."""
    table = table or unique_name("daily_bikes")
    add_bike_summaries(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA), table)
    return active_bikes(spark.table(table))
