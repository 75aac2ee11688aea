"""Busy stations that fell silent, a sign of a broken or closed station."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.functions.time import month_start
from pedalwork.operators.sequence import previous_in_order
from pedalwork.plans.trip_facts import trip_values
from pedalwork.plans.trips import CURATED_COLUMNS
from pedalwork.session import new_work_dir, stored
from pedalwork.streaming.jobs import first_occurrences, read_batches


def keep_trips(stream: DataFrame, target: str) -> dict | None:
    """Append each newly landed trip to ``target`` once, however often it lands."""
    return first_occurrences(stream, CURATED_COLUMNS, target)


def station_silences(departures: DataFrame, busy: int = 20, busy_days: int = 28, silent_days: int = 7) -> DataFrame:
    """Stations with no departure for ``silent_days`` after at least ``busy`` in ``busy_days``.

    ``departures`` has one row ``(station_id, start_ts)`` each; rows with a NULL are left out.
    Returns ``station_id, silent_since, alert_at, n_recent``. A silence counts once it has lasted
    its days by the clock of the latest departure anywhere. ``departures`` is read once: the
    departures per station and moment are stored, because several steps need them.
    """
    silent, recent = (F.make_dt_interval(F.lit(days)) for days in (silent_days, busy_days))
    moments = departures.dropna().groupBy("station_id", "start_ts").agg(F.count(F.lit(1)).alias("n"))
    moments = stored(moments, new_work_dir(departures.sparkSession, "departures"))
    before = previous_in_order(moments, ["station_id"], ["start_ts"], ["start_ts"], month_start(F.col("start_ts")))
    pauses = before.filter(F.col("start_ts") > F.col("prev_start_ts") + silent).select(
        "station_id", F.col("prev_start_ts").alias("silent_since")
    )
    last = moments.groupBy("station_id").agg(F.max("start_ts").alias("silent_since"))
    now = last.agg(F.max("silent_since").alias("now"))  # a single row
    ended = last.join(F.broadcast(now), F.col("silent_since") + silent <= F.col("now"), "left_semi")
    # Pauses are at least silent_days apart, so each departure meets only a few of them.
    months = F.sequence(month_start(F.col("silent_since") - recent), month_start(F.col("silent_since")), F.expr("INTERVAL 1 MONTH"))
    candidates = pauses.union(ended).withColumn("month", F.explode(months))
    return (
        candidates.join(moments.withColumn("month", month_start(F.col("start_ts"))), ["station_id", "month"])
        .filter((F.col("start_ts") > F.col("silent_since") - recent) & (F.col("start_ts") <= F.col("silent_since")))
        .groupBy("station_id", "silent_since")
        .agg(F.sum("n").alias("n_recent"))
        .filter(F.col("n_recent") >= busy)
        .select("station_id", "silent_since", (F.col("silent_since") + silent).alias("alert_at"), "n_recent")
    )


def read_station_silences(spark: SparkSession, target: str) -> DataFrame:
    """The alerts by all trips kept in ``target`` so far.

    Late trips count: they withdraw an alert that they disprove and add one that they reveal.
    """
    # Each trip is kept once already, so its text needs no grouping here.
    trips = read_batches(spark, target).select(*trip_values())
    return station_silences(trips.select(F.col("start_station_id").alias("station_id"), "start_ts"))
