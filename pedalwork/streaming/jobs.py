"""Streaming jobs over landed files: incremental curation, live statistics, repeats,
sessions, dead-letter routing and landing-zone monitoring.

Every job reads a file stream (see ``landing_stream``) and is run with ``drain``: start
from the checkpoint, process what has landed, stop. Outputs are exactly-once: file sinks
commit through their ``_spark_metadata`` log, and ``foreachBatch`` writers key every
output by micro-batch id, so a replayed batch replaces its earlier attempt.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.functions.text import text_to_bigint
from pedalwork.functions.time import (
    instant_of_wall_clock,
    parse_wall_clock,
    utc_date,
    wall_clock_of_instant,
)
from pedalwork.operators.mapping import FieldRule, map_or_set_aside, mapped_columns
from pedalwork.plans.trips import station_year_statistics
from pedalwork.sources.landing import is_data_file
from pedalwork.streaming.files import drain

HOT_STATION = "Harbor Ferry Terminal"
DEAD_LETTER = "__dead_letter"  # the raw row, while a micro-batch is split


def checkpoint_of(target: str) -> str:
    """The checkpoint kept beside a target (never inside it, because jobs that publish a
    whole result table replace the target folder after each micro-batch)."""
    return f"{target.rstrip('/')}.checkpoint"


def _overwrite_each_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    return write


def _append_by_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Write one micro-batch's rows to ``<target>/batch_id=<id>``, replacing what a failed
    attempt of the same batch left there. Readers of ``target`` see ``batch_id`` as a
    partition column."""
    batch.write.mode("overwrite").parquet(f"{target.rstrip('/')}/batch_id={batch_id}")


# ---------------------------------------------------------------------------------------
# Incremental curation


def ingest_typed(stream: DataFrame, rules: list[FieldRule], target: str, keep=("file_name",)) -> dict | None:
    """Type newly landed rows by a mapping and append them to a Parquet target.

    The columns are fixed by the mapping (nothing is pruned, since pruning needs all the
    data). The target is readable through its commit log, which hides files of
    micro-batches that never committed.
    """
    typed = stream.select(*keep, *mapped_columns(stream, rules))
    writer = typed.writeStream.format("parquet").option("path", target).outputMode("append")
    return drain(writer, checkpoint_of(target))


# ---------------------------------------------------------------------------------------
# Live aggregates


def live_station_year_stats(stream: DataFrame, rules: list[FieldRule], target: str) -> dict | None:
    """Keep the station/year statistics current as trip files land.

    The grouped state holds one min/sum/count/max set per station and year and lives in
    the checkpoint; after each micro-batch the whole (small) result table is rewritten.
    """
    typed = stream.select(*mapped_columns(stream, rules))
    stats = station_year_statistics(typed)
    writer = stats.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(target))
    return drain(writer, checkpoint_of(target))


def hourly_starts(stream: DataFrame, target: str, hot_station: str = HOT_STATION) -> dict | None:
    """Trip starts per event-time hour, counting every trip however late it lands."""
    t = stream.select(parse_wall_clock(F.col("starttime")).alias("start_ts"), "start_station_name").filter(
        F.col("start_ts").isNotNull()
    )
    agg = t.groupBy(F.window("start_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count_if(F.col("start_station_name") == hot_station).alias("n_hot"),
    )
    out = agg.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_trips", "n_hot"
    )
    writer = out.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(target))
    return drain(writer, checkpoint_of(target))


def hourly_starts_watermarked(
    stream: DataFrame, target: str, lateness: str = "120 days", hot_station: str = HOT_STATION
) -> dict | None:
    """Hourly trip starts with bounded state: an hour is final once the event-time
    watermark passes its end plus the allowed lateness, and later trips are dropped.

    Files cover a month and land days or weeks after it, so the lateness must span several
    months for the counts not to depend on how many files a micro-batch reads. The last
    progress report, which is returned, has the rows dropped as late."""
    # The time is parsed in a step of its own: its instant is made of several of its fields.
    t = (
        stream.select(parse_wall_clock(F.col("starttime")).alias("start_ts"), "start_station_name")
        .filter(F.col("start_ts").isNotNull())
        .select(instant_of_wall_clock("start_ts").alias("event_time"), "start_station_name")
    )
    agg = (
        t.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(F.col("start_station_name") == hot_station).alias("n_hot"),
        )
    )
    out = agg.select(
        wall_clock_of_instant(F.col("w.start")).alias("window_start"),
        wall_clock_of_instant(F.col("w.end")).alias("window_end"),
        "n_trips",
        "n_hot",
    )
    writer = out.writeStream.format("parquet").option("path", target).outputMode("append")
    return drain(writer, checkpoint_of(target))


def landing_monitor(listing_stream: DataFrame, target: str) -> dict | None:
    """Objects, data files, bytes and empty objects landed per feed and UTC day."""
    path = F.col("file_path")
    feed = (
        F.when(path.startswith("landing/trips/"), F.lit("trips"))
        .when(path.startswith("landing/taxi/"), F.lit("taxi"))
        .otherwise(F.lit("other"))
    )
    data = is_data_file(path, F.col("size_bytes"))
    agg = listing_stream.groupBy(feed.alias("feed"), utc_date(F.col("modified_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("n_objects"),
        F.count_if(data).alias("n_data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("bytes"),
        F.count_if(F.col("size_bytes") == 0).alias("n_empty"),
    )
    writer = agg.writeStream.outputMode("complete").foreachBatch(_overwrite_each_batch(target))
    return drain(writer, checkpoint_of(target))


SESSION_GAP = "INTERVAL 30 MINUTES"
SESSION_SLOT = "30 minutes"  # starts inside one slot always belong to one session


def bike_sessions(stream: DataFrame, target: str) -> dict | None:
    """Keep what usage sessions are made of: per bike and half hour, the first and last trip
    start and the number of trips.

    The counts live in the query's checkpointed state, and each micro-batch writes only the
    half hours it changed. ``read_bike_sessions`` joins them to sessions.
    """
    t = stream.select(
        text_to_bigint(F.col("bikeid")).alias("bikeid"),
        parse_wall_clock(F.col("starttime")).alias("start_ts"),
    ).filter(F.col("bikeid").isNotNull() & F.col("start_ts").isNotNull())
    slots = t.groupBy("bikeid", F.window("start_ts", SESSION_SLOT).alias("w")).agg(
        F.min("start_ts").alias("first_start"), F.max("start_ts").alias("last_start"), F.count(F.lit(1)).alias("n_trips")
    )
    changed = slots.select("bikeid", F.col("w.start").alias("slot"), "first_start", "last_start", "n_trips")

    def write(batch: DataFrame, batch_id: int) -> None:
        _append_by_batch(batch, batch_id, target)

    return drain(changed.writeStream.outputMode("update").foreachBatch(write), checkpoint_of(target), growing_state=True)


def read_bike_sessions(spark: SparkSession, target: str) -> DataFrame:
    """Usage sessions per bike: trip starts separated by at most thirty minutes.

    A bike has at most 48 half hours a day, however many trips it makes, so the window over
    one bike stays small.
    """
    # A half hour only ever grows, so its latest state is the widest one.
    slots = read_batches(spark, target).groupBy("bikeid", "slot").agg(
        F.min("first_start").alias("first_start"), F.max("last_start").alias("last_start"), F.max("n_trips").alias("n_trips")
    )
    in_order = Window.partitionBy("bikeid").orderBy("slot")
    apart = F.col("first_start") > F.lag("last_start").over(in_order) + F.expr(SESSION_GAP)
    numbered = slots.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("apart").over(in_order)
    )
    return numbered.groupBy("bikeid", "session").agg(
        F.min("first_start").alias("session_start"),
        (F.max("last_start") + F.expr(SESSION_GAP)).alias("session_end"),
        F.sum("n_trips").alias("n_trips"),
    ).drop("session")


# ---------------------------------------------------------------------------------------
# Repeats and dead letters


def first_occurrences(stream: DataFrame, trip_columns: list[str], target: str) -> dict | None:
    """Pass only the first occurrence of each raw trip, across all micro-batches.

    A stateful grouped aggregate keyed by the trip columns keeps, per distinct trip, its
    earliest (landed_at, file_name, line_number) and the timestamps of the first and the
    latest micro-batch that saw it. In update mode each micro-batch reports only the
    trips it touched; those whose first and latest batch are this one are new, and their
    earliest copy is appended (one folder per micro-batch, so a replayed batch replaces
    its earlier attempt). The state grows with the number of distinct trips and is kept in
    RocksDB.
    """
    key = F.struct("landed_at", "file_name", "line_number")
    # In a stream, current_timestamp() is the micro-batch's own (replay-stable) time.
    stamped = stream.withColumn("batch_time", F.current_timestamp())
    seen = stamped.groupBy(*trip_columns).agg(
        F.min(key).alias("k"),
        F.min("batch_time").alias("first_batch"),
        F.max("batch_time").alias("this_batch"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.filter(F.col("first_batch") == F.col("this_batch"))
        _append_by_batch(fresh.select(*trip_columns, "k.*"), batch_id, target)

    writer = seen.writeStream.outputMode("update").foreachBatch(write)
    return drain(writer, checkpoint_of(target), growing_state=True)


def route_dead_letters(
    stream: DataFrame, rules: list[FieldRule], good_target: str, dead_letter_target: str
) -> dict | None:
    """Send rows whose values do not fit the mapped types to a dead-letter folder (raw,
    with the first failing column) and the typed rest to the curated target."""
    checked = map_or_set_aside(stream, rules, keep=("file_name",), aside=DEAD_LETTER)

    def write(batch: DataFrame, batch_id: int) -> None:
        # Typing the values costs most of the time, so both outputs are written from one pass.
        # On disk, because a step of a backlog may be larger than the executors' memory.
        batch.persist(StorageLevel.DISK_ONLY)
        try:
            good = batch.filter(F.col(DEAD_LETTER).isNull()).drop(DEAD_LETTER)
            _append_by_batch(good, batch_id, good_target)
            bad = batch.filter(F.col(DEAD_LETTER).isNotNull()).select(f"{DEAD_LETTER}.*")
            _append_by_batch(bad, batch_id, dead_letter_target)
        finally:
            batch.unpersist()

    return drain(checked.writeStream.foreachBatch(write), checkpoint_of(dead_letter_target))


def read_batches(spark: SparkSession, target: str, schema=None) -> DataFrame:
    """Rows written by a batch-keyed streaming output, without the batch id."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(target).drop("batch_id")
