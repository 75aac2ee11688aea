"""Station, route and demand reports over curated trips.

Every report is one declarative plan over the curated table. Rows that feed two roles
(a trip is a departure at one station and an arrival at another) are expanded with a
single ``explode`` over one scan instead of a union of two scans, and every grouping runs
a partial aggregate before its shuffle, so a hot station costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.functions.text import normalize_user_type
from pedalwork.functions.time import parse_wall_clock
from pedalwork.plans import reference_sql as _r
from pedalwork.plans.trip_time import ntz_micros, seconds_between, with_start
from pedalwork.plans.trips import CURATED_SCHEMA, trip_distance
from pedalwork.session import read_table


def _curated(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA)


# ---------------------------------------------------------------------------------------
# Station statistics keyed by id


def station_id_year_stats(curated: DataFrame) -> DataFrame:
    """Count and min/avg/max duration and distance per start station id and year."""
    t = with_start(curated).withColumn("distance", trip_distance(curated))
    return t.groupBy("start_station_id", "year").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.min("tripduration").alias("min_trip_duration"),
        F.avg("tripduration").alias("avg_trip_duration"),
        F.max("tripduration").alias("max_trip_duration"),
        F.min("distance").alias("min_trip_distance"),
        F.avg("distance").alias("avg_trip_distance"),
        F.max("distance").alias("max_trip_distance"),
    )


def monthly_station_activity(curated: DataFrame) -> DataFrame:
    """Departures, arrivals and round trips per station and month of the trip start."""
    t = with_start(curated).filter(F.col("start_ts").isNotNull())
    month = F.trunc(F.to_date("start_ts"), "month")
    is_round = (F.col("start_station_id") == F.col("end_station_id")).cast("int")
    events = t.select(
        month.alias("month"),
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.lit(1).alias("dep"),
                         F.lit(0).alias("arr"), F.coalesce(is_round, F.lit(0)).alias("rnd")),
                F.struct(F.col("end_station_id").alias("station_id"), F.lit(0).alias("dep"),
                         F.lit(1).alias("arr"), F.lit(0).alias("rnd")),
            )
        ).alias("e"),
    ).select("month", "e.*")
    return (
        events.filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "month")
        .agg(
            F.sum("dep").cast("bigint").alias("departures"),
            F.sum("arr").cast("bigint").alias("arrivals"),
            F.sum("rnd").cast("bigint").alias("round_trips"),
        )
    )


def station_flow_matrix(curated: DataFrame) -> DataFrame:
    """Directed station-to-station flows per year: trips, mean duration and distance."""
    t = with_start(curated).filter(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    return t.groupBy("start_station_id", "end_station_id", "year").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("tripduration").alias("avg_duration"),
        F.avg(trip_distance(t)).alias("avg_distance"),
    )


def top_routes_per_year(curated: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most travelled routes of each year.

    The rank filter lets Spark insert a per-partition group limit before the shuffle by
    year, so only ``k`` candidates per year and partition cross the network.
    """
    t = with_start(curated).filter(
        F.col("start_station_id").isNotNull()
        & F.col("end_station_id").isNotNull()
        & F.col("start_ts").isNotNull()
    )
    routes = t.groupBy("year", "start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    w = Window.partitionBy("year").orderBy(
        F.col("n_trips").desc(), F.col("start_station_id"), F.col("end_station_id")
    )
    return (
        routes.withColumn("route_rank", F.row_number().over(w))
        .filter(F.col("route_rank") <= k)
        .select("year", F.col("route_rank").cast("int"), "start_station_id", "end_station_id", "n_trips")
    )


def hourly_demand_profile(curated: DataFrame) -> DataFrame:
    """Trips and mean duration by user type, day of week (1 = Monday) and hour."""
    t = with_start(curated).filter(F.col("start_ts").isNotNull())
    return t.groupBy(
        normalize_user_type(F.col("usertype")).alias("user_type"),
        (F.weekday("start_ts") + 1).cast("int").alias("day_of_week"),
        F.hour("start_ts").cast("int").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.avg("tripduration").alias("avg_duration"))


def usertype_year_mix(curated: DataFrame) -> DataFrame:
    """Share of subscriber, customer and unknown trips within each year."""
    t = with_start(curated)
    counts = t.groupBy("year", normalize_user_type(F.col("usertype")).alias("user_type")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    # The window sees at most three rows per year.
    year_total = F.sum("n_trips").over(Window.partitionBy("year"))
    return counts.withColumn("share", F.col("n_trips") / year_total)


# Rider age bands: (label, lowest age, highest age), inclusive.
AGE_BANDS = (
    ("16-24", 16, 24),
    ("25-34", 25, 34),
    ("35-44", 35, 44),
    ("45-54", 45, 54),
    ("55-64", 55, 64),
    ("65-90", 65, 90),
)


def rider_age_profile(curated: DataFrame) -> DataFrame:
    """Trips and mean duration by year, user type and age band at the trip's year."""
    t = with_start(curated).filter(F.col("start_ts").isNotNull())
    age = F.col("year") - F.col("birth_year")
    band = F.when(F.col("birth_year").isNull(), F.lit("missing")).when(
        (age < 16) | (age > 90), F.lit("implausible")
    )
    for label, lo, hi in AGE_BANDS:
        band = band.when(age.between(lo, hi), F.lit(label))
    return t.groupBy(
        "year",
        normalize_user_type(F.col("usertype")).alias("user_type"),
        band.alias("age_band"),
    ).agg(F.count(F.lit(1)).alias("n_trips"), F.avg("tripduration").alias("avg_duration"))


def station_net_flow_daily(curated: DataFrame) -> DataFrame:
    """Departures (by start date) and arrivals (by stop date) per station and day."""
    t = curated.select(
        "start_station_id",
        "end_station_id",
        F.to_date(parse_wall_clock(F.col("starttime"))).alias("start_day"),
        F.to_date(parse_wall_clock(F.col("stoptime"))).alias("stop_day"),
    )
    events = t.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("start_day").alias("day"),
                         F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("stop_day").alias("day"),
                         F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("e")
    ).select("e.*")
    return (
        events.filter(F.col("station_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("station_id", "day")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def round_trip_share(curated: DataFrame) -> DataFrame:
    """Share of each start station's trips per year that end where they started."""
    t = with_start(curated).filter(F.col("start_station_id").isNotNull())
    is_round = F.coalesce(F.col("end_station_id") == F.col("start_station_id"), F.lit(False))
    return (
        t.groupBy("start_station_id", "year")
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            F.count_if(is_round).alias("n_round"),
            F.avg(F.when(is_round, F.col("tripduration"))).alias("avg_round_duration"),
        )
        .select(
            "start_station_id", "year", "n_trips", "n_round",
            (F.col("n_round") / F.col("n_trips")).alias("share"),
            "avg_round_duration",
        )
    )


def station_year_stats_latest_name(curated: DataFrame) -> DataFrame:
    """Per station id and year: trips and averages, labelled with the latest name.

    The latest name is a per-station aggregate (one row per station, so its size is
    bounded by the number of stations); it is joined to the per-year statistics.
    """
    t = with_start(curated).filter(
        F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull()
    )
    stats = t.groupBy("start_station_id", "year").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.avg("tripduration").alias("avg_duration"),
        F.avg(trip_distance(t)).alias("avg_distance"),
    )
    named = t.filter(F.col("start_station_name").isNotNull())
    # Largest start time first, then the smallest name.
    order = F.struct((-ntz_micros("start_ts")).alias("t"), F.col("start_station_name").alias("n"))
    latest = named.groupBy("start_station_id").agg(
        F.min_by("start_station_name", order).alias("latest_name")
    )
    return stats.join(latest, "start_station_id", "left").select(
        "start_station_id", "year", "latest_name", "n_trips", "avg_duration", "avg_distance"
    )


def duration_consistency(curated: DataFrame) -> DataFrame:
    """Per year: rows whose recorded duration disagrees with stop minus start by > 60 s."""
    t = with_start(curated).withColumn("stop_ts", parse_wall_clock(F.col("stoptime")))
    gap = F.abs(seconds_between("start_ts", "stop_ts") - F.col("tripduration"))
    checked = F.col("tripduration").isNotNull() & F.col("start_ts").isNotNull() & F.col("stop_ts").isNotNull()
    return t.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(checked).alias("n_checked"),
        F.count_if(checked & (gap > 60)).alias("n_mismatch"),
        F.max(F.when(checked, gap)).alias("max_abs_gap"),
    )


def station_yoy_growth(curated: DataFrame) -> DataFrame:
    """Departures per station and year against the station's previous calendar year."""
    t = with_start(curated).filter(
        F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull()
    )
    counts = t.groupBy("start_station_id", "year").agg(F.count(F.lit(1)).alias("n_trips"))
    # After aggregation a station has one row per year, so each window is tiny.
    w = Window.partitionBy("start_station_id").orderBy("year")
    prev_year = F.lag("year").over(w)
    prev_n = F.lag("n_trips").over(w)
    prev = F.when(prev_year == F.col("year") - 1, prev_n)
    return (
        counts.withColumn("prev_trips", prev)
        .withColumn("growth", F.col("n_trips") / F.col("prev_trips") - 1)
        .select("start_station_id", "year", "n_trips", "prev_trips", "growth")
    )


def station_busiest_hour(curated: DataFrame) -> DataFrame:
    """Each start station's busiest hour of day over all history (ties: earliest hour)."""
    t = with_start(curated).filter(
        F.col("start_station_id").isNotNull() & F.col("start_ts").isNotNull()
    )
    per_hour = t.groupBy("start_station_id", F.hour("start_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("n")
    )
    best = F.struct(F.col("n").alias("n"), (-F.col("hour")).alias("h"))
    return per_hour.groupBy("start_station_id").agg(
        F.max_by("hour", best).cast("int").alias("busiest_hour"),
        F.max("n").alias("n_departures"),
        F.sum("n").cast("bigint").alias("n_total"),
    ).withColumn("share", F.col("n_departures") / F.col("n_total"))


# Duration buckets in seconds: (label, lower bound inclusive, upper bound exclusive).
DURATION_BUCKETS = (
    ("0-5m", 0, 300),
    ("5-10m", 300, 600),
    ("10-20m", 600, 1200),
    ("20-30m", 1200, 1800),
    ("30-60m", 1800, 3600),
    ("1-2h", 3600, 7200),
    ("2-24h", 7200, 86400),
)


def trip_duration_histogram(curated: DataFrame) -> DataFrame:
    """Trips per year in fixed duration buckets, with missing, negative and 1d+ buckets."""
    d = F.col("tripduration")
    bucket = F.when(d.isNull(), F.lit("missing")).when(d < 0, F.lit("negative"))
    for label, lo, hi in DURATION_BUCKETS:
        bucket = bucket.when((d >= lo) & (d < hi), F.lit(label))
    bucket = bucket.otherwise(F.lit("1d+"))
    return with_start(curated).groupBy("year", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_trips")
    )


def usage_rollup(curated: DataFrame) -> DataFrame:
    """Trip counts and duration totals rolled up year > month > user type with totals."""
    t = with_start(curated).filter(F.col("start_ts").isNotNull())
    r = t.rollup(
        F.col("year"),
        F.month("start_ts").cast("int").alias("month"),
        normalize_user_type(F.col("usertype")).alias("user_type"),
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n_trips"),
        F.sum("tripduration").alias("sum_duration"),
    )
    level = (
        F.when(F.col("gid") == 0, 3).when(F.col("gid") == 1, 2).when(F.col("gid") == 3, 1).otherwise(0)
    )
    return r.select(level.cast("int").alias("level"), "year", "month", "user_type", "n_trips", "sum_duration")


def station_name_conflicts(curated: DataFrame) -> DataFrame:
    """Station ids seen with several names, and names seen with several ids.

    Observations are first reduced to distinct (id, name) pairs with counts, so the
    variant lists hold distinct values only.
    """
    obs = curated.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("id"), F.col("start_station_name").alias("name")),
                F.struct(F.col("end_station_id").alias("id"), F.col("end_station_name").alias("name")),
            )
        ).alias("o")
    ).select("o.*").filter(F.col("id").isNotNull() & F.col("name").isNotNull())
    pairs = obs.groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    by_id = (
        pairs.groupBy("id")
        .agg(F.count(F.lit(1)).alias("k"), F.array_sort(F.collect_list("name")).alias("variants"),
             F.sum("n").alias("n_observations"))
        .filter(F.col("k") > 1)
        .select(F.lit("id").alias("kind"), F.col("id").cast("string").alias("key_value"), "variants",
                F.col("n_observations").cast("bigint"))
    )
    by_name = (
        pairs.groupBy("name")
        .agg(F.count(F.lit(1)).alias("k"), F.array_sort(F.collect_list(F.col("id").cast("string"))).alias("variants"),
             F.sum("n").alias("n_observations"))
        .filter(F.col("k") > 1)
        .select(F.lit("name").alias("kind"), F.col("name").alias("key_value"), "variants",
                F.col("n_observations").cast("bigint"))
    )
    return by_id.unionByName(by_name)


def implausible_trips(curated: DataFrame, max_speed_kmh: float = 40.0) -> DataFrame:
    """Trips per year breaking a plausibility rule; each rule counted on its own."""
    t = with_start(curated)
    d = F.col("tripduration")
    dist = trip_distance(curated)
    coords = [F.col(c) for c in ("start_station_latitude", "start_station_longitude",
                                 "end_station_latitude", "end_station_longitude")]
    zero = F.lit(False)
    for c in coords:
        zero = zero | F.coalesce(c == 0.0, F.lit(False))
    flags = F.array(
        F.when(d < 0, F.lit("negative_duration")),
        F.when(d > 86400, F.lit("over_one_day")),
        F.when(zero, F.lit("zero_coordinates")),
        F.when((d > 0) & (dist / (d / 3600.0) > max_speed_kmh), F.lit("too_fast")),
    )
    return (
        t.select("year", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("flag"))
        .groupBy("year", "flag")
        .agg(F.count(F.lit(1)).alias("n_trips"))
    )


def great_circle_distance(curated: DataFrame) -> DataFrame:
    """The four coordinates of each trip and the great-circle km between them."""
    return curated.select(
        "start_station_latitude", "start_station_longitude",
        "end_station_latitude", "end_station_longitude",
        trip_distance(curated).alias("trip_distance"),
    )


def bike_year_usage(curated: DataFrame) -> DataFrame:
    """Per bike and year: trips, ride seconds, km ridden and distinct stations visited.

    Each trip is expanded into its start and end station; trip measures ride on the start
    copy only, and the distinct station count is an exact distinct aggregate.
    """
    t = with_start(curated).filter(F.col("bikeid").isNotNull())
    d = F.col("tripduration")
    ride = F.when(d.between(0, 86400), d)
    expanded = t.select(
        "bikeid", "year",
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station"), F.lit(1).alias("first"),
                         ride.alias("ride"), trip_distance(t).alias("km")),
                F.struct(F.col("end_station_id").alias("station"), F.lit(0).alias("first"),
                         F.lit(None).cast("bigint").alias("ride"), F.lit(None).cast("double").alias("km")),
            )
        ).alias("e"),
    ).select("bikeid", "year", "e.*")
    return expanded.groupBy("bikeid", "year").agg(
        F.sum("first").cast("bigint").alias("n_trips"),
        F.coalesce(F.sum("ride"), F.lit(0)).cast("bigint").alias("ride_seconds"),
        F.coalesce(F.sum("km"), F.lit(0.0)).alias("distance_km"),
        F.count_distinct("station").alias("n_stations"),
    )


def bike_last_seen(curated: DataFrame) -> DataFrame:
    """Where and when each bike was last left: the end of its latest trip."""
    t = with_start(curated).filter(F.col("bikeid").isNotNull() & F.col("start_ts").isNotNull())
    t = t.withColumn("stop_ts", parse_wall_clock(F.col("stoptime")))
    # Struct ordering puts NULL fields lowest, matching the tie-break rules.
    key = F.struct("start_ts", "stop_ts", "end_station_id")
    last = F.max_by(F.struct("start_ts", "stop_ts", "end_station_id", "end_station_name"), key)
    return t.groupBy("bikeid").agg(last.alias("l"), F.count(F.lit(1)).alias("n_trips")).select(
        "bikeid",
        F.col("l.start_ts").alias("last_start"),
        F.col("l.stop_ts").alias("last_stop"),
        F.col("l.end_station_id").alias("last_station_id"),
        F.col("l.end_station_name").alias("last_station_name"),
        "n_trips",
    )


def station_hourly_net_flow(curated: DataFrame) -> DataFrame:
    """A station's typical week: departures and arrivals per day of week (1 = Monday)
    and hour of day, counted by trip start and stop times, with net flow = arrivals -
    departures. The input to scheduling rebalancing trucks."""
    t = curated.select(
        "start_station_id", "end_station_id",
        parse_wall_clock(F.col("starttime")).alias("s"), parse_wall_clock(F.col("stoptime")).alias("e"),
    )
    events = t.select(
        F.explode(
            F.array(
                F.struct(F.col("start_station_id").alias("station_id"), F.col("s").alias("ts"),
                         F.lit(1).alias("dep"), F.lit(0).alias("arr")),
                F.struct(F.col("end_station_id").alias("station_id"), F.col("e").alias("ts"),
                         F.lit(0).alias("dep"), F.lit(1).alias("arr")),
            )
        ).alias("v")
    ).select("v.*").filter(F.col("station_id").isNotNull() & F.col("ts").isNotNull())
    return (
        events.groupBy(
            "station_id",
            (F.weekday("ts") + 1).cast("int").alias("day_of_week"),
            F.hour("ts").cast("int").alias("hour"),
        )
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
    )


def approx_duration_percentiles(curated: DataFrame, quantiles=(0.5, 0.9, 0.99)) -> DataFrame:
    """Median, 90th and 99th percentile duration per start station and year.

    Each percentile is the nearest-rank value: the smallest duration with at least
    ceil(q * n) of the group's durations at or below it. Durations are first reduced to
    (group, duration, count) rows with partial aggregation; the running counts then run
    over distinct durations only, so a busy station costs as many rows as it has distinct
    durations, not trips.
    """
    t = with_start(curated).filter(F.col("tripduration").isNotNull())
    keys = ["start_station_id", "year"]
    counts = t.groupBy(*keys, "tripduration").agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(*keys).orderBy("tripduration").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumns(
        {"cum": F.sum("c").over(running), "n": F.sum("c").over(Window.partitionBy(*keys))}
    )
    names = ["p50_duration", "p90_duration", "p99_duration"]
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.lit(q) * F.col("n")), F.col("tripduration"))).alias(name)
        for q, name in zip(quantiles, names)
    ]
    return ranked.groupBy(*keys).agg(F.first("n").cast("bigint").alias("n"), *picks)


def approx_distinct_bikes(curated: DataFrame) -> DataFrame:
    """Trips and distinct bikes per start station and month.

    Counted exactly over one row per station, month and bike: a station sees few bikes in a
    month, so these rows are smaller than sketches of them would be.
    """
    t = with_start(curated).filter(
        F.col("start_station_id").isNotNull() & F.col("bikeid").isNotNull() & F.col("start_ts").isNotNull()
    )
    keys = ["start_station_id", "month"]
    bikes = t.groupBy("start_station_id", F.trunc(F.to_date("start_ts"), "month").alias("month"), "bikeid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return bikes.groupBy(*keys).agg(F.sum("n").alias("n_trips"), F.count(F.lit(1)).alias("approx_bikes"))


# ---------------------------------------------------------------------------------------
# Entry points over a table folder


def run_station_id_year_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_id_year_stats(_curated(spark, data_dir))


def run_monthly_station_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_station_activity(_curated(spark, data_dir))


def run_station_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_flow_matrix(_curated(spark, data_dir))


def run_top_routes_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_routes_per_year(_curated(spark, data_dir))


def run_hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return hourly_demand_profile(_curated(spark, data_dir))


def run_usertype_year_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return usertype_year_mix(_curated(spark, data_dir))


def run_rider_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return rider_age_profile(_curated(spark, data_dir))


def run_station_net_flow_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_net_flow_daily(_curated(spark, data_dir))


def run_round_trip_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return round_trip_share(_curated(spark, data_dir))


def run_station_year_stats_latest_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_year_stats_latest_name(_curated(spark, data_dir))


def run_duration_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return duration_consistency(_curated(spark, data_dir))


def run_station_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_yoy_growth(_curated(spark, data_dir))


def run_station_busiest_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_busiest_hour(_curated(spark, data_dir))


def run_trip_duration_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return trip_duration_histogram(_curated(spark, data_dir))


def run_usage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return usage_rollup(_curated(spark, data_dir))


def run_station_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_name_conflicts(_curated(spark, data_dir))


def run_implausible_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return implausible_trips(_curated(spark, data_dir))


def run_great_circle_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return great_circle_distance(_curated(spark, data_dir))


def run_bike_year_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_year_usage(_curated(spark, data_dir))


def run_bike_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_last_seen(_curated(spark, data_dir))


def run_station_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_hourly_net_flow(_curated(spark, data_dir))


def run_approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_duration_percentiles(_curated(spark, data_dir))


def run_approx_distinct_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_bikes(_curated(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Reference statements, for checking the reports against DuckDB.

_TS = _r.wall_clock("starttime")
_YEAR = _r.wall_clock_year("starttime")
_DIST = _r.curated_trip_distance()
_UT = _r.user_type("usertype")

STATION_ID_YEAR_STATS_SQL = f"""
SELECT start_station_id, {_YEAR} AS year, count(*) AS n_trips,
       min(tripduration) AS min_trip_duration, avg(tripduration) AS avg_trip_duration,
       max(tripduration) AS max_trip_duration, min({_DIST}) AS min_trip_distance,
       avg({_DIST}) AS avg_trip_distance, max({_DIST}) AS max_trip_distance
FROM trip_curated GROUP BY 1, 2
"""

MONTHLY_STATION_ACTIVITY_SQL = f"""
WITH t AS (SELECT *, CAST(date_trunc('month', {_TS}) AS DATE) AS month FROM trip_curated WHERE {_TS} IS NOT NULL),
e AS (
  SELECT start_station_id AS station_id, month, 1 AS dep, 0 AS arr,
         CASE WHEN end_station_id = start_station_id THEN 1 ELSE 0 END AS rnd FROM t
  UNION ALL
  SELECT end_station_id, month, 0, 1, 0 FROM t)
SELECT station_id, month, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(rnd) AS BIGINT) AS round_trips
FROM e WHERE station_id IS NOT NULL GROUP BY 1, 2
"""

STATION_FLOW_MATRIX_SQL = f"""
SELECT start_station_id, end_station_id, {_YEAR} AS year, count(*) AS n_trips,
       avg(tripduration) AS avg_duration, avg({_DIST}) AS avg_distance
FROM trip_curated WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1, 2, 3
"""

TOP_ROUTES_PER_YEAR_SQL = f"""
WITH r AS (
  SELECT {_YEAR} AS year, start_station_id, end_station_id, count(*) AS n_trips
  FROM trip_curated
  WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND {_TS} IS NOT NULL
  GROUP BY 1, 2, 3),
k AS (SELECT *, row_number() OVER (PARTITION BY year ORDER BY n_trips DESC, start_station_id, end_station_id) AS rk FROM r)
SELECT year, CAST(rk AS INTEGER) AS route_rank, start_station_id, end_station_id, n_trips FROM k WHERE rk <= 10
"""

HOURLY_DEMAND_PROFILE_SQL = f"""
SELECT {_UT} AS user_type, CAST(isodow({_TS}) AS INTEGER) AS day_of_week, CAST(hour({_TS}) AS INTEGER) AS hour,
       count(*) AS n_trips, avg(tripduration) AS avg_duration
FROM trip_curated WHERE {_TS} IS NOT NULL GROUP BY 1, 2, 3
"""

USERTYPE_YEAR_MIX_SQL = f"""
WITH c AS (SELECT {_YEAR} AS year, {_UT} AS user_type, count(*) AS n_trips FROM trip_curated GROUP BY 1, 2)
SELECT year, user_type, n_trips, n_trips / sum(n_trips) OVER (PARTITION BY year) AS share FROM c
"""

RIDER_AGE_PROFILE_SQL = f"""
WITH t AS (SELECT *, {_YEAR} AS year, {_YEAR} - birth_year AS age FROM trip_curated WHERE {_TS} IS NOT NULL)
SELECT year, {_UT} AS user_type,
       CASE WHEN birth_year IS NULL THEN 'missing' WHEN age < 16 OR age > 90 THEN 'implausible'
            WHEN age <= 24 THEN '16-24' WHEN age <= 34 THEN '25-34' WHEN age <= 44 THEN '35-44'
            WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65-90' END AS age_band,
       count(*) AS n_trips, avg(tripduration) AS avg_duration
FROM t GROUP BY 1, 2, 3
"""

STATION_NET_FLOW_DAILY_SQL = f"""
WITH e AS (
  SELECT start_station_id AS station_id, CAST({_TS} AS DATE) AS day, 1 AS dep, 0 AS arr FROM trip_curated
  UNION ALL
  SELECT end_station_id, CAST({_r.wall_clock('stoptime')} AS DATE), 0, 1 FROM trip_curated)
SELECT station_id, day, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM e WHERE station_id IS NOT NULL AND day IS NOT NULL GROUP BY 1, 2
"""

ROUND_TRIP_SHARE_SQL = f"""
WITH t AS (SELECT *, coalesce(end_station_id = start_station_id, false) AS rnd FROM trip_curated
           WHERE start_station_id IS NOT NULL)
SELECT start_station_id, {_YEAR} AS year, count(*) AS n_trips, count(*) FILTER (WHERE rnd) AS n_round,
       (count(*) FILTER (WHERE rnd)) / count(*) AS share,
       avg(tripduration) FILTER (WHERE rnd) AS avg_round_duration
FROM t GROUP BY 1, 2
"""

STATION_YEAR_STATS_LATEST_NAME_SQL = f"""
WITH t AS (SELECT *, {_TS} AS ts FROM trip_curated WHERE start_station_id IS NOT NULL AND {_TS} IS NOT NULL),
latest AS (
  SELECT start_station_id, arg_min(start_station_name, (-epoch_us(ts), start_station_name)) AS latest_name
  FROM t WHERE start_station_name IS NOT NULL GROUP BY 1)
SELECT t.start_station_id, CAST(year(ts) AS INTEGER) AS year, any_value(latest.latest_name) AS latest_name,
       count(*) AS n_trips, avg(tripduration) AS avg_duration, avg({_DIST}) AS avg_distance
FROM t LEFT JOIN latest USING (start_station_id) GROUP BY 1, 2
"""

DURATION_CONSISTENCY_SQL = f"""
WITH t AS (SELECT *, {_TS} AS s, {_r.wall_clock('stoptime')} AS e FROM trip_curated),
g AS (SELECT *, CAST(year(s) AS INTEGER) AS year,
             tripduration IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AS checked,
             abs((epoch_us(e) - epoch_us(s)) / 1e6 - tripduration) AS gap FROM t)
SELECT year, count(*) AS n_rows, count(*) FILTER (WHERE checked) AS n_checked,
       count(*) FILTER (WHERE checked AND gap > 60) AS n_mismatch,
       max(CASE WHEN checked THEN gap END) AS max_abs_gap
FROM g GROUP BY 1
"""

STATION_YOY_GROWTH_SQL = f"""
WITH c AS (SELECT start_station_id, {_YEAR} AS year, count(*) AS n_trips FROM trip_curated
           WHERE start_station_id IS NOT NULL AND {_TS} IS NOT NULL GROUP BY 1, 2)
SELECT c.start_station_id, c.year, c.n_trips, p.n_trips AS prev_trips, c.n_trips / p.n_trips - 1 AS growth
FROM c LEFT JOIN c AS p ON p.start_station_id = c.start_station_id AND p.year = c.year - 1
"""

STATION_BUSIEST_HOUR_SQL = f"""
WITH h AS (SELECT start_station_id, hour({_TS}) AS hour, count(*) AS n FROM trip_curated
           WHERE start_station_id IS NOT NULL AND {_TS} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY start_station_id ORDER BY n DESC, hour) AS rk,
             sum(n) OVER (PARTITION BY start_station_id) AS total FROM h)
SELECT start_station_id, CAST(hour AS INTEGER) AS busiest_hour, n AS n_departures,
       CAST(total AS BIGINT) AS n_total, n / total AS share FROM r WHERE rk = 1
"""

TRIP_DURATION_HISTOGRAM_SQL = f"""
SELECT {_YEAR} AS year,
       CASE WHEN tripduration IS NULL THEN 'missing' WHEN tripduration < 0 THEN 'negative'
            WHEN tripduration < 300 THEN '0-5m' WHEN tripduration < 600 THEN '5-10m'
            WHEN tripduration < 1200 THEN '10-20m' WHEN tripduration < 1800 THEN '20-30m'
            WHEN tripduration < 3600 THEN '30-60m' WHEN tripduration < 7200 THEN '1-2h'
            WHEN tripduration < 86400 THEN '2-24h' ELSE '1d+' END AS bucket,
       count(*) AS n_trips
FROM trip_curated GROUP BY 1, 2
"""

USAGE_ROLLUP_SQL = f"""
WITH t AS (SELECT {_YEAR} AS year, CAST(month({_TS}) AS INTEGER) AS month, {_UT} AS user_type, tripduration
           FROM trip_curated WHERE {_TS} IS NOT NULL)
SELECT CAST(CASE grouping(year, month, user_type) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END AS INTEGER) AS level,
       year, month, user_type, count(*) AS n_trips, sum(tripduration) AS sum_duration
FROM t GROUP BY ROLLUP (year, month, user_type)
"""

STATION_NAME_CONFLICTS_SQL = """
WITH o AS (
  SELECT start_station_id AS id, start_station_name AS name FROM trip_curated
  UNION ALL SELECT end_station_id, end_station_name FROM trip_curated),
p AS (SELECT id, name, count(*) AS n FROM o WHERE id IS NOT NULL AND name IS NOT NULL GROUP BY 1, 2)
SELECT 'id' AS kind, CAST(id AS VARCHAR) AS key_value, list_sort(list(name)) AS variants,
       CAST(sum(n) AS BIGINT) AS n_observations
FROM p GROUP BY id HAVING count(*) > 1
UNION ALL
SELECT 'name', name, list_sort(list(CAST(id AS VARCHAR))), CAST(sum(n) AS BIGINT)
FROM p GROUP BY name HAVING count(*) > 1
"""

IMPLAUSIBLE_TRIPS_SQL = f"""
WITH t AS (SELECT {_YEAR} AS year, tripduration AS d, {_DIST} AS km,
                  coalesce(start_station_latitude = 0.0, false) OR coalesce(start_station_longitude = 0.0, false)
                  OR coalesce(end_station_latitude = 0.0, false) OR coalesce(end_station_longitude = 0.0, false) AS zero
           FROM trip_curated),
f AS (
  SELECT year, 'negative_duration' AS flag FROM t WHERE d < 0
  UNION ALL SELECT year, 'over_one_day' FROM t WHERE d > 86400
  UNION ALL SELECT year, 'zero_coordinates' FROM t WHERE zero
  UNION ALL SELECT year, 'too_fast' FROM t WHERE d > 0 AND km / (d / 3600.0) > 40)
SELECT year, flag, count(*) AS n_trips FROM f GROUP BY 1, 2
"""

GREAT_CIRCLE_DISTANCE_SQL = f"""
SELECT start_station_latitude, start_station_longitude, end_station_latitude, end_station_longitude,
       {_DIST} AS trip_distance FROM trip_curated
"""

BIKE_YEAR_USAGE_SQL = f"""
WITH t AS (SELECT *, {_YEAR} AS year FROM trip_curated WHERE bikeid IS NOT NULL),
s AS (SELECT bikeid, year, start_station_id AS st FROM t UNION ALL SELECT bikeid, year, end_station_id FROM t),
a AS (SELECT bikeid, year, count(*) AS n_trips,
             CAST(coalesce(sum(CASE WHEN tripduration BETWEEN 0 AND 86400 THEN tripduration END), 0) AS BIGINT) AS ride_seconds,
             coalesce(sum({_DIST}), 0.0) AS distance_km
      FROM t GROUP BY 1, 2),
b AS (SELECT bikeid, year, count(DISTINCT st) AS n_stations FROM s GROUP BY 1, 2)
SELECT a.bikeid, a.year, a.n_trips, a.ride_seconds, a.distance_km, b.n_stations
FROM a JOIN b ON a.bikeid = b.bikeid AND a.year IS NOT DISTINCT FROM b.year
"""

BIKE_LAST_SEEN_SQL = f"""
WITH t AS (SELECT *, {_TS} AS s, {_r.wall_clock('stoptime')} AS e FROM trip_curated
           WHERE bikeid IS NOT NULL AND {_TS} IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY bikeid ORDER BY s DESC, e DESC NULLS LAST,
                                   end_station_id DESC NULLS LAST, end_station_name DESC NULLS LAST) AS rk,
             count(*) OVER (PARTITION BY bikeid) AS n FROM t)
SELECT bikeid, s AS last_start, e AS last_stop, end_station_id AS last_station_id,
       end_station_name AS last_station_name, n AS n_trips FROM r WHERE rk = 1
"""

APPROX_DURATION_PERCENTILES_SQL = f"""
SELECT start_station_id, {_YEAR} AS year, count(*) AS n,
       list_sort(list(tripduration))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50_duration,
       list_sort(list(tripduration))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90_duration,
       list_sort(list(tripduration))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99_duration
FROM trip_curated WHERE tripduration IS NOT NULL GROUP BY 1, 2
"""

STATION_HOURLY_NET_FLOW_SQL = f"""
WITH e AS (
  SELECT start_station_id AS station_id, {_TS} AS ts, 1 AS dep, 0 AS arr FROM trip_curated
  UNION ALL
  SELECT end_station_id, {_r.wall_clock('stoptime')}, 0, 1 FROM trip_curated)
SELECT station_id, CAST(isodow(ts) AS INTEGER) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM e WHERE station_id IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
"""
