"""Reports that follow each bike or station through time.

They order each bike's (or station's) trips by time, using the bucketed sequence
operators so a very busy bike or station is spread over many tasks (one per month).
Overlapping trips are counted from running counts over start and stop events, never by
pairing trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.functions.time import parse_wall_clock
from pedalwork.operators.sequence import previous_in_order, running_aggregate
from pedalwork.plans import reference_sql as _r
from pedalwork.plans.trip_time import with_start
from pedalwork.plans.trips import CURATED_COLUMNS, CURATED_SCHEMA
from pedalwork.session import read_table


def _month(c: str):
    return F.trunc(F.to_date(F.col(c)), "month")


def bike_rebalancing_moves(curated: DataFrame) -> DataFrame:
    """Moves of bikes between trips: where a bike's next trip starts at a station other
    than where its previous trip ended, counted per year of the next trip."""
    t = with_start(curated.dropDuplicates(CURATED_COLUMNS)).filter(
        F.col("bikeid").isNotNull() & F.col("start_ts").isNotNull()
    )
    order = ["start_ts", "start_station_id", "end_station_id", "tripduration"]
    p = previous_in_order(t, ["bikeid"], order, ["end_station_id"], _month("start_ts"))
    moves = p.filter(
        F.col("prev_end_station_id").isNotNull()
        & F.col("start_station_id").isNotNull()
        & (F.col("prev_end_station_id") != F.col("start_station_id"))
    )
    return moves.groupBy(
        "year",
        F.col("prev_end_station_id").alias("from_station_id"),
        F.col("start_station_id").alias("to_station_id"),
    ).agg(F.count(F.lit(1)).alias("n_moves"))


def bike_overlaps(curated: DataFrame) -> DataFrame:
    """Bikes on two trips at once: overlapping pairs and the earliest overlap start.

    Pairs that do *not* overlap are those where one trip stops no later than the other
    starts; their number is a running count of stop events up to each start event. The
    overlapping pairs are all pairs minus those. The earliest overlap start is the first
    trip start that precedes the latest stop of the trips that began before it.
    """
    t = (
        curated.dropDuplicates(CURATED_COLUMNS)
        .select(
            "bikeid",
            parse_wall_clock(F.col("starttime")).alias("start_ts"),
            parse_wall_clock(F.col("stoptime")).alias("stop_ts"),
            F.xxhash64(*CURATED_COLUMNS).alias("row_hash"),
        )
        .filter(
            F.col("bikeid").isNotNull()
            & F.col("start_ts").isNotNull()
            & F.col("stop_ts").isNotNull()
            & (F.col("stop_ts") > F.col("start_ts"))
        )
    )
    ran = running_aggregate(
        t, ["bikeid"], ["start_ts", "stop_ts", "row_hash"], "stop_ts", _month("start_ts"),
        "max_earlier_stop", how="max", include_current=False,
    )
    first = ran.groupBy("bikeid").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.when(F.col("max_earlier_stop") > F.col("start_ts"), F.col("start_ts"))).alias("first_overlap_start"),
    )
    events = t.select(
        "bikeid",
        F.explode(
            F.array(
                F.struct(F.col("stop_ts").alias("time"), F.lit(0).alias("kind"), F.lit(1).alias("is_stop")),
                F.struct(F.col("start_ts").alias("time"), F.lit(1).alias("kind"), F.lit(0).alias("is_stop")),
            )
        ).alias("e"),
    ).select("bikeid", "e.*")
    counted = running_aggregate(events, ["bikeid"], ["time", "kind"], "is_stop", _month("time"), "stops_so_far")
    disjoint = counted.filter(F.col("kind") == 1).groupBy("bikeid").agg(
        F.sum("stops_so_far").alias("disjoint_pairs")
    )
    n = F.col("n")
    return (
        first.join(disjoint, "bikeid")
        .select(
            "bikeid",
            (n * (n - 1) / 2 - F.col("disjoint_pairs")).cast("bigint").alias("n_pairs"),
            "first_overlap_start",
        )
        .filter(F.col("n_pairs") > 0)
    )


def name_key(c):
    """A station name compared loosely: white-space runs (no-break space included) made
    one blank, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))


def station_history(curated: DataFrame) -> DataFrame:
    """Versions of each station's name over time, with validity intervals.

    A version is a maximal run of consecutive observations (in start-time order) whose
    loosely compared names agree; its name is the run's most frequent exact spelling.
    """
    return name_versions(with_start(curated))


def name_versions(trips: DataFrame) -> DataFrame:
    """``station_history`` of trips whose start time is already parsed (``start_ts``)."""
    obs = trips.filter(
        F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull() & F.col("start_ts").isNotNull()
    ).select(
        F.col("start_station_id").alias("station_id"),
        F.col("start_station_name").alias("name"),
        "start_ts",
        name_key(F.col("start_station_name")).alias("name_key"),
    )
    order = ["start_ts", "name_key"]
    p = previous_in_order(obs, ["station_id"], order, ["name_key"], _month("start_ts"))
    p = p.withColumn(
        "boundary", F.when(F.col("prev_name_key").eqNullSafe(F.col("name_key")), 0).otherwise(1)
    )
    runs = running_aggregate(p, ["station_id"], order, "boundary", _month("start_ts"), "run")
    spellings = runs.groupBy("station_id", "run", "name").agg(
        F.count(F.lit(1)).alias("n"), F.min("start_ts").alias("t")
    )
    versions = spellings.groupBy("station_id", "run").agg(
        F.min("t").alias("valid_from"),
        F.sum("n").cast("bigint").alias("n_trips"),
        F.min_by("name", F.struct((-F.col("n")).alias("n"), F.col("name").alias("s"))).alias("name"),
    )
    # One row per version, so each station's window is small.
    w = Window.partitionBy("station_id").orderBy("run")
    return versions.select(
        "station_id", "valid_from", F.lead("valid_from").over(w).alias("valid_to"), "name", "n_trips"
    )


def run_bike_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_rebalancing_moves(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_bike_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    return bike_overlaps(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return station_history(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


# ---------------------------------------------------------------------------------------
# Reference statements (brute force where that is clearest), for checking against DuckDB.

_TS = _r.wall_clock("starttime")
_STOP = _r.wall_clock("stoptime")

BIKE_REBALANCING_MOVES_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trip_curated),
t AS (SELECT *, {_TS} AS s FROM d WHERE bikeid IS NOT NULL AND {_TS} IS NOT NULL),
p AS (SELECT *, lag(end_station_id) OVER (PARTITION BY bikeid ORDER BY s, start_station_id NULLS FIRST,
                                          end_station_id NULLS FIRST, tripduration NULLS FIRST) AS prev_end FROM t)
SELECT CAST(year(s) AS INTEGER) AS year, prev_end AS from_station_id, start_station_id AS to_station_id,
       count(*) AS n_moves
FROM p WHERE prev_end IS NOT NULL AND start_station_id IS NOT NULL AND prev_end <> start_station_id
GROUP BY 1, 2, 3
"""

BIKE_OVERLAPS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM trip_curated),
t AS (SELECT row_number() OVER () AS id, bikeid, {_TS} AS s, {_STOP} AS e FROM d),
u AS (SELECT * FROM t WHERE bikeid IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e > s),
p AS (SELECT a.bikeid, greatest(a.s, b.s) AS later FROM u a JOIN u b
      ON a.bikeid = b.bikeid AND a.id < b.id AND a.s < b.e AND b.s < a.e)
SELECT bikeid, count(*) AS n_pairs, min(later) AS first_overlap_start FROM p GROUP BY 1
"""

_WHITE = r"[\s\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"
_KEY = f"lower(trim(regexp_replace(start_station_name, '{_WHITE}', ' ', 'g')))"


def station_history_sql(trips: str, start: str) -> str:
    """The statement for a table of trips and an expression for their start time."""
    return f"""
WITH o AS (SELECT start_station_id AS station_id, start_station_name AS name, {start} AS s, {_KEY} AS k
           FROM {trips}
           WHERE start_station_id IS NOT NULL AND start_station_name IS NOT NULL AND {start} IS NOT NULL),
b AS (SELECT *, CASE WHEN lag(k) OVER (PARTITION BY station_id ORDER BY s, k) IS NOT DISTINCT FROM k
                     THEN 0 ELSE 1 END AS boundary FROM o),
r AS (SELECT *, sum(boundary) OVER (PARTITION BY station_id ORDER BY s, k
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run FROM b),
sp AS (SELECT station_id, run, name, count(*) AS n FROM r GROUP BY 1, 2, 3),
best AS (SELECT station_id, run, arg_min(name, (-n, name)) AS name FROM sp GROUP BY 1, 2),
v AS (SELECT station_id, run, min(s) AS valid_from, count(*) AS n_trips FROM r GROUP BY 1, 2)
SELECT v.station_id, v.valid_from, lead(v.valid_from) OVER (PARTITION BY v.station_id ORDER BY v.run) AS valid_to,
       best.name, v.n_trips
FROM v JOIN best USING (station_id, run)
"""


STATION_HISTORY_SQL = station_history_sql("trip_curated", _TS)
