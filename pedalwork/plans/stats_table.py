"""A station/year statistics table maintained by merging deliveries.

Instead of recomputing all history, each delivery's rows are reduced to mergeable
partial statistics (counts, sums, minima, maxima) and merged into the table by key. The
table is stored as numbered versions; each version holds the merged statistics and the
log of deliveries merged so far, written together, so a delivery that is merged again is
recognised and skipped. A version becomes current only when both parts are written.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pedalwork.functions.time import utc_date
from pedalwork.operators.aggregate import partial_stats
from pedalwork.operators.mapping import load_mapping, mapped_columns
from pedalwork.plans import reference_sql as _r
from pedalwork.plans.trips import STATS_KEYS, trip_features
from pedalwork.session import new_work_dir, read_table, shared_dir

MEASURES = {"duration": "trip_duration", "distance": "trip_distance"}

# Column names of the maintained table, in order.
TABLE_COLUMNS = [
    "start_station_name", "measurement_year", "n_trips",
    "n_duration", "sum_duration", "min_trip_duration", "max_trip_duration",
    "n_distance", "sum_distance", "min_trip_distance", "max_trip_distance",
]

LOG_SCHEMA = T.StructType([T.StructField("delivery", T.StringType())])


def _version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:08d}"


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions whose commit marker exists, found through the Hadoop file system API."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), "log/_SUCCESS")
            if fs.exists(marker):
                versions.append(int(name[1:]))
    return sorted(versions)


def delivery_partials(rows: DataFrame) -> DataFrame:
    """Partial statistics per delivery and station/year key from typed trip rows with a
    ``delivery`` column."""
    features = trip_features(rows, carry=("delivery",))
    p = partial_stats(features, ["delivery", *STATS_KEYS], MEASURES)
    return p.select(
        "delivery", *STATS_KEYS, "n_trips",
        "n_duration", "sum_duration", F.col("min_duration").alias("min_trip_duration"),
        F.col("max_duration").alias("max_trip_duration"),
        "n_distance", "sum_distance", F.col("min_distance").alias("min_trip_distance"),
        F.col("max_distance").alias("max_trip_distance"),
    )


class StationYearStatsTable:
    """The maintained statistics table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def current_version(self) -> int | None:
        versions = _committed_versions(self.spark, self.root)
        return versions[-1] if versions else None

    def read(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], _table_schema())
        return self.spark.read.schema(_table_schema()).parquet(f"{_version_path(self.root, v)}/stats")

    def merged_deliveries(self) -> DataFrame:
        v = self.current_version()
        if v is None:
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).parquet(f"{_version_path(self.root, v)}/log")

    def merge(self, rows: DataFrame, today: date | None = None) -> int | None:
        """Merge the closed deliveries among typed trip rows; return the current version.

        ``rows`` carry a ``delivery`` column with the UTC date on which they landed. More
        files may land on ``today`` (by default the present day in UTC), so deliveries from
        then on wait for a later merge. Deliveries in the log are left out: only their dates
        are read, no trips, and merging them again changes nothing.
        """
        today = today or datetime.now(timezone.utc).date()
        done = self.merged_deliveries()
        closed = rows.filter(F.col("delivery") < F.lit(today.isoformat()))
        new = closed.select("delivery").distinct().join(done, "delivery", "left_anti")
        days = sorted(row.delivery for row in new.collect())  # one date per day
        if not days:
            return self.current_version()
        # The new rows are read once: their partials (one row per delivery, station and
        # year) are materialised, and everything else works from them.
        shared_dir(self.spark)
        new_deliveries = self.spark.createDataFrame([(day,) for day in days], LOG_SCHEMA)
        fresh = closed.filter(F.col("delivery") >= F.lit(days[0])).join(F.broadcast(new_deliveries), "delivery", "left_semi")
        per_delivery = delivery_partials(fresh).checkpoint()
        partials = per_delivery.drop("delivery")
        merged = (
            self.read()
            .unionByName(partials)
            .groupBy(*STATS_KEYS)
            .agg(
                F.sum("n_trips").cast("bigint").alias("n_trips"),
                F.sum("n_duration").cast("bigint").alias("n_duration"),
                F.sum("sum_duration").cast("bigint").alias("sum_duration"),
                F.min("min_trip_duration").alias("min_trip_duration"),
                F.max("max_trip_duration").alias("max_trip_duration"),
                F.sum("n_distance").cast("bigint").alias("n_distance"),
                F.sum("sum_distance").alias("sum_distance"),
                F.min("min_trip_distance").alias("min_trip_distance"),
                F.max("max_trip_distance").alias("max_trip_distance"),
            )
        )
        current = self.current_version()
        version = 0 if current is None else current + 1
        path = _version_path(self.root, version)
        merged.write.mode("overwrite").parquet(f"{path}/stats")
        # The log is written last: its commit marker makes the version current.
        done.unionByName(new_deliveries).write.mode("overwrite").parquet(f"{path}/log")
        return version


def _table_schema() -> T.StructType:
    return T.StructType(
        [
            T.StructField("start_station_name", T.StringType()),
            T.StructField("measurement_year", T.IntegerType()),
            T.StructField("n_trips", T.LongType()),
            T.StructField("n_duration", T.LongType()),
            T.StructField("sum_duration", T.LongType()),
            T.StructField("min_trip_duration", T.LongType()),
            T.StructField("max_trip_duration", T.LongType()),
            T.StructField("n_distance", T.LongType()),
            T.StructField("sum_distance", T.DoubleType()),
            T.StructField("min_trip_distance", T.DoubleType()),
            T.StructField("max_trip_distance", T.DoubleType()),
        ]
    )


def typed_deliveries(raw: DataFrame, mappings: DataFrame) -> DataFrame:
    """Typed trip rows with their delivery: the UTC date on which their file landed."""
    rules = load_mapping(mappings, "trips")
    delivery = utc_date(F.col("landed_at")).cast("string").alias("delivery")
    return raw.select(delivery, *mapped_columns(raw, rules))


def run_station_year_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the table over the landed deliveries and read it.

    The earliest delivery is merged as on the day after it landed, then those that followed,
    then all again (a no-op), which leaves the table equal to one batch over every row.
    """
    rows = typed_deliveries(read_table(spark, data_dir, "trip_landing"), read_table(spark, data_dir, "field_mappings"))
    table = StationYearStatsTable(spark, f"{new_work_dir(spark, 'station_year_stats_upsert')}/table")
    earliest = rows.agg(F.min("delivery")).first()[0]
    if earliest:
        table.merge(rows, today=date.fromisoformat(earliest) + timedelta(days=1))
    table.merge(rows)
    table.merge(rows)
    return table.read().select(*TABLE_COLUMNS)


# Reference statement of the maintained table (one batch over all rows), for DuckDB.
STATION_YEAR_STATS_UPSERT_SQL = """
WITH t AS (SELECT start_station_name, {year} AS measurement_year, tripduration AS d, {dist} AS km
           FROM {typed})
SELECT start_station_name, measurement_year, count(*) AS n_trips,
       count(d) AS n_duration, CAST(sum(d) AS BIGINT) AS sum_duration, min(d) AS min_trip_duration,
       max(d) AS max_trip_duration, count(km) AS n_distance, sum(km) AS sum_distance,
       min(km) AS min_trip_distance, max(km) AS max_trip_distance
FROM t GROUP BY 1, 2
""".format(
    year=_r.date_prefix_year("starttime"), dist=_r.curated_trip_distance(), typed=_r.typed_raw_trips()
)
