"""Jobs and checks over the raw landed trip rows.

Raw rows carry their delivery (``file_name``, ``line_number``, ``landed_at``) and fifteen
text columns exactly as exported. These jobs type them by the declarative mapping, find
values that would not load, profile and de-duplicate them, audit deliveries and draw
samples, all as distributed plans over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.functions.text import canonical_type, fails_type
from pedalwork.functions.time import (
    date_prefix_year,
    epoch_micros_of_date,
    parse_wall_clock,
    year_with_us_fallback,
)
from pedalwork.operators.mapping import FieldRule, apply_mapping, load_mapping, mark_failures, source_column
from pedalwork.operators.schema import infer_schema, resolve_choice
from pedalwork.plans import reference_sql as _r
from pedalwork.plans.trips import DELIVERY_COLUMNS, RAW_DATABASE, RAW_TABLE
from pedalwork.session import new_work_dir, read_table, table_path
from pedalwork.sinks import write_parquet
from pedalwork.sources.catalog import register_table, scan_table


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trip_landing")


def _trip_rules(spark: SparkSession, data_dir: str) -> list[FieldRule]:
    return load_mapping(read_table(spark, data_dir, "field_mappings"), "trips")


def raw_trip_columns(df: DataFrame) -> list[str]:
    """The exported trip columns of a landing table: everything but delivery columns."""
    return [c for c in df.columns if c not in DELIVERY_COLUMNS]


def _q(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


# ---------------------------------------------------------------------------------------
# Typing and validation


def event_years(raw: DataFrame) -> DataFrame:
    """Calendar year of each start time: the date-prefix rule, and with US fallbacks."""
    return raw.select(
        "file_name",
        "line_number",
        "starttime",
        date_prefix_year(F.col("starttime")).cast("int").alias("year_default"),
        year_with_us_fallback(F.col("starttime")).cast("int").alias("year_with_formats"),
    )


def birth_year_choice(raw: DataFrame) -> DataFrame:
    """The mixed-type birth year resolved into one typed column or a struct of kinds."""
    resolved = resolve_choice(raw.select("file_name", "line_number", "birth_year"), ["birth_year"])
    return resolved.withColumnRenamed("birth_year", "birth_year_resolved")


def quarantine_marks(raw: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Per raw row: the first column whose value does not convert, its text, and the
    number of failing columns (0 for a loadable row)."""
    return mark_failures(raw, rules).select("file_name", "line_number", "failed_column", "failed_value", "n_failed")


def column_profile(raw: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Per raw column: rows, NULLs, values failing the mapped type, distinct texts and
    text lengths.

    The columns are unpivoted into (column, value) pairs, reduced to distinct values with
    counts (a partial aggregate absorbs hot values) and then summarised per column.
    """
    columns = raw_trip_columns(raw)
    target = {}
    for r in rules:
        name = source_column(raw, r.source_name)
        if name is not None:
            target[name] = canonical_type(r.target_type)
    cells = F.array(
        *[
            F.struct(
                F.lit(i).alias("ordinal"),
                F.lit(c).alias("column_name"),
                F.lit(target.get(c, "string")).alias("target_type"),
                _q(c).alias("value"),
                fails_type(_q(c), target.get(c, "string")).alias("fails"),
            )
            for i, c in enumerate(columns)
        ]
    )
    values = raw.select(F.inline(cells))
    distinct = values.groupBy("ordinal", "column_name", "target_type", "value").agg(
        F.count(F.lit(1)).alias("n"), F.first("fails").alias("fails")
    )
    length = F.length("value")
    return (
        distinct.groupBy("ordinal", "column_name", "target_type")
        .agg(
            F.sum("n").cast("bigint").alias("n_rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_null"),
            F.coalesce(F.sum(F.when(F.col("fails"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_failed"),
            F.count("value").alias("n_distinct"),
            F.min(length).cast("int").alias("min_length"),
            F.max(length).cast("int").alias("max_length"),
        )
        .drop("ordinal")
    )


# ---------------------------------------------------------------------------------------
# Repeats, deliveries and lateness


def dedupe_landing(raw: DataFrame) -> DataFrame:
    """One row per distinct raw trip: its earliest delivery and the number of copies.

    Grouping on all trip columns treats NULL as equal to NULL; the earliest copy is the
    smallest (landed_at, file_name, line_number). Partial aggregation means a trip that
    is repeated many times costs one row per task before the shuffle.
    """
    key = F.struct("landed_at", "file_name", "line_number")
    return (
        raw.groupBy(*[_q(c) for c in raw_trip_columns(raw)])
        .agg(F.min(key).alias("k"), F.count(F.lit(1)).alias("copies"))
        .select("k.file_name", "k.line_number", "k.landed_at", "copies")
    )


def file_ingest_audit(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, repeated lines, unparsable start times, start-time span."""
    lines = raw.groupBy("file_name", "landed_at", *[_q(c) for c in raw_trip_columns(raw)]).agg(
        F.count(F.lit(1)).alias("n")
    )
    start = parse_wall_clock(F.col("starttime"))
    return lines.groupBy("file_name").agg(
        F.first("landed_at").alias("landed_at"),
        F.sum("n").cast("bigint").alias("n_rows"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("n_repeated_lines"),
        F.coalesce(F.sum(F.when(start.isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("n_bad_start"),
        F.min(start).alias("min_start"),
        F.max(start).alias("max_start"),
    )


def late_arrival_report(raw: DataFrame, late_days: float = 31.0) -> DataFrame:
    """Per trip month: rows, rows landed more than ``late_days`` after the month ended,
    and the worst delay in days. Month ends are read as UTC instants."""
    start = parse_wall_clock(F.col("starttime"))
    t = raw.select(F.trunc(F.to_date(start), "month").alias("trip_month"), "landed_at").filter(
        F.col("trip_month").isNotNull()
    )
    month_end = epoch_micros_of_date(F.add_months("trip_month", 1))
    delay = (F.unix_micros("landed_at") - month_end) / F.lit(86_400_000_000.0)
    return t.groupBy("trip_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(delay > late_days).alias("n_late"),
        F.max(delay).alias("max_delay_days"),
    )


# ---------------------------------------------------------------------------------------
# Sketch-style summaries and samples


def heavy_hitter_stations(raw: DataFrame, report_share: float = 0.015) -> DataFrame:
    """Start station names holding at least ``report_share`` of all named trips.

    Counts are exact: a grouped count with partial aggregation keeps one row per distinct
    name and task, so even the hottest station never concentrates in one task. The total
    is a single number fetched before the filter.
    """
    named = raw.filter(F.col("start_station_name").isNotNull())
    counts = named.groupBy("start_station_name").agg(F.count(F.lit(1)).alias("est_count"))
    total = counts.agg(F.sum("est_count")).first()[0] or 0
    return counts.filter(F.col("est_count") >= F.lit(report_share * total)).select(
        "start_station_name",
        "est_count",
        (F.col("est_count") / F.lit(float(total) if total else None)).alias("share"),
    )


def _uniform(seed: int, *cols) -> Column:
    """A deterministic pseudo-random number in [0, 1) from row identity and a seed."""
    h = F.xxhash64(F.lit(seed), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_sample(raw: DataFrame, per_stratum: int = 1000, seed: int = 42) -> DataFrame:
    """About ``per_stratum`` raw rows per start year; each row kept independently.

    A stratum of ``n`` rows keeps each row with probability ``min(1, per_stratum / n)``.
    Stratum sizes come from a grouped count whose size is bounded by the number of
    calendar years; it is joined back by broadcast. The row's random draw is a hash of
    its identity and the seed, so a seed repeats the sample on any partitioning.
    """
    t = raw.select("file_name", "line_number", F.year(parse_wall_clock(F.col("starttime"))).cast("int").alias("year"))
    sizes = t.groupBy(F.col("year").alias("stratum")).agg(F.count(F.lit(1)).alias("n"))
    p = F.least(F.lit(1.0), F.lit(float(per_stratum)) / F.col("n"))
    return (
        t.join(F.broadcast(sizes), t["year"].eqNullSafe(sizes["stratum"]))
        .filter(_uniform(seed, F.col("file_name"), F.col("line_number")) < p)
        .select("file_name", "line_number", "year")
        .dropDuplicates(["file_name", "line_number"])
    )


# ---------------------------------------------------------------------------------------
# Entry points over a table folder


def run_event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return event_years(_landing(spark, data_dir))


def run_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _landing(spark, data_dir)
    return infer_schema(raw, raw_trip_columns(raw))


def run_resolve_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return birth_year_choice(_landing(spark, data_dir))


def run_apply_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_mapping(_landing(spark, data_dir), _trip_rules(spark, data_dir))


def run_catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed trip rows as an external catalog table and scan it by name."""
    name = register_table(spark, RAW_DATABASE, RAW_TABLE, table_path(data_dir, "trip_landing"), "parquet")
    return scan_table(spark, name)


def quarantine_job(raw: DataFrame, rules: list[FieldRule], curated_path: str, quarantine_path: str, marks_path: str) -> str:
    """Write loadable rows (typed) to ``curated_path``, failing rows (raw, with their first
    failure) to ``quarantine_path`` and the per-row marks to ``marks_path``.

    Each output is its own scan of the raw rows with the checks fused into it; caching
    the classified rows instead would hold a copy of the whole input for the three
    writes, which costs more than re-reading the columns.
    """
    marked = mark_failures(raw, rules)
    write_parquet(apply_mapping(marked.filter(F.col("n_failed") == 0), rules), curated_path, "errorifexists")
    write_parquet(marked.filter(F.col("n_failed") > 0), quarantine_path, "errorifexists")
    marks = marked.select("file_name", "line_number", "failed_column", "failed_value", "n_failed")
    write_parquet(marks, marks_path, "errorifexists")
    return marks_path


def run_trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split landed trip rows into a curated folder and a quarantine folder; return the
    per-row marks."""
    work = new_work_dir(spark, "trip_quarantine")
    marks = quarantine_job(
        _landing(spark, data_dir), _trip_rules(spark, data_dir),
        f"{work}/curated", f"{work}/quarantine", f"{work}/marks",
    )
    return spark.read.parquet(marks)


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(_landing(spark, data_dir), _trip_rules(spark, data_dir))


def run_dedupe_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_landing(_landing(spark, data_dir))


def run_file_ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_ingest_audit(_landing(spark, data_dir))


def run_late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_report(_landing(spark, data_dir))


def run_heavy_hitter_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return heavy_hitter_stations(_landing(spark, data_dir))


def run_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return stratified_sample(_landing(spark, data_dir))


def run_curate_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trips with their start year, written as a year-partitioned dataset."""
    raw = _landing(spark, data_dir)
    typed = apply_mapping(raw, _trip_rules(spark, data_dir))
    typed = typed.withColumn("year", F.year(parse_wall_clock(F.col("starttime"))).cast("int"))
    work = new_work_dir(spark, "curate_partitioned")
    path = write_parquet(typed, f"{work}/curated", mode="overwrite", partition_by=("year",))
    return spark.read.parquet(path).select(*typed.columns)


# ---------------------------------------------------------------------------------------
# Reference statements, for checking against DuckDB.

_RAW = [
    "tripduration", "starttime", "stoptime", "start_station_id", "start_station_name",
    "start_station_latitude", "start_station_longitude", "end_station_id", "end_station_name",
    "end_station_latitude", "end_station_longitude", "bikeid", "usertype", "birth_year", "gender",
]
_BIGINT = {"tripduration", "start_station_id", "end_station_id", "bikeid", "birth_year", "gender"}
_DOUBLE = {"start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"}


def _fails_sql(c: str) -> str:
    if c in _BIGINT:
        return f"({c} IS NOT NULL AND {_r.bigint_of_text(c)} IS NULL)"
    if c in _DOUBLE:
        return f"({c} IS NOT NULL AND {_r.double_of_text(c)} IS NULL)"
    return "false"


def _source_name(c: str) -> str:
    return c.replace("_", " ") if c.startswith(("start_", "end_")) or c == "birth_year" else c


EVENT_YEAR_SQL = f"""
SELECT file_name, line_number, starttime,
       {_r.date_prefix_year('starttime')} AS year_default,
       coalesce({_r.date_prefix_year('starttime')},
                CASE WHEN regexp_full_match(trim(starttime), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}(:[0-9]{{2}})?')
                     THEN CAST(year({_r.wall_clock('starttime')}) AS INTEGER) END) AS year_with_formats
FROM trip_landing
"""

APPLY_MAPPING_SQL = f"SELECT * FROM {_r.typed_raw_trips()}"

CATALOG_SCAN_SQL = "SELECT * FROM trip_landing"

TRIP_QUARANTINE_SQL = (
    "SELECT file_name, line_number, "
    + "CASE "
    + " ".join(f"WHEN {_fails_sql(c)} THEN '{_source_name(c)}'" for c in _RAW if c in _BIGINT | _DOUBLE)
    + " END AS failed_column, CASE "
    + " ".join(f"WHEN {_fails_sql(c)} THEN {c}" for c in _RAW if c in _BIGINT | _DOUBLE)
    + " END AS failed_value, CAST("
    + " + ".join(f"CAST({_fails_sql(c)} AS INTEGER)" for c in _RAW if c in _BIGINT | _DOUBLE)
    + " AS INTEGER) AS n_failed FROM trip_landing"
)

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, '{'bigint' if c in _BIGINT else 'double' if c in _DOUBLE else 'string'}' AS target_type,
       count(*) AS n_rows, count(*) - count({c}) AS n_null,
       count(*) FILTER (WHERE {_fails_sql(c)}) AS n_failed, count(DISTINCT {c}) AS n_distinct,
       CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length
FROM trip_landing"""
    for c in _RAW
)

_ALL_RAW = ", ".join(_RAW)

DEDUPE_LANDING_SQL = f"""
WITH r AS (
  SELECT file_name, line_number, landed_at,
         row_number() OVER (PARTITION BY {_ALL_RAW} ORDER BY landed_at, file_name, line_number) AS rk,
         count(*) OVER (PARTITION BY {_ALL_RAW}) AS copies
  FROM trip_landing)
SELECT file_name, line_number, landed_at, copies FROM r WHERE rk = 1
"""

FILE_INGEST_AUDIT_SQL = f"""
WITH d AS (SELECT file_name, count(*) AS n FROM (SELECT DISTINCT file_name, {_ALL_RAW} FROM trip_landing) GROUP BY 1)
SELECT t.file_name, any_value(t.landed_at) AS landed_at, count(*) AS n_rows,
       count(*) - any_value(d.n) AS n_repeated_lines,
       count(*) FILTER (WHERE {_r.wall_clock('t.starttime')} IS NULL) AS n_bad_start,
       min({_r.wall_clock('t.starttime')}) AS min_start, max({_r.wall_clock('t.starttime')}) AS max_start
FROM trip_landing t JOIN d USING (file_name) GROUP BY 1
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('month', {_r.wall_clock('starttime')}) AS DATE) AS trip_month, landed_at
           FROM trip_landing),
d AS (SELECT trip_month,
             (epoch_us(landed_at) - epoch_us(CAST(trip_month + INTERVAL 1 MONTH AS TIMESTAMP))) / 86400000000.0 AS delay
      FROM t WHERE trip_month IS NOT NULL)
SELECT trip_month, count(*) AS n_rows, count(*) FILTER (WHERE delay > 31) AS n_late, max(delay) AS max_delay_days
FROM d GROUP BY 1
"""

CURATE_PARTITIONED_SQL = (
    f"SELECT *, {_r.wall_clock_year('starttime')} AS year FROM {_r.typed_raw_trips()}"
)
