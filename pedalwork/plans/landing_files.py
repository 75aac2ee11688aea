"""Checks over the landing-zone listing: the run's go/no-go manifest and header drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.operators.mapping import FieldRule, load_mapping
from pedalwork.session import new_work_dir, read_table
from pedalwork.sinks import write_parquet
from pedalwork.sources.landing import is_data_file, landing_manifest

TRIPS_PREFIX = "landing/trips/"


def normalized_name(c: Column) -> Column:
    """A header name without a byte-order mark, surrounding quotes or blanks, lower-cased."""
    c = F.regexp_replace(c, "^\ufeff", "")
    c = F.regexp_replace(c, '^"|"$', "")
    return F.lower(F.regexp_replace(c, " ", ""))


def normalized_text(name: str) -> str:
    name = name.removeprefix("\ufeff")
    if name.startswith('"'):
        name = name[1:]
    if name.endswith('"'):
        name = name[:-1]
    return name.replace(" ", "").lower()


def header_status(header: Column, expected: list[str]) -> Column:
    """'exact', 'renamed', 'reordered' or 'invalid' for a CSV header line.

    ``exact``: the expected names joined by commas; ``renamed``: equal after normalising
    each name; ``reordered``: the same normalised names in another order; anything else,
    including a missing header, is ``invalid``.
    """
    names = F.transform(F.split(header, ","), normalized_name)
    want = [normalized_text(n) for n in expected]
    want_arr = F.array(*[F.lit(n) for n in want])
    return (
        F.when(header.isNull(), F.lit("invalid"))
        .when(header == ",".join(expected), F.lit("exact"))
        .when(names == want_arr, F.lit("renamed"))
        .when(F.array_sort(names) == F.array(*[F.lit(n) for n in sorted(want)]), F.lit("reordered"))
        .otherwise(F.lit("invalid"))
    )


def _checked_files(listing: DataFrame, rules: list[FieldRule], prefix: str) -> DataFrame:
    expected = [r.source_name for r in rules]
    path, size, h = F.col("file_path"), F.col("size_bytes"), F.col("header_line")
    return listing.filter(path.startswith(prefix) & is_data_file(path, size)).select(
        "file_path",
        "size_bytes",
        header_status(h, expected).alias("header_status"),
        F.when(h.isNotNull(), F.size(F.split(h, ","))).cast("int").alias("n_columns"),
    )


def header_check(listing: DataFrame, rules: list[FieldRule], prefix: str = TRIPS_PREFIX) -> DataFrame:
    """Per landed data file under ``prefix``: header status against the mapping and the
    number of comma-separated fields."""
    return _checked_files(listing, rules, prefix).drop("size_bytes")


def quarantined_files(checks: DataFrame) -> DataFrame:
    """Files that must be kept out of the read: reordered or invalid headers."""
    return checks.filter(F.col("header_status").isin("reordered", "invalid"))


def files_to_read(checks: DataFrame) -> DataFrame:
    """Files whose header matches the mapping by name (exact or renamed) and may be read."""
    return checks.filter(F.col("header_status").isin("exact", "renamed"))


def header_drift_by_month(listing: DataFrame, rules: list[FieldRule], prefix: str = TRIPS_PREFIX) -> DataFrame:
    """Files and bytes per delivery folder month (yyyyMM) and header status."""
    checks = _checked_files(listing, rules, prefix)
    month = F.regexp_extract(F.col("file_path"), "^" + prefix + "([0-9]{6})", 1)
    return checks.groupBy(month.alias("folder_month"), "header_status").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("size_bytes").cast("bigint").alias("bytes")
    )


def run_landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing_manifest(read_table(spark, data_dir, "landed_files"), TRIPS_PREFIX, ".csv")


def run_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every landed trip file's header; list failing files in a quarantine table."""
    rules = load_mapping(read_table(spark, data_dir, "field_mappings"), "trips")
    checks = header_check(read_table(spark, data_dir, "landed_files"), rules)
    write_parquet(quarantined_files(checks), f"{new_work_dir(spark, 'header_check')}/quarantine", "errorifexists")
    return checks


def run_header_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    rules = load_mapping(read_table(spark, data_dir, "field_mappings"), "trips")
    return header_drift_by_month(read_table(spark, data_dir, "landed_files"), rules)


# ---------------------------------------------------------------------------------------
# Reference statements, for checking against DuckDB.

_DATA_FILE = (
    "file_path LIKE 'landing/trips/%' AND file_path LIKE '%.csv' AND size_bytes > 0 "
    "AND NOT regexp_matches(regexp_extract(file_path, '([^/]*)$', 1), '^[_.]')"
)

LANDING_MANIFEST_SQL = f"SELECT file_path, size_bytes, modified_at FROM landed_files WHERE {_DATA_FILE}"

_EXPECTED = "'" + ",".join(
    ["tripduration", "starttime", "stoptime", "start station id", "start station name",
     "start station latitude", "start station longitude", "end station id", "end station name",
     "end station latitude", "end station longitude", "bikeid", "usertype", "birth year", "gender"]
) + "'"
_NORM = (
    "list_transform(string_split(header_line, ','), "
    "lambda x: lower(replace(regexp_replace(regexp_replace(x, '^' || chr(65279), ''), '^\"|\"$', '', 'g'), ' ', '')))"
)
_WANT = f"list_transform(string_split({_EXPECTED}, ','), lambda x: replace(x, ' ', ''))"

HEADER_CHECK_SQL = f"""
SELECT file_path,
       CASE WHEN header_line IS NULL THEN 'invalid'
            WHEN header_line = {_EXPECTED} THEN 'exact'
            WHEN {_NORM} = {_WANT} THEN 'renamed'
            WHEN list_sort({_NORM}) = list_sort({_WANT}) THEN 'reordered'
            ELSE 'invalid' END AS header_status,
       CAST(len(string_split(header_line, ',')) AS INTEGER) AS n_columns
FROM landed_files WHERE {_DATA_FILE}
"""

HEADER_DRIFT_BY_MONTH_SQL = f"""
WITH c AS ({HEADER_CHECK_SQL})
SELECT regexp_extract(c.file_path, '^landing/trips/([0-9]{{6}})', 1) AS folder_month, header_status,
       count(*) AS n_files, CAST(sum(l.size_bytes) AS BIGINT) AS bytes
FROM c JOIN landed_files l USING (file_path) GROUP BY 1, 2
"""
