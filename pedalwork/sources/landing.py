"""Landing-zone listings: which raw objects arrived, and may a run proceed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

LISTING_SCHEMA = "file_path string, size_bytes bigint, modified_at timestamp"


def list_landing(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """List the files under ``path`` as ``(file_path, size_bytes, modified_at)``.

    Uses the ``binaryFile`` source without ever selecting its ``content`` column, so only
    file metadata is read; nested folders are searched. A path that does not exist gives
    an empty listing rather than an error.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .option("pathGlobFilter", glob)
            .load(path)
        )
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], LISTING_SCHEMA)
        raise
    return files.select(
        F.col("path").alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )


def last_segment(path: Column) -> Column:
    """The last path segment (the object's file name)."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_data_file(path: Column, size: Column, suffix: str = ".csv") -> Column:
    """A non-empty object with the data suffix that is neither a marker nor a folder.

    Markers such as ``_SUCCESS`` and hidden files start with ``_`` or ``.``; folder
    placeholders end with ``/``.
    """
    name = last_segment(path)
    return (
        path.endswith(suffix)
        & (size > 0)
        & ~path.endswith("/")
        & ~name.startswith("_")
        & ~name.startswith(".")
    )


def landing_manifest(
    listing: DataFrame, prefix: str = "landing/trips/", suffix: str = ".csv"
) -> DataFrame:
    """Data files of a listing under ``prefix``: one row per file, columns unchanged.

    An unmatched prefix gives no rows, which means the run must not proceed.
    """
    path, size = F.col("file_path"), F.col("size_bytes")
    return listing.filter(path.startswith(prefix) & is_data_file(path, size, suffix)).select(
        "file_path", "size_bytes", "modified_at"
    )


def may_proceed(manifest: DataFrame) -> bool:
    """Go/no-go: True when the manifest lists at least one data file."""
    return not manifest.isEmpty()
