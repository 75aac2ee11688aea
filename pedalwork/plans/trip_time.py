"""Trip rows with parsed wall-clock times, shared by the time-based reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalwork.functions.time import ntz_micros, parse_wall_clock


def with_start(df: DataFrame, column: str = "starttime") -> DataFrame:
    """Add ``start_ts`` (TIMESTAMP_NTZ by the export formats) and its calendar ``year``."""
    return df.withColumn("start_ts", parse_wall_clock(F.col(column))).withColumn(
        "year", F.year("start_ts").cast("int")
    )


def seconds_between(start, stop) -> Column:
    """Seconds from ``start`` to ``stop`` (TIMESTAMP_NTZ), fractions kept, as double."""
    return (ntz_micros(stop) - ntz_micros(start)) / F.lit(1_000_000.0)
