"""Parquet datasets read with declared schemas, and published snapshots read in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Directory names of snapshots: the run minute as yyyy-MM-dd-HH-mm.
STAMP_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]-[0-9][0-9]-[0-9][0-9]"
STAMP_PATTERN = r"/([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})/[^/]*$"


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet dataset; with a declared schema, a column missing from some files
    reads back as NULL instead of disappearing or failing."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_snapshots(spark: SparkSession, root: str, schema=None, view: str | None = None) -> DataFrame:
    """All snapshot directories under ``root`` as one table, tagged with ``run_stamp``.

    Only directories named like a run stamp are read, in place, without copying. The stamp
    comes from each row's file path. With ``view`` the table is also registered as a
    temporary SQL view of that name.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(f"{root.rstrip('/')}/{STAMP_GLOB}")
    out = df.select(
        F.regexp_extract(F.col("_metadata.file_path"), STAMP_PATTERN, 1).alias("run_stamp"),
        *df.columns,
    )
    if view:
        out.createOrReplaceTempView(view)
        return spark.table(view)
    return out
