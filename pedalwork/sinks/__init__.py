"""Writing: Parquet datasets, timestamped snapshots and warehouse tables."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_FORMAT = "%Y-%m-%d-%H-%M"


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", partition_by=()) -> str:
    """Write a Parquet dataset with an explicit save mode.

    With ``partition_by`` and mode ``overwrite``, only the partitions present in ``df`` are
    replaced (dynamic partition overwrite); other partitions stay untouched. NULL partition
    values get their own partition and read back as NULL.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
    return path


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created for its own staging."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_parquet_pruned(df: DataFrame, path: str, mode: str = "overwrite") -> list[str]:
    """Write ``df`` as Parquet without the columns that are NULL in every row.

    The data is written once to a new staging folder of this run, where the non-NULL count
    of every column is observed, and from there without the empty columns. With mode
    ``overwrite`` this second copy is completed beside ``path`` and then renamed into place, so a
    run that fails or finds nothing but NULLs leaves an earlier output as it was, and a stopped
    run never blocks the next. The earlier output moves to ``.replaced-<name>-<id>`` beside
    ``path`` for readers still at work; delete it when none is left. Empty strings,
    zero and NaN are values; an input without rows keeps every column, and struct columns
    are written as they are. Returns the columns written.
    """
    spark = df.sparkSession
    metrics = Observation("non_null_columns")
    observed = df.observe(
        metrics, F.count(F.lit(1)).alias("\u0000rows"), *[F.count(F.col(f"`{c}`")).alias(c) for c in df.columns]
    )
    parent, _, name = path.rstrip("/").rpartition("/")
    beside, own = f"{parent}/" if parent or path.startswith("/") else "", f"{name}-{uuid.uuid4().hex}"
    staging, ready = f"{beside}.staging-{own}", f"{beside}.ready-{own}"
    try:
        observed.write.mode("errorifexists").parquet(staging)
        counts = metrics.get
        kept = [
            f.name for f in df.schema.fields
            if counts["\u0000rows"] == 0 or counts[f.name] > 0 or isinstance(f.dataType, T.StructType)
        ]
        if not kept:
            raise ValueError("every column is NULL in every row; nothing would remain")
        pruned = spark.read.schema(df.schema).parquet(staging).select(*[F.col(f"`{c}`") for c in kept])
        if mode == "overwrite":
            pruned.write.mode("errorifexists").parquet(ready)
            _put_in_place(spark, ready, path, f"{beside}.replaced-{own}")
        else:
            pruned.write.mode(mode).parquet(path)
    finally:
        _remove_own_folder(spark, staging)
        _remove_own_folder(spark, ready)  # gone already, unless the run failed
    return kept


def _put_in_place(spark: SparkSession, new: str, path: str, replaced: str) -> None:
    """Rename the folder ``new`` to ``path``; what was there moves to ``replaced``, or back if that fails."""
    fs, target = _fs(spark, path)
    _, source = _fs(spark, new)
    _, aside = _fs(spark, replaced)
    had_one = fs.exists(target)
    if had_one and not fs.rename(target, aside):
        raise OSError(f"{path} could not be moved aside")
    if not fs.rename(source, target):
        if had_one:
            fs.rename(aside, target)
        raise OSError(f"{new} could not be renamed to {path}")


def run_stamp(run_time: datetime | None = None) -> str:
    """The snapshot directory name of a run: its minute in UTC as ``yyyy-MM-dd-HH-mm``."""
    t = run_time or datetime.now(timezone.utc)
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).strftime(SNAPSHOT_FORMAT)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def write_snapshot(df: DataFrame, root: str, run_time: datetime | None = None) -> str:
    """Publish ``df`` under ``<root>/<yyyy-MM-dd-HH-mm>/`` and return that path.

    The clock is injectable and read in UTC. The data is written to a hidden staging
    folder first and then renamed into place, so a snapshot folder only ever appears
    complete, and a run that dies half-way leaves nothing under the stamp (readers skip
    hidden folders). Publishing never overwrites: a second snapshot in the same minute
    fails and leaves the first intact.
    """
    spark = df.sparkSession
    stamp = run_stamp(run_time)
    final = f"{root.rstrip('/')}/{stamp}"
    fs, final_path = _fs(spark, final)
    if fs.exists(final_path):
        raise FileExistsError(f"snapshot {final} already exists")
    staging = f"{root.rstrip('/')}/.staging-{stamp}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(staging)
    _, staging_path = _fs(spark, staging)
    # A rename moves the folder into a target that another writer published meanwhile.
    _, nested = _fs(spark, f"{final}/{staging_path.getName()}")
    if fs.exists(final_path) or not fs.rename(staging_path, final_path) or fs.exists(nested):
        for own in (staging, str(nested.toString())):
            _remove_own_folder(spark, own)
        raise FileExistsError(f"snapshot {final} already exists")
    return final


def load_table(spark: SparkSession, snapshot_path: str, table: str, mode: str = "append") -> DataFrame:
    """Copy one Parquet snapshot into a managed table, matching columns by name.

    ``saveAsTable`` creates the table when absent and, in append mode, resolves columns by
    name; a second load of the same snapshot appends a second copy.
    """
    spark.read.parquet(snapshot_path).write.mode(mode).saveAsTable(table)
    return spark.table(table)


__all__ = ["load_table", "run_stamp", "write_parquet", "write_parquet_pruned", "write_snapshot"]
