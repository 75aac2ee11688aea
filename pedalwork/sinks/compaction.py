"""Merging the many small files of a Parquet table into few large ones."""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.sources.landing import list_landing

TARGET_BYTES = 128 << 20


class Files(NamedTuple):
    """The data files under a folder: their number, their bytes and a mark of which they are."""

    count: int
    bytes: int
    mark: int


class Compaction(NamedTuple):
    """What one run did. Without a rewrite, both folders and both counts are the same."""

    before: Files
    after: Files
    old_folder: str
    new_folder: str


def files_under(spark: SparkSession, folder: str) -> Files:
    """Count the data files under ``folder`` from their metadata."""
    each = F.xxhash64("file_path", "size_bytes", "modified_at").cast("decimal(38,0)")
    totals = [F.count(F.lit(1)), F.coalesce(F.sum("size_bytes"), F.lit(0)), F.coalesce(F.sum(each), F.lit(0))]
    return Files(*map(int, list_landing(spark, folder, "*.parquet").agg(*totals).first()))


def table_folder(spark: SparkSession, table: str) -> str:
    """The folder that a catalog table reads."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Location'")
    return rows.first()["data_type"].rstrip("/")


def wanted_files(size: int, target_bytes: int) -> int:
    return max(1, -(-size // target_bytes))


def compact_table(spark: SparkSession, table: str, target_bytes: int = TARGET_BYTES) -> Compaction:
    """Rewrite an unpartitioned Parquet table into files of about ``target_bytes``.

    The rows are written to a new folder beside the old one, and then the table's location is
    switched in one catalog step: readers by name see all old files or all new ones, and a run
    that stops earlier leaves the table as it was. The old folder stays for readers that are
    still at work; delete it when none is left. A table with at most twice the wanted number of
    files is not rewritten. If files were added meanwhile, the run fails and changes nothing;
    don't load into the table at the moment of the switch. Nothing is shuffled.
    """
    if any(column.isPartition for column in spark.catalog.listColumns(table)):
        raise ValueError(f"{table} is partitioned")
    old = table_folder(spark, table)
    before = files_under(spark, old)
    if before.count <= 2 * wanted_files(before.bytes, target_bytes):
        return Compaction(before, before, old, old)
    spark.catalog.refreshTable(table)
    rows, n_files = spark.table(table), wanted_files(before.bytes, target_bytes)
    while True:
        new = f"{old.rpartition('/')[0]}/{table.rpartition('.')[2]}-{uuid.uuid4().hex}"
        rows.coalesce(n_files).write.parquet(new)
        after = files_under(spark, new)
        if after.count <= 2 * wanted_files(after.bytes, target_bytes):
            break
        # Large files compress better than small ones, so even fewer are enough.
        rows, n_files = spark.read.schema(rows.schema).parquet(new), wanted_files(after.bytes, target_bytes)
    if files_under(spark, old) != before or table_folder(spark, table) != old:
        raise RuntimeError(f"{table} changed while it was compacted; run again")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{new}'")
    spark.catalog.refreshTable(table)
    return Compaction(before, after, old, new)


def compaction_report(spark: SparkSession, done: Compaction) -> DataFrame:
    """File count and bytes before and after, as one row."""
    row = (done.before.count, done.before.bytes, done.after.count, done.after.bytes)
    return spark.createDataFrame([row], "files_before long, bytes_before long, files_after long, bytes_after long")
