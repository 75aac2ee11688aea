"""An index from values to the data files that hold them, for lookups in large Parquet tables.

Loads leave a column's values spread over all time, so the files' own minima and maxima rarely
rule a file out. The index is a table beside the data, ``<table>_<column>_files``, sorted by
value. A row without a value says that all values of its file are in the index.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.sinks.compaction import table_folder
from pedalwork.sources.landing import last_segment, list_landing


def index_table(table: str, column: str) -> str:
    """The name of the index of ``column``."""
    return f"{table}_{column}_files"


def _data_files(spark: SparkSession, table: str) -> DataFrame:
    files = list_landing(spark, table_folder(spark, table), "*.parquet")
    return files.select("file_path", last_segment(F.col("file_path")).alias("file_name"))


def _read_files(spark: SparkSession, table: str, paths: list[str]) -> DataFrame:
    reader = spark.read.schema(spark.table(table).schema).option("basePath", table_folder(spark, table))
    return reader.parquet(*paths)


def _not_indexed(spark: SparkSession, files: DataFrame, index: str) -> DataFrame:
    if not spark.catalog.tableExists(index):
        return files
    return files.join(spark.table(index).filter("value is null"), "file_name", "left_anti")


def index_files(spark: SparkSession, table: str, column: str) -> int:
    """Index the files that were added to ``table`` since the last call; return their number.

    Call it after each load or compaction. Only new files are read, and only the column. Files
    count as indexed once all their values are stored, so a stopped run can be repeated.
    """
    index = index_table(table, column)
    new = _not_indexed(spark, _data_files(spark, table), index).collect()
    if new:
        value = F.col(column).alias("value")
        rows = _read_files(spark, table, [f.file_path for f in new]).select(value, F.col("_metadata.file_name").alias("file_name"))
        held = rows.filter("value is not null").distinct()
        held.repartitionByRange("value").sortWithinPartitions("value").write.mode("append").saveAsTable(index)
        done = spark.createDataFrame([(f.file_name,) for f in new], "file_name string")
        nothing = F.lit(None).cast(held.schema["value"].dataType).alias("value")
        done.select(nothing, "file_name").coalesce(1).write.mode("append").saveAsTable(index)
    return len(new)


def rows_with(spark: SparkSession, table: str, column: str, value) -> DataFrame:
    """The rows of ``table`` whose ``column`` equals ``value``; none for NULL.

    Opens only files that hold the value, and files that aren't indexed yet.
    """
    index = index_table(table, column)
    spark.catalog.refreshTable(table)
    files = _data_files(spark, table)
    wanted = _not_indexed(spark, files, index)
    if spark.catalog.tableExists(index):
        holding = spark.table(index).filter(F.col("value") == F.lit(value))
        wanted = wanted.select("file_path").union(files.join(holding, "file_name", "left_semi").select("file_path"))
    paths = [f.file_path for f in wanted.select("file_path").distinct().collect()]
    rows = _read_files(spark, table, paths) if paths else spark.table(table).limit(0)
    return rows.filter(F.col(column) == F.lit(value))
