"""Catalog registration of landed files as external tables, and scans by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def catalog_name(database: str) -> str:
    """A catalog-safe name: hyphens, which Spark identifiers reject, become underscores."""
    return database.replace("-", "_")


def register_table(
    spark: SparkSession,
    database: str,
    table: str,
    path: str,
    fmt: str = "parquet",
    schema=None,
    **options,
) -> str:
    """Create or replace an external table over files at ``path``; return its full name.

    The files are neither copied nor changed, and dropping the table later leaves them in
    place. A managed table of the same name is an error, because replacing it would delete
    its data. CSV tables match header names to the schema by name (``enforceSchema=false``),
    so a file with reordered columns fails instead of being read by position.
    """
    db, tbl = catalog_name(database), catalog_name(table)
    full = f"`{db}`.`{tbl}`"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
    if spark.catalog.tableExists(f"{db}.{tbl}") and spark.catalog.getTable(f"{db}.{tbl}").tableType == "MANAGED":
        raise ValueError(f"{full} is a managed table; registering files under its name would delete its data")
    spark.sql(f"DROP TABLE IF EXISTS {full}")
    if isinstance(schema, str):
        schema = spark.createDataFrame([], schema).schema
    if fmt == "csv":
        options = {"header": "true", "enforceSchema": "false", **options}
    spark.catalog.createTable(f"{db}.{tbl}", path=path, source=fmt, schema=schema, **options)
    return f"{db}.{tbl}"


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table whole, refreshing it first so newly landed files are seen."""
    spark.catalog.refreshTable(name)
    return spark.table(name)
