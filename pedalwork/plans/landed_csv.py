"""Trips from landed CSV text, read by each file's own header, and checks of what was loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalwork.operators.mapping import FieldRule, load_mapping, mapped_columns
from pedalwork.plans.landing_files import header_status, normalized_name, normalized_text
from pedalwork.session import new_work_dir, read_table
from pedalwork.sinks import write_parquet

# One field after a comma: quoted, with doubled quotes inside, or free of commas.
_FIELD = r',("[^"]*(?:""[^"]*)*"(?=,|\z)|(?!")[^,]*)'
READABLE = ("exact", "renamed")


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line as an array, or NULL if a quote isn't closed.

    Quoted fields lose their quotes, two quotes inside mean one, and empty fields are NULL.
    """
    whole = F.concat(F.lit(","), line)
    fields = F.regexp_extract_all(whole, F.lit(_FIELD), F.lit(1))
    bare = F.transform(
        fields,
        lambda f: F.when(f.startswith('"'), F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f),
    )
    # A line is well formed if its fields and their commas are all of it.
    length = F.aggregate(fields, F.lit(0), lambda n, f: n + F.length(f) + 1)
    return F.when(length == F.length(whole), F.transform(bare, lambda f: F.nullif(f, F.lit(""))))


def file_headers(lines: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Header status of every file of ``lines``; a file without line 1 is invalid."""
    expected = [rule.source_name for rule in rules]
    header = F.max(F.when(F.col("line_number") == 1, F.col("line_text")))
    return lines.groupBy("file_name").agg(header.alias("header")).select(
        "file_name", header_status(F.col("header"), expected).alias("header_status")
    )


def split_lines(lines: DataFrame, headers: DataFrame, rules: list[FieldRule]) -> DataFrame:
    """Data lines of readable files with one text column per mapped source column.

    ``rejected`` marks lines with an unclosed quote or another number of fields; blank lines
    are skipped.
    """
    readable = headers.filter(F.col("header_status").isin(*READABLE)).select("file_name")
    data = lines.join(readable, "file_name", "left_semi").filter((F.col("line_number") > 1) & F.col("line_text").rlike(r"\S"))
    fields = data.withColumn("fields", csv_fields(F.col("line_text")))
    complete = F.coalesce(F.size("fields") == len(rules), F.lit(False))
    return fields.select(
        "file_name", "line_number", "line_text", (~complete).alias("rejected"),
        *[F.get("fields", F.lit(i)).alias(rule.source_name) for i, rule in enumerate(rules)],
    )


def write_left_out(headers: DataFrame, rows: DataFrame, prefix: str) -> None:
    """List unreadable files in ``<prefix>files_kept_out`` and keep the lines that can't be
    split in ``<prefix>rejected_lines``. Both tables are replaced, also by empty ones."""
    write_parquet(headers.filter(~F.col("header_status").isin(*READABLE)), f"{prefix}files_kept_out", "overwrite")
    write_parquet(rows.filter("rejected").select("file_name", "line_number", "line_text"), f"{prefix}rejected_lines", "overwrite")


def curate_landed_csv(lines: DataFrame, mappings: DataFrame, target: str) -> DataFrame:
    """Curate landed CSV lines into ``<target>/curated`` and return the curated rows.

    Files whose header doesn't match the mapping by name and order are kept out whole and
    listed in ``<target>/files_kept_out``; lines that can't be split are kept in
    ``<target>/rejected_lines``. Every other line gives one typed row, repeats included.
    """
    rules = load_mapping(mappings, "trips")
    headers = file_headers(lines, rules)
    rows = split_lines(lines, headers, rules)
    write_left_out(headers, rows, f"{target}/")
    good = rows.filter("not rejected")
    write_parquet(good.select("file_name", "line_number", *mapped_columns(good, rules)), f"{target}/curated", "overwrite")
    return lines.sparkSession.read.parquet(f"{target}/curated")


def recover_kept_out_files(lines: DataFrame, mappings: DataFrame, target: str) -> DataFrame:
    """Curate the files that ``curate_landed_csv`` keeps out by the names in their own headers.

    A file is recovered if its header has only names of the mapping, none twice, in any order;
    columns that it lacks are NULL. The rows go to ``<target>/curated`` and are returned. Files
    that stay out are listed in ``<target>/files_kept_out``, lines that can't be split or don't
    have as many fields as their header in ``<target>/rejected_lines``.
    """
    rules = load_mapping(mappings, "trips")
    known = [normalized_text(rule.source_name) for rule in rules]
    header = F.max(F.when(F.col("line_number") == 1, F.col("line_text")))
    names = F.transform(F.split("header", ","), normalized_name)
    sound = (F.size(F.array_except("names", F.lit(known))) == 0) & (F.size(F.array_distinct("names")) == F.size("names"))
    files = (
        lines.groupBy("file_name").agg(header.alias("header"))
        .select("file_name", names.alias("names"), header_status(F.col("header"), [rule.source_name for rule in rules]).alias("header_status"))
        .filter(~F.col("header_status").isin(*READABLE))
        .withColumn("sound", F.coalesce(F.col("names").isNotNull() & sound, F.lit(False)))
    )
    data = lines.filter((F.col("line_number") > 1) & F.col("line_text").rlike(r"\S")).join(files.filter("sound"), "file_name")
    fields = data.withColumn("fields", csv_fields(F.col("line_text")))

    def value(name: str) -> Column:
        place = F.array_position("names", F.lit(name)).cast("int")
        return F.when(place > 0, F.get("fields", place - 1))

    rows = fields.select(
        "file_name", "line_number", "line_text",
        (~F.coalesce(F.size("fields") == F.size("names"), F.lit(False))).alias("rejected"),
        *[value(name).alias(rule.source_name) for name, rule in zip(known, rules, strict=True)],
    )
    write_parquet(files.filter("not sound").select("file_name", "header_status"), f"{target}/files_kept_out", "overwrite")
    write_parquet(rows.filter("rejected").select("file_name", "line_number", "line_text"), f"{target}/rejected_lines", "overwrite")
    good = rows.filter("not rejected")
    write_parquet(good.select("file_name", "line_number", *mapped_columns(good, rules)), f"{target}/curated", "overwrite")
    return lines.sparkSession.read.parquet(f"{target}/curated")


def read_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the CSV files under ``path`` as ``file_name, line_number, line_text``.

    Large files are read in blocks by several tasks. A line's number is its place in its block
    plus the lines of the file's earlier blocks. Line breaks may be ``\\n`` or ``\\r\\n``.
    """
    files = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(path)
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),  # rises by one from line to line of a block
        F.regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("start"))
    return lines.join(starts, ["file_name", "block"]).select("file_name", (F.col("place") + F.col("start")).alias("line_number"), "line_text")


def load_reconciliation(landed: DataFrame, loads: DataFrame) -> DataFrame:
    """Per file, raw lines against the curated rows written for them.

    Returns ``file_name, landed_at, n_lines, n_loaded, n_lost, n_extra, n_unknown``: lines
    never written are lost, writes beyond a line's first are extra, and written lines that
    never landed are unknown.
    """
    key = ["file_name", "line_number"]
    lines = landed.groupBy(*key).agg(F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at"))
    writes = loads.groupBy(*key).agg(F.count(F.lit(1)).alias("w"))
    same = F.col("l.file_name").eqNullSafe(F.col("w.file_name")) & F.col("l.line_number").eqNullSafe(F.col("w.line_number"))
    both = lines.alias("l").join(writes.alias("w"), same, "full_outer")
    known, written = F.col("n").isNotNull(), F.col("w.w").isNotNull()

    def count(values: Column) -> Column:
        return F.coalesce(F.sum(values), F.lit(0)).cast("long")

    return both.groupBy(F.coalesce("l.file_name", "w.file_name").alias("file_name")).agg(
        F.min("landed_at").alias("landed_at"),
        count(F.col("n")).alias("n_lines"),
        count(F.col("w.w")).alias("n_loaded"),
        count(F.when(known & ~written, F.col("n"))).alias("n_lost"),
        count(F.when(written, F.col("w.w") - 1)).alias("n_extra"),
        F.count_if(written & ~known).alias("n_unknown"),
    )


def run_curate_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curate the landed trip CSV text of ``data_dir`` and read the result back."""
    target = new_work_dir(spark, "curate_landed_csv")
    return curate_landed_csv(read_table(spark, data_dir, "landing_lines"), read_table(spark, data_dir, "field_mappings"), target)


def run_recover_kept_out_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover landed trip files whose columns are reordered or missing."""
    target = new_work_dir(spark, "recover_kept_out_files")
    return recover_kept_out_files(read_table(spark, data_dir, "landing_lines"), read_table(spark, data_dir, "field_mappings"), target)


def run_curated_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_reconciliation(read_table(spark, data_dir, "trip_landing"), read_table(spark, data_dir, "trip_loads"))


# Reference statement, for checking against DuckDB.
CURATED_LOAD_RECONCILIATION_SQL = """
WITH l AS (SELECT file_name, line_number, count(*) AS n, min(landed_at) AS landed_at FROM trip_landing GROUP BY 1, 2),
w AS (SELECT file_name, line_number, count(*) AS w FROM trip_loads GROUP BY 1, 2)
SELECT coalesce(l.file_name, w.file_name) AS file_name, min(l.landed_at) AS landed_at,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_lines, CAST(coalesce(sum(w.w), 0) AS BIGINT) AS n_loaded,
       CAST(coalesce(sum(n) FILTER (w.w IS NULL), 0) AS BIGINT) AS n_lost,
       CAST(coalesce(sum(w.w - 1), 0) AS BIGINT) AS n_extra,
       count(*) FILTER (n IS NULL) AS n_unknown
FROM l FULL JOIN w ON l.file_name IS NOT DISTINCT FROM w.file_name AND l.line_number IS NOT DISTINCT FROM w.line_number
GROUP BY 1
"""
