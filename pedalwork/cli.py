"""Command-line entry points for the batch jobs, for ``spark-submit`` or ``python -m``.

    python -m pedalwork curate --raw PATH --mappings PATH --target PATH [--format csv]
    python -m pedalwork stats --curated PATH --snapshots ROOT
    python -m pedalwork ingest --raw GLOB --mappings PATH --target PATH
    python -m pedalwork load --snapshot PATH --table NAME
    python -m pedalwork daily --listing PATH --raw PATH --mappings PATH --curated PATH --snapshots ROOT

``--listing`` is a Parquet table of landed objects (file_path, size_bytes, modified_at);
``--landing`` lists a folder of landed files instead. Each command prints the path it
published, or a note when there was nothing to do.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from pedalwork.operators.mapping import load_mapping
from pedalwork.plans.publishing import daily_run
from pedalwork.plans.trips import curate_trips_job, station_year_stats_job
from pedalwork.session import configure_for_input, input_bytes
from pedalwork.sinks import load_table
from pedalwork.sources.landing import list_landing
from pedalwork.streaming.files import landing_stream
from pedalwork.streaming.jobs import ingest_typed


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="pedalwork", description="Bike-trip curation and statistics jobs")
    p.add_argument("--ui", action="store_true", help="serve the Spark web UI while the job runs")
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("curate", help="curate raw trip files into Parquet")
    c.add_argument("--raw", required=True, help="folder of landed raw files")
    c.add_argument("--mappings", required=True, help="Parquet table of field mappings")
    c.add_argument("--target", required=True, help="curated Parquet folder (replaced)")
    c.add_argument("--format", default="parquet", help="format of the raw files (parquet or csv)")

    s = sub.add_parser("stats", help="publish station/year statistics as a snapshot")
    s.add_argument("--curated", required=True)
    s.add_argument("--snapshots", required=True, help="snapshot root; a yyyy-MM-dd-HH-mm folder is added")

    i = sub.add_parser("ingest", help="type files that landed since the last run and append them")
    i.add_argument("--raw", required=True, help="landing folder or glob of Parquet files")
    i.add_argument("--mappings", required=True, help="Parquet table of field mappings")
    i.add_argument("--target", required=True, help="curated Parquet folder; what was read is kept beside it")

    w = sub.add_parser("load", help="append a published snapshot to a warehouse table")
    w.add_argument("--snapshot", required=True, help="snapshot folder")
    w.add_argument("--table", required=True)

    d = sub.add_parser("daily", help="manifest, discovery, registration, curation and statistics")
    src = d.add_mutually_exclusive_group(required=True)
    src.add_argument("--listing", help="Parquet table of landed objects")
    src.add_argument("--landing", help="folder to list for landed objects")
    d.add_argument("--prefix", default="landing/trips/", help="object prefix of trip files in the listing")
    d.add_argument("--raw", required=True)
    d.add_argument("--mappings", required=True)
    d.add_argument("--curated", required=True)
    d.add_argument("--snapshots", required=True)
    d.add_argument("--schema-report", default=None, help="where to write the discovered schema")
    d.add_argument("--format", default="parquet")
    d.add_argument("--suffix", default=".csv", help="file name ending of data files in the listing")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    builder = SparkSession.builder.appName(f"pedalwork-{args.command}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()
    if args.command == "ingest":  # its shuffles and batches don't follow the whole folder's size
        schema = spark.read.parquet(args.raw).schema
        ingest_typed(landing_stream(spark, args.raw, schema), load_mapping(spark.read.parquet(args.mappings), "trips"), args.target)
        print(args.target)
        return 0
    source = {"stats": "curated", "load": "snapshot"}.get(args.command, "raw")
    configure_for_input(spark, input_bytes(spark, getattr(args, source)))
    if args.command == "curate":
        mappings = spark.read.parquet(args.mappings)
        print(curate_trips_job(spark, args.raw, mappings, args.target, raw_format=args.format))
    elif args.command == "stats":
        print(station_year_stats_job(spark, args.curated, args.snapshots))
    elif args.command == "load":
        load_table(spark, args.snapshot, args.table)
        print(args.table)
    else:
        if args.listing:
            listing, prefix = spark.read.parquet(args.listing), args.prefix
        else:
            # Every object listed under the landing folder belongs to the feed.
            listing, prefix = list_landing(spark, args.landing), ""
        result = daily_run(
            spark, listing, args.raw, spark.read.parquet(args.mappings), args.curated, args.snapshots,
            raw_format=args.format, prefix=prefix, suffix=args.suffix, schema_report_path=args.schema_report,
        )
        print(result.snapshot_path if result.proceeded else "no data files landed; nothing written")
    return 0


if __name__ == "__main__":
    sys.exit(main())
