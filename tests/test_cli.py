"""The command-line jobs run end to end on a small table folder."""

from __future__ import annotations

import os

from pedalwork import cli


def test_cli_daily_then_stats(spark, small_dir, tmp_dir, capsys):
    args = [
        "daily", "--listing", f"{small_dir}/landed_files.parquet", "--raw", f"{small_dir}/trip_landing.parquet",
        "--mappings", f"{small_dir}/field_mappings.parquet", "--curated", os.path.join(tmp_dir, "curated"),
        "--snapshots", os.path.join(tmp_dir, "snapshots"), "--schema-report", os.path.join(tmp_dir, "schema"),
    ]
    assert cli.main(args) == 0
    snapshot = capsys.readouterr().out.strip().splitlines()[-1]
    assert os.path.isdir(snapshot)
    assert spark.read.parquet(os.path.join(tmp_dir, "schema")).count() == 15
    assert cli.main(["curate", "--raw", f"{small_dir}/trip_landing.parquet", "--mappings",
                     f"{small_dir}/field_mappings.parquet", "--target", os.path.join(tmp_dir, "curated2")]) == 0
    assert spark.read.parquet(os.path.join(tmp_dir, "curated2")).count() == spark.read.parquet(
        f"{small_dir}/trip_landing.parquet").count()


def test_cli_ingest_reads_new_files_only_and_load_appends(spark, small_dir, tmp_dir):
    landing, target, table = f"{tmp_dir}/landing", f"{tmp_dir}/curated", "loaded_by_command"
    rows = spark.read.parquet(f"{small_dir}/trip_landing.parquet")
    args = ["ingest", "--raw", landing, "--mappings", f"{small_dir}/field_mappings.parquet", "--target", target]
    for delivery in (1, 2):
        rows.limit(50).write.mode("append").parquet(landing)
        assert cli.main(args) == 0 and cli.main(args) == 0
        assert spark.read.parquet(target).count() == 50 * delivery
    for load in (1, 2):
        assert cli.main(["load", "--snapshot", target, "--table", table]) == 0
        assert spark.table(table).count() == 100 * load


def test_cli_daily_on_empty_landing_folder(spark, small_dir, tmp_dir, capsys):
    os.makedirs(os.path.join(tmp_dir, "landing"))
    args = [
        "daily", "--landing", os.path.join(tmp_dir, "landing"), "--raw", f"{small_dir}/trip_landing.parquet",
        "--mappings", f"{small_dir}/field_mappings.parquet", "--curated", os.path.join(tmp_dir, "curated"),
        "--snapshots", os.path.join(tmp_dir, "snapshots"),
    ]
    assert cli.main(args) == 0
    assert "nothing written" in capsys.readouterr().out
    assert not os.path.exists(os.path.join(tmp_dir, "curated"))


def test_shuffle_sizing_follows_input(spark, small_dir):
    from pedalwork.session import configure_for_input, input_bytes

    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        assert input_bytes(spark, f"{small_dir}/trip_landing.parquet") > 0
        assert configure_for_input(spark, 10 * (128 << 20)) == max(spark.sparkContext.defaultParallelism, 10)
        assert configure_for_input(spark, 1) == spark.sparkContext.defaultParallelism
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
