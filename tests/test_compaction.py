"""Compaction keeps every row, switches the table at once and rewrites nothing twice."""

from __future__ import annotations

import os

import pytest

from pedalwork.session import unique_name
from pedalwork.sinks import compaction


@pytest.fixture()
def small_files(spark, tmp_dir):
    rows = [(i % 500, None if i % 7 == 0 else f"name {i}", float("nan") if i % 5 == 0 else i / 3) for i in range(4000)]
    data = spark.createDataFrame(rows, "id long, name string, lat double")
    path, table = os.path.join(tmp_dir, "small"), unique_name("trips")
    data.repartition(60).write.parquet(path)
    spark.catalog.createTable(table, path=path, source="parquet", schema=data.schema)
    return table, sorted(map(repr, rows))


@pytest.mark.parametrize("target", [compaction.TARGET_BYTES, 20_000])
def test_compaction_keeps_the_rows_in_few_files(spark, small_files, target):
    table, rows = small_files
    done = compaction.compact_table(spark, table, target)
    assert done.before.count == 60 and done.after.count <= 2 * -(-done.after.bytes // target)
    assert sorted(repr(tuple(r)) for r in spark.table(table).collect()) == rows
    again = compaction.compact_table(spark, table, target)
    assert again.before == again.after == done.after and again.new_folder == done.new_folder
    assert compaction.compaction_report(spark, done).first().files_before == 60


def test_a_load_during_compaction_is_not_lost(spark, small_files, monkeypatch):
    table, rows = small_files
    count, calls = compaction.files_under, []

    def load_meanwhile(session, folder):
        calls.append(folder)
        if len(calls) == 2:  # after the new files were written
            session.createDataFrame([(1, "late", 0.5)], "id long, name string, lat double").write.mode("append").parquet(calls[0])
        return count(session, folder)

    monkeypatch.setattr(compaction, "files_under", load_meanwhile)
    with pytest.raises(RuntimeError, match="changed"):
        compaction.compact_table(spark, table)
    spark.catalog.refreshTable(table)
    assert spark.table(table).count() == len(rows) + 1
