"""Published trips are never alone, and a table laid out by place and time is read in part."""

from __future__ import annotations
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pedalwork.session import new_work_dir
from pedalwork.sinks.layout import along_both


def _files_read(table, value):
    """The share of files that hold one value, averaged over all values."""
    files = table.select(F.input_file_name().alias("file"), value.alias("value")).distinct()
    n_files = files.select("file").distinct().count()
    each = files.dropna().groupBy("value").count()
    return each.agg(F.avg("count")).first()[0] / n_files, n_files


@pytest.mark.parametrize("n_files", [64, 40])
def test_one_place_or_month_lies_in_few_files(spark, n_files):
    # One station has a third of all rows; some rows have no station or no day.
    rows = spark.range(0, 60_000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, 5, if(id % 100 = 1, null, pmod(hash(id), 200))) AS station",
        "if(id % 100 = 2, null, pmod(hash(id, 1), 1500)) AS day",
    )
    folder = new_work_dir(spark, "layout-test")
    along_both(rows, F.col("station"), F.col("day"), n_files).write.parquet(folder)
    table = spark.read.parquet(folder)
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, rows.collect())) if n_files == 40 else table.count() == 60_000
    by_place, found = _files_read(table, F.col("station"))
    by_month, _ = _files_read(table, F.floor(F.col("day") / 30))
    assert abs(found - n_files) <= n_files / 4 and by_place <= 1 / 4 and by_month <= 1 / 2
    largest = table.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert largest <= 3 * 60_000 / found
    assert along_both(rows.limit(0), F.col("station"), F.col("day"), 4).count() == 0
