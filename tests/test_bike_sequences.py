"""Per-bike and per-station sequence reports against brute-force SQL, and the bucketed
sequence operators against plain windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pedalwork.operators.sequence import as_of_join, previous_in_order, running_aggregate
from pedalwork.plans import bike_sequences as bs
from tests.oracle import assert_matches

CASES = [
    (bs.run_bike_rebalancing_moves, bs.BIKE_REBALANCING_MOVES_SQL),
    (bs.run_bike_overlaps, bs.BIKE_OVERLAPS_SQL),
    (bs.run_station_history, bs.STATION_HISTORY_SQL),
]


@pytest.mark.parametrize("run, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sequence_report_matches_sql(spark, data_root, run, sql):
    for folder in ("sf0.01", "odd"):
        path = f"{data_root}/{folder}"
        assert_matches(run(spark, path), sql, path)


def test_bucketed_operators_equal_plain_windows(spark):
    # One hot key spread over many buckets, plus a key with a single row.
    rows = [(1, t, t % 7) for t in range(200)] + [(2, 5, 3)]
    df = spark.createDataFrame(rows, "k long, t long, v long")
    bucket = (F.col("t") / 17).cast("long")
    prev = previous_in_order(df, ["k"], ["t"], ["v"], bucket)
    total = running_aggregate(df, ["k"], ["t"], "v", bucket, "run_sum")
    peak = running_aggregate(df, ["k"], ["t"], "v", bucket, "run_max", how="max", include_current=False)
    w = Window.partitionBy("k").orderBy("t")
    want = df.select(
        "k", "t",
        F.lag("v").over(w).alias("prev_v"),
        F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run_sum"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("run_max"),
    )
    got = prev.join(total.select("k", "t", "run_sum"), ["k", "t"]).join(peak.select("k", "t", "run_max"), ["k", "t"])
    got = sorted((r.k, r.t, r.prev_v, r.run_sum, r.run_max) for r in got.collect())
    assert got == sorted(tuple(r) for r in want.collect())


def test_as_of_join_finds_the_latest_value(spark):
    rng = random.Random(6)
    times = [*range(0, 100, 3), None]
    rows = [(rng.choice([1, 2, None]), rng.choice(times), i) for i in range(300)]
    changes = {(rng.choice([1, 2, 3]), t): (rng.choice([None, f"a{t}"]), rng.choice([None, t])) for t in range(5, 90, 4)}
    df = spark.createDataFrame(rows, "k long, t long, id long").repartition(5)
    history = spark.createDataFrame([(*key, *value) for key, value in changes.items()], "k long, since long, name string, size long")
    found = as_of_join(df, history, ["k"], "t", "since", lambda time: (F.col(time) / 10).cast("long")).collect()

    def latest(k, t, place):
        held = [v[place] for (key, since), v in sorted(changes.items()) if t is not None and key == k and since <= t and v[place] is not None]
        return held[-1] if held else None

    assert sorted(map(tuple, found), key=lambda r: r[2]) == [(k, t, i, latest(k, t, 0), latest(k, t, 1)) for k, t, i in rows]


def test_as_of_join_moves_its_rows_once(spark):
    rows = spark.createDataFrame([(1, 5, "a")], "k long, t long, own string")
    history = spark.createDataFrame([(1, 3, "x")], "k long, since long, name string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = as_of_join(rows, history, ["k"], "t", "since", lambda time: (F.col(time) / 10).cast("long"))
        plan = joined._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Rows and changes by window, then only the small table of what each bucket begins with.
    assert plan.count("Exchange hashpartitioning") == 4
    assert [tuple(r) for r in joined.collect()] == [(1, 5, "a", "x")]
