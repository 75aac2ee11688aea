"""Silent stations against a plain statement of the rule, and alerts that late trips change."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from pedalwork.plans.trips import CURATED_COLUMNS
from pedalwork.session import new_work_dir
from pedalwork.streaming.files import landing_stream
from pedalwork.streaming.silence import keep_trips, read_station_silences, station_silences

START = datetime(2020, 1, 1)


def plain(rows, busy, busy_days, silent_days):
    known = [(s, t) for s, t in rows if s is not None and t is not None]
    latest, found = max(t for _, t in known), set()
    for station, t in known:
        own = [u for s, u in known if s == station]
        n = sum(t - timedelta(busy_days) < u <= t for u in own)
        alert = t + timedelta(silent_days)
        if n >= busy and alert <= latest and not any(t < u <= alert for u in own):
            found.add((station, t, alert, n))
    return found


def test_silences_match_the_plain_rule(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(12), START + timedelta(hours=6 * rng.randrange(800))) for _ in range(500)]
    rows += rows[:40] + [(None, START), (3, None)]
    frame = spark.createDataFrame(rows, "station_id long, start_ts timestamp_ntz")
    want = plain(rows, 5, 28, 7)
    assert len(want) > 10
    assert {tuple(r) for r in station_silences(frame, busy=5).collect()} == want
    assert station_silences(frame.limit(0)).collect() == []


def test_late_trips_withdraw_and_add_alerts(spark):
    # Invented trips: station 1 departs hourly for a day, station 2 shows that time goes on.
    def land(trips, name):
        rows = [tuple({"start_station_id": s, "starttime": str(t), "bikeid": str(i)}.get(c) for c in CURATED_COLUMNS)
                + (name, START, i) for i, (s, t) in enumerate(trips)]
        schema = ", ".join(f"{c} string" for c in CURATED_COLUMNS) + ", file_name string, landed_at timestamp, line_number long"
        frame = spark.createDataFrame(rows, schema)
        frame.coalesce(1).write.mode("append").parquet(f"{work}/landing")
        keep_trips(landing_stream(spark, f"{work}/landing", frame.schema), f"{work}/trips")
        return [(r.station_id, r.silent_since, r.n_recent) for r in read_station_silences(spark, f"{work}/trips").collect()]

    work = new_work_dir(spark, "silence-test")
    day = [("1", START + timedelta(hours=h)) for h in range(24)]
    assert land([*day, ("2", START + timedelta(days=9))], "a.csv") == [(1, day[-1][1], 24)]
    assert land(day, "again.csv") == [(1, day[-1][1], 24)]
    late = START + timedelta(days=5)
    assert land([("1.0", late)], "late.csv") == []
    assert land([("2", START + timedelta(days=20))], "later.csv") == [(1, late, 25)]


def test_kept_trips_are_read_once(spark):
    # Invented trips; the alerts must not go back to the text of all kept trips for each step.
    work = new_work_dir(spark, "silence-test")
    row = {"start_station_id": "1", "starttime": str(START), "batch_id": 0}
    schema = ", ".join(f"{c} string" for c in CURATED_COLUMNS) + ", batch_id int"
    spark.createDataFrame([tuple(row.get(c) for c in [*CURATED_COLUMNS, "batch_id"])], schema).write.parquet(work)
    assert not [f for f in read_station_silences(spark, work).inputFiles() if work in f]
