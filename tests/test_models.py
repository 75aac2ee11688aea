"""Learned models against held-out quality laws; the forecast against a direct count."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pedalwork.functions.time import parse_wall_clock
from pedalwork.plans import models
from pedalwork.plans.trips import CURATED_SCHEMA


def _auc(labels, scores) -> float:
    order = np.argsort(scores, kind="mergesort")
    labels = np.asarray(labels)[order]
    scores = np.asarray(scores)[order]
    ranks = np.empty(len(scores))
    i = 0
    while i < len(scores):
        j = i
        while j + 1 < len(scores) and scores[j + 1] == scores[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_duration_model_beats_median(spark, mid_dir):
    pred = models.run_trip_duration_model(spark, mid_dir)
    raw = spark.read.parquet(f"{mid_dir}/trip_landing.parquet")
    from pedalwork.functions.text import text_to_bigint

    truth = raw.select("file_name", "line_number", text_to_bigint(F.col("tripduration")).alias("d"),
                       parse_wall_clock(F.col("starttime")).alias("ts"))
    rows = pred.join(truth, ["file_name", "line_number"]).collect()
    assert rows
    assert all(r.ts.year >= 2019 for r in rows)
    train = truth.filter((F.year("ts") < 2019) & F.col("d").between(60, 86400)).select("d").toPandas()["d"]
    median = float(np.median(train))
    mae = np.mean([abs(r.predicted_duration - r.d) for r in rows])
    base = np.mean([abs(median - r.d) for r in rows])
    assert mae <= 0.85 * base


def test_usertype_classifier_auc(spark, mid_dir):
    rows = models.run_usertype_classifier(spark, mid_dir).collect()
    labels = [r.label for r in rows]
    scores = [r.p_customer for r in rows]
    assert all(0.0 <= s <= 1.0 for s in scores)
    assert _auc(labels, scores) >= 0.75


def test_forecast_covers_next_week(spark, mid_dir):
    curated = spark.read.schema(CURATED_SCHEMA).parquet(f"{mid_dir}/trip_curated.parquet")
    fc = models.departure_forecast(curated).collect()
    stations = {r.station_id for r in fc}
    assert all(r.predicted_departures >= 0 for r in fc)
    assert len(fc) == 7 * len(stations)
    assert len({r.day for r in fc}) == 7
