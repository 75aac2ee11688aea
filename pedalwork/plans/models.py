"""Learned trip models and a demand forecast, trained and scored with Spark ML.

Training is distributed: gradient-boosted trees aggregate split statistics across
partitions, and scoring is a plain transform over the later trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalwork.functions.time import parse_wall_clock
from pedalwork.operators.mapping import load_mapping, mapped_columns
from pedalwork.plans.trips import CURATED_SCHEMA, trip_distance
from pedalwork.session import read_table

# Trips starting before this wall-clock time train the models; later trips are scored.
SPLIT = "2019-01-01 00:00:00"

USER_TYPE_CODES = {"subscriber": 0, "customer": 1}


def _trip_features(df: DataFrame) -> DataFrame:
    """Numeric features of a typed trip row; missing values get sentinel codes."""
    ts = F.col("start_ts")
    kind = F.lower(F.trim(F.col("usertype")))
    return df.withColumns(
        {
            "f_distance": F.coalesce(trip_distance(df), F.lit(-1.0)),
            "f_hour": F.hour(ts).cast("double"),
            "f_dow": F.weekday(ts).cast("double"),
            "f_month": F.month(ts).cast("double"),
            "f_round": F.coalesce((F.col("start_station_id") == F.col("end_station_id")).cast("double"), F.lit(-1.0)),
            "f_user": F.when(kind == "subscriber", 0.0).when(kind == "customer", 1.0).otherwise(-1.0),
            "f_birth": F.coalesce(F.col("birth_year").cast("double"), F.lit(-1.0)),
            "f_birth_missing": F.col("birth_year").isNull().cast("double"),
            "f_gender": F.coalesce(F.col("gender").cast("double"), F.lit(-1.0)),
            "f_duration": F.coalesce(F.col("tripduration").cast("double"), F.lit(-1.0)),
        }
    )


def _fit(pipeline: Pipeline, train: DataFrame):
    """Fit on a training frame that is computed once and spread over the cluster.

    Tree learners pass over their input several times (split candidates, binning, one
    pass per tree level), so the parsed features are persisted for the fit and released
    afterwards. Rows are dealt by their values into the session's shuffle partitions, so the
    layout follows from the data and not from the input files or the cluster's cores.
    """
    train = train.repartition(int(train.sparkSession.conf.get("spark.sql.shuffle.partitions")), *train.columns)
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def trip_duration_model(typed: DataFrame, seed: int = 11) -> DataFrame:
    """Predict trip duration from trip features: train on trips before 2019, predict the
    later ones. Trees minimise absolute error. Returns ``(file_name, line_number,
    predicted_duration)`` for every usable trip from 2019 on."""
    t = typed.withColumn("start_ts", parse_wall_clock(F.col("starttime")))
    coords = ["start_station_latitude", "start_station_longitude", "end_station_latitude", "end_station_longitude"]
    usable = t.filter(F.col("start_ts").isNotNull() & F.col("tripduration").between(60, 86400))
    for c in coords:
        usable = usable.filter(F.col(c).isNotNull())
    feats = _trip_features(usable).withColumn("label", F.col("tripduration").cast("double"))
    inputs = ["f_distance", "f_hour", "f_dow", "f_month", "f_round", "f_user", "f_birth", "f_birth_missing"]
    split = F.lit(SPLIT).cast("timestamp_ntz")
    train = feats.filter(F.col("start_ts") < split)
    later = feats.filter(F.col("start_ts") >= split)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTRegressor(lossType="absolute", maxIter=10, maxDepth=5, seed=seed),
        ]
    )
    model = _fit(pipeline, train.select(*inputs, "label"))
    return model.transform(later).select(
        "file_name", "line_number", F.col("prediction").alias("predicted_duration")
    )


def usertype_classifier(curated: DataFrame, seed: int = 13) -> DataFrame:
    """Tell casual customers (1) from subscribers (0) by trip behaviour: train on trips
    before 2019 and score the later ones. Returns ``(label, p_customer)``."""
    kind = F.lower(F.trim(F.col("usertype")))
    t = curated.withColumn("start_ts", parse_wall_clock(F.col("starttime"))).filter(
        F.col("start_ts").isNotNull() & kind.isin(*USER_TYPE_CODES)
    )
    t = t.withColumn("label", F.when(kind == "customer", 1).otherwise(0))
    feats = _trip_features(t)
    inputs = ["f_duration", "f_distance", "f_round", "f_hour", "f_dow", "f_gender", "f_birth_missing"]
    split = F.lit(SPLIT).cast("timestamp_ntz")
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            GBTClassifier(labelCol="label", maxIter=10, maxDepth=5, seed=seed),
        ]
    )
    model = _fit(pipeline, feats.filter(F.col("start_ts") < split).select(*inputs, "label"))
    scored = model.transform(feats.filter(F.col("start_ts") >= split))
    return scored.select(
        F.col("label").cast("int"), vector_to_array("probability")[1].alias("p_customer")
    )


def daily_departures(curated: DataFrame) -> DataFrame:
    """Departures per station and calendar day of the trip start."""
    return (
        curated.select("start_station_id", F.to_date(parse_wall_clock(F.col("starttime"))).alias("day"))
        .filter(F.col("start_station_id").isNotNull() & F.col("day").isNotNull())
        .groupBy("start_station_id", "day")
        .agg(F.count(F.lit(1)).alias("departures"))
    )


def departure_forecast(curated: DataFrame, horizon: int = 7, weekly_decay: float = 0.85) -> DataFrame:
    """Next ``horizon`` days of departures per station after the last day with trips.

    The weighted mean of departures on the same weekday over the station's whole history,
    where each week counts ``weekly_decay`` times the week after it; days without trips
    count as zero from the station's first day on. Returns ``(station_id, day,
    predicted_departures)``.
    """
    daily = daily_departures(curated)
    last = F.lit(daily.agg(F.max("day")).first()[0])
    # The latest day with the weekday of ``day``, and how many weeks before it ``day`` lies.
    latest = F.date_sub(last, F.pmod(F.weekday(last) - F.weekday("day"), F.lit(7)))
    weeks = F.floor(F.datediff(latest, "day") / 7)
    decay = F.lit(weekly_decay)
    sums = daily.groupBy("start_station_id", F.weekday("day").alias("wd")).agg(
        F.sum(F.col("departures") * F.pow(decay, weeks)).alias("weighted")
    )
    first_days = daily.groupBy("start_station_id").agg(F.min("day").alias("first_day"))
    future = first_days.select(
        "start_station_id", "first_day", F.explode(F.sequence(F.date_add(last, 1), F.date_add(last, horizon))).alias("day")
    ).withColumn("wd", F.weekday("day"))
    n_weeks = F.floor(F.datediff(latest, "first_day") / 7) + 1
    total = (1 - F.pow(decay, n_weeks)) / (1 - decay)  # of the weights of all weeks since the first day
    return future.join(sums, ["start_station_id", "wd"], "left").select(
        F.col("start_station_id").alias("station_id"),
        "day",
        F.when(n_weeks > 0, F.coalesce("weighted", F.lit(0.0)) / total).otherwise(F.lit(0.0)).alias("predicted_departures"),
    )


def run_trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_table(spark, data_dir, "trip_landing")
    rules = load_mapping(read_table(spark, data_dir, "field_mappings"), "trips")
    typed = raw.select("file_name", "line_number", *mapped_columns(raw, rules))
    return trip_duration_model(typed)


def run_usertype_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return usertype_classifier(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))


def run_station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return departure_forecast(read_table(spark, data_dir, "trip_curated", CURATED_SCHEMA))
