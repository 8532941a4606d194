"""Arrival times of voyages under way, predicted by a model of past voyages.

A voyage takes longer when its port of discharge is congested or the weather is bad.  The model is trained on
voyages that had ended by a cut-off, with what was known when each one departed, and its error is measured on the
voyages that departed later, beside that of the plain estimate: distance over mean speed.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.tables import read_table

CONDITIONS = ["wind_ms", "wave_m", "waiting_vessels", "berth_wait_h"]
FEATURES = ["distance_km", *[f"{end}_{c}" for end in ("origin", "dest") for c in CONDITIONS]]
TRAINING_SHARE = 0.8  # of the departures, earliest first
_RECENT_DAYS = 2


def recent_conditions(ports: DataFrame) -> DataFrame:
    """Mean conditions of each port over the two days before each day, as far as they were measured."""
    ahead = ports.select("port", F.explode(F.sequence(F.lit(1), F.lit(_RECENT_DAYS))).alias("n"), "day", *CONDITIONS)
    return ahead.groupBy("port", F.date_add("day", F.col("n")).alias("day")).agg(*[F.avg(c).alias(c) for c in CONDITIONS])


def described(voyages: DataFrame, ports: DataFrame) -> DataFrame:
    """Voyages with the features known at departure and ``hours`` until discharge, null while under way.

    Missing distances and conditions become the mean of all ports or voyages; a discharge before the departure counts as missing.
    """
    spoken = F.upper(F.trim("dest"))
    taken = (F.unix_micros("discharged_at") - F.unix_micros("departed_at")) / 3.6e9
    out = voyages.select("voyage_id", "container_id", "origin", spoken.alias("dest"), "departed_at", "discharged_at", "distance_km", F.when(taken > 0, taken).alias("hours"), F.to_date("departed_at").alias("day"))
    recent = recent_conditions(ports)
    for end in ("origin", "dest"):
        out = out.join(recent.select(F.col("port").alias(end), "day", *[F.col(c).alias(f"{end}_{c}") for c in CONDITIONS]), [end, "day"], "left")
    means = out.agg(*[F.avg(f).alias(f) for f in FEATURES]).first()
    return out.na.fill({f: means[f] if means[f] is not None else 0.0 for f in FEATURES})


def train(past: DataFrame) -> LinearRegressionModel:
    """Linear regression of the hours from departure to discharge; extreme voyages weigh less."""
    table = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(past)
    return LinearRegression(featuresCol="features", labelCol="hours", predictionCol="predicted_h", loss="huber", maxIter=50).fit(table)


def predict(voyages: DataFrame, model: LinearRegressionModel) -> DataFrame:
    return model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(voyages)).drop("features")


def split_by_departure(voyages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ended voyages to train on, and later ones to test with; none that was still under way at the cut-off is used for training."""
    ended = voyages.where(F.col("hours").isNotNull())
    cut = ended.select(F.percentile_approx("departed_at", TRAINING_SHARE, 10_000)).first()[0]
    return ended.where(F.col("discharged_at") <= F.lit(cut)), ended.where(F.col("departed_at") > F.lit(cut))


def mean_speed(past: DataFrame) -> float:
    """Kilometres an hour over all past voyages, for the plain estimate."""
    return past.agg(F.sum("distance_km") / F.sum("hours")).first()[0]


def eta_learned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected arrival of every voyage without a recorded discharge, with the plain estimate and both mean errors in hours.

    Without voyages to learn from or to test with, the result is empty.
    """
    voyages = described(read_table(spark, data_dir, "container_voyages"), read_table(spark, data_dir, "port_conditions"))
    past, later = split_by_departure(voyages)
    if past.isEmpty() or later.isEmpty():
        return spark.createDataFrame([], "voyage_id long, container_id string, dest string, departed_at timestamp, eta timestamp, simple_eta timestamp, error_h double, simple_error_h double")
    model, speed = train(past), mean_speed(past)
    simple = F.col("distance_km") / speed
    errors = predict(later, model).agg(F.avg(F.abs(F.col("predicted_h") - F.col("hours"))), F.avg(F.abs(simple - F.col("hours")))).first()
    arrival = lambda hours: F.timestamp_micros((F.unix_micros("departed_at") + hours * 3.6e9).cast("long"))
    open_ = predict(voyages.where(F.col("hours").isNull()), model)
    return open_.select(
        "voyage_id", "container_id", "dest", "departed_at", arrival(F.col("predicted_h")).alias("eta"), arrival(simple).alias("simple_eta"),
        F.lit(errors[0]).alias("error_h"), F.lit(errors[1]).alias("simple_error_h"),
    )
