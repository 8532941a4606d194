"""Earliest arrival between ports by one sailing or by a chain of them.

All searches that start in the same port on the same day share one search.  Round k finds for each of these starts the
earliest arrival in every port with at most k sailings, so the first round to reach a port at its final time also
has the fewest sailings.  A round is one equality join of the ports reached better than before with the sailings of
the day of arrival; sailings of later days stand there as one row per next port, the earliest to arrive.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.plans.pricing import quotes
from quayside.session import checkpoint_dir
from quayside.sources.tables import read_table

START = ["origin", "sailing_date"]


def departures(sailings: DataFrame, first_day: dt.date | None) -> DataFrame:
    """port, day, next port, and arrival there for whoever is in port on that day, until ``leaves``.

    A sailing that leaves no later than another of its lane and day and arrives no earlier is left out.  Rows without
    ``leaves`` stand for the best sailing of any later day, and are there for every day from ``first_day`` on.
    """
    lane = ["port", "next_port"]
    rows = sailings.select(F.col("origin").alias("port"), F.col("dest").alias("next_port"), F.to_date("etd").alias("day"), F.col("etd").alias("leaves"), F.col("eta").alias("arrives"))
    later = Window.partitionBy(*lane, "day").orderBy(F.desc("leaves"), "arrives").rowsBetween(Window.unboundedPreceding, -1)
    same_day = rows.withColumn("other", F.min("arrives").over(later)).where("other IS NULL OR arrives < other").drop("other")
    backwards = Window.partitionBy(*lane).orderBy(F.desc("day"))
    daily = rows.groupBy(*lane, "day").agg(F.min("arrives").alias("arrives"))
    since = F.greatest(F.coalesce(F.lead("day").over(backwards), F.lit(first_day)), F.lit(first_day))
    waits = daily.select(*lane, "day", since.alias("since"), F.min("arrives").over(backwards).alias("arrives")).where("since < day")
    later_days = waits.select(*lane, F.explode(F.sequence("since", F.date_sub("day", 1))).alias("day"), F.lit(None).cast("timestamp").alias("leaves"), "arrives")
    return same_day.unionByName(later_days)


def reached_ports(starts: DataFrame, boards: DataFrame) -> DataFrame:
    """Earliest arrival in every port that a start reaches, the ports of one shortest route, and the arrival by one sailing."""
    state = starts.select(
        *START, F.col("origin").alias("port"), F.col("sailing_date").cast("timestamp").alias("arrival"),
        F.array("origin").alias("ports"), F.lit(None).cast("timestamp").alias("direct_arrival"), F.lit(True).alias("fresh"),
    )
    first = True
    while True:
        going = state.where("fresh").select(*START, "port", "arrival", "ports", F.to_date("arrival").alias("day"))
        onward = going.join(boards, ["port", "day"]).where("leaves IS NULL OR leaves >= arrival")
        found = onward.groupBy(*START, F.col("next_port").alias("port")).agg(F.min(F.struct("arrives", "ports")).alias("new"))
        better = F.coalesce(F.col("new.arrives") < F.col("arrival"), F.col("arrival").isNull())
        state = state.drop("fresh").join(found, [*START, "port"], "full").select(
            *START, "port",
            F.when(better, F.col("new.arrives")).otherwise(F.col("arrival")).alias("arrival"),
            F.when(better, F.concat("new.ports", F.array("port"))).otherwise(F.col("ports")).alias("ports"),
            (F.col("new.arrives") if first else F.col("direct_arrival")).alias("direct_arrival"),
            better.alias("fresh"),
        ).checkpoint()
        first = False
        if state.where("fresh").isEmpty():
            return state.drop("fresh")


def routes(searches: DataFrame, sailings: DataFrame) -> DataFrame:
    """One row per distinct search (origin, dest, sailing_date); all else is null without a route or within one port."""
    searches = searches.select("origin", "dest", "sailing_date").distinct()
    starts = searches.where("origin <> dest").select(*START).distinct()
    first_day = starts.agg(F.min("sailing_date")).first()[0]
    checkpoint_dir(searches.sparkSession)
    boards = departures(sailings.where("eta > etd"), first_day).checkpoint()
    reached = reached_ports(starts, boards).where("port <> origin").withColumnRenamed("port", "dest")
    return searches.join(reached, ["origin", "dest", "sailing_date"], "left").select(
        "origin", "dest", "sailing_date", "arrival", (F.size("ports") - 1).alias("sailings"), "ports", "direct_arrival"
    )


def route_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earliest arrival for every lane and date that customers asked for, over the sailings known from bookings."""
    port = lambda name: F.upper(F.trim(name)).alias(name)
    sailings = read_table(spark, data_dir, "bookings", ["origin", "dest", "etd", "eta"]).select(port("origin"), port("dest"), "etd", "eta")
    return routes(quotes(spark, data_dir, ["origin", "dest", "sailing_date"]).select(port("origin"), port("dest"), "sailing_date"), sailings)
