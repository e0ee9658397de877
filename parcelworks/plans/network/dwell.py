"""Parcel dwell time and peak occupancy per hub."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, min_by, struct

from parcelworks.functions.columns import nulls_last, sort_key
from parcelworks.functions.times import hours_between
from parcelworks.operators.sequences import (
    with_window_measures,
    previous_row,
    running_sum,
)
from parcelworks.sources.tables import read_table


def find_hub_stays(routes: DataFrame) -> DataFrame:
    """Return ``hub``, ``came_at`` and ``left_at`` for each trip that starts where the parcel's previous trip ended."""
    trips = routes.dropna(subset=["tracking_id", "left_at"]).distinct()
    order_by = ["left_at", *nulls_last("from_hub", "to_hub", "arrived_at")]
    return (
        with_window_measures(
            trips,
            ["tracking_id"],
            order_by,
            before=previous_row("to_hub", "arrived_at"),
        )
        .filter("before.to_hub = from_hub and before.arrived_at < left_at")
        .select(
            col("from_hub").alias("hub"),
            col("before.arrived_at").alias("came_at"),
            "left_at",
        )
    )


def compute_hub_dwell_stats(stays: DataFrame) -> DataFrame:
    """Compute each hub's stay count, mean dwell time, peak occupancy and the time that peak was first reached."""
    hours = hours_between("came_at", "left_at")
    arrival = struct(
        col("came_at").alias("at"), lit(1).alias("change"), hours.alias("hours")
    )
    departure = struct(
        col("left_at").alias("at"), lit(-1).alias("change"), lit(0.0).alias("hours")
    )
    occupancy_deltas = (
        stays.select("hub", inline(array(arrival, departure)))
        .groupBy("hub", "at")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") > 0).alias("came"),
            F.sum("hours").alias("hours"),
        )
    )
    return (
        with_window_measures(
            occupancy_deltas, ["hub"], ["at"], held=running_sum("change")
        )
        .groupBy("hub")
        .agg(
            F.sum("came").alias("stays"),
            (F.sum("hours") / F.sum("came")).alias("mean_hours"),
            F.max("held").alias("peak_parcels"),
            min_by("at", sort_key(-col("held"), "at")).alias("peak_at"),
        )
    )


def hub_dwell_and_peak(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute parcel dwell time and peak occupancy for each hub."""
    return compute_hub_dwell_stats(
        find_hub_stays(read_table(spark, input_dir, "route_events"))
    )
