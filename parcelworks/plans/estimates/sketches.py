"""Distinct counts, quantiles and heavy hitters from mergeable sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    to_date,
)

from parcelworks.functions.times import hours_between
from parcelworks.operators.frequent import find_heavy_hitters
from parcelworks.plans.events import get_completion_times
from parcelworks.sinks.tables import overwrite_day_partitions, write_table
from parcelworks.sources.tables import read_table, read_tables
from parcelworks.storage import resolve_job_folder
from parcelworks.vocabulary import DELIVERED

# 2 ** 14 registers: at most 16 KB per sketch, for a standard error of 0.8 percent.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
HEAVY_HITTER_DIMENSIONS = ("sr_id", "location")


def build_daily_hub_sketches(events: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of request ids per location and event date."""
    return (
        events.dropna(subset=["location", "event_time"])
        .groupBy("location", to_date("event_time").alias("day"))
        .agg(hll_sketch_agg("sr_id", HLL_BITS).alias("sketch"))
    )


def estimate_weekly_parcels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct requests over a trailing 7-day window for each location and day that has a sketch."""
    return (
        sketches.withColumn("days_later", explode(sequence(lit(0), lit(6))))
        .groupBy("location", date_add("day", "days_later").alias("day"))
        .agg(
            hll_sketch_estimate(hll_union_agg("sketch")).alias("parcels_7d"),
            F.min("days_later").alias("gap"),
        )
        .filter("gap = 0")
        .drop("gap")
    )


def estimate_delivery_quantiles(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Count delivered requests and estimate quantiles of booking-to-delivery hours per client and tier."""
    delivered = requests.join(
        get_completion_times(events, [DELIVERED]), "sr_id"
    ).filter("completed_at >= created_at")
    quantiles = percentile_approx(
        hours_between("created_at", "completed_at"),
        list(QUANTILES.values()),
        QUANTILE_ACCURACY,
    )
    return delivered.groupBy("client_id", "tier").agg(
        count("*").alias("delivered"),
        *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
    )


def approx_weekly_hub_parcels(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Estimate trailing 7-day distinct requests per hub from stored daily sketches.

    All sketches are rebuilt by default. If ``days`` is given, only those partitions are overwritten and the rest are
    reused without reprocessing their events.
    """
    sketches = build_daily_hub_sketches(read_table(spark, input_dir, "tracking_events"))
    path = f"{resolve_job_folder(spark, output_dir, 'approx_weekly_hub_parcels')}/summaries"
    if days is None:
        return estimate_weekly_parcels(
            write_table(sketches, path, partition_by=["day"])
        )
    return estimate_weekly_parcels(
        overwrite_day_partitions(
            sketches.filter(col("day").isin(list(days))), path, days
        )
    )


def approx_delivery_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 booking-to-delivery time per client and tier."""
    return estimate_delivery_quantiles(
        *read_tables(spark, input_dir, "requests", "tracking_events")
    )


def approx_heavy_scan_sources(
    spark: SparkSession, input_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Find the heavy-hitter requests and hubs that account for a large share of all tracking events."""
    return find_heavy_hitters(
        read_table(spark, input_dir, "tracking_events"), HEAVY_HITTER_DIMENSIONS, share
    )
