"""Booking failure analytics across all dates: recovery cohorts, unserviceable pincodes and failure reasons."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    desc,
    max_by,
    row_number,
    to_date,
    unix_date,
    when,
)

from parcelworks.functions.columns import sort_key
from parcelworks.functions.statuses import FORWARD
from parcelworks.functions.text import message_template
from parcelworks.functions.times import hours_between
from parcelworks.operators.joins import join_skewed
from parcelworks.plans.reports.failures import find_unrecovered_failures
from parcelworks.sources.documents import with_service_details
from parcelworks.sources.tables import read_tables


def compute_recovery_cohorts(
    failures: DataFrame, tracking_index: DataFrame, requests: DataFrame
) -> DataFrame:
    """Aggregate failed ids, attempts, recoveries and mean time to recovery by date of first failure."""
    failed_bookings = (
        failures.dropna(subset="tracking_id")
        .groupBy("tracking_id")
        .agg(F.min("created_at").alias("first_failed_at"), count("*").alias("attempts"))
        .join(tracking_index, "tracking_id", "left")
    )
    wait_hours = hours_between("first_failed_at", "created_at")
    return (
        join_skewed(failed_bookings, requests, ["sr_id"], "left")
        .groupBy(to_date("first_failed_at").alias("first_day"))
        .agg(
            count("*").alias("failed_ids"),
            F.sum("attempts").alias("attempts"),
            count("sr_id").alias("recovered_ids"),
            (count("sr_id") / count("*")).alias("recovery_rate"),
            avg(when(wait_hours >= 0, wait_hours)).alias("mean_wait_hours"),
        )
    )


def rank_pincodes(
    failures: DataFrame, tracking_index: DataFrame, top: int
) -> DataFrame:
    """Return each client's ``top`` destination pincodes, ranked by unrecovered forward bookings."""
    unrecovered_counts = (
        with_service_details(
            find_unrecovered_failures(
                failures.select("tracking_id", "id", "client_request"), tracking_index
            )
        )
        .filter(col("service_leg") == FORWARD)
        .dropna(subset=["client_name", "destination_pincode"])
        .groupBy("client_name", col("destination_pincode").alias("pincode"))
        .agg(
            count_distinct("tracking_id").alias("lost_ids"),
            count_distinct("source_pincode").alias("source_pincodes"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("client_name").orderBy(desc("lost_ids"), "pincode")
    )
    ranked = unrecovered_counts.select(
        "client_name", rank.alias("place"), "pincode", "lost_ids", "source_pincodes"
    )
    return ranked.filter(col("place") <= top)


def aggregate_reason_templates(
    failures: DataFrame, tracking_index: DataFrame
) -> DataFrame:
    """Aggregate attempts, failed ids, unrecovered ids and the peak day for each failure reason template.

    Grouping sets compute the per-id and per-day counts in a single pass. Per-day rows have a null ``tracking_id``.
    """
    templated = failures.select(
        message_template("reason").alias("template"), "tracking_id", "day"
    )
    counts = templated.groupingSets(
        [["template", "tracking_id"], ["template", "day"]], *templated.columns
    ).count()
    daily_attempts = when(col("day").isNotNull(), col("count"))
    return (
        join_skewed(counts, tracking_index, ["tracking_id"], "left")
        .groupBy("template")
        .agg(
            F.sum(daily_attempts).alias("attempts"),
            count("tracking_id").alias("failed_ids"),
            (count("tracking_id") - count("sr_id")).alias("unrecovered_ids"),
            max_by("day", sort_key(daily_attempts, -unix_date("day"))).alias(
                "peak_day"
            ),
        )
    )


def failure_recovery_cohorts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the recovery rate and time to recovery of failed bookings by date of first failure."""
    return compute_recovery_cohorts(
        *read_tables(
            spark, input_dir, "creation_failures", "tracking_index", "requests"
        )
    )


def unserviceable_pincodes(
    spark: SparkSession, input_dir: str, *, top: int = 10
) -> DataFrame:
    """Rank each client's destination pincodes by number of unrecovered bookings."""
    return rank_pincodes(
        *read_tables(spark, input_dir, "creation_failures", "tracking_index"), top
    )


def failure_reason_templates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group free-text failure reasons into templates to identify the most common and the unrecovered causes."""
    return aggregate_reason_templates(
        *read_tables(spark, input_dir, "creation_failures", "tracking_index")
    )
