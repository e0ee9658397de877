"""Service-level analytics: promise adherence, open request aging and pickup attempt limit simulation."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    lower,
    min_by,
    sequence,
    to_date,
    unix_date,
)

from parcelworks import clock
from parcelworks.functions.columns import first_matching_label, is_true, sort_key
from parcelworks.functions.text import isin_ignore_case
from parcelworks.functions.times import timestamp_literal
from parcelworks.plans.events import get_completion_times
from parcelworks.sources.tables import read_tables
from parcelworks.vocabulary import (
    CANCELLED_STATUSES,
    FINAL_STATUSES,
    PICKUP_DONE,
    PICKUP_REATTEMPT,
)

AGING_BUCKETS = {
    "under_1_day": timedelta(days=1),
    "under_3_days": timedelta(days=3),
    "under_7_days": timedelta(days=7),
}


def compute_promise_adherence(
    requests: DataFrame, events: DataFrame, run_date: date
) -> DataFrame:
    """Count on-time, late and incomplete requests per client and promised day, with a rolling 7-day on-time rate.

    Only uncancelled requests due before ``run_date`` are included.
    """
    promised_at = col("service_completion_date")
    completed_at = col("completed_at")
    due_requests = requests.filter(
        (promised_at < timestamp_literal(run_date))
        & ~is_true(isin_ignore_case("status", CANCELLED_STATUSES))
    )
    daily_counts = (
        due_requests.join(get_completion_times(events), "sr_id", "left")
        .groupBy("client_id", to_date(promised_at).alias("promise_day"))
        .agg(
            count("*").alias("due"),
            count_if(completed_at <= promised_at).alias("on_time"),
            count_if(completed_at > promised_at).alias("late"),
            count_if(completed_at.isNull()).alias("not_completed"),
        )
    )
    week_window = (
        Window.partitionBy("client_id")
        .orderBy(unix_date("promise_day"))
        .rangeBetween(-6, 0)
    )
    return daily_counts.withColumn(
        "week_rate", F.sum("on_time").over(week_window) / F.sum("due").over(week_window)
    )


def compute_request_aging(
    requests: DataFrame, events: DataFrame, run_time: datetime
) -> DataFrame:
    """Count open requests by idle-time bucket and find the longest-idle request, per client and status."""
    last_events = events.groupBy("sr_id").agg(
        F.max("created_at").alias("last_event_at")
    )
    last_active_at = greatest("created_at", "last_event_at")
    aging_bucket = first_matching_label(
        {
            name: last_active_at > timestamp_literal(run_time - max_idle)
            for name, max_idle in AGING_BUCKETS.items()
        },
        "older",
    )
    return (
        requests.filter(~is_true(isin_ignore_case("status", FINAL_STATUSES)))
        .join(last_events, "sr_id", "left")
        .groupBy("client_id", lower("status").alias("status"))
        .agg(
            *(
                count_if(aging_bucket == name).alias(name)
                for name in (*AGING_BUCKETS, "older")
            ),
            min_by("sr_id", sort_key(last_active_at, "sr_id")).alias("oldest_sr_id"),
        )
    )


def simulate_pickup_limits(
    shipments: DataFrame, history: DataFrame, highest_limit: int
) -> DataFrame:
    """Count, per merchant, shipments reaching each limit up to ``highest_limit`` and those eventually picked up."""
    status = col("new_status")
    attempt_counts = (
        history.filter(status.isin(PICKUP_REATTEMPT, PICKUP_DONE))
        .groupBy(col("shipment_id").alias("id"))
        .agg(
            count_if(status == PICKUP_REATTEMPT).alias("attempts"),
            bool_or(status == PICKUP_DONE).alias("done"),
        )
        .filter("attempts > 0")
    )
    limits_reached = sequence(lit(1), least("attempts", lit(highest_limit)).cast("int"))
    return (
        attempt_counts.join(shipments, "id")
        .select("merchant_code", explode(limits_reached).alias("attempt_limit"), "done")
        .groupBy("merchant_code", "attempt_limit")
        .agg(count("*").alias("reached"), count_if("done").alias("picked_up"))
        .withColumn("pickup_rate", col("picked_up") / col("reached"))
    )


def promise_adherence(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None
) -> DataFrame:
    """Report on-time completion per client and promised day, with a rolling 7-day rate."""
    return compute_promise_adherence(
        *read_tables(spark, input_dir, "requests", "tracking_events"),
        run_date or clock.today(),
    )


def open_request_aging(
    spark: SparkSession, input_dir: str, *, run_time: datetime | None = None
) -> DataFrame:
    """Report time since last activity for open requests, per client and status."""
    return compute_request_aging(
        *read_tables(spark, input_dir, "requests", "tracking_events"),
        run_time or clock.now(),
    )


def pickup_limit_what_if(
    spark: SparkSession, input_dir: str, *, highest_limit: int = 15
) -> DataFrame:
    """Report, per merchant, how many shipments each attempt limit would affect and their eventual pickup rate."""
    return simulate_pickup_limits(
        *read_tables(spark, input_dir, "shipments", "status_history"), highest_limit
    )
