"""Streaming jobs for tracking events: ingestion, latest status per request and hourly scan counts per hub."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct, to_date

from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.times import hour_start, later_by_more_than
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.operators.joins import join_salted
from parcelworks.operators.picks import latest_where
from parcelworks.operators.sets import union_all
from parcelworks.sinks.keyed import KeyedTable
from parcelworks.sinks.tables import (
    append_new_by_day,
    read_day_partitions,
    read_table_or_empty,
)
from parcelworks.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_struct
from parcelworks.storage import resolve_job_folder
from parcelworks.streaming.runner import (
    CATCH_UP_CONFIG,
    MicroBatchConfig,
    read_stream,
    run_stream,
)
from parcelworks.vocabulary import DELIVERY_HUB_SCAN, RETURN_HUB_SCAN, SORTING_HUB_SCAN

CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)
LATE_EVENT_THRESHOLD = timedelta(hours=24)
INBOUND_SCAN_STATUSES = (SORTING_HUB_SCAN, DELIVERY_HUB_SCAN, RETURN_HUB_SCAN)
HUB_HOURLY_COUNTS_SCHEMA = build_struct(
    location=STRING, hour_start=TIMESTAMP_NTZ, scans=LONG, parcels=LONG
)


def route_events(events: DataFrame) -> DataFrame:
    """Add each event's ``route`` (``accepted`` or a quarantine reason) and the ``day`` it was stored."""
    quarantine_rules = {
        "invalid": col("status").isNull() | col("event_time").isNull(),
        "clock_ahead": later_by_more_than(
            "event_time", "created_at", CLOCK_SKEW_TOLERANCE
        ),
        "late": later_by_more_than("created_at", "event_time", LATE_EVENT_THRESHOLD),
    }
    return events.withColumns(
        {
            "route": first_matching_label(quarantine_rules, "accepted"),
            "day": to_date("created_at"),
        }
    )


def get_latest_statuses(events: DataFrame) -> DataFrame:
    """Return each request's latest status by event time and its last known location."""
    latest_location = latest_where(
        col("location").isNotNull(), ["event_time", "event_id"], "location"
    )
    return (
        events.dropna(subset=["status", "event_time"])
        .groupBy("sr_id")
        .agg(
            F.max(struct("event_time", "event_id", "status")).alias("newest"),
            latest_location.alias("located"),
        )
        .select(
            "sr_id",
            "newest.status",
            "newest.event_time",
            "newest.event_id",
            "located.location",
        )
        .toDF("sr_id", "status", "status_time", "event_id", "last_location")
    )


def stream_event_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Ingest every tracking event exactly once, into either the accepted table or the quarantine table.

    The output tables also serve as the deduplication state. Both are partitioned by day and duplicates of an event
    share the same day, so each batch is checked only against the ids in its own day partitions.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_event_ingest")
    events = route_events(read_stream(spark, input_dir, "tracking_events", pace))
    is_accepted = col("route") == "accepted"

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            spark,
            lambda: append_new_by_day(
                batch.filter(is_accepted), f"{folder}/accepted", ["event_id"]
            ),
            lambda: append_new_by_day(
                batch.filter(~is_accepted), f"{folder}/quarantine", ["event_id"]
            ),
        )

    run_stream(events, folder, pace, process_batch)
    ingested_events = union_all(
        read_table_or_empty(spark, f"{folder}/{name}", events.schema)
        for name in ("accepted", "quarantine")
    )
    return ingested_events.select(
        "event_id", "sr_id", "status", "event_time", "created_at", "route"
    )


def stream_latest_status(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain each request's current status and last known location. Late scans never overwrite newer values."""
    folder = resolve_job_folder(spark, output_dir, "stream_latest_status")
    changes = get_latest_statuses(
        read_stream(spark, input_dir, "tracking_events", pace)
    )
    statuses_table = KeyedTable(spark, f"{folder}/statuses", changes.schema, ["sr_id"])
    run_stream(changes, folder, pace, statuses_table.apply)
    return statuses_table.read()


def stream_hub_hourly_scans(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain counts of inbound scans and distinct parcels per hub and event-time hour.

    Deduplicated scans are stored in day partitions, from which the hours affected by each batch are recomputed.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_hub_hourly_scans")
    scan_key = ["sr_id", "location", "event_time"]
    hour_key = ["location", "hour_start"]
    events = read_stream(spark, input_dir, "tracking_events", pace)
    scans = (
        events.filter(col("status").isin(*INBOUND_SCAN_STATUSES))
        .select(*scan_key)
        .dropna()
    )
    scans = scans.withColumns(
        {"hour_start": hour_start("event_time"), "day": to_date("event_time")}
    )
    hourly_counts_table = KeyedTable(
        spark, f"{folder}/hours", HUB_HOURLY_COUNTS_SCHEMA, hour_key
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        days = append_new_by_day(batch, f"{folder}/scans", scan_key)
        stored_scans = read_day_partitions(spark, f"{folder}/scans", scans.schema, days)
        affected_scans = join_salted(
            stored_scans, batch.select(hour_key).distinct(), hour_key, "left_semi"
        )
        counts = affected_scans.groupBy(hour_key).agg(
            count("*").alias("scans"), count_distinct("sr_id").alias("parcels")
        )
        hourly_counts_table.apply(counts, batch_id)

    run_stream(scans, folder, pace, process_batch)
    return hourly_counts_table.read()
