"""Streaming alerts for requests that are stuck after being sent to shipping, or are promised for today and at risk."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, lit, struct, when

from parcelworks import clock, vocabulary
from parcelworks.functions.columns import is_true
from parcelworks.functions.times import (
    later_by_more_than,
    timestamp_literal,
    on_day,
    span,
)
from parcelworks.operators.joins import join_salted
from parcelworks.operators.lineage import discard, materialize, materialize_with_count
from parcelworks.sinks.keyed import DELETED, KeyedTable
from parcelworks.sources.schemas import (
    BOOLEAN,
    LONG,
    INGESTION_ORDER_COLUMNS,
    STRING,
    TIMESTAMP_NTZ,
    get_subschema,
    build_struct,
)
from parcelworks.sources.tables import read_table
from parcelworks.storage import resolve_job_folder
from parcelworks.streaming.runner import (
    CATCH_UP_CONFIG,
    MicroBatchConfig,
    read_stream,
    run_stream,
)

WAITS_SCHEMA = build_struct(
    sr_id=LONG, waiting_since=TIMESTAMP_NTZ, resolved_at=TIMESTAMP_NTZ
)
REVIEWS_SCHEMA = build_struct(
    sr_id=LONG,
    waiting_since=TIMESTAMP_NTZ,
    resolved_at=TIMESTAMP_NTZ,
    review_at=TIMESTAMP_NTZ,
)
HUB_SCAN_SCHEMA = get_subschema(
    "tracking_events", *INGESTION_ORDER_COLUMNS, "location", "event_time"
)
WATCH_LIST_SCHEMA = build_struct(
    sr_id=LONG, client_id=STRING, last_scan=HUB_SCAN_SCHEMA, repromised=BOOLEAN
)
# Statuses indicating that a request has reached its delivery hub or a final state.
WATCH_LIST_EXIT_STATUSES = (
    vocabulary.DELIVERY_HUB_SCAN,
    vocabulary.RETURN_HUB_SCAN,
    vocabulary.OUT_FOR_DELIVERY,
    vocabulary.DELIVERY_ATTEMPTED,
    vocabulary.RETURN_CONFIRMED,
    *vocabulary.FINAL_STATUSES,
)


def _with_wait_start(events: DataFrame) -> DataFrame:
    wait_starts = (
        events.filter("sent")
        .groupBy("sr_id")
        .agg(F.min("created_at").alias("waiting_since"))
    )
    return join_salted(events, wait_starts, ["sr_id"], "left")


def prune_progress_events(events: DataFrame) -> DataFrame:
    """Drop the progress events that can never affect a request's wait interval.

    A late event can only move the interval's start and end earlier. All distinct events before the start are therefore
    kept, and of the rest only the first ``sent`` (to shipping) event and the first other event.
    """
    pre_start_time = when(
        ~is_true(col("created_at") >= col("waiting_since")), col("created_at")
    )
    pruned_events = (
        _with_wait_start(events)
        .groupBy("sr_id", "sent", pre_start_time)
        .agg(F.min("created_at").alias("created_at"))
    )
    return pruned_events.select(*events.columns)


def compute_wait_intervals(events: DataFrame) -> DataFrame:
    """Return when each request was first ``sent`` to shipping and the time of its first other event from then on."""
    events_since_start = _with_wait_start(events).filter("created_at >= waiting_since")
    progress_time = when(~col("sent"), col("created_at"))
    return events_since_start.groupBy("sr_id", "waiting_since").agg(
        F.min(progress_time).alias("resolved_at")
    )


def compute_alert_changes(
    waits: DataFrame, now: datetime, max_wait: timedelta
) -> DataFrame:
    """Return each wait interval as of ``now``, flagged for deletion unless its duration exceeds ``max_wait``."""
    waits_as_of_now = waits.withColumn(
        "resolved_at",
        when(col("resolved_at") <= timestamp_literal(now), col("resolved_at")),
    )
    is_overdue = later_by_more_than(
        coalesce("resolved_at", timestamp_literal(now)), "waiting_since", max_wait
    )
    return waits_as_of_now.withColumn(DELETED, ~is_overdue)


def compute_review_changes(
    waits: DataFrame, now: datetime, max_wait: timedelta
) -> DataFrame:
    """Add ``review_at``, the next time each wait's alert changes without new events.

    Waits that need no further review are flagged for deletion.
    """
    deadline = col("waiting_since") + span(max_wait)
    resolved_at = col("resolved_at")
    review_at = (
        when(resolved_at <= deadline, None)
        .when(deadline >= timestamp_literal(now), deadline)
        .when(resolved_at > timestamp_literal(now), resolved_at)
    )
    return waits.withColumn("review_at", review_at).withColumn(
        DELETED, col("review_at").isNull()
    )


def compute_watch_list_changes(watch_list: DataFrame, events: DataFrame) -> DataFrame:
    """Compute watch list updates and deletes from new events. Requests already removed are not matched again."""
    status = col("status")
    updates = events.groupBy("sr_id").agg(
        F.max(
            when(status == vocabulary.SORTING_HUB_SCAN, struct(*HUB_SCAN_SCHEMA.names))
        ).alias("new_scan"),
        is_true(bool_or(col("notes") == vocabulary.REPROMISE_NOTE)).alias(
            "new_promise"
        ),
        is_true(bool_or(status.isin(*WATCH_LIST_EXIT_STATUSES))).alias(DELETED),
    )
    return watch_list.join(updates, "sr_id").withColumns(
        {
            "last_scan": greatest("last_scan", "new_scan"),
            "repromised": col("repromised") | col("new_promise"),
        }
    )


def stream_stuck_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    max_wait: timedelta = timedelta(hours=24),
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain an alert for each request with no progress within ``max_wait`` of being sent to shipping.

    Each batch evaluates only the requests it affects. Waits whose alert can change without new events are stored with
    a review time and re-evaluated once the clock (or ``run_time``) passes it, so inactive requests are still detected.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_stuck_alerts")
    events = read_stream(spark, input_dir, "tracking_events", pace).dropna(
        subset="status"
    )
    progress_events = events.select(
        "sr_id",
        "created_at",
        (col("status") == vocabulary.SENT_TO_SHIPPING).alias("sent"),
    )
    progress_table = KeyedTable(
        spark, f"{folder}/marks", progress_events.schema, progress_events.columns
    )
    reviews_table = KeyedTable(spark, f"{folder}/reviews", REVIEWS_SCHEMA, ["sr_id"])
    alerts_table = KeyedTable(spark, f"{folder}/alerts", WAITS_SCHEMA, ["sr_id"])

    def evaluate_waits(waits: DataFrame, now: datetime) -> None:
        alerts_table.apply(compute_alert_changes(waits, now, max_wait))
        reviews_table.apply(compute_review_changes(waits, now, max_wait))

    def process_due_reviews() -> None:
        now = run_time or clock.now()
        due_reviews, due_count = materialize_with_count(
            reviews_table.read().filter(col("review_at") <= timestamp_literal(now))
        )
        if due_count:
            evaluate_waits(due_reviews, now)
        discard(due_reviews)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        process_due_reviews()
        pruned_events = materialize(
            prune_progress_events(
                progress_table.rows_for(batch.select("sr_id")).unionByName(batch)
            )
        )
        waits = materialize(compute_wait_intervals(pruned_events))
        progress_table.apply(pruned_events, batch_id)
        evaluate_waits(waits, run_time or clock.now())
        discard(pruned_events, waits)

    run_stream(
        progress_events, folder, pace, process_batch, when_idle=process_due_reviews
    )
    return alerts_table.read()


def stream_promise_watch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain a watch list of requests promised for the run date that are not yet at a delivery hub or final state."""
    run_date = run_date or clock.today()
    folder = f"{resolve_job_folder(spark, output_dir, 'stream_promise_watch')}/day={run_date}"
    watch_list_table = KeyedTable(
        spark, f"{folder}/watch_list", WATCH_LIST_SCHEMA, ["sr_id"]
    )
    if not watch_list_table.exists():
        due_requests = read_table(spark, input_dir, "requests").filter(
            on_day("service_completion_date", run_date)
        )
        watch_list_table.apply(
            due_requests.withColumns(
                {"last_scan": lit(None).cast(HUB_SCAN_SCHEMA), "repromised": lit(False)}
            )
        )

    events = read_stream(spark, input_dir, "tracking_events", pace).filter(
        col("status").isin(vocabulary.SORTING_HUB_SCAN, *WATCH_LIST_EXIT_STATUSES)
        | (col("notes") == vocabulary.REPROMISE_NOTE)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        watch_list_table.apply(
            compute_watch_list_changes(watch_list_table.read(), batch), batch_id
        )

    run_stream(events.drop("origin_system"), folder, pace, process_batch)
    return watch_list_table.read().select(
        "sr_id",
        "client_id",
        col("last_scan.location").alias("last_hub"),
        col("last_scan.event_time").alias("last_hub_time"),
        "repromised",
    )
