"""Status history and transition analytics for requests and shipments."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    to_date,
    when,
)

from parcelworks.functions.statuses import to_client_status, direction
from parcelworks.functions.times import later_by_more_than
from parcelworks.operators.sequences import (
    group_sum,
    with_window_measures,
    max_before,
    next_row,
    row_number,
    previous_row,
)
from parcelworks.operators.slices import salt_hot_groups
from parcelworks.plans.events import get_status_transitions
from parcelworks.sources.schemas import INGESTION_ORDER_COLUMNS
from parcelworks.sources.tables import read_table


def _deduplicate_status_events(events: DataFrame) -> DataFrame:
    """Deduplicate events and add the ``_slice`` salt column.

    Unlike ``distinct()``, this leaves each salted group in one partition, sorted newest first.
    """
    salted = salt_hot_groups(
        events.select("sr_id", *INGESTION_ORDER_COLUMNS, "status"), ["sr_id"]
    )
    newest_first = Window.partitionBy("sr_id", "_slice").orderBy(
        *map(desc, INGESTION_ORDER_COLUMNS), desc("status")
    )
    is_first_copy = F.row_number().over(newest_first) == F.rank().over(newest_first)
    return (
        salted.withColumn("first_copy", is_first_copy)
        .filter("first_copy")
        .drop("first_copy")
    )


def _latest_two_events(events: DataFrame, *keys: str) -> DataFrame:
    """Return the latest two events per group, ranked by ``age``. Only the latest holds the total ``event_count``."""
    newest_first = Window.partitionBy(*keys).orderBy(
        *map(desc, INGESTION_ORDER_COLUMNS)
    )
    total = F.sum("event_count").over(
        newest_first.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    ranked = events.withColumns(
        {"age": F.row_number().over(newest_first), "event_count": total}
    )
    return ranked.filter("age <= 2").withColumn(
        "event_count", when(col("age") == 1, col("event_count"))
    )


def last_two_statuses(events: DataFrame, *, counted: bool = False) -> DataFrame:
    """Return the status and time of each request's last two ingested events, plus ``event_count`` if ``counted``.

    The full event set is shuffled once, then reduced to two rows per request (two per salt value for hot keys).
    """
    latest_per_salt = _latest_two_events(
        _deduplicate_status_events(events).withColumn("event_count", lit(1)),
        "sr_id",
        "_slice",
    )
    aggregations = [
        F.max(when(col("age") == rank, col(column))).alias(f"{prefix}_{suffix}")
        for rank, prefix in ((1, "current"), (2, "previous"))
        for column, suffix in (("status", "status"), ("created_at", "at"))
    ]
    if counted:
        aggregations.append(F.sum("event_count").alias("event_count"))
    return (
        _latest_two_events(latest_per_salt, "sr_id").groupBy("sr_id").agg(*aggregations)
    )


def build_state_intervals(history: DataFrame) -> DataFrame:
    """Build state validity intervals for each shipment, collapsing consecutive log rows with the same state."""
    change_log = with_window_measures(
        history.dropna(subset="new_status"),
        ["shipment_id"],
        ["created_at", "history_id"],
        before=previous_row("new_status"),
        row_no=row_number(),
        row_count=group_sum(lit(1)),
    )
    interval_starts = change_log.filter(
        ~col("before.new_status").eqNullSafe(col("new_status"))
    ).drop("before", "history_id")
    intervals = with_window_measures(
        interval_starts,
        ["shipment_id"],
        ["row_no"],
        period_no=row_number(),
        after=next_row("created_at", "row_no"),
    )
    return intervals.select(
        "shipment_id",
        "period_no",
        col("new_status").alias("state"),
        col("created_at").alias("valid_from"),
        col("after.created_at").alias("valid_to"),
        (coalesce("after.row_no", col("row_count") + 1) - col("row_no")).alias(
            "log_rows"
        ),
    )


def count_transitions(events: DataFrame) -> DataFrame:
    """Aggregate occurrences, distinct requests, and mean and max duration for each status transition."""
    return (
        get_status_transitions(events)
        .groupBy("from_status", "to_status")
        .agg(
            count("*").alias("step_count"),
            count_distinct("sr_id").alias("request_count"),
            avg("hours").alias("mean_hours"),
            F.max("hours").alias("max_hours"),
        )
    )


def profile_lateness(events: DataFrame) -> DataFrame:
    """Count events with missing, future, late or out-of-order timestamps per origin system and ingestion date."""
    deduplicated = events.select(
        "sr_id", *INGESTION_ORDER_COLUMNS, "event_time", "origin_system"
    ).distinct()
    with_running_max = with_window_measures(
        deduplicated,
        ["sr_id"],
        INGESTION_ORDER_COLUMNS,
        newest_so_far=max_before("event_time"),
    )
    event_time = col("event_time")
    return with_running_max.groupBy(
        "origin_system", to_date("created_at").alias("stored_day")
    ).agg(
        count("*").alias("event_count"),
        count_if(event_time.isNull()).alias("no_time"),
        count_if(event_time > col("created_at")).alias("clock_ahead"),
        count_if(
            later_by_more_than("created_at", event_time, timedelta(hours=1))
        ).alias("over_1_hour"),
        count_if(later_by_more_than("created_at", event_time, timedelta(days=1))).alias(
            "over_1_day"
        ),
        count_if(col("newest_so_far") > event_time).alias("out_of_order"),
    )


def normalized_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each request's raw status to the client-facing status for its direction."""
    requests = read_table(spark, input_dir, "requests").select(
        "sr_id", "status", direction("sr_type").alias("direction")
    )
    return requests.withColumn(
        "normalized_status", to_client_status("status", "direction")
    )


def previous_status(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each request's current status, previous status and distinct event count."""
    events = read_table(spark, input_dir, "tracking_events")
    return last_two_statuses(events.filter("sr_id is not null"), counted=True)


def status_intervals(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert the shipping store's change log into state validity intervals per shipment."""
    return build_state_intervals(read_table(spark, input_dir, "status_history"))


def status_transitions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the frequency and duration of status transitions across all requests."""
    return count_transitions(read_table(spark, input_dir, "tracking_events"))


def late_event_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report late-arriving, out-of-order and future-dated events per origin system and day."""
    return profile_lateness(read_table(spark, input_dir, "tracking_events"))
