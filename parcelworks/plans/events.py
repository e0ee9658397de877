"""Shared tracking event transformations: request milestones, completion times and status transitions."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from parcelworks import vocabulary
from parcelworks.functions.times import hours_between
from parcelworks.operators.sequences import with_window_measures, previous_row

# Maps each milestone column to its status, in normal request lifecycle order.
MILESTONES = {
    "pickup_at": vocabulary.PICKUP_RECEIVED,
    "hub_at": vocabulary.SORTING_HUB_SCAN,
    "delivery_hub_at": vocabulary.DELIVERY_HUB_SCAN,
    "rto_at": vocabulary.RETURN_CONFIRMED,
    "delivered_at": vocabulary.DELIVERED,
}


def earliest_event_time(*statuses: str) -> Column:
    """Return an aggregate expression for the earliest event time with any of the given statuses."""
    return F.min(when(col("status").isin(*statuses), col("event_time")))


def pivot_milestones(
    events: DataFrame, milestones: Mapping[str, str] = MILESTONES
) -> DataFrame:
    """Return one row per request in ``events``, with the earliest time of each milestone (null if not reached)."""
    return events.groupBy("sr_id").agg(
        *(
            earliest_event_time(status).alias(name)
            for name, status in milestones.items()
        )
    )


def get_completion_times(
    events: DataFrame, statuses: Sequence[str] = vocabulary.COMPLETED_STATUSES
) -> DataFrame:
    """Return the time each request first reached one of ``statuses``, as ``completed_at``."""
    completion_events = events.filter(col("status").isin(*statuses))
    return completion_events.groupBy("sr_id").agg(
        F.min("event_time").alias("completed_at")
    )


def get_status_transitions(events: DataFrame) -> DataFrame:
    """Return each request's consecutive status pairs by event time, with the elapsed ``hours``."""
    status_events = events.select("sr_id", "event_time", "status").dropna().distinct()
    with_previous = with_window_measures(
        status_events,
        ["sr_id"],
        ["event_time", "status"],
        before=previous_row("event_time", "status"),
    )
    return with_previous.filter(col("before").isNotNull()).select(
        "sr_id",
        col("before.status").alias("from_status"),
        col("status").alias("to_status"),
        hours_between("before.event_time", "event_time").alias("hours"),
    )
