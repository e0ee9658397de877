"""Reconcile the statuses pushed to clients against the shipment status history."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, regexp_replace

from parcelworks import clock
from parcelworks.functions.columns import first_matching_label, look_up
from parcelworks.functions.times import later_by_more_than, timestamp_literal
from parcelworks.operators.asof import join_as_of
from parcelworks.operators.joins import join_salted
from parcelworks.sources.documents import with_pushed_status
from parcelworks.sources.tables import read_for_parsing, read_tables
from parcelworks.vocabulary import PUSH_STATUS_BY_STATE


def _read_inputs(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    messages = read_for_parsing(spark, input_dir, "outbound_messages")
    return [*read_tables(spark, input_dir, "shipments", "status_history"), messages]


def _parse_pushes(messages: DataFrame) -> DataFrame:
    pushes = messages.select(
        col("group_id").alias("tracking_id"),
        col("created_at").alias("pushed_at"),
        "message",
    )
    return with_pushed_status(pushes.dropna(subset="tracking_id")).drop("message")


def _get_shipment_tracking_ids(shipments: DataFrame) -> DataFrame:
    return shipments.select(col("id").alias("shipment_id"), "tracking_id").dropna(
        subset="tracking_id"
    )


def find_push_gaps(
    shipments: DataFrame,
    history: DataFrame,
    messages: DataFrame,
    run_time: datetime,
    grace: timedelta,
) -> DataFrame:
    """Return the state changes whose first push is ``missing``, or ``late`` by more than ``grace``.

    Changes still within the grace period at ``run_time`` are excluded.
    """
    state_changes = (
        history.filter(
            col("new_status").isin(*PUSH_STATUS_BY_STATE)
            & (col("created_at") < timestamp_literal(run_time - grace))
        )
        .groupBy("shipment_id", "new_status")
        .agg(F.min("created_at").alias("happened_at"))
        .join(_get_shipment_tracking_ids(shipments), "shipment_id")
        .groupBy(
            "tracking_id",
            look_up("new_status", PUSH_STATUS_BY_STATE).alias("push_status"),
        )
        .agg(F.min("happened_at").alias("happened_at"))
    )
    first_pushes = (
        _parse_pushes(messages)
        .groupBy("tracking_id", col("pushed_status").alias("push_status"))
        .agg(F.min("pushed_at").alias("pushed_at"))
    )
    gap = first_matching_label(
        {
            "missing": col("pushed_at").isNull(),
            "late": later_by_more_than("pushed_at", "happened_at", grace),
        }
    )
    joined = state_changes.join(first_pushes, ["tracking_id", "push_status"], "left")
    return joined.withColumn("gap", gap).dropna(subset="gap")


def find_stale_pushes(
    shipments: DataFrame, history: DataFrame, messages: DataFrame
) -> DataFrame:
    """Return the distinct pushes whose status differs from the tracking id's state as of the push time."""
    state_changes = join_salted(
        history.dropna(subset="new_status"),
        _get_shipment_tracking_ids(shipments),
        ["shipment_id"],
    ).select(
        "tracking_id",
        col("new_status").alias("actual_state"),
        col("created_at").alias("state_since"),
        "history_id",
    )
    pushes = _parse_pushes(messages).distinct()
    joined = join_as_of(
        pushes,
        state_changes,
        ["tracking_id"],
        at="pushed_at",
        since="state_since",
        tie_break="history_id",
    )
    pushed_state = regexp_replace(lower("pushed_status"), r"\Ashipment_", "")
    return joined.filter(pushed_state != col("actual_state")).drop("history_id")


def push_gaps(
    spark: SparkSession,
    input_dir: str,
    *,
    run_time: datetime | None = None,
    grace: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Find pickups, cancellations, dispatches and deliveries with a late or missing client notification."""
    return find_push_gaps(
        *_read_inputs(spark, input_dir), run_time or clock.now(), grace
    )


def stale_pushes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find status messages that did not match the shipment's state at the time they were sent."""
    return find_stale_pushes(*_read_inputs(spark, input_dir))
