"""Roll back requests that are stuck in a status to their previous status.

Three jobs share the same classification logic: ``status_rollback`` records the decisions, ``status_rollback_apply``
applies them to new table snapshots, and ``status_rollback_commands`` queues commands for the workflow service.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    lit,
    try_element_at,
    when,
    zeroifnull,
)

from parcelworks.errors import validate_row_count
from parcelworks.functions.columns import first_matching_label, is_true, look_up
from parcelworks.functions.documents import with_column_no_pushdown
from parcelworks.functions.payloads import (
    payload_digest,
    build_json_body,
    deterministic_request_id,
)
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.operators.joins import join_salted
from parcelworks.operators.lineage import materialize
from parcelworks.operators.sets import count_keys_by_store
from parcelworks.plans.tracking import (
    PROBLEM_REASONS,
    get_listed_histories,
    resolve_tracking,
)
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID, append_ledger
from parcelworks.sinks.outbox import queue_commands
from parcelworks.sinks.snapshots import new_version
from parcelworks.sinks.tables import write_table
from parcelworks.sources.tables import read_tables, table_path
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.storage import build_partition_path, resolve_job_folder
from parcelworks.vocabulary import SENT_TO_ASSETS

ROLLBACK = "rollback"
REJECT_REASONS = {
    **PROBLEM_REASONS,
    "short_history": "the history has fewer than two entries",
    "not_stuck": "the latest status is not the stuck one",
    "no_previous": "the entry before the latest has no status",
}
DECISION_COLUMNS = ("tracking_id", "sr_id", "outcome", "previous_status")
SUBMISSION_COLUMNS = (
    "merchant_reference_id",
    "vendor_id",
    "vendor_code",
    "vendor_name",
    "vendor_tracking_id",
)


@dataclass(frozen=True)
class WorkflowConfig:
    """Deployment-specific identifiers used by the workflow service."""

    ids: Sequence[str]
    """IDs of the workflows that a stuck request may belong to."""
    submission_event: str = "submitted"
    origin_system: str = "shipping"


def _classify_histories(histories: DataFrame, stuck_status: str) -> DataFrame:
    latest_status, previous_status = (
        try_element_at("statuses", lit(position)) for position in (-1, -2)
    )
    outcome = first_matching_label(
        {
            "short_history": ~is_true(array_size("statuses") >= 2),
            "not_stuck": ~latest_status.eqNullSafe(stuck_status),
            "no_previous": previous_status.isNull(),
        },
        otherwise=ROLLBACK,
    )
    classified = histories.withColumn("outcome", coalesce("problem", outcome))
    return classified.withColumn(
        "previous_status", when(col("outcome") == ROLLBACK, previous_status)
    )


def classify_rollbacks(
    ids: DataFrame, index: DataFrame, histories: DataFrame, stuck_status: str
) -> DataFrame:
    """Return one row per tracking ID with its history fields, ``outcome`` and, for rollbacks, ``previous_status``."""
    return _classify_histories(resolve_tracking(ids, index, histories), stuck_status)


def get_rollback_changes(
    ids: DataFrame, index: DataFrame, histories: DataFrame, stuck_status: str
) -> DataFrame:
    """Return one row per request to roll back, with ``previous_status`` and its other history fields."""
    listed_histories = with_column_no_pushdown(
        get_listed_histories(ids, index, histories), "statuses", col("statuses")
    )
    return _classify_histories(listed_histories, stuck_status).filter(
        col("outcome") == ROLLBACK
    )


def apply_status_changes(requests: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``requests`` with the status of each request in ``changes`` set to its ``previous_status``."""
    joined = requests.join(changes.select("sr_id", "previous_status"), "sr_id", "left")
    return joined.withColumn("status", coalesce("previous_status", "status")).select(
        *requests.columns
    )


def split_events(
    events: DataFrame, changes: DataFrame, status: str
) -> tuple[DataFrame, DataFrame]:
    """Split events into retained and removed (changed requests' ``status`` events). Other statuses are not shuffled."""
    has_status = col("status").eqNullSafe(status)
    removal_flags = changes.select("sr_id", lit(True).alias("remove"))
    flagged = materialize(
        join_salted(events.filter(has_status), removal_flags, ["sr_id"], "left")
    )
    retained, removed = (
        flagged.filter(predicate).select(*events.columns)
        for predicate in ("remove is null", "remove")
    )
    return events.filter(~has_status).unionByName(retained), removed


def publish_rollback_snapshot(
    requests: DataFrame,
    events: DataFrame,
    changes: DataFrame,
    stuck_status: str,
    folder: str,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Publish updated requests, retained events and removed events as one snapshot if the row counts reconcile."""
    spark = requests.sparkSession
    to_retain, to_remove = split_events(events, changes, stuck_status)
    with new_version(spark, folder) as version:
        updated_requests, retained_events, removed_events = run_concurrently(
            spark,
            lambda: write_table(
                apply_status_changes(requests, changes), table_path(version, "requests")
            ),
            lambda: write_table(to_retain, table_path(version, "tracking_events")),
            lambda: write_table(to_remove, table_path(version, "removed_events")),
        )
        validate_row_count("requests", requests.count(), updated_requests.count())
        validate_row_count(
            "kept and removed events",
            events.count(),
            retained_events.unionByName(removed_events).count(),
        )
    return updated_requests, retained_events, removed_events


def build_state_events(
    changes: DataFrame, stuck_status: str, workflows: WorkflowConfig, run_id: str
) -> DataFrame:
    """Build one command per changed request to move its workflow from the stuck status to the previous one."""
    sr_id = col("sr_id")
    status = col("previous_status")
    key_parts = (ROLLBACK, run_id, sr_id)
    submission_fields = {name: col(name) for name in SUBMISSION_COLUMNS}
    body = {
        "requestId": deterministic_request_id(5, "request", *key_parts),
        "srId": sr_id,
        "status": status,
        "name": status,
        "smIdToStateIdLookup": dict.fromkeys(workflows.ids, stuck_status),
        "eventMap": {
            workflows.submission_event: {
                "sr_id": sr_id.cast("string"),
                **submission_fields,
            }
        },
        "trackingData": {
            "status": status,
            "originSystem": workflows.origin_system,
            "uniqueIdHash": payload_digest("scan", *key_parts),
        },
        "originSystem": workflows.origin_system,
        "suppressError": False,
    }
    return changes.select(
        payload_digest(*key_parts).alias("command_id"),
        "sr_id",
        "previous_status",
        *submission_fields,
        build_json_body(body).alias("body"),
    )


def queue_state_events(
    commands: DataFrame, output_dir: str | None, run_id: str
) -> None:
    outbox_commands = commands.withColumns(
        {"method": lit("POST"), "entity_key": col("sr_id").cast("string")}
    )
    queue_commands(outbox_commands, output_dir, ROLLBACK, run_id=run_id)


def _read_inputs(
    spark: SparkSession,
    input_dir: str,
    id_files: Sequence[str] | None,
    ids: Sequence[str] | None,
) -> list[DataFrame]:
    listed_ids = read_listed_ids(spark, input_dir, id_files, ids)
    return [
        listed_ids,
        *read_tables(spark, input_dir, "tracking_index", "track_histories"),
    ]


def status_rollback(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    stuck_status: str = SENT_TO_ASSETS,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Determine which listed IDs to roll back, write the change table, and append rejected IDs to the ledger."""
    folder = resolve_job_folder(spark, output_dir, "status_rollback")
    decisions = classify_rollbacks(
        *_read_inputs(spark, input_dir, id_files, ids), stuck_status
    )
    decisions = write_table(
        decisions.select(*DECISION_COLUMNS),
        f"{folder}/decisions/{build_partition_path(run=run_id)}",
    )
    is_rollback = col("outcome") == ROLLBACK
    changes = (
        decisions.filter(is_rollback).select("sr_id", "previous_status").distinct()
    )
    rejects = decisions.filter(~is_rollback).withColumn(
        "reason", look_up("outcome", REJECT_REASONS)
    )
    run_concurrently(
        spark,
        lambda: write_table(
            changes, f"{folder}/changes/{build_partition_path(run=run_id)}"
        ),
        lambda: append_ledger(rejects, folder, run_id),
    )
    return decisions


def status_rollback_apply(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    stuck_status: str = SENT_TO_ASSETS,
) -> DataFrame:
    """Publish new request and event snapshots with the rollback applied, and return a per-request summary.

    Removed events are stored alongside the snapshots. Nothing is published unless all row counts match the input.
    """
    requests, events = read_tables(spark, input_dir, "requests", "tracking_events")
    changes = get_rollback_changes(
        *_read_inputs(spark, input_dir, id_files, ids), stuck_status
    )
    changes = materialize(changes.select("sr_id", "previous_status"))
    folder = resolve_job_folder(spark, output_dir, "status_rollback_apply")
    updated_requests, retained_events, removed_events = publish_rollback_snapshot(
        requests, events, changes, stuck_status, folder
    )

    counts = count_keys_by_store(
        "sr_id",
        {
            "changes": changes.select("sr_id"),
            "event_rows": retained_events.select("sr_id"),
            "removed_rows": removed_events.select("sr_id"),
        },
    )
    return updated_requests.join(counts, "sr_id", "left").select(
        "sr_id",
        "status",
        is_true(col("changes") > 0).alias("rolled_back"),
        zeroifnull("event_rows").alias("event_rows"),
        zeroifnull("removed_rows").alias("removed_rows"),
    )


def status_rollback_commands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    stuck_status: str = SENT_TO_ASSETS,
    workflows: WorkflowConfig,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Queue a state event for each rolled-back request to notify the workflow service."""
    changes = get_rollback_changes(
        *_read_inputs(spark, input_dir, id_files, ids), stuck_status
    )
    commands = materialize(build_state_events(changes, stuck_status, workflows, run_id))
    queue_state_events(commands, output_dir, run_id)
    return commands
