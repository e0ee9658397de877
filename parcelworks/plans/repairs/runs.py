"""End-to-end status rollback job, from work list to ledger, that can resume after any stage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from parcelworks import storage
from parcelworks.functions.columns import first_matching_label, look_up
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize
from parcelworks.plans.repairs import rollback
from parcelworks.plans.repairs.outcomes import OUTCOME_REASONS
from parcelworks.plans.repairs.rollback import ROLLBACK, WorkflowConfig
from parcelworks.plans.services.client import Service
from parcelworks.plans.services.delivery import (
    COMMAND_PATHS,
    deliver,
    get_response_log_path,
)
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID, append_ledger
from parcelworks.sinks.outbox import read_outbox
from parcelworks.sinks.reports import write_id_list
from parcelworks.sinks.tables import read_table_or_empty, write_table
from parcelworks.sources.documents import with_reply_result
from parcelworks.sources.schemas import LONG, STRING, build_struct
from parcelworks.sources.tables import read_tables
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.vocabulary import SENT_TO_ASSETS

DECISIONS = build_struct(tracking_id=STRING, sr_id=LONG, status=STRING, outcome=STRING)
OUTCOMES = build_struct(
    tracking_id=STRING, sr_id=LONG, status=STRING, outcome=STRING, tries=LONG
)


def settle(decisions: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Set each rolled-back ID's outcome from the latest response to its request's command, and add ``tries``."""
    response_outcome = first_matching_label(
        {"ok": col("successful"), "rejected": ~col("successful")}, "bad_response"
    )
    responses = with_reply_result(deliveries.withColumnRenamed("reply", "body"))
    responses = responses.select(
        col("entity_key").cast("long").alias("sr_id"),
        response_outcome.alias("said"),
        "tries",
    )
    joined = join_skewed(decisions, responses, ["sr_id"], "left").fillna({"tries": 0})
    return joined.withColumn("outcome", coalesce("said", "outcome")).select(
        *OUTCOMES.names
    )


def rollback_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    service: Service,
    workflows: WorkflowConfig,
    path: str = COMMAND_PATHS[ROLLBACK],
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    stuck_status: str = SENT_TO_ASSETS,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Classify rollbacks, publish the repaired tables, notify the workflow service, and record each ID's outcome.

    Commands are sent only after the snapshots and the outbox are written. Restarting with the same run ID resumes
    after the last completed stage and sends only pending commands. IDs whose command was rejected or received a bad
    response are written to the run's ``work_list``, to be retried under a new run ID.
    """
    output_dir = output_dir or storage.allocate_scratch_folder(spark, "repairs")
    folder = storage.resolve_job_folder(spark, output_dir, "rollback_run")
    decisions_path, outcomes_path, work_list_path = (
        f"{folder}/{name}/{storage.build_partition_path(run=run_id)}"
        for name in ("decisions", "table", "work_list")
    )

    if not storage.is_complete(spark, decisions_path):
        table_names = (
            "tracking_index",
            "track_histories",
            "requests",
            "tracking_events",
        )
        index, histories, requests, events = read_tables(spark, input_dir, *table_names)
        listed_ids = read_listed_ids(spark, input_dir, id_files, ids)
        classified = rollback.classify_rollbacks(
            listed_ids, index, histories, stuck_status
        )
        classified = materialize(
            classified.select(*rollback.DECISION_COLUMNS, *rollback.SUBMISSION_COLUMNS)
        )
        changes = materialize(
            classified.filter(col("outcome") == ROLLBACK).drop("tracking_id").distinct()
        )
        updated_requests, _, _ = rollback.publish_rollback_snapshot(
            requests, events, changes, stuck_status, f"{folder}/snapshots"
        )
        commands = rollback.build_state_events(changes, stuck_status, workflows, run_id)
        rollback.queue_state_events(commands, output_dir, run_id)
        decisions = join_skewed(
            classified, updated_requests.select("sr_id", "status"), ["sr_id"], "left"
        )
        write_table(decisions.select(*DECISIONS.names), decisions_path)
        storage.mark_complete(spark, decisions_path)

    if not storage.is_complete(spark, outcomes_path):
        queued = read_outbox(spark, output_dir).filter(
            (col("kind") == ROLLBACK) & (col("run_id") == run_id)
        )
        deliveries = deliver(
            queued,
            service,
            {ROLLBACK: path},
            get_response_log_path(spark, output_dir),
            resend_rejected=False,
        )
        write_table(
            settle(read_table_or_empty(spark, decisions_path, DECISIONS), deliveries),
            outcomes_path,
        )
        storage.mark_complete(spark, outcomes_path)

    outcomes = read_table_or_empty(spark, outcomes_path, OUTCOMES)
    reason = look_up("outcome", rollback.REJECT_REASONS | OUTCOME_REASONS)
    append_ledger(outcomes.withColumn("reason", reason), folder, run_id)
    write_id_list(
        outcomes.filter(col("outcome").isin("rejected", "bad_response")), work_list_path
    )
    return outcomes
