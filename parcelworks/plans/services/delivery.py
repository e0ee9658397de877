"""Deliver outbox commands to their target services."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    create_map,
    lit,
    map_concat,
    max_by,
    printf,
    struct,
)

from parcelworks.functions.columns import look_up, sort_key
from parcelworks.plans.services.calls import (
    execute_calls,
    read_response_log,
    url_encode,
)
from parcelworks.plans.services.client import DELIVERED, REJECTED, Service
from parcelworks.sinks.outbox import SEND_ORDER_COLUMNS, read_outbox
from parcelworks.storage import resolve_job_folder

# Endpoint path for each command kind; ``%s`` is the entity key placeholder. Deployments pass their own mapping.
COMMAND_PATHS = {
    "return": "/returns/%s",
    "detailed_return": "/returns",
    "rollback": "/state-events",
    "backfill": "/carrier-statuses",
    "replay": "/events",
    "mark_delivered": "/shipments/%s/status",
}


def get_response_log_path(spark: SparkSession, output_dir: str) -> str:
    """Return the response log path for the outbox in ``output_dir``."""
    return resolve_job_folder(spark, output_dir, "command_replies")


def summarize_responses(responses: DataFrame) -> DataFrame:
    """Return each command's latest ``outcome``, ``http_status`` and ``reply``, and its total ``tries`` across runs."""
    result = struct("outcome", "http_status", col("body").alias("reply"))
    return (
        responses.groupBy(col("call_id").alias("command_id"))
        .agg(max_by(result, "called_at").alias("last"), F.sum("tries").alias("tries"))
        .select("command_id", "last.*", "tries")
    )


def deliver(
    commands: DataFrame,
    service: Service,
    paths: Mapping[str, str],
    log_path: str,
    resend_rejected: bool,
) -> DataFrame:
    """Send the commands that have no terminal outcome yet and return the delivery state of every command.

    The command id is sent as the ``Idempotency-Key`` so the service can detect duplicates after a task retry. Commands
    with the same kind and entity key are sent in the order they were queued. Those behind a failed command stay
    ``waiting``, so a retry cannot overwrite a newer status.
    """
    terminal_outcomes = [DELIVERED] if resend_rejected else [DELIVERED, REJECTED]
    completed = summarize_responses(
        read_response_log(commands.sparkSession, log_path)
    ).filter(col("outcome").isin(terminal_outcomes))
    calls = commands.join(completed, "command_id", "left_anti").select(
        col("command_id").alias("call_id"),
        concat_ws("/", "kind", "entity_key").alias("queue"),
        sort_key(*SEND_ORDER_COLUMNS).alias("place"),
        "method",
        printf(look_up("kind", paths), url_encode("entity_key")).alias("path"),
        map_concat("headers", create_map(lit("Idempotency-Key"), "command_id")).alias(
            "headers"
        ),
        "body",
    )
    outcomes = summarize_responses(execute_calls(calls, service, log_path))
    states = commands.select("command_id", "kind", "entity_key").join(
        outcomes, "command_id", "left"
    )
    return states.fillna({"outcome": "waiting", "tries": 0})


def command_delivery(
    spark: SparkSession,
    input_dir: str,
    *,
    service: Service,
    paths: Mapping[str, str] = COMMAND_PATHS,
    resend_rejected: bool = False,
) -> DataFrame:
    """Send commands of the kinds in ``paths`` with rate limiting, logging responses and skipping delivered commands.

    ``input_dir`` is the output folder of the repair jobs. The response log is stored there, next to the outbox.
    """
    commands = read_outbox(spark, input_dir).filter(col("kind").isin(*paths))
    return deliver(
        commands,
        service,
        paths,
        get_response_log_path(spark, input_dir),
        resend_rejected,
    )
