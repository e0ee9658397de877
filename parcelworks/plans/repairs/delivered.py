"""Commands that mark a list of shipments as delivered, and a precheck that reports whether doing so is safe."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from parcelworks import clock
from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.payloads import payload_digest, build_json_body
from parcelworks.functions.text import isin_ignore_case
from parcelworks.functions.times import epoch_millis, timestamp_literal
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID
from parcelworks.sinks.outbox import queue_commands
from parcelworks.sinks.reports import write_id_list
from parcelworks.sinks.tables import write_table
from parcelworks.sources.tables import read_table
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.storage import build_partition_path, resolve_job_folder

MARK_DELIVERED = "mark_delivered"
# Shipment states for each precheck verdict. Any other state is treated as not dispatched.
STATES_BY_VERDICT = {
    "already_delivered": ("delivered",),
    "closed": (
        "pickup_cancelled",
        "lost",
        "rto_confirmed",
        "returned_to_seller",
        "not_received",
    ),
    "ready": ("dispatched", "out_for_delivery", "undelivered_attempted"),
}


def check_delivery_readiness(ids: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each listed id with its shipment count, state (if exactly one shipment matches) and ``verdict``."""
    shipment_stats = shipments.groupBy("tracking_id").agg(
        F.count("*").alias("shipments"), F.max("state").alias("state")
    )
    joined = ids.join(
        shipment_stats.join(ids, "tracking_id", "left_semi"), "tracking_id", "left"
    )
    count = zeroifnull("shipments")
    state_conditions = {
        verdict: isin_ignore_case("state", states)
        for verdict, states in STATES_BY_VERDICT.items()
    }
    return joined.select(
        "tracking_id",
        count.alias("shipment_count"),
        when(count == 1, col("state")).alias("state"),
        first_matching_label(
            {"unknown": count == 0, "ambiguous": count > 1, **state_conditions},
            "not_dispatched",
        ).alias("verdict"),
    )


def build_delivery_commands(
    ids: DataFrame, responsible: str, run_time: datetime, run_id: str
) -> DataFrame:
    """Build one mark-as-delivered command per tracking id."""
    body = {
        "delivery_entity": "Customer",
        "responsible": responsible,
        "update_time": epoch_millis(timestamp_literal(run_time)),
        "status": "delivered",
        "open_box_delivery": False,
    }
    return ids.select(
        payload_digest(MARK_DELIVERED, run_id, col("tracking_id")).alias("command_id"),
        lit("POST").alias("method"),
        col("tracking_id").alias("entity_key"),
        build_json_body(body).alias("body"),
    )


def mark_delivered_precheck(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Classify each listed id by whether it can safely be marked delivered, and write the ready ids to a work list."""
    listed_ids = read_listed_ids(spark, input_dir, id_files, ids)
    folder = resolve_job_folder(spark, output_dir, "mark_delivered_precheck")
    verdicts = check_delivery_readiness(
        listed_ids, read_table(spark, input_dir, "shipments")
    )
    verdicts = write_table(
        verdicts, f"{folder}/table/{build_partition_path(run=run_id)}"
    )
    write_id_list(
        verdicts.filter(col("verdict") == "ready"),
        f"{folder}/work_list/{build_partition_path(run=run_id)}",
    )
    return verdicts


def mark_delivered_commands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    responsible: str,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    run_time: datetime | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Queue a mark-as-delivered command for every listed id, whether or not it exists in any store."""
    listed_ids = read_listed_ids(spark, input_dir, id_files, ids)
    commands = build_delivery_commands(
        listed_ids, responsible, run_time or clock.now(), run_id
    )
    queue_commands(commands, output_dir, MARK_DELIVERED, run_id=run_id)
    return commands
