"""Commands that backfill carrier statuses or replay dispatch events, one per line of an operator-supplied file."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelworks import clock
from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.payloads import (
    payload_digest,
    build_json_body,
    deterministic_request_id,
)
from parcelworks.functions.times import (
    SERVICE_OFFSET,
    timestamp_literal,
    format_iso_with_offset,
)
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID, quarantine_lines
from parcelworks.sinks.outbox import queue_commands
from parcelworks.sources.worklists import (
    BACKFILL_LAYOUT,
    LINE_KEY_COLUMNS,
    REPLAY_LAYOUT,
    read_lines,
    with_occurrence_number,
)
from parcelworks.storage import resolve_job_folder
from parcelworks.vocabulary import IN_HOUSE_CLIENT

# The client name under which the on-call team sends statuses.
ON_CALL = "oncall"
_FATAL_DEFECTS = ("too_few_fields", "empty_field", "bad_request_id")

# Fields that an event service usually expects to be present. Replayed events set them to null.
UNUSED_EVENT_FIELDS = (
    "active",
    "referenceIdVersion",
    "externalEntityIdentifier",
    "bookingId",
    "bundleId",
    "requestId",
    "serviceStartDate",
    "serviceCompletionDate",
    "expectedCompletionDate",
    "actualCompletionDate",
    "serviceRequestHold",
    "priority",
    "enterprise",
)
UNUSED_TRACKING_FIELDS = (
    "active",
    "referenceIdVersion",
    "externalEntityIdentifier",
    "location",
    "trackingAttributes",
    "user",
    "note",
    "reason",
)


@dataclass(frozen=True)
class DispatchEvent:
    """Constant fields of a replayed event. Defaults describe a grocery order ready for dispatch from its warehouse."""

    name: str = "RtdFromFc"
    source: str = "booking"
    origin_system: str = "booking"
    client: str = IN_HOUSE_CLIENT
    request_type: str = "GROCERY"
    unit_type: str = "HANDOVER_GROUP"
    shipment_type: str = "IncomingShipment"
    tier: str = "Regular"
    version: str = "1.0.0"
    null_fields: Sequence[str] = UNUSED_EVENT_FIELDS
    null_tracking_fields: Sequence[str] = UNUSED_TRACKING_FIELDS

    def headers(self, message_id: Column) -> Mapping[str, Column | str]:
        return {
            "X-Message-Id": message_id,
            "X-Event-Name": self.name,
            "X-Business-Type": self.request_type,
            "X-Unit-Type": self.unit_type,
            "X-Business-Version": self.version,
        }


READY_TO_DISPATCH = DispatchEvent()


def _line_key_columns(run_id: str) -> list[Column | str]:
    """Return the unique key of a line's command. Duplicate lines get distinct keys because each is meant to be sent."""
    return [run_id, *map(col, LINE_KEY_COLUMNS)]


def _split_valid_invalid(
    parsed_lines: DataFrame, defects: Mapping[str, Column]
) -> tuple[DataFrame, DataFrame]:
    classified = parsed_lines.withColumn("reason", first_matching_label(defects))
    return classified.filter(col("reason").isNull()), classified.filter(
        col("reason").isNotNull()
    )


def build_backfill_commands(
    lines: DataFrame,
    client: str,
    run_time: datetime,
    run_id: str,
    offset: str = SERVICE_OFFSET,
) -> tuple[DataFrame, DataFrame]:
    """Return a status update per valid backfill line, with fields unchanged, and the rejected lines with a ``reason``."""
    defects = BACKFILL_LAYOUT.defects(
        *_FATAL_DEFECTS, required=["tracking_id", "status"]
    )
    valid, rejected = _split_valid_invalid(BACKFILL_LAYOUT.split(lines), defects)
    sent_at = format_iso_with_offset(timestamp_literal(run_time), offset)
    # Payload format expected by the carrier status service.
    shipment = {
        "status": col("status"),
        "trackingId": col("tracking_id"),
        "statusLocation": "",
        "receivedBy": "string",
        "remarks": "",
        "creationDate": col("creation_date"),
        "shipmentTimeStamp": sent_at,
        "eventTimeStamp": sent_at,
        "statusDescription": "",
        "serviceRequestId": col("sr_id"),
    }
    commands = valid.select(
        payload_digest(*_line_key_columns(run_id)).alias("command_id"),
        "line_id",
        lit("POST").alias("method"),
        col("tracking_id").alias("entity_key"),
        build_json_body(
            {"shipments": shipment, "parentSrId": col("sr_id"), "clientId": client}
        ).alias("body"),
    )
    return commands, rejected


def _build_replay_body(
    event: DispatchEvent, sent_at: Column, key_columns: Sequence[Column | str]
) -> Column:
    sr_id = col("sr_id")
    tracking_data = {
        "serviceRequestId": sr_id,
        "status": event.name,
        "time": sent_at,
        "originSystem": event.origin_system,
        "isInternal": False,
        "eventAttributes": {},
        "uniqueIdHash": payload_digest("scan", *key_columns),
        **dict.fromkeys(event.null_tracking_fields),
    }
    event_data = {
        "serviceRequestId": sr_id,
        "clientId": event.client,
        "clientServiceRequestId": col("merchant_reference_id"),
        "serviceRequestType": event.request_type,
        "serviceRequestVersion": event.version,
        "dataVersion": 0,
        "fulfillmentUnitType": event.unit_type,
        "tier": event.tier,
        "status": event.name,
        "shipmentType": event.shipment_type,
        "trackingData": tracking_data,
        "serviceRequestData": {},
        "oldEntities": {},
        "identityMappings": [],
        "uniqueIdHash": payload_digest("entity", *key_columns),
        **dict.fromkeys(event.null_fields),
    }
    return build_json_body(
        {
            "requestId": deterministic_request_id(10, "request", *key_columns),
            "eventName": event.name,
            "eventSource": event.source,
            "clientId": event.client,
            "entityId": sr_id.cast("string"),
            "entityIdType": "SR",
            "eventContext": {"mode": event.version},
            "eventData": event_data,
        }
    )


def build_replay_commands(
    lines: DataFrame,
    event: DispatchEvent,
    run_time: datetime,
    run_id: str,
    offset: str = SERVICE_OFFSET,
) -> tuple[DataFrame, DataFrame]:
    """Return a dispatch event command per valid replay line, and the rejected lines with a ``reason``."""
    valid, rejected = _split_valid_invalid(
        REPLAY_LAYOUT.split(lines), REPLAY_LAYOUT.defects(*_FATAL_DEFECTS)
    )
    key_columns = _line_key_columns(run_id)
    commands = valid.select(
        "line_id", *LINE_KEY_COLUMNS, *REPLAY_LAYOUT.typed()
    ).select(
        payload_digest(*key_columns).alias("command_id"),
        "line_id",
        lit("POST").alias("method"),
        "sr_id",
        "merchant_reference_id",
        deterministic_request_id(5, "message", *key_columns).alias("message_id"),
        _build_replay_body(
            event,
            format_iso_with_offset(timestamp_literal(run_time), offset),
            key_columns,
        ).alias("body"),
    )
    return commands, rejected


def queue_backfills(
    commands: DataFrame, output_dir: str | None, client: str, run_id: str
) -> None:
    queue_commands(
        commands, output_dir, BACKFILL_LAYOUT.kind, {"X-Client-Id": client}, run_id
    )


def queue_replays(
    commands: DataFrame, output_dir: str | None, event: DispatchEvent, run_id: str
) -> None:
    keyed_commands = commands.withColumn("entity_key", col("sr_id").cast("string"))
    queue_commands(
        keyed_commands,
        output_dir,
        REPLAY_LAYOUT.kind,
        event.headers(col("message_id")),
        run_id,
    )


def status_backfill_commands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files: Sequence[str] | None = None,
    client: str = ON_CALL,
    run_time: datetime | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Queue a status update per input line (tracking id, request id, creation date, status); quarantine invalid lines."""
    lines = with_occurrence_number(read_lines(spark, input_dir, BACKFILL_LAYOUT, files))
    commands, rejected = build_backfill_commands(
        lines, client, run_time or clock.now(), run_id
    )
    run_concurrently(
        spark,
        lambda: queue_backfills(commands, output_dir, client, run_id),
        lambda: quarantine_lines(
            rejected, resolve_job_folder(spark, output_dir, "status_backfill_commands")
        ),
    )
    return commands


def dispatch_replay_commands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files: Sequence[str] | None = None,
    event: DispatchEvent = READY_TO_DISPATCH,
    run_time: datetime | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Queue a ready-to-dispatch event per input line (request id, merchant reference); quarantine invalid lines."""
    lines = with_occurrence_number(read_lines(spark, input_dir, REPLAY_LAYOUT, files))
    commands, rejected = build_replay_commands(
        lines, event, run_time or clock.now(), run_id
    )
    run_concurrently(
        spark,
        lambda: queue_replays(commands, output_dir, event, run_id),
        lambda: quarantine_lines(
            rejected, resolve_job_folder(spark, output_dir, "dispatch_replay_commands")
        ),
    )
    return commands
