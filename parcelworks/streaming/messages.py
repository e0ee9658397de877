"""Streaming jobs for outbound messages: auditing status pushes and queuing repairs from operator-supplied files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_distinct,
    explode,
    lit,
    size,
    substring,
    substring_index,
    when,
)

from parcelworks import clock
from parcelworks.functions.payloads import payload_digest
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.plans.repairs import resend
from parcelworks.plans.repairs.delivered import MARK_DELIVERED, build_delivery_commands
from parcelworks.plans.repairs.validation import detect_line_defects
from parcelworks.sinks.keyed import KeyedTable
from parcelworks.sinks.ledgers import quarantine_lines
from parcelworks.sinks.outbox import queue_commands
from parcelworks.sinks.tables import (
    append_new_rows,
    read_day_partitions,
    read_table_or_empty,
    overwrite_partitions,
)
from parcelworks.sources.schemas import DATE, LONG, STRING, TIMESTAMP_NTZ, build_struct
from parcelworks.sources.worklists import WORK_LIST_LAYOUTS, parse_id_lines
from parcelworks.storage import resolve_job_folder
from parcelworks.streaming.runner import (
    CATCH_UP_CONFIG,
    MicroBatchConfig,
    read_stream,
    run_stream,
)
from parcelworks.vocabulary import PUSH_STATUSES

PUSH_COUNTS_SCHEMA = build_struct(
    day=DATE,
    prefix=STRING,
    status_word=STRING,
    messages=LONG,
    tracking_ids=LONG,
    last_sent_at=TIMESTAMP_NTZ,
)
QUEUED_REPAIRS_SCHEMA = build_struct(
    command_id=STRING, kind=STRING, arguments=STRING, entity_key=STRING
)
# The prefix of a tracking id identifies its client.
CLIENT_PREFIX_LENGTH = 3


def filter_status_messages(messages: DataFrame) -> DataFrame:
    """Return messages whose ``group_id`` or text contains a status keyword, with all matches in ``status_words``."""
    keyword_matches = (
        when(col("group_id").contains(word) | col("message").contains(word), word)
        for word in PUSH_STATUSES
    )
    tagged_messages = messages.dropna(subset=["group_id", "message"]).withColumn(
        "status_words", array_compact(array(*keyword_matches))
    )
    return tagged_messages.filter(size("status_words") > 0)


def count_pushes(status_messages: DataFrame) -> DataFrame:
    """Aggregate message count, distinct id count and latest send time by day, client prefix and status keyword."""
    return (
        status_messages.withColumn("status_word", explode("status_words"))
        .groupBy(
            "day",
            substring("group_id", 1, CLIENT_PREFIX_LENGTH).alias("prefix"),
            "status_word",
        )
        .agg(
            count("*").alias("messages"),
            count_distinct("group_id").alias("tracking_ids"),
            F.max("created_at").alias("last_sent_at"),
        )
    )


def parse_repair_requests(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse work-list lines and return the deduplicated repairs and the malformed lines with their ``reason``."""
    checked_lines = detect_line_defects(
        lines, ["header", "too_few_fields", "empty_field", "bad_request_id"]
    )
    repairs = checked_lines.filter(col("defect").isNull()).groupBy("kind", "arguments")
    repairs = repairs.agg(F.min("line_id").alias("line_id")).select(
        payload_digest(col("kind"), col("arguments")).alias("command_id"),
        "kind",
        "arguments",
        substring_index("arguments", ",", 1).alias("entity_key"),
        "line_id",
    )
    return repairs, checked_lines.filter(col("defect") != "header").withColumnRenamed(
        "defect", "reason"
    )


def stream_push_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain an audit table and running daily counts of pushed pickup, cancellation, dispatch and delivery messages.

    Messages have no unique key, so for idempotency each batch writes its own partition within each day and overwrites
    it on replay.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_push_audit")
    status_messages = filter_status_messages(
        read_stream(spark, input_dir, "outbound_messages", pace)
    )
    counts_table = KeyedTable(
        spark, f"{folder}/counts", PUSH_COUNTS_SCHEMA, ["day", "prefix", "status_word"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        days = overwrite_partitions(
            batch.withColumn("batch", lit(batch_id)),
            f"{folder}/audit",
            ["day", "batch"],
        )
        counts_table.apply(
            count_pushes(
                read_day_partitions(
                    spark, f"{folder}/audit", status_messages.schema, days
                )
            ),
            batch_id,
        )

    run_stream(status_messages, folder, pace, process_batch)
    return counts_table.read()


def _enqueue_repair_commands(
    repairs: DataFrame, output_dir: str | None, responsible: str
) -> None:
    """Build and enqueue the delivery, backfill and replay commands for ``repairs``.

    A repair's arguments form a valid line of its kind. They alone determine its id, regardless of the source file.
    """
    lines = repairs.selectExpr(
        "line_id", "kind", "'' as file_name", "arguments as line", "1L as occurrence"
    )
    now = clock.now()
    run_id = "stream"
    client = resend.ON_CALL
    event = resend.READY_TO_DISPATCH
    delivery_commands = build_delivery_commands(
        parse_id_lines(lines), responsible, now, run_id
    )
    queue_commands(delivery_commands, output_dir, MARK_DELIVERED, run_id=run_id)
    resend.queue_backfills(
        resend.build_backfill_commands(lines, client, now, run_id)[0],
        output_dir,
        client,
        run_id,
    )
    resend.queue_replays(
        resend.build_replay_commands(lines, event, now, run_id)[0],
        output_dir,
        event,
        run_id,
    )


def stream_command_outbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    responsible: str | None = None,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Queue repairs from operators' work lists as they arrive, deduplicating across overlapping files.

    If a ``responsible`` party is given, each repair is also built into a command for ``command_delivery`` to send.
    Id lists are then treated as "mark as delivered" requests.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_command_outbox")
    lines = read_stream(spark, input_dir, "input_lines", pace).filter(
        col("kind").isin(*WORK_LIST_LAYOUTS)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        repairs, malformed = parse_repair_requests(batch)
        # line_id is stable once a line is in the stream, so it can distinguish duplicate lines.
        malformed = malformed.withColumn("occurrence", col("line_id"))
        run_concurrently(
            spark,
            lambda: append_new_rows(
                repairs.drop("line_id"), f"{folder}/outbox", ["command_id"]
            ),
            lambda: quarantine_lines(malformed, folder),
        )
        if responsible:
            _enqueue_repair_commands(repairs, output_dir, responsible)

    run_stream(lines, folder, pace, process_batch)
    return read_table_or_empty(spark, f"{folder}/outbox", QUEUED_REPAIRS_SCHEMA)
