"""Reports on the status messages pushed to clients."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, lit

from parcelworks import clock
from parcelworks.functions.columns import is_true
from parcelworks.functions.text import contains_any
from parcelworks.sinks.reports import CsvFormat, publish_report, write_csv
from parcelworks.sinks.tables import (
    read_table_or_empty,
    overwrite_day_partition,
    write_table,
)
from parcelworks.sources.tables import read_table
from parcelworks.storage import build_partition_path, resolve_job_folder
from parcelworks.vocabulary import PUSH_STATUSES

AUDIT_CSV = CsvFormat({"tracking_id": "Tracking Id", "payload": "Payload"})


def build_push_audit_report(
    messages: DataFrame, day: date, prefix: str, words: Sequence[str]
) -> DataFrame:
    """Return one day's messages for ids with ``prefix``. ``matched`` flags any of ``words`` in the id or payload."""
    client_messages = messages.filter(
        (col("day") == day) & col("group_id").startswith(prefix)
    )
    return client_messages.select(
        col("group_id").alias("tracking_id"),
        col("message").alias("payload"),
        is_true(contains_any(concat("group_id", lit(","), "message"), words)).alias(
            "matched"
        ),
    )


def write_message_counts(
    messages: DataFrame, path: str, day: date | None = None
) -> DataFrame:
    """Write message counts per day and tracking id to ``path`` and return the stored table.

    If ``day`` is given, overwrite only that partition, even if the result is empty. Otherwise rebuild the full table.
    """
    counts = (
        messages.dropna(subset="group_id")
        .groupBy("day", col("group_id").alias("tracking_id"))
        .agg(count("*").alias("messages"))
    )
    if day is None:
        return write_table(counts, path, partition_by=["day"])
    overwrite_day_partition(counts.filter(col("day") == day), path, day)
    return read_table_or_empty(messages.sparkSession, path, counts.schema)


def status_push_audit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str,
    day: date | None = None,
    words: Sequence[str] = PUSH_STATUSES,
) -> DataFrame:
    """Report the messages pushed to a client on ``day`` (default: today), plus a CSV of status keyword matches."""
    day = day or clock.today()
    report = build_push_audit_report(
        read_table(spark, input_dir, "outbound_messages"), day, prefix, words
    )
    folder = resolve_job_folder(spark, output_dir, "status_push_audit")
    partition_path = build_partition_path(day=day, prefix=prefix)
    audit = publish_report(report, folder, partition_path, AUDIT_CSV)
    write_csv(
        audit.filter("matched"), f"{folder}/matched_csv/{partition_path}", AUDIT_CSV
    )
    return audit


def message_counts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
) -> DataFrame:
    """Maintain daily message counts per tracking id, overwriting one day's partition or rebuilding the full table."""
    messages = read_table(spark, input_dir, "outbound_messages")
    return write_message_counts(
        messages, resolve_job_folder(spark, output_dir, "message_counts"), day
    )
