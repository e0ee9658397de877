"""Streaming jobs for failed bookings: unresolved creation failures and retry bursts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct

from parcelworks.functions.times import later_by_more_than, time_bucket
from parcelworks.operators.sets import union_all
from parcelworks.sinks.keyed import DELETED, KeyedTable
from parcelworks.sources.documents import with_client_name
from parcelworks.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_struct
from parcelworks.storage import resolve_job_folder
from parcelworks.streaming.runner import (
    CATCH_UP_CONFIG,
    MicroBatchConfig,
    read_stream,
    run_stream,
)

BURSTS_SCHEMA = build_struct(
    tracking_id=STRING, started_at=TIMESTAMP_NTZ, ended_at=TIMESTAMP_NTZ, attempts=LONG
)
# Maximum gap between consecutive attempts in the same burst.
BURST_GAP = timedelta(minutes=30)


def compute_failure_states(failures: DataFrame, tracking_index: DataFrame) -> DataFrame:
    """Return the attempt count, first failure time and latest failure for each tracking id with failures.

    Rows are flagged as ``deleted`` once the booking has been created.
    """
    attempts = with_client_name(failures.dropna(subset="tracking_id")).drop(
        "client_request"
    )
    return (
        union_all([attempts, tracking_index])
        .groupBy("tracking_id")
        .agg(
            count("id").alias("attempts"),
            F.min("created_at").alias("first_failed_at"),
            F.max(struct(col("id").alias("last_id"), "reason", "client_name")).alias(
                "last"
            ),
            (count("sr_id") > 0).alias(DELETED),
        )
        .filter("attempts > 0")
        .select("tracking_id", "attempts", "first_failed_at", "last.*", DELETED)
    )


def merge_attempts_into_bursts(bursts: DataFrame, attempts: DataFrame) -> DataFrame:
    """Sessionize new attempts into bursts, extending or merging existing bursts as needed.

    Attempts in the same ``BURST_GAP``-sized time bucket always share a burst, so they are pre-aggregated per bucket.
    The window then processes at most a few rows per id and hour, regardless of a client's retry rate.
    """
    bucketed_attempts = attempts.groupBy(
        "tracking_id", time_bucket("created_at", BURST_GAP)
    ).agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        count("*").alias("attempts"),
    )
    burst_window = Window.partitionBy("tracking_id").orderBy("started_at")
    previous_end = F.max("ended_at").over(
        burst_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bursts.unionByName(bucketed_attempts.select(*BURSTS_SCHEMA.names))
        .withColumn("opens", later_by_more_than("started_at", previous_end, BURST_GAP))
        .withColumn("burst", count_if("opens").over(burst_window))
        .groupBy("tracking_id", "burst")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("attempts").alias("attempts"),
        )
        .drop("burst")
    )


def stream_open_failures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain a table of unresolved booking failures, deleting each once its booking appears in the tracking index."""
    folder = resolve_job_folder(spark, output_dir, "stream_open_failures")
    changes = compute_failure_states(
        *(
            read_stream(spark, input_dir, name, pace)
            for name in ("creation_failures", "tracking_index")
        )
    )
    open_failures_table = KeyedTable(
        spark, f"{folder}/open", changes.drop(DELETED).schema, ["tracking_id"]
    )
    run_stream(changes, folder, pace, open_failures_table.apply)
    return open_failures_table.read()


def stream_retry_bursts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain bursts of failed attempts per tracking id, to detect client systems stuck in a retry loop."""
    folder = resolve_job_folder(spark, output_dir, "stream_retry_bursts")
    attempts = (
        read_stream(spark, input_dir, "creation_failures", pace)
        .select("tracking_id", "created_at")
        .dropna()
    )
    bursts_table = KeyedTable(
        spark, f"{folder}/bursts", BURSTS_SCHEMA, ["tracking_id", "started_at"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing_bursts = bursts_table.rows_for(batch.select("tracking_id"))
        bursts_table.replace(
            existing_bursts,
            merge_attempts_into_bursts(existing_bursts, batch),
            batch_id,
        )

    run_stream(attempts, folder, pace, process_batch)
    return bursts_table.read()
