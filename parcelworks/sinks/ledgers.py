"""Append-only ledger and quarantine tables that record a run's per-id outcomes and rejected input lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelworks.sinks.tables import append_new_rows, read_table_or_empty
from parcelworks.sources.schemas import STRING, build_struct
from parcelworks.sources.worklists import LINE_KEY_COLUMNS

# Default for jobs that record a run id. Use a new id to reprocess the same input.
DEFAULT_RUN_ID = "initial"
LEDGER_SCHEMA = build_struct(
    run_id=STRING, tracking_id=STRING, reason=STRING, outcome=STRING
)


def append_ledger(entries_df: DataFrame, job_dir: str, run_id: str) -> None:
    """Append each ``tracking_id`` with its ``outcome`` and ``reason`` to the job's ledger, partitioned by outcome.

    Each id is recorded once per run, so reruns are idempotent and an id cannot be both processed and failed.
    """
    ledger_df = entries_df.withColumn("run_id", lit(run_id)).select(
        *LEDGER_SCHEMA.names
    )
    append_new_rows(
        ledger_df,
        f"{job_dir}/ledger",
        ["tracking_id"],
        kept_by="outcome",
        among=col("run_id") == run_id,
    )


def read_ledger(spark: SparkSession, job_dir: str) -> DataFrame:
    return read_table_or_empty(spark, f"{job_dir}/ledger", LEDGER_SCHEMA)


def quarantine_lines(lines_df: DataFrame, job_dir: str) -> None:
    """Quarantine invalid input lines with their ``reason``, skipping any whose ``LINE_KEY_COLUMNS`` already exist."""
    append_new_rows(
        lines_df.select(*LINE_KEY_COLUMNS, "line_id", "reason"),
        f"{job_dir}/quarantine",
        LINE_KEY_COLUMNS,
    )
