"""Small exports for downstream consumers. Each job reads back and returns the output it writes."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from parcelworks import clock
from parcelworks.crosscheck import load_reference_sql
from parcelworks.plans.repairs.delivered import (
    MARK_DELIVERED,
    build_delivery_commands,
    check_delivery_readiness,
)
from parcelworks.plans.reports.failures import find_unrecovered_failures
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID, append_ledger, read_ledger
from parcelworks.sinks.outbox import queue_commands, read_outbox
from parcelworks.sinks.reports import CsvFormat, write_csv
from parcelworks.sinks.tables import read_table_or_empty, overwrite_day_partition
from parcelworks.sources.files import read_quoted_csv
from parcelworks.sources.tables import read_table, read_tables
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.storage import resolve_job_folder, allocate_scratch_folder


def _export_and_read_csv(
    df: DataFrame, output_dir: str | None, job_name: str, csv_format: CsvFormat
) -> DataFrame:
    job_dir = resolve_job_folder(df.sparkSession, output_dir, job_name)
    write_csv(df, job_dir, csv_format)
    return read_quoted_csv(
        df.sparkSession, job_dir, df.select(*csv_format.header).schema, header=True
    )


def failure_reasons_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every failure's tracking id and full reason as a CSV report."""
    csv_format = CsvFormat(
        {"id": "Attempt", "tracking_id": "Tracking Id", "reason": "Reason"},
        sort_by=["id"],
    )
    return _export_and_read_csv(
        read_table(spark, input_dir, "creation_failures"),
        output_dir,
        "failure_reasons_csv",
        csv_format,
    )


FAILURE_REASONS_CSV_SQL = "SELECT id, tracking_id, reason FROM creation_failures"


def tracking_index_csv(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tracking index as compressed CSV."""
    csv_format = CsvFormat(
        {"tracking_id": "Tracking Id", "sr_id": "Request Id"}, gzip=True
    )
    return _export_and_read_csv(
        read_table(spark, input_dir, "tracking_index"),
        output_dir,
        "tracking_index_csv",
        csv_format,
    )


TRACKING_INDEX_CSV_SQL = "SELECT tracking_id, sr_id FROM tracking_index"


def state_log_csv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    rows_per_file: int = 200_000,
) -> DataFrame:
    """Write the shipping store's change log as compressed CSV files small enough to open in a spreadsheet."""
    header = {"history_id": "Change", "shipment_id": "Shipment", "new_status": "State"}
    csv_format = CsvFormat(header, gzip=True, max_rows=rows_per_file)
    return _export_and_read_csv(
        read_table(spark, input_dir, "status_history"),
        output_dir,
        "state_log_csv",
        csv_format,
    )


STATE_LOG_CSV_SQL = "SELECT history_id, shipment_id, new_status FROM status_history"


def lost_booking_ledger(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Append each tracking id that was never created to a ledger, with its latest failure reason."""
    failures, index = read_tables(
        spark, input_dir, "creation_failures", "tracking_index"
    )
    unrecovered_failures = find_unrecovered_failures(
        failures.select("tracking_id", "id", "reason"), index
    )
    job_dir = resolve_job_folder(spark, output_dir, "lost_booking_ledger")
    append_ledger(
        unrecovered_failures.withColumn("outcome", lit("never_created")),
        job_dir,
        run_id,
    )
    return read_ledger(spark, job_dir)


LOST_BOOKING_LEDGER_SQL = """
SELECT 'initial' AS run_id, tracking_id, last(reason ORDER BY id) AS reason, 'never_created' AS outcome
FROM creation_failures ANTI JOIN tracking_index USING (tracking_id)
WHERE tracking_id IS NOT NULL
GROUP BY tracking_id
"""


def status_census(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Write request counts by client and status to the run date's partition, building a daily time series."""
    run_date = run_date or clock.today()
    requests = read_table(spark, input_dir, "requests").withColumn("day", lit(run_date))
    counts = requests.groupBy("day", "client_id", "status").agg(
        count("*").alias("request_count")
    )
    job_dir = resolve_job_folder(spark, output_dir, "status_census")
    overwrite_day_partition(counts, job_dir, run_date)
    return read_table_or_empty(spark, job_dir, counts.schema)


STATUS_CENSUS_SQL = """
SELECT DATE '2023-08-21' AS day, client_id, status, count(*) AS request_count FROM requests GROUP BY client_id, status
"""


def queue_safe_deliveries(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    responsible: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Queue mark-as-delivered commands only for worklist ids that pass the precheck."""
    precheck_results = check_delivery_readiness(
        read_listed_ids(spark, input_dir), read_table(spark, input_dir, "shipments")
    )
    commands = build_delivery_commands(
        precheck_results.filter("verdict = 'ready'"),
        responsible,
        run_time or clock.now(),
        DEFAULT_RUN_ID,
    )
    output_dir = output_dir or allocate_scratch_folder(spark, "repairs")
    queue_commands(commands, output_dir, MARK_DELIVERED)
    return read_outbox(spark, output_dir).select("kind", "method", "entity_key")


QUEUE_SAFE_DELIVERIES_SQL = f"""
SELECT 'mark_delivered' AS kind, 'POST' AS method, tracking_id AS entity_key
FROM ({load_reference_sql("mark_delivered_precheck")})
WHERE verdict = 'ready'
"""
