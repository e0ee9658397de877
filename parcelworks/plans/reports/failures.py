"""Reports on failed shipment booking attempts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelworks import clock
from parcelworks.errors import EmptyReportError
from parcelworks.operators.picks import first_per_key, latest_per_key
from parcelworks.sinks.reports import CsvFormat, publish_report, write_notice
from parcelworks.sources.documents import with_service_details
from parcelworks.sources.tables import read_table, read_tables
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.storage import build_partition_path, resolve_job_folder

ROUTE_COLUMNS = (
    "service_leg",
    "client_reference_id",
    "source_location_code",
    "source_pincode",
    "destination_pincode",
    "return_location_code",
    "return_pincode",
)

# Column-to-header mappings for both reports. Downstream consumers depend on these labels.
UNRECOVERED_HEADER = {
    "tracking_id": "TrackingId",
    "reason": "Reason",
    "description": "Description",
    "event_date": "Event_Date",
    "shipment_type": "ShipmentType",
    "service_leg": "Service_leg",
    "client_reference_id": "ClientReferenceId",
    "source_location_code": "Source_location_code",
    "source_pincode": "Source_Pincode",
    "destination_pincode": "Destination_Pincode",
    "return_location_code": "Return_location_code",
    "return_pincode": "Return_pincode",
}
DETAILS_HEADER = {
    "tracking_id": "TrackingId",
    "service_code": "ServiceCode",
    "service_leg": "service_leg",
    "client_reference_id": "client_reference_id",
    "source_location_code": "source_location_code",
    "source_pincode": "source_pincode",
    "destination_pincode": "destination_pincode",
    "return_location_code": "return_location_code",
    "return_pincode": "return_pincode",
}


def find_unrecovered_failures(failures: DataFrame, index: DataFrame) -> DataFrame:
    """Return the latest failed attempt for each tracking ID that was never created."""
    latest_attempts = latest_per_key(
        failures.dropna(subset="tracking_id"), ["tracking_id"], ["id"]
    )
    return latest_attempts.join(index, "tracking_id", "left_anti")


def build_unrecovered_report(
    failures: DataFrame, index: DataFrame, client: str, day: date
) -> DataFrame:
    """Return route details for a day's unrecovered bookings. The client filter applies only to the latest attempt."""
    details = with_service_details(
        find_unrecovered_failures(failures.filter(col("day") == day), index)
    )
    matches_client_and_id = (col("client_name") == client) & (
        col("detail_tracking_id") == col("tracking_id")
    )
    return details.filter(matches_client_and_id).select(
        "tracking_id",
        lit("serviceability failure").alias("reason"),
        col("reason").alias("description"),
        col("created_at").alias("event_date"),
        col("service_code").alias("shipment_type"),
        *ROUTE_COLUMNS,
    )


def build_failure_details_report(
    failures: DataFrame, ids: DataFrame, day: date
) -> DataFrame:
    """Return route details for each listed ID's first failure on ``day``, regardless of client or later outcome."""
    attempts = failures.filter(col("day") == day).select(
        "tracking_id", "id", "client_request"
    )
    first_attempts = first_per_key(attempts, ["tracking_id"], ["id"]).join(
        ids, "tracking_id", "left_semi"
    )
    return with_service_details(first_attempts).select(
        col("tracking_id").alias("listed_id"),
        col("detail_tracking_id").alias("tracking_id"),
        "service_code",
        *ROUTE_COLUMNS,
    )


def unrecovered_failures(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    client: str,
    day: date | None = None,
    raise_if_empty: bool = True,
) -> DataFrame:
    """Report a client's bookings that failed on ``day`` (default: yesterday) and never succeeded afterwards.

    Failures occur every day in practice, so an empty report means the day's log is missing. In that case the notice
    marks the run as failed, and ``EmptyReportError`` is raised unless ``raise_if_empty`` is false.
    """
    day = day or clock.yesterday()
    report_df = build_unrecovered_report(
        *read_tables(spark, input_dir, "creation_failures", "tracking_index"),
        client,
        day,
    )
    folder = resolve_job_folder(spark, output_dir, "unrecovered_failures")
    partition = build_partition_path(day=day, client=client)
    published_df = publish_report(
        report_df,
        folder,
        partition,
        CsvFormat(UNRECOVERED_HEADER, sort_by=["tracking_id"]),
    )
    row_count = published_df.count()
    notice = f"{'OK' if row_count else 'FAILED'}: {row_count} unrecovered failures of client {client} on {day}"
    write_notice(spark, folder, partition, notice)
    if raise_if_empty and not row_count:
        raise EmptyReportError(notice)
    return published_df


def failure_details(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    day: date | None = None,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
) -> DataFrame:
    """Report service and route details for the listed IDs' failed bookings on ``day`` (default: yesterday)."""
    day = day or clock.yesterday()
    listed_ids = read_listed_ids(spark, input_dir, id_files, ids)
    report_df = build_failure_details_report(
        read_table(spark, input_dir, "creation_failures"), listed_ids, day
    )
    folder = resolve_job_folder(spark, output_dir, "failure_details")
    return publish_report(
        report_df, folder, build_partition_path(day=day), CsvFormat(DETAILS_HEADER)
    )
