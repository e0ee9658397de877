"""Billing and delivery reports for external clients' large shipments."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, when

from parcelworks import clock
from parcelworks.errors import validate_period
from parcelworks.functions.columns import is_true, nulls_last
from parcelworks.functions.documents import with_column_no_pushdown
from parcelworks.functions.statuses import direction
from parcelworks.functions.times import timestamp_literal
from parcelworks.operators.bloom import bloom_prefilter
from parcelworks.operators.joins import join_salted
from parcelworks.operators.lineage import materialize_if_large
from parcelworks.operators.picks import deduplicate_ignore_case, first_per_key
from parcelworks.plans.events import MILESTONES, pivot_milestones
from parcelworks.plans.tracking import join_track_documents
from parcelworks.sinks.reports import CsvFormat, publish_report
from parcelworks.sources.documents import with_booking_attributes
from parcelworks.sources.tables import read_tables
from parcelworks.storage import build_partition_path, resolve_job_folder
from parcelworks.vocabulary import (
    DELIVERED,
    IN_HOUSE_CLIENT,
    LARGE_FORWARD,
    LARGE_REVERSE,
)

INPUT_TABLES = ("requests", "request_blobs", "tracking_events", "track_documents")

# Column-to-header mappings for both reports. Downstream consumers depend on these labels.
BILLING_HEADER = {
    "tracking_id": "Tracking ID",
    "lr_id": "LR_ID",
    "merchant_id": "Merchant_ID",
    "client_id": "Client_ID",
    "pickup_date": "Pickup_Date",
    "mh_in_scan_date": "MH_In_Scan_Date",
    "dh_in_scan_date": "DH_In_Scan_Date",
    "rto_request_date": "RTO_request_date",
    "delivered_date": "Delivered_Date",
    "shipment_type": "Shipment_Type",
    "shipment_status": "Shipment_Status",
    "zone": "zone",
    "shipment_status_date": "Shipment_Status_Date",
    "payment_type": "Payment_Type",
    "docket_id": "Docket_ID",
    "docket_status": "Docket_Status",
    "length": "Length",
    "breadth": "Breadth",
    "height": "Height",
    "item_weight": "item_weight",
    "vol_weight": "vol_weight",
    "shipment_weight": "Shipment_weight",
    "source_pincode": "Source_Pincode",
    "destination_pincode": "Destination_Pincode",
    "source_state": "Source_State",
    "destination_state": "Destination_State",
    "shipment_value": "Shipment_Value",
    "amount_to_collect": "amount_to_collect",
}
DELIVERY_HEADER = {
    "tracking_id": "Tracking ID",
    "lr_id": "LR_ID",
    "merchant_id": "Merchant_ID",
    "client_id": "Client_ID",
    "delivered_time": "Delivered_Time",
    "shipment_type": "Shipment_Type",
    "shipment_status": "Shipment_Status",
    "shipment_status_date": "Shipment_Status_Date",
    "payment_type": "Payment_Type",
    "shipment_value": "Shipment_Value",
    "amount_to_collect": "Amount_To_Collect",
}


@dataclass(frozen=True)
class Cohort:
    """Report scope: external clients' requests of the given types, created within a date range."""

    first_day: date
    last_day: date
    in_house_client: str = IN_HOUSE_CLIENT
    forward_types: Sequence[str] = (LARGE_FORWARD,)
    reverse_types: Sequence[str] = (LARGE_REVERSE,)

    def __post_init__(self) -> None:
        validate_period(self.first_day, self.last_day)

    @property
    def edition(self) -> str:
        return build_partition_path(period=f"{self.first_day}_{self.last_day}")

    def bookings(self, requests: DataFrame, blobs: DataFrame) -> DataFrame:
        """Return ``sr_id``, ``tracking_id`` and ``zone`` for the cohort's requests that have a tracking ID.

        Blobs are prefiltered to the cohort before parsing, and the result can be reused across actions.
        """
        period_end = datetime.combine(self.last_day, time(23, 59, 59))
        cohort_requests = requests.filter(
            col("created_at").between(
                timestamp_literal(self.first_day), timestamp_literal(period_end)
            )
            & (col("client_id") != self.in_house_client)
            & col("sr_type").isin(*self.forward_types, *self.reverse_types)
        )
        parsed_blobs = with_booking_attributes(
            bloom_prefilter(blobs, cohort_requests, "sr_id")
        )
        attributes = with_column_no_pushdown(
            parsed_blobs, "tracking_id", col("tracking_id")
        ).dropna(subset="tracking_id")
        return materialize_if_large(
            attributes.select("sr_id", "tracking_id", "zone").join(
                cohort_requests.select("sr_id"), "sr_id"
            )
        )


def _report_columns(
    header: Sequence[str], cohort: Cohort, **source_columns: str
) -> list[Column]:
    """Build a report's select list; ``source_columns`` maps output columns to differently named source columns."""
    source_columns |= {
        "lr_id": "tracking_id",
        "merchant_id": "tracking_id",
        "shipment_status": "status",
        "shipment_status_date": "service_start",
    }
    columns = {name: col(source_columns.get(name, name)) for name in header}
    columns["shipment_type"] = direction("request_type", cohort.forward_types)
    return [column.alias(name) for name, column in columns.items()]


def build_billing_report(
    requests: DataFrame,
    blobs: DataFrame,
    events: DataFrame,
    documents: DataFrame,
    cohort: Cohort,
) -> DataFrame:
    """Return one row per tracking ID with its milestones, dimensions, addresses and first item's amounts.

    Requests without events are excluded. If requests share a tracking ID, the one with the earliest milestones is billed.
    """
    bookings = cohort.bookings(requests, blobs)
    with_milestones = bookings.join(
        pivot_milestones(bloom_prefilter(events, bookings, "sr_id")), "sr_id"
    ).drop("sr_id")
    deduplicated = first_per_key(
        with_milestones, ["tracking_id"], nulls_last(*MILESTONES, "zone")
    )
    return join_track_documents(deduplicated, documents, bookings).select(
        _report_columns(
            BILLING_HEADER,
            cohort,
            pickup_date="pickup_at",
            mh_in_scan_date="hub_at",
            dh_in_scan_date="delivery_hub_at",
            rto_request_date="rto_at",
            delivered_date="delivered_at",
            docket_id="client_request_id",
            docket_status="status",
            shipment_value="item_value",
            amount_to_collect="item_to_collect",
        )
    )


def get_delivery_times(events: DataFrame) -> DataFrame:
    """Return the distinct ``delivered_time`` values per request with events, or null if it was never delivered."""
    is_delivery = is_true(col("status") == DELIVERED)
    delivered_time = when(is_delivery, col("event_time")).alias("delivered_time")
    distinct_times = materialize_if_large(
        events.select(
            "sr_id", delivered_time, is_delivery.alias("delivered")
        ).distinct()
    )
    undelivered = (
        distinct_times.groupBy("sr_id")
        .agg(bool_or("delivered").alias("delivered"))
        .filter("not delivered")
    )
    return (
        distinct_times.filter("delivered")
        .unionByName(undelivered, allowMissingColumns=True)
        .drop("delivered")
    )


def build_delivery_report(
    requests: DataFrame,
    blobs: DataFrame,
    events: DataFrame,
    documents: DataFrame,
    cohort: Cohort,
) -> DataFrame:
    """Return one row per tracking ID and delivery time with shipment-level amounts, deduplicated ignoring case."""
    bookings = cohort.bookings(requests, blobs)
    with_documents = join_track_documents(bookings, documents, bookings)
    deliveries = join_salted(
        get_delivery_times(bloom_prefilter(events, bookings, "sr_id")),
        with_documents,
        ["sr_id"],
    )
    return deduplicate_ignore_case(
        deliveries.select(
            _report_columns(DELIVERY_HEADER, cohort, shipment_value="total_amount")
        )
    )


def billing_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Write the 28-column billing report for a cohort (default: large shipments from the previous half month)."""
    cohort = cohort or Cohort(*clock.previous_half_month_range(clock.today()))
    report_df = build_billing_report(
        *read_tables(spark, input_dir, *INPUT_TABLES), cohort
    )
    folder = resolve_job_folder(spark, output_dir, "billing_report")
    return publish_report(
        report_df,
        folder,
        cohort.edition,
        CsvFormat(BILLING_HEADER, sort_by=["tracking_id"]),
    )


def delivery_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cohort: Cohort | None = None,
) -> DataFrame:
    """Write the 11-column delivery report for a cohort (default: large shipments from the previous two months)."""
    cohort = cohort or Cohort(*clock.previous_months_range(clock.today(), 2))
    report_df = build_delivery_report(
        *read_tables(spark, input_dir, *INPUT_TABLES), cohort
    )
    csv_format = CsvFormat(DELIVERY_HEADER, sort_by=["tracking_id", "delivered_time"])
    return publish_report(
        report_df,
        resolve_job_folder(spark, output_dir, "delivery_report"),
        cohort.edition,
        csv_format,
    )
