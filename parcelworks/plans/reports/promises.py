"""Shipments that are promised for today but have not reached a delivery hub."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, when

from parcelworks import clock, vocabulary
from parcelworks.functions.columns import is_true
from parcelworks.functions.statuses import seller_type
from parcelworks.functions.text import isin_ignore_case, to_string_or_default
from parcelworks.functions.times import format_timestamp, on_day
from parcelworks.operators.bloom import bloom_prefilter
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize_if_large
from parcelworks.operators.picks import first_per_key, latest_where
from parcelworks.sinks.reports import CsvFormat, publish_report
from parcelworks.sources.documents import with_booking_fields
from parcelworks.sources.schemas import INGESTION_ORDER_COLUMNS
from parcelworks.sources.tables import read_tables
from parcelworks.storage import build_partition_path, resolve_job_folder

MONITORED_REQUEST_TYPES = (
    "FA_FORWARD",
    "FA_RVP",
    "NONFA_FORWARD",
    "NONFA_RVP",
    "FAST_FORWARD",
)
# Request statuses and shipment states in which the hubs can no longer affect the delivery promise.
TERMINAL_STATUSES = (
    vocabulary.DELIVERED,
    vocabulary.RETURN_COMPLETED,
    vocabulary.PICKUP_CANCELLED,
    vocabulary.RETURN_CONFIRMED,
    vocabulary.DELIVERY_ATTEMPTED,
    vocabulary.OUT_FOR_DELIVERY,
)
TERMINAL_STATES = ("returned_to_seller", "not_received")

# Report columns and their CSV header labels. Downstream consumers depend on these labels.
AT_RISK_HEADER = {
    "shipment_id": "Shipment ID",
    "tracking_id": "Vendor Tracking Id",
    "shipment_type": "Shipment Type",
    "tier": "Shipment Tier Type",
    "source_pincode": "Source PinCode",
    "delivery_pincode": "Delivery PinCode",
    "promise_date": "Customer Promise Date",
    "payment_type": "Type",
    "total_amount": "Price/Shipment Value",
    "shipment_state": "Latest Status",
    "updated_at": "Latest Update Date Time",
    "seller_type": "Seller Type",
    "facility": "First Received Facility Id",
    "facility_time": "First Receive Date Time",
    "repromised": "Repromised?",
}


def get_hub_progress(events: DataFrame, hub_origin: str) -> DataFrame:
    """Aggregate each request's latest ``sorting`` and ``delivery`` hub scans and ``repromised`` flag in one pass."""
    at_sorting_hub = (col("status") == vocabulary.SORTING_HUB_SCAN) & (
        col("origin_system") == hub_origin
    )
    at_delivery_hub = col("status") == vocabulary.DELIVERY_HUB_SCAN
    is_repromise = col("notes") == vocabulary.REPROMISE_NOTE
    return (
        events.filter(at_sorting_hub | at_delivery_hub | is_repromise)
        .groupBy("sr_id")
        .agg(
            latest_where(
                at_sorting_hub, INGESTION_ORDER_COLUMNS, "location", "event_time"
            ).alias("sorting"),
            latest_where(at_delivery_hub, INGESTION_ORDER_COLUMNS, "location").alias(
                "delivery"
            ),
            bool_or(is_repromise).alias("repromised"),
        )
    )


def build_at_risk_report(
    requests: DataFrame,
    blobs: DataFrame,
    events: DataFrame,
    shipments: DataFrame,
    *,
    run_date: date,
    client: str,
    request_types: Sequence[str] = MONITORED_REQUEST_TYPES,
    hub_origin: str = "hub",
) -> DataFrame:
    """Return one row per open request of ``client`` that is due on ``run_date`` and not at a known delivery hub."""
    due_requests = requests.filter(
        (col("client_id") == client)
        & on_day("service_completion_date", run_date)
        & col("sr_type").isin(*request_types)
        & ~isin_ignore_case("status", TERMINAL_STATUSES)
    )
    due_requests = materialize_if_large(
        due_requests.select(
            "sr_id", "sr_type", "tier", "updated_at", "service_completion_date"
        )
    )
    hub_progress = get_hub_progress(
        bloom_prefilter(events, due_requests, "sr_id"), hub_origin
    )
    in_transit = due_requests.join(hub_progress, "sr_id", "left").filter(
        col("delivery.location").isNull()
    )
    bookings = with_booking_fields(
        in_transit.join(bloom_prefilter(blobs, due_requests, "sr_id"), "sr_id")
    ).filter("has_shipment")
    bookings = materialize_if_large(bookings.drop("body", "payment_types"))

    shipment_lookup = shipments.select(
        col("merchant_reference_id").alias("shipment_id"), "id", "tracking_id", "state"
    )
    first_shipments = first_per_key(
        bloom_prefilter(shipment_lookup, bookings, "shipment_id"),
        ["shipment_id"],
        ["id"],
    )
    joined = join_skewed(bookings, first_shipments, ["shipment_id"], "left")
    return joined.filter(~is_true(col("state").isin(*TERMINAL_STATES))).select(
        "sr_id",
        "shipment_id",
        "tracking_id",
        lit("Forward").alias("shipment_type"),
        to_string_or_default("tier", "NA").alias("tier"),
        "source_pincode",
        "delivery_pincode",
        format_timestamp("service_completion_date").alias("promise_date"),
        "payment_type",
        "total_amount",
        col("state").alias("shipment_state"),
        to_string_or_default(format_timestamp("updated_at"), "NA").alias("updated_at"),
        seller_type("sr_type").alias("seller_type"),
        to_string_or_default("sorting.location", "NA").alias("facility"),
        to_string_or_default(format_timestamp("sorting.event_time"), "NA").alias(
            "facility_time"
        ),
        when(col("repromised"), vocabulary.REPROMISE_NOTE)
        .otherwise("NO_PROMISE_CHANGE")
        .alias("repromised"),
    )


def promise_at_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    client: str,
    run_date: date | None = None,
    request_types: Sequence[str] = MONITORED_REQUEST_TYPES,
    hub_origin: str = "hub",
) -> DataFrame:
    """Report one client's shipments that are promised for the run date but have not reached a delivery hub."""
    run_date = run_date or clock.today()
    tables = read_tables(
        spark, input_dir, "requests", "request_blobs", "tracking_events", "shipments"
    )
    report = build_at_risk_report(
        *tables,
        run_date=run_date,
        client=client,
        request_types=request_types,
        hub_origin=hub_origin,
    )
    folder = resolve_job_folder(spark, output_dir, "promise_at_risk")
    return publish_report(
        report,
        folder,
        build_partition_path(day=run_date, client=client),
        CsvFormat(AT_RISK_HEADER, gzip=True),
    )
