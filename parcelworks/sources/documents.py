"""Flattened, typed views of the JSON documents in the store tables.

Each view adds all fields needed by any job. Documents are parsed once, and Spark prunes the fields that a job does
not select. Filter and join before applying a view to avoid parsing unnecessary rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode_outer, lit, try_element_at, when

from parcelworks.functions.documents import (
    JsonNode,
    with_column_no_pushdown,
    parse_documents,
)
from parcelworks.functions.statuses import FORWARD
from parcelworks.functions.text import extract_blob_attribute
from parcelworks.sources import schemas


def _select_parsed_fields(
    source_df: DataFrame, parsed_df: DataFrame, **fields: JsonNode | Column
) -> DataFrame:
    field_exprs = {
        name: field.read() if isinstance(field, JsonNode) else field
        for name, field in fields.items()
    }
    return parsed_df.withColumns(field_exprs).selectExpr(
        *source_df.columns, *field_exprs
    )


def with_booking_attributes(blobs_df: DataFrame) -> DataFrame:
    """Add the ``tracking_id`` and ``zone`` attributes of the booking blob in ``body``."""
    return blobs_df.withColumns(
        {
            "tracking_id": extract_blob_attribute("body", "vendor_tracking_id"),
            "zone": extract_blob_attribute("body", "shipment_movement_type"),
        }
    )


def with_booking_fields(blobs_df: DataFrame) -> DataFrame:
    """Add columns parsed from the booking blob in ``body``."""
    parsed_df, booking = parse_documents(blobs_df, "body", schemas.BOOKING_SCHEMA)
    return _select_parsed_fields(
        blobs_df,
        parsed_df,
        has_shipment=booking["shipment"].has_keys(),
        shipment_id=booking["shipment.shipmentId"],
        payment_type=booking["shipment.payment.paymentDetails"][0]["type"],
        payment_types=booking["shipment.payment.paymentDetails"].each("type"),
        total_amount=booking["shipment.payment.totalAmount.value"],
        source_pincode=booking["source.address.pincode"],
        delivery_pincode=booking["customer.shippingAddress.pincode"],
    )


def with_track_document_fields(documents_df: DataFrame) -> DataFrame:
    """Add columns parsed from the track document in ``body``. The ``item_`` columns describe the first item."""
    parsed_df, document = parse_documents(
        documents_df, "body", schemas.TRACK_DOCUMENT_SCHEMA
    )
    request = document["payload.serviceRequest"]
    request_data = request["serviceRequestData"]
    shipment = request_data["shipment"]
    dimensions = shipment["shipmentDimension"]
    items = shipment["shipmentItems"]
    return _select_parsed_fields(
        documents_df,
        parsed_df,
        has_request=request.is_object(),
        request_type=request["serviceRequestType"],
        status=request["status"],
        service_start=request["serviceStartDate"],
        client_id=request["clientId"],
        client_request_id=request["clientServiceRequestId"],
        source_pincode=request_data["source.address.pincode"],
        source_state=request_data["source.address.state"],
        destination_pincode=request_data["destination.address.pincode"],
        destination_state=request_data["destination.address.state"],
        has_shipment=shipment.is_object(),
        payment_type=shipment["payment.paymentDetails"][0]["type"],
        payment_types=shipment["payment.paymentDetails"].each("type"),
        total_amount=shipment["payment.totalAmount.value"],
        amount_to_collect=shipment["payment.amountToCollect.value"],
        length=dimensions["length.value"],
        breadth=dimensions["breadth.value"],
        height=dimensions["height.value"],
        vol_weight=dimensions["volumetricWeight.value"],
        shipment_weight=shipment["shipmentWeight.value"],
        item_weight=items[0]["item.itemWeight.value"],
        item_value=items[0]["item.payment.totalAmount.value"],
        item_to_collect=items[0]["totalPayment.amountToCollect.value"],
        amounts_to_collect=items.each("totalPayment.amountToCollect.value"),
    )


def with_track_history_fields(histories_df: DataFrame) -> DataFrame:
    """Add columns parsed from the track history in ``body``, using its latest payload element."""
    parsed_df, history = parse_documents(
        histories_df, "body", schemas.TRACK_HISTORY_SCHEMA
    )
    parsed_df = with_column_no_pushdown(
        parsed_df, "_newest", try_element_at(history["payload"].elements(), lit(-1))
    )
    latest_entry = history["payload"].element("_newest")
    request_data = latest_entry["serviceRequest.serviceRequestData"]
    vendor = request_data["vendors"][0]
    return _select_parsed_fields(
        histories_df,
        parsed_df,
        readable=history.is_object(),
        has_status_code=history["statusCode"].exists(),
        statuses=latest_entry["serviceRequestsTrackData"].each("status"),
        merchant_reference_id=latest_entry["serviceRequest.clientServiceRequestId"],
        vendor_id=vendor["vendorId"],
        vendor_code=vendor["vendorCode"],
        vendor_name=vendor["name"],
        vendor_tracking_id=vendor["trackingIds"][0],
        pickup_tracking_id=request_data["pickupVendor.trackingIds"][0],
        source_address_id=request_data["source.address.addressId"],
        return_address_id=request_data["returnLocation.address.addressId"],
    )


def with_client_name(failures_df: DataFrame) -> DataFrame:
    """Add the ``client_name`` of the failed booking in ``client_request``."""
    parsed_df, request = parse_documents(
        failures_df, "client_request", schemas.CLIENT_REQUEST_SCHEMA
    )
    return _select_parsed_fields(
        failures_df, parsed_df, client_name=request["client_name"]
    )


def with_service_details(failures_df: DataFrame) -> DataFrame:
    """Explode the failed booking in ``client_request`` into one row per service detail, with its route columns.

    A booking without services or a service without details still produces one row. Platform warehouses are
    identified by location code and seller warehouses by seller location id. A reverse leg ends at a warehouse, so its
    ``destination_pincode`` contains a location code.
    """
    parsed_df, request = parse_documents(
        failures_df, "client_request", schemas.CLIENT_REQUEST_SCHEMA
    )
    parsed_df = parsed_df.withColumn("_client_name", request["client_name"].read())
    parsed_df = parsed_df.withColumn(
        "_service", explode_outer(request["services"].elements())
    )
    service = request["services"].element("_service")
    parsed_df = parsed_df.withColumn("_service_code", service["service_code"].read())
    parsed_df = parsed_df.withColumn(
        "_detail", explode_outer(service["service_details"].elements())
    )
    detail = service["service_details"].element("_detail")
    route = detail["service_data"]

    def select_route_field(
        condition: Column, true_path: str, false_path: str
    ) -> Column:
        return when(condition, route[true_path].read()).otherwise(
            route[false_path].read()
        )

    is_platform_fulfilled = route["fulfillment_type"].read() == "fbf"
    is_forward_leg = detail["service_leg"].read() == FORWARD
    return _select_parsed_fields(
        failures_df,
        parsed_df,
        client_name=col("_client_name"),
        service_code=col("_service_code"),
        service_leg=detail["service_leg"],
        detail_tracking_id=detail["shipment.tracking_id"],
        client_reference_id=detail["shipment.client_reference_id"],
        source_location_code=select_route_field(
            is_platform_fulfilled, "source.location_code", "source.seller_location_id"
        ),
        source_pincode=route["source.address.pincode"],
        destination_pincode=select_route_field(
            is_forward_leg, "destination.address.pincode", "destination.location_code"
        ),
        return_location_code=select_route_field(
            is_platform_fulfilled,
            "return_location.location_code",
            "return_location.seller_location_id",
        ),
        return_pincode=route["return_location.address.pincode"],
    )


def with_pushed_status(messages_df: DataFrame) -> DataFrame:
    """Add ``pushed_status``, the top-level status of the outbound ``message``."""
    parsed_df, message = parse_documents(
        messages_df, "message", schemas.STATUS_MESSAGE_SCHEMA
    )
    return _select_parsed_fields(
        messages_df, parsed_df, pushed_status=message["status"]
    )


def with_reply_result(replies_df: DataFrame) -> DataFrame:
    """Add the ``successful`` flag from the service reply in ``body``, or null if it is missing or invalid."""
    parsed_df, reply = parse_documents(replies_df, "body", schemas.COMMAND_REPLY_SCHEMA)
    return _select_parsed_fields(
        replies_df, parsed_df, successful=reply["isSuccessful"]
    )
