"""Schemas for the store tables and the JSON documents they contain."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
TIMESTAMP_NTZ = TimestampNTZType()
DATE = DateType()
BOOLEAN = BooleanType()


def build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


TABLE_SCHEMAS = {
    "requests": build_struct(
        sr_id=LONG,
        client_request_id=STRING,
        client_id=STRING,
        sr_type=STRING,
        status=STRING,
        tier=STRING,
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
        service_completion_date=TIMESTAMP_NTZ,
        parent_sr_id=LONG,
    ),
    "request_blobs": build_struct(sr_id=LONG, body=STRING),
    "tracking_events": build_struct(
        event_id=LONG,
        sr_id=LONG,
        status=STRING,
        location=STRING,
        event_time=TIMESTAMP_NTZ,
        origin_system=STRING,
        notes=STRING,
        created_at=TIMESTAMP_NTZ,
    ),
    "shipments": build_struct(
        id=LONG,
        tracking_id=STRING,
        merchant_reference_id=STRING,
        merchant_code=STRING,
        vendor_id=LONG,
        state=STRING,
        flags=IntegerType(),
        created_at=TIMESTAMP_NTZ,
        updated_at=TIMESTAMP_NTZ,
    ),
    "status_history": build_struct(
        history_id=LONG, shipment_id=LONG, new_status=STRING, created_at=TIMESTAMP_NTZ
    ),
    "route_events": build_struct(
        tracking_id=STRING,
        from_hub=STRING,
        to_hub=STRING,
        left_at=TIMESTAMP_NTZ,
        arrived_at=TIMESTAMP_NTZ,
    ),
    "creation_failures": build_struct(
        id=LONG,
        tracking_id=STRING,
        reason=STRING,
        created_at=TIMESTAMP_NTZ,
        client_request=STRING,
        day=DATE,
    ),
    "outbound_messages": build_struct(
        group_id=STRING, message=STRING, created_at=TIMESTAMP_NTZ, day=DATE
    ),
    "tracking_index": build_struct(tracking_id=STRING, sr_id=LONG),
    "track_documents": build_struct(tracking_id=STRING, body=STRING),
    "track_histories": build_struct(sr_id=LONG, body=STRING),
    "input_lines": build_struct(
        line_id=LONG, kind=STRING, file_name=STRING, line=STRING
    ),
}

# Jobs assume only that these columns are non-null and that any rows sharing a primary key are exact duplicates.
REQUIRED_COLUMNS = {
    "requests": ("sr_id", "created_at"),
    "request_blobs": ("sr_id",),
    "tracking_events": ("event_id", "sr_id", "created_at"),
    "shipments": ("id", "created_at"),
    "status_history": ("history_id", "shipment_id", "created_at"),
    "route_events": (),
    "creation_failures": ("id", "created_at", "day"),
    "outbound_messages": ("created_at", "day"),
    "tracking_index": ("tracking_id", "sr_id"),
    "track_documents": ("tracking_id",),
    "track_histories": ("sr_id",),
    "input_lines": ("line_id", "kind", "file_name", "line"),
}
PRIMARY_KEYS = {
    name: schema.names[0]
    for name, schema in TABLE_SCHEMAS.items()
    if name not in ("route_events", "outbound_messages")
}
TABLES_WITH_DUPLICATES = ("tracking_events", "route_events", "outbound_messages")


def get_subschema(table_name: str, *column_names: str) -> StructType:
    """Return a table's declared schema, restricted to the given columns."""
    return StructType([TABLE_SCHEMAS[table_name][name] for name in column_names])


# Sort key that puts a request's tracking events in ingestion order.
INGESTION_ORDER_COLUMNS = ("created_at", "event_id")

_MONEY_SCHEMA = build_struct(value=DecimalType(18, 2))
_MEASUREMENT_SCHEMA = build_struct(value=DoubleType())
_PAYMENT_DETAILS_SCHEMA = ArrayType(build_struct(type=STRING))
_PINCODE_SCHEMA = build_struct(pincode=STRING)

# request_blobs.body
BOOKING_SCHEMA = build_struct(
    shipment=build_struct(
        shipmentId=STRING,
        payment=build_struct(
            paymentDetails=_PAYMENT_DETAILS_SCHEMA, totalAmount=_MONEY_SCHEMA
        ),
    ),
    source=build_struct(address=_PINCODE_SCHEMA),
    customer=build_struct(shippingAddress=_PINCODE_SCHEMA),
)

# creation_failures.client_request
_SITE_SCHEMA = build_struct(
    location_code=STRING, seller_location_id=STRING, address=_PINCODE_SCHEMA
)
_SERVICE_DETAIL_SCHEMA = build_struct(
    service_leg=STRING,
    shipment=build_struct(tracking_id=STRING, client_reference_id=STRING),
    service_data=build_struct(
        fulfillment_type=STRING,
        source=_SITE_SCHEMA,
        return_location=_SITE_SCHEMA,
        destination=build_struct(location_code=STRING, address=_PINCODE_SCHEMA),
    ),
)
CLIENT_REQUEST_SCHEMA = build_struct(
    client_name=STRING,
    services=ArrayType(
        build_struct(
            service_code=STRING, service_details=ArrayType(_SERVICE_DETAIL_SCHEMA)
        )
    ),
)

# track_documents.body
_LOCATION_SCHEMA = build_struct(address=build_struct(pincode=STRING, state=STRING))
_ITEM_SCHEMA = build_struct(
    item=build_struct(
        itemWeight=_MEASUREMENT_SCHEMA, payment=build_struct(totalAmount=_MONEY_SCHEMA)
    ),
    totalPayment=build_struct(amountToCollect=_MONEY_SCHEMA),
)
_SHIPMENT_SCHEMA = build_struct(
    payment=build_struct(
        paymentDetails=_PAYMENT_DETAILS_SCHEMA,
        totalAmount=_MONEY_SCHEMA,
        amountToCollect=_MONEY_SCHEMA,
    ),
    shipmentDimension=build_struct(
        length=_MEASUREMENT_SCHEMA,
        breadth=_MEASUREMENT_SCHEMA,
        height=_MEASUREMENT_SCHEMA,
        volumetricWeight=_MEASUREMENT_SCHEMA,
    ),
    shipmentWeight=_MEASUREMENT_SCHEMA,
    shipmentItems=ArrayType(_ITEM_SCHEMA),
)
TRACK_DOCUMENT_SCHEMA = build_struct(
    payload=build_struct(
        serviceRequest=build_struct(
            serviceRequestType=STRING,
            status=STRING,
            serviceStartDate=STRING,
            clientId=STRING,
            clientServiceRequestId=STRING,
            serviceRequestData=build_struct(
                source=_LOCATION_SCHEMA,
                destination=_LOCATION_SCHEMA,
                shipment=_SHIPMENT_SCHEMA,
            ),
        )
    )
)

# track_histories.body; both the payload and its statuses are ordered from oldest to newest.
_ADDRESS_ID_SCHEMA = build_struct(address=build_struct(addressId=STRING))
_HISTORY_REQUEST_SCHEMA = build_struct(
    clientId=STRING,
    clientServiceRequestId=STRING,
    serviceRequestData=build_struct(
        vendors=ArrayType(
            build_struct(
                vendorId=STRING,
                vendorCode=STRING,
                name=STRING,
                trackingIds=ArrayType(STRING),
            )
        ),
        pickupVendor=build_struct(trackingIds=ArrayType(STRING)),
        source=_ADDRESS_ID_SCHEMA,
        returnLocation=_ADDRESS_ID_SCHEMA,
    ),
)
TRACK_HISTORY_SCHEMA = build_struct(
    statusCode=IntegerType(),
    payload=ArrayType(
        build_struct(
            serviceRequest=_HISTORY_REQUEST_SCHEMA,
            serviceRequestsTrackData=ArrayType(build_struct(status=STRING)),
        )
    ),
)

# outbound_messages.message
STATUS_MESSAGE_SCHEMA = build_struct(
    status=STRING, merchant_code=STRING, hub=STRING, remarks=STRING
)

# Response schemas for repair commands and tracking service index lookups.
COMMAND_REPLY_SCHEMA = build_struct(isSuccessful=BOOLEAN)
INDEX_REPLY_SCHEMA = build_struct(payload=STRING)
