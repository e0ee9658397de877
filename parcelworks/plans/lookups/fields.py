"""Full-table lookups that extract document fields or format columns for users and downstream services."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    date_format,
    lit,
    replace,
    to_date,
    translate,
    try_element_at,
)

from parcelworks.functions.payloads import build_json_body, deterministic_request_id
from parcelworks.functions.statuses import to_client_status, direction, seller_type
from parcelworks.functions.text import to_string_or_default
from parcelworks.functions.times import (
    format_timestamp,
    epoch_millis,
    format_iso_with_offset,
    span,
)
from parcelworks.operators.joins import join_salted
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID
from parcelworks.sources.documents import (
    with_booking_fields,
    with_booking_attributes,
    with_service_details,
    with_track_document_fields,
    with_track_history_fields,
)
from parcelworks.sources.tables import read_for_parsing, read_table, read_tables
from parcelworks.sources.worklists import BACKFILL_LAYOUT


def booking_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each booking's tracking id and zone, including from truncated blobs."""
    return with_booking_attributes(read_table(spark, input_dir, "request_blobs")).drop(
        "body"
    )


BOOKING_LABELS_SQL = """
SELECT sr_id,
    regexp_extract_all(body, '"name":"vendor_tracking_id","type":"string","value":"([^"]*)', 1)[-1] AS tracking_id,
    regexp_extract_all(body, '"name":"shipment_movement_type","type":"string","value":"([^"]*)', 1)[-1] AS zone
FROM request_blobs
"""


def push_log_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each outbound message as a ``<tracking id>,<payload>`` line for text tools; null if either is null."""
    line = concat("group_id", lit(","), "message")
    return read_table(spark, input_dir, "outbound_messages").select(
        "created_at", line.alias("line")
    )


PUSH_LOG_LINES_SQL = (
    "SELECT created_at, group_id || ',' || message AS line FROM outbound_messages"
)


def backfill_fields(spark: SparkSession, input_dir: str) -> DataFrame:
    """Split each backfill line into fields using the repair job's layout, without validation."""
    return BACKFILL_LAYOUT.split(read_table(spark, input_dir, "input_lines")).select(
        "line_id", *BACKFILL_LAYOUT.schema.names
    )


BACKFILL_FIELDS_SQL = """
SELECT line_id, field[1] AS tracking_id, field[2] AS sr_id, field[3] AS creation_date, field[4] AS status
FROM (SELECT line_id, string_split(line, ',') AS field FROM input_lines WHERE kind = 'backfill')
"""


def one_line_reasons(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each failure reason as a single line without tabs or double quotes, for pasting into a ticket."""
    cleaned_reason = replace(translate("reason", "\r\n\t", "   "), lit('"'))
    return read_table(spark, input_dir, "creation_failures").select(
        "id", cleaned_reason.alias("reason")
    )


ONE_LINE_REASONS_SQL = """
SELECT id, replace(regexp_replace(reason, '[\\r\\n\\t]', ' ', 'g'), '"', '') AS reason FROM creation_failures
"""


def printable_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each request's tier, promised time and parent id as strings, with ``NA`` for missing values."""
    return read_table(spark, input_dir, "requests").select(
        "sr_id",
        to_string_or_default("tier", "NA").alias("tier"),
        to_string_or_default(format_timestamp("service_completion_date"), "NA").alias(
            "promise"
        ),
        to_string_or_default("parent_sr_id", "NA").alias("parent"),
    )


PRINTABLE_REQUESTS_SQL = """
SELECT sr_id, coalesce(tier, 'NA') AS tier,
    coalesce(strftime(service_completion_date, '%Y-%m-%d %H:%M:%S'), 'NA') AS promise,
    coalesce(parent_sr_id::VARCHAR, 'NA') AS parent
FROM requests
"""


def direction_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count forward and reverse requests per client."""
    requests = read_table(spark, input_dir, "requests")
    return requests.groupBy("client_id", direction("sr_type").alias("direction")).agg(
        count("*").alias("request_count")
    )


DIRECTION_MIX_SQL = """
SELECT client_id,
    if(sr_type IN ('FA_FORWARD', 'NONFA_FORWARD', 'FAST_FORWARD', 'NONFA_FORWARD_LARGE', 'GROCERY'),
        'FORWARD', 'REVERSE') AS direction,
    count(*) AS request_count
FROM requests
GROUP BY ALL
"""


def seller_mix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count platform-fulfilled and seller-fulfilled requests per client."""
    requests = read_table(spark, input_dir, "requests").withColumn(
        "seller_type", seller_type("sr_type")
    )
    return requests.groupBy("client_id", "seller_type").agg(
        count("*").alias("request_count")
    )


SELLER_MIX_SQL = """
SELECT client_id, if(left(sr_type, 3) = 'FA_', 'FBF', 'NFBF') AS seller_type, count(*) AS request_count
FROM requests
GROUP BY ALL
"""


def client_facing_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map event statuses to their client-facing names, dropping events without a matching request."""
    events, requests = read_tables(spark, input_dir, "tracking_events", "requests")
    directions = requests.select("sr_id", direction("sr_type").alias("direction"))
    events_with_direction = join_salted(
        events.select("event_id", "sr_id", "status"), directions, ["sr_id"]
    )
    return events_with_direction.select(
        "event_id", "sr_id", to_client_status("status", "direction").alias("status")
    )


CLIENT_FACING_EVENTS_SQL = """
SELECT event_id, sr_id,
    CASE
        WHEN e.status = 'OutForPickupEvent' AND NOT forward THEN 'out_for_pickup'
        WHEN e.status = 'InScanAtHub' AND NOT forward THEN 'return_received'
        ELSE coalesce((MAP {
            'OutForPickupEvent': 'pickup_out_for_pickup', 'PickupRescheduledEvent': 'pickup_reattempt',
            'PickupReceived': 'shipment_pickup_complete', 'PickupCancelled': 'pickup_cancelled',
            'InScanAtHub': 'received', 'InscannedAtDH': 'received_at_dh',
            'ShipmentOutForDelivery': 'shipment_out_for_delivery',
            'ShipmentUndeliveredAttempted': 'shipment_undelivered_attempted',
            'ShipmentDelivered': 'shipment_delivered', 'ShipmentLost': 'shipment_lost',
            'ShipmentRtoConfirmed': 'shipment_rto_confirmed', 'ShipmentRtoCompleted': 'shipment_rto_completed',
            'RtoCancelled': 'shipment_rto_cancelled', 'PickupCancel': 'pickup_cancelled',
            'NotPickedAttemptedEvent': 'pickup_not_picked_attempted',
            'NotPickedNotAttemptedEvent': 'pickup_not_picked_unattempted', 'PickedComplete': 'pickup_done',
            'ReturnOutForDelivery': 'return_out_for_delivery',
            'ReturnUndeliveredAttempted': 'return_undelivered_attempted', 'ShipmentRvpCompleted': 'return_delivered'
        })[e.status], 'Created')
    END AS status
FROM tracking_events e JOIN (
    SELECT sr_id, coalesce(sr_type, '') IN (
        'FA_FORWARD', 'NONFA_FORWARD', 'FAST_FORWARD', 'NONFA_FORWARD_LARGE', 'GROCERY'
    ) AS forward
    FROM requests
) USING (sr_id)
"""


def failed_services(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode each failed booking attempt into one row per service detail."""
    details = with_service_details(
        read_for_parsing(spark, input_dir, "creation_failures")
    )
    return details.select(
        "id", "service_code", "service_leg", "detail_tracking_id", "client_reference_id"
    )


FAILED_SERVICES_SQL = """
SELECT id, service ->> 'service_code' AS service_code, detail ->> 'service_leg' AS service_leg,
    detail ->> '$.shipment.tracking_id' AS detail_tracking_id,
    detail ->> '$.shipment.client_reference_id' AS client_reference_id
FROM (
    SELECT id, service, unnest(service -> '$.service_details[*]') AS detail, unnest([true])
    FROM (
        SELECT id, unnest(try_cast(client_request AS JSON) -> '$.services[*]') AS service, unnest([true])
        FROM creation_failures
    )
)
"""


def failing_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count booking failures by pickup location and destination, excluding routes where either is null."""
    route_columns = ["source_location_code", "destination_pincode"]
    details = with_service_details(
        read_for_parsing(spark, input_dir, "creation_failures")
    )
    return details.groupBy(route_columns).agg(count("*").alias("failures")).dropna()


FAILING_ROUTES_SQL = """
SELECT
    if((route ->> 'fulfillment_type') = 'fbf',
        route ->> '$.source.location_code', route ->> '$.source.seller_location_id') AS source_location_code,
    if((detail ->> 'service_leg') = 'FORWARD',
        route ->> '$.destination.address.pincode', route ->> '$.destination.location_code') AS destination_pincode,
    count(*) AS failures
FROM (
    SELECT detail, detail -> 'service_data' AS route
    FROM (
        SELECT unnest(try_cast(client_request AS JSON) -> '$.services[*].service_details[*]') AS detail
        FROM creation_failures
    )
)
WHERE source_location_code IS NOT NULL AND destination_pincode IS NOT NULL
GROUP BY ALL
"""


def promise_deadlines(
    spark: SparkSession, input_dir: str, *, last_mile: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Compute the start of each request's promised day and its deadline for reaching the delivery hub."""
    promised_time = col("service_completion_date")
    return read_table(spark, input_dir, "requests").select(
        "sr_id",
        to_date(promised_time).cast("timestamp_ntz").alias("day_starts_at"),
        (promised_time - span(last_mile)).alias("at_hub_by"),
    )


PROMISE_DEADLINES_SQL = """
SELECT sr_id, service_completion_date::DATE::TIMESTAMP AS day_starts_at,
    service_completion_date - INTERVAL 6 HOUR AS at_hub_by
FROM requests
"""


def failure_time_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each failure's timestamp for reports, file names, table names and notifications."""
    day = to_date("created_at")
    formatted_time = format_timestamp("created_at")
    return read_table(spark, input_dir, "creation_failures").select(
        "id",
        formatted_time.alias("failed_at"),
        translate(formatted_time, " :", "_-").alias("stamp"),
        date_format(day, "yyyyMMdd").alias("suffix"),
        date_format(day, "MMM-dd").alias("day_label"),
    )


FAILURE_TIME_LABELS_SQL = """
SELECT id, strftime(created_at, '%Y-%m-%d %H:%M:%S') AS failed_at, strftime(created_at, '%Y-%m-%d_%H-%M-%S') AS stamp,
    strftime(created_at, '%Y%m%d') AS suffix, strftime(created_at, '%b-%d') AS day_label
FROM creation_failures
"""


def local_promises(spark: SparkSession, input_dir: str) -> DataFrame:
    """Format each request's promised time as the services do: ISO 8601 local time with a UTC offset."""
    return read_table(spark, input_dir, "requests").select(
        "sr_id", format_iso_with_offset("service_completion_date").alias("promise")
    )


LOCAL_PROMISES_SQL = """
SELECT sr_id, strftime(service_completion_date + INTERVAL 330 MINUTE, '%Y-%m-%dT%H:%M:%S+05:30') AS promise
FROM requests
"""


def shipment_update_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Convert each shipment's last update time to epoch milliseconds, as used by the shipping service."""
    return read_table(spark, input_dir, "shipments").select(
        "id", epoch_millis("updated_at").alias("update_time")
    )


SHIPMENT_UPDATE_TIMES_SQL = "SELECT id, epoch_ms(date_trunc('second', updated_at)) AS update_time FROM shipments"


def parcel_weights(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract each tracked parcel's actual weight, volumetric weight, total amount and destination pincode."""
    documents = with_track_document_fields(
        read_for_parsing(spark, input_dir, "track_documents")
    )
    return documents.select(
        "tracking_id",
        "shipment_weight",
        "vol_weight",
        "total_amount",
        "destination_pincode",
    )


PARCEL_WEIGHTS_SQL = """
SELECT tracking_id, (route ->> '$.shipment.shipmentWeight.value')::DOUBLE AS shipment_weight,
    (route ->> '$.shipment.shipmentDimension.volumetricWeight.value')::DOUBLE AS vol_weight,
    (route ->> '$.shipment.payment.totalAmount.value')::DECIMAL(18, 2) AS total_amount,
    route ->> '$.destination.address.pincode' AS destination_pincode
FROM (SELECT *, try_cast(body AS JSON) -> '$.payload.serviceRequest.serviceRequestData' AS route FROM track_documents)
"""


def history_ends(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first, second-to-last and last status in each request's tracking service history."""
    positions = {"first_status": 1, "previous_status": -2, "last_status": -1}
    histories = with_track_history_fields(
        read_for_parsing(spark, input_dir, "track_histories")
    )
    return histories.select(
        "sr_id",
        *(
            try_element_at("statuses", lit(position)).alias(name)
            for name, position in positions.items()
        )
    )


HISTORY_ENDS_SQL = """
SELECT sr_id, entries ->> '$[0].status' AS first_status, entries ->> '$[#-2].status' AS previous_status,
    entries ->> '$[#-1].status' AS last_status
FROM (SELECT *, try_cast(body AS JSON) -> '$.payload[#-1].serviceRequestsTrackData' AS entries FROM track_histories)
"""


def booked_payment_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate each booking's payment types, separated by ``+``."""
    bookings = with_booking_fields(read_for_parsing(spark, input_dir, "request_blobs"))
    return bookings.select(
        "sr_id", concat_ws("+", "payment_types").alias("payment_types")
    )


BOOKED_PAYMENT_TYPES_SQL = """
SELECT sr_id,
    coalesce(array_to_string(try_cast(body AS JSON) ->> '$.shipment.payment.paymentDetails[*].type', '+'), '')
        AS payment_types
FROM request_blobs
"""


def shipment_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Serialize each shipment as a JSON document for export to another team."""
    labels = [{name: col(name) for name in ("tracking_id", "merchant_reference_id")}]
    document = build_json_body(
        {"id": col("id"), "labels": labels, "state": col("state")}
    )
    return read_table(spark, input_dir, "shipments").select(
        "id", document.alias("document")
    )


SHIPMENT_DOCUMENTS_SQL = """
SELECT id,
    to_json({id: id, labels: [{tracking_id: tracking_id, merchant_reference_id: merchant_reference_id}], state: state})
        ::VARCHAR AS document
FROM shipments
"""


def rollback_request_ids(
    spark: SparkSession, input_dir: str, *, run_id: str = DEFAULT_RUN_ID
) -> DataFrame:
    """Compute the ``requestId`` a rollback run assigns to each request, for correlating with service logs."""
    request_id = deterministic_request_id(
        5, "request", "rollback", run_id, col("sr_id")
    )
    return read_table(spark, input_dir, "requests").select(
        "sr_id", request_id.alias("request_id")
    )


ROLLBACK_REQUEST_IDS_SQL = """
SELECT sr_id, digest[:27] || '-' || translate(digest[28:32], '0123456789', 'ghijklmnop') AS request_id
FROM (SELECT *, sha256(json_array('request', 'rollback', 'initial', sr_id::VARCHAR)::VARCHAR) AS digest FROM requests)
"""
