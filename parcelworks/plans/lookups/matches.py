"""Joins and set operations that match rows or keys across stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, try_element_at

from parcelworks.functions.columns import is_true
from parcelworks.functions.statuses import CLIENT_STATUSES
from parcelworks.functions.text import to_string_or_default
from parcelworks.operators.joins import join_salted, join_skewed
from parcelworks.operators.lineage import materialize_if_large
from parcelworks.operators.picks import first_per_key
from parcelworks.operators.sets import union_all
from parcelworks.plans.reconcile.downstream import (
    find_symmetric_difference,
    read_tracking_ids,
)
from parcelworks.plans.reports.promises import get_hub_progress
from parcelworks.plans.tracking import join_track_documents, resolve_tracking
from parcelworks.sources.documents import with_booking_attributes
from parcelworks.sources.schemas import get_subschema
from parcelworks.sources.tables import create_local_dataframe, read_table, read_tables
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.vocabulary import DELIVERED

_LISTED_SQL = """(
    SELECT split_part(line, ',', 1) AS tracking_id FROM input_lines WHERE kind = 'ids'
    EXCEPT VALUES (''), ('tracking_id')
)"""


def unmapped_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count events for each status that has no client-facing mapping."""
    mapped_statuses = create_local_dataframe(
        spark,
        ({"status": status} for status in CLIENT_STATUSES),
        get_subschema("requests", "status"),
    )
    counts = (
        read_table(spark, input_dir, "tracking_events")
        .groupBy("status")
        .agg(count("*").alias("row_count"))
    )
    return counts.join(mapped_statuses, "status", "left_anti")


UNMAPPED_STATUSES_SQL = """
SELECT status, count(*) AS row_count
FROM tracking_events
WHERE coalesce(status, '') NOT IN (
    'OutForPickupEvent', 'PickupRescheduledEvent', 'PickupReceived', 'PickupCancelled', 'InScanAtHub',
    'InscannedAtDH', 'ShipmentOutForDelivery', 'ShipmentUndeliveredAttempted', 'ShipmentDelivered', 'ShipmentLost',
    'ShipmentRtoConfirmed', 'ShipmentRtoCompleted', 'RtoCancelled', 'PickupCancel', 'NotPickedAttemptedEvent',
    'NotPickedNotAttemptedEvent', 'PickedComplete', 'ReturnOutForDelivery', 'ReturnUndeliveredAttempted',
    'ShipmentRvpCompleted'
)
GROUP BY status
"""


def labelled_state_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich the shipping store's change log with tracking id and merchant, dropping rows with no matching shipment."""
    history, shipments = read_tables(spark, input_dir, "status_history", "shipments")
    shipment_attrs = shipments.select(
        col("id").alias("shipment_id"), "tracking_id", "merchant_code"
    )
    return join_salted(history, shipment_attrs, ["shipment_id"]).select(
        *history.columns, "tracking_id", "merchant_code"
    )


LABELLED_STATE_CHANGES_SQL = """
SELECT h.*, tracking_id, merchant_code FROM status_history h JOIN shipments ON id = shipment_id
"""


def bookings_with_indexed_request(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join bookings to the index on tracking id. The indexed request id may differ from the booking's own."""
    blobs, index = read_tables(spark, input_dir, "request_blobs", "tracking_index")
    bookings = with_booking_attributes(blobs).select("tracking_id", "sr_id", "zone")
    return join_skewed(
        bookings, index.withColumnRenamed("sr_id", "indexed_sr_id"), ["tracking_id"]
    )


BOOKINGS_WITH_INDEXED_REQUEST_SQL = """
SELECT tracking_id, b.sr_id,
    regexp_extract_all(body, '"name":"shipment_movement_type","type":"string","value":"([^"]*)', 1)[-1] AS zone,
    i.sr_id AS indexed_sr_id
FROM request_blobs b JOIN tracking_index i
    ON tracking_id = regexp_extract_all(body, '"name":"vendor_tracking_id","type":"string","value":"([^"]*)', 1)[-1]
"""


def status_times(
    spark: SparkSession, input_dir: str, *, status: str = DELIVERED
) -> DataFrame:
    """Return one row for each time a request reached ``status``, or one with a null time if it never did."""
    requests, events = read_tables(spark, input_dir, "requests", "tracking_events")
    request_clients = requests.select("sr_id", "client_id")
    event_times = events.filter(col("status") == status).select("sr_id", "event_time")
    # A left join would put the events on the right side, where skewed keys cannot be split.
    unmatched_requests = request_clients.join(
        event_times.select("sr_id").distinct(), "sr_id", "left_anti"
    )
    return union_all(
        [unmatched_requests, join_salted(event_times, request_clients, ["sr_id"])]
    )


STATUS_TIMES_SQL = """
SELECT r.sr_id, client_id, event_time
FROM requests r LEFT JOIN tracking_events e ON e.sr_id = r.sr_id AND e.status = 'ShipmentDelivered'
"""


def listed_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the route store's trips for the tracking ids in the worklist."""
    routes = read_table(spark, input_dir, "route_events")
    return join_salted(
        routes, read_listed_ids(spark, input_dir), ["tracking_id"], "left_semi"
    )


LISTED_TRIPS_SQL = f"SELECT * FROM route_events WHERE tracking_id IN {_LISTED_SQL}"


def requests_with_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return requests that have at least one event."""
    requests, events = read_tables(spark, input_dir, "requests", "tracking_events")
    return requests.join(events.select("sr_id").distinct(), "sr_id", "left_semi")


REQUESTS_WITH_EVENTS_SQL = (
    "SELECT * FROM requests WHERE sr_id IN (SELECT sr_id FROM tracking_events)"
)


def attempts_never_created(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return failed attempts, across all days, whose tracking id was never created."""
    failures, index = read_tables(
        spark, input_dir, "creation_failures", "tracking_index"
    )
    return join_salted(
        failures.select("tracking_id", "id", "reason", "day"),
        index,
        ["tracking_id"],
        "left_anti",
    )


ATTEMPTS_NEVER_CREATED_SQL = """
SELECT tracking_id, id, reason, day FROM creation_failures ANTI JOIN tracking_index USING (tracking_id)
"""


def whereabouts(
    spark: SparkSession, input_dir: str, *, hub_origin: str = "hub"
) -> DataFrame:
    """Return each request's latest sorting and delivery hubs (``NA`` if none) and whether its promised time changed."""
    requests, events = read_tables(spark, input_dir, "requests", "tracking_events")
    return requests.join(get_hub_progress(events, hub_origin), "sr_id", "left").select(
        "sr_id",
        to_string_or_default("sorting.location", "NA").alias("sorting_hub"),
        to_string_or_default("delivery.location", "NA").alias("delivery_hub"),
        is_true(col("repromised")).alias("repromised"),
    )


WHEREABOUTS_SQL = """
SELECT sr_id,
    coalesce(last(location ORDER BY e.created_at, event_id)
        FILTER (e.status = 'InscannedAtFacility' AND origin_system = 'hub'), 'NA') AS sorting_hub,
    coalesce(last(location ORDER BY e.created_at, event_id) FILTER (e.status = 'InscannedAtDH'), 'NA') AS delivery_hub,
    bool_or(notes = 'REPROMISE_REQUEST') IS TRUE AS repromised
FROM requests LEFT JOIN tracking_events e USING (sr_id)
GROUP BY sr_id
"""


def first_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Enrich each request with the tracking id and state of the first shipment for its merchant reference."""
    requests, shipments = read_tables(spark, input_dir, "requests", "shipments")
    join_key = "client_request_id"
    earliest_shipments = first_per_key(
        shipments.select(
            col("merchant_reference_id").alias(join_key), "id", "tracking_id", "state"
        ),
        [join_key],
        ["id"],
    )
    return join_salted(
        requests.select("sr_id", join_key), earliest_shipments, [join_key], "left"
    ).select("sr_id", join_key, "tracking_id", "state")


FIRST_SHIPMENTS_SQL = """
SELECT sr_id, client_request_id, tracking_id, state
FROM requests LEFT JOIN (SELECT DISTINCT ON (merchant_reference_id) * FROM shipments ORDER BY id)
    ON merchant_reference_id = client_request_id
"""


def listed_track_statuses(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each worklist id's client and status from its tracking document; null if it is missing or malformed."""
    documents = read_table(spark, input_dir, "track_documents")
    ids = materialize_if_large(read_listed_ids(spark, input_dir))
    return join_track_documents(ids, documents, ids).select(
        "tracking_id", "client_id", "status"
    )


LISTED_TRACK_STATUSES_SQL = f"""
SELECT tracking_id, try_cast(body AS JSON) ->> '$.payload.serviceRequest.clientId' AS client_id,
    try_cast(body AS JSON) ->> '$.payload.serviceRequest.status' AS status
FROM {_LISTED_SQL} LEFT JOIN track_documents USING (tracking_id)
"""


def listed_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve each worklist id to its request and latest history status, reporting any error in ``problem``."""
    index, histories = read_tables(
        spark, input_dir, "tracking_index", "track_histories"
    )
    resolved = resolve_tracking(read_listed_ids(spark, input_dir), index, histories)
    return resolved.select(
        "tracking_id",
        "sr_id",
        try_element_at("statuses", lit(-1)).alias("status"),
        "problem",
    )


LISTED_REQUESTS_SQL = f"""
SELECT tracking_id, sr_id, history ->> '$.payload[#-1].serviceRequestsTrackData[#-1].status' AS status,
    CASE
        WHEN sr_id IS NULL THEN 'not_found'
        WHEN json_type(history) IS DISTINCT FROM 'OBJECT' THEN 'bad_history'
        WHEN NOT json_exists(history, '$.statusCode') THEN 'skipped'
    END AS problem
FROM {_LISTED_SQL}
    LEFT JOIN tracking_index USING (tracking_id)
    LEFT JOIN (SELECT sr_id, try_cast(body AS JSON) AS history FROM track_histories) USING (sr_id)
"""


def booking_log(spark: SparkSession, input_dir: str) -> DataFrame:
    """Union failed and successful bookings into a single log."""
    failures, shipments = read_tables(
        spark, input_dir, "creation_failures", "shipments"
    )
    logs_by_result = {"failed": failures, "created": shipments}
    return union_all(
        df.select("tracking_id", "created_at", lit(result).alias("result"))
        for result, df in logs_by_result.items()
    )


BOOKING_LOG_SQL = """
SELECT tracking_id, created_at, 'failed' AS result FROM creation_failures
UNION ALL SELECT tracking_id, created_at, 'created' FROM shipments
"""


def attempted_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct tracking ids of all booking attempts, successful or not."""
    failed, created = (
        read_tracking_ids(spark, input_dir, store)
        for store in ("creation_failures", "tracking_index")
    )
    return failed.union(created).distinct()


ATTEMPTED_IDS_SQL = """
SELECT tracking_id FROM creation_failures WHERE tracking_id IS NOT NULL UNION SELECT tracking_id FROM tracking_index
"""


def recovered_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return tracking ids that were created despite at least one failed attempt."""
    failed, created = (
        read_tracking_ids(spark, input_dir, store)
        for store in ("creation_failures", "tracking_index")
    )
    return failed.distinct().intersect(created)


RECOVERED_IDS_SQL = "SELECT tracking_id FROM creation_failures INTERSECT SELECT tracking_id FROM tracking_index"


def unindexed_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shipment tracking ids that are missing from the index and so cannot be resolved by repair jobs."""
    shipped, indexed = (
        read_tracking_ids(spark, input_dir, store)
        for store in ("shipments", "tracking_index")
    )
    return shipped.distinct().subtract(indexed)


UNINDEXED_IDS_SQL = """
SELECT tracking_id FROM shipments WHERE tracking_id IS NOT NULL EXCEPT SELECT tracking_id FROM tracking_index
"""


def half_tracked_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return tracking ids that have either an index entry or a document, but not both."""
    return find_symmetric_difference(
        {
            store: read_tracking_ids(spark, input_dir, store)
            for store in ("tracking_index", "track_documents")
        }
    )


HALF_TRACKED_IDS_SQL = """
SELECT tracking_id, if(sr_id IS NULL, 'track_documents', 'tracking_index') AS only_in, 1::BIGINT AS row_count
FROM tracking_index i FULL JOIN track_documents d USING (tracking_id)
WHERE i.tracking_id IS NULL OR d.tracking_id IS NULL
"""
