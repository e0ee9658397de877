"""Single-table filter and projection queries."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from parcelworks import clock
from parcelworks.functions.text import contains_any, isin_ignore_case
from parcelworks.functions.times import in_days_before, timestamp_literal, on_day
from parcelworks.plans.reports.pickups import RETURNABLE_FLAGS
from parcelworks.sources.documents import (
    with_booking_fields,
    with_client_name,
    with_track_history_fields,
)
from parcelworks.sources.relational import Source, read_source
from parcelworks.sources.schemas import get_subschema
from parcelworks.sources.tables import read_for_parsing, read_table, table_path
from parcelworks.vocabulary import (
    FINAL_STATUSES,
    IN_HOUSE_CLIENT,
    OUT_FOR_PICKUP,
    PICKUP_REATTEMPT,
    PUSH_STATUSES,
    SORTING_HUB_SCAN,
)


def lost_shipments(
    spark: SparkSession, input_dir: str, *, source: Source | None = None
) -> DataFrame:
    """Read lost shipments from the shipping database or its snapshot, pushing the filter down to the source."""
    schema = get_subschema("shipments", "id", "tracking_id", "vendor_id", "state")
    return read_source(
        spark, source or table_path(input_dir, "shipments"), schema
    ).filter(col("state") == "lost")


LOST_SHIPMENTS_SQL = (
    "SELECT id, tracking_id, vendor_id, state FROM shipments WHERE state = 'lost'"
)


def failures_of_day(
    spark: SparkSession, input_dir: str, *, day: date | None = None
) -> DataFrame:
    """Return the failures for ``day`` (default: yesterday). Other days are pruned if the table is partitioned by day."""
    failures = read_table(spark, input_dir, "creation_failures").filter(
        col("day") == (day or clock.yesterday())
    )
    return failures.select("id", "tracking_id", "reason", "created_at")


FAILURES_OF_DAY_SQL = "SELECT id, tracking_id, reason, created_at FROM creation_failures WHERE day = '2023-08-20'"


def docket_register(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all shipments with columns aliased to the names used in carrier paperwork."""
    return read_table(spark, input_dir, "shipments").select(
        "tracking_id",
        col("tracking_id").alias("lr_id"),
        col("merchant_reference_id").alias("docket_id"),
        col("state").alias("docket_status"),
        lit("shipping").alias("store"),
    )


DOCKET_REGISTER_SQL = """
SELECT tracking_id, tracking_id AS lr_id, merchant_reference_id AS docket_id, state AS docket_status,
    'shipping' AS store
FROM shipments
"""


def sorting_hub_scans(
    spark: SparkSession, input_dir: str, *, origin_system: str = "hub"
) -> DataFrame:
    """Return the sorting-hub scans reported by ``origin_system``."""
    events = read_table(spark, input_dir, "tracking_events")
    scans = events.filter(
        (col("status") == SORTING_HUB_SCAN) & (col("origin_system") == origin_system)
    )
    return scans.select("event_id", "sr_id", "location", "event_time")


SORTING_HUB_SCANS_SQL = """
SELECT event_id, sr_id, location, event_time
FROM tracking_events
WHERE status = 'InscannedAtFacility' AND origin_system = 'hub'
"""


def awaiting_pickup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return shipments awaiting pickup that are eligible for return after repeated pickup failures."""
    is_awaiting = col("state").isin(PICKUP_REATTEMPT, OUT_FOR_PICKUP) & col(
        "flags"
    ).isin(*RETURNABLE_FLAGS)
    return read_table(spark, input_dir, "shipments").filter(is_awaiting)


AWAITING_PICKUP_SQL = """
SELECT * FROM shipments WHERE state IN ('pickup_reattempt', 'pickup_out_for_pickup') AND flags IN (0, 16)
"""


def outside_requests(
    spark: SparkSession,
    input_dir: str,
    *,
    excluded: Sequence[str] = (IN_HOUSE_CLIENT,),
    keep_unknown: bool = False
) -> DataFrame:
    """Return requests from clients not in ``excluded``. Null clients are included only with ``keep_unknown``."""
    client = col("client_id")
    allowed = client.isNotNull() & ~client.isin(*excluded)
    return read_table(spark, input_dir, "requests").filter(
        allowed | client.isNull() if keep_unknown else allowed
    )


OUTSIDE_REQUESTS_SQL = "SELECT * FROM requests WHERE client_id NOT IN ('C0')"


def unfinished_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return requests with a non-null status that is not final (case-insensitive)."""
    return read_table(spark, input_dir, "requests").filter(
        ~isin_ignore_case("status", FINAL_STATUSES)
    )


UNFINISHED_REQUESTS_SQL = """
SELECT *
FROM requests
WHERE lower(status) NOT IN ('shipmentdelivered', 'shipmentrvpcompleted', 'shipmentrtocompleted', 'shipmentlost',
    'pickupcancelled', 'pickupcancel')
"""


def requests_booked_between(
    spark: SparkSession,
    input_dir: str,
    *,
    first: datetime,
    last: datetime | None = None
) -> DataFrame:
    """Return requests created between ``first`` and ``last`` inclusive, with no upper bound if ``last`` is None."""
    requests = read_table(spark, input_dir, "requests").filter(
        col("created_at") >= timestamp_literal(first)
    )
    return (
        requests
        if last is None
        else requests.filter(col("created_at") <= timestamp_literal(last))
    )


REQUESTS_BOOKED_BETWEEN_SQL = (
    "SELECT * FROM requests WHERE created_at BETWEEN '2023-08-01' AND '2023-08-21'"
)


def requests_due(
    spark: SparkSession, input_dir: str, *, day: date | None = None
) -> DataFrame:
    """Return requests due for completion on ``day`` (default: today)."""
    return read_table(spark, input_dir, "requests").filter(
        on_day("service_completion_date", day or clock.today())
    )


REQUESTS_DUE_SQL = (
    "SELECT * FROM requests WHERE service_completion_date::DATE = '2023-08-21'"
)


def recent_requests(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None, days: int = 7
) -> DataFrame:
    """Return requests created in the ``days`` full days before the run date."""
    return read_table(spark, input_dir, "requests").filter(
        in_days_before("created_at", run_date or clock.today(), days)
    )


RECENT_REQUESTS_SQL = "SELECT * FROM requests WHERE created_at::DATE BETWEEN '2023-08-14' AND '2023-08-20'"


def active_shipments(
    spark: SparkSession, input_dir: str, *, run_date: date | None = None, days: int = 20
) -> DataFrame:
    """Return shipments updated since midnight ``days`` days before the run date."""
    cutoff_date = (run_date or clock.today()) - timedelta(days=days)
    return read_table(spark, input_dir, "shipments").filter(
        col("updated_at") >= timestamp_literal(cutoff_date)
    )


ACTIVE_SHIPMENTS_SQL = "SELECT * FROM shipments WHERE updated_at >= '2023-08-01'"


def client_messages(spark: SparkSession, input_dir: str, *, prefix: str) -> DataFrame:
    """Return outbound messages for the client whose tracking ids start with ``prefix``."""
    return read_table(spark, input_dir, "outbound_messages").filter(
        col("group_id").startswith(prefix)
    )


CLIENT_MESSAGES_SQL = "SELECT * FROM outbound_messages WHERE group_id LIKE 'AAA%'"


def messages_mentioning(
    spark: SparkSession, input_dir: str, *, words: Sequence[str] = PUSH_STATUSES
) -> DataFrame:
    """Return outbound messages that contain any of ``words``."""
    return read_table(spark, input_dir, "outbound_messages").filter(
        contains_any("message", words)
    )


MESSAGES_MENTIONING_SQL = """
SELECT *
FROM outbound_messages
WHERE regexp_matches(message, 'pickup_done|pickup_cancelled|shipment_dispatched|shipment_delivered')
"""


def lines_without_headers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return operator input lines, dropping the header rows left by concatenating files."""
    return read_table(spark, input_dir, "input_lines").filter(
        ~col("line").rlike(r"\A(tracking_id|sr_id|id)([,\t]|\z)")
    )


LINES_WITHOUT_HEADERS_SQL = """
SELECT * FROM input_lines WHERE split_part(split_part(line, ',', 1), chr(9), 1) NOT IN ('tracking_id', 'sr_id', 'id')
"""


def bookings_with_shipment(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return requests whose booking blob can be parsed and contains a non-empty shipment."""
    bookings = with_booking_fields(read_for_parsing(spark, input_dir, "request_blobs"))
    return bookings.filter("has_shipment").select("sr_id", "shipment_id")


BOOKINGS_WITH_SHIPMENT_SQL = """
SELECT sr_id, try_cast(body AS JSON) ->> '$.shipment.shipmentId' AS shipment_id
FROM request_blobs
WHERE len(json_keys(try_cast(body AS JSON), '$.shipment')) > 0
"""


def client_failures(spark: SparkSession, input_dir: str, *, client: str) -> DataFrame:
    """Return failed booking attempts where the payload's client name matches ``client``."""
    failures = with_client_name(read_for_parsing(spark, input_dir, "creation_failures"))
    return failures.filter(col("client_name") == client).select(
        "id", "tracking_id", "reason", "day"
    )


CLIENT_FAILURES_SQL = """
SELECT id, tracking_id, reason, day
FROM creation_failures
WHERE (try_cast(client_request AS JSON) ->> 'client_name') = 'C1'
"""


def diverted_returns(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all requests, listed or not, whose tracking history has different source and return addresses."""
    histories = with_track_history_fields(
        read_for_parsing(spark, input_dir, "track_histories")
    )
    diverted = histories.filter(
        ~col("source_address_id").eqNullSafe(col("return_address_id"))
    )
    return diverted.select("sr_id", "source_address_id", "return_address_id")


DIVERTED_RETURNS_SQL = """
SELECT sr_id, route ->> '$.source.address.addressId' AS source_address_id,
    route ->> '$.returnLocation.address.addressId' AS return_address_id
FROM (
    SELECT sr_id, try_cast(body AS JSON) -> '$.payload[#-1].serviceRequest.serviceRequestData' AS route
    FROM track_histories
)
WHERE source_address_id IS DISTINCT FROM return_address_id
"""


def shipment_directory(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all shipments sorted by tracking id."""
    return (
        read_table(spark, input_dir, "shipments")
        .select("tracking_id", "id", "state")
        .orderBy("tracking_id", "id")
    )


SHIPMENT_DIRECTORY_SQL = (
    "SELECT tracking_id, id, state FROM shipments ORDER BY tracking_id NULLS FIRST, id"
)
