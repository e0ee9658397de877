"""Aggregation and deduplication queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from parcelworks.operators.picks import (
    deduplicate_ignore_case,
    first_per_key,
    latest_per_key,
)
from parcelworks.plans.events import pivot_milestones
from parcelworks.plans.reports.pickups import (
    DEFAULT_PICKUP_POLICY,
    PickupPolicy,
    count_pickup_attempts,
)
from parcelworks.sources.schemas import INGESTION_ORDER_COLUMNS
from parcelworks.sources.tables import read_table, read_tables


def requests_per_client(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count requests per client."""
    return (
        read_table(spark, input_dir, "requests")
        .groupBy("client_id")
        .agg(count("*").alias("request_count"))
    )


REQUESTS_PER_CLIENT_SQL = (
    "SELECT client_id, count(*) AS request_count FROM requests GROUP BY client_id"
)


def often_attempted_pickups(
    spark: SparkSession, input_dir: str, *, attempts: int = 5
) -> DataFrame:
    """Return shipments with at least ``attempts`` pickup attempts, regardless of merchant or state."""
    return count_pickup_attempts(read_table(spark, input_dir, "status_history")).filter(
        col("attempts") >= attempts
    )


OFTEN_ATTEMPTED_PICKUPS_SQL = """
SELECT shipment_id, count(*) AS attempts
FROM status_history
WHERE new_status = 'pickup_reattempt'
GROUP BY shipment_id
HAVING count(*) >= 5
"""


def attempts_left(
    spark: SparkSession, input_dir: str, *, policy: PickupPolicy = DEFAULT_PICKUP_POLICY
) -> DataFrame:
    """Compute the attempts remaining under the merchant's limit for each shipment with a failed pickup."""
    shipments, history = read_tables(spark, input_dir, "shipments", "status_history")
    shipment_attempts = (
        policy.classify(shipments)
        .withColumnRenamed("id", "shipment_id")
        .join(count_pickup_attempts(history), "shipment_id")
    )
    remaining = greatest(col("attempt_limit") - col("attempts"), lit(0))
    return shipment_attempts.select(
        "shipment_id", "policy_class", remaining.alias("attempts_left")
    )


ATTEMPTS_LEFT_SQL = """
SELECT shipment_id,
    CASE WHEN merchant_code IN ('M2', 'M3') THEN 'lenient' WHEN merchant_code = 'M1' THEN 'detailed' ELSE 'default' END
        AS policy_class,
    greatest(if(policy_class = 'lenient', 10, 5) - count(*), 0) AS attempts_left
FROM status_history JOIN shipments ON id = shipment_id
WHERE new_status = 'pickup_reattempt' AND merchant_code NOT IN ('M0', 'M4', 'M5', 'M6')
GROUP BY shipment_id, merchant_code
"""


def last_pushes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the timestamp of the latest outbound message for each tracking id."""
    messages = read_table(spark, input_dir, "outbound_messages")
    return messages.groupBy(col("group_id").alias("tracking_id")).agg(
        F.max("created_at").alias("last_sent_at")
    )


LAST_PUSHES_SQL = """
SELECT group_id AS tracking_id, max(created_at) AS last_sent_at FROM outbound_messages GROUP BY group_id
"""


def first_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the first failed attempt and its reason for each tracking id."""
    failures = read_table(spark, input_dir, "creation_failures").select(
        "tracking_id", "id", "reason"
    )
    return first_per_key(failures, ["tracking_id"], ["id"])


FIRST_FAILURES_SQL = "SELECT DISTINCT ON (tracking_id) tracking_id, id, reason FROM creation_failures ORDER BY id"


def last_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the latest failed attempt for each tracking id, with all columns so that it can be rebooked."""
    return latest_per_key(
        read_table(spark, input_dir, "creation_failures"), ["tracking_id"], ["id"]
    )


LAST_FAILURES_SQL = """
SELECT * FROM creation_failures WHERE id IN (SELECT max(id) FROM creation_failures GROUP BY tracking_id)
"""


def distinct_trips(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return route events with exact duplicates removed."""
    return read_table(spark, input_dir, "route_events").distinct()


DISTINCT_TRIPS_SQL = "SELECT DISTINCT * FROM route_events"


def distinct_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the distinct (tracking id, state) pairs, ignoring case."""
    return deduplicate_ignore_case(
        read_table(spark, input_dir, "shipments").select("tracking_id", "state")
    )


DISTINCT_STATES_SQL = """
SELECT DISTINCT ON (lower(tracking_id), lower(state)) tracking_id, state FROM shipments ORDER BY tracking_id, state
"""


def failure_log_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize the failure log in one row: its row count, its latest day and whether it is empty."""
    return read_table(spark, input_dir, "creation_failures").agg(
        count("*").alias("row_count"),
        F.max("day").alias("last_day"),
        (count("*") == 0).alias("is_empty"),
    )


FAILURE_LOG_SUMMARY_SQL = """
SELECT count(*) AS row_count, max(day) AS last_day, count(*) = 0 AS is_empty FROM creation_failures
"""


def request_milestones(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pivot tracking events into the earliest timestamp of each milestone per request."""
    return pivot_milestones(read_table(spark, input_dir, "tracking_events"))


REQUEST_MILESTONES_SQL = """
PIVOT (SELECT sr_id, status, event_time FROM tracking_events)
ON status IN ('PickupReceived' AS pickup_at, 'InscannedAtFacility' AS hub_at, 'InscannedAtDH' AS delivery_hub_at,
    'ShipmentRtoConfirmed' AS rto_at, 'ShipmentDelivered' AS delivered_at)
USING min(event_time)
"""


def latest_events(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the most recently ingested event for each request."""
    return latest_per_key(
        read_table(spark, input_dir, "tracking_events"),
        ["sr_id"],
        INGESTION_ORDER_COLUMNS,
    )


LATEST_EVENTS_SQL = "SELECT DISTINCT ON (sr_id) * FROM tracking_events ORDER BY created_at DESC, event_id DESC"


def first_states(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the earliest status history record for each shipment."""
    return first_per_key(
        read_table(spark, input_dir, "status_history"),
        ["shipment_id"],
        ["created_at", "history_id"],
    )


FIRST_STATES_SQL = "SELECT DISTINCT ON (shipment_id) * FROM status_history ORDER BY created_at, history_id"
