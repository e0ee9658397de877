"""Read-only lookups that preview a repair's changes or report its outcomes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from parcelworks.crosscheck import load_reference_sql
from parcelworks.plans.analytics.statuses import last_two_statuses
from parcelworks.plans.repairs.outcomes import classify_outcomes
from parcelworks.plans.repairs.rollback import apply_status_changes, split_events
from parcelworks.sources.tables import read_table, read_tables
from parcelworks.sources.worklists import parse_replies, read_listed_ids
from parcelworks.vocabulary import SENT_TO_ASSETS

_STUCK_SQL = """(
    SELECT sr_id, statuses[-2] AS previous_status
    FROM (
        SELECT sr_id, list(status ORDER BY created_at, event_id) AS statuses
        FROM (SELECT DISTINCT * FROM tracking_events)
        GROUP BY sr_id
    )
    WHERE statuses[-1] = 'SentToAssets' AND previous_status IS NOT NULL
)"""


def _find_stuck_requests(events: DataFrame, status: str) -> DataFrame:
    return (
        last_two_statuses(events)
        .filter(col("current_status") == status)
        .dropna(subset="previous_status")
    )


def requests_after_full_rollback(
    spark: SparkSession, input_dir: str, *, status: str = SENT_TO_ASSETS
) -> DataFrame:
    """Preview the requests table after rolling back every request whose latest event has ``status``."""
    requests, events = read_tables(spark, input_dir, "requests", "tracking_events")
    return apply_status_changes(requests, _find_stuck_requests(events, status))


REQUESTS_AFTER_FULL_ROLLBACK_SQL = f"""
SELECT r.* REPLACE (coalesce(previous_status, status) AS status) FROM requests r LEFT JOIN {_STUCK_SQL} USING (sr_id)
"""


def events_after_full_rollback(
    spark: SparkSession, input_dir: str, *, status: str = SENT_TO_ASSETS
) -> DataFrame:
    """Preview the events remaining after rolling back every request whose latest event has ``status``."""
    events = read_table(spark, input_dir, "tracking_events")
    retained_events, _ = split_events(
        events, _find_stuck_requests(events, status), status
    )
    return retained_events


EVENTS_AFTER_FULL_ROLLBACK_SQL = f"""
SELECT *
FROM tracking_events
WHERE status IS DISTINCT FROM 'SentToAssets' OR sr_id NOT IN (SELECT sr_id FROM {_STUCK_SQL})
"""


def repair_progress(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count worklist ids by their current repair outcome."""
    index, lines = read_tables(spark, input_dir, "tracking_index", "input_lines")
    outcomes = classify_outcomes(
        read_listed_ids(spark, input_dir), index, parse_replies(lines)
    )
    return outcomes.groupBy("outcome").agg(count("*").alias("id_count"))


REPAIR_PROGRESS_SQL = f"""
SELECT outcome, count(*) AS id_count FROM ({load_reference_sql("repair_outcome_ledger")}) GROUP BY outcome
"""
