"""Preset arguments for jobs that depend on the current time or on a client.

The presets match one evening run for the largest client. They make results deterministic, which the tests rely on,
and serve as usage examples. Jobs not listed here require only ``(spark, input_dir)``.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from parcelworks import clock
from parcelworks.plans.analytics import service_levels
from parcelworks.plans.ingest import events, extract
from parcelworks.plans.lookups import handouts, selections
from parcelworks.plans.models import bookings, volumes
from parcelworks.plans.reconcile import downstream
from parcelworks.plans.reconcile import pushes as push_checks
from parcelworks.plans.repairs import delivered, resend, returns, rollback
from parcelworks.plans.reports import (
    billing,
    daily,
    failures,
    pickups,
    promises,
    pushes,
    stuck,
)
from parcelworks.streaming import alerts, shipments

RUN_TIME = datetime(2023, 8, 21, 20)
RUN_DATE = RUN_TIME.date()
YESTERDAY = RUN_DATE - clock.ONE_DAY
MONTH_START = RUN_DATE.replace(day=1)
SETTINGS = daily.DailySettings(
    client="C1",
    tracking_prefix="AAA",
    carriers=(1, 2),
    shipped_since=datetime(2023, 6, 9, 21),
)
# Placeholders for the ids defined by a workflow service.
WORKFLOWS = rollback.WorkflowConfig(
    ids=tuple(f"workflow_{number}" for number in range(1, 10))
)


def stuck_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return stuck.stuck_requests(spark, input_dir, run_date=RUN_DATE)


def stuck_requests_backfill(spark: SparkSession, input_dir: str) -> DataFrame:
    return stuck.stuck_requests_backfill(
        spark,
        input_dir,
        first=clock.previous_months_range(RUN_DATE, 2)[0],
        last=RUN_DATE,
    )


def billing_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return billing.billing_report(
        spark,
        input_dir,
        cohort=billing.Cohort(*clock.previous_half_month_range(RUN_DATE)),
    )


def delivery_report(spark: SparkSession, input_dir: str) -> DataFrame:
    return billing.delivery_report(
        spark,
        input_dir,
        cohort=billing.Cohort(*clock.previous_months_range(RUN_DATE, 2)),
    )


def promise_at_risk(spark: SparkSession, input_dir: str) -> DataFrame:
    return promises.promise_at_risk(
        spark, input_dir, client=SETTINGS.client, run_date=RUN_DATE
    )


def unrecovered_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    return failures.unrecovered_failures(
        spark, input_dir, client=SETTINGS.client, day=YESTERDAY, raise_if_empty=False
    )


def failure_details(spark: SparkSession, input_dir: str) -> DataFrame:
    return failures.failure_details(spark, input_dir, day=YESTERDAY)


def exhausted_pickups(spark: SparkSession, input_dir: str) -> DataFrame:
    return pickups.exhausted_pickups(spark, input_dir, run_date=RUN_DATE)


def exhausted_pickup_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    return pickups.exhausted_pickup_summary(spark, input_dir, run_date=RUN_DATE)


def status_push_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    return pushes.status_push_audit(
        spark, input_dir, prefix=SETTINGS.tracking_prefix, day=RUN_DATE
    )


def daily_report_run(spark: SparkSession, input_dir: str) -> DataFrame:
    return daily.daily_report_run(
        spark, input_dir, settings=SETTINGS, run_time=RUN_TIME, raise_if_failed=False
    )


def missing_downstream(spark: SparkSession, input_dir: str) -> DataFrame:
    return downstream.missing_downstream(
        spark, input_dir, carriers=SETTINGS.carriers, since=SETTINGS.shipped_since
    )


def push_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    return push_checks.push_gaps(spark, input_dir, run_time=RUN_TIME)


def return_commands(spark: SparkSession, input_dir: str) -> DataFrame:
    return returns.return_commands(spark, input_dir, run_date=RUN_DATE)


def status_rollback_commands(spark: SparkSession, input_dir: str) -> DataFrame:
    return rollback.status_rollback_commands(spark, input_dir, workflows=WORKFLOWS)


def status_backfill_commands(spark: SparkSession, input_dir: str) -> DataFrame:
    return resend.status_backfill_commands(spark, input_dir, run_time=RUN_TIME)


def dispatch_replay_commands(spark: SparkSession, input_dir: str) -> DataFrame:
    return resend.dispatch_replay_commands(spark, input_dir, run_time=RUN_TIME)


def mark_delivered_commands(spark: SparkSession, input_dir: str) -> DataFrame:
    return delivered.mark_delivered_commands(
        spark, input_dir, responsible="OPS", run_time=RUN_TIME
    )


def source_extract(spark: SparkSession, input_dir: str) -> DataFrame:
    return extract.source_extract(
        spark, input_dir, first_start=MONTH_START, until=RUN_DATE
    )


def table_snapshot(spark: SparkSession, input_dir: str) -> DataFrame:
    return extract.table_snapshot(spark, input_dir, table="outbound_messages")


def milestone_upsert(spark: SparkSession, input_dir: str) -> DataFrame:
    return events.milestone_upsert(spark, input_dir, run_date=RUN_DATE)


def promise_adherence(spark: SparkSession, input_dir: str) -> DataFrame:
    return service_levels.promise_adherence(spark, input_dir, run_date=RUN_DATE)


def open_request_aging(spark: SparkSession, input_dir: str) -> DataFrame:
    return service_levels.open_request_aging(spark, input_dir, run_time=RUN_TIME)


def late_delivery_model(spark: SparkSession, input_dir: str) -> DataFrame:
    return bookings.late_delivery_model(spark, input_dir, split=MONTH_START)


def transit_time_model(spark: SparkSession, input_dir: str) -> DataFrame:
    return bookings.transit_time_model(spark, input_dir, split=MONTH_START)


def return_risk_model(spark: SparkSession, input_dir: str) -> DataFrame:
    return bookings.return_risk_model(spark, input_dir, split=MONTH_START)


def hub_volume_forecast(spark: SparkSession, input_dir: str) -> DataFrame:
    return volumes.hub_volume_forecast(spark, input_dir, last_day=YESTERDAY)


def stream_stuck_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    return alerts.stream_stuck_alerts(spark, input_dir, run_time=RUN_TIME)


def stream_promise_watch(spark: SparkSession, input_dir: str) -> DataFrame:
    return alerts.stream_promise_watch(spark, input_dir, run_date=RUN_DATE)


def stream_missing_downstream(spark: SparkSession, input_dir: str) -> DataFrame:
    return shipments.stream_missing_downstream(spark, input_dir, run_time=RUN_TIME)


def failures_of_day(spark: SparkSession, input_dir: str) -> DataFrame:
    return selections.failures_of_day(spark, input_dir, day=YESTERDAY)


def requests_booked_between(spark: SparkSession, input_dir: str) -> DataFrame:
    return selections.requests_booked_between(
        spark, input_dir, first=MONTH_START, last=RUN_DATE
    )


def requests_due(spark: SparkSession, input_dir: str) -> DataFrame:
    return selections.requests_due(spark, input_dir, day=RUN_DATE)


def recent_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return selections.recent_requests(spark, input_dir, run_date=RUN_DATE)


def active_shipments(spark: SparkSession, input_dir: str) -> DataFrame:
    return selections.active_shipments(spark, input_dir, run_date=RUN_DATE)


def client_messages(spark: SparkSession, input_dir: str) -> DataFrame:
    return selections.client_messages(spark, input_dir, prefix=SETTINGS.tracking_prefix)


def client_failures(spark: SparkSession, input_dir: str) -> DataFrame:
    return selections.client_failures(spark, input_dir, client=SETTINGS.client)


def status_census(spark: SparkSession, input_dir: str) -> DataFrame:
    return handouts.status_census(spark, input_dir, run_date=RUN_DATE)


def queue_safe_deliveries(spark: SparkSession, input_dir: str) -> DataFrame:
    return handouts.queue_safe_deliveries(
        spark, input_dir, responsible="OPS", run_time=RUN_TIME
    )
