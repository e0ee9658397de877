"""Run all daily reports from one entry point, with a manifest that allows an interrupted run to resume."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelworks import clock, storage
from parcelworks.errors import JobError
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.plans.reconcile.downstream import missing_downstream
from parcelworks.plans.reports.failures import unrecovered_failures
from parcelworks.plans.reports.pickups import (
    DEFAULT_PICKUP_POLICY,
    PickupPolicy,
    exhausted_pickups,
)
from parcelworks.plans.reports.promises import MONITORED_REQUEST_TYPES, promise_at_risk
from parcelworks.plans.reports.pushes import status_push_audit
from parcelworks.plans.reports.stuck import stuck_requests
from parcelworks.sinks.snapshots import get_current_version, publish_details
from parcelworks.sinks.tables import write_table
from parcelworks.sources.schemas import LONG, STRING, build_struct
from parcelworks.sources.tables import validate_tables, create_local_dataframe
from parcelworks.vocabulary import PUSH_STATUSES

log = logging.getLogger(__name__)

INPUT_TABLES = (
    "requests",
    "request_blobs",
    "tracking_events",
    "shipments",
    "status_history",
    "route_events",
    "creation_failures",
    "tracking_index",
    "outbound_messages",
)
MANIFEST_SCHEMA = build_struct(
    report=STRING, row_count=LONG, outcome=STRING, run_stamp=STRING, day_label=STRING
)
NON_EMPTY_REPORTS = {"unrecovered_failures"}
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


@dataclass(frozen=True)
class DailySettings:
    """Filters and thresholds for the daily reports."""

    client: str
    tracking_prefix: str
    carriers: Sequence[int]
    shipped_since: datetime
    stuck_days: int = 7
    promised_types: Sequence[str] = MONITORED_REQUEST_TYPES
    pickup_policy: PickupPolicy = DEFAULT_PICKUP_POLICY
    push_words: Sequence[str] = PUSH_STATUSES

    def reports(self, day: date) -> list[partial]:
        """Return the report jobs configured for the given run date."""
        return [
            partial(stuck_requests, run_date=day, days=self.stuck_days),
            partial(
                promise_at_risk,
                run_date=day,
                client=self.client,
                request_types=self.promised_types,
            ),
            partial(
                unrecovered_failures,
                day=day - clock.ONE_DAY,
                client=self.client,
                raise_if_empty=False,
            ),
            partial(exhausted_pickups, run_date=day, policy=self.pickup_policy),
            partial(
                missing_downstream,
                run_date=day,
                carriers=self.carriers,
                since=self.shipped_since,
            ),
            partial(
                status_push_audit,
                day=day,
                prefix=self.tracking_prefix,
                words=self.push_words,
            ),
        ]


def _run_report_if_needed(
    spark: SparkSession, manifest_dir: str, job: partial, run_time: datetime
) -> dict:
    """Run a report unless its last run succeeded with the same settings, and return its manifest entry."""
    name = job.func.__name__
    settings = repr(sorted(job.keywords.items()))
    runs_dir = f"{manifest_dir}/runs/{name}"
    if last_run := get_current_version(spark, runs_dir):
        last_run_details = storage.read_completion_details(spark, last_run)
        if (
            last_run_details["settings"] == settings
            and last_run_details["entry"]["outcome"] != "failed"
        ):
            return last_run_details["entry"]
    entry = {
        "report": name,
        "row_count": None,
        "outcome": "failed",
        "run_stamp": f"{run_time:%Y-%m-%d_%H-%M-%S}",
        "day_label": f"{MONTHS[run_time.month - 1]}-{run_time:%d}",
    }
    # Mark the report as failed until this run completes, since it may overwrite an earlier run's files.
    publish_details(spark, runs_dir, settings=settings, entry=entry)
    try:
        entry["row_count"] = job().count()
    except Exception:
        log.exception("report %s failed", name)
        return entry
    if entry["row_count"] or name not in NON_EMPTY_REPORTS:
        entry["outcome"] = "written" if entry["row_count"] else "empty"
        publish_details(spark, runs_dir, settings=settings, entry=entry)
    return entry


def daily_report_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: DailySettings,
    run_time: datetime | None = None,
    raise_if_failed: bool = True,
) -> DataFrame:
    """Run the six daily reports concurrently and write the manifest as per-report completion markers and a table.

    A restart on the same run date skips reports that succeeded with the same settings and runs the rest. A failed
    report does not stop the others; ``JobError`` is raised once all have finished. Set ``raise_if_failed=False`` to
    return the manifest instead.
    """
    run_time = clock.to_naive_utc(run_time or clock.now())
    validate_tables(spark, input_dir, INPUT_TABLES)
    output_dir = output_dir or storage.allocate_scratch_folder(
        spark, "daily_report_run"
    )
    manifest_dir = f"{storage.resolve_job_folder(spark, output_dir, 'manifest')}/day={run_time.date()}"

    def run_report(report: partial) -> dict:
        return _run_report_if_needed(
            spark, manifest_dir, partial(report, spark, input_dir, output_dir), run_time
        )

    entries = run_concurrently(
        spark,
        *(partial(run_report, report) for report in settings.reports(run_time.date())),
    )
    failed_reports = [
        entry["report"] for entry in entries if entry["outcome"] == "failed"
    ]
    summary = write_table(
        create_local_dataframe(spark, entries, MANIFEST_SCHEMA), f"{manifest_dir}/table"
    )
    if failed_reports and raise_if_failed:
        raise JobError(f"failed reports: {', '.join(failed_reports)}")
    return summary
