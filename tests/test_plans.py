"""Tests for the scans and shuffles in the jobs' physical plans."""

import json
import re

import pytest

from parcelworks import clock, presets
from parcelworks.plans.analytics.statuses import last_two_statuses, previous_status
from parcelworks.plans.ingest.extract import filter_changed_between
from parcelworks.plans.lookups import matches
from parcelworks.plans.reconcile.addresses import address_mismatches
from parcelworks.plans.reconcile.billing import billing_audit
from parcelworks.plans.reconcile.statuses import history_event_diff
from parcelworks.plans.repairs import rollback
from parcelworks.plans.reports import billing, failures, promises, pushes, stuck
from parcelworks.presets import MONTH_START, RUN_DATE, YESTERDAY
from parcelworks.sources.tables import read_table, read_tables
from tests.support import (
    at,
    get_executed_plan,
    make_input_lines,
    collect_sorted_rows,
    measure_shuffle_rows,
    spark_settings,
)


@pytest.fixture(autouse=True)
def full_plan_text(spark):
    with spark_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield


def find_table_scans(plan: str, table: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


def extract_pushed_filters(scan: str) -> str:
    return re.search(r"PushedFilters: (.*), ReadSchema", scan)[1]


def test_stuck_count_prunes_columns_and_pushes_down_filters(spark, dirty_dir):
    plan = get_executed_plan(
        stuck.count_stuck_requests(
            read_table(spark, dirty_dir, "requests"), RUN_DATE, "SentToShipping", 7
        )
    )
    (scan,) = find_table_scans(plan, "requests")
    assert (
        "ReadSchema: struct<client_id:string,status:string,created_at:timestamp_ntz>"
        in scan
    )
    assert all(
        predicate in extract_pushed_filters(scan)
        for predicate in (
            "EqualTo(status",
            "GreaterThanOrEqual(created_at",
            "LessThan(created_at",
        )
    )


def test_extract_pushes_down_time_range_filter(spark, dirty_dir):
    plan = get_executed_plan(
        filter_changed_between(
            read_table(spark, dirty_dir, "shipments"), MONTH_START, RUN_DATE
        )
    )
    (scan,) = find_table_scans(plan, "shipments")
    assert "LessThan(updated_at" in extract_pushed_filters(
        scan
    ) and "LessThan(created_at" in extract_pushed_filters(scan)


def test_billing_and_promise_reports_scan_events_once_without_python_udfs(
    spark, dirty_dir
):
    requests_df, blobs_df, events_df, documents_df, shipments_df = read_tables(
        spark, dirty_dir, *billing.INPUT_TABLES, "shipments"
    )
    for report_df in (
        billing.build_billing_report(
            requests_df,
            blobs_df,
            events_df,
            documents_df,
            billing.Cohort(*clock.previous_half_month_range(RUN_DATE)),
        ),
        promises.build_at_risk_report(
            requests_df,
            blobs_df,
            events_df,
            shipments_df,
            run_date=RUN_DATE,
            client="C1",
        ),
    ):
        plan = get_executed_plan(report_df)
        assert (
            len(find_table_scans(plan, "tracking_events"))
            == plan.count("parseJson")
            == 1
        )
        assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.fixture
def one_wanted_request(store) -> str:
    """Write 3,000-row tables where the jobs only need requests 0 (large) and 1 (due), both in the input ID list."""
    ids = range(3000)
    body_template = '{"shipment":{"shipmentId":"R%d"},"attributes":[%s]}'
    attribute_template = '{"name":"vendor_tracking_id","type":"string","value":"T%d"}'
    common_fields = dict(
        client_id="C1",
        status="PickupReceived",
        created_at=at("08-02"),
        service_completion_date=at("08-21"),
    )
    return store(
        requests=[
            dict(sr_id=0, sr_type="NONFA_FORWARD_LARGE", **common_fields),
            dict(sr_id=1, sr_type="FA_FORWARD", **common_fields),
        ],
        request_blobs=[
            dict(sr_id=n, body=body_template % (n, attribute_template % n)) for n in ids
        ],
        tracking_events=[
            dict(event_id=n, sr_id=n, status="InscannedAtDH") for n in ids
        ],
        shipments=[dict(id=n, merchant_reference_id=f"R{n}") for n in ids],
        tracking_index=[dict(tracking_id=f"T{n}", sr_id=n) for n in ids],
        track_documents=[dict(tracking_id=f"T{n}", body="{}") for n in ids],
        track_histories=[dict(sr_id=n, body="") for n in ids],
        input_lines=make_input_lines("ids", "T0", "T1"),
    )


@pytest.mark.parametrize(
    "job",
    [
        presets.billing_report,
        presets.delivery_report,
        presets.promise_at_risk,
        address_mismatches,
        rollback.status_rollback,
        presets.status_rollback_commands,
        matches.listed_requests,
        matches.listed_track_statuses,
        billing_audit,
    ],
)
def test_shuffle_size_scales_with_cohort_not_table_size(spark, one_wanted_request, job):
    results = []
    shuffle_row_count = measure_shuffle_rows(
        spark,
        lambda: results.extend(collect_sorted_rows(job(spark, one_wanted_request))),
    )
    assert shuffle_row_count < 100 and results == collect_sorted_rows(
        job(spark, one_wanted_request)
    )


def test_delivery_report_scans_large_event_tables_once(spark, dirty_dir):
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        delivery_times_df = billing.get_delivery_times(
            read_table(spark, dirty_dir, "tracking_events")
        )
        assert not find_table_scans(
            get_executed_plan(delivery_times_df), "tracking_events"
        )


def test_daily_reports_prune_to_one_day_partition(spark, dirty_dir, tmp_path):
    table_names = ("creation_failures", "outbound_messages")
    for name in table_names:
        recent_df = read_table(spark, dirty_dir, name).filter("day >= '2023-08-19'")
        recent_df.write.partitionBy("day").parquet(f"{tmp_path}/{name}.parquet")
    failures_df, messages_df = read_tables(spark, str(tmp_path), *table_names)
    reports = (
        failures.build_unrecovered_report(
            failures_df, read_table(spark, dirty_dir, "tracking_index"), "C1", YESTERDAY
        ),
        pushes.build_push_audit_report(messages_df, YESTERDAY, "AAA", ["pickup_done"]),
    )
    for name, report_df in zip(table_names, reports):
        (scan,) = find_table_scans(get_executed_plan(report_df), name)
        assert re.search(r"PartitionFilters: \[[^]]*= 2023-08-20", scan)


def test_last_two_statuses_applies_group_limit_before_shuffle(spark, dirty_dir):
    plan = get_executed_plan(
        last_two_statuses(read_table(spark, dirty_dir, "tracking_events"))
    )
    assert re.search(r"WindowGroupLimit .* 2, Partial", plan)


def test_history_diff_shuffles_events_once_and_histories_unexploded(spark, store):
    steps = [{"status": f"S{n}"} for n in range(20)]
    body = json.dumps({"payload": [{"serviceRequestsTrackData": steps}]})
    events = [dict(sr_id=n, **step) for n in range(100) for step in steps]
    input_dir = store(
        tracking_events=events,
        track_histories=[dict(sr_id=n, body=body) for n in range(100)],
    )
    assert measure_shuffle_rows(
        spark, lambda: history_event_diff(spark, input_dir).collect()
    ) < 1.25 * len(events)


def test_previous_status_shuffles_each_event_once(spark, store):
    events = [
        dict(event_id=n, sr_id=n % 100, status="A", created_at=at("08-01"))
        for n in range(2000)
    ]
    input_dir = store(tracking_events=events)
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert measure_shuffle_rows(
            spark, lambda: previous_status(spark, input_dir).collect()
        ) < 1.25 * len(events)
