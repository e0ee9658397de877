"""Tests for report edge cases and output files."""

import json
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from parcelworks import clock
from parcelworks.errors import EmptyReportError, InputError
from parcelworks.plans.reconcile.downstream import missing_downstream
from parcelworks.plans.reports import (
    billing,
    daily,
    export,
    failures,
    pickups,
    promises,
    pushes,
    stuck,
)
from parcelworks.presets import RUN_DATE, RUN_TIME, SETTINGS, YESTERDAY
from tests.support import (
    at,
    collect_as_dict,
    read_csv_files,
    collect_sorted_rows,
    read_parquet_rows,
)

AUGUST_COHORT = billing.Cohort(date(2023, 8, 1), date(2023, 8, 15))
PUSH_MESSAGE_ROW = dict(
    group_id="BBB1",
    message='{"status":"pickup_done"}',
    created_at=at("08-21"),
    day=RUN_DATE,
)


def make_booking_blob(sr_id: int, tracking_id: str) -> dict:
    attribute = {"name": "vendor_tracking_id", "type": "string", "value": tracking_id}
    return dict(
        sr_id=sr_id, body=json.dumps({"attributes": [attribute]}, separators=(",", ":"))
    )


def failure(
    failure_id: int,
    tracking_id: str,
    client: str,
    nested_ids: list[str],
    day: date = YESTERDAY,
    **extra_fields,
) -> dict:
    details = [{"shipment": {"tracking_id": nested_id}} for nested_id in nested_ids]
    request = json.dumps(
        {
            "client_name": client,
            "services": [{"service_code": "S", "service_details": details}],
        }
    )
    return dict(
        id=failure_id,
        tracking_id=tracking_id,
        client_request=request,
        day=day,
        **extra_fields,
    )


def test_stuck_report_covers_seven_full_days_and_includes_date_range(spark, store, out):
    timestamps = [
        "08-13 23:59:59.999999",
        "08-14 00:00",
        "08-20 23:59:59.999999",
        "08-21 00:00",
    ]
    data_dir = store(
        requests=[
            dict(client_id="C1", status="SentToShipping", created_at=at(ts))
            for ts in timestamps
        ]
    )
    assert collect_sorted_rows(
        stuck.stuck_requests(spark, data_dir, str(out), run_date=RUN_DATE)
    ) == [("C1", 2)]
    assert read_csv_files(out / "stuck_requests/csv/day=2023-08-21")[0][1:] == [
        ["2", "C1", "2023-08-14", "2023-08-20"]
    ]


def test_backfill_rerun_overwrites_only_its_date_range(spark, store, out):
    data_dir = store(
        requests=[dict(sr_id=1, client_id="C1", created_at=at("08-01 12:00"))],
        tracking_events=[
            dict(
                sr_id=1,
                event_id=1,
                status="SentToShipping",
                created_at=at("08-02 00:00"),
            )
        ],
    )
    stuck.stuck_requests_backfill(
        spark, data_dir, str(out), first=date(2023, 8, 1), last=date(2023, 8, 20)
    )
    stuck.stuck_requests_backfill(
        spark, store(), str(out), first=date(2023, 8, 4), last=date(2023, 8, 6)
    )
    run_dates = sorted(
        row["run_date"] for row in read_parquet_rows(out / "stuck_requests_backfill")
    )
    assert run_dates == ["2023-08-03", "2023-08-07", "2023-08-08"]


@pytest.fixture
def large_shipments(store) -> str:
    """Request 1 has two deliveries, 2 has no events, 3 has no milestone or document; 4 and 5 reuse the tracking IDs of 1 and 3."""
    items = [
        {"item": {"payment": {"totalAmount": {"value": value}}}} for value in (10, 20)
    ]
    shipment = {"payment": {"totalAmount": {"value": 30}}, "shipmentItems": items}
    request = {
        "serviceRequestType": "NONFA_FORWARD_LARGE",
        "serviceRequestData": {"shipment": shipment},
    }
    events = [
        (1, "ShipmentDelivered", "08-05"),
        (1, "ShipmentDelivered", "08-04"),
        *((sr_id, "Other", "08-03") for sr_id in (3, 4, 5)),
    ]
    return store(
        requests=[
            dict(
                sr_id=sr_id,
                client_id="C2",
                sr_type="NONFA_RVP_LARGE",
                created_at=at("08-02"),
            )
            for sr_id in range(1, 6)
        ],
        request_blobs=[
            make_booking_blob(sr_id, tracking_id)
            for sr_id, tracking_id in enumerate(["A", "B", "C", "A", "c"], 1)
        ],
        tracking_events=[
            dict(sr_id=sr_id, status=status, event_time=at(ts))
            for sr_id, status, ts in events
        ],
        track_documents=[
            dict(
                tracking_id="A",
                body=json.dumps({"payload": {"serviceRequest": request}}),
            )
        ],
    )


def test_billing_uses_earliest_timestamp_and_first_item(spark, large_shipments, out):
    report_df = billing.billing_report(
        spark, large_shipments, str(out), cohort=AUGUST_COHORT
    )
    assert collect_sorted_rows(
        report_df, "tracking_id", "delivered_date", "shipment_type", "shipment_value"
    ) == [
        ("A", at("08-04"), "FORWARD", Decimal(10)),
        ("C", None, "REVERSE", None),
        ("c", None, "REVERSE", None),
    ]
    ((header, *records),) = read_csv_files(
        out / "billing_report/csv/period=2023-08-01_2023-08-15"
    )
    assert (len(header), header[0], header[8]) == (28, "Tracking ID", "Delivered_Date")
    assert [(record[0], record[8]) for record in records] == [
        ("A", "2023-08-04 00:00:00"),
        ("C", ""),
        ("c", ""),
    ]


def test_delivery_keeps_all_timestamps_and_deduplicates_ignoring_case(
    spark, large_shipments, out
):
    report_df = billing.delivery_report(
        spark, large_shipments, str(out), cohort=AUGUST_COHORT
    )
    assert collect_sorted_rows(
        report_df, "tracking_id", "delivered_time", "shipment_value"
    ) == [
        ("A", at("08-04"), Decimal(30)),
        ("A", at("08-05"), Decimal(30)),
        ("A", None, Decimal(30)),
        ("C", None, None),
    ]
    assert (
        len(
            read_csv_files(out / "delivery_report/csv/period=2023-08-01_2023-08-15")[0][
                0
            ]
        )
        == 11
    )


def test_promise_at_risk_uses_latest_scan_and_first_shipment(spark, store, out):
    common_fields = dict(
        client_id="C1", sr_type="FA_FORWARD", service_completion_date=at("08-21 21:00")
    )
    statuses = {
        1: "PickupReceived",
        2: "PickupReceived",
        3: "shipmentdelivered",
        4: None,
        5: "PickupReceived",
    }
    scans = [(1, 1, "DH001"), (1, 2, None), (2, 3, None), (2, 4, "DH001")]
    shipments = [(2, "R1", "not_received"), (1, "R1", None), (3, "R5", "not_received")]
    data_dir = store(
        requests=[
            dict(sr_id=sr_id, status=status, **common_fields)
            for sr_id, status in statuses.items()
        ],
        request_blobs=[
            dict(
                sr_id=sr_id, body=json.dumps({"shipment": {"shipmentId": f"R{sr_id}"}})
            )
            for sr_id in statuses
        ],
        tracking_events=[
            dict(
                sr_id=sr_id,
                event_id=event_id,
                location=hub,
                status="InscannedAtDH",
                created_at=at("08-20"),
            )
            for sr_id, event_id, hub in scans
        ],
        shipments=[
            dict(id=n, tracking_id=f"T{n}", merchant_reference_id=order_id, state=state)
            for n, order_id, state in shipments
        ],
    )
    report_df = promises.promise_at_risk(
        spark, data_dir, str(out), client="C1", run_date=RUN_DATE
    )
    assert collect_sorted_rows(
        report_df, "sr_id", "tracking_id", "facility", "repromised"
    ) == [(1, "T1", "NA", "NO_PROMISE_CHANGE")]
    promises.promise_at_risk(spark, store(), str(out), client="C1", run_date=RUN_DATE)
    assert read_csv_files(out / "promise_at_risk/csv/day=2023-08-21/client=C1") == [
        [list(promises.AT_RISK_HEADER.values())]
    ]


def test_promise_at_risk_keeps_request_with_large_blob(spark, store):
    request_fields = dict(
        client_id="C1",
        sr_type="FA_FORWARD",
        status="PickupReceived",
        service_completion_date=at("08-21"),
    )
    blob = json.dumps({"notes": "x" * 25_000_000, "shipment": {"shipmentId": "R1"}})
    data_dir = store(
        requests=[dict(sr_id=1, **request_fields)],
        request_blobs=[dict(sr_id=1, body=blob)],
    )
    assert collect_sorted_rows(
        promises.promise_at_risk(spark, data_dir, client="C1", run_date=RUN_DATE),
        "shipment_id",
    ) == [("R1",)]


def test_unrecovered_failures_default_to_yesterday_and_use_latest_attempt(
    spark, store, out, monkeypatch
):
    monkeypatch.setattr(clock, "now", lambda: RUN_TIME)
    reason = 'no "slot",\nretry'
    attempts = [
        failure(1, "kept", "C1", ["kept", "kept", "other"], reason=reason),
        failure(2, "kept", "C2", ["kept"], day=RUN_DATE),
        failure(3, "moved", "C1", ["moved"]),
        failure(4, "moved", "C2", ["moved"]),
        failure(5, "created", "C1", ["created"]),
    ]
    data_dir = store(
        creation_failures=attempts,
        tracking_index=[dict(tracking_id="created", sr_id=1)],
    )
    failures.unrecovered_failures(spark, data_dir, str(out), client="C1")
    ((_, *records),) = read_csv_files(
        out / "unrecovered_failures/csv/day=2023-08-20/client=C1"
    )
    assert [record[:3] for record in records] == [
        ["kept", "serviceability failure", reason]
    ] * 2


def test_empty_failure_report_fails_the_run(spark, store, out):
    with pytest.raises(EmptyReportError):
        failures.unrecovered_failures(
            spark, store(), str(out), client="C1", day=YESTERDAY
        )
    assert (
        (out / "unrecovered_failures/notice/day=2023-08-20/client=C1/notice.txt")
        .read_text()
        .startswith("FAILED")
    )


def test_failure_details_keep_ids_without_details(spark, store):
    # The truncated JSON document is synthetic test data.
    attempts = [
        failure(1, "A", "C1", []),
        failure(2, "A", "C1", ["A"]),
        dict(failure(3, "B", "C1", []), client_request="{"),
    ]
    details_df = failures.failure_details(
        spark,
        store(creation_failures=attempts),
        day=YESTERDAY,
        ids=["A", "B", "B", "Z"],
    )
    assert collect_sorted_rows(
        details_df, "listed_id", "service_code", "tracking_id"
    ) == [("A", "S", None), ("B", None, None)]


def test_pickup_limits_per_merchant(spark, store, out):
    cases = [
        ("M9", 5, 0, "08-01"),
        ("M1", 5, 16, "08-01"),
        ("M2", 10, 0, "08-11"),
        ("M9", 4, 0, "08-20"),
        ("M9", 5, 0, "07-31 23:59:59"),
        ("M9", 5, 17, "08-20"),
        ("M2", 9, 0, "08-20"),
        ("M2", 10, 0, "08-10 23:59:59"),
        ("M0", 20, 0, "08-20"),
        (None, 20, 0, "08-20"),
    ]
    common_fields = dict(state="pickup_reattempt", merchant_reference_id="shared")
    data_dir = store(
        shipments=[
            dict(
                id=n,
                merchant_code=merchant,
                flags=flags,
                updated_at=at(ts),
                **common_fields,
            )
            for n, (merchant, _, flags, ts) in enumerate(cases)
        ],
        status_history=[
            dict(shipment_id=n, new_status="pickup_reattempt")
            for n, case in enumerate(cases)
            for _ in range(case[1])
        ],
    )
    exhausted_df = pickups.exhausted_pickups(
        spark, data_dir, str(out), run_date=RUN_DATE
    )
    assert collect_as_dict(exhausted_df, "shipment_id", "policy_class") == {
        0: "default",
        1: "detailed",
        2: "lenient",
    }
    assert read_csv_files(out / "exhausted_pickups/csv/day=2023-08-21") == [
        [["merchant_reference_id"], ["shared"]]
    ]
    notice_path = out / "exhausted_pickups/notice/day=2023-08-21/notice.txt"
    assert (
        "default: 2 shipments" in notice_path.read_text()
        and "all: 3 shipments" in notice_path.read_text()
    )
    pickups.exhausted_pickups(spark, store(), str(out), run_date=RUN_DATE)
    assert notice_path.read_text().count("no shipments") == 4


def test_push_audit_writes_all_and_matched_rows(spark, store, out):
    messages = ['{"status":"x","remarks":"pickup_done, at last"}', "PICKUP_DONE", None]
    data_dir = store(
        outbound_messages=[
            dict(group_id="AAA1", message=message, day=RUN_DATE) for message in messages
        ]
    )
    pushes.status_push_audit(spark, data_dir, str(out), prefix="AAA", day=RUN_DATE)
    partition_path = "day=2023-08-21/prefix=AAA"
    assert (
        len(read_csv_files(out / "status_push_audit/csv" / partition_path)[0]) == 1 + 3
    )
    assert read_csv_files(out / "status_push_audit/matched_csv" / partition_path)[0][
        1:
    ] == [["AAA1", messages[0]]]


def test_empty_rerun_of_message_counts_clears_day_partition(spark, store, out):
    data_dir = store(
        outbound_messages=[
            dict(group_id="A", day=day) for day in (YESTERDAY, YESTERDAY, RUN_DATE)
        ]
    )
    pushes.message_counts(spark, data_dir, str(out))
    assert collect_sorted_rows(
        pushes.message_counts(spark, store(), str(out), day=RUN_DATE)
    ) == [(YESTERDAY, "A", 2)]


def test_state_export_from_id_files(spark, store, tmp_path, out):
    id_file = tmp_path / "ids.csv"
    id_file.write_text("tracking_id\nANNULLED,urgent\n\nANNULLED\nunknown\n")
    data_dir = store(
        shipments=[
            dict(tracking_id="ANNULLED", state=state)
            for state in (None, "NULL", "lost")
        ]
    )
    export.state_export(
        spark, data_dir, str(out), id_files=[str(id_file)], rows_per_file=2
    )
    files = read_csv_files(out / "state_export/csv/run=initial")
    assert [len(records) - 1 for records in files] == [2, 1]
    assert sorted(record[1] for records in files for record in records[1:]) == [
        "N/A",
        "NULL",
        "lost",
    ]
    assert (
        out / "state_export/notice/run=initial/notice.txt"
    ).read_text() == "3 rows exported\n"


def test_missing_downstream_is_idempotent(spark, store, out):
    data_dir = store(
        shipments=[
            dict(tracking_id=tracking_id, vendor_id=1, created_at=at("08-01"))
            for tracking_id in ("B", "A", "A", "C", None)
        ],
        route_events=[
            dict(tracking_id=tracking_id) for tracking_id in ("a", " B", "C", None)
        ],
    )
    for _ in range(2):
        missing_downstream(
            spark,
            data_dir,
            str(out),
            carriers=[1],
            since=at("08-01"),
            run_date=RUN_DATE,
        )
    assert read_csv_files(out / "missing_downstream/csv/day=2023-08-21") == [
        [["tracking_id"], ["A"], ["B"]]
    ]


def test_daily_run_recomputes_reports_affected_by_changed_settings(spark, store, out):
    data_dir = store(
        creation_failures=[failure(1, "T1", "C2", ["T1"])],
        outbound_messages=[PUSH_MESSAGE_ROW],
    )
    for prefix, expected_count in (("AAA", 0), ("BBB", 1), ("AAA", 0)):
        settings = replace(SETTINGS, client="C2", tracking_prefix=prefix)
        manifest_df = daily.daily_report_run(
            spark, data_dir, str(out), settings=settings, run_time=RUN_TIME
        )
        assert (
            collect_as_dict(manifest_df, "report", "row_count")["status_push_audit"]
            == expected_count
        )


def test_daily_run_over_empty_tables(spark, store):
    manifest_df = daily.daily_report_run(
        spark, store(), settings=SETTINGS, run_time=RUN_TIME, raise_if_failed=False
    )
    assert collect_sorted_rows(manifest_df, "outcome", "row_count") == [
        ("empty", 0)
    ] * 5 + [("failed", 0)]
    assert (
        collect_as_dict(manifest_df, "report", "outcome")["unrecovered_failures"]
        == "failed"
    )


def test_daily_run_validates_input_schemas_before_writing(spark, store, out):
    data_dir = store()
    spark.sql("SELECT 1 AS tracking_id").write.parquet(
        f"{data_dir}/tracking_index.parquet", mode="overwrite"
    )
    with pytest.raises(
        InputError,
        match="tracking_index: tracking_id is int, not string; sr_id is missing",
    ):
        daily.daily_report_run(
            spark, data_dir, str(out), settings=SETTINGS, run_time=RUN_TIME
        )
    assert not out.exists()
