"""Edge-case tests for the audit and analytics jobs, with hand-computed expected results."""

import json
from datetime import date
from decimal import Decimal

from parcelworks import presets
from parcelworks.plans.analytics.amounts import billing_rollup
from parcelworks.plans.analytics.statuses import previous_status, status_intervals
from parcelworks.plans.analytics.timeline import parcel_timeline
from parcelworks.plans.network.dwell import hub_dwell_and_peak
from parcelworks.plans.network.loops import missorted_parcels
from parcelworks.plans.reconcile.billing import billing_audit
from parcelworks.plans.reconcile.pushes import stale_pushes
from parcelworks.plans.reconcile.statuses import history_event_diff, status_drift
from tests.support import at, collect_as_dict, collect_sorted_rows


def history(sr_id: int, *statuses: str) -> dict:
    entries = [{"status": status} for status in statuses]
    return dict(
        sr_id=sr_id,
        body=json.dumps({"payload": [{"serviceRequestsTrackData": entries}]}),
    )


def changes(*rows: tuple[int, str | None, str]) -> list[dict]:
    """Build status history rows with sequential IDs from (shipment ID, status, timestamp) tuples."""
    return [
        dict(
            history_id=n,
            shipment_id=shipment_id,
            new_status=status,
            created_at=at(timestamp),
        )
        for n, (shipment_id, status, timestamp) in enumerate(rows)
    ]


def push(tracking_id: str, status: str, timestamp: str) -> dict:
    return dict(
        group_id=tracking_id,
        message=json.dumps({"status": status}),
        created_at=at(timestamp),
        day=at(timestamp).date(),
    )


def test_billing_audit_applies_verdict_precedence(spark, store):
    cases = [
        (1, "08-01", "T", "no_event"),
        (2, "08-16", "T", "billed_before"),
        (3, "08-15 23:59:59.5", "T", "ok"),
        (4, "08-01", "T", "merged"),
        (5, "08-31", "T", "merged"),
        (6, "08-01", None, "no_tracking_id"),
        (7, "08-01", "t", "no_details"),
    ]
    blob_template = '{"name":"vendor_tracking_id","type":"string","value":"%s"}'
    request_fields = dict(client_id="C1", sr_type="NONFA_RVP_LARGE")
    input_dir = store(
        requests=[
            dict(sr_id=n, created_at=at(timestamp), **request_fields)
            for n, timestamp, *_ in cases
        ],
        request_blobs=[
            dict(sr_id=n, body=blob_template % tracking_id)
            for n, _, tracking_id, _ in cases
            if tracking_id
        ],
        tracking_events=[dict(sr_id=n) for n in (2, 3, 3, 4, 5, 6, 7)],
        track_documents=[
            dict(tracking_id="T", body='{"payload":{"serviceRequest":{}}}')
        ],
    )
    expected = [
        (n, date(2023, 8, 16 if n in (2, 5) else 1), verdict)
        for n, _, _, verdict in cases
    ]
    assert (
        collect_sorted_rows(
            billing_audit(spark, input_dir), "sr_id", "period_start", "verdict"
        )
        == expected
    )


def test_routing_loop_starts_at_first_revisited_hub(spark, store):
    trips = [
        *[("round", "MH1", "MH2", "01:00", "02:00")] * 2,
        ("round", "MH2", "MH3", "03:00", "04:00"),
        ("round", "MH4", "MH2", "05:00", "06:00:00.9"),
        ("round", "MH2", "MH1", "07:00", "08:00"),
        ("round", "MH1", "DH1", "09:00", "10:00"),
        ("spot", "MH1", "MH1", "01:00:00.5", "01:00"),
        ("straight", "MH1", "MH2", "01:00", "02:00"),
        ("straight", "MH2", "MH3", "03:00", "04:00"),
    ]
    rows = [
        dict(
            tracking_id=tracking_id,
            from_hub=from_hub,
            to_hub=to_hub,
            left_at=at(f"08-01 {departure}"),
            arrived_at=at(f"08-01 {arrival}"),
        )
        for tracking_id, from_hub, to_hub, departure, arrival in trips
    ]
    assert collect_sorted_rows(
        missorted_parcels(spark, store(route_events=rows[::-1]))
    ) == [
        ("round", ["MH1", "MH2", "MH3", "MH4", "MH2", "MH1"], 4, 2, "MH2", 3 * 3600),
        ("spot", ["MH1"], 1, 1, "MH1", None),
    ]


def test_status_drift_requires_all_three_sources_to_identify_outlier(spark, store):
    cases = [
        ("A", "a", "A"),
        ("B", "a", "A"),
        ("A", "B", "a"),
        ("a", "A", "A "),
        ("A", "B", "C"),
        (None, "A", "B"),
    ]
    input_dir = store(
        requests=[
            dict(sr_id=n, status=statuses[0]) for n, statuses in enumerate(cases)
        ],
        tracking_events=[
            dict(
                sr_id=n, event_id=3 * n + offset, status=status, created_at=at("08-01")
            )
            for n, statuses in enumerate(cases)
            for offset, status in enumerate(["earlier", statuses[1], None])
        ],
        track_histories=[
            history(n, "earlier", statuses[2]) for n, statuses in enumerate(cases)
        ],
    )
    expected = {1: "request", 2: "event", 3: "history", 4: "unclear", 5: "unclear"}
    assert (
        collect_as_dict(status_drift(spark, input_dir), "sr_id", "odd_one") == expected
    )


def test_history_diff_deduplicates_resent_scans(spark, store):
    scans = [
        (1, "A", None),
        (1, "A", None),
        (1, "B", "MH1"),
        (1, "B", "MH2"),
        (2, "A", None),
        (3, "A", None),
    ]
    input_dir = store(
        tracking_events=[
            dict(event_id=n, sr_id=scan[0], status=scan[1], location=scan[2])
            for n, scan in enumerate(scans)
        ],
        track_histories=[history(1, "B", "A", "B", "A", "C"), history(2)],
    )
    assert collect_sorted_rows(history_event_diff(spark, input_dir)) == [
        (1, "A", 2, 1),
        (1, "C", 1, 0),
        (2, "A", 0, 1),
    ]


def test_history_diff_handles_nulls_duplicate_histories_and_empty_input(spark, store):
    scans = [
        (1, "A", None, None),
        (1, "A", None, at("08-01")),
        (1, "A", "MH1", None),
        (1, None, "MH1", None),
        (2, "", None, None),
        (3, "A", None, None),
        (None, "A", None, None),
    ]
    input_dir = store(
        tracking_events=[
            dict(zip(("sr_id", "status", "location", "event_time"), scan))
            for scan in scans * 2
        ],
        track_histories=[
            *[history(1, "A", None)] * 2,
            history(2, "a"),
            dict(sr_id=3),
            history(None, "B"),
        ],
    )
    assert collect_sorted_rows(history_event_diff(spark, input_dir)) == [
        (1, "A", 2, 3),
        (2, "", 0, 1),
        (2, "a", 1, 0),
    ]
    assert collect_sorted_rows(history_event_diff(spark, store())) == []


def test_history_diff_counts_all_scans_for_skewed_keys(spark, store):
    def make_scans(sr_id: int, status: str, count: int) -> list[dict]:
        return [
            dict(sr_id=sr_id, status=status, location=f"MH{n}") for n in range(count)
        ]

    skewed_scans = (
        make_scans(1, "A", 3000) * 2
        + make_scans(1, "B", 3)
        + make_scans(1, "C", 1) * 6000
    )
    input_dir = store(
        tracking_events=skewed_scans + make_scans(2, "A", 6000) + make_scans(3, "A", 2),
        track_histories=[history(1, "A", "B", "B", "B", "C", "D"), history(3, "A")],
    )
    assert collect_sorted_rows(history_event_diff(spark, input_dir)) == [
        (1, "A", 1, 3000),
        (1, "D", 1, 0),
        (3, "A", 1, 2),
    ]


def make_event_rows(*rows: tuple) -> list[dict]:
    return [
        dict(zip(("sr_id", "event_id", "created_at", "status"), row)) for row in rows
    ]


def test_previous_status_handles_nulls_duplicate_ids_and_empty_input(spark, store):
    day1 = at("08-01")
    day2 = at("08-02")
    day3 = at("08-03")
    events = make_event_rows(
        *[(1, 9, day1, "A"), (1, 2, day2, "B"), (1, 3, day2, None)],
        *[(2, 4, None, "A"), (2, None, day1, "B")],
        *[(3, 5, day1, "A"), (3, 5, day1, None), (3, 5, day2, "A"), (3, 5, day3, "A")],
        (4, 6, day1, "A"),
        (None, 7, day1, "A"),
    )
    assert collect_sorted_rows(
        previous_status(spark, store(tracking_events=events * 2))
    ) == [
        (1, None, day2, "B", day2, 3),
        (2, "B", day1, "A", None, 2),
        (3, "A", day3, "A", day2, 4),
        (4, "A", day1, None, None, 1),
    ]
    assert collect_sorted_rows(previous_status(spark, store())) == []


def test_previous_status_counts_all_events_for_skewed_keys(spark, store):
    timestamp = at("08-01")
    events = make_event_rows(
        *[(1, n, timestamp, f"S{n}") for n in range(5000)] * 2,
        *[(2, 5000, timestamp, "A")] * 6000,
    )
    assert collect_sorted_rows(
        previous_status(spark, store(tracking_events=events))
    ) == [
        (1, "S4999", timestamp, "S4998", timestamp, 5000),
        (2, "A", timestamp, None, None, 1),
    ]


def test_push_is_late_or_missing_only_after_one_hour_grace_period(spark, store):
    timestamps = ["08-01 10:00", "08-01 10:00", "08-21 18:59:59.9", "08-21 19:00"]
    input_dir = store(
        shipments=[dict(id=n, tracking_id=f"T{n}") for n in range(4)],
        status_history=changes(
            *((n, "delivered", timestamp) for n, timestamp in enumerate(timestamps))
        ),
        outbound_messages=[
            push("T0", "shipment_delivered", "08-01 11:00"),
            push("T1", "shipment_delivered", "08-01 11:00:00.1"),
            push("T2", "SHIPMENT_DELIVERED", "08-21 19:00"),
        ],
    )
    assert collect_as_dict(
        presets.push_gaps(spark, input_dir), "tracking_id", "gap"
    ) == {"T1": "late", "T2": "missing"}


def test_stale_pushes_uses_status_as_of_push_time(spark, store):
    input_dir = store(
        shipments=[dict(id=1, tracking_id="T")],
        status_history=changes(
            (1, "dispatched", "08-02"), (1, "delivered", "08-02"), (1, None, "08-03")
        ),
        outbound_messages=[
            push("T", "shipment_dispatched", "08-01"),
            push("T", "shipment_dispatched", "08-02"),
            push("T", "SHIPMENT_DELIVERED", "08-04"),
        ],
    )
    assert collect_sorted_rows(stale_pushes(spark, input_dir)) == [
        ("T", at("08-02"), "shipment_dispatched", "delivered", at("08-02"))
    ]


def test_status_intervals_merge_consecutive_duplicates_and_keep_zero_length_intervals(
    spark, store
):
    status_log = [
        ("a", "08-01"),
        (None, "08-02"),
        ("a", "08-03"),
        ("b", "08-04"),
        ("a", "08-04"),
    ]
    assert collect_sorted_rows(
        status_intervals(
            spark, store(status_history=changes(*((1, *row) for row in status_log)))
        )
    ) == [
        (1, 1, "a", at("08-01"), at("08-04"), 2),
        (1, 2, "b", at("08-04"), at("08-04"), 1),
        (1, 3, "a", at("08-04"), None, 1),
    ]


def test_simultaneous_arrival_and_departure_do_not_increase_peak_occupancy(
    spark, store
):
    dwell_intervals = {
        "A": ("01:00", "03:00"),
        "B": ("03:00", "05:00"),
        "C": ("04:00", "04:30"),
    }
    arrivals = [
        dict(
            tracking_id=tracking_id,
            to_hub="H",
            left_at=at("08-01"),
            arrived_at=at(f"08-01 {arrival}"),
        )
        for tracking_id, (arrival, _) in dwell_intervals.items()
    ]
    departures = [
        dict(
            tracking_id=tracking_id,
            from_hub="H",
            left_at=at(f"08-01 {dwell_intervals[tracking_id][1]}"),
        )
        for tracking_id in dwell_intervals
    ]
    dwell_df = hub_dwell_and_peak(spark, store(route_events=arrivals + departures))
    assert collect_sorted_rows(dwell_df) == [("H", 3, 1.5, 2, at("08-01 04:00"))]


def test_promise_adherence_uses_inclusive_deadline_and_seven_day_window(spark, store):
    promises = [
        ("08-01", None),
        ("08-07", None),
        ("08-08", None),
        ("08-08", "pickupcancel"),
        ("08-21", None),
    ]
    input_dir = store(
        requests=[
            dict(sr_id=n, service_completion_date=at(day), status=status)
            for n, (day, status) in enumerate(promises)
        ],
        tracking_events=[
            dict(sr_id=n, status="ShipmentDelivered", event_time=at(timestamp))
            for n, timestamp in enumerate(["08-01", "08-07 00:00:00.000001"])
        ],
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(presets.promise_adherence(spark, input_dir))
    ] == [
        (date(2023, 8, 1), 1, 1, 0, 0, 1.0),
        (date(2023, 8, 7), 1, 0, 1, 0, 0.5),
        (date(2023, 8, 8), 1, 0, 0, 1, 0.0),
    ]


def test_billing_rollup_distinguishes_null_groups_from_subtotals(spark, store):
    def make_delivered_document(tracking_id: str, **shipment) -> dict:
        request = {
            "status": "ShipmentDelivered",
            "clientId": "C1",
            "serviceRequestData": {"shipment": shipment},
        }
        return dict(
            tracking_id=tracking_id,
            body=json.dumps({"payload": {"serviceRequest": request}}),
        )

    bulky_shipment = dict(
        shipmentWeight={"value": 1},
        shipmentDimension={"volumetricWeight": {"value": 2.5}},
    )
    paid_shipment = dict(
        shipmentWeight={"value": 4}, payment={"totalAmount": {"value": 0.1}}
    )
    totals = (2, Decimal("0.10"), None, 6.5)
    assert collect_sorted_rows(
        billing_rollup(
            spark,
            store(
                track_documents=[
                    make_delivered_document("A", **bulky_shipment),
                    make_delivered_document("B", **paid_shipment),
                ]
            ),
        )
    ) == [
        (0, None, None, None, *totals),
        *((depth, "C1", None, None, *totals) for depth in (1, 2, 3)),
    ]


def test_timeline_breaks_timestamp_ties_by_store_then_detail_nulls_last(spark, store):
    input_dir = store(
        shipments=[dict(id=n, tracking_id="T") for n in (1, 2)],
        status_history=changes(
            (1, None, "08-02"),
            (1, "lost", "08-02"),
            (2, "lost", "08-02"),
            (2, "Z", "08-02"),
        ),
        route_events=[
            dict(tracking_id="T", from_hub="MH1", left_at=timestamp)
            for timestamp in (at("08-02"), None)
        ],
        creation_failures=[
            dict(id=1, tracking_id="T", reason="no slot", created_at=at("08-03"))
        ],
    )
    expected_entries = [
        ("route", "MH1"),
        ("shipping", "Z"),
        ("shipping", "lost"),
        ("shipping", None),
        ("failure", "no slot"),
    ]
    timeline = collect_sorted_rows(
        parcel_timeline(spark, input_dir, ids=["T"]), "step_no", "store", "detail"
    )
    assert timeline == [(n, *entry) for n, entry in enumerate(expected_entries, 1)]
