"""Tests for lookup options and boundary cases that the reference SQL does not cover."""

from functools import partial

from parcelworks.plans.lookups import selections
from tests.support import at, collect_sorted_rows


def test_deny_list_drops_null_clients_unless_keep_unknown_is_set(spark, store):
    input_dir = store(
        requests=[
            dict(sr_id=n, client_id=client)
            for n, client in enumerate(["C0", "C1", "c1", None])
        ]
    )
    run_lookup = partial(selections.outside_requests, spark, input_dir)
    assert collect_sorted_rows(run_lookup(excluded=["C0", "C1"]), "sr_id") == [(2,)]
    assert collect_sorted_rows(
        run_lookup(excluded=["C0", "C1"], keep_unknown=True), "sr_id"
    ) == [(2,), (3,)]
    assert collect_sorted_rows(run_lookup(excluded=[]), "sr_id") == [(0,), (1,), (2,)]


def test_time_range_is_inclusive_with_optional_upper_bound(spark, store):
    timestamps = ["07-31 23:59:59.999999", "08-01", "08-02", "08-02 00:00:00.000001"]
    input_dir = store(
        requests=[
            dict(sr_id=n, created_at=at(timestamp))
            for n, timestamp in enumerate(timestamps)
        ]
    )
    run_lookup = partial(
        selections.requests_booked_between, spark, input_dir, first=at("08-01")
    )
    assert collect_sorted_rows(run_lookup(last=at("08-02")), "sr_id") == [(1,), (2,)]
    assert collect_sorted_rows(run_lookup(), "sr_id") == [(1,), (2,), (3,)]


def test_shipment_directory_sorts_by_code_point_then_id(spark, store):
    expected = [(None, 9), ("A10", 8), ("A2", 1), ("A2", 7), ("a1", 2), ("é", 3)]
    input_dir = store(
        shipments=[
            dict(tracking_id=tracking_id, id=n)
            for tracking_id, n in expected[::-2] + expected[::2]
        ]
    )
    assert [
        row[:2] for row in selections.shipment_directory(spark, input_dir).collect()
    ] == expected
