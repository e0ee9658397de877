"""Tests for repair jobs: decision logic, service request payloads and idempotency."""

import json
import re
from pathlib import Path

import pytest

from parcelworks.errors import RowCountMismatchError
from parcelworks.plans.lookups.fields import rollback_request_ids
from parcelworks.plans.reconcile.addresses import address_mismatches
from parcelworks.plans.repairs import (
    delivered,
    outcomes,
    resend,
    returns,
    rollback,
    validation,
)
from parcelworks.presets import RUN_DATE, RUN_TIME, WORKFLOWS
from parcelworks.sinks.outbox import read_outbox
from parcelworks.sinks.snapshots import get_current_version
from parcelworks.sources.worklists import IDS_LAYOUT, read_line_files, read_listed_ids
from tests.support import (
    at,
    collect_as_dict,
    make_input_lines,
    collect_sorted_rows,
    spark_settings,
    read_parquet_rows,
)

STUCK_STATUS = "SentToAssets"
VENDOR = {
    "vendorId": 8,
    "vendorCode": "V08",
    "name": 'Fast "n" \\ Far',
    "trackingIds": ["V1", "V2"],
}


def history(*statuses: str | None, data: dict | None = None, code: bool = True) -> str:
    latest_entry = {
        "serviceRequest": {
            "clientServiceRequestId": "R1",
            "serviceRequestData": data or {"vendors": [VENDOR]},
        },
        "serviceRequestsTrackData": [{"status": status} for status in statuses],
    }
    return json.dumps(
        {"payload": [{}, latest_entry], **({"statusCode": None} if code else {})}
    )


def make_tracking_tables(bodies: dict[str, str | None]) -> dict[str, list[dict]]:
    """Build index and history rows that map each tracking ID to its body, with request IDs starting at 1."""
    return {
        "tracking_index": [
            dict(tracking_id=tracking_id, sr_id=sr_id)
            for sr_id, tracking_id in enumerate(bodies, 1)
        ],
        "track_histories": [
            dict(sr_id=sr_id, body=body)
            for sr_id, body in enumerate(bodies.values(), 1)
            if body
        ],
    }


@pytest.fixture
def stuck_store(store) -> str:
    """Two tracking IDs map to stuck request 1. Request 2 is also stuck but is not in the work list."""
    tables = make_tracking_tables(
        {"A": history("Picked", STUCK_STATUS), "B": history("Picked", STUCK_STATUS)}
    )
    tables["tracking_index"].append(dict(tracking_id="A2", sr_id=1))
    events = [
        (1, 1, "Picked"),
        (2, 1, STUCK_STATUS),
        (2, 1, STUCK_STATUS),
        (3, 1, None),
        (4, 2, STUCK_STATUS),
        (5, 9, STUCK_STATUS),
    ]
    return store(
        **tables,
        input_lines=make_input_lines("ids", "A", "A2"),
        requests=[dict(sr_id=sr_id, status=STUCK_STATUS) for sr_id in (1, 2, 3)],
        tracking_events=[
            dict(event_id=event_id, sr_id=sr_id, status=status)
            for event_id, sr_id, status in events
        ],
    )


def test_rollback_outcomes_and_ledger(spark, store, out):
    # The truncated history is synthetic test data.
    bodies = {
        "rollback": history("Picked", STUCK_STATUS),
        "bad_history": history("Picked", STUCK_STATUS)[:-1],
        "skipped": history("Picked", STUCK_STATUS, code=False),
        "short_history": history(STUCK_STATUS),
        "not_stuck": history(STUCK_STATUS, None),
        "no_previous": history(None, STUCK_STATUS),
    }
    data_dir = store(**make_tracking_tables(bodies))
    ids = [*bodies, "not_found"]
    for _ in range(2):
        decisions_df = rollback.status_rollback(
            spark, data_dir, str(out), ids=ids, run_id="r1"
        )
    assert collect_as_dict(decisions_df, "tracking_id", "outcome") == {
        tracking_id: tracking_id for tracking_id in ids
    }
    assert read_parquet_rows(out / "status_rollback/changes") == [
        dict(sr_id=1, previous_status="Picked", run="r1")
    ]
    ledger = read_parquet_rows(out / "status_rollback/ledger")
    assert sorted(row["tracking_id"] for row in ledger if row["reason"]) == sorted(
        ids[1:]
    )


def test_rollback_apply_is_idempotent(spark, stuck_store, out):
    summary_df = rollback.status_rollback_apply(spark, stuck_store, str(out))
    assert collect_sorted_rows(summary_df) == [
        (1, "Picked", True, 2, 2),
        (2, STUCK_STATUS, False, 1, 0),
        (3, STUCK_STATUS, False, 0, 0),
    ]
    version_dir = get_current_version(spark, str(out / "status_rollback_apply"))
    for table_name in ("requests", "tracking_events"):
        spark.read.parquet(f"{version_dir}/{table_name}.parquet").write.parquet(
            f"{stuck_store}/{table_name}.parquet", mode="overwrite"
        )
    rerun_df = rollback.status_rollback_apply(spark, stuck_store, str(out))
    assert collect_sorted_rows(rerun_df) == [
        (1, "Picked", True, 2, 0),
        (2, STUCK_STATUS, False, 1, 0),
        (3, STUCK_STATUS, False, 0, 0),
    ]


def test_snapshot_is_not_published_on_row_count_mismatch(
    spark, stuck_store, out, monkeypatch
):
    monkeypatch.setattr(
        rollback,
        "split_events",
        lambda events, *args: (events.limit(1), events.limit(1)),
    )
    with pytest.raises(RowCountMismatchError):
        rollback.status_rollback_apply(spark, stuck_store, str(out))
    assert get_current_version(spark, str(out / "status_rollback_apply")) is None


def test_rollback_command(spark, stuck_store, out):
    for _ in range(2):
        (command,) = rollback.status_rollback_commands(
            spark, stuck_store, str(out), workflows=WORKFLOWS
        ).collect()
    expected_fields = dict(
        merchant_reference_id="R1",
        vendor_id="8",
        vendor_code="V08",
        vendor_name=VENDOR["name"],
        vendor_tracking_id="V1",
    )
    assert (
        command.asDict().items()
        >= dict(sr_id=1, previous_status="Picked", **expected_fields).items()
    )
    body = json.loads(command.body)
    assert (
        body["srId"],
        body["status"],
        body["name"],
        body["trackingData"]["status"],
    ) == (
        1,
        "Picked",
        "Picked",
        "Picked",
    )
    assert (
        body["originSystem"],
        body["trackingData"]["originSystem"],
        body["suppressError"],
    ) == (
        "shipping",
        "shipping",
        False,
    )
    assert list(body["smIdToStateIdLookup"].values()) == [STUCK_STATUS] * 9
    assert list(body["eventMap"].values()) == [dict(sr_id="1", **expected_fields)]
    assert (
        re.search(r"[A-Za-z]{5}$", body["requestId"])
        and body["trackingData"]["uniqueIdHash"]
    )
    assert (
        body["requestId"]
        == collect_as_dict(
            rollback_request_ids(spark, stuck_store), "sr_id", "request_id"
        )[1]
    )
    assert collect_sorted_rows(
        read_outbox(spark, str(out)), "kind", "method", "entity_key", "body"
    ) == [("rollback", "POST", "1", command.body)]


def test_address_mismatch_outcomes_and_ledger(spark, store, out):
    def make_address_history(
        source_id: str | None, return_id: str | None, **kwargs
    ) -> str:
        return history(
            data={
                "source": {"address": {"addressId": source_id}},
                "returnLocation": {"address": {"addressId": return_id}},
            },
            **kwargs,
        )

    bodies = {
        "same": make_address_history("A", "A"),
        "both unknown": make_address_history(None, None),
        "one unknown": make_address_history("A", None),
        "case": make_address_history("A", "a"),
        "no code": make_address_history("A", "B", code=False),
        "no history": None,
    }
    findings_df = address_mismatches(
        spark,
        store(**make_tracking_tables(bodies)),
        str(out),
        ids=[*bodies, "no index"],
    )
    expected = {
        "one unknown": "mismatch",
        "case": "mismatch",
        "no history": "rejected",
        "no index": "rejected",
    }
    assert collect_as_dict(findings_df, "listed_id", "outcome") == expected
    reasons = {
        row["tracking_id"]: row["reason"]
        for row in read_parquet_rows(out / "address_mismatches/ledger")
    }
    assert (
        reasons.keys() == {"no history", "no index"} and "index" in reasons["no index"]
    )


def test_replay_commands_from_a_file(spark, tmp_path, out):
    replay_file = tmp_path / "replay.csv"
    replay_file.write_text(
        'sr_id,ref\n007,R"1,extra\n007,R"1,extra\n5.00E+09,R2\n8,\n9\n'
    )
    for _ in range(2):
        commands_df = resend.dispatch_replay_commands(
            spark, "", str(out), files=[str(replay_file)], run_time=RUN_TIME
        )
    assert collect_sorted_rows(
        commands_df, "line_id", "sr_id", "merchant_reference_id"
    ) == [(2, 7, 'R"1'), (3, 7, 'R"1')]
    queued = read_outbox(spark, str(out)).collect()
    assert sorted(
        (row.command_id, row.headers["X-Message-Id"]) for row in queued
    ) == collect_sorted_rows(commands_df, "command_id", "message_id")
    assert {"RtdFromFc", "GROCERY", "HANDOVER_GROUP", "1.0.0"} < set(
        queued[0].headers.values()
    )
    assert re.search(r"[A-Za-z]{5}$", queued[0].headers["X-Message-Id"])

    body = json.loads(queued[0].body)
    assert re.search(r"[A-Za-z]{10}$", body.pop("requestId"))
    data = body.pop("eventData")
    assert body == dict(
        eventName="RtdFromFc",
        eventSource="booking",
        clientId="C0",
        entityId="7",
        entityIdType="SR",
        eventContext={"mode": "1.0.0"},
    )
    constant_fields = dict(
        serviceRequestType="GROCERY",
        dataVersion=0,
        tier="Regular",
        shipmentType="IncomingShipment",
    )
    empty_fields = dict(
        bookingId=None, serviceRequestData={}, oldEntities={}, identityMappings=[]
    )
    assert (
        data.items()
        >= dict(
            serviceRequestId=7,
            clientServiceRequestId='R"1',
            **constant_fields,
            **empty_fields,
        ).items()
    )
    expected_scan = dict(
        status="RtdFromFc", serviceRequestId=7, time="2023-08-22T01:30:00+05:30"
    )
    assert data["trackingData"].items() >= expected_scan.items()

    rejected = sorted(
        (row["line_id"], row["reason"])
        for row in read_parquet_rows(out / "dispatch_replay_commands/quarantine")
    )
    assert rejected == [
        (1, "bad_request_id"),
        (4, "bad_request_id"),
        (5, "empty_field"),
        (6, "too_few_fields"),
    ]


def test_adding_a_file_that_sorts_earlier_queues_only_its_lines(spark, tmp_path, out):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    for filename, content in (
        ("b.csv", "B,1,,lost\nB,1,,lost\nbad\nbad\n"),
        ("a.csv", "A,2,,lost\nbad\n"),
    ):
        (input_dir / filename).write_text(content)
        resend.status_backfill_commands(spark, "", str(out), files=[str(input_dir)])
    assert sorted(row["entity_key"] for row in read_parquet_rows(out / "outbox")) == [
        "A",
        "B",
        "B",
    ]
    assert len(read_parquet_rows(out / "status_backfill_commands/quarantine")) == 3


def test_backfill_is_requeued_only_with_new_run_id(spark, store, out):
    data_dir = store(
        input_lines=make_input_lines("backfill", "T,1,,delivered", "T,1,2023-08-01")
    )
    for run_id, run_time, expected_count in (
        ("a", RUN_TIME, 1),
        ("a", at("08-22 01:00"), 1),
        ("b", RUN_TIME, 2),
    ):
        resend.status_backfill_commands(
            spark, data_dir, str(out), run_time=run_time, run_id=run_id
        )
        assert len(read_parquet_rows(out / "outbox")) == expected_count
    assert [
        row["reason"]
        for row in read_parquet_rows(out / "status_backfill_commands/quarantine")
    ] == ["too_few_fields"]


def test_return_commands_are_deduplicated_across_run_dates(spark, dirty_dir, out):
    commands = collect_sorted_rows(
        returns.return_commands(spark, dirty_dir, str(out), run_date=RUN_DATE),
        "command_id",
        "method",
    )
    returns.return_commands(spark, dirty_dir, str(out), run_date=at("08-22").date())
    assert (
        collect_sorted_rows(read_outbox(spark, str(out)), "command_id", "method")
        == commands
    )
    assert {method for _, method in commands} == {"POST", "PUT"}


def test_precheck_feeds_mark_delivered(spark, store, out):
    states = [
        ("ready", "DISPATCHED"),
        ("closed", "lost"),
        ("ambiguous", "dispatched"),
        ("ambiguous", None),
    ]
    states += [("already_delivered", "delivered"), ("not_dispatched", None)]
    data_dir = store(
        shipments=[
            dict(tracking_id=tracking_id, state=state) for tracking_id, state in states
        ]
    )
    ids = [*dict(states), "unknown"]
    precheck_df = delivered.mark_delivered_precheck(spark, data_dir, str(out), ids=ids)
    assert collect_as_dict(precheck_df, "tracking_id", "verdict") == {
        tracking_id: tracking_id for tracking_id in ids
    }

    work_list = str(out / "mark_delivered_precheck/work_list/run=initial")
    for run_time in (at("08-21 20:00:00.987"), at("08-21 20:05")):
        delivered.mark_delivered_commands(
            spark,
            data_dir,
            str(out),
            responsible="OPS",
            id_files=[work_list],
            run_time=run_time,
        )
    (command,) = read_parquet_rows(out / "outbox")
    assert (command["entity_key"], json.loads(command["body"])["update_time"]) == (
        "ready",
        1692648000000,
    )


def test_outcome_uses_latest_response_but_any_success_prevents_retry(spark, store, out):
    # The responses, including the error page, are synthetic test data.
    success = '{"isSuccessful":true}'
    failure = '{"isSuccessful":\tfalse}'
    responses = [
        f"1\t{failure}",
        f"1\t{success}",
        f"2\t{success}",
        f"2\t{failure}",
        f"3\t{failure}",
        "3\t<html>",
        "4",
        f"x\t{success}",
    ]
    ids = ["ok", "rejected", "bad_response", "pending"]
    data_dir = store(
        tracking_index=[
            dict(tracking_id=tracking_id, sr_id=sr_id)
            for sr_id, tracking_id in enumerate(ids, 1)
        ],
        input_lines=make_input_lines("ids", "not_found", *reversed(ids))
        + make_input_lines("reply", *responses, first_id=100),
    )
    outcomes.repair_outcome_ledger(spark, data_dir, str(out))
    ledger = read_parquet_rows(out / "repair_outcome_ledger/ledger")
    assert len(ledger) == 5 and all(
        row["tracking_id"] == row["outcome"] and row["reason"] for row in ledger
    )

    retry_df = outcomes.repair_resume(spark, data_dir, str(out))
    assert collect_sorted_rows(
        retry_df, "send_order", "tracking_id", "earlier_tries"
    ) == [(1, "pending", 0), (2, "bad_response", 2)]
    part_files = sorted((out / "repair_resume/work_list/run=initial").glob("part-*"))
    assert (
        "".join(part_file.read_text() for part_file in part_files)
        == "pending\nbad_response\n"
    )


def test_file_validation_publishes_typed_tables_and_quarantine(spark, tmp_path, out):
    expected_verdicts = {
        "  ": "blank",
        "sr_id,ref": "header",
        "1": "too_few_fields",
        "1,": "empty_field",
        "1,R ": "padded",
        "1.5,R": "bad_request_id",
        "01,R, later fields do not matter ": "ok",
        "01,R": "repeated",
        "01,r": "ok",
    }
    (tmp_path / "replay.csv").write_text("\n".join(expected_verdicts))
    validated_df = validation.work_list_validation(
        spark, "", str(out), files={"replay": [str(tmp_path / "replay.csv")]}
    )
    assert collect_sorted_rows(validated_df, "line_id", "verdict") == list(
        enumerate(expected_verdicts.values(), 1)
    )
    version_dir = Path(get_current_version(spark, str(out / "work_list_validation")))
    assert [
        row["sr_id"] for row in read_parquet_rows(version_dir / "replay.parquet")
    ] == [1, 1]
    quarantined = {
        row["line"]: row["verdict"]
        for row in read_parquet_rows(version_dir / "quarantine.parquet")
    }
    assert quarantined == {
        line: verdict for line, verdict in expected_verdicts.items() if verdict != "ok"
    }


def test_id_files_are_read_without_unquoting_or_trimming(spark, store, tmp_path):
    lines = [
        "tracking_id",
        "",
        "   ",
        " A ,x",
        '"B,C"',
        "#D",
        "E\\",
        ",F",
        "NULL",
        "NULL",
    ]
    (tmp_path / "ids.csv").write_text("\r\n".join(lines))
    expected = [("   ",), (" A ",), ('"B',), ("#D",), ("E\\",), ("NULL",)]
    assert (
        collect_sorted_rows(
            read_listed_ids(spark, "", files=[str(tmp_path / "ids.csv")])
        )
        == expected
    )
    assert (
        collect_sorted_rows(
            read_listed_ids(spark, store(input_lines=make_input_lines("ids", *lines)))
        )
        == expected
    )


def test_lines_are_numbered_in_reading_order_across_splits_and_files(spark, tmp_path):
    for filename, numbers in (("b.csv", range(301, 601)), ("a.csv", range(1, 301))):
        (tmp_path / filename).write_text("\n".join(map(str, numbers)))
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = collect_sorted_rows(
            read_line_files(spark, [str(tmp_path)], IDS_LAYOUT), "line_id", "line"
        )
    assert lines == [(number, str(number)) for number in range(1, 601)]
