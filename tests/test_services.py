"""Tests for service calls using mock transports. All hosts, tokens and responses are synthetic."""

import io
import json
import urllib.error
from collections import Counter
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from parcelworks.plans.repairs import runs
from parcelworks.plans.repairs.delivered import mark_delivered_commands
from parcelworks.plans.repairs.outcomes import (
    SentCommands,
    repair_outcome_ledger,
    repair_resume,
)
from parcelworks.plans.repairs.resend import status_backfill_commands
from parcelworks.plans.services import calls, client
from parcelworks.plans.services.client import ServiceClient, Service
from parcelworks.plans.services.delivery import command_delivery
from parcelworks.plans.services.fetch import document_fetch
from parcelworks.presets import WORKFLOWS
from parcelworks.session import register_pickle_by_value
from parcelworks.sinks.snapshots import get_current_version
from parcelworks.sources.tables import read_table
from tests.support import (
    collect_as_dict,
    make_input_lines,
    collect_sorted_rows,
    read_parquet_rows,
)

HOST = "https://service.invalid"
STUCK_STEPS = [{"status": "Picked"}, {"status": "SentToAssets"}]


def answer_from_script(
    script: dict, journal: Path, method: str, url: str, headers: dict, body: str | None
) -> tuple:
    """Return the mock response for the path, and log the call to a file the test can read after the Spark tasks finish."""
    path = url.removeprefix(HOST)
    with journal.open("a") as file:
        file.write(
            json.dumps(
                {"path": path, "method": method, "headers": headers, "body": body}
            )
            + "\n"
        )
    return script.get(path, (404, "not found"))


def make_mock_service(script: dict, journal: Path) -> Service:
    register_pickle_by_value(__name__)
    transport = partial(answer_from_script, script, journal)
    return Service(
        HOST,
        calls_per_second=1000,
        connections=2,
        attempts=2,
        backoff_seconds=0,
        transport=transport,
    )


def read_recorded_calls(journal: Path) -> list[dict]:
    return sorted(
        map(json.loads, journal.read_text().splitlines()), key=lambda call: call["path"]
    )


@pytest.fixture
def fake_time(monkeypatch):
    clock = SimpleNamespace(now=0.0)
    clock.monotonic = lambda: clock.now
    clock.sleep = lambda seconds: setattr(clock, "now", clock.now + seconds)
    monkeypatch.setattr(client, "time", clock)
    return clock


def test_rate_limit_is_split_across_connections(fake_time):
    connection = ServiceClient(
        Service(
            HOST, calls_per_second=10, connections=5, transport=lambda *args: (200, "")
        )
    )
    for _ in range(11):
        connection.call("GET", "/", {}, None)
    assert fake_time.now == pytest.approx(5)


@pytest.mark.parametrize(
    "statuses, expected, waited",
    [
        ([503, 0, 429, 200], (200, 4), 7),
        ([500] * 9, (500, 4), 7),
        ([400, 200], (400, 1), 0),
        ([401, 200], (401, 1), 0),
    ],
)
def test_only_transient_failures_are_retried_with_exponential_backoff(
    fake_time, statuses, expected, waited
):
    status_iter = iter(statuses)
    service = Service(
        HOST,
        calls_per_second=1e9,
        backoff_seconds=1,
        transport=lambda *args: (next(status_iter), ""),
    )
    status, _, attempts = ServiceClient(service).call("GET", "/", {}, None)
    assert (status, attempts) == expected and fake_time.now == pytest.approx(waited)


def test_token_is_reused_until_it_expires(fake_time, monkeypatch):
    auth_headers = []

    def mock_transport(method, url, headers, body):
        auth_headers.append(headers["Authorization"])
        if url.endswith("/token"):
            return (
                (200, json.dumps({"Authorization": f"token {len(auth_headers)}"}))
                if auth_headers[-1] == "secret"
                else (403, "")
            )
        return (401, "") if len(auth_headers) == 4 else (200, "")

    service = Service(HOST, token_path="/token", transport=mock_transport)
    monkeypatch.setenv(service.secret_variable, "secret")
    connection = ServiceClient(service)
    assert [connection.call("POST", "/", {}, "")[0] for _ in range(3)] == [200] * 3
    assert auth_headers == [
        "secret",
        "token 1",
        "token 1",
        "token 1",
        "secret",
        "token 5",
    ]
    monkeypatch.setenv(service.secret_variable, "wrong")
    with pytest.raises(PermissionError):
        ServiceClient(service).call("POST", "/", {}, "")


def test_http_errors_and_timeouts_are_returned_as_responses(monkeypatch):
    def mock_urlopen(request, timeout):
        assert (request.method, request.data, request.get_header("Accept")) == (
            "PUT",
            "é".encode(),
            "text/plain",
        )
        raise errors.pop(0)

    errors = [
        urllib.error.HTTPError(HOST, 409, "Conflict", {}, io.BytesIO(b"already done")),
        TimeoutError("too slow"),
    ]
    monkeypatch.setattr(urllib.request, "urlopen", mock_urlopen)
    responses = [
        client.send_http("PUT", HOST, {"Accept": "text/plain"}, "é") for _ in range(2)
    ]
    assert responses == [(409, "already done"), (client.NO_ANSWER, "too slow")]


def test_fetch_publishes_tables_and_retries_only_pending_requests(spark, tmp_path, out):
    responses = {
        "/index/A%201": (200, '{"payload":"7"}'),
        "/index/B": (200, '{"payload":7}'),
        "/index/C": (200, '{"payload":"no such request"}'),
        "/documents/A%201": (200, '{"about":"A"}'),
        "/histories/7": (503, "busy"),
    }
    fetch = partial(document_fetch, spark, "", str(out), ids=["A 1", "B", "C"])
    first_run_df = fetch(service=make_mock_service(responses, tmp_path / "first"))
    assert collect_as_dict(first_run_df, "tracking_id", "outcome") == {
        "A 1": "unanswered",
        "B": "unanswered",
        "C": "unknown",
    }

    rerun_df = fetch(
        service=make_mock_service(
            {"/histories/7": (200, '{"about":7}')}, tmp_path / "second"
        )
    )
    assert collect_as_dict(rerun_df, "tracking_id", "outcome") == {
        "A 1": "complete",
        "B": "partial",
        "C": "unknown",
    }
    assert [call["path"] for call in read_recorded_calls(tmp_path / "second")] == [
        "/histories/7"
    ]
    version_dir = get_current_version(spark, str(out / "document_fetch/run=initial"))
    assert collect_sorted_rows(read_table(spark, version_dir, "tracking_index")) == [
        ("A 1", 7),
        ("B", 7),
    ]
    assert collect_sorted_rows(read_table(spark, version_dir, "track_documents")) == [
        ("A 1", '{"about":"A"}')
    ]
    assert collect_sorted_rows(read_table(spark, version_dir, "track_histories")) == [
        (7, '{"about":7}')
    ]


def test_batched_delivery_does_not_resend_delivered_or_rejected_commands(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr(calls, "SECONDS_PER_WAVE", 0.002)
    responses_by_id = {
        "A": (200, '{"isSuccessful":true}'),
        "B": (200, '{"isSuccessful":false}'),
        "C": (500, ""),
        "D": (422, ""),
    }
    commands_df = mark_delivered_commands(
        spark, "", str(out), responsible="OPS", ids=list(responses_by_id)
    )
    responses = {
        f"/shipments/{tracking_id}/status": response
        for tracking_id, response in responses_by_id.items()
    }
    first_run_df = command_delivery(
        spark, str(out), service=make_mock_service(responses, tmp_path / "first")
    )
    assert collect_as_dict(first_run_df, "entity_key", "outcome") == {
        "A": "delivered",
        "B": "rejected",
        "C": "failed",
        "D": "rejected",
    }
    request = read_recorded_calls(tmp_path / "first")[0]
    assert (
        request["headers"]["Idempotency-Key"],
        request["method"],
        "A",
        request["body"],
    ) in collect_sorted_rows(commands_df)

    rerun_df = command_delivery(
        spark,
        str(out),
        service=make_mock_service(
            dict.fromkeys(responses, (204, "")), tmp_path / "second"
        ),
    )
    assert ("C", "delivered", 3) in collect_sorted_rows(
        rerun_df, "entity_key", "outcome", "tries"
    )
    assert [call["path"] for call in read_recorded_calls(tmp_path / "second")] == [
        "/shipments/C/status"
    ]


def test_commands_are_sent_in_line_order_per_entity_and_blocked_by_error_page(
    spark, store, tmp_path, out
):
    def read_sent_statuses(journal: Path, tracking_id: str) -> list[str]:
        updates = (
            json.loads(json.loads(line)["body"])["shipments"]
            for line in journal.read_text().splitlines()
        )
        return [
            update["status"]
            for update in updates
            if update["trackingId"] == tracking_id
        ]

    statuses = [f"status {number}" for number in range(12)]
    lines = make_input_lines(
        "backfill",
        *(f"{tracking_id},1,,{status}" for status in statuses for tracking_id in "AB"),
    )
    status_backfill_commands(spark, store(input_lines=lines[::-1]), str(out))
    send = partial(command_delivery, spark, str(out), paths={"backfill": "/%s"})

    first_run_df = send(
        service=make_mock_service(
            {"/A": (200, "{}"), "/B": (200, "<html>Sorry</html>")}, tmp_path / "first"
        )
    )
    expected = {("A", "delivered"): 12, ("B", "failed"): 1, ("B", "waiting"): 11}
    assert (
        Counter(collect_sorted_rows(first_run_df, "entity_key", "outcome")) == expected
    )
    rerun_df = send(service=make_mock_service({"/B": (204, "")}, tmp_path / "second"))
    assert set(collect_sorted_rows(rerun_df, "outcome")) == {("delivered",)}
    assert (
        read_sent_statuses(tmp_path / "first", "A")
        == read_sent_statuses(tmp_path / "second", "B")
        == statuses
    )


def test_rollback_run_resumes_and_its_responses_feed_ledger_jobs(
    spark, store, tmp_path, out, monkeypatch
):
    stuck_history = json.dumps(
        {"statusCode": 200, "payload": [{"serviceRequestsTrackData": STUCK_STEPS}]}
    )
    request_ids = {
        "ok": 1,
        "ok too": 1,
        "rejected": 2,
        "bad_response": 3,
        "bad_history": 4,
    }
    data_dir = store(
        input_lines=make_input_lines("ids", *request_ids, "not_found"),
        tracking_index=[
            dict(tracking_id=tracking_id, sr_id=sr_id)
            for tracking_id, sr_id in request_ids.items()
        ],
        track_histories=[dict(sr_id=sr_id, body=stuck_history) for sr_id in (1, 2, 3)],
        requests=[dict(sr_id=sr_id, status="SentToAssets") for sr_id in (1, 2, 4)],
    )
    responses = {
        "/1": (200, '{"isSuccessful":true}'),
        "/2": (422, '{"isSuccessful":false}'),
        "/3": (503, "busy"),
    }
    run_rollback = partial(
        runs.rollback_run,
        spark,
        data_dir,
        str(out),
        workflows=WORKFLOWS,
        path="/%s",
        run_id="r1",
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(runs, "settle", lambda *args: 1 / 0)
        run_rollback(service=make_mock_service(responses, tmp_path / "first"))
    for _ in range(2):
        outcomes_df = run_rollback(
            service=make_mock_service(responses, tmp_path / "later")
        )

    assert [call["path"] for call in read_recorded_calls(tmp_path / "later")] == [
        "/3",
        "/3",
    ]
    assert collect_sorted_rows(outcomes_df) == [
        ("bad_history", 4, "SentToAssets", "bad_history", 0),
        ("bad_response", 3, None, "bad_response", 4),
        ("not_found", None, None, "not_found", 0),
        ("ok", 1, "Picked", "ok", 1),
        ("ok too", 1, "Picked", "ok", 1),
        ("rejected", 2, "Picked", "rejected", 1),
    ]
    ledger = read_parquet_rows(out / "rollback_run/ledger")
    assert sorted(
        (row["tracking_id"], row["outcome"]) for row in ledger
    ) == collect_sorted_rows(outcomes_df, "tracking_id", "outcome")

    retry_kwargs = dict(
        id_files=[str(out / "rollback_run/work_list/run=r1")],
        sent=SentCommands(str(out), "rollback", "r1"),
    )
    ledger_df = repair_outcome_ledger(spark, data_dir, **retry_kwargs)
    assert collect_as_dict(ledger_df, "tracking_id", "outcome") == {
        "rejected": "rejected",
        "bad_response": "bad_response",
    }
    assert collect_as_dict(
        repair_resume(spark, data_dir, sent=retry_kwargs["sent"]),
        "sr_id",
        "earlier_tries",
    ) == {2: 1, 3: 2, 4: 0}


def test_table_and_ledger_stay_consistent_after_late_response(
    spark, store, tmp_path, out
):
    data_dir = store(
        input_lines=make_input_lines("ids", "A"),
        tracking_index=[dict(tracking_id="A", sr_id=1)],
    )
    mark_delivered_commands(spark, data_dir, str(out), responsible="OPS", run_id="r1")
    record_outcomes = partial(
        repair_outcome_ledger,
        spark,
        data_dir,
        str(out),
        sent=SentCommands(str(out), "mark_delivered", "r1"),
    )
    record_outcomes(run_id="early")
    service = make_mock_service(
        {"/shipments/A/status": (200, '{"isSuccessful":true}')}, tmp_path / "journal"
    )
    command_delivery(spark, str(out), service=service)
    table_outcomes = {
        run_id: record_outcomes(run_id=run_id).first().outcome
        for run_id in ("early", "late")
    }
    ledger_outcomes = {
        row["run_id"]: row["outcome"]
        for row in read_parquet_rows(out / "repair_outcome_ledger/ledger")
    }
    assert table_outcomes == ledger_outcomes == {"early": "pending", "late": "ok"}
