"""Tests that streaming jobs match the batch results for any arrival order and recover from crashes."""

import os
from datetime import timedelta
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from parcelworks.catalog import discover_jobs
from parcelworks.crosscheck import load_reference_sql
from parcelworks.presets import RUN_DATE, RUN_TIME
from parcelworks.sinks.keyed import KeyedTable
from parcelworks.sinks.outbox import read_outbox
from parcelworks.sources.schemas import TABLE_SCHEMAS
from parcelworks.streaming import runner
from parcelworks.streaming.alerts import stream_stuck_alerts
from parcelworks.streaming.events import stream_latest_status
from parcelworks.streaming.failures import stream_retry_bursts
from parcelworks.streaming.messages import stream_command_outbox
from parcelworks.streaming.runner import MicroBatchConfig
from parcelworks.streaming.shipments import (
    UNMATCHED_SHIPMENTS_SCHEMA,
    stream_missing_downstream,
)
from tests.support import (
    append_table_file,
    assert_matches_sql,
    at,
    make_input_lines,
    connect_duckdb,
    collect_sorted_rows,
    measure_shuffle_rows,
    read_parquet_rows,
)

# Job name -> (streaming source tables, job keyword arguments).
STREAMING_JOBS = {
    "stream_event_ingest": (["tracking_events"], {}),
    "stream_latest_status": (["tracking_events"], {}),
    "stream_hub_hourly_scans": (["tracking_events"], {}),
    "stream_stuck_alerts": (["tracking_events"], {"run_time": RUN_TIME}),
    "stream_promise_watch": (["tracking_events"], {"run_date": RUN_DATE}),
    "stream_pickup_exhaustion": (["status_history"], {}),
    "stream_missing_downstream": (
        ["shipments", "route_events"],
        {"run_time": RUN_TIME},
    ),
    "stream_open_failures": (["creation_failures", "tracking_index"], {}),
    "stream_retry_bursts": (["creation_failures"], {}),
    "stream_push_audit": (["outbound_messages"], {}),
    "stream_command_outbox": (["input_lines"], {}),
}


def make_crashing_run_stream(last_batch: int):
    """Return a ``run_stream`` wrapper that raises after ``last_batch`` is written but before Spark commits it."""

    def run_stream(stream_df, query_dir, pace, process_batch, **kwargs):
        def process_batch_then_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == last_batch:
                raise RuntimeError("stopped by the test")

        return runner.run_stream(
            stream_df, query_dir, pace, process_batch_then_fail, **kwargs
        )

    return run_stream


def test_all_streaming_jobs_are_covered():
    assert set(STREAMING_JOBS) == {
        name for name in discover_jobs() if name.startswith("stream_")
    }


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_matches_batch_result_after_out_of_order_data_and_crash(
    spark, dirty_dir, tmp_path, out, monkeypatch, name
):
    job, (streaming_tables, job_kwargs) = discover_jobs()[name], STREAMING_JOBS[name]
    input_dir = tmp_path / "inbox"
    late_rows_by_table = {}
    for table in TABLE_SCHEMAS:
        rows = pq.read_table(Path(dirty_dir) / f"{table}.parquet")
        if table in streaming_tables:
            early_mask = np.random.default_rng(len(table)).random(len(rows)) < 0.5
            rows, late_rows_by_table[table] = rows.filter(early_mask), rows.filter(
                ~early_mask
            )
        append_table_file(input_dir, table, rows)
    job(spark, str(input_dir), str(out), **job_kwargs)

    for table, rows in late_rows_by_table.items():
        append_table_file(input_dir, table, rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(
            f"{job.__module__}.run_stream", make_crashing_run_stream(last_batch=1)
        )
        job(spark, str(input_dir), str(out), **job_kwargs)

    assert (
        assert_matches_sql(
            job(spark, str(input_dir), str(out), **job_kwargs),
            connect_duckdb(dirty_dir),
            load_reference_sql(name),
        )
        > 0
    )


def event(event_id: int, status: str, time: str, **extra_fields) -> dict:
    return dict(
        event_id=event_id,
        sr_id=1,
        status=status,
        event_time=at(time),
        created_at=at(time),
        **extra_fields,
    )


def test_alert_fires_on_timeout_and_is_retracted_by_late_event(spark, tmp_path, out):
    def get_alerts_at(time: str) -> list[tuple]:
        return collect_sorted_rows(
            stream_stuck_alerts(spark, str(tmp_path), str(out), run_time=at(time))
        )

    append_table_file(
        tmp_path,
        "tracking_events",
        [event(1, "SentToShipping", "08-01 10:00"), event(2, "Lost", "08-04 00:00")],
    )
    assert get_alerts_at("08-02 10:00") == []
    assert get_alerts_at("08-02 10:00:01") == [(1, at("08-01 10:00"), None)]
    assert get_alerts_at("08-05 00:00") == [(1, at("08-01 10:00"), at("08-04 00:00"))]
    append_table_file(
        tmp_path, "tracking_events", [event(3, "PickedComplete", "08-02 10:00")]
    )
    assert get_alerts_at("08-05 00:00") == []


def test_late_attempt_merges_two_retry_bursts(spark, tmp_path, out):
    for times in (
        ["08-01 23:30", "08-02 00:30", "08-02 01:00:00.000001"],
        ["08-02 00:00"],
    ):
        append_table_file(
            tmp_path,
            "creation_failures",
            [dict(tracking_id="T", created_at=at(time)) for time in times],
        )
    assert collect_sorted_rows(
        stream_retry_bursts(
            spark, str(tmp_path), str(out), pace=MicroBatchConfig(max_files=1)
        )
    ) == [
        ("T", at("08-01 23:30"), at("08-02 00:30"), 3),
        ("T", at("08-02 01:00:00.000001"), at("08-02 01:00:00.000001"), 1),
    ]


def test_handover_window_bounds_are_inclusive(spark, store):
    departure_times = {
        "early": "08-01 09:59:59.999999",
        "first": "08-01 10:00",
        "last": "08-04 10:00",
        "late": "08-04 10:00:00.000001",
    }
    input_dir = store(
        shipments=[
            dict(id=shipment_id, tracking_id=tracking_id, created_at=at("08-01 10:00"))
            for shipment_id, tracking_id in enumerate(departure_times)
        ],
        route_events=[
            dict(tracking_id=tracking_id, left_at=at(time))
            for tracking_id, time in departure_times.items()
        ],
    )
    unmatched_df = stream_missing_downstream(spark, input_dir, run_time=RUN_TIME)
    assert collect_sorted_rows(unmatched_df, "tracking_id") == [("early",), ("late",)]


def test_unmatched_table_contains_only_overdue_shipments(spark, store, out):
    def run_and_read_unmatched(time: str) -> list[tuple]:
        stream_missing_downstream(spark, input_dir, str(out), run_time=at(time))
        table = KeyedTable(
            spark,
            str(out / "stream_missing_downstream/unmatched"),
            UNMATCHED_SHIPMENTS_SCHEMA,
            ["shipment_id"],
        )
        return collect_sorted_rows(table.read(), "tracking_id")

    created_dates = {"old": "08-01", "young": "08-03"}
    input_dir = store(
        shipments=[
            dict(
                id=n, tracking_id=tracking_id, created_at=at(created_dates[tracking_id])
            )
            for n, tracking_id in enumerate(created_dates)
        ]
    )
    assert run_and_read_unmatched("08-05 23:59") == [("old",)]
    assert run_and_read_unmatched("08-06 00:00") == [("old",), ("young",)]
    append_table_file(
        Path(input_dir), "route_events", [dict(tracking_id="old", left_at=at("08-02"))]
    )
    assert run_and_read_unmatched("08-06 00:00") == [("young",)]


@pytest.mark.parametrize(
    "name",
    [
        "stream_event_ingest",
        "stream_stuck_alerts",
        "stream_missing_downstream",
        "stream_command_outbox",
    ],
)
def test_small_micro_batch_does_not_shuffle_stored_state(spark, store, out, name):
    def make_table_rows(ids) -> dict[str, list[dict]]:
        stuck_event_fields = dict(status="SentToShipping", created_at=at("08-01"))
        return dict(
            tracking_events=[
                dict(event_id=n, sr_id=n, **stuck_event_fields) for n in ids
            ],
            shipments=[
                dict(id=n, tracking_id=f"T{n}", created_at=at("08-01")) for n in ids
            ],
            route_events=[dict(tracking_id=f"T{n}", left_at=at("07-01")) for n in ids],
            input_lines=[
                make_input_lines("replay", f"{n},R" if n % 2 else "bad", first_id=n)[0]
                for n in ids
            ],
        )

    input_dir, (_, job_kwargs) = (
        store(**make_table_rows(range(1, 3000))),
        STREAMING_JOBS[name],
    )
    run_job = partial(discover_jobs()[name], spark, input_dir, str(out), **job_kwargs)
    initial_count = run_job().count()
    for table, late_rows in make_table_rows([0, 9999]).items():
        append_table_file(Path(input_dir), table, late_rows)
    assert (
        measure_shuffle_rows(spark, run_job) < 200
        and initial_count < run_job().count() <= initial_count + 2
    )


def test_duplicate_input_file_is_queued_and_quarantined_once(spark, tmp_path, out):
    for _ in range(2):
        append_table_file(
            tmp_path,
            "input_lines",
            make_input_lines("replay", "sr_id,ref", "7,R", "7,R,urgent", "5.00E+09,R"),
        )
    outbox_df = stream_command_outbox(
        spark, str(tmp_path), str(out), pace=MicroBatchConfig(max_files=1)
    )
    assert collect_sorted_rows(outbox_df, "kind", "arguments", "entity_key") == [
        ("replay", "7,R", "7")
    ]
    quarantined_rows = read_parquet_rows(out / "stream_command_outbox/quarantine")
    assert [(row["line"], row["reason"]) for row in quarantined_rows] == [
        ("5.00E+09,R", "bad_request_id")
    ]


def test_repair_commands_are_deduplicated_across_files(spark, tmp_path, out):
    line_by_kind = {"ids": "T", "backfill": "T,7,2023-08-01,delivered", "replay": "7,R"}
    for first_id in (1, 50):
        append_table_file(
            tmp_path,
            "input_lines",
            [
                make_input_lines(kind, line, first_id=first_id)[0]
                for kind, line in line_by_kind.items()
            ],
        )
    stream_command_outbox(
        spark,
        str(tmp_path),
        str(out),
        responsible="OPS",
        pace=MicroBatchConfig(max_files=1),
    )
    queued_commands = collect_sorted_rows(
        read_outbox(spark, str(out)), "kind", "entity_key"
    )
    assert queued_commands == [
        ("backfill", "T"),
        ("mark_delivered", "T"),
        ("replay", "7"),
    ]


def test_file_with_old_modification_time_is_processed(spark, tmp_path, out):
    append_table_file(
        tmp_path, "creation_failures", [dict(tracking_id="A", created_at=at("08-20"))]
    )
    stream_retry_bursts(spark, str(tmp_path), str(out))
    append_table_file(
        tmp_path, "creation_failures", [dict(tracking_id="B", created_at=at("08-01"))]
    )
    os.utime(max((tmp_path / "creation_failures.parquet").iterdir()), (86_400, 86_400))
    assert collect_sorted_rows(
        stream_retry_bursts(spark, str(tmp_path), str(out)), "tracking_id"
    ) == [("A",), ("B",)]


def test_continuous_run_calls_idle_callback_when_no_data_arrives(spark, store, out):
    batch_config = MicroBatchConfig(every=timedelta(seconds=0.1))
    batch_ids = []

    def stop_once_caught_up():
        if batch_ids:
            raise InterruptedError

    events_df = runner.read_stream(spark, store(), "tracking_events", batch_config)
    with pytest.raises(InterruptedError):
        runner.run_stream(
            events_df,
            str(out),
            batch_config,
            lambda batch_df, batch_id: batch_ids.append(batch_id),
            stop_once_caught_up,
        )
    assert batch_ids == [0] and not spark.streams.active


def test_catch_up_run_resumes_from_continuous_run_checkpoint(
    spark, tmp_path, out, monkeypatch
):
    append_table_file(
        tmp_path, "tracking_events", [event(2, "ShipmentDelivered", "08-03 10:00")]
    )
    append_table_file(
        tmp_path,
        "tracking_events",
        [event(1, "InscannedAtDH", "08-02 10:00", location="DH001")],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(
            "parcelworks.streaming.events.run_stream",
            make_crashing_run_stream(last_batch=1),
        )
        stream_latest_status(
            spark,
            str(tmp_path),
            str(out),
            pace=MicroBatchConfig(every=timedelta(seconds=0.1), max_files=1),
        )
    assert "RocksDB" in (out / "stream_latest_status/checkpoint/offsets/0").read_text()
    assert collect_sorted_rows(
        stream_latest_status(spark, str(tmp_path), str(out))
    ) == [(1, "ShipmentDelivered", at("08-03 10:00"), 2, "DH001")]
