"""Tests for ingestion from databases, shards, daily tables, dumps and landing files, and for table maintenance."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest

from parcelworks.errors import InputError
from parcelworks.plans.ingest import dumps, events, extract, landing
from parcelworks.plans.lookups.summaries import request_milestones
from parcelworks.plans.reconcile.health import compute_table_health
from parcelworks.presets import RUN_DATE
from parcelworks.sinks.snapshots import get_current_version
from parcelworks.sources.relational import JdbcTable
from parcelworks.sources.tables import read_table
from tests.support import (
    append_table_file,
    make_arrow_table,
    at,
    collect_as_dict,
    measure_bytes_read,
    collect_sorted_rows,
    read_parquet_rows,
)


def test_extracts_are_contiguous_and_watermark_advances_only_on_success(
    spark, store, out, monkeypatch
):
    changes = [
        (1, "08-01", None),
        (2, "07-01", at("08-02")),
        (3, "08-01", at("08-03")),
        (4, "07-01", None),
    ]
    input_dir = store(
        shipments=[
            dict(id=n, created_at=at(created), updated_at=updated)
            for n, created, updated in changes
        ]
    )

    def run_extract(until: str) -> list[tuple]:
        return collect_sorted_rows(
            extract.source_extract(
                spark, input_dir, str(out), until=at(until), first_start=at("08-01")
            ),
            "id",
        )

    assert run_extract("08-02") == [(1,)]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(extract, "write_table", lambda *args: 1 / 0)
        run_extract("08-03")
    assert run_extract("08-04") == [(2,), (3,)]
    assert run_extract("08-02") == [(1,)]
    assert sorted(
        row["id"] for row in read_parquet_rows(out / "source_extract/table")
    ) == [1, 2, 3]
    with pytest.raises(InputError, match="already extracted"):
        run_extract("08-03")


def test_jdbc_read_is_partitioned_and_uses_env_credentials(monkeypatch):
    source = JdbcTable("jdbc:mysql://db.invalid/shipping", "shipments", splits=4)
    mock_spark = MagicMock()
    monkeypatch.delenv(source.user_variable, raising=False)
    with pytest.raises(InputError, match=source.user_variable):
        source.read(mock_spark)

    # Dummy credentials, for this test only.
    monkeypatch.setenv(source.user_variable, "reader")
    monkeypatch.setenv(source.password_variable, "not-a-password")
    mock_options = mock_spark.read.format.return_value.options
    mock_load = mock_options.return_value.load
    mock_load.return_value.first.return_value = (10, 99)
    source.read(mock_spark)
    assert (
        mock_options.call_args.kwargs.items()
        >= dict(user="reader", password="not-a-password").items()
    )
    assert mock_load.call_args.kwargs == dict(
        dbtable="shipments",
        partitionColumn="id",
        lowerBound=10,
        upperBound=100,
        numPartitions=4,
    )


def test_shard_union_matches_columns_by_name_and_reports_invalid_shard(spark, tmp_path):
    due_request = dict(
        client_id="C1",
        sr_type="FA_RVP",
        status="Lost",
        tier="Express",
        service_completion_date=at("08-21"),
    )
    requests = make_arrow_table(
        "requests", [dict(sr_id=1, **due_request), dict(sr_id=2)]
    )
    shard_tables = {
        "plain": requests,
        "empty": requests.slice(0, 0),
        "older": requests.select(requests.column_names[::-1]).drop_columns("tier"),
        "broken": requests.drop_columns("status"),
    }
    for name, shard in shard_tables.items():
        pq.write_table(shard, tmp_path / name)

    def union_shards(*shards: str) -> list[tuple]:
        return collect_sorted_rows(
            extract.shard_union(spark, str(tmp_path), shards=shards, run_date=RUN_DATE)
        )

    assert union_shards("plain", "empty", "older") == [
        (1, 0, "C1", "FA_RVP", "Lost", "Express"),
        (1, 2, "C1", "FA_RVP", "Lost", None),
    ]
    with pytest.raises(InputError, match="shard 1 .*absent.* cannot be read"):
        union_shards("plain", "absent")
    with pytest.raises(InputError, match="shard 0 .* status is missing"):
        union_shards("broken")


def test_snapshot_of_overlapping_shards_is_partitioned_by_day_and_fails_health_check(
    spark, tmp_path, out
):
    for shard, created_at in (("east", at("08-21")), ("west", None)):
        pq.write_table(
            make_arrow_table(
                "creation_failures", [dict(id=1, created_at=created_at, day=RUN_DATE)]
            ),
            tmp_path / shard,
        )
    extract.table_snapshot(
        spark,
        str(tmp_path),
        str(out),
        table="creation_failures",
        shards=["east", "west"],
    )
    snapshot_dir = out / "table_snapshot"
    assert (snapshot_dir / "creation_failures.parquet/day=2023-08-21").is_dir()
    with pytest.raises(InputError, match="onto itself"):
        extract.table_snapshot(
            spark, f"file:{snapshot_dir}/", str(out), table="creation_failures"
        )
    health_df = compute_table_health(
        read_table(spark, str(snapshot_dir), "creation_failures"), "creation_failures"
    )
    assert collect_sorted_rows(
        health_df, "row_count", "incomplete_rows", "clashing_keys"
    ) == [(2, 1, 1)]


def test_health_check_allows_exact_duplicate_events_and_flags_conflicts(table):
    common_fields = dict(sr_id=1, created_at=at("08-01"))
    rows = [
        dict(event_id=1),
        dict(event_id=1),
        dict(event_id=2, status="hub"),
        dict(event_id=2, location="hub"),
    ]
    health_df = compute_table_health(
        table("tracking_events", *(row | common_fields for row in rows)),
        "tracking_events",
    )
    assert collect_sorted_rows(health_df) == [("tracking_events", 4, 0, 1)]


def test_daily_tables_are_discovered_by_name_and_reloaded_by_day(spark, tmp_path, out):
    logs_dir = tmp_path / "logs_20200101"
    logs_dir.mkdir()

    def write_log(name: str, *ids: int) -> None:
        log_table = make_arrow_table(
            "creation_failures",
            [dict(id=n, tracking_id="T", created_at=at("08-01 23:00")) for n in ids],
        )
        pq.write_table(log_table.drop_columns("day"), logs_dir / name)

    write_log("creation_failures_20230801", 1, 2)
    write_log("creation_failures_20230802.parquet", 3)
    write_log("creation_failures_20230802_backup", 4)
    first_day_row = (date(2023, 8, 1), "20230801", 2, 1, 0, 2)
    loaded_df = extract.daily_tables_consolidation(spark, str(logs_dir), str(out))
    assert collect_sorted_rows(loaded_df) == [
        first_day_row,
        (date(2023, 8, 2), "20230802", 1, 1, 1, 3),
    ]

    write_log("creation_failures_20230802.parquet")
    reloaded_df = extract.daily_tables_consolidation(
        spark, str(logs_dir), str(out), days=[date(2023, 8, 2)]
    )
    assert collect_sorted_rows(reloaded_df) == [first_day_row]
    assert (
        read_table(
            spark, str(out / "daily_tables_consolidation"), "creation_failures"
        ).count()
        == 2
    )
    with pytest.raises(InputError, match="2023-08-03"):
        extract.daily_tables_consolidation(
            spark, str(logs_dir), str(out), days=[date(2023, 8, 3)]
        )


def test_dump_merge_is_idempotent(spark, store, tmp_path, out):
    lines = [
        "id\ttracking_id\tstate\tupdated_at",
        "1\tT1\tearlier line\t2023-08-03 00:00:00",
        "1\tNULL\tlater line\t2023-08-03 00:00:00",
        "2\tT2\tsame time\t2023-08-02 00:00:00",
        "3\tANNULLED\t\tNULL",
        "4\tT4\tno such day\t2023-02-30 00:00:00",
    ]
    (tmp_path / "dump.tsv").write_text("\n".join(lines))
    files = [str(tmp_path / "dump.tsv")]
    input_dir = store(
        shipments=[
            dict(
                id=n,
                tracking_id="old",
                state="old",
                vendor_id=7,
                updated_at=at("08-02"),
            )
            for n in (1, 2)
        ]
    )
    merged_df = dumps.state_dump_merge(spark, input_dir, str(out), files=files)
    assert collect_sorted_rows(merged_df, "id", "tracking_id", "state", "action") == [
        (1, None, "later line", "updated"),
        (2, "old", "old", "kept"),
        (3, "ANNULLED", "", "inserted"),
    ]
    version_dir = get_current_version(spark, str(out / "state_dump_merge"))
    assert collect_as_dict(
        read_table(spark, version_dir, "shipments"), "id", "vendor_id"
    ) == {1: 7, 2: 7, 3: None}
    assert read_parquet_rows(Path(version_dir) / "quarantine.parquet") == [
        dict(line_id=6, file_name="dump.tsv", raw_line=lines[-1])
    ]
    rerun_df = dumps.state_dump_merge(spark, version_dir, str(out), files=files)
    assert collect_sorted_rows(rerun_df) == [
        (*row[:-1], "kept") for row in collect_sorted_rows(merged_df)
    ]


@pytest.mark.parametrize("one_per_file", [False, True])
def test_landing_parses_or_quarantines_documents(
    spark, store, tmp_path, out, one_per_file
):
    shipment = {"shipmentItems": [{}, 3], "payment": {"totalAmount": {"value": 12.5}}}
    valid_body = json.dumps(
        {
            "payload": {
                "serviceRequest": {
                    "status": "Lost",
                    "serviceRequestData": {"shipment": shipment},
                }
            }
        }
    )
    # The malformed responses are synthetic test data.
    bodies = {"a+b%2F1": valid_body, "cut": valid_body[:-1], "array": '{"payload":[]}'}
    landing_dir = tmp_path / "landed"
    landing_dir.mkdir()
    if one_per_file:
        for name, body in bodies.items():
            (landing_dir / f"{name}.json").write_text(body)
    else:
        (landing_dir / "answers.txt").write_text(
            "".join(f"{name}\t{body}\n" for name, body in bodies.items())
        )
    index_dir = store(
        tracking_index=[
            dict(tracking_id=tracking_id) for tracking_id in ("cut", "silent")
        ]
    )
    expected_ids_path = f"{index_dir}/tracking_index.parquet"

    summary_df = landing.document_landing(
        spark,
        str(landing_dir),
        str(out),
        one_per_file=one_per_file,
        expected_ids=expected_ids_path,
    )
    assert collect_sorted_rows(
        summary_df, "tracking_id", "verdict", "status", "item_count", "total_amount"
    ) == [
        ("a b/1", "ok", "Lost", 2, Decimal("12.50")),
        ("array", "wrong_shape", None, None, None),
        ("cut", "corrupt", None, None, None),
        ("silent", "missing", None, None, None),
    ]
    quarantine_dir = (
        Path(get_current_version(spark, str(out / "document_landing")))
        / "part=quarantine"
    )
    raw_texts = {
        row["tracking_id"]: row["raw_text"] for row in read_parquet_rows(quarantine_dir)
    }
    assert raw_texts == {"cut": bodies["cut"], "array": bodies["array"], "silent": None}


def test_event_compaction_is_idempotent(spark, store, out):
    scans = [
        (2, at("08-01"), "08-01 10:00"),
        (1, at("08-01"), "08-02 10:00"),
        *[(3, None, "08-03")] * 2,
        (4, None, "08-03"),
    ]
    input_dir = store(
        tracking_events=[
            dict(event_id=n, sr_id=1, event_time=event_time, created_at=at(created_at))
            for n, event_time, created_at in scans
        ]
    )
    assert collect_as_dict(
        events.event_compaction(spark, input_dir, str(out)), "event_id", "copies"
    ) == {2: 2, 3: 2, 4: 1}
    version_dir = get_current_version(spark, str(out / "event_compaction"))
    assert sorted(path.name for path in Path(version_dir).glob("*/day=*")) == [
        "day=2023-08-01",
        "day=2023-08-03",
    ]
    assert collect_as_dict(
        events.event_compaction(spark, version_dir, str(out)), "event_id", "copies"
    ) == {2: 1, 3: 1, 4: 1}


def test_milestone_upsert_handles_late_events_reruns_and_skipped_day(
    spark, tmp_path, out
):
    def append_deliveries(*rows: tuple) -> None:
        delivery_events = [
            dict(
                sr_id=n,
                status="ShipmentDelivered",
                event_time=at(event_time),
                created_at=at(created_at),
            )
            for n, event_time, created_at in rows
        ]
        append_table_file(tmp_path, "tracking_events", delivery_events)

    def run_upsert(day: int):
        return events.milestone_upsert(
            spark, str(tmp_path), str(out), run_date=date(2023, 8, day)
        )

    append_deliveries(
        (1, "08-05", "08-05"), (2, "08-05", "08-05"), (3, "08-10", "08-10")
    )
    assert collect_as_dict(run_upsert(10), "sr_id", "action") == {
        1: "kept",
        2: "kept",
        3: "inserted",
    }
    append_deliveries((1, "08-04", "08-11"), (2, "08-06", "08-12"))
    assert collect_as_dict(run_upsert(12), "sr_id", "action") == {
        1: "updated",
        2: "kept",
        3: "kept",
    }
    assert collect_sorted_rows(run_upsert(12)) == [
        (*row, "kept")
        for row in collect_sorted_rows(request_milestones(spark, str(tmp_path)))
    ]


def test_milestone_upsert_writes_only_changed_rows_and_recovers_from_failure(
    spark, tmp_path, out, monkeypatch
):
    def make_delivery(sr_id: int, event_time: str, created_at: str) -> dict:
        return dict(
            sr_id=sr_id,
            status="ShipmentDelivered",
            event_time=at(event_time),
            created_at=at(created_at),
        )

    def run_upsert(day: int):
        return events.milestone_upsert(
            spark, str(tmp_path), str(out), run_date=date(2023, 8, day)
        )

    append_table_file(
        tmp_path,
        "tracking_events",
        [make_delivery(n, "08-05", "08-05") for n in range(50)],
    )
    run_upsert(10)
    append_table_file(
        tmp_path,
        "tracking_events",
        [make_delivery(1, "08-04", "08-11"), make_delivery(2, "08-06", "08-11")],
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(events, "publish_details", lambda *args, **kwargs: 1 / 0)
        run_upsert(11)
    written_rows = read_parquet_rows(
        Path(get_current_version(spark, str(out / "milestone_upsert/milestones")))
    )
    assert [row["sr_id"] for row in written_rows] == [1]
    assert collect_sorted_rows(run_upsert(12)) == [
        (*row, "kept")
        for row in collect_sorted_rows(request_milestones(spark, str(tmp_path)))
    ]


def test_landing_quarantines_entire_line_without_valid_id(spark, tmp_path, out):
    # The error page is synthetic test data.
    response = '{"payload":{"serviceRequest":{"status":"Lost"}}}'
    lines_without_id = [
        '<div style="width:100%">\tSorry',
        "\t</div>",
        "100%\tdown",
        response,
    ]
    (tmp_path / "landed.txt").write_text(
        "\n".join([f"A%201\t{response}", "B\t<html>", *lines_without_id])
    )
    summary_df = landing.document_landing(spark, str(tmp_path / "landed.txt"), str(out))
    assert collect_sorted_rows(summary_df, "tracking_id", "verdict") == [
        ("A 1", "ok"),
        ("B", "corrupt"),
        *[(None, "corrupt")] * 4,
    ]
    quarantine_dir = Path(
        get_current_version(spark, str(out / "document_landing")), "part=quarantine"
    )
    assert {row["raw_text"] for row in read_parquet_rows(quarantine_dir)} == {
        "<html>",
        *lines_without_id,
    }


def test_landing_reads_input_once(spark, store, tmp_path, out):
    response = json.dumps(
        {"payload": {"serviceRequest": {"status": "Lost"}}, "padding": "x" * 10_000}
    )
    landing_file = tmp_path / "landed.txt"
    landing_file.write_text("".join(f"T{n}\t{response}\n" for n in range(200)))
    expected_ids_path = (
        store(tracking_index=[dict(tracking_id=f"T{n}") for n in range(201)])
        + "/tracking_index.parquet"
    )
    bytes_read = measure_bytes_read(
        spark,
        lambda: landing.document_landing(
            spark, str(landing_file), str(out), expected_ids=expected_ids_path
        ),
    )
    assert 1 <= bytes_read / landing_file.stat().st_size < 1.5


@pytest.mark.parametrize(
    "lines, asked, verdicts",
    [
        ([], [], []),
        ([], ["A", "A", None], [("A", "missing")]),
        (["A\t{}", "A\t{}"], ["A", "A"], [("A", "wrong_shape")] * 2),
        (
            ["A\t", "no id"],
            ["", "A", None],
            [("", "missing"), ("A", "missing"), (None, "corrupt")],
        ),
        (
            ['A\t{"payload":{"serviceRequest":{}}}'],
            ["a"],
            [("A", "ok"), ("a", "missing")],
        ),
    ],
)
def test_landing_quarantines_id_without_response_once(
    spark, store, tmp_path, out, lines, asked, verdicts
):
    # The malformed responses are synthetic test data.
    (tmp_path / "landed.txt").write_text("\n".join(lines))
    expected_ids_path = (
        store(tracking_index=[dict(tracking_id=tracking_id) for tracking_id in asked])
        + "/tracking_index.parquet"
    )
    summary_df = landing.document_landing(
        spark, str(tmp_path / "landed.txt"), str(out), expected_ids=expected_ids_path
    )
    assert collect_sorted_rows(summary_df, "tracking_id", "verdict") == verdicts
    version_dir = Path(get_current_version(spark, str(out / "document_landing")))
    assert all(
        (row["part"] == "accepted") == (row["verdict"] == "ok")
        for row in read_parquet_rows(version_dir)
    )
    schemas = [pq.read_schema(path) for path in version_dir.glob("*/*.parquet")]
    assert all(schema == schemas[0] for schema in schemas)
