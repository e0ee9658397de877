"""Tests for sink guarantees covering reruns, interrupted writes and special characters."""

import random
from datetime import date
from types import SimpleNamespace

import pytest

from parcelworks import storage
from parcelworks.errors import JobError
from parcelworks.sinks.keyed import KeyedTable
from parcelworks.sinks.ledgers import append_ledger, read_ledger
from parcelworks.sinks.outbox import queue_commands, read_outbox
from parcelworks.sinks.reports import CsvFormat, write_csv, write_quoted_csv
from parcelworks.sinks.snapshots import get_current_version, new_version
from parcelworks.sinks.tables import append_new_rows, overwrite_day_partitions
from parcelworks.sources.files import read_quoted_csv
from parcelworks.sources.schemas import LONG, STRING, build_struct
from tests.support import at, read_csv_files, collect_sorted_rows

EDGE_CASE_STRINGS = [
    "a,b",
    'say "hi"',
    '"',
    '""',
    "line\nbreak",
    "cr\r\nlf\r",
    " padded ",
    "back\\slash\\",
    '\\"',
    "#x",
    "箱 😀",
    "NULL",
]


def test_report_is_sorted_standard_csv(table, out):
    failures_df = table(
        "creation_failures",
        *(dict(id=-n, reason=reason) for n, reason in enumerate(EDGE_CASE_STRINGS)),
    ).repartition(3)
    write_csv(
        failures_df, str(out), CsvFormat({"reason": "Why, then?"}, sort_by=["id"])
    )
    files = read_csv_files(out)
    assert all(records[0] == ["Why, then?"] for records in files)
    assert [
        record[0] for records in files for record in records[1:]
    ] == EDGE_CASE_STRINGS[::-1]


def test_each_part_file_has_header_and_empty_rerun_leaves_header_only(spark, out):
    csv_format = CsvFormat({"id": "Id"}, gzip=True, max_rows=4)
    write_csv(spark.range(0, 10, 1, 1), str(out), csv_format)
    assert [(records[0], len(records) - 1) for records in read_csv_files(out)] == [
        (["Id"], 4),
        (["Id"], 4),
        (["Id"], 2),
    ]
    assert {path.suffix for path in out.glob("part-*")} == {".gz"}
    write_csv(spark.range(0), str(out), csv_format)
    assert read_csv_files(out) == [[["Id"]]]


def test_quoted_csv_round_trip(spark, table, out):
    # Generate random strings from characters that CSV libraries often mishandle.
    rng = random.Random(3)
    fuzz_strings = [
        "".join(rng.choices(",\"\\\n\r \t'a\0é", k=rng.randrange(1, 9)))
        for _ in range(2000)
    ]
    texts = [None, "", *EDGE_CASE_STRINGS, *fuzz_strings, '{"k":"v"}\n' * 400_000]
    rows = (
        dict(
            id=n,
            reason=text,
            client_request=text,
            created_at=at("03-12 02:30:00.000007"),
        )
        for n, text in enumerate(texts)
    )
    failures_df = table("creation_failures", *rows)
    write_quoted_csv(failures_df, str(out))
    assert (
        set(read_quoted_csv(spark, str(out), failures_df.schema).collect())
        ^ set(failures_df.collect())
        == set()
    )


def test_partition_overwrite_clears_empty_days_and_preserves_other_partitions(
    table, out
):
    day1, day2, day3 = (date(2023, 8, day) for day in (1, 2, 3))

    def overwrite(
        group_id: str, days_with_data: list[date], target_days: list[date]
    ) -> list[tuple]:
        messages_df = table(
            "outbound_messages",
            *(dict(group_id=group_id, day=day) for day in days_with_data),
        )
        return collect_sorted_rows(
            overwrite_day_partitions(messages_df, str(out), target_days),
            "day",
            "group_id",
        )

    overwrite("old", [day1, day2, day3], [day1, day2, day3])
    original_files = set((out / f"day={day1}").iterdir())
    assert overwrite("new", [day2], [day2, day3]) == [(day1, "old"), (day2, "new")]
    assert overwrite("new", [], [day2]) == [(day1, "old")]
    assert set((out / f"day={day1}").iterdir()) == original_files


def test_append_new_rows_skips_existing_keys_including_null(spark, table, out):
    for body, keys in (("first", ["a", None]), ("second", ["a", "b", None])):
        append_new_rows(
            table(
                "track_documents", *(dict(tracking_id=key, body=body) for key in keys)
            ),
            str(out),
            ["tracking_id"],
        )
    assert collect_sorted_rows(spark.read.parquet(str(out))) == [
        ("a", "first"),
        ("b", "second"),
        (None, "first"),
    ]


def test_ledger_holds_one_outcome_per_id_and_run(spark, out):
    for run_id, outcome in (("1", "rejected"), ("1", "ok"), ("2", "ok")):
        append_ledger(
            spark.sql(
                f"SELECT 'T' AS tracking_id, '{outcome}' AS outcome, '' AS reason"
            ),
            str(out),
            run_id,
        )
    assert collect_sorted_rows(read_ledger(spark, str(out)), "run_id", "outcome") == [
        ("1", "rejected"),
        ("2", "ok"),
    ]


@pytest.mark.parametrize("header", ["Authorization", "X-Api-Key", "x_secret_code"])
def test_outbox_rejects_credential_headers(spark, out, header):
    with pytest.raises(ValueError, match="credential"):
        queue_commands(
            spark.range(1), str(out), "return", {header: "made up for the test"}
        )
    assert read_outbox(spark, str(out)).isEmpty()


def test_uncommitted_version_is_not_visible(spark, out):
    with new_version(spark, str(out), note="good") as published_dir:
        assert get_current_version(spark, str(out)) is None
    with pytest.raises(RuntimeError), new_version(spark, str(out)) as uncommitted_dir:
        storage.write_text(spark, f"{uncommitted_dir}/half", "")
        raise RuntimeError
    assert get_current_version(spark, str(out)) == published_dir
    assert storage.read_completion_details(spark, published_dir) == {"note": "good"}
    with new_version(spark, str(out)) as latest_dir:
        assert latest_dir not in (published_dir, uncommitted_dir)
    assert get_current_version(spark, str(out)) == latest_dir


@pytest.mark.parametrize("rewrite_share", [0, 1000])
def test_keyed_table_applies_upserts_and_deletes_across_compactions(
    spark, out, monkeypatch, rewrite_share
):
    monkeypatch.setattr("parcelworks.sinks.keyed.REWRITE_SHARE", rewrite_share)
    keyed_table, expected = (
        KeyedTable(
            spark, str(out), build_struct(key=LONG, value=STRING), ["key"], max_layers=2
        ),
        {},
    )
    rng = random.Random(4)
    for batch_id in range(6):
        changes = [
            (key, f"batch {batch_id}", rng.random() < 0.3)
            for key in rng.sample(range(12), 6)
        ]
        keyed_table.apply(
            spark.createDataFrame(changes, "key long, value string, deleted boolean"),
            batch_id,
        )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert collect_sorted_rows(keyed_table.read()) == sorted(
            entry for entry in expected.items() if entry[1]
        )

    new_row_df = spark.sql("SELECT 99L AS key, 'x' AS value")
    keyed_table.apply(new_row_df, batch_id=5)
    assert keyed_table.rows_for(new_row_df.select("key")).isEmpty()
    with pytest.raises(JobError, match="checkpoint"):
        keyed_table.apply(new_row_df, batch_id=0)


def test_run_deletes_only_its_own_superseded_layers(spark, out):
    def apply_batches(batch_ids: range) -> set:
        keyed_table = KeyedTable(
            spark, str(out), build_struct(id=LONG), ["id"], max_layers=1
        )
        for batch_id in batch_ids:
            keyed_table.apply(spark.range(batch_id, batch_id + 1), batch_id)
        assert collect_sorted_rows(keyed_table.read()) == [
            (row_id,) for row_id in range(batch_ids.stop)
        ]
        return set(out.iterdir())

    paths_before = apply_batches(range(2))
    paths_after = apply_batches(range(2, 6))
    assert paths_before <= paths_after and len(paths_after - paths_before) == 3
    storage.remove_owned_folders(spark, [str(out)])
    assert out.exists()


def test_partition_values_are_escaped_to_prevent_path_traversal():
    assert (
        storage.build_partition_path(day=date(2023, 8, 21), run="a/../../*")
        == "day=2023-08-21/run=a%2F..%2F..%2F%2A"
    )


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert storage.allocate_scratch_folder(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        storage.allocate_scratch_folder(mock_spark, "x")
