import json
import os
import shutil
import subprocess
import sys
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from parcelworks import cli, storage
from parcelworks.catalog import discover_jobs
from parcelworks.plans.reports.pickups import PickupLimit, PickupPolicy
from parcelworks.sources.relational import JdbcTable
from parcelworks.streaming.runner import MicroBatchConfig
from tests.support import read_csv_files, read_parquet_rows

PARSER = cli.build_parser(discover_jobs())


def parse_job_args(job_name: str, *options: str):
    return PARSER.parse_args(
        [job_name, "--input-dir", "in", "--output-dir", "out", *options]
    )


@pytest.fixture
def run(spark, out, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)
    return lambda job_name, input_dir, *options: cli.main(
        [job_name, "--input-dir", input_dir, "--output-dir", str(out), *options]
    )


def test_every_job_has_help_text(capsys):
    for name, job in discover_jobs().items():
        with pytest.raises(SystemExit, match="0"):
            PARSER.parse_args([name, "--help"])
        assert job.__doc__.split()[0] in capsys.readouterr().out


def test_package_runs_from_zip_archive(tmp_path):
    archive = shutil.make_archive(
        str(tmp_path / "package"), "zip", Path(cli.__file__).parents[1], "parcelworks"
    )
    command = [sys.executable, "-m", "parcelworks", "--help"]
    help_text = subprocess.check_output(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": archive}, text=True
    )
    assert all(name in help_text for name in discover_jobs())


def test_options_are_parsed_to_job_parameter_types():
    options = parse_job_args(
        "missing_downstream",
        "--carriers",
        "1",
        "2",
        "--since",
        "2023-06-09 21:00",
        "--run-date",
        "2023-08-21",
    )
    assert (options.carriers, options.since, options.run_date) == (
        [1, 2],
        datetime(2023, 6, 9, 21),
        date(2023, 8, 21),
    )
    assert parse_job_args(
        "stream_latest_status", "--pace", '{"every": 30}'
    ).pace == MicroBatchConfig(every=timedelta(seconds=30))
    assert parse_job_args(
        "work_list_validation", "--files", '{"ids": ["a.csv"]}'
    ).files == {"ids": ("a.csv",)}
    assert parse_job_args(
        "shard_union", "--shards", "a", '{"url": "u", "table": "t"}'
    ).shards == ["a", JdbcTable("u", "t")]
    assert (
        parse_job_args(
            "unrecovered_failures", "--client", "C1", "--no-raise-if-empty"
        ).raise_if_empty
        is False
    )
    policy = json.dumps(
        {"default": {"attempts": 3, "lookback_days": 9}, "exempt_merchants": []}
    )
    assert parse_job_args(
        "exhausted_pickups", "--policy", policy
    ).policy == PickupPolicy(PickupLimit(3, 9), exempt_merchants=())


@pytest.mark.parametrize(
    "arguments",
    [
        ["promise_at_risk"],
        ["status_rollback", "--ids", "without a run id"],
        ["stuck_requests", "--run-date", "tomorrow"],
        ["exhausted_pickups", "--policy", '{"exempt": []}'],
        ["exhausted_pickups", "--policy", '{"exempt_merchants": "M1"}'],
        ["billing_report", "--cohort", '{"first_day": "2023-08-01"}'],
        [
            "billing_report",
            "--cohort",
            '{"first_day": "2023-08-15", "last_day": "2023-08-01"}',
        ],
    ],
)
def test_rejects_invalid_options(arguments):
    with pytest.raises(SystemExit, match="2"):
        parse_job_args(*arguments)


def test_report_is_written_under_job_name(run, dirty_dir, out):
    assert (
        run("stuck_requests", dirty_dir, "--run-date", "2023-08-21", "--days", "3") == 0
    )
    assert (
        read_csv_files(out / "stuck_requests/csv/day=2023-08-21")[0][1][2]
        == "2023-08-18"
    )


def test_writes_dataframe_result_and_cleans_up_scratch_files(
    spark, run, dirty_dir, out
):
    scratch_path = storage.allocate_scratch_folder(spark, "note")
    storage.write_text(spark, scratch_path, "")
    assert run("link_audit", dirty_dir) == 0
    assert len(read_parquet_rows(out / "link_audit")) == 8
    assert not storage.exists(spark, scratch_path) and storage.exists(
        spark, spark.conf.get("spark.checkpoint.dir")
    )


def test_failed_job_returns_nonzero_exit_code(run, store):
    assert run("unrecovered_failures", store(), "--client", "C1") == 1
    assert run("stuck_requests", f"{store()}/nowhere") == 1
