"""Tests that each job with a reference SQL query returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from parcelworks import presets
from parcelworks.catalog import Job, discover_jobs
from parcelworks.crosscheck import load_reference_sql
from tests.support import assert_matches_sql, connect_duckdb

# Jobs that cannot be expressed in SQL or do not read the store tables. Each has its own tests.
WITHOUT_SQL = {
    "approx_delivery_quantiles",
    "approx_heavy_scan_sources",
    "approx_missing_downstream",
    "approx_weekly_hub_parcels",
    "command_delivery",
    "daily_report_run",
    "daily_tables_consolidation",
    "dispatch_replay_commands",
    "document_fetch",
    "document_landing",
    "hub_fastest_routes",
    "hub_importance",
    "hub_volume_forecast",
    "late_delivery_model",
    "return_risk_model",
    "rollback_run",
    "shard_union",
    "status_outcome_odds",
    "status_rollback_commands",
    "transit_time_model",
    "weight_anomalies",
}
JOBS = discover_jobs()
# Streaming jobs are compared with their reference SQL in test_streaming, using out-of-order input.
BATCH_JOBS = sorted(
    name for name in JOBS.keys() - WITHOUT_SQL if not name.startswith("stream_")
)


def get_reference_sql(job: Job) -> str:
    return getattr(
        inspect.getmodule(job), f"{job.__name__.upper()}_SQL", None
    ) or load_reference_sql(job.__name__)


@pytest.fixture(scope="module")
def comparisons(request, spark, dirty_dir):
    """Yield a comparison future per selected job. They run concurrently because a small job uses only one core."""

    def compare_with_sql(name: str) -> int:
        result_df = getattr(presets, name, JOBS[name])(spark, dirty_dir)
        return assert_matches_sql(
            result_df, connect_duckdb(dirty_dir), get_reference_sql(JOBS[name])
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(compare_with_sql, name) for name in selected_jobs}
    pool.shutdown(cancel_futures=True)


def test_sql_files_are_in_same_directory_as_their_jobs():
    for path in Path(presets.__file__).parent.rglob("*.sql"):
        assert Path(inspect.getfile(JOBS[path.stem])).parent == path.parent
