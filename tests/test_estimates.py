"""Check that approximate results stay within their documented error bounds."""

import math
from datetime import date

import pytest

from parcelworks.operators.frequent import find_heavy_hitters
from parcelworks.plans.estimates import screening, sketches
from tests.support import at, connect_duckdb, collect_sorted_rows


def test_weekly_parcel_counts_are_within_tolerance(spark, dirty_dir):
    exact = connect_duckdb(dirty_dir).sql("""
        WITH seen AS (SELECT DISTINCT location, event_time::DATE AS day, sr_id FROM tracking_events)
        SELECT d.location, d.day, count(DISTINCT sr_id)
        FROM (SELECT DISTINCT location, day FROM seen) d
            JOIN seen s ON s.location = d.location AND s.day BETWEEN d.day - 6 AND d.day
        GROUP BY ALL
        ORDER BY ALL
    """)
    for estimate, expected in zip(
        collect_sorted_rows(sketches.approx_weekly_hub_parcels(spark, dirty_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert estimate == (*expected[:2], pytest.approx(expected[2], rel=0.05, abs=2))


def test_incremental_run_merges_stored_sketches_without_historical_events(
    spark, store, out
):
    def write_scans(day: str, *sr_ids: int) -> str:
        return store(
            tracking_events=[
                dict(sr_id=n, location="MH01", event_time=at(day)) for n in sr_ids
            ]
        )

    sketches.approx_weekly_hub_parcels(spark, write_scans("08-01", 1, 2), str(out))
    weekly_df = sketches.approx_weekly_hub_parcels(
        spark, write_scans("08-07", 2, 3), str(out), days=[date(2023, 8, 7)]
    )
    assert collect_sorted_rows(weekly_df, "day", "parcels_7d") == [
        (date(2023, 8, 1), 2),
        (date(2023, 8, 7), 3),
    ]


def test_delivery_quantiles_are_within_rank_error(spark, dirty_dir):
    exact = connect_duckdb(dirty_dir).sql("""
        SELECT client_id, tier, list_sort(list(epoch(delivered_at - created_at) / 3600))
        FROM requests JOIN (
            SELECT sr_id, min(event_time) AS delivered_at
            FROM tracking_events
            WHERE status = 'ShipmentDelivered'
            GROUP BY sr_id
        ) USING (sr_id)
        WHERE delivered_at >= created_at
        GROUP BY ALL
        ORDER BY ALL
    """)
    estimates = collect_sorted_rows(
        sketches.approx_delivery_quantiles(spark, dirty_dir)
    )
    for estimate, (client, tier, hours) in zip(
        estimates, exact.fetchall(), strict=True
    ):
        assert estimate[:3] == (client, tier, len(hours))
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = max(math.floor((quantile - 0.005) * len(hours)), 1)
            max_rank = math.ceil((quantile + 0.005) * len(hours))
            assert pytest.approx(value) in hours[min_rank - 1 : max_rank]


def test_heavy_scan_sources_are_within_error_bounds(spark, dirty_dir):
    exact = connect_duckdb(dirty_dir).sql("""
        SELECT 'sr_id', sr_id::VARCHAR, count(*) FROM tracking_events GROUP BY ALL
        UNION ALL SELECT 'location', location, count(*) FROM tracking_events WHERE location IS NOT NULL GROUP BY ALL
    """)
    exact_counts = {
        (dimension, item): count for dimension, item, count in exact.fetchall()
    }
    total = sum(
        count for (dimension, _), count in exact_counts.items() if dimension == "sr_id"
    )
    estimates = {
        (dimension, item): estimate
        for dimension, item, estimate in sketches.approx_heavy_scan_sources(
            spark, dirty_dir
        ).collect()
    }
    assert (
        estimates.keys()
        >= {item for item, count in exact_counts.items() if count >= total * 0.01}
        != set()
    )
    assert all(
        exact_counts[item] >= total * 0.005 >= abs(estimate - exact_counts[item])
        for item, estimate in estimates.items()
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 3 = 1 THEN -1 WHEN id % 99 = 0 THEN -2 WHEN id % 201 = 2 THEN -3 ELSE id END AS item"
    heavy_hitters = collect_sorted_rows(
        find_heavy_hitters(
            spark.range(0, 600_000, 1, 20).selectExpr(item_expr), ["item"], share=0.01
        )
    )
    assert heavy_hitters == [
        ("item", "-1", pytest.approx(200_000, abs=750)),
        ("item", "-2", pytest.approx(6061, abs=750)),
    ]


def test_screening_requires_only_compact_bloom_filter(spark, data_dir, tmp_path, out):
    sample_dir = data_dir / "sf0.1"
    connection = connect_duckdb(sample_dir)
    screening.publish_route_bloom_filter(
        spark.read.parquet(str(sample_dir / "route_events.parquet")),
        str(out),
        bits_per_id=16,
    )
    routed_ids = set(
        connection.sql(
            "SELECT tracking_id FROM route_events WHERE tracking_id IS NOT NULL"
        ).fetchall()
    )
    id_bytes = sum(len(tracking_id) for (tracking_id,) in routed_ids)
    assert sum(path.stat().st_size for path in out.rglob("part-*")) < id_bytes / 5

    connection.sql("FROM shipments").write_parquet(str(tmp_path / "shipments.parquet"))
    reported_ids = set(
        collect_sorted_rows(
            screening.approx_missing_downstream(spark, str(tmp_path), summary=str(out))
        )
    )
    missing_ids = (
        set(
            connection.sql(
                "SELECT tracking_id FROM shipments WHERE tracking_id IS NOT NULL"
            ).fetchall()
        )
        - routed_ids
    )
    assert reported_ids <= missing_ids and len(reported_ids) >= 0.98 * len(missing_ids)
