"""Tests for clustering by LSH band, using synthetic 1-D points that match if their distance is at most 1."""

import itertools

import numpy as np
import pytest

from parcelworks.llm import linking
from tests.llm.support import reference_connected_components

POINTS_SCHEMA = "text_key long, place double, bands array<long>, oddness double"


def link(
    spark, points: list[tuple], tile_bytes: int = 160
) -> tuple[dict[int, int], int]:
    """Return the smallest key in each point's connected component, and the total row count across all tiles."""
    tile_row_count = spark.sparkContext.accumulator(0)

    def make_matcher(tile):
        tile_row_count.add(len(tile))
        positions = tile["place"].to_numpy()
        return (
            lambda row, candidates: np.abs(positions[candidates] - positions[row]) <= 1
        )

    df = spark.createDataFrame(points, POINTS_SCHEMA)
    items = df.select("text_key", "place")
    sketches = df.selectExpr("text_key", "bands", "oddness", "1L as bytes")
    components = dict(
        linking.find_duplicate_components(
            items, sketches, make_matcher, tile_bytes
        ).collect()
    )
    min_key_by_component = {
        component: key for key, component in sorted(components.items(), reverse=True)
    }
    return {
        key: min_key_by_component.get(components.get(key), key) for key, *_ in points
    }, tile_row_count.value


def test_skips_comparing_points_already_connected_through_another_bucket(spark):
    centre = (0, 0.0, [1], 0.0)
    outlier = (1, 9.0, [2], 0.0)
    cluster = [(key, 0.5, [1, 2], 1.0) for key in range(2, 2000)]
    components, tile_row_count = link(spark, [centre, outlier, *cluster])
    assert components == dict.fromkeys(range(2000), 0) | {1: 1}
    assert tile_row_count < 2.5 * len(cluster)


def test_first_pass_resolves_large_bucket_with_outlier_pivot(spark):
    cluster = [(key, key / 1000, [1], 1.0) for key in range(1, 3000)]
    components, tile_row_count = link(spark, [(0, 9.0, [1], 0.0), *cluster])
    assert components == dict.fromkeys(range(3000), 1) | {0: 0}
    assert tile_row_count < 3 * len(cluster)


@pytest.mark.parametrize("first_wave", [1, 1000])
def test_connects_all_matches_sharing_a_band_without_false_positives(
    spark, rng, monkeypatch, first_wave
):
    monkeypatch.setattr(linking, "FIRST_WAVE", first_wave)
    points = [
        (key, rng.uniform(0, 150), rng.sample(range(5), 2), rng.random())
        for key in range(150)
    ]
    matching_pairs = [
        (a, b) for a, b in itertools.combinations(points, 2) if abs(a[1] - b[1]) <= 1
    ]
    components, _ = link(spark, points, tile_bytes=32)
    assert all(
        components[a[0]] == components[b[0]]
        for a, b in matching_pairs
        if set(a[2]) & set(b[2])
    )
    reference = reference_connected_components(
        range(150), [(a[0], b[0]) for a, b in matching_pairs]
    )
    assert all(
        reference[key] == reference[min_key] for key, min_key in components.items()
    )
