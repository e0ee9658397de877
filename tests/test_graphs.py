"""Compare graph jobs with local reference implementations, covering both strategies where a job has two."""

import random
from collections import Counter, defaultdict
from itertools import pairwise
from statistics import median_low

import numpy as np
import pytest

from parcelworks.operators import components
from parcelworks.operators.paths import shortest_paths
from parcelworks.operators.walks import compute_total_flow
from parcelworks.plans.analytics.odds import status_outcome_odds
from parcelworks.plans.network.lanes import hub_fastest_routes, hub_importance
from parcelworks.plans.network.rebookings import cluster_shipments, trace_rebookings
from parcelworks.vocabulary import FINAL_STATUSES
from tests.support import (
    at,
    collect_as_dict,
    connect_duckdb,
    collect_sorted_rows,
    spark_settings,
)


def floyd_warshall(edges: dict[tuple, int]) -> list[tuple]:
    """Compute all-pairs shortest paths, using a small per-hop penalty to break cost ties by fewest hops."""
    nodes = sorted({node for edge in edges for node in edge})
    distances = np.full((len(nodes), len(nodes)), np.inf)
    for (origin, destination), cost in edges.items():
        distances[nodes.index(origin), nodes.index(destination)] = cost * 1000 + 1
    for k in range(len(nodes)):
        distances = np.minimum(distances, distances[:, [k]] + distances[[k], :])
    return [
        (nodes[i], nodes[j], *divmod(int(distances[i, j]), 1000))
        for i, j in np.argwhere(distances < np.inf)
        if i != j
    ]


def test_connected_components_of_chain_and_star_over_multiple_iterations(
    spark, monkeypatch
):
    chain = random.Random(1).sample(range(-500, 500), 200)
    edges = [
        *pairwise(chain),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    monkeypatch.setattr(components, "BATCHES_PER_CHUNK", 1)
    with spark_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "32"}):
        assignments = collect_sorted_rows(
            components.connected_components(
                spark.createDataFrame(edges, "a long, b long")
            )
        )
    nodes_by_component = defaultdict(list)
    for node, component in assignments:
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        sorted(chain),
        list(range(1000, 1100)),
        [2000, 2001],
    ]


def test_shipments_cluster_only_on_matching_nonempty_values_in_same_column(table):
    match_keys = [
        ("T1", "R1"),
        ("T1", "R2"),
        ("T2", "R2"),
        ("R1", "T1"),
        ("", ""),
        ("", ""),
        (None, None),
        (None, None),
    ]
    rows = (
        dict(id=n, tracking_id=tracking_id, merchant_reference_id=reference_id)
        for n, (tracking_id, reference_id) in enumerate(match_keys)
    )
    assert collect_sorted_rows(cluster_shipments(table("shipments", *rows))) == [
        *((n, 0, 3) for n in range(3)),
        *((n, n, 1) for n in range(3, 8)),
    ]


def test_trace_rebookings_handles_deep_chains_and_cycles(table):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 18)},
        50: 50,
        51: 999,
        60: 61,
        61: 62,
        62: 60,
        63: 60,
    }
    rows = (
        dict(sr_id=n, parent_sr_id=parent, created_at=at("08-01"))
        for n, parent in parents.items()
    )
    assert collect_sorted_rows(
        trace_rebookings(table("requests", *rows)),
        "sr_id",
        "root_sr_id",
        "depth",
        "in_cycle",
    ) == [
        *((n, 0, n, False) for n in range(18)),
        *((n, n, 0, False) for n in (50, 51)),
        *((n, None, None, True) for n in range(60, 64)),
    ]


@pytest.mark.parametrize("max_broadcast_edges", [1000, 0])
def test_shortest_paths_with_ties_and_zero_cost_edges(spark, max_broadcast_edges):
    rng = random.Random(2)
    edges = {
        tuple(rng.sample("abcdefghij", 2)): rng.randrange(4) for _ in range(30)
    } | {("x", "y"): 7}
    edges_df = spark.createDataFrame(
        [(*edge, cost) for edge, cost in edges.items()], "a string, b string, cost long"
    )
    assert collect_sorted_rows(
        shortest_paths(edges_df, max_broadcast_edges)
    ) == floyd_warshall(edges)


def test_total_flow_converges_on_cyclic_graph(spark):
    edges_df = spark.createDataFrame(
        [
            ("a", "b", 0.1),
            ("b", "a", 0.01),
            ("b", "c", 0.5),
            ("d", "e", 1.0),
            ("e", "d", 1.0),
        ]
    )
    seeds_df = spark.createDataFrame([("a", "first", 1.0), ("c", "second", 2.0)])
    flow_df = compute_total_flow(edges_df, seeds_df, tolerance=1e-7)
    expected = {
        ("a", "first"): 1 / 0.999,
        ("b", "first"): 0.1 / 0.999,
        ("c", "first"): 0.05 / 0.999,
        ("c", "second"): 2,
    }
    assert {
        (node, kind): amount for node, kind, amount in flow_df.collect()
    } == pytest.approx(expected, rel=1e-7)


def query_lane_trips(input_dir: str) -> list[tuple]:
    distinct_trips_sql = (
        "(SELECT DISTINCT * FROM route_events WHERE from_hub <> to_hub)"
    )
    return (
        connect_duckdb(input_dir)
        .sql(
            f"SELECT from_hub, to_hub, epoch(arrived_at - left_at) FROM {distinct_trips_sql}"
        )
        .fetchall()
    )


def test_fastest_routes_match_floyd_warshall(spark, dirty_dir):
    durations = defaultdict(list)
    for origin, destination, seconds in query_lane_trips(dirty_dir):
        if seconds is not None and seconds > 0:
            durations[origin, destination].append(int(seconds))
    medians = {lane: median_low(seconds) for lane, seconds in durations.items()}
    assert collect_sorted_rows(hub_fastest_routes(spark, dirty_dir)) == floyd_warshall(
        medians
    )


def test_hub_importance_matches_pagerank_stationary_distribution(spark, dirty_dir):
    trips = query_lane_trips(dirty_dir)
    hubs = sorted({hub for trip in trips for hub in trip[:2]})
    weights = np.zeros((len(hubs), len(hubs)))
    for origin, destination, _ in trips:
        weights[hubs.index(origin), hubs.index(destination)] += 1
    transition_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = 0.85 * transition_weights / transition_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(hubs)
    ranks_df = hub_importance(spark, dirty_dir)
    assert collect_as_dict(ranks_df, "hub", "score") == pytest.approx(
        dict(zip(hubs, np.linalg.matrix_power(transition_matrix, 256)[0])), rel=1e-9
    )
    assert collect_as_dict(ranks_df, "hub", "inbound_trips") == dict(
        zip(hubs, weights.sum(axis=0))
    )


def test_outcome_odds_match_markov_chain_absorption_probabilities(spark, dirty_dir):
    histories = connect_duckdb(dirty_dir).sql("""
        SELECT list(status ORDER BY event_time, status)
        FROM (SELECT DISTINCT sr_id, event_time, status FROM tracking_events)
        WHERE event_time IS NOT NULL AND status IS NOT NULL
        GROUP BY sr_id
    """)
    transition_counts = Counter(
        transition
        for (statuses,) in histories.fetchall()
        for transition in set(pairwise(statuses))
        if transition[0] != transition[1]
    )
    states = sorted(
        {status for transition in transition_counts for status in transition}
    )
    count_matrix = np.array(
        [
            [
                0 if src in FINAL_STATUSES else transition_counts[src, dst]
                for dst in states
            ]
            for src in states
        ],
        float,
    )
    count_matrix += np.diag(~count_matrix.any(axis=1))
    limiting_matrix = np.linalg.matrix_power(
        count_matrix / count_matrix.sum(axis=1, keepdims=True), 2**14
    )
    expected = {
        (states[i], states[j]): limiting_matrix[i, j]
        for i, j in np.argwhere(limiting_matrix > 0)
        if states[i] not in FINAL_STATUSES and states[j] in FINAL_STATUSES
    }
    actual = {
        (status, outcome): probability
        for status, outcome, probability in status_outcome_odds(
            spark, dirty_dir
        ).collect()
    }
    assert actual == pytest.approx(expected, rel=1e-9)
