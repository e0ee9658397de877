"""Connected components and root lookup for graphs of numeric ids, in a logarithmic number of iterations.

Every iteration is materialized, so losing an executor recomputes at most part of one iteration.
"""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, count_if, min_by

from parcelworks.operators.joins import join_salted
from parcelworks.operators.lineage import (
    discard,
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from parcelworks.operators.sets import union_all
from parcelworks.session import register_pickle_by_value

# Number of Arrow batches a task processes at once: about a million edges by default.
BATCHES_PER_CHUNK = 100


def _propose_leaders(
    seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each node's candidate leader: the lowest-hash node connected to it within a chunk of edges."""
    while chunk := list(itertools.islice(batches, BATCHES_PER_CHUNK)):
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(chunk).columns]
        )
        # This hash is collision-free on integers.
        ranks, first_indices, inverse = np.unique(
            pd.util.hash_array(endpoints ^ seed).view("int64"), True, True
        )
        nodes = endpoints[first_indices]
        edges = inverse.reshape(2, -1)
        leader = np.arange(len(ranks))
        while (leader[edges[0]] != leader[edges[1]]).any():
            np.minimum.at(leader, leader[edges].max(axis=0), leader[edges].min(axis=0))
            while (leader != leader[leader]).any():
                leader = leader[leader]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[leader], "rank": ranks[leader]}
        )


def _relabel(rows: DataFrame, name: str, leaders_df: DataFrame) -> DataFrame:
    """Replace each node in column ``name`` with its leader, if it has one."""
    joined_df = join_salted(rows, leaders_df.toDF(name, "_leader"), [name], "left")
    return joined_df.withColumn(name, coalesce("_leader", name)).select(*rows.columns)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every non-isolated node of an undirected, two-column edge list.

    A component's id is one of its node ids. Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each
    iteration merges every node into a connected node with a low hash, shrinking the graph by a constant factor
    regardless of topology. A node's edges may span any number of tasks, each of which contracts its local subgraph.
    """
    register_pickle_by_value(__name__)
    edges_df = edges_df.toDF("one", "other")
    leader_dfs, stale_dfs = [], []
    for seed in itertools.count():
        undirected_df = edges_df.where("one != other").selectExpr(
            "least(one, other) as one", "greatest(one, other) as other"
        )
        edges_df, edge_count = materialize_with_count(undirected_df.distinct())
        discard(*stale_dfs)
        stale_dfs = [edges_df]
        if not edge_count:
            break
        candidates_df = edges_df.mapInArrow(
            partial(_propose_leaders, seed), "node long, leader long, rank long"
        )
        leaders_df = materialize(
            candidates_df.groupBy("node").agg(
                min_by("leader", "rank").alias("component")
            )
        )
        leader_dfs.append(leaders_df)
        edges_df = _relabel(_relabel(edges_df, "one", leaders_df), "other", leaders_df)

    components_df = (
        leader_dfs.pop() if leader_dfs else edges_df.toDF("node", "component")
    )
    for leaders_df in reversed(leader_dfs):
        previous_df = components_df
        components_df = materialize(_relabel(leaders_df, "component", components_df))
        discard(leaders_df, previous_df)
    return components_df


def trace_to_roots(edges_df: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for every node in ``edges_df`` (node, parent).

    A root is a parent with no outgoing edge. Nodes in or leading into a cycle get nulls. Pointer jumping doubles the
    distance covered in each iteration. If a pending node could still reach a root, one of its ancestors would have
    resolved in the last iteration, so an iteration that resolves nothing leaves only cycles.
    """
    pending_df = materialize(
        edges_df.toDF("node", "root").selectExpr("*", "1L as depth", "false as ended")
    )
    resolved_dfs = []
    while True:
        ancestors_df = union_all([pending_df, *resolved_dfs]).selectExpr(
            "node as root", "struct(root, depth, ended) as above"
        )
        extended_df = join_salted(
            pending_df, ancestors_df, ["root"], "left"
        ).selectExpr(
            "node",
            "coalesce(above.root, root) as root",
            "depth + coalesce(above.depth, 0) as depth",
            "coalesce(above.ended, true) as ended",
        )
        paths_df, metrics = materialize_with_metrics(
            extended_df, all=count("*"), ended=count_if("ended")
        )
        resolved_dfs.append(paths_df.where("ended"))
        pending_df = paths_df.where("not ended")
        if metrics["ended"] in (0, metrics["all"]):
            return union_all([*resolved_dfs, pending_df.select("node")]).drop("ended")
