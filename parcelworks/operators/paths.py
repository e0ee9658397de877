"""All-pairs shortest paths in a weighted directed graph."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import (
    discard,
    materialize_with_count,
    materialize_with_metrics,
)
from parcelworks.session import register_pickle_by_value

# Graphs with up to this many edges (about 12 MB) are broadcast.
MAX_BROADCAST_EDGES = 500_000


def _search_from_origins(
    graph: Broadcast, origins: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shortest paths from each of a task's origins, given as indices into the graph's node array."""
    nodes, sources, targets, edge_costs = graph.value
    for origin in (index for batch in origins for index in batch.column(0).to_pylist()):
        costs = np.full(len(nodes), np.iinfo("int64").max)
        hops = np.full(len(nodes), -1, "int32")
        costs[origin] = hops[origin] = depth = 0
        while (frontier := hops[sources] == depth).any():
            previous_costs, depth = costs.copy(), depth + 1
            np.minimum.at(
                costs,
                targets[frontier],
                previous_costs[sources[frontier]] + edge_costs[frontier],
            )
            hops[costs < previous_costs] = depth
        reachable = np.flatnonzero(hops > 0)
        columns = [
            nodes.take(np.full_like(reachable, origin)),
            nodes.take(reachable),
            costs[reachable],
            hops[reachable],
        ]
        yield pa.record_batch(columns, ["origin", "destination", "cost", "hops"])


def _search_per_origin(one_hop_df: DataFrame) -> DataFrame:
    spark = one_hop_df.sparkSession
    sources, targets, costs = one_hop_df.drop("hops").toArrow().columns
    endpoints = pa.concat_arrays([*sources.chunks, *targets.chunks]).dictionary_encode()
    graph = spark.sparkContext.broadcast(
        (
            endpoints.dictionary,
            *endpoints.indices.to_numpy().reshape(2, -1),
            costs.to_numpy(),
        )
    )
    register_pickle_by_value(__name__)
    return spark.range(len(endpoints.dictionary)).mapInArrow(
        partial(_search_from_origins, graph), one_hop_df.schema
    )


def _extend_by_joins(one_hop_df: DataFrame) -> DataFrame:
    next_hop_df = one_hop_df.drop("hops").toDF("destination", "next_stop", "next_cost")
    paths_df = one_hop_df
    for hops in itertools.count(2):
        extended_df = (
            join_skewed(
                paths_df.filter(col("hops") == hops - 1), next_hop_df, ["destination"]
            )
            .filter("origin != next_stop")
            .select("origin", "next_stop", col("cost") + col("next_cost"), lit(hops))
        )
        # Break cost ties in favour of existing paths, which have fewer hops than new ones.
        is_existing = col("hops") < hops
        existing_is_best = F.min(when(is_existing, col("cost"))) == F.min("cost")
        best_df = (
            paths_df.union(extended_df)
            .groupBy("origin", "destination")
            .agg(
                F.min("cost").alias("cost"),
                when(existing_is_best, F.min("hops")).otherwise(hops).alias("hops"),
            )
        )
        previous_df, (paths_df, metrics) = paths_df, materialize_with_metrics(
            best_df, improved=count_if(~is_existing)
        )
        if previous_df is not one_hop_df:
            discard(previous_df)
        if not metrics["improved"]:
            return paths_df


def shortest_paths(
    edges_df: DataFrame, max_broadcast_edges: int = MAX_BROADCAST_EDGES
) -> DataFrame:
    """Return ``origin``, ``destination``, minimum ``cost`` and fewest ``hops`` at that cost for each connected pair.

    ``edges_df`` is (origin, destination, cost), with no duplicate edges or self-loops and non-negative integer costs.
    Each iteration extends by one hop only the paths that just improved. A graph with at most ``max_broadcast_edges``
    edges is broadcast and each task searches from a subset of the origins; larger graphs use one join per hop.
    """
    edges_df, edge_count = materialize_with_count(
        edges_df.toDF("origin", "destination", "cost")
    )
    one_hop_df = edges_df.withColumn("hops", lit(1))
    return (
        _search_per_origin(one_hop_df)
        if 0 < edge_count <= max_broadcast_edges
        else _extend_by_joins(one_hop_df)
    )
