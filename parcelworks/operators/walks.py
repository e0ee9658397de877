"""Iterative flow propagation over weighted edges until convergence, shared by PageRank and outcome probabilities."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from parcelworks.errors import JobError
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import discard, materialize, materialize_with_metrics

# Materializing costs more than a propagation step, so each pass runs several steps before writing its result.
STEPS_PER_PASS = 12
MAX_PASSES = 1000


def normalize_edge_weights(
    edges_df: DataFrame, source_col: str, weight_col: str
) -> DataFrame:
    """Add ``share``: each edge's weight divided by the total outgoing weight of its source node."""
    totals_df = edges_df.groupBy(source_col).agg(F.sum(weight_col).alias("_leaving"))
    return (
        join_skewed(edges_df, totals_df, [source_col])
        .withColumn("share", col(weight_col) / col("_leaving"))
        .drop("_leaving")
    )


def _propagate_step(flow_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Propagate the residual (``moving``) one hop. Self-loops marked ``stays`` retain each node's ``amount``."""
    contribution = col("moving") * col("share")
    grouped_by_target = join_skewed(flow_df, edges_df, ["node"]).groupBy(
        col("target").alias("node"), "kind"
    )
    return grouped_by_target.agg(
        F.sum(when(col("stays"), col("amount")).otherwise(contribution)).alias(
            "amount"
        ),
        F.sum(contribution).alias("moving"),
    )


def compute_total_flow(
    edges_df: DataFrame, seeds_df: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Return the total ``amount`` of each ``kind`` that reaches each ``node``, including its seed amount.

    ``seeds_df`` is (node, kind, amount). ``edges_df`` is (node, target, share), one row per pair: a node's inflow is
    multiplied by the share and propagated to the target. Both are read more than once, so they should be materialized.

    Each step is a join and an aggregation. Iteration stops once a step changes no amount by more than the relative
    ``tolerance``. Only the latest materialized pass is kept.
    """
    edges_df = edges_df.toDF("node", "target", "share")
    seeds_df = seeds_df.toDF("node", "kind", "amount")
    nodes_df = seeds_df.select("node").union(edges_df.select("target")).distinct()
    self_loops_df = nodes_df.select("node", "node", lit(0.0), lit(True))
    edges_df = materialize(
        edges_df.withColumn("stays", lit(False)).union(self_loops_df)
    )
    materialized_df = materialize(seeds_df.withColumn("moving", col("amount")))
    for _ in range(MAX_PASSES):
        flow_df = materialized_df
        for _ in range(STEPS_PER_PASS):
            flow_df = _propagate_step(flow_df, edges_df)
        flow_df, metrics = materialize_with_metrics(
            flow_df, changing=count_if(col("moving") > col("amount") * tolerance)
        )
        discard(materialized_df)
        materialized_df = flow_df
        if not metrics["changing"]:
            return flow_df.drop("moving")
    raise JobError(
        f"the flow has not died out after {MAX_PASSES * STEPS_PER_PASS} steps"
    )
