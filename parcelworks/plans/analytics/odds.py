"""Probability that a request in a given status ends up delivered, returned, lost or cancelled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, lit

from parcelworks.operators.lineage import materialize
from parcelworks.operators.walks import compute_total_flow, normalize_edge_weights
from parcelworks.plans.events import get_status_transitions
from parcelworks.sources.tables import read_table
from parcelworks.vocabulary import FINAL_STATUSES


def compute_outcome_probabilities(
    events: DataFrame, outcomes: Sequence[str] = FINAL_STATUSES
) -> DataFrame:
    """Compute the absorption ``probability`` for each status and reachable outcome.

    Observed transitions are modeled as an absorbing Markov chain. Each request counts once per distinct transition,
    so heavily rescanned requests do not skew the weights. Probability 1.0 is propagated backward from each outcome.
    """
    transitions = get_status_transitions(events).filter(
        (col("from_status") != col("to_status")) & ~col("from_status").isin(*outcomes)
    )
    counts = materialize(
        transitions.groupBy("from_status", "to_status").agg(
            count_distinct("sr_id").alias("requests")
        )
    )
    reversed_edges = normalize_edge_weights(counts, "from_status", "requests").select(
        "to_status", "from_status", "share"
    )
    observed_outcomes = (
        counts.filter(col("to_status").isin(*outcomes)).select("to_status").distinct()
    )
    probabilities = compute_total_flow(
        reversed_edges, observed_outcomes.select("to_status", "to_status", lit(1.0))
    )
    return probabilities.toDF("status", "outcome", "probability").filter(
        ~col("status").isin(*outcomes)
    )


def status_outcome_odds(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate outcome probabilities for each status from the observed status transitions."""
    return compute_outcome_probabilities(
        read_table(spark, input_dir, "tracking_events")
    )
