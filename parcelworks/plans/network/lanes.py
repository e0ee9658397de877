"""Hub network metrics: lane transit times, fastest routes and hub centrality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from parcelworks.functions.times import hours_between, seconds_between
from parcelworks.operators.lineage import materialize
from parcelworks.operators.paths import shortest_paths
from parcelworks.operators.quantiles import cumulative_distribution, quantile
from parcelworks.operators.sets import union_all
from parcelworks.operators.walks import compute_total_flow, normalize_edge_weights
from parcelworks.sources.tables import read_table

LANE_KEYS = ["from_hub", "to_hub"]


def _get_distinct_lane_trips(routes: DataFrame) -> DataFrame:
    return routes.dropna(subset=LANE_KEYS).distinct()


def compute_lane_transit_stats(routes: DataFrame) -> DataFrame:
    """Compute each lane's completed trip count and exact mean, median and 90th percentile transit time in hours."""
    trips = (
        _get_distinct_lane_trips(routes)
        .filter("arrived_at >= left_at")
        .withColumn("hours", hours_between("left_at", "arrived_at"))
    )
    return (
        cumulative_distribution(trips, LANE_KEYS, "hours")
        .groupBy(LANE_KEYS)
        .agg(
            F.sum("frequency").alias("trips"),
            (F.sum(col("hours") * col("frequency")) / F.sum("frequency")).alias(
                "mean_hours"
            ),
            quantile("hours", 50).alias("p50_hours"),
            quantile("hours", 90).alias("p90_hours"),
        )
    )


def find_fastest_routes(routes: DataFrame) -> DataFrame:
    """Compute all-pairs shortest paths between connected hubs, weighting each lane by its median transit time."""
    trips = _get_distinct_lane_trips(routes).filter(
        "from_hub != to_hub and arrived_at > left_at"
    )
    durations = cumulative_distribution(
        trips.withColumn("seconds", seconds_between("left_at", "arrived_at")),
        LANE_KEYS,
        "seconds",
    )
    medians = durations.groupBy(LANE_KEYS).agg(quantile("seconds", 50))
    return shortest_paths(medians).withColumnsRenamed(
        {"cost": "travel_seconds", "hops": "lanes"}
    )


def rank_hubs(routes: DataFrame, damping: float) -> DataFrame:
    """Compute each hub's PageRank, using trip counts as edge weights.

    Teleportation is uniform over all hubs, including from dangling nodes. The ranks are therefore proportional to the
    expected visits of random walks that start once from every hub and terminate instead of teleporting.
    """
    lanes = materialize(
        _get_distinct_lane_trips(routes)
        .filter("from_hub != to_hub")
        .groupBy(LANE_KEYS)
        .agg(count("*").alias("trips"))
    )
    endpoints = union_all(
        [
            lanes.select(col("from_hub").alias("hub")),
            lanes.select(col("to_hub").alias("hub"), "trips"),
        ]
    )
    hubs = endpoints.groupBy("hub").agg(
        zeroifnull(F.sum("trips")).alias("inbound_trips")
    )
    edges = normalize_edge_weights(lanes, "from_hub", "trips").select(
        *LANE_KEYS, col("share") * damping
    )
    visits = compute_total_flow(edges, hubs.select("hub", lit("visits"), lit(1.0)))
    total_visits = visits.agg(F.sum("amount")).scalar()
    return visits.select(
        col("node").alias("hub"), (col("amount") / total_visits).alias("score")
    ).join(hubs, "hub")


def lane_transit_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the exact mean, median and 90th percentile transit time for each hub-to-hub lane."""
    return compute_lane_transit_stats(read_table(spark, input_dir, "route_events"))


def hub_fastest_routes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the fastest route over observed lanes for each connected hub pair, to benchmark promised delivery times."""
    return find_fastest_routes(read_table(spark, input_dir, "route_events"))


def hub_importance(
    spark: SparkSession, input_dir: str, *, damping: float = 0.85
) -> DataFrame:
    """Rank hubs by their PageRank in the parcel flow network."""
    return rank_hubs(read_table(spark, input_dir, "route_events"), damping)
