"""Detect parcel routing loops between sorting hubs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    flatten,
    min_by,
    sort_array,
    struct,
    when,
)

from parcelworks.functions.columns import nulls_last, sort_key
from parcelworks.functions.times import seconds_between
from parcelworks.operators.bloom import bloom_prefilter
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize
from parcelworks.sources.tables import read_table


def _find_loop_departures(trips: DataFrame) -> DataFrame:
    """Return each parcel's first ``departure`` from every hub that it revisits (``to_hub``)."""
    endpoints = trips.selectExpr(
        "*", "stack(2, from_hub, true, to_hub, false) as (hub, leaves)"
    )
    hub_visits = endpoints.groupBy("tracking_id", col("hub").alias("to_hub")).agg(
        F.min(when(col("leaves"), struct("place", "left_at"))).alias("departure"),
        F.max(when(~col("leaves"), col("place"))).alias("last_arrival"),
    )
    return hub_visits.filter("last_arrival >= departure.place").drop("last_arrival")


def find_loops(routes: DataFrame, hub_prefix: str) -> DataFrame:
    """Return one row per parcel with a trip back to a sorting hub that it had already left.

    Each row has the ``route``, the counts of trips and revisits (``comebacks``), the first revisited hub (``loop_hub``),
    and the ``seconds_lost`` between the first departure from that hub and the last arrival there. Loops are detected by
    aggregation, so only the trips of looping parcels need to be sorted.
    """
    between_hubs = col("from_hub").startswith(hub_prefix) & col("to_hub").startswith(
        hub_prefix
    )
    trips = routes.dropna(subset=["tracking_id", "left_at"]).filter(between_hubs)
    trips = trips.withColumn(
        "place", sort_key("left_at", "from_hub", "to_hub", *nulls_last("arrived_at"))
    )
    loops = materialize(_find_loop_departures(trips))

    candidate_trips = bloom_prefilter(trips, loops, "tracking_id").distinct()
    is_revisit = col("place") >= col("departure.place")
    last_arrival = F.max(when(is_revisit, col("arrived_at")))
    first_departure = F.min("departure.left_at")
    by_hub = join_skewed(
        candidate_trips, loops, ["tracking_id", "to_hub"], "left"
    ).groupBy("tracking_id", "to_hub")
    by_hub = by_hub.agg(
        collect_list(struct("place", array("from_hub", "to_hub").alias("hubs"))).alias(
            "trips"
        ),
        count_if(is_revisit).alias("comebacks"),
        F.min(when(is_revisit, col("place"))).alias("first_comeback"),
        when(
            last_arrival >= first_departure,
            seconds_between(first_departure, last_arrival),
        ).alias("seconds_lost"),
    )
    parcels = by_hub.groupBy("tracking_id").agg(
        flatten(sort_array(flatten(collect_list("trips")))["hubs"]).alias("stops"),
        F.sum("comebacks").alias("comebacks"),
        min_by(
            struct(col("to_hub").alias("loop_hub"), "seconds_lost"), "first_comeback"
        ).alias("first"),
    )
    return materialize(parcels.filter("comebacks > 0")).selectExpr(
        "tracking_id",
        "filter(stops, (hub, n) -> n = 0 or hub != get(stops, n - 1)) as route",
        "size(stops) div 2 as trip_count",
        "comebacks",
        "first.*",
    )


def missorted_parcels(
    spark: SparkSession, input_dir: str, *, hub_prefix: str = "MH"
) -> DataFrame:
    """Find parcels routed in a loop between sorting hubs, with the hub where the loop began and the time lost."""
    return find_loops(read_table(spark, input_dir, "route_events"), hub_prefix)
