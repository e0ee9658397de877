"""Link records that refer to the same parcel or order after rebooking or relabelling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from parcelworks.operators.components import connected_components, trace_to_roots
from parcelworks.operators.joins import join_salted
from parcelworks.sources.tables import read_table

LINK_COLUMNS = ["tracking_id", "merchant_reference_id"]


def cluster_shipments(shipments: DataFrame) -> DataFrame:
    """Return each shipment with its cluster id (the minimum shipment id in the cluster) and cluster size.

    Shipments that share an identifier are each linked to the minimum id among them. This yields the same connected
    components as linking all pairs, with only one edge per row.
    """
    identifiers = shipments.unpivot("id", LINK_COLUMNS, "field", "value").filter(
        col("value") != ""
    )
    groups = identifiers.groupBy("field", "value").agg(
        F.min("id").alias("lowest"), count("*").alias("uses")
    )
    shared = groups.filter("uses > 1")
    members = connected_components(
        join_salted(identifiers, shared, ["field", "value"]).select("id", "lowest")
    )
    clusters = members.groupBy("component").agg(
        F.min("node").alias("cluster_id"), count("*").alias("cluster_size")
    )
    clustered = join_salted(members, clusters, ["component"]).withColumnRenamed(
        "node", "id"
    )
    return shipments.join(clustered, "id", "left").select(
        col("id").alias("shipment_id"),
        coalesce("cluster_id", "id").alias("cluster_id"),
        coalesce("cluster_size", lit(1)).alias("cluster_size"),
    )


def trace_rebookings(requests: DataFrame) -> DataFrame:
    """Return each request with its root booking and depth, or nulls if its parent chain leads into a cycle.

    A request is a root if its parent is null, itself, or a request that does not exist.
    """
    children = requests.select("sr_id", "parent_sr_id").filter("parent_sr_id != sr_id")
    edges = join_salted(
        children,
        requests.select(col("sr_id").alias("parent_sr_id")),
        ["parent_sr_id"],
        "left_semi",
    )
    node_roots = trace_to_roots(edges.select("sr_id", "parent_sr_id"))
    bookings = requests.select(
        col("sr_id").alias("root"), col("created_at").alias("booked_at")
    )
    chains = join_salted(node_roots, bookings, ["root"], "left").select(
        col("node").alias("sr_id"), struct("root", "depth", "booked_at").alias("chain")
    )
    self_root = struct(
        col("sr_id").alias("root"),
        lit(0).alias("depth"),
        col("created_at").alias("booked_at"),
    )
    chain = coalesce("chain", self_root)
    return requests.join(chains, "sr_id", "left").select(
        "sr_id",
        chain["root"].alias("root_sr_id"),
        chain["depth"].alias("depth"),
        chain["booked_at"].alias("first_booked_at"),
        chain["root"].isNull().alias("in_cycle"),
    )


def shipment_clusters(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cluster shipments that are transitively linked by shared tracking ids or merchant references."""
    return cluster_shipments(read_table(spark, input_dir, "shipments"))


def rebooking_chains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Trace each request through its parent chain to the original booking, across any number of rebookings."""
    return trace_rebookings(read_table(spark, input_dir, "requests"))
