"""Reconcile tracking ids across stores to find missing records."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    greatest,
    least,
    size,
    sort_array,
    trim,
)

from parcelworks import clock
from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.text import canonical_id
from parcelworks.functions.times import timestamp_literal
from parcelworks.operators.sets import count_keys_by_store, union_all
from parcelworks.sinks.reports import CsvFormat, publish_report
from parcelworks.sources.tables import read_table, read_tables
from parcelworks.storage import build_partition_path, resolve_job_folder

MISSING_CSV = CsvFormat(
    {"tracking_id": "tracking_id"}, sort_by=["tracking_id"], gzip=True
)
# The stores that a tracking id passes through, keyed by the name of their presence flag column.
OVERLAP_STORES = {
    "in_failures": "creation_failures",
    "in_index": "tracking_index",
    "in_shipments": "shipments",
    "in_routes": "route_events",
    "in_messages": "outbound_messages",
}


def read_tracking_ids(spark: SparkSession, input_dir: str, store: str) -> DataFrame:
    """Read a store's non-null ``tracking_id`` values, including duplicates."""
    df = read_table(spark, input_dir, store).withColumnRenamed(
        "group_id", "tracking_id"
    )
    return df.select("tracking_id").dropna()


def find_missing_tracking_ids(
    shipments: DataFrame, routes: DataFrame, carriers: Sequence[int], since: datetime
) -> DataFrame:
    """Return the distinct tracking ids with no route event among the carriers' shipments from ``since`` onward."""
    filtered = shipments.filter(
        col("vendor_id").isin(list(carriers))
        & (col("created_at") >= timestamp_literal(since))
    )
    shipped_ids, routed_ids = (
        df.select("tracking_id").dropna().distinct() for df in (filtered, routes)
    )
    return shipped_ids.join(routed_ids, "tracking_id", "left_anti")


def find_symmetric_difference(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Return the tracking ids present in exactly one of two stores, with the store name and the id's row count."""
    left, right = stores
    unmatched = count_keys_by_store("tracking_id", stores).filter(
        least(left, right) == 0
    )
    return unmatched.select(
        "tracking_id",
        first_matching_label({left: col(left) > 0}, right).alias("only_in"),
        greatest(left, right).alias("row_count"),
    )


def count_overlaps(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Group ids by the exact set of stores that contain them, and return each group's id count and minimum id."""
    presence_flags = [(col(store) > 0).alias(store) for store in stores]
    return (
        count_keys_by_store("tracking_id", stores)
        .groupBy(*presence_flags)
        .agg(count("*").alias("id_count"), F.min("tracking_id").alias("first_id"))
    )


def find_spelling_variants(ids: DataFrame) -> DataFrame:
    """Return the ids with multiple spellings that differ only in case or padding.

    Rows are aggregated by spelling first, so the collected lists contain no duplicates.
    """
    spellings = (
        ids.groupBy("tracking_id")
        .count()
        .withColumn("canonical_id", canonical_id("tracking_id"))
    )
    return (
        spellings.filter(trim("tracking_id") != "")
        .groupBy("canonical_id")
        .agg(
            sort_array(collect_list("tracking_id")).alias("spellings"),
            F.sum("count").alias("row_count"),
        )
        .filter(size("spellings") > 1)
    )


def missing_downstream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    carriers: Sequence[int],
    since: datetime,
    run_date: date | None = None,
) -> DataFrame:
    """Report the given carriers' tracking ids that are in the shipping store but missing from the route store."""
    missing_ids = find_missing_tracking_ids(
        *read_tables(spark, input_dir, "shipments", "route_events"), carriers, since
    )
    folder = resolve_job_folder(spark, output_dir, "missing_downstream")
    return publish_report(
        missing_ids,
        folder,
        build_partition_path(day=run_date or clock.today()),
        MISSING_CSV,
    )


def store_symmetric_difference(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the tracking ids found only in the shipping store or only in the route store, with the store name."""
    return find_symmetric_difference(
        {
            store: read_tracking_ids(spark, input_dir, store)
            for store in ("shipments", "route_events")
        }
    )


def store_overlap(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the tracking ids in every intersection and difference of five stores to show where ids are dropped."""
    return count_overlaps(
        {
            flag: read_tracking_ids(spark, input_dir, store)
            for flag, store in OVERLAP_STORES.items()
        }
    )


def tracking_id_spellings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find tracking ids with inconsistent case or padding, which cause false mismatches between stores."""
    stores = ("shipments", "route_events", "tracking_index")
    return find_spelling_variants(
        union_all(read_tracking_ids(spark, input_dir, store) for store in stores)
    )
