"""Detect shipments missing downstream with a Bloom filter, for when the route store cannot be copied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import approx_count_distinct

from parcelworks import storage
from parcelworks.errors import InputError
from parcelworks.operators.bloom import (
    FILTER_SCHEMA,
    required_blocks,
    build_bloom_filter,
    find_definitely_absent_keys,
)
from parcelworks.sinks.snapshots import get_current_version, new_version
from parcelworks.sinks.tables import read_table_or_empty, write_table
from parcelworks.sources.tables import read_table, table_path


def publish_route_bloom_filter(routes: DataFrame, root: str, bits_per_id: int) -> None:
    """Publish a Bloom filter of the route store's tracking ids, sized by their approximate distinct count."""
    num_blocks = required_blocks(
        routes.agg(approx_count_distinct("tracking_id")).first()[0], bits_per_id
    )
    with new_version(routes.sparkSession, root, blocks=num_blocks) as version:
        write_table(
            build_bloom_filter(routes, "tracking_id", num_blocks),
            table_path(version, "filter"),
        )


def find_missing_by_bloom_filter(shipments: DataFrame, root: str) -> DataFrame:
    """Return the tracking ids that are definitely absent from the published Bloom filter.

    Every returned id is missing, but false positives in the filter may hide a few other missing ids.
    """
    spark = shipments.sparkSession
    version = get_current_version(spark, root)
    if version is None:
        raise InputError(f"no summary of the route store has been published in {root}")
    bloom_filter = read_table_or_empty(
        spark, table_path(version, "filter"), FILTER_SCHEMA
    )
    return find_definitely_absent_keys(
        shipments,
        "tracking_id",
        bloom_filter,
        storage.read_completion_details(spark, version)["blocks"],
    )


def approx_missing_downstream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    summary: str | None = None,
    bits_per_id: int = 16,
) -> DataFrame:
    """Check all shipments against a Bloom filter of the route store's tracking ids.

    ``summary`` is the directory of an already published filter. If omitted, one is built and published first.
    """
    if summary is None:
        summary = storage.resolve_job_folder(spark, output_dir, "route_summary")
        publish_route_bloom_filter(
            read_table(spark, input_dir, "route_events"), summary, bits_per_id
        )
    return find_missing_by_bloom_filter(
        read_table(spark, input_dir, "shipments"), summary
    )
