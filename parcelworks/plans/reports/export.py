"""Bulk export of shipment states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from parcelworks.functions.text import to_string_or_default
from parcelworks.operators.joins import join_salted
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID
from parcelworks.sinks.reports import CsvFormat, publish_report, write_notice
from parcelworks.sources.tables import read_table
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.storage import build_partition_path, resolve_job_folder

EXPORT_HEADER = {"tracking_id": "tracking_id", "state": "state"}


def get_listed_shipment_states(shipments: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the state of each shipment whose tracking ID is in ``ids``, using ``N/A`` for unknown states."""
    listed_shipments = join_salted(
        shipments.select("id", "tracking_id", "state"),
        ids,
        ["tracking_id"],
        "left_semi",
    )
    return listed_shipments.select(
        "tracking_id", to_string_or_default("state", "N/A").alias("state")
    )


def state_export(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    run_id: str = DEFAULT_RUN_ID,
    rows_per_file: int = 200_000,
) -> DataFrame:
    """Export the current state of each listed shipment as gzipped CSV files small enough to share."""
    states = get_listed_shipment_states(
        read_table(spark, input_dir, "shipments"),
        read_listed_ids(spark, input_dir, id_files, ids),
    )
    folder = resolve_job_folder(spark, output_dir, "state_export")
    partition = build_partition_path(run=run_id)
    export = publish_report(
        states,
        folder,
        partition,
        CsvFormat(EXPORT_HEADER, gzip=True, max_rows=rows_per_file),
    )
    write_notice(spark, folder, partition, f"{export.count()} rows exported")
    return export
