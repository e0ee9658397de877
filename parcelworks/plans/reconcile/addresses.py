"""Find shipments whose return address differs from their source address."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from parcelworks.functions.columns import first_matching_label, look_up
from parcelworks.plans.tracking import (
    BAD_HISTORY,
    NOT_FOUND,
    PROBLEM_REASONS,
    resolve_tracking,
)
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID, append_ledger
from parcelworks.sinks.tables import write_table
from parcelworks.sources.tables import read_tables
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.storage import build_partition_path, resolve_job_folder


def compare_addresses(
    ids: DataFrame, index: DataFrame, histories: DataFrame
) -> DataFrame:
    """Return ids with differing addresses as ``mismatch`` and unresolvable ids as ``rejected``, with a ``reason``.

    The comparison is null-safe, so two null addresses are equal. Histories without a status code are skipped.
    """
    addresses_differ = ~col("source_address_id").eqNullSafe(col("return_address_id"))
    outcome = first_matching_label(
        {
            "rejected": col("problem").isin(NOT_FOUND, BAD_HISTORY),
            "mismatch": col("problem").isNull() & addresses_differ,
        }
    )
    findings = resolve_tracking(ids, index, histories).select(
        col("tracking_id").alias("listed_id"),
        outcome.alias("outcome"),
        "pickup_tracking_id",
        "source_address_id",
        "return_address_id",
        look_up("problem", PROBLEM_REASONS).alias("reason"),
    )
    return findings.dropna(subset="outcome")


def address_mismatches(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Find listed shipments whose return and source addresses differ, and append unresolvable ids to the ledger."""
    listed_ids = read_listed_ids(spark, input_dir, id_files, ids)
    findings = compare_addresses(
        listed_ids, *read_tables(spark, input_dir, "tracking_index", "track_histories")
    )
    folder = resolve_job_folder(spark, output_dir, "address_mismatches")
    saved_findings = write_table(
        findings, f"{folder}/table/{build_partition_path(run=run_id)}"
    )
    rejected = saved_findings.filter(col("outcome") == "rejected").withColumnRenamed(
        "listed_id", "tracking_id"
    )
    append_ledger(rejected, folder, run_id)
    return saved_findings.drop("reason")
