"""Partitioning and broadcast decisions based on a DataFrame's input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from parcelworks.functions.columns import row_hash

# Spark's minimum split size for a scan task.
BYTES_PER_TASK = 4 * 2**20


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the files and tables that ``df`` reads, before filtering."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def _is_small_input(df: DataFrame) -> bool:
    return (
        input_bytes(df)
        < BYTES_PER_TASK * df.sparkSession.sparkContext.defaultParallelism
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the total input size of ``df`` is within the session's auto-broadcast join threshold."""
    return (
        input_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are returned unchanged.

    JSON compresses so well that a table too small to split can still be expensive to parse.
    """
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism)
        if _is_small_input(df)
        else df
    )


def repartition_for_write(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition for a partitioned write, so small partitions get one file and large ones are split across tasks.

    A rebalance hint does this, but would coalesce a small input into one task that writes the files sequentially.
    Small inputs are range-partitioned instead, since the extra sampling pass is cheap.
    """
    if _is_small_input(df):
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartitionByRange(num_cores, *partition_by, row_hash(df))
    return df.hint("rebalance", *partition_by)
