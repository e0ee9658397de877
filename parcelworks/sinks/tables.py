"""Parquet table helpers for full overwrites, daily partition overwrites and idempotent appends."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set
from pyspark.sql.types import StructType

from parcelworks import storage
from parcelworks.operators.bloom import bloom_prefilter
from parcelworks.operators.joins import join_null_safe
from parcelworks.operators.partitioning import repartition_for_write


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    return spark.createDataFrame([], schema).filter("false")


def read_table_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a job's table with columns in ``schema`` order, or return an empty DataFrame if it does not exist yet."""
    if not storage.exists(spark, path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_day_partitions(
    spark: SparkSession, path: str, schema: StructType, days: Iterable[date]
) -> DataFrame:
    """Read the partitions for ``days``. Unlike a filter, this avoids listing the files of other partitions."""
    partitions = sorted(
        {f"day={day}" for day in days}.intersection(
            storage.list_child_names(spark, path)
        )
    )
    if not partitions:
        return create_empty_df(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*(f"{path}/{name}" for name in partitions)).select(
        *schema.names
    )


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the entire table with ``rows`` and return the stored table."""
    output_df = repartition_for_write(rows, partition_by) if partition_by else rows
    output_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", list(partition_by) or None
    )
    return read_table_or_empty(rows.sparkSession, path, rows.schema)


def overwrite_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> list:
    """Overwrite the partitions in ``rows`` and return the distinct values written to the first partition column."""
    observation = Observation()
    observed_df = repartition_for_write(rows, partition_by).observe(
        observation, collect_set(partition_by[0]).alias("values")
    )
    observed_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", list(partition_by)
    )
    return observation.get["values"]


def overwrite_day_partition(
    rows: DataFrame, path: str, day: date, day_column: str = "day"
) -> None:
    """Overwrite the partition for ``day`` with ``rows``. An empty DataFrame clears the partition."""
    write_table(rows.drop(day_column), f"{path}/{day_column}={day}")


def overwrite_day_partitions(
    rows: DataFrame, path: str, days: Iterable[date], day_column: str = "day"
) -> DataFrame:
    """Overwrite the partitions for ``days`` with ``rows`` in a single write, and return the entire stored table.

    Dynamic overwrite replaces only partitions that receive rows, so existing days that get none are cleared afterwards.
    """
    spark = rows.sparkSession
    existing_partitions = set(storage.list_child_names(spark, path))
    for day in set(days) - set(overwrite_partitions(rows, path, [day_column])):
        if f"{day_column}={day}" in existing_partitions:
            overwrite_day_partition(rows.limit(0), path, day, day_column)
    return read_table_or_empty(spark, path, rows.schema)


def append_new_rows(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    kept_by: str | None = None,
    among: Column | None = None,
) -> None:
    """Append rows whose ``keys`` are not already in the table, making reruns and restarts idempotent.

    ``rows`` must be unique by key, and the table must have one writer at a time. ``kept_by`` is a low-cardinality
    partition column. ``among`` filters the existing rows to deduplicate against. A Bloom filter avoids shuffling
    existing keys that are absent from ``rows``.
    """
    if storage.exists(rows.sparkSession, path):
        existing_df = read_table_or_empty(rows.sparkSession, path, rows.schema)
        filtered_df = existing_df if among is None else existing_df.filter(among)
        rows = join_null_safe(
            rows,
            bloom_prefilter(filtered_df.select(*keys), rows, *keys),
            keys,
            "left_anti",
        )
    rows.write.parquet(path, "append", kept_by)


def append_new_by_day(rows: DataFrame, path: str, keys: Sequence[str]) -> list[date]:
    """Like ``append_new_rows``, for a table partitioned by ``day`` where each key belongs to a single day.

    Drops exact duplicates from ``rows``. Reads only the partitions for the days in ``rows`` and returns those days.
    """
    days = rows.agg(collect_set("day")).first()[0]
    existing_keys_df = read_day_partitions(
        rows.sparkSession, path, rows.schema, days
    ).select(*keys)
    new_df = join_null_safe(
        rows.distinct(),
        bloom_prefilter(existing_keys_df, rows, *keys),
        keys,
        "left_anti",
    )
    repartition_for_write(new_df, ["day"]).write.parquet(path, "append", "day")
    return days
