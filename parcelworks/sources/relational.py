"""Readers for relational tables, over JDBC or from Parquet snapshots, with support for sharded databases."""

import os
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from parcelworks.errors import InputError
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.operators.sets import union_all
from parcelworks.sources.tables import READ_ERRORS, conform_to_schema


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table that is read in parallel, range-partitioned on a numeric column.

    Credentials come from the two named environment variables, so the configuration is safe to store and log.
    """

    url: str
    table: str
    split_column: str = "id"
    splits: int = 16
    user_variable: str = "PARCELWORKS_DB_USER"
    password_variable: str = "PARCELWORKS_DB_PASSWORD"
    fetch_size: int = 10_000

    def __str__(self) -> str:
        return f"database table {self.table}"

    def _connect(self, spark: SparkSession) -> DataFrameReader:
        try:
            user = os.environ[self.user_variable]
            password = os.environ[self.password_variable]
        except KeyError as error:
            raise InputError(
                f"{self}: environment variable {error} is not set"
            ) from None
        return spark.read.format("jdbc").options(
            url=self.url,
            user=user,
            password=password,
            fetchsize=self.fetch_size,
            preferTimestampNTZ=True,
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the entire table. Spark pushes subsequent filters and projections down to the database.

        The bounds only determine the partition stride. The first and last ranges are open-ended, so no rows are missed.
        """
        bounds_query = f"SELECT MIN({self.split_column}) AS low, MAX({self.split_column}) AS high FROM {self.table}"
        min_value, max_value = self._connect(spark).load(query=bounds_query).first()
        return self._connect(spark).load(
            dbtable=self.table,
            partitionColumn=self.split_column,
            lowerBound=min_value or 0,
            upperBound=(max_value or 0) + 1,
            numPartitions=self.splits,
        )


# A database table, or the path to its Parquet snapshot.
Source = JdbcTable | str


def read_source(
    spark: SparkSession,
    source: Source,
    schema: StructType,
    optional: Collection[str] = (),
    label: str = "source",
) -> DataFrame:
    """Read a source and conform it to ``schema``, validating column names and types."""
    try:
        df = (
            spark.read.parquet(source)
            if isinstance(source, str)
            else source.read(spark)
        )
    except READ_ERRORS as error:
        raise InputError(f"{label} ({source}) cannot be read") from error
    return conform_to_schema(df, schema, f"{label} ({source})", optional)


def read_shards(
    spark: SparkSession,
    shards: Sequence[Source],
    schema: StructType,
    optional: Collection[str] = (),
) -> DataFrame:
    """Read and union all shards, adding each one's list index as ``shard``. The read fails if any shard fails."""

    def read_shard(index: int, source: Source) -> DataFrame:
        return read_source(
            spark, source, schema, optional, f"shard {index}"
        ).withColumn("shard", lit(index))

    return union_all(
        run_concurrently(
            spark, *(partial(read_shard, *shard) for shard in enumerate(shards))
        )
    )
