"""Materialization of intermediate results, so they are computed once and survive executor loss."""

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import count

from parcelworks.operators.partitioning import fits_broadcast
from parcelworks.storage import remove_owned_folders, allocate_scratch_folder

_scratch_dirs: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared scratch folder and read them back.

    This truncates lineage like ``checkpoint()``, and also gives later reads column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = allocate_scratch_folder(spark, "rows")
    rows.write.parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _scratch_dirs[materialized_df] = path
    return materialized_df


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` for reuse, unless the inputs are small enough to recompute."""
    return rows if fits_broadcast(rows) else materialize(rows)


def discard(*materialized_dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that will not be read again, such as a previous iteration's."""
    for df in materialized_dfs:
        remove_owned_folders(df.sparkSession, [_scratch_dirs.pop(df)])


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and observe global aggregates during the write, for convergence checks in loops."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with its row count."""
    materialized_df, metrics = materialize_with_metrics(rows, count=count("*"))
    return materialized_df, metrics["count"]
