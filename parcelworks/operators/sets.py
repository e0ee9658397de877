"""Set operations for comparing keys across data stores."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_keys_by_store(key: str, stores: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per key found in any store, with a row count column for each store.

    Each store is a single-column DataFrame of keys. Any intersection or difference of the stores is a filter on
    the result, so together they cost only one pre-aggregated shuffle.
    """
    tagged_df = union_all(
        df.toDF(key).withColumn("_store", lit(i))
        for i, df in enumerate(stores.values())
    )
    return tagged_df.groupBy(key).agg(
        *(count_if(col("_store") == i).alias(name) for i, name in enumerate(stores))
    )
