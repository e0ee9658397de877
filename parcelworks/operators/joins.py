"""Joins for skewed or nullable keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from parcelworks.functions.columns import row_hash
from parcelworks.operators.frequent import find_heavy_hitters
from parcelworks.operators.partitioning import fits_broadcast

# A key is salted once it fills half an average shuffle partition and has at least this share of the rows. That leaves
# at most a few hundred keys, each replicated at most MAX_SALTS times. Adaptive execution handles any remaining skew.
MIN_HOT_SHARE = 0.005
MAX_SALTS = 1024
SALTS_PER_PARTITION = 8
# Fraction of rows sampled to detect hot keys.
SKEW_SAMPLE_FRACTION = 0.05


def join_skewed(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split the hot keys of ``left_df`` across tasks.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. Joining to an aggregate on the same key, or grouping by it afterwards,
    silently disables this. Adding the key's hash as an extra join key preserves the matches but gives the join its
    own partitioning, so both conditions hold. A side that turns out to be small is still broadcast.

    Null keys never match, so left and left anti joins distribute those rows by their first non-key string or bigint
    column.
    """
    for key in keys:
        if left_df.schema[key].dataType != right_df.schema[key].dataType:
            raise TypeError(f"join key {key} has a different type on each side")
    key_hash = left_hash = xxhash64(*keys)
    fallback_columns = [
        name
        for name, dtype in left_df.dtypes
        if name not in keys and dtype in ("string", "bigint")
    ]
    if how in ("left", "left_anti") and fallback_columns:
        left_hash = when(
            col(keys[0]).isNull(), xxhash64(fallback_columns[0])
        ).otherwise(key_hash)
    hashed_left_df = left_df.withColumn("_key_hash", left_hash)
    hashed_right_df = right_df.withColumn("_key_hash", key_hash)
    return hashed_left_df.join(hashed_right_df, [*keys, "_key_hash"], how).drop(
        "_key_hash"
    )


def join_salted(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    proxy_df: DataFrame | None = None,
) -> DataFrame:
    """Join like ``join_skewed``, salting the hottest keys first. Supports inner joins and all left join types.

    AQE only splits partitions that are hundreds of megabytes and several times the median size. Here, hot-key rows in
    ``left_df`` get a salt, and the matching rows in ``right_df`` are replicated for every salt. The salt is derived
    from the row's values and input partition, so exact duplicates are distributed too and task retries are
    deterministic.

    Hot-key detection eagerly scans the key columns, so this works best on materialized tables. For a computed
    ``left_df``, pass a materialized table with similar skew as ``proxy_df``.
    """
    if fits_broadcast(right_df):
        return join_skewed(left_df, right_df, keys, how)
    num_partitions = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = xxhash64(*keys)
    sample_df = (
        (left_df if proxy_df is None else proxy_df)
        .select(key_hash.alias("key_hash"))
        .sample(SKEW_SAMPLE_FRACTION, seed=0)
    )
    hot_hashes = [
        int(row.item)
        for row in find_heavy_hitters(
            sample_df, ["key_hash"], max(0.5 / num_partitions, MIN_HOT_SHARE)
        ).collect()
    ]
    if not hot_hashes:
        return join_skewed(left_df, right_df, keys, how)
    num_salts = when(
        key_hash.isin(hot_hashes), min(num_partitions * SALTS_PER_PARTITION, MAX_SALTS)
    ).otherwise(1)
    salted_df = left_df.withColumn(
        "_salt", pmod(F.hash(spark_partition_id(), row_hash(left_df)), num_salts)
    )
    replicated_df = right_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null-safe equality, so null matches null. The result keeps the key columns of ``left_df``."""
    key_aliases = {key: f"_other_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
