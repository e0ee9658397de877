"""Salting of hot groups, so deduplication and per-group aggregation can share one shuffle.

``distinct()`` distributes a group's rows across all tasks, so a later per-group operation reshuffles nearly all of them.
Shuffling once by the group key avoids that, but sends a hot group to a single task. Shuffling by key and salt
(``_slice``) avoids both problems, leaving only the per-slice results to merge.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

from parcelworks.operators.frequent import find_heavy_hitters
from parcelworks.operators.joins import SKEW_SAMPLE_FRACTION
from parcelworks.operators.sets import union_all

# Approximate number of slices per shuffle partition. A group larger than one slice is considered hot.
SLICES_PER_PARTITION = 8
# Minimum size of a hot group. The share threshold bounds the number of hot keys regardless of table size.
MIN_HOT_SHARE = 0.0001
MIN_HOT_ROWS = 4_000


def _estimate_hot_key_shares(
    df: DataFrame, min_share: float, **hashes: Column
) -> dict[str, dict[int, float]]:
    """For each hash column, map the values found in roughly ``min_share`` or more of the rows to their estimated share."""
    dimensions = {**hashes, "all_rows": lit(0)}
    sample_df = df.sample(SKEW_SAMPLE_FRACTION, seed=0).select(
        *(expr.alias(name) for name, expr in dimensions.items())
    )
    heavy_hitters = find_heavy_hitters(
        sample_df, list(dimensions), max(min_share, MIN_HOT_SHARE)
    ).collect()
    sample_size = sum(count for name, _, count in heavy_hitters if name == "all_rows")
    shares = {name: {} for name in hashes}
    for name, value, count in heavy_hitters:
        if name in hashes and count >= MIN_HOT_ROWS * SKEW_SAMPLE_FRACTION:
            shares[name][int(value)] = count / sample_size
    return shares


def salt_hot_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``_slice``: a salt for rows in hot groups of ``keys``, and null for all other rows.

    Intended for operations that ignore duplicates. Identical rows get the same salt, and rows duplicated enough to
    skew a slice are deduplicated. Detecting hot keys and rows requires an eager scan, so this works best on
    materialized tables.
    """
    slice_share = 1 / (
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * SLICES_PER_PARTITION
    )
    key_hash = xxhash64(*keys)
    row_hash = xxhash64(*df.columns)
    hot_shares = _estimate_hot_key_shares(
        df, slice_share, key_hash=key_hash, row_hash=row_hash
    )
    if hot_shares["row_hash"]:
        is_hot_row = row_hash.isin(list(hot_shares["row_hash"]))
        df = union_all([df.filter(~is_hot_row), df.filter(is_hot_row).distinct()])
    num_slices = math.ceil(
        max(hot_shares["key_hash"].values(), default=slice_share) / slice_share
    )
    salt = when(
        key_hash.isin(list(hot_shares["key_hash"])), pmod(row_hash, lit(num_slices))
    )
    return df.select(salt.alias("_slice"), "*")
