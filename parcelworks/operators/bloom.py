"""A distributed Bloom filter stored as a DataFrame, so it can be built and probed without collecting it on one node.

This is a split-block filter (Putze, Sanders and Singler, 2007): each key maps to one block of eight 64-bit words and
sets one bit per word. Each block is a row, so building is an aggregation and probing is a join on the block index.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType

from parcelworks.operators.partitioning import fits_broadcast
from parcelworks.sources.schemas import build_struct

WORD_COLUMNS = [f"word_{i}" for i in range(8)]
FILTER_SCHEMA = build_struct(
    block=LongType(), **dict.fromkeys(WORD_COLUMNS, LongType())
)
# Maximum row count of a broadcast filter (75 MB). At 60 million keys it still rejects 97% of absent keys.
MAX_BROADCAST_BLOCKS = 2**20


def required_blocks(num_keys: int, bits_per_key: int) -> int:
    """Return the block count for ``num_keys`` distinct keys. 16 bits per key gives about 0.1% false positives."""
    return max(1, math.ceil(num_keys * bits_per_key / (64 * len(WORD_COLUMNS))))


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks)).alias("block")


def _bit_mask(key: str, word_index: int) -> Column:
    bit_index = shiftrightunsigned(
        xxhash64(key, lit("bits")), 6 * word_index
    ).bitwiseAND(63)
    return call_function("shiftleft", lit(1).cast("long"), bit_index.cast("int"))


def build_bloom_filter(df: DataFrame, key: str, num_blocks: int) -> DataFrame:
    """Build a Bloom filter from the non-null values of ``key``."""
    word_aggs = (
        bit_or(_bit_mask(key, i)).alias(word) for i, word in enumerate(WORD_COLUMNS)
    )
    return df.dropna(subset=key).groupBy(_block_index(key, num_blocks)).agg(*word_aggs)


def find_definitely_absent_keys(
    df: DataFrame, key: str, bloom_df: DataFrame, num_blocks: int
) -> DataFrame:
    """Return the distinct non-null values of ``key`` that are definitely not in the filter."""
    probe_df = (
        df.select(key).dropna().distinct().select(key, _block_index(key, num_blocks))
    )
    bits_unset = (
        zeroifnull(word).bitwiseAND(_bit_mask(key, i)) == 0
        for i, word in enumerate(WORD_COLUMNS)
    )
    return (
        probe_df.join(bloom_df, "block", "left")
        .filter(reduce(operator.or_, bits_unset))
        .select(key)
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Drop nearly all rows of ``df`` whose ``keys`` are not in ``keys_df``, without shuffling ``df``.

    Use this before a selective join on a wide table; the join is still needed to remove false positives. The filter
    size is bounded: more keys only raise the false positive rate. ``keys_df`` is evaluated one extra time, so it
    should be cheap or materialized. Null is treated as a regular key. A ``df`` small enough to broadcast is returned
    unchanged.
    """
    if fits_broadcast(df):
        return df
    key_hash = xxhash64(
        *(col(key).cast(df.schema[key].dataType) for key in keys)
    ).alias("_bloom_key")
    bloom_df = build_bloom_filter(
        keys_df.select(key_hash), "_bloom_key", MAX_BROADCAST_BLOCKS
    )
    bits_set = [
        bloom_df[word].bitwiseAND(_bit_mask("_bloom_key", i)) != 0
        for i, word in enumerate(WORD_COLUMNS)
    ]
    conditions = [
        bloom_df["block"] == _block_index("_bloom_key", MAX_BROADCAST_BLOCKS),
        *bits_set,
    ]
    return (
        df.select("*", key_hash)
        .join(broadcast(bloom_df), conditions, "left_semi")
        .drop("_bloom_key")
    )
