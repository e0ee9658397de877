"""Exact ranks and quantiles, computed without loading a whole group into memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from parcelworks.operators.joins import join_skewed
from parcelworks.operators.sequences import group_sum, with_window_measures, running_sum


def cumulative_distribution(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's distinct non-null values with ``frequency``, cumulative count ``at_most`` and ``total``."""
    counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("frequency"))
    )
    return with_window_measures(
        counts_df,
        keys,
        [value_col],
        at_most=running_sum("frequency"),
        total=group_sum("frequency"),
    )


def quantile(value_col: str, percent: int) -> Column:
    """Aggregate a ``cumulative_distribution`` to the smallest value whose cumulative percentage reaches ``percent``."""
    return F.min(when(col("at_most") * 100 >= col("total") * percent, col(value_col)))


def with_first_position(
    df: DataFrame, reference_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``first_position``: the descending rank of each row's value within its group in ``reference_df``.

    Ranks are zero-based, and ties share the first position. Values missing from the group get -1.
    """
    rank = col("total") - col("at_most")
    positions_df = cumulative_distribution(reference_df, keys, value_col).select(
        *keys, value_col, rank.alias("first_position")
    )
    joined_df = join_skewed(df, positions_df, [*keys, value_col], "left")
    return joined_df.select(
        *df.columns, coalesce("first_position", lit(-1)).alias("first_position")
    )
