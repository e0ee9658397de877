"""Deduplication to one row per key.

These use aggregations rather than window functions: with map-side partial aggregation, even a key with billions of
rows shuffles only one candidate per task.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lower, max_by, min_by, struct, when

from parcelworks.functions.columns import ColumnOrName, sort_key


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable,
) -> DataFrame:
    value_columns = [name for name in df.columns if name not in keys]
    selected_df = df.groupBy(*keys).agg(
        agg_func(struct(*value_columns), sort_key(*order_by)).alias("_chosen")
    )
    return selected_df.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the smallest ``order_by`` value for each key; nulls sort lowest."""
    return _select_row_per_key(df, keys, order_by, min_by)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the row with the largest ``order_by`` value for each key; nulls sort lowest."""
    return _select_row_per_key(df, keys, order_by, max_by)


def deduplicate_ignore_case(df: DataFrame) -> DataFrame:
    """Deduplicate rows, comparing strings case-insensitively and keeping the row that sorts first."""
    normalized_columns = [
        lower(name) if dtype == "string" else col(name) for name, dtype in df.dtypes
    ]
    return (
        df.groupBy(*normalized_columns)
        .agg(F.min(struct(*df.columns)).alias("_chosen"))
        .select("_chosen.*")
    )


def latest_where(
    condition: Column, order_by: Sequence[ColumnOrName], *fields: ColumnOrName
) -> Column:
    """Aggregate to a struct of ``fields`` from the latest row matching ``condition``, or null if none matches.

    Use several in one ``agg`` to get the latest event of several types in a single scan.
    """
    return max_by(struct(*fields), when(condition, sort_key(*order_by)))
