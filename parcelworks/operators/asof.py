"""As-of (point-in-time) joins against versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from parcelworks.operators.sequences import with_window_measures, last_non_null
from parcelworks.operators.sets import union_all


def join_as_of(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    since: str,
    tie_break: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``since <= at``. Unmatched rows get nulls.

    Among versions with the same timestamp, the one with the greatest ``tie_break`` is used. Both sides are unioned into
    one sequence per key, so cost scales with their combined size, whereas a range join would pair every row with every
    earlier version.
    """
    value_cols = [name for name in versions.columns if name not in keys]
    history = versions.dropna(subset=since).select(
        *keys, col(since).alias(at), struct(*value_cols).alias("_version")
    )
    is_left_row = col("_version").isNull()
    order_by = [at, is_left_row, col("_version")[tie_break]]
    forward_filled = with_window_measures(
        union_all([df, history]), keys, order_by, _current=last_non_null("_version")
    )
    return forward_filled.filter(is_left_row).select(*df.columns, "_current.*")
