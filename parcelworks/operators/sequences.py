"""Skew-resistant ordered window functions that split large groups across tasks.

A regular window sorts all rows of a key in a single task, and one label on reusable bags can account for a third of
all scans. ``with_window_measures`` produces the same results in three steps:

1. A bounded sample identifies the groups that would skew their shuffle partition, and provides range boundaries
   that split each into slices of similar size. Other groups are not split.
2. The window is evaluated within each slice. If no group was split, this is the final result.
3. Each slice of a split group is aggregated to one summary row. A window over the summaries computes each slice's
   carry (the contribution of the other slices), which is then merged into its rows.
"""

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    collect_set,
    expr,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    left,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from parcelworks.functions.columns import ColumnOrName, column, sort_key
from parcelworks.operators.joins import join_null_safe
from parcelworks.operators.lineage import (
    materialize_with_count,
    materialize_with_metrics,
)

# The slice size is the row count divided by at most MAX_SLICES. This bounds the sample (SAMPLES_PER_SLICE rows per
# slice) and the broadcast boundaries and carries (one each per slice) regardless of table size.
MAX_SLICES = 50_000
SLICES_PER_PARTITION = 16
SAMPLES_PER_SLICE = 8
MIN_SLICE_ROWS = 4_000
# A boundary need not match an actual row, so its strings are truncated to this length to bound its size in bytes.
BOUNDARY_TEXT_CHARS = 100


@dataclass(frozen=True)
class WindowMeasure:
    """A window function that can be computed per slice and then merged."""

    in_slice: Callable[[WindowSpec], Column]
    """Computes the partial result within the row's own slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice to a summary value, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the contribution of the other slices, using a window over the summaries."""
    merge: Callable[[Column, Column], Column]
    """Combines the partial result and a non-null carry into the final value."""


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum ``value`` up to and including the current row. ``value`` must not be null."""
    return WindowMeasure(
        in_slice=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda order_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        merge=operator.add,
    )


def row_number() -> WindowMeasure:
    """Number the rows in each group, starting at 1."""
    return running_sum(lit(1))


def group_sum(value: ColumnOrName) -> WindowMeasure:
    """Sum ``value`` over the entire group. ``value`` must be a non-null integer."""
    return WindowMeasure(
        in_slice=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda order_key: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window))
        - summary,
        merge=operator.add,
    )


def max_before(value: ColumnOrName) -> WindowMeasure:
    """Get the maximum value over the preceding rows."""
    return WindowMeasure(
        in_slice=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda order_key: F.max(value),
        carry=lambda summary, window: F.max(summary).over(_preceding_frame(window)),
        merge=greatest,
    )


def last_non_null(value: ColumnOrName) -> WindowMeasure:
    """Get the last non-null value up to and including the current row (forward fill)."""
    return WindowMeasure(
        in_slice=lambda window: last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda order_key: max_by(
            value, when(column(value).isNotNull(), order_key)
        ),
        carry=lambda summary, window: last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        merge=coalesce,
    )


def previous_row(*fields: str) -> WindowMeasure:
    """Get a struct of ``fields`` from the previous row (lag), or null for a group's first row."""
    return WindowMeasure(
        in_slice=lambda window: lag(struct(*fields)).over(window),
        summary=lambda order_key: max_by(struct(*fields), order_key),
        carry=lambda summary, window: lag(summary).over(window),
        merge=coalesce,
    )


def next_row(*fields: str) -> WindowMeasure:
    """Get a struct of ``fields`` from the next row (lead), or null for a group's last row."""
    return WindowMeasure(
        in_slice=lambda window: lead(struct(*fields)).over(window),
        summary=lambda order_key: min_by(struct(*fields), order_key),
        carry=lambda summary, window: lead(summary).over(window),
        merge=coalesce,
    )


def _sample_slice_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    slice_rows: int,
) -> DataFrame:
    """Compute sorted slice boundaries (``_cuts``) for each group larger than one slice, from a hash-based sample."""
    sample_df = df.filter(
        pmod(xxhash64(*keys, *order_by), lit(math.ceil(slice_rows / SAMPLES_PER_SLICE)))
        == 0
    )
    dtypes = [dtype for _, dtype in df.select(*order_by).dtypes]
    truncated_columns = [
        left(col, lit(BOUNDARY_TEXT_CHARS)) if dtype == "string" else col
        for col, dtype in zip(order_by, dtypes)
    ]
    group_samples_df = sample_df.groupBy(*keys).agg(
        sort_array(collect_set(sort_key(*truncated_columns))).alias("_draws")
    )
    boundaries_sql = f"filter(_draws, (draw, number) -> number > 0 and number % {SAMPLES_PER_SLICE} = 0) as _cuts"
    return group_samples_df.filter(size("_draws") > SAMPLES_PER_SLICE).selectExpr(
        *keys, boundaries_sql
    )


def _assign_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    boundaries_df: DataFrame,
    max_boundaries: int,
) -> DataFrame:
    """Add ``_slice`` (the number of boundaries at or before the row) and ``_is_cut`` (whether its group is split)."""
    sliced_df = join_null_safe(df, broadcast(boundaries_df), keys, "left").withColumns(
        {"_place": sort_key(*order_by), "_is_cut": isnotnull("_cuts"), "_slice": lit(0)}
    )
    # Binary search the boundaries to avoid a linear scan for every row of a hot group.
    for step in (2**bit for bit in reversed(range(max_boundaries.bit_length()))):
        reached_boundary = f"get(_cuts, _slice + {step - 1}) <= _place"
        sliced_df = sliced_df.withColumn(
            "_slice", expr(f"_slice + if({reached_boundary}, {step}, 0)")
        )
    return sliced_df.drop("_cuts", "_place")


def _apply_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: measure.in_slice(window) for name, measure in measures.items()}
    )


def _compute_and_merge_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    summary_window = Window.partitionBy(*keys).orderBy("_slice")
    summaries, carries, merged_columns = [], [], {}
    for name, measure in measures.items():
        slice_value = F.col(name)
        carry = F.col(f"_carry_{name}")
        summaries.append(measure.summary(sort_key(*order_by)).alias(name))
        carries.append(
            measure.carry(slice_value, summary_window).alias(f"_carry_{name}")
        )
        merged_columns[name] = when(carry.isNull(), slice_value).otherwise(
            measure.merge(slice_value, carry)
        )
    carries_df = (
        sliced_df.filter("_is_cut")
        .groupBy(*slice_keys)
        .agg(*summaries)
        .select(*slice_keys, *carries)
    )
    partial_df = _apply_window_measures(sliced_df, slice_keys, order_by, measures)
    return join_null_safe(
        partial_df, broadcast(carries_df), slice_keys, "left"
    ).withColumns(merged_columns)


def with_window_measures(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *,
    min_slice_rows: int = MIN_SLICE_ROWS,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add one column per measure, partitioned by ``keys`` and sorted by ``order_by`` (ascending, nulls first).

    ``order_by`` must be unique within each group. With no keys, the whole table is one group. The input is eagerly
    materialized because it is read more than once.
    """
    output_columns = [*df.columns, *measures]
    if not keys:
        df = df.withColumn("_table", lit(0))
        keys = ["_table"]
    df, row_count = materialize_with_count(df)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_rows = max(
        min_slice_rows,
        math.ceil(row_count / min(num_partitions * SLICES_PER_PARTITION, MAX_SLICES)),
    )
    if row_count > slice_rows:
        boundaries_df, metrics = materialize_with_metrics(
            _sample_slice_boundaries(df, keys, order_by, slice_rows),
            most=F.max(size("_cuts")),
        )
        if metrics["most"]:
            sliced_df = _assign_slices(
                df, keys, order_by, boundaries_df, metrics["most"]
            )
            return _compute_and_merge_slices(
                sliced_df, keys, order_by, measures
            ).select(*output_columns)
    return _apply_window_measures(df, keys, order_by, measures).select(*output_columns)
