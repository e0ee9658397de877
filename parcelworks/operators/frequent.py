"""Heavy-hitter detection using frequent-items sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    spark_partition_id,
)

# Per-task sketches are first merged into this many groups, so no single task has to merge them all.
MERGE_GROUPS = 256


def find_heavy_hitters(
    df: DataFrame, dimensions: Sequence[str], share: float
) -> DataFrame:
    """Find each dimension's values that occur in at least ``share`` of the rows, in one scan that shuffles only sketches.

    The sketches are sized to keep the count error below an eighth of ``share``. Filtering at three quarters of
    ``share`` therefore misses no heavy hitter and returns no value with less than half of ``share``.
    """
    max_items_tracked = math.ceil(32 / share)
    top_k = math.ceil(2 / share)

    def build_sketch_exprs(template: str) -> list:
        return [expr(template.format(name)).alias(name) for name in dimensions]

    sketches_df = (
        df.groupBy(pmod(spark_partition_id(), lit(MERGE_GROUPS)))
        .agg(
            count("*").alias("rows"),
            *build_sketch_exprs(f"approx_top_k_accumulate({{}}, {max_items_tracked})"),
        )
        .groupBy(lit(True))
        .agg(
            F.sum("rows").alias("rows"),
            *build_sketch_exprs(f"approx_top_k_combine({{}}, {max_items_tracked})"),
        )
    )
    estimate_sql = f"cast(approx_top_k_estimate({{}}, {top_k}) as array<struct<item: string, estimated_rows: bigint>>)"
    return (
        sketches_df.select("rows", *build_sketch_exprs(estimate_sql))
        .unpivot("rows", list(dimensions), "dimension", "counts")
        .select("dimension", inline("counts"), "rows")
        .filter(
            col("item").isNotNull()
            & (col("estimated_rows") >= col("rows") * share * 0.75)
        )
        .drop("rows")
    )
