"""Tests comparing the skew-resistant operators with the standard Spark operations they replace."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    greatest,
    lag,
    last,
    lead,
    lit,
    row_number,
    sha1,
    spark_partition_id,
    struct,
    when,
)

from parcelworks.functions.columns import nulls_last
from parcelworks.operators import sequences
from parcelworks.operators.asof import join_as_of
from parcelworks.operators.bloom import (
    required_blocks,
    build_bloom_filter,
    find_definitely_absent_keys,
)
from parcelworks.operators.joins import join_salted, join_skewed
from parcelworks.operators.partitioning import repartition_for_write
from parcelworks.operators.picks import first_per_key, latest_per_key
from parcelworks.operators.quantiles import with_first_position
from parcelworks.operators.slices import SLICES_PER_PARTITION, salt_hot_groups
from tests.support import get_executed_plan, collect_sorted_rows, spark_settings


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with about 1/3 hot-key rows, 1/3 null-key rows, and many ties and nulls in the sort column."""
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", None, f"key{n % 150}"]),
            rng.choice([None, "a", "B", "é"]),
            n,
            rng.choice([None] * 9 + [n % 997]),
        )
        for n in range(3000)
    ]
    return spark.createDataFrame(rows, "key string, label string, n long, value long")


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_window_measures_match_native_windows(skewed, keys):
    window = Window.partitionBy(*keys).orderBy(asc_nulls_last("label"), "n")
    expected_df = skewed.select(
        "*",
        row_number().over(window),
        F.sum("n").over(window),
        F.sum("n").over(Window.partitionBy(*keys)),
        F.max("value").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        last("value", ignorenulls=True).over(window),
        lag(struct("value")).over(window),
        lead(struct("value")).over(window),
    )
    sliced_df = sequences.with_window_measures(
        skewed,
        keys,
        [*nulls_last("label"), "n"],
        min_slice_rows=10,
        place=sequences.row_number(),
        so_far=sequences.running_sum("n"),
        total=sequences.group_sum("n"),
        highest=sequences.max_before("value"),
        known=sequences.last_non_null("value"),
        before=sequences.previous_row("value"),
        after=sequences.next_row("value"),
    )
    assert "_slice" in get_executed_plan(sliced_df)
    assert Counter(map(tuple, sliced_df.collect())) == Counter(
        map(tuple, expected_df.collect())
    )


def test_slice_boundaries_preserve_order_across_dst_gap(spark):
    timestamps_df = spark.range(10_800).selectExpr(
        "id", "TIMESTAMP_NTZ '2023-03-12 01:00' + id * INTERVAL 1 SECOND AS time"
    )
    numbered_df = sequences.with_window_measures(
        timestamps_df, [], ["time"], min_slice_rows=100, place=sequences.row_number()
    )
    assert numbered_df.filter("place != id + 1").isEmpty()


def test_global_window_is_distributed_across_partitions(spark):
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = sequences.with_window_measures(
            spark.range(40_000),
            [],
            ["id"],
            min_slice_rows=100,
            place=sequences.row_number(),
        )
        partition_counts = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count_if(col("place") == col("id") + 1))
            .collect()
        )
    assert sum(correct_count for _, correct_count in partition_counts) == 40_000
    assert max(correct_count for _, correct_count in partition_counts) < 10_000


def test_skew_join_splits_hot_key_between_two_aggregations(spark):
    events_df = spark.range(0, 60_000, 1, 8).select(
        when(col("id") % 3 > 0, col("id")).otherwise(0).alias("key"),
        sha1(F.hex("id")).alias("text"),
    )
    totals_df = events_df.groupBy("key").agg(count("*").alias("total"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with spark_settings(spark, skew_join_conf):
        baseline_df, skew_join_df = (
            joined_df.groupBy("key").agg(F.max("text"), F.sum("total"))
            for joined_df in (
                events_df.join(totals_df, "key"),
                join_skewed(events_df, totals_df, ["key"]),
            )
        )
        assert "skew=true" not in get_executed_plan(baseline_df)
        assert "skew=true" in get_executed_plan(skew_join_df)
        assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(baseline_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_and_null_keys_without_aqe(spark, how):
    left_df = spark.range(12_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key", "id"
    )
    right_df = spark.range(0, 6000).selectExpr("id - id % 2 AS key", "id AS match")
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        joined_rows = collect_sorted_rows(
            join_salted(left_df, right_df, ["key"], how).withColumn(
                "task", spark_partition_id()
            )
        )
    assert [row[:-1] for row in joined_rows] == collect_sorted_rows(
        left_df.join(right_df, "key", how)
    )
    assert max(Counter(row[-1] for row in joined_rows).values()) < len(joined_rows) / 4


def test_salted_join_distributes_exact_duplicates(spark):
    duplicates_df = spark.range(0, 6400, 1, 32).selectExpr("id - id AS key")
    with spark_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        partition_ids = collect_sorted_rows(
            join_salted(duplicates_df, spark.range(3).toDF("key"), ["key"]).select(
                spark_partition_id()
            )
        )
    assert (
        len(partition_ids) == 6400 and max(Counter(partition_ids).values()) < 6400 / 3
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError):
        join_skewed(
            spark.range(1), spark.range(1).selectExpr("cast(id as int) as id"), ["id"]
        )


def test_large_partitioned_writes_are_rebalanced(spark):
    def get_optimized_plan(row_count: int) -> str:
        df = spark.range(row_count).withColumn("day", col("id") % 3)
        return (
            repartition_for_write(df, ["day"])
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )

    assert "Rebalance" in get_optimized_plan(10**9)
    assert "Rebalance" not in get_optimized_plan(10)


def test_first_and_latest_per_key_return_whole_rows(spark):
    df = spark.createDataFrame(
        [(1, None, "a"), (1, 2, None), (1, 1, "c"), (None, 5, "d")],
        "key int, rank int, text string",
    )
    assert collect_sorted_rows(first_per_key(df, ["key"], ["rank"])) == [
        (1, None, "a"),
        (None, 5, "d"),
    ]
    assert collect_sorted_rows(first_per_key(df, ["key"], nulls_last("rank"))) == [
        (1, 1, "c"),
        (None, 5, "d"),
    ]
    assert collect_sorted_rows(latest_per_key(df, ["key"], ["rank"])) == [
        (1, 2, None),
        (None, 5, "d"),
    ]


def test_first_position(spark):
    entries_df = spark.createDataFrame(
        [("a", value) for value in (9, 5, 5, 1, None)], "key string, value int"
    )
    probes_df = spark.createDataFrame(
        [("a", 5), ("a", 1), ("a", 7), ("a", 9), ("b", 5)], entries_df.schema
    )
    expected = [("a", 1, 3), ("a", 5, 1), ("a", 7, -1), ("a", 9, 0), ("b", 5, -1)]
    assert (
        collect_sorted_rows(
            with_first_position(probes_df, entries_df, ["key"], "value")
        )
        == expected
    )


def test_as_of_join_matches_latest_version_at_or_before_lookup_time(spark):
    lookups_df = spark.createDataFrame(
        [("a", 0), ("a", 5), ("a", 9), ("b", 9)], "key string, asked int"
    )
    versions_df = spark.createDataFrame(
        [("a", 5, 2), ("a", 5, 1), ("a", 7, 0), ("a", None, 9)],
        "key string, since int, id int",
    )
    assert collect_sorted_rows(
        join_as_of(
            lookups_df, versions_df, ["key"], at="asked", since="since", tie_break="id"
        )
    ) == [
        ("a", 0, None, None),
        ("a", 5, 5, 2),
        ("a", 9, 7, 0),
        ("b", 9, None, None),
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    num_blocks = required_blocks(20_000, bits_per_key=16)
    bloom_filter = build_bloom_filter(spark.range(20_000), "id", num_blocks)
    min_absent_id, absent_count = (
        find_definitely_absent_keys(spark.range(40_000), "id", bloom_filter, num_blocks)
        .agg(F.min("id"), count("*"))
        .first()
    )
    assert min_absent_id >= 20_000 and absent_count >= 19_900


def test_salting_bounds_slice_size_for_hot_keys_null_keys_and_duplicates(spark):
    hot_rows = [(key, n) for key in ("hot", None) for n in range(5000)]
    regular_rows = [(f"key{n % 100}", n) for n in range(5000)]
    df = spark.createDataFrame(
        (hot_rows + regular_rows) * 2 + [("copied", 0)] * 10_000, "key string, n long"
    )
    salted_df = salt_hot_groups(df, ["key"])
    target_slice_size = (
        df.count()
        / int(spark.conf.get("spark.sql.shuffle.partitions"))
        / SLICES_PER_PARTITION
    )
    assert (
        max(
            row["count"] for row in salted_df.groupBy("key", "_slice").count().collect()
        )
        < 1.25 * target_slice_size
    )
    assert {row.key for row in salted_df.filter("_slice is null").collect()} == {
        key for key, _ in regular_rows
    }
    assert collect_sorted_rows(salted_df.distinct(), "key", "n") == collect_sorted_rows(
        df.distinct()
    )


def test_small_groups_are_not_salted_with_many_shuffle_partitions(spark):
    df = spark.range(20_000).select(greatest("id", lit(10_000)).alias("key"), "id")
    with spark_settings(spark, {"spark.sql.shuffle.partitions": "50000"}):
        salted_df = salt_hot_groups(df, ["key"])
    assert {row.key for row in salted_df.filter("_slice is not null").collect()} == {
        10_000
    }
