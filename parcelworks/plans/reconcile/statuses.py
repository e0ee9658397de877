"""Reconcile request statuses across the request store, tracking events and the tracking service."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    isnotnull,
    lead,
    lit,
    lower,
    try_element_at,
)

from parcelworks.functions.columns import first_matching_label
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize
from parcelworks.operators.picks import latest_per_key
from parcelworks.operators.sets import union_all
from parcelworks.operators.slices import salt_hot_groups
from parcelworks.sources.documents import with_track_history_fields
from parcelworks.sources.schemas import INGESTION_ORDER_COLUMNS
from parcelworks.sources.tables import read_for_parsing, read_table, read_tables


def find_status_drift(
    requests: DataFrame, events: DataFrame, histories: DataFrame
) -> DataFrame:
    """Return requests whose non-null statuses differ, ignoring case. ``odd_one`` names the outlier if two sources agree."""
    status_events = events.dropna(subset="status").select(
        "sr_id", *INGESTION_ORDER_COLUMNS, col("status").alias("event_status")
    )
    last_history_status = try_element_at("statuses", lit(-1)).alias("history_status")
    statuses = (
        requests.select("sr_id", col("status").alias("request_status"))
        .join(
            latest_per_key(status_events, ["sr_id"], INGESTION_ORDER_COLUMNS).drop(
                *INGESTION_ORDER_COLUMNS
            ),
            "sr_id",
            "left",
        )
        .join(
            with_track_history_fields(histories).select("sr_id", last_history_status),
            "sr_id",
            "left",
        )
    )
    request, event, history = (
        lower(f"{source}_status") for source in ("request", "event", "history")
    )
    outlier = first_matching_label(
        {
            "request": (event == history) & (request != event),
            "event": (request == history) & (event != request),
            "history": (request == event) & (history != request),
        },
        otherwise="unclear",
    )
    return statuses.filter(
        (request != event) | (request != history) | (event != history)
    ).withColumn("odd_one", outlier)


def _count_per_slice(status_lists: DataFrame, scans: DataFrame) -> DataFrame:
    """Count history entries and distinct scans per request, salt slice and status, using one shuffle and one sort."""
    # Each status list is shuffled as one row, then explodes to about one row per scan, which doubles the row count.
    num_partitions = 2 * int(
        scans.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    exploded = (
        union_all([scans, status_lists])
        .repartition(num_partitions, "sr_id", "_slice")
        .withColumn("listed", isnotnull("statuses"))
        .withColumn("status", explode(coalesce("statuses", array("status"))))
        .dropna(subset="status")
    )
    # Duplicate scans share a dense rank and history entries all rank last, so each status's last row has both counts.
    status_window = Window.partitionBy("sr_id", "_slice", "status").orderBy(
        "listed", "location", "event_time"
    )
    cumulative_window = status_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    count_columns = {
        "history_count": count_if("listed").over(cumulative_window),
        "event_count": dense_rank().over(status_window) - col("listed").cast("int"),
    }
    running_counts = exploded.withColumns(
        {**count_columns, "next_status": lead("status").over(status_window)}
    )
    return running_counts.filter("next_status is null").select(
        "sr_id", "_slice", "status", *count_columns
    )


def diff_histories(histories: DataFrame, events: DataFrame) -> DataFrame:
    """For each request with a status list, return the statuses whose history and distinct scan counts differ."""
    status_lists = materialize(
        with_track_history_fields(histories).select("sr_id", "statuses")
    ).dropna(subset="statuses")
    scans = events.select("sr_id", "status", "location", "event_time").dropna(
        subset="status"
    )
    slice_counts = _count_per_slice(status_lists, salt_hot_groups(scans, ["sr_id"]))
    # Counts for unsalted requests are already final, so matching ones can be filtered out early.
    candidates = slice_counts.filter(
        "history_count != event_count or _slice is not null"
    )
    return (
        join_skewed(candidates, status_lists, ["sr_id"], "left_semi")
        # Only salted requests have counts to combine, so partial aggregation before this shuffle would waste memory.
        .repartition("sr_id", "status")
        .groupBy("sr_id", "status")
        .agg(
            F.sum("history_count").alias("history_count"),
            F.sum("event_count").alias("event_count"),
        )
        .filter("history_count != event_count")
    )


def status_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the requests whose stored status disagrees with their latest event or with the tracking service."""
    requests, events = read_tables(spark, input_dir, "requests", "tracking_events")
    return find_status_drift(
        requests, events, read_for_parsing(spark, input_dir, "track_histories")
    )


def history_event_diff(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each request's tracking service history with its events to find missing and extra statuses."""
    histories = read_for_parsing(spark, input_dir, "track_histories")
    return diff_histories(histories, read_table(spark, input_dir, "tracking_events"))
