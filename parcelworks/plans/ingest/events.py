"""Compaction of the event table and incremental upserts into the derived milestone table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, struct, to_date, when

from parcelworks import clock, storage
from parcelworks.errors import validate_row_count
from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.times import timestamp_literal
from parcelworks.operators.lineage import materialize
from parcelworks.plans.events import MILESTONES, pivot_milestones
from parcelworks.sinks.keyed import KeyedTable
from parcelworks.sinks.snapshots import (
    get_current_version,
    new_version,
    publish_details,
)
from parcelworks.sinks.tables import write_table
from parcelworks.sources.schemas import INGESTION_ORDER_COLUMNS, TABLE_SCHEMAS
from parcelworks.sources.tables import read_table, table_path

SCAN_KEY = ("sr_id", "status", "location", "event_time")


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first ingested event per ``SCAN_KEY``, with the group's row count as ``copies``.

    Events with a null ``event_time`` are duplicates only if their ``event_id`` also matches.
    """
    fallback_key = when(col("event_time").isNull(), col("event_id"))
    scans = events.groupBy(*SCAN_KEY, fallback_key).agg(
        F.min(struct(*INGESTION_ORDER_COLUMNS, "origin_system", "notes")).alias(
            "first"
        ),
        count("*").alias("copies"),
    )
    return scans.select(*SCAN_KEY, "first.*", "copies").select(
        *TABLE_SCHEMAS["tracking_events"].names, "copies"
    )


def merge_milestones(existing: DataFrame, new_events: DataFrame) -> DataFrame:
    """Idempotently merge new events into the milestones, keeping the earliest times and adding the ``action`` taken."""
    old, new = (
        df.select("sr_id", struct(*MILESTONES).alias(name))
        for name, df in (("old", existing), ("new", pivot_milestones(new_events)))
    )
    merged = struct(
        *(least(f"old.{name}", f"new.{name}").alias(name) for name in MILESTONES)
    )
    action = first_matching_label(
        {"inserted": col("old").isNull(), "kept": merged == col("old")}, "updated"
    )
    joined = old.join(new, "sr_id", "full").withColumns(
        {"merged": merged, "action": action}
    )
    return joined.select("sr_id", "merged.*", "action")


def event_compaction(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the deduplicated event table, partitioned by day, after reconciling row counts with the input."""
    events = read_table(spark, input_dir, "tracking_events")
    deduplicated = deduplicate_events(events).withColumn("day", to_date("created_at"))
    with new_version(
        spark, storage.resolve_job_folder(spark, output_dir, "event_compaction")
    ) as version:
        compacted = write_table(
            deduplicated, table_path(version, "tracking_events"), partition_by=["day"]
        )
        validate_row_count(
            "copies in the compacted table",
            events.count(),
            compacted.agg(F.sum("copies")).first()[0] or 0,
        )
    return compacted.drop("day")


def milestone_upsert(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
) -> DataFrame:
    """Upsert each request's earliest milestones from events ingested since the start of ``run_date``.

    The first run backfills the table from earlier events. Later runs reprocess from the previous run date, which
    covers the rest of that day and any skipped days. Only requests with new events are merged, and only changed rows
    are written. Returns the full table with the ``action`` this run took on each row.
    """
    run_date = run_date or clock.today()
    root = storage.resolve_job_folder(spark, output_dir, "milestone_upsert")
    events = read_table(spark, input_dir, "tracking_events")
    backfill = pivot_milestones(
        events.filter(col("created_at") < timestamp_literal(run_date))
    )
    table = KeyedTable(spark, f"{root}/milestones", backfill.schema, ["sr_id"])
    watermark_path = f"{root}/progress"

    # The watermark is committed after the data, so a failure in between only causes rows to be merged again.
    if get_current_version(spark, watermark_path) is None:
        table.apply(backfill)
        publish_details(spark, watermark_path, complete_before=run_date)
    watermark = storage.read_completion_details(
        spark, get_current_version(spark, watermark_path)
    )["complete_before"]
    new_events = events.filter(
        col("created_at")
        >= timestamp_literal(min(run_date, date.fromisoformat(watermark)))
    )
    affected_rows = table.rows_for(materialize(new_events.select("sr_id").distinct()))
    changes = materialize(
        merge_milestones(affected_rows, new_events).filter(col("action") != "kept")
    )
    table.apply(changes)
    publish_details(spark, watermark_path, complete_before=run_date)
    return (
        table.read()
        .join(changes.select("sr_id", "action"), "sr_id", "left")
        .fillna({"action": "kept"})
    )
