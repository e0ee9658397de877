"""Extract jobs for the operational stores: full snapshots, changed shipments, due requests and daily logs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    to_date,
)

from parcelworks import clock, storage
from parcelworks.errors import InputError
from parcelworks.functions.times import in_period, on_day
from parcelworks.sinks.tables import overwrite_day_partitions, write_table
from parcelworks.sources.files import find_daily_tables, read_daily_tables
from parcelworks.sources.relational import Source, read_shards, read_source
from parcelworks.sources.schemas import TABLE_SCHEMAS, get_subschema
from parcelworks.sources.tables import table_path

EXTRACTED_COLUMNS = ("id", "tracking_id", "merchant_reference_id", "vendor_id", "state")
DUE_COLUMNS = ("client_id", "sr_type", "status", "tier")
DAILY_FAILURES = get_subschema(
    "creation_failures", "id", "tracking_id", "reason", "created_at", "client_request"
)
_PERIOD_NAME = "until=%Y%m%dT%H%M%S.%f"


def filter_changed_between(
    shipments: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return shipments last changed from ``start`` up to ``end``, using ``created_at`` if ``updated_at`` is null.

    The filter references the source columns directly to allow predicate pushdown.
    """
    updated_in_period = in_period("updated_at", start, end)
    created_in_period = col("updated_at").isNull() & in_period("created_at", start, end)
    changed_at = coalesce("updated_at", "created_at").alias("changed_at")
    return shipments.filter(updated_in_period | created_in_period).select(
        *EXTRACTED_COLUMNS, changed_at
    )


def compute_daily_failure_stats(failures: DataFrame) -> DataFrame:
    """Aggregate the failure log by day: row count, distinct tracking ids, late-arriving rows and maximum id."""
    return failures.groupBy("day").agg(
        date_format("day", "yyyyMMdd").alias("suffix"),
        count("*").alias("row_count"),
        count_distinct("tracking_id").alias("tracking_ids"),
        count_if(to_date("created_at") < col("day")).alias("late_rows"),
        F.max("id").alias("max_id"),
    )


def _list_extracted_period_ends(spark: SparkSession, progress: str) -> list[datetime]:
    return [
        datetime.strptime(name, _PERIOD_NAME)
        for name in storage.list_child_names(spark, progress)
    ]


def _resolve_shard_paths(input_dir: str, shards: Sequence[Source]) -> list[Source]:
    return [
        f"{input_dir}/{shard}" if isinstance(shard, str) else shard for shard in shards
    ]


def table_snapshot(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    shards: Sequence[Source] | None = None,
) -> DataFrame:
    """Write a full snapshot of a store table from its database or shards to the directory downstream jobs read.

    Each shard is a database table or a snapshot name under ``input_dir``; the default is the table's own snapshot.
    Tables with a ``day`` column are partitioned by it so that daily reports can prune partitions.
    """
    if table not in TABLE_SCHEMAS:
        raise InputError(
            f"{table} is none of the store tables: {', '.join(TABLE_SCHEMAS)}"
        )
    sources = (
        _resolve_shard_paths(input_dir, shards)
        if shards
        else [table_path(input_dir, table)]
    )
    output_path = table_path(
        storage.resolve_job_folder(spark, output_dir, "table_snapshot"), table
    )
    if any(
        isinstance(source, str) and storage.is_same_path(spark, source, output_path)
        for source in sources
    ):
        raise InputError(f"{output_path} cannot be copied onto itself")
    df = read_shards(spark, sources, TABLE_SCHEMAS[table]).drop("shard")
    return write_table(
        df, output_path, partition_by=["day"] if "day" in df.columns else []
    )


def source_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    source: Source | None = None,
    until: datetime | None = None,
    first_start: datetime = datetime(1970, 1, 1),
) -> DataFrame:
    """Incrementally extract shipments changed between the previous watermark and ``until`` (default: last midnight).

    The source is a database table or a snapshot, and defaults to the snapshot in ``input_dir``. The initial extract
    starts at ``first_start``. Rerunning a period overwrites it.
    """
    until = clock.to_naive_utc(until or clock.today())
    job_dir = storage.resolve_job_folder(spark, output_dir, "source_extract")
    period_ends = _list_extracted_period_ends(spark, f"{job_dir}/progress")
    if until not in period_ends and any(end > until for end in period_ends):
        raise InputError(f"{until} lies inside a period that is already extracted")
    start = max((end for end in period_ends if end < until), default=first_start)

    read_schema = get_subschema(
        "shipments", *EXTRACTED_COLUMNS, "created_at", "updated_at"
    )
    shipments = read_source(
        spark, source or table_path(input_dir, "shipments"), read_schema
    )
    partition_name = until.strftime(_PERIOD_NAME)
    extract = write_table(
        filter_changed_between(shipments, start, until),
        f"{job_dir}/table/{partition_name}",
    )
    storage.write_text(
        spark, f"{job_dir}/progress/{partition_name}", f"from {start} until {until}\n"
    )
    return extract


def shard_union(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    shards: Sequence[Source],
    run_date: date | None = None,
) -> DataFrame:
    """Union the requests due on the run date from all request store shards into one table.

    Each shard is a database table or a snapshot name under ``input_dir``. Older shards may lack the ``tier`` column.
    """
    run_date = run_date or clock.today()
    sources = _resolve_shard_paths(input_dir, shards)
    read_schema = get_subschema(
        "requests", "sr_id", *DUE_COLUMNS, "service_completion_date"
    )
    due = read_shards(spark, sources, read_schema, optional=["tier"]).filter(
        on_day("service_completion_date", run_date)
    )
    job_dir = storage.resolve_job_folder(spark, output_dir, "shard_union")
    return write_table(
        due.select("sr_id", "shard", *DUE_COLUMNS), f"{job_dir}/day={run_date}"
    )


def daily_tables_consolidation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    prefix: str = "creation_failures",
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Consolidate the ``<prefix>_yyyyMMdd`` failure logs into one table partitioned by day and return daily stats.

    Loads only ``days`` if given, otherwise all available days. Reloading a day overwrites its partition.
    """
    tables_by_day = find_daily_tables(spark, input_dir, prefix)
    days = list(tables_by_day) if days is None else days
    if missing_days := [str(day) for day in days if day not in tables_by_day]:
        raise InputError(f"there is no daily table for {', '.join(missing_days)}")
    failures = read_daily_tables(
        spark, {tables_by_day[day] for day in days}, DAILY_FAILURES
    )
    job_dir = storage.resolve_job_folder(
        spark, output_dir, "daily_tables_consolidation"
    )
    return compute_daily_failure_stats(
        overwrite_day_partitions(
            failures, table_path(job_dir, "creation_failures"), days
        )
    )
