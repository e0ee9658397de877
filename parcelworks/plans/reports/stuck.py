"""Daily counts and historical backfills of requests stuck in the handoff to shipping."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    greatest,
    lead,
    least,
    lit,
    sequence,
    to_date,
    when,
)

from parcelworks import clock
from parcelworks.errors import validate_period
from parcelworks.functions.times import in_days_before, in_period, timestamp_literal
from parcelworks.operators.picks import latest_per_key
from parcelworks.sinks.reports import CsvFormat, publish_report
from parcelworks.sinks.tables import overwrite_day_partitions
from parcelworks.sources.schemas import INGESTION_ORDER_COLUMNS
from parcelworks.sources.tables import read_table, read_tables
from parcelworks.storage import build_partition_path, resolve_job_folder
from parcelworks.vocabulary import SENT_TO_SHIPPING

STUCK_CSV = CsvFormat(
    {
        "stuck_count": "Count",
        "client_id": "Client Code",
        "first_day": "Created From",
        "last_day": "Created Through",
    },
    sort_by=["client_id"],
)


def count_stuck_requests(
    requests: DataFrame, run_date: date, status: str, days: int
) -> DataFrame:
    """Count each client's requests created in the ``days`` full days before ``run_date`` and still in ``status``."""
    stuck = requests.filter(
        (col("status") == status) & in_days_before("created_at", run_date, days)
    )
    return stuck.groupBy("client_id").agg(count("*").alias("stuck_count"))


def count_stuck_requests_by_day(
    requests: DataFrame,
    events: DataFrame,
    first: date,
    last: date,
    status: str,
    days: int,
) -> DataFrame:
    """Reconstruct ``count_stuck_requests`` from events, as of the start of each day from ``first`` through ``last``.

    Events are first deduplicated to the latest per request and day, so each window partition has at most one row per
    day. A request that ends a day in ``status`` counts as stuck from the following day through its next event's day.
    """
    end_of_day_states = latest_per_key(
        events.filter(col("created_at") < timestamp_literal(last)).select(
            "sr_id",
            *INGESTION_ORDER_COLUMNS,
            to_date("created_at").alias("day"),
            (col("status") == status).alias("stuck"),
        ),
        ["sr_id", "day"],
        INGESTION_ORDER_COLUMNS,
    )
    stuck_intervals = (
        end_of_day_states.withColumn(
            "next_day", lead("day").over(Window.partitionBy("sr_id").orderBy("day"))
        )
        .filter("stuck")
        .select("sr_id", "day", "next_day")
    )
    bookings = requests.filter(
        in_period("created_at", first - timedelta(days=days), last)
    ).select("sr_id", "client_id", to_date("created_at").alias("booked_on"))
    start = greatest(date_add("day", 1), date_add("booked_on", 1), lit(first))
    end = least("next_day", date_add("booked_on", days), lit(last))
    return (
        stuck_intervals.join(bookings, "sr_id")
        .select(
            explode(when(start <= end, sequence(start, end))).alias("run_date"),
            "client_id",
        )
        .groupBy("run_date", "client_id")
        .agg(count("*").alias("stuck_count"))
    )


def stuck_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    status: str = SENT_TO_SHIPPING,
    days: int = 7,
) -> DataFrame:
    """Report per-client counts of requests from the last ``days`` full days still stuck in the handoff to shipping."""
    run_date = run_date or clock.today()
    counts = count_stuck_requests(
        read_table(spark, input_dir, "requests"), run_date, status, days
    )
    period_columns = {
        "first_day": lit(run_date - timedelta(days=days)),
        "last_day": lit(run_date - clock.ONE_DAY),
    }
    folder = resolve_job_folder(spark, output_dir, "stuck_requests")
    return publish_report(
        counts.withColumns(period_columns),
        folder,
        build_partition_path(day=run_date),
        STUCK_CSV,
    ).drop(*period_columns)


def stuck_requests_backfill(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    first: date,
    last: date,
    status: str = SENT_TO_SHIPPING,
    days: int = 7,
) -> DataFrame:
    """Backfill stuck request counts for a date range from the event history, overwriting only those partitions."""
    validate_period(first, last)
    requests, events = read_tables(spark, input_dir, "requests", "tracking_events")
    counts = count_stuck_requests_by_day(requests, events, first, last, status, days)
    folder = resolve_job_folder(spark, output_dir, "stuck_requests_backfill")
    stored_counts = overwrite_day_partitions(
        counts, folder, clock.inclusive_date_range(first, last), "run_date"
    )
    return stored_counts.filter(col("run_date").between(first, last))
