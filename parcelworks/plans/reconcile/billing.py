"""Audit external clients' large requests for missed billing, duplicate billing and missing billing details."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, dayofmonth, lit, trunc, when

from parcelworks.functions.columns import first_matching_label, is_true
from parcelworks.operators.bloom import bloom_prefilter
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize
from parcelworks.plans.reports.billing import INPUT_TABLES
from parcelworks.plans.tracking import join_track_documents
from parcelworks.sources.documents import with_booking_attributes
from parcelworks.sources.tables import read_tables
from parcelworks.vocabulary import IN_HOUSE_CLIENT, LARGE_FORWARD, LARGE_REVERSE


def audit_bills(
    requests: DataFrame, blobs: DataFrame, events: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return each request with its half-month ``period_start``, ``tracking_id`` and billing ``verdict``.

    A bill has one line per tracking id. When billable requests share an id, all but the first in each period are
    labeled ``merged``, and the first in each subsequent period is labeled ``billed_before``.
    """
    created_date = col("created_at").cast("date")
    period_start = date_add(
        trunc(created_date, "month"),
        when(dayofmonth(created_date) > 15, 15).otherwise(0),
    )
    tracking_ids = with_booking_attributes(
        bloom_prefilter(blobs, requests, "sr_id")
    ).select("sr_id", "tracking_id")
    event_flags = (
        bloom_prefilter(events, requests, "sr_id")
        .select("sr_id", lit(True).alias("moved"))
        .distinct()
    )
    periods = requests.select("sr_id", "client_id", period_start.alias("period_start"))
    bookings = materialize(
        periods.join(tracking_ids, "sr_id", "left").join(event_flags, "sr_id", "left")
    )

    billable = bookings.filter("moved and tracking_id is not null")
    bill_lines = billable.groupBy("tracking_id", "period_start").agg(
        F.min("sr_id").alias("billed_request")
    )
    billed_ids = billable.groupBy("tracking_id").agg(
        F.min("period_start").alias("first_period")
    )
    billed_ids = join_track_documents(billed_ids, documents, billable).select(
        "tracking_id", "first_period", "has_request"
    )
    joined = join_skewed(bookings, bill_lines, ["tracking_id", "period_start"], "left")
    checks = {
        "no_event": col("moved").isNull(),
        "no_tracking_id": col("tracking_id").isNull(),
        "merged": col("billed_request") < col("sr_id"),
        "billed_before": col("first_period") < col("period_start"),
        "no_details": ~is_true(col("has_request")),
    }
    return join_skewed(joined, billed_ids, ["tracking_id"], "left").select(
        "sr_id",
        "client_id",
        "period_start",
        "tracking_id",
        first_matching_label(checks, "ok").alias("verdict"),
    )


def billing_audit(
    spark: SparkSession,
    input_dir: str,
    *,
    in_house_client: str = IN_HOUSE_CLIENT,
    request_types: Sequence[str] = (LARGE_FORWARD, LARGE_REVERSE),
) -> DataFrame:
    """Audit every large request from external clients across all billing periods."""
    requests, *other_tables = read_tables(spark, input_dir, *INPUT_TABLES)
    is_chargeable = (col("client_id") != in_house_client) & col("sr_type").isin(
        *request_types
    )
    return audit_bills(requests.filter(is_chargeable), *other_tables)
