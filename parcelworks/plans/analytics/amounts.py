"""Analytics on the shipment values and cash-on-delivery amounts in the tracking service's documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_join,
    array_size,
    bit_count,
    coalesce,
    col,
    count,
    greatest,
    grouping_id,
    lit,
    size,
    when,
    zeroifnull,
)

from parcelworks.functions.documents import with_column_no_pushdown
from parcelworks.operators.quantiles import with_first_position
from parcelworks.sources.documents import (
    with_booking_fields,
    with_track_document_fields,
)
from parcelworks.sources.tables import read_for_parsing, read_table
from parcelworks.vocabulary import DELIVERED

ROLLUP_LEVELS = ("client_id", "destination_state", "payment_type")
MONEY_SUM_TYPE = "decimal(28,2)"


def collect_item_lists(documents_df: DataFrame) -> DataFrame:
    """Return the payment types, item amounts to collect and a combined payment label per document with a shipment."""
    payment_types = array_compact("payment_types")
    payment_label = when(size(payment_types) > 0, array_join(payment_types, " ")).alias(
        "payment_label"
    )
    shipments_df = with_track_document_fields(documents_df).filter("has_shipment")
    return shipments_df.select(
        "tracking_id", "payment_types", "amounts_to_collect", payment_label
    )


def roll_up_billing(documents_df: DataFrame) -> DataFrame:
    """Roll up delivered shipment totals by client, destination state and payment type; ``depth`` is the rollup level.

    Pre-aggregating at the finest grain avoids replicating every shipment row once per level.
    """
    base_totals_df = (
        with_track_document_fields(documents_df)
        .filter(col("status") == DELIVERED)
        .groupBy(*ROLLUP_LEVELS)
        .agg(
            count("*").alias("shipments"),
            F.sum("total_amount").alias("value"),
            F.sum("amount_to_collect").alias("to_collect"),
            F.sum(greatest("shipment_weight", "vol_weight")).alias("weight"),
        )
    )
    rollup_df = base_totals_df.rollup(*ROLLUP_LEVELS).agg(
        F.sum("shipments").alias("shipment_count"),
        F.sum("value").cast(MONEY_SUM_TYPE).alias("total_value"),
        F.sum("to_collect").cast(MONEY_SUM_TYPE).alias("total_to_collect"),
        F.sum("weight").alias("chargeable_weight"),
        (len(ROLLUP_LEVELS) - bit_count(grouping_id())).alias("depth"),
    )
    return rollup_df.select("depth", *rollup_df.columns[:-1])


def find_cash_mismatches(documents_df: DataFrame) -> DataFrame:
    """Return the documents whose amount to collect differs from the sum of their item amounts."""
    zero = lit(0).cast(MONEY_SUM_TYPE)
    items_amount = aggregate(
        array_compact("amounts_to_collect"),
        zero,
        lambda acc, amount: (acc + amount).cast(MONEY_SUM_TYPE),
    )
    amounts_df = with_track_document_fields(documents_df).select(
        "tracking_id",
        "client_id",
        zeroifnull(array_size("amounts_to_collect")).alias("item_count"),
        col("amount_to_collect").alias("shipment_amount"),
        coalesce(items_amount, zero).alias("items_amount"),
    )
    difference = (col("shipment_amount") - col("items_amount")).cast(MONEY_SUM_TYPE)
    return with_column_no_pushdown(amounts_df, "difference", difference).filter(
        "difference != 0"
    )


def rank_tracked_values(
    requests_df: DataFrame, blobs_df: DataFrame, documents_df: DataFrame
) -> DataFrame:
    """Rank each tracked shipment's value among its client's booked values (descending, zero-based, -1 if absent)."""
    booked_df = (
        with_booking_fields(blobs_df)
        .select("sr_id", col("total_amount").alias("amount"))
        .join(requests_df, "sr_id")
    )
    tracked_df = with_track_document_fields(documents_df).select(
        "tracking_id", "client_id", col("total_amount").alias("amount")
    )
    return with_first_position(tracked_df.dropna(), booked_df, ["client_id"], "amount")


def document_item_lists(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all payment types and item amounts to collect; the billing report shows only the first of each."""
    return collect_item_lists(read_for_parsing(spark, input_dir, "track_documents"))


def billing_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate the count, value, cash to collect and chargeable weight of delivered shipments, with subtotals."""
    return roll_up_billing(read_for_parsing(spark, input_dir, "track_documents"))


def cash_collection_check(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the shipments whose amount to collect differs from the sum of their item amounts."""
    return find_cash_mismatches(read_for_parsing(spark, input_dir, "track_documents"))


def first_position(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the rank of every tracked shipment's value among its client's booked values."""
    blobs_df, documents_df = (
        read_for_parsing(spark, input_dir, name)
        for name in ("request_blobs", "track_documents")
    )
    return rank_tracked_values(
        read_table(spark, input_dir, "requests"), blobs_df, documents_df
    )
