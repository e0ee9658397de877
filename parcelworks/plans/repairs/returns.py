"""Return-to-origin commands for shipments that have exhausted their pickup attempts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from parcelworks.functions.payloads import payload_digest, build_json_body
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.operators.lineage import materialize
from parcelworks.plans.reports.pickups import (
    DEFAULT_PICKUP_POLICY,
    PickupPolicy,
    read_exhausted_pickups,
)
from parcelworks.sinks.outbox import queue_commands


def _build_commands(
    df: DataFrame, method: str, entity_key: str, body: dict
) -> DataFrame:
    return df.select(
        payload_digest(
            "return", method, col(entity_key), col("merchant_reference_id")
        ).alias("command_id"),
        lit(method).alias("method"),
        col(entity_key).alias("entity_key"),
        "merchant_reference_id",
        build_json_body(body).alias("body"),
        "merchant_code",
    )


def build_return_commands(exhausted_pickups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build one command per merchant reference and, for ``detailed`` merchants, another per tracking id and reference.

    Command ids do not depend on the run, so reruns are idempotent: a shipment that still qualifies is not returned twice.
    """
    merchant_reference = col("merchant_reference_id")
    merchant_code = F.min("merchant_code").alias("merchant_code")
    with_reference = exhausted_pickups.filter(merchant_reference != "")
    detailed_pickups = with_reference.filter(
        (col("policy_class") == "detailed") & col("tracking_id").isNotNull()
    )
    plain_body = {
        "merchant_reference_id": merchant_reference,
        "reason": "attempts_exhausted",
    }
    request_detail = {
        "tracking_id": col("tracking_id"),
        "merchant_reference_id": merchant_reference,
        "reason": "Pickup reattempts exceeded",
    }
    orders = with_reference.groupBy(merchant_reference).agg(merchant_code)
    parcels = detailed_pickups.groupBy("tracking_id", merchant_reference).agg(
        merchant_code
    )
    return (
        _build_commands(orders, "POST", "merchant_reference_id", plain_body),
        _build_commands(
            parcels, "PUT", "tracking_id", {"request_details": [request_detail]}
        ),
    )


def return_commands(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    policy: PickupPolicy = DEFAULT_PICKUP_POLICY,
) -> DataFrame:
    """Queue return-to-origin commands for shipments that have exhausted their pickup attempts."""
    plain, detailed = build_return_commands(
        materialize(read_exhausted_pickups(spark, input_dir, run_date, policy))
    )
    run_concurrently(
        spark,
        lambda: queue_commands(
            plain, output_dir, "return", {"Accept": "application/json"}
        ),
        lambda: queue_commands(
            detailed,
            output_dir,
            "detailed_return",
            {"X-Merchant-Code": col("merchant_code")},
        ),
    )
    return plain.unionByName(detailed).drop("merchant_code")
