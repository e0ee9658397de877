"""Reports on shipments that have exhausted their pickup attempts and are due for return to origin."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from parcelworks import clock
from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.times import timestamp_literal
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.sinks.reports import CsvFormat, write_csv, write_notice
from parcelworks.sinks.tables import write_table
from parcelworks.sources.tables import read_tables
from parcelworks.storage import build_partition_path, resolve_job_folder
from parcelworks.vocabulary import OUT_FOR_PICKUP, PICKUP_REATTEMPT

# Values of shipments.flags that allow a return. Matched by equality, not as a bitmask.
RETURNABLE_FLAGS = (0, 16)
# Policy classes counted in each line of the daily notice. Detailed merchants use the default limit.
NOTICE_RULES = {
    "default": ("default", "detailed"),
    "detailed": ("detailed",),
    "lenient": ("lenient",),
    "all": ("default", "detailed", "lenient"),
}
RETURN_LIST_CSV = CsvFormat(
    {"merchant_reference_id": "merchant_reference_id"},
    sort_by=["merchant_reference_id"],
)


@dataclass(frozen=True)
class PickupLimit:
    """Maximum pickup ``attempts`` for shipments updated within ``lookback_days`` before the run date."""

    attempts: int
    lookback_days: int

    def is_recent(self, run_date: date) -> Column:
        return col("updated_at") >= timestamp_literal(
            run_date - timedelta(days=self.lookback_days)
        )


@dataclass(frozen=True)
class PickupPolicy:
    """Pickup limits by merchant. Detailed merchants also get a return command per tracking ID."""

    default: PickupLimit = PickupLimit(attempts=5, lookback_days=20)
    lenient: PickupLimit = PickupLimit(attempts=10, lookback_days=10)
    detailed_merchants: Sequence[str] = ("M1",)
    lenient_merchants: Sequence[str] = ("M2", "M3")
    exempt_merchants: Sequence[str] = ("M0", "M4", "M5", "M6")

    def classify(self, shipments: DataFrame) -> DataFrame:
        """Return the shipments subject to a limit, with their ``policy_class`` and ``attempt_limit``."""
        merchant = col("merchant_code")
        is_lenient = merchant.isin(list(self.lenient_merchants))
        is_detailed = merchant.isin(list(self.detailed_merchants))
        return shipments.filter(
            merchant.isNotNull() & ~merchant.isin(list(self.exempt_merchants))
        ).withColumns(
            {
                "policy_class": first_matching_label(
                    {"lenient": is_lenient, "detailed": is_detailed}, "default"
                ),
                "attempt_limit": when(is_lenient, self.lenient.attempts).otherwise(
                    self.default.attempts
                ),
            }
        )

    def is_recent(self, run_date: date) -> Column:
        """Return whether a shipment was updated within its merchant's lookback window."""
        is_lenient = col("merchant_code").isin(list(self.lenient_merchants))
        return (is_lenient & self.lenient.is_recent(run_date)) | (
            ~is_lenient & self.default.is_recent(run_date)
        )


DEFAULT_PICKUP_POLICY = PickupPolicy()


def count_pickup_attempts(history: DataFrame) -> DataFrame:
    """Count failed pickup ``attempts`` per shipment, omitting shipments with none."""
    reattempts = history.filter(col("new_status") == PICKUP_REATTEMPT)
    return reattempts.groupBy("shipment_id").agg(count("*").alias("attempts"))


def find_exhausted_pickups(
    shipments: DataFrame, history: DataFrame, run_date: date, policy: PickupPolicy
) -> DataFrame:
    """Return shipments awaiting pickup whose all-time attempt count has reached their limit."""
    pending_pickups = policy.classify(shipments).filter(
        col("state").isin(PICKUP_REATTEMPT, OUT_FOR_PICKUP)
        & col("flags").isin(*RETURNABLE_FLAGS)
        & policy.is_recent(run_date)
    )
    return (
        pending_pickups.withColumnRenamed("id", "shipment_id")
        .join(count_pickup_attempts(history), "shipment_id")
        .filter(col("attempts") >= col("attempt_limit"))
        .select(
            "shipment_id",
            "merchant_reference_id",
            "tracking_id",
            "merchant_code",
            "policy_class",
            "attempts",
        )
    )


def read_exhausted_pickups(
    spark: SparkSession, input_dir: str, run_date: date | None, policy: PickupPolicy
) -> DataFrame:
    shipments, history = read_tables(spark, input_dir, "shipments", "status_history")
    return find_exhausted_pickups(shipments, history, run_date or clock.today(), policy)


def count_per_rule(exhausted: DataFrame) -> DataFrame:
    """Count shipments and distinct merchant references per rule, including rules with no matches."""
    counts_by_reference = exhausted.groupBy("merchant_reference_id").agg(
        *(
            count_if(col("policy_class").isin(*classes)).alias(rule)
            for rule, classes in NOTICE_RULES.items()
        )
    )
    totals = [
        struct(
            lit(rule).alias("rule_name"),
            zeroifnull(F.sum(rule)).alias("shipment_count"),
            count(when(col(rule) > 0, col("merchant_reference_id"))).alias(
                "reference_count"
            ),
        )
        for rule in NOTICE_RULES
    ]
    counts = counts_by_reference.agg(array(*totals).alias("totals")).select(
        inline("totals")
    )
    return counts.withColumn("is_empty", col("shipment_count") == 0)


def _format_notice(exhausted: DataFrame) -> str:
    return "\n".join(
        (
            f"{row.rule_name}: no shipments are due for return"
            if row.is_empty
            else f"{row.rule_name}: {row.shipment_count} shipments, {row.reference_count} merchant references"
        )
        for row in count_per_rule(exhausted).collect()
    )


def exhausted_pickups(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date | None = None,
    policy: PickupPolicy = DEFAULT_PICKUP_POLICY,
) -> DataFrame:
    """Find the shipments that are due for return; write their merchant references and a notice with the counts."""
    run_date = run_date or clock.today()
    folder = resolve_job_folder(spark, output_dir, "exhausted_pickups")
    partition = build_partition_path(day=run_date)
    exhausted = write_table(
        read_exhausted_pickups(spark, input_dir, run_date, policy),
        f"{folder}/table/{partition}",
    )
    merchant_references = exhausted.select("merchant_reference_id").dropna().distinct()
    run_concurrently(
        spark,
        lambda: write_csv(
            merchant_references, f"{folder}/csv/{partition}", RETURN_LIST_CSV
        ),
        lambda: write_notice(spark, folder, partition, _format_notice(exhausted)),
    )
    return exhausted


def exhausted_pickup_summary(
    spark: SparkSession,
    input_dir: str,
    *,
    run_date: date | None = None,
    policy: PickupPolicy = DEFAULT_PICKUP_POLICY,
) -> DataFrame:
    """Count the shipments and merchant references matching each return rule, plus the overall total."""
    return count_per_rule(read_exhausted_pickups(spark, input_dir, run_date, policy))
