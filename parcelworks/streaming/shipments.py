"""Streaming jobs that flag shipments that have exhausted their pickup attempts or are missing from the route store."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number
from pyspark.sql.types import IntegerType

from parcelworks import clock
from parcelworks.functions.columns import is_true
from parcelworks.functions.times import timestamp_literal, span, time_bucket
from parcelworks.operators.joins import join_salted
from parcelworks.operators.lineage import discard, materialize, materialize_with_count
from parcelworks.operators.sets import union_all
from parcelworks.plans.reports.pickups import DEFAULT_PICKUP_POLICY, PickupPolicy
from parcelworks.sinks.keyed import DELETED, KeyedTable
from parcelworks.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_struct
from parcelworks.sources.tables import read_table
from parcelworks.storage import resolve_job_folder
from parcelworks.streaming.runner import (
    CATCH_UP_CONFIG,
    MicroBatchConfig,
    read_stream,
    run_stream,
)
from parcelworks.vocabulary import PICKUP_REATTEMPT

EXHAUSTED_SHIPMENTS_SCHEMA = build_struct(
    shipment_id=LONG,
    merchant_code=STRING,
    attempt_limit=IntegerType(),
    attempts=LONG,
    reached_at=TIMESTAMP_NTZ,
)
SIGHTINGS_SCHEMA = build_struct(
    tracking_id=STRING, cell=LONG, first_seen=TIMESTAMP_NTZ, last_seen=TIMESTAMP_NTZ
)
UNMATCHED_SHIPMENTS_SCHEMA = build_struct(
    shipment_id=LONG, tracking_id=STRING, vendor_id=LONG, created_at=TIMESTAMP_NTZ
)
# Maximum time from a shipment's creation to its trip departure. Also the time bucket size for stored sightings.
HANDOVER_WINDOW = timedelta(hours=72)


def find_shipments_at_attempt_limit(
    attempts: DataFrame, shipments: DataFrame, policy: PickupPolicy
) -> DataFrame:
    """Return shipments at or above their attempt limit, with the time of the attempt that reached it.

    The constant bound on ``row_number`` lets every task drop a shipment's later attempts before the shuffle.
    """
    attempt_window = Window.partitionBy("shipment_id").orderBy(
        "created_at", "history_id"
    )
    earliest_attempts = attempts.withColumn(
        "attempt_limit", row_number().over(attempt_window)
    ).filter(
        col("attempt_limit") <= max(policy.default.attempts, policy.lenient.attempts)
    )
    limits = policy.classify(shipments).select(
        col("id").alias("shipment_id"), "merchant_code", "attempt_limit"
    )
    counts = attempts.groupBy("shipment_id").agg(count("*").alias("attempts"))
    exhausted_shipments = earliest_attempts.join(counts, "shipment_id").join(
        limits, ["shipment_id", "attempt_limit"]
    )
    return exhausted_shipments.withColumnRenamed("created_at", "reached_at").select(
        *EXHAUSTED_SHIPMENTS_SCHEMA.names
    )


def merge_sightings(sightings: DataFrame) -> DataFrame:
    """Return the first and last trip departure time per tracking id and time bucket (``cell``)."""
    return sightings.groupBy("tracking_id", "cell").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )


def with_sighted_flag(shipments: DataFrame, sightings: DataFrame) -> DataFrame:
    """Add ``sighted``, which is true if the shipment departed on a trip within the handover window after creation.

    The window spans the end of one time bucket and the start of the next. It therefore contains a departure if and
    only if it contains the first bucket's last sighting or the next bucket's first. This avoids joining each shipment
    to every trip for its tracking id.
    """
    join_keys = ["tracking_id", "cell"]
    current_bucket = sightings.select(*join_keys, "last_seen")
    next_bucket = sightings.select(
        "tracking_id", (col("cell") - 1).alias("cell"), "first_seen"
    )
    bucketed_shipments = shipments.withColumn(
        "cell", time_bucket("created_at", HANDOVER_WINDOW)
    )
    created_at = col("created_at")
    is_sighted = (col("last_seen") >= created_at) | (
        col("first_seen") <= created_at + span(HANDOVER_WINDOW)
    )
    joined = join_salted(
        bucketed_shipments,
        current_bucket.join(next_bucket, join_keys, "full"),
        join_keys,
        "left",
    )
    return joined.select(*shipments.columns, is_true(is_sighted).alias("sighted"))


def stream_pickup_exhaustion(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    policy: PickupPolicy = DEFAULT_PICKUP_POLICY,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Flag each shipment as soon as its pickup attempts reach its merchant's limit."""
    folder = resolve_job_folder(spark, output_dir, "stream_pickup_exhaustion")
    history = read_stream(spark, input_dir, "status_history", pace)
    new_attempts = history.filter(col("new_status") == PICKUP_REATTEMPT).drop(
        "new_status"
    )
    attempts_table = KeyedTable(
        spark, f"{folder}/attempts", new_attempts.schema, ["shipment_id", "history_id"]
    )
    exhausted_table = KeyedTable(
        spark, f"{folder}/exhausted", EXHAUSTED_SHIPMENTS_SCHEMA, ["shipment_id"]
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        attempts_table.apply(batch.distinct(), batch_id)
        affected_attempts = attempts_table.rows_for(batch.select("shipment_id"))
        exhausted_table.apply(
            find_shipments_at_attempt_limit(
                affected_attempts, read_table(spark, input_dir, "shipments"), policy
            ),
            batch_id,
        )

    run_stream(new_attempts, folder, pace, process_batch)
    return exhausted_table.read()


def stream_missing_downstream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    run_time: datetime | None = None,
    pace: MicroBatchConfig = CATCH_UP_CONFIG,
) -> DataFrame:
    """Maintain the ``unmatched`` table of shipments whose handover window expired with no match in the route store.

    Newer shipments stay in the ``waiting`` table until the clock (or ``run_time``) passes their deadline, which is
    checked even when no data arrives. Each batch evaluates only its new shipments and those that its trips may match.
    """
    folder = resolve_job_folder(spark, output_dir, "stream_missing_downstream")
    shipments = read_stream(spark, input_dir, "shipments", pace).withColumnRenamed(
        "id", "shipment_id"
    )
    routes = read_stream(spark, input_dir, "route_events", pace).dropna(
        subset="left_at"
    )
    departure_bucket = time_bucket("left_at", HANDOVER_WINDOW)
    trips = routes.select("tracking_id", departure_bucket, "left_at", "left_at").toDF(
        *SIGHTINGS_SCHEMA.names
    )
    sightings_table = KeyedTable(
        spark, f"{folder}/sightings", SIGHTINGS_SCHEMA, ["tracking_id", "cell"]
    )
    waiting_table, unmatched_table = (
        KeyedTable(
            spark,
            f"{folder}/{name}",
            UNMATCHED_SHIPMENTS_SCHEMA,
            ["tracking_id", "shipment_id"],
        )
        for name in ("waiting", "unmatched")
    )

    def is_handover_expired() -> Column:
        return col("created_at") <= timestamp_literal(
            (run_time or clock.now()) - HANDOVER_WINDOW
        )

    def move_expired_to_unmatched() -> None:
        expired_shipments, expired_count = materialize_with_count(
            waiting_table.read().filter(is_handover_expired())
        )
        if expired_count:
            unmatched_table.apply(expired_shipments)
            waiting_table.apply(expired_shipments.withColumn(DELETED, lit(True)))
        discard(expired_shipments)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        new_sightings = batch.filter(col("shipment_id").isNull()).select(
            *SIGHTINGS_SCHEMA.names
        )
        new_shipments = batch.filter(col("shipment_id").isNotNull()).select(
            *UNMATCHED_SHIPMENTS_SCHEMA.names
        )
        sightings_table.apply(
            merge_sightings(
                sightings_table.rows_for(
                    new_sightings.select(*sightings_table.keys)
                ).unionByName(new_sightings)
            ),
            batch_id,
        )
        existing_shipments = (
            table.rows_for(new_sightings.select("tracking_id"))
            for table in (waiting_table, unmatched_table)
        )
        affected_shipments = materialize(
            union_all([new_shipments, *existing_shipments]).distinct()
        )
        evaluated_shipments = materialize(
            with_sighted_flag(
                affected_shipments,
                sightings_table.rows_for(affected_shipments.select("tracking_id")),
            )
        )
        is_expired = is_handover_expired()
        unmatched_table.apply(
            evaluated_shipments.filter(is_expired | col("sighted")).withColumnRenamed(
                "sighted", DELETED
            )
        )
        waiting_table.apply(
            evaluated_shipments.withColumn(DELETED, col("sighted") | is_expired)
        )
        discard(affected_shipments, evaluated_shipments)
        move_expired_to_unmatched()

    shipments_and_trips = union_all(
        [shipments.select(*UNMATCHED_SHIPMENTS_SCHEMA.names), trips]
    ).dropna(subset="tracking_id")
    run_stream(
        shipments_and_trips,
        folder,
        pace,
        process_batch,
        when_idle=move_expired_to_unmatched,
    )
    return unmatched_table.read()
