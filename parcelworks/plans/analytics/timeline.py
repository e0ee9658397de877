"""Timelines of selected parcels across five source stores, for on-call investigation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from parcelworks.functions.columns import nulls_last
from parcelworks.operators.joins import join_salted
from parcelworks.operators.sequences import with_window_measures, row_number
from parcelworks.operators.sets import union_all
from parcelworks.sources.tables import read_tables
from parcelworks.sources.worklists import read_listed_ids

INPUT_TABLES = (
    "creation_failures",
    "tracking_index",
    "tracking_events",
    "shipments",
    "status_history",
    "route_events",
    "outbound_messages",
)


def build_timelines(
    ids: DataFrame,
    failures: DataFrame,
    tracking_index: DataFrame,
    events: DataFrame,
    shipments: DataFrame,
    history: DataFrame,
    routes: DataFrame,
    messages: DataFrame,
) -> DataFrame:
    """Union and deduplicate timestamped entries from all stores, numbered chronologically per tracking id."""

    def select_entries(
        store: str,
        df: DataFrame,
        time_column: str,
        detail_column: str,
        id_lookup: DataFrame = ids,
    ) -> DataFrame:
        """Select a store's entries for the requested ids. The first column of ``id_lookup`` is the join key."""
        join_key = id_lookup.columns[0]
        timestamped = (
            df.select(join_key, time_column, detail_column)
            .toDF(join_key, "happened_at", "detail")
            .dropna(subset="happened_at")
        )
        matched = join_salted(timestamped, id_lookup, [join_key])
        return matched.select(
            "tracking_id", lit(store).alias("store"), "happened_at", "detail"
        )

    request_lookup = tracking_index.join(ids, "tracking_id", "left_semi").select(
        "sr_id", "tracking_id"
    )
    shipment_lookup = join_salted(
        shipments.selectExpr("tracking_id", "id as shipment_id"),
        ids,
        ["tracking_id"],
        "left_semi",
    )
    entries = union_all(
        [
            select_entries("failure", failures, "created_at", "reason"),
            select_entries("event", events, "event_time", "status", request_lookup),
            select_entries(
                "shipping",
                history,
                "created_at",
                "new_status",
                shipment_lookup.select("shipment_id", "tracking_id"),
            ),
            select_entries("route", routes, "left_at", "from_hub"),
            select_entries(
                "push",
                messages.withColumnRenamed("group_id", "tracking_id"),
                "created_at",
                "message",
            ),
        ]
    ).distinct()
    numbered = with_window_measures(
        entries,
        ["tracking_id"],
        ["happened_at", "store", *nulls_last("detail")],
        step_no=row_number(),
    )
    return numbered.select("tracking_id", "step_no", "store", "happened_at", "detail")


def parcel_timeline(
    spark: SparkSession,
    input_dir: str,
    *,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None
) -> DataFrame:
    """Merge records from five stores into one numbered timeline per requested tracking id."""
    return build_timelines(
        read_listed_ids(spark, input_dir, id_files, ids),
        *read_tables(spark, input_dir, *INPUT_TABLES)
    )
