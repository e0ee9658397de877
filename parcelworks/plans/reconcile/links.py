"""Referential integrity checks between stores. Broken links silently drop rows from the reports."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from parcelworks.operators.sets import count_keys_by_store, union_all
from parcelworks.sources.tables import read_table


class SharedKey(NamedTuple):
    """A join key shared by several tables."""

    columns: Mapping[str, str]
    """The key's column name in each table."""
    links: Mapping[str, tuple[str, str]]
    """The foreign key relationships on this key, as (source table, target table) by link name."""


SHARED_KEYS = (
    SharedKey(
        dict.fromkeys(
            [
                "requests",
                "request_blobs",
                "tracking_events",
                "tracking_index",
                "track_histories",
            ],
            "sr_id",
        ),
        {
            "request_blob": ("requests", "request_blobs"),
            "request_event": ("requests", "tracking_events"),
            "event_request": ("tracking_events", "requests"),
            "index_request": ("tracking_index", "requests"),
            "index_history": ("tracking_index", "track_histories"),
        },
    ),
    SharedKey(
        {"requests": "client_request_id", "shipments": "merchant_reference_id"},
        {"request_shipment": ("requests", "shipments")},
    ),
    SharedKey(
        {"status_history": "shipment_id", "shipments": "id"},
        {"history_shipment": ("status_history", "shipments")},
    ),
    SharedKey(
        {"shipments": "tracking_id", "track_documents": "tracking_id"},
        {"shipment_document": ("shipments", "track_documents")},
    ),
)


def _link_stats_struct(link: str, source_table: str, target_table: str) -> Column:
    source_count = col(source_table)
    key = col("key")
    is_orphaned = key.isNotNull() & (source_count > 0) & (col(target_table) == 0)
    return struct(
        lit(link).alias("link"),
        zeroifnull(F.sum(source_count)).alias("row_count"),
        zeroifnull(F.sum(when(key.isNull(), source_count))).alias("null_rows"),
        zeroifnull(F.sum(when(is_orphaned, source_count))).alias("broken_rows"),
        count_if(is_orphaned).alias("broken_keys"),
    )


def check_referential_integrity(
    tables: Mapping[str, DataFrame], shared_key: SharedKey
) -> DataFrame:
    """Return one row of counts per link on a shared key. All links share one scan of each table and one shuffle."""
    counts = count_keys_by_store(
        "key",
        {
            table: tables[table].select(column)
            for table, column in shared_key.columns.items()
        },
    )
    link_stats = array(
        *(
            _link_stats_struct(link, *table_pair)
            for link, table_pair in shared_key.links.items()
        )
    )
    return counts.agg(link_stats.alias("totals")).select(inline("totals"))


def link_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows with a null or orphaned foreign key for each of the eight links between stores."""
    table_names = {name for shared_key in SHARED_KEYS for name in shared_key.columns}
    tables = {name: read_table(spark, input_dir, name) for name in table_names}
    return union_all(
        check_referential_integrity(tables, shared_key) for shared_key in SHARED_KEYS
    )
