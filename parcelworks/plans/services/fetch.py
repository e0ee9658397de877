"""Ingest the tracking service's index entries, documents and histories into tables for downstream jobs."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, format_string, lit, when

from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.documents import parse_documents
from parcelworks.functions.text import parse_id
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize
from parcelworks.plans.services.calls import (
    is_http_success,
    execute_calls,
    read_response_log,
    url_encode,
)
from parcelworks.plans.services.client import Service
from parcelworks.sinks.ledgers import DEFAULT_RUN_ID
from parcelworks.sinks.snapshots import new_version
from parcelworks.sinks.tables import write_table
from parcelworks.sources.documents import with_booking_attributes
from parcelworks.sources.schemas import INDEX_REPLY_SCHEMA
from parcelworks.sources.tables import read_table, table_path
from parcelworks.sources.worklists import read_listed_ids
from parcelworks.storage import build_partition_path, resolve_job_folder


@dataclass(frozen=True)
class TrackingPaths:
    """Tracking service endpoint paths; ``%s`` is a placeholder for the tracking id (request id for ``history``)."""

    index: str = "/index/%s"
    document: str = "/documents/%s"
    history: str = "/histories/%s"


DEFAULT_TRACKING_PATHS = TrackingPaths()


def fetch_by_key(
    keys: DataFrame, service: Service, path: str, log_path: str
) -> DataFrame:
    """Return ``key``, ``found`` and ``body`` for each key with a terminal response (2xx or 404) in this or a prior run.

    ``keys`` must have one column of distinct values. Only keys without a terminal response in the log are fetched.
    """
    is_terminal = is_http_success() | (col("http_status") == HTTPStatus.NOT_FOUND.value)
    call_ids = keys.select(col(keys.columns[0]).cast("string").alias("call_id"))
    calls = call_ids.join(
        read_response_log(keys.sparkSession, log_path).filter(is_terminal),
        "call_id",
        "left_anti",
    ).withColumns(
        {
            "queue": col("call_id"),
            "place": lit(0),
            "method": lit("GET"),
            "path": format_string(path, url_encode("call_id")),
            "headers": create_map(lit("Accept"), lit("application/json")),
            "body": lit(None).cast("string"),
        }
    )
    responses = execute_calls(calls, service, log_path).filter(is_terminal)
    return responses.select(
        col("call_id").alias("key"), is_http_success().alias("found"), "body"
    )


def _parse_index_entries(responses: DataFrame) -> DataFrame:
    """Parse request ids from index responses. For an unknown tracking id, the payload may hold a message instead."""
    parsed, fields = parse_documents(responses, "body", INDEX_REPLY_SCHEMA)
    sr_id = when(col("found"), parse_id(fields["payload"].read()))
    return parsed.select(
        col("key").alias("tracking_id"),
        sr_id.alias("sr_id"),
        sr_id.isNotNull().alias("found"),
    )


def fetch_tracking(
    ids: DataFrame, service: Service, paths: TrackingPaths, folder: str
) -> DataFrame:
    """Fetch and publish the index, document and history tables for ``ids``, and return the outcome per tracking id.

    An id is ``unanswered`` if one of its lookups failed and may succeed when the job is rerun.
    """
    spark = ids.sparkSession
    ids = materialize(ids)
    index = _parse_index_entries(
        fetch_by_key(ids, service, paths.index, f"{folder}/log/index")
    )
    documents = fetch_by_key(
        ids, service, paths.document, f"{folder}/log/documents"
    ).withColumnRenamed("key", "tracking_id")
    histories = fetch_by_key(
        index.select("sr_id").dropna().distinct(),
        service,
        paths.history,
        f"{folder}/log/histories",
    )
    histories = histories.select(
        col("key").cast("long").alias("sr_id"), "found", "body"
    )

    tables = {
        "tracking_index": index,
        "track_documents": documents,
        "track_histories": histories,
    }
    with new_version(spark, folder) as version:
        tables_by_path = {
            table_path(version, name): df.filter("found").drop("found")
            for name, df in tables.items()
        }
        run_concurrently(
            spark,
            *(partial(write_table, df, path) for path, df in tables_by_path.items()),
        )

    lookup_results = ids.join(
        index.withColumnRenamed("found", "indexed"), "tracking_id", "left"
    ).join(
        documents.select("tracking_id", col("found").alias("has_document")),
        "tracking_id",
        "left",
    )
    report = join_skewed(
        lookup_results,
        histories.select("sr_id", col("found").alias("has_history")),
        ["sr_id"],
        "left",
    )
    is_indexed, has_document, has_history = map(
        col, ("indexed", "has_document", "has_history")
    )
    outcome = first_matching_label(
        {
            "unanswered": is_indexed.isNull()
            | has_document.isNull()
            | (is_indexed & has_history.isNull()),
            "complete": has_document & has_history,
            "unknown": ~is_indexed & ~has_document,
        },
        otherwise="partial",
    )
    return report.select(
        "tracking_id", "sr_id", has_document, has_history, outcome.alias("outcome")
    )


def document_fetch(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    service: Service,
    paths: TrackingPaths = DEFAULT_TRACKING_PATHS,
    id_files: Sequence[str] | None = None,
    ids: Sequence[str] | None = None,
    run_id: str = DEFAULT_RUN_ID,
) -> DataFrame:
    """Fetch the index entry, document and history for the given ids (default: all worklist and booking ids).

    Rerunning with the same ``run_id`` fetches only unresolved lookups; a new ``run_id`` refetches everything.
    """
    tracking_ids = read_listed_ids(spark, input_dir, id_files, ids)
    if id_files is None and ids is None:
        booked_ids = with_booking_attributes(
            read_table(spark, input_dir, "request_blobs")
        ).select("tracking_id")
        tracking_ids = tracking_ids.union(
            booked_ids.filter(col("tracking_id") != "")
        ).distinct()
    return fetch_tracking(
        tracking_ids,
        service,
        paths,
        f"{resolve_job_folder(spark, output_dir, 'document_fetch')}/{build_partition_path(run=run_id)}",
    )
