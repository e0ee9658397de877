"""Resolve tracking ids to their request ids, track documents and histories."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from parcelworks.functions.columns import first_matching_label
from parcelworks.operators.bloom import bloom_prefilter
from parcelworks.operators.joins import join_skewed
from parcelworks.operators.lineage import materialize_if_large
from parcelworks.sources.documents import (
    with_track_document_fields,
    with_track_history_fields,
)

NOT_FOUND = "not_found"
BAD_HISTORY = "bad_history"
SKIPPED = "skipped"

PROBLEM_REASONS = {
    NOT_FOUND: "the tracking index does not know the id",
    BAD_HISTORY: "the request's history is missing or unreadable",
    SKIPPED: "the request's history has no status code",
}


def join_track_documents(
    df: DataFrame, documents: DataFrame, ids: DataFrame
) -> DataFrame:
    """Left join track document fields onto ``df``, prefiltering documents by ``ids`` to reduce the shuffle.

    ``ids`` must contain every tracking id in ``df`` and should be cheap to read.
    """
    return with_track_document_fields(
        join_skewed(
            df, bloom_prefilter(documents, ids, "tracking_id"), ["tracking_id"], "left"
        )
    )


def _join_request_ids(ids: DataFrame, index: DataFrame) -> DataFrame:
    ids = materialize_if_large(ids)
    return materialize_if_large(
        ids.join(bloom_prefilter(index, ids, "tracking_id"), "tracking_id", "left")
    )


def _get_request_histories(requests: DataFrame, histories: DataFrame) -> DataFrame:
    request_ids = requests.select("sr_id").dropna()
    matched_histories = bloom_prefilter(histories, request_ids, "sr_id").join(
        request_ids.distinct(), "sr_id", "left_semi"
    )
    problem = first_matching_label(
        {BAD_HISTORY: ~col("readable"), SKIPPED: ~col("has_status_code")}
    )
    return (
        with_track_history_fields(matched_histories)
        .drop("body")
        .withColumn("problem", problem)
    )


def get_listed_histories(
    ids: DataFrame, index: DataFrame, histories: DataFrame
) -> DataFrame:
    """Return the parsed histories for the given tracking ids, with a ``problem`` code for any that are unusable.

    Only matching histories are shuffled and parsed, once each, even if several ids map to the same request.
    """
    return _get_request_histories(_join_request_ids(ids, index), histories)


def resolve_tracking(
    ids: DataFrame, index: DataFrame, histories: DataFrame
) -> DataFrame:
    """Return one row per tracking id with its ``sr_id``, history fields and a ``problem`` code if resolution failed."""
    requests = _join_request_ids(ids, index)
    resolved = join_skewed(
        requests, _get_request_histories(requests, histories), ["sr_id"], "left"
    )
    lookup_problem = first_matching_label(
        {NOT_FOUND: col("sr_id").isNull(), BAD_HISTORY: col("readable").isNull()}
    )
    return resolved.withColumn("problem", coalesce(lookup_problem, "problem"))
