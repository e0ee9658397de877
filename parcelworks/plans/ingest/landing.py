"""Parse raw tracking service responses from the landing directory into a typed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, lit, when

from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.documents import parse_documents, with_nested_column
from parcelworks.functions.text import to_string_or_default
from parcelworks.operators.sets import count_keys_by_store, union_all
from parcelworks.sinks.snapshots import new_version
from parcelworks.sinks.tables import read_table_or_empty
from parcelworks.sources.files import read_document_files, read_document_lines
from parcelworks.sources.schemas import TRACK_DOCUMENT_SCHEMA
from parcelworks.storage import resolve_job_folder


def validate_documents(raw_docs: DataFrame) -> DataFrame:
    """Assign each ``body`` a ``verdict``, returning it as a typed ``document`` if ``ok`` and as ``raw_text`` otherwise.

    A non-empty body without a tracking id is ``corrupt`` regardless of its content.
    """
    parsed_docs, document = parse_documents(raw_docs, "body", TRACK_DOCUMENT_SCHEMA)
    is_well_formed = col("tracking_id").isNotNull() & document.is_object()
    is_valid = is_well_formed & document["payload.serviceRequest"].is_object()
    errors = {
        "missing": to_string_or_default("body", "") == "",
        "corrupt": ~is_well_formed,
        "wrong_shape": ~is_valid,
    }
    return with_nested_column(parsed_docs, "document", document).select(
        "tracking_id",
        first_matching_label(errors, "ok").alias("verdict"),
        when(is_valid, col("document")).alias("document"),
        when(~is_valid, col("body")).alias("raw_text"),
    )


def find_missing_documents(
    validated_docs: DataFrame, expected_keys: DataFrame
) -> DataFrame:
    """Return a ``missing`` row for each expected tracking id absent from ``validated_docs``, using the same schema."""
    counts = count_keys_by_store(
        "tracking_id",
        {"expected": expected_keys, "landed": validated_docs.select("tracking_id")},
    )
    missing_docs = counts.filter("landed = 0").select(
        "tracking_id", lit("missing").alias("verdict")
    )
    return union_all([validated_docs.limit(0), missing_docs])


def summarize_documents(validated_docs: DataFrame) -> DataFrame:
    """Return the tracking id, verdict, status, client, item count and total amount of each document."""
    request = col("document.payload.serviceRequest")
    shipment = request["serviceRequestData"]["shipment"]
    return validated_docs.select(
        "tracking_id",
        "verdict",
        request["status"].alias("status"),
        request["clientId"].alias("client_id"),
        array_size(shipment["shipmentItems"]).alias("item_count"),
        shipment["payment"]["totalAmount"]["value"].alias("total_amount"),
    )


def document_landing(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    one_per_file: bool = False,
    line_end: str = "\n",
    expected_ids: str | None = None,
) -> DataFrame:
    """Publish the JSON responses in ``input_dir`` as a typed nested table and quarantine the invalid ones.

    ``expected_ids`` is the path to a table of requested ``tracking_id`` values. Ids without a response
    are quarantined as ``missing``.
    """
    raw_docs = (
        read_document_files(spark, input_dir)
        if one_per_file
        else read_document_lines(spark, input_dir, line_end)
    )
    if expected_ids is not None:
        expected_keys = (
            spark.read.schema("tracking_id string").parquet(expected_ids).dropna()
        )
    partition_expr = first_matching_label(
        {"accepted": col("verdict") == "ok"}, "quarantine"
    )
    validated_docs = validate_documents(raw_docs).withColumn("part", partition_expr)
    with new_version(
        spark, resolve_job_folder(spark, output_dir, "document_landing")
    ) as version_dir:
        # A single partitioned write routes all documents, parsing each one once and avoiding a shuffle.
        validated_docs.write.partitionBy("part").parquet(version_dir)
        if expected_ids is not None:
            # Read only the id column from the written table. Using the raw text would require another full scan.
            missing_docs = find_missing_documents(
                read_table_or_empty(spark, version_dir, validated_docs.schema),
                expected_keys,
            )
            missing_docs.withColumn("part", partition_expr).write.partitionBy(
                "part"
            ).parquet(version_dir, "append")
    return summarize_documents(
        read_table_or_empty(spark, version_dir, validated_docs.schema)
    )
