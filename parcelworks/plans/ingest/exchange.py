"""Export requests and their booking blobs to another system as CSV."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, octet_length, sha2

from parcelworks.errors import validate_row_count
from parcelworks.sinks.reports import write_quoted_csv
from parcelworks.sinks.snapshots import new_version
from parcelworks.sinks.tables import write_table
from parcelworks.sources.files import read_quoted_csv
from parcelworks.sources.tables import read_tables, table_path
from parcelworks.storage import resolve_job_folder

REQUEST_COLUMNS = ("sr_id", "tier", "service_completion_date")


def receipt(records: DataFrame) -> DataFrame:
    """Replace each record's blob with its byte length and SHA-256 checksum so the receiver can verify the export."""
    return records.select(
        *REQUEST_COLUMNS,
        octet_length("body").cast("long").alias("body_bytes"),
        sha2("body", 256).alias("body_sha256"),
    )


def blob_csv_exchange(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export requests and blobs as quoted CSV, validate the read-back count, and publish with a checksum receipt."""
    requests, blobs = read_tables(spark, input_dir, "requests", "request_blobs")
    records = requests.select(*REQUEST_COLUMNS).join(blobs, "sr_id")
    with new_version(
        spark, resolve_job_folder(spark, output_dir, "blob_csv_exchange")
    ) as version:
        write_metrics = Observation()
        write_quoted_csv(
            records.observe(write_metrics, count("*").alias("records")),
            f"{version}/csv",
        )
        read_back = read_quoted_csv(spark, f"{version}/csv", records.schema)
        stored_receipt = write_table(receipt(read_back), table_path(version, "receipt"))
        validate_row_count(
            "records read back", write_metrics.get["records"], stored_receipt.count()
        )
    return stored_receipt
