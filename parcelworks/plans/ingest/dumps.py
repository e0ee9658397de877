"""Load tab-separated query dumps from a copy of the shipping store and upsert them into the snapshot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, nullif, struct, when

from parcelworks.functions.columns import first_matching_label
from parcelworks.functions.text import parse_id
from parcelworks.functions.times import parse_clock_text
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.operators.picks import latest_per_key
from parcelworks.operators.sets import union_all
from parcelworks.sinks.snapshots import new_version
from parcelworks.sinks.tables import write_table
from parcelworks.sources.tables import read_table, table_path
from parcelworks.sources.worklists import DUMP_LAYOUT, read_lines
from parcelworks.storage import resolve_job_folder

DUMP_VALUE_COLUMNS = ("tracking_id", "state", "updated_at")


def parse_dumps(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split dump lines into valid typed rows and raw malformed lines, dropping empty lines and headers."""
    fields = (
        DUMP_LAYOUT.split(lines)
        .filter((col("line") != "") & (col("id") != "id"))
        .withColumns({name: nullif(name, lit("NULL")) for name in DUMP_VALUE_COLUMNS})
    )
    is_valid = (
        (col("field_count") == len(DUMP_LAYOUT.schema))
        & parse_id("id").isNotNull()
        & (col("updated_at").isNull() | parse_clock_text("updated_at").isNotNull())
    )
    return (
        fields.filter(is_valid).select("line_id", *DUMP_LAYOUT.typed()),
        fields.filter(~is_valid).select(
            "line_id", "file_name", col("line").alias("raw_line")
        ),
    )


def upsert_dumped_shipments(shipments: DataFrame, dump_records: DataFrame) -> DataFrame:
    """Upsert the latest dump record per id and return all shipments with the ``action`` taken.

    An existing shipment is updated only if the dump record is newer.
    """
    latest_records = latest_per_key(dump_records, ["id"], ["updated_at", "line_id"])
    changes = latest_records.select("id", struct(*DUMP_VALUE_COLUMNS).alias("change"))
    target_updated_at = col("updated_at")
    source_updated_at = col("change.updated_at")
    is_newer = (target_updated_at < source_updated_at) | (
        target_updated_at.isNull() & source_updated_at.isNotNull()
    )
    action = first_matching_label(
        {"inserted": col("stored").isNull(), "updated": is_newer}, "kept"
    )
    merged_values = {
        name: when(action == "kept", col(name)).otherwise(col("change")[name])
        for name in DUMP_VALUE_COLUMNS
    }
    return (
        shipments.withColumn("stored", lit(True))
        .join(changes, "id", "full")
        .withColumns({**merged_values, "action": action})
        .select(*shipments.columns, "action")
    )


def _publish(
    spark: SparkSession, root: str, table_name: str, df: DataFrame, malformed: DataFrame
) -> list[DataFrame]:
    with new_version(spark, root) as version:
        return run_concurrently(
            spark,
            lambda: write_table(df, table_path(version, table_name)),
            lambda: write_table(malformed, table_path(version, "quarantine")),
        )


def state_dump_load(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files: Sequence[str] | None = None
) -> DataFrame:
    """Load dumps into a typed table and quarantine malformed lines. Return their union with a ``valid`` flag."""
    dump_records, malformed = parse_dumps(
        read_lines(spark, input_dir, DUMP_LAYOUT, files)
    )
    dump_records, malformed = _publish(
        spark,
        resolve_job_folder(spark, output_dir, "state_dump_load"),
        "dumped",
        dump_records,
        malformed,
    )
    combined = union_all(
        [
            dump_records.withColumn("valid", lit(True)),
            malformed.withColumn("valid", lit(False)),
        ]
    )
    return combined.select("line_id", "valid", *DUMP_LAYOUT.schema.names, "raw_line")


def state_dump_merge(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files: Sequence[str] | None = None
) -> DataFrame:
    """Upsert the dumps and publish a new shipments snapshot, keeping the latest version of each shipment."""
    dump_records, malformed = parse_dumps(
        read_lines(spark, input_dir, DUMP_LAYOUT, files)
    )
    merged = upsert_dumped_shipments(
        read_table(spark, input_dir, "shipments"), dump_records
    )
    merged, _ = _publish(
        spark,
        resolve_job_folder(spark, output_dir, "state_dump_merge"),
        "shipments",
        merged,
        malformed,
    )
    return merged.select("id", *DUMP_VALUE_COLUMNS, "merchant_code", "action")
