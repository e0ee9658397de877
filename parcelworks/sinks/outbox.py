"""Outbox table that stores repair commands so they can be inspected before they are sent."""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit
from pyspark.sql.types import MapType

from parcelworks import clock
from parcelworks.functions.times import timestamp_literal
from parcelworks.sinks.tables import append_new_rows, read_table_or_empty
from parcelworks.sources.schemas import LONG, STRING, TIMESTAMP_NTZ, build_struct
from parcelworks.storage import resolve_job_folder

OUTBOX_SCHEMA = build_struct(
    command_id=STRING,
    method=STRING,
    entity_key=STRING,
    headers=MapType(STRING, STRING),
    body=STRING,
    run_id=STRING,
    queued_at=TIMESTAMP_NTZ,
    line_id=LONG,
    kind=STRING,
)
# Send order for commands that target the same entity.
SEND_ORDER_COLUMNS = ("queued_at", "line_id", "command_id")
_CREDENTIAL_HEADER_PATTERN = re.compile(
    r"auth|token|secret|password|cookie|api.?key", re.IGNORECASE
)


def queue_commands(
    commands_df: DataFrame,
    output_dir: str | None,
    kind: str,
    headers: Mapping[str, Column | str] | None = None,
    run_id: str | None = None,
) -> None:
    """Append commands to the outbox in ``output_dir``, skipping any whose ``command_id`` is already queued.

    The outbox is shared by all repair jobs and partitioned by kind. Headers that look like credentials are rejected,
    as credentials are added at send time. For commands built from a file, ``line_id`` preserves the input order.
    """
    headers = {"Content-Type": "application/json", **(headers or {})}
    for name in filter(_CREDENTIAL_HEADER_PATTERN.search, headers):
        raise ValueError(
            f"header {name} looks like a credential and must not be stored"
        )
    header_map = create_map(
        *(lit(part) for header in headers.items() for part in header)
    )
    line_id = (
        col("line_id") if "line_id" in commands_df.columns else lit(None).cast(LONG)
    )
    lineage_columns = {
        "run_id": lit(run_id).cast(STRING),
        "queued_at": timestamp_literal(clock.now()),
        "line_id": line_id,
    }
    outbox_df = commands_df.withColumns(
        {"headers": header_map, "kind": lit(kind), **lineage_columns}
    ).select(*OUTBOX_SCHEMA.names)
    outbox_dir = resolve_job_folder(commands_df.sparkSession, output_dir, "outbox")
    append_new_rows(outbox_df.drop("kind"), f"{outbox_dir}/kind={kind}", ["command_id"])


def read_outbox(spark: SparkSession, output_dir: str) -> DataFrame:
    return read_table_or_empty(
        spark, resolve_job_folder(spark, output_dir, "outbox"), OUTBOX_SCHEMA
    )
