"""Validate operator-supplied work lists before running a repair."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, substring_index

from parcelworks.errors import validate_row_count
from parcelworks.functions.columns import first_matching_label
from parcelworks.operators.concurrency import run_concurrently
from parcelworks.operators.joins import join_salted
from parcelworks.operators.sets import union_all
from parcelworks.sinks.snapshots import new_version
from parcelworks.sinks.tables import write_table
from parcelworks.sources.tables import read_table, table_path
from parcelworks.sources.worklists import (
    LINE_COLUMNS,
    WORK_LIST_LAYOUTS,
    read_line_files,
)
from parcelworks.storage import resolve_job_folder

DEFECTS = (
    "blank",
    "header",
    "too_few_fields",
    "empty_field",
    "padded",
    "bad_request_id",
)


def detect_line_defects(
    lines: DataFrame, defects: Sequence[str] = DEFECTS
) -> DataFrame:
    """Return each work list line with its first ``defect`` and its required fields as ``arguments``."""
    return union_all(
        layout.split(lines).select(
            *LINE_COLUMNS,
            first_matching_label(layout.defects(*defects)).alias("defect"),
            substring_index("line", layout.separator, len(layout.schema)).alias(
                "arguments"
            ),
        )
        for layout in WORK_LIST_LAYOUTS.values()
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Add a ``verdict`` to each work list line: its first defect, otherwise ``repeated`` for duplicates or ``ok``."""
    checked_lines = detect_line_defects(lines)
    first_occurrences = checked_lines.groupBy("kind", "arguments").agg(
        F.min("line_id").alias("first_line_id")
    )
    duplicate_label = first_matching_label(
        {"repeated": col("first_line_id") < col("line_id")}, "ok"
    )
    joined = join_salted(checked_lines, first_occurrences, ["kind", "arguments"])
    return joined.select(
        *LINE_COLUMNS, coalesce("defect", duplicate_label).alias("verdict")
    )


def work_list_validation(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    files: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Validate all work list lines, publish a typed table per kind, and quarantine invalid or duplicate lines.

    ``files`` maps each kind of list to its file paths. If omitted, the ingested ``input_lines`` table is validated.
    """
    if files is None:
        lines = read_table(spark, input_dir, "input_lines").filter(
            col("kind").isin(*WORK_LIST_LAYOUTS)
        )
    else:
        lines = union_all(
            read_line_files(spark, paths, WORK_LIST_LAYOUTS[kind])
            for kind, paths in files.items()
        )

    with new_version(
        spark, resolve_job_folder(spark, output_dir, "work_list_validation")
    ) as version:
        results = write_table(validate_lines(lines), table_path(version, "verdicts"))
        is_valid = col("verdict") == "ok"
        output_tables = {
            kind: layout.split(results.filter(is_valid)).select(
                "line_id", "file_name", *layout.typed()
            )
            for kind, layout in WORK_LIST_LAYOUTS.items()
        }
        output_tables["quarantine"] = results.filter(~is_valid)
        write_tasks = (
            partial(write_table, df, table_path(version, name))
            for name, df in output_tables.items()
        )
        written_line_ids = union_all(
            table.select("line_id") for table in run_concurrently(spark, *write_tasks)
        )
        validate_row_count(
            "accepted and quarantined lines", lines.count(), written_line_ids.count()
        )
    return results.drop("line")
