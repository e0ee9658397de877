"""Human-readable CSV reports, each stored alongside a typed table for downstream jobs."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from parcelworks.sinks.tables import write_table
from parcelworks.storage import write_text

log = logging.getLogger(__name__)

# Standard CSV: embedded quotes are doubled, and leading and trailing whitespace is preserved.
CSV_WRITE_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "lineSep": "\n",
}


@dataclass(frozen=True)
class CsvFormat:
    """Output options for a CSV report."""

    header: Mapping[str, str]
    """Mapping of column names to header labels, in output order."""
    sort_by: Sequence[str] = ()
    """Sort columns. The sort is global across part files in file name order."""
    gzip: bool = False
    max_rows: int = 0
    """Maximum rows per file, or 0 for no limit. Every file includes the header."""


def write_csv(df: DataFrame, path: str, csv_format: CsvFormat) -> None:
    """Overwrite the CSV report at ``path``. An empty DataFrame produces a header-only file."""
    sorted_df = df.orderBy(*csv_format.sort_by) if csv_format.sort_by else df
    labelled_df = sorted_df.select(*csv_format.header).toDF(*csv_format.header.values())
    labelled_df.write.options(
        **CSV_WRITE_OPTIONS,
        header=True,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        compression="gzip" if csv_format.gzip else "none",
        maxRecordsPerFile=csv_format.max_rows,
    ).csv(path, mode="overwrite")


def write_quoted_csv(df: DataFrame, path: str) -> None:
    """Export headerless CSV to a new path for another system, preserving all characters and microsecond precision."""
    df.write.options(
        **CSV_WRITE_OPTIONS, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(path)


def publish_report(
    df: DataFrame, report_dir: str, partition: str, csv_format: CsvFormat
) -> DataFrame:
    """Overwrite one report partition, such as ``day=2023-08-21``, under ``table/`` and ``csv/``.

    The CSV is generated from the stored table, which is also returned, so the report is computed only once.
    """
    stored_df = write_table(df, f"{report_dir}/table/{partition}")
    write_csv(stored_df, f"{report_dir}/csv/{partition}", csv_format)
    return stored_df


def write_notice(
    spark: SparkSession, report_dir: str, partition: str, message: str
) -> None:
    """Write and log the notification message for a report partition."""
    write_text(spark, f"{report_dir}/notice/{partition}/notice.txt", f"{message}\n")
    log.info("%s %s: %s", report_dir, partition, message)


def write_id_list(df: DataFrame, path: str, sort_by: str = "tracking_id") -> None:
    """Overwrite a work list with one unquoted tracking id per line, the format that repair jobs expect."""
    df.orderBy(sort_by).select("tracking_id").write.mode("overwrite").text(path)
