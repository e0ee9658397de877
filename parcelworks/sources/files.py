"""Readers for files landed by upstream systems: daily tables, quoted CSV and JSON responses."""

import re
import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    nvl2,
    regexp_extract,
    split,
    to_date,
    try_url_decode,
    when,
)
from pyspark.sql.types import StructType

from parcelworks.sinks.reports import CSV_WRITE_OPTIONS
from parcelworks.storage import list_child_names


def find_daily_tables(
    spark: SparkSession, input_dir: str, prefix: str
) -> dict[date, str]:
    """Return the paths of all tables named ``<prefix>_yyyyMMdd`` in ``input_dir``, keyed by date."""
    matches = (
        re.fullmatch(rf"{re.escape(prefix)}_([0-9]{{8}})(\.parquet)?", name)
        for name in list_child_names(spark, input_dir)
    )
    return {
        date.fromisoformat(match[1]): f"{input_dir}/{match[0]}"
        for match in matches
        if match
    }


def read_daily_tables(
    spark: SparkSession, paths: Iterable[str], schema: StructType
) -> DataFrame:
    """Read daily tables in a single scan, deriving the ``day`` column from each table's name."""
    date_suffix = regexp_extract(
        "_metadata.file_path", r".*_([0-9]{8})(\.parquet)?(/[^/]+)?$", 1
    )
    return (
        spark.read.schema(schema)
        .parquet(*paths)
        .withColumn("day", to_date(date_suffix, "yyyyMMdd"))
    )


def read_quoted_csv(
    spark: SparkSession, path: str, schema: StructType, header: bool = False
) -> DataFrame:
    """Read standard CSV, allowing multiline fields of any length and failing on malformed records.

    An unquoted empty field is null and a quoted one is an empty string. Spark distinguishes them only when
    ``nullValue`` is non-empty, so it is set to a random sentinel that will not appear in the data.
    """
    return spark.read.options(
        **CSV_WRITE_OPTIONS,
        header=header,
        multiLine=True,
        charToEscapeQuoteEscaping='"',
        mode="FAILFAST",
        nullValue=uuid.uuid4().hex,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    ).csv(path, schema)


def read_document_lines(
    spark: SparkSession, path: str, line_sep: str = "\n"
) -> DataFrame:
    """Read ``tracking_id`` and raw ``body`` from lines containing a URL-encoded id, a tab and a document.

    Multiline documents need a different ``line_sep``, such as the ASCII record separator. A line in any other format,
    such as one from an error page, is returned whole in ``body`` with a null id. In newline-delimited files, a leading
    tab is treated as indentation rather than an empty id.
    """
    id_prefix_pattern = (
        r"\A[A-Za-z0-9._~*%+-]" + ("++" if line_sep == "\n" else "*+") + r"\t"
    )
    parts = split("value", "\t", 2)
    tracking_id = when(
        col("value").rlike(id_prefix_pattern), try_url_decode(get(parts, 0))
    )
    lines_df = (
        spark.read.text(path, lineSep=line_sep)
        .filter(col("value") != "")
        .withColumn("tracking_id", tracking_id)
    )
    return lines_df.select(
        "tracking_id", nvl2("tracking_id", get(parts, 1), "value").alias("body")
    )


def read_document_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``tracking_id`` and raw ``body`` from single-document files named ``<URL-encoded id>.json``."""
    files_df = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    encoded_id = regexp_extract("path", r"([^/]*)\.json$", 1)
    return files_df.select(
        try_url_decode(encoded_id).alias("tracking_id"),
        col("content").cast("string").alias("body"),
    )
